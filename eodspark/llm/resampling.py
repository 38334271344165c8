"""Importance resampling towards a target text.

Documents are drawn with odds that follow how much their words look like the
target's: a text is a bag of hashed runs of words, each bucket has a gain, the
logarithm of how much commoner it is in the target than in the corpus, and a
text's weight is its mean gain. Adding Gumbel noise to the weights and taking
the highest sums draws without replacement.

Words are found without a pattern: one table of 256 bytes lower-cases ASCII
letters in the UTF-8 text and blanks all other ASCII but digits; what is left
is split at blanks. A run of words is hashed by carrying on the checksum of
the run that is one word shorter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from eodspark.llm.ordering import numbered

BUCKETS = 10_000
# Most words in a run.
LONGEST_RUN = 2
# Fixed-point scale of gains and noise.
SCALE = 1000
# Bytes of a text that are split into words at once.
BLOCK_BYTES = 1 << 20

_WORDS = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def hashed_runs(text: str | None, longest: int = LONGEST_RUN) -> Iterator[tuple[int, list[int]]]:
    """Block by block, the number of words and the checksums of all runs of
    1 to ``longest`` words that end in the block."""
    data = (text or "").encode().translate(_WORDS)
    before: list[int] = []  # checksums of the runs of 1, 2, ... words that end the last block
    at = 0
    while at < len(data):
        end = data.find(b" ", at + BLOCK_BYTES)
        words = data[at:end if end >= 0 else len(data)].split()
        at = end if end >= 0 else len(data)
        if words:
            runs = [list(map(crc32, words))]
            joined = list(map(b" ".__add__, words)) if longest > 1 else []
            for length in range(1, longest):
                seeds = before[length - 1:length] + runs[-1][:-1]
                runs.append(list(map(crc32, joined[len(words) - len(seeds):], seeds)))
            before = [found[-1] for found in runs if found]
            yield len(words), sum(runs, [])


def _buckets(runs: list[int], buckets: int) -> np.ndarray:
    return np.array(runs, np.uint32) % np.uint32(buckets)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> dict[int, int]:
    """How many runs of words of all ``text`` values fall into each bucket.
    Every task counts its own texts, so few rows are shuffled."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for _, runs in hashed_runs(text, longest):
                    found.update(_buckets(runs, buckets).tolist())
        yield pd.DataFrame({"bucket": list(found), "runs": list(found.values())}, dtype="int64")

    return dict(texts.select("text").mapInPandas(count, "bucket long, runs long")
                .groupBy("bucket").agg(F.sum("runs")).collect())


def gains(corpus: dict[int, int], target: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """Scaled log ratio of each bucket's share in target and corpus, with one
    run added to every bucket."""
    n_corpus, n_target = sum(corpus.values()) + buckets, sum(target.values()) + buckets
    return [math.floor(SCALE * math.log((target.get(bucket, 0) + 1) * n_corpus / ((corpus.get(bucket, 0) + 1) * n_target)))
            for bucket in range(buckets)]


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) for every row of
    ``documents``; those drawn have a ``rank`` from 1, the others none.

    Drawn are ``percent`` of the documents with ``least_words`` words, rounded
    down, highest score first and ties by id. Gains come from all texts of
    both tables. Null and empty texts have no features and weight 0; a null
    id draws its noise as an empty one. Repeated rows are drawn separately and
    have equal scores. Without a target, all gains are near 0 and the draw is
    nearly even. Only ``doc_id`` and ``text`` are read.
    """
    table = np.array(gains(bucket_counts(documents, buckets, longest), bucket_counts(target, buckets, longest), buckets))

    @pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            n_words = n_features = total = 0
            for words, runs in hashed_runs(text, longest):
                n_words, n_features = n_words + words, n_features + len(runs)
                total += int(table[_buckets(runs, buckets)].sum())
            rows.append((n_words, n_features, total // n_features if n_features else 0))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    # The first 32 bits of a digest of the id, as a number between 0 and 1.
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    noise = F.floor(-SCALE * F.log(-F.log(uniform)))
    long_enough = F.col("n_words") >= least_words
    ranked = numbered(documents.select("doc_id", weigh("text").alias("found")).select("doc_id", "found.*")
                      .withColumn("score", F.col("weight") + noise),
                      long_enough.desc(), F.desc("score"), F.col("doc_id"))
    quota = ranked.filter(long_enough).count() * percent // 100
    return (ranked.withColumn("rank", F.when(long_enough & (F.col("position") < quota), F.col("position") + 1))
            .drop("position"))
