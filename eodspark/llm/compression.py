"""Quality rules on how well a text compresses.

Running prose shrinks by a known amount for its length. Text that shrinks far
more repeats itself; text that hardly shrinks is random or encoded data. Both
are rejected by bands of the Zstandard ratio (compressed over plain bytes),
over the whole text and over fixed chunks, so that a bad passage in a long
text is seen as well. The bands follow the ratios of all documents by length,
inside fixed outer limits.
"""

from __future__ import annotations

from collections import Counter
from itertools import repeat

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

SYMBOLS = "#*$%&|<>"
# Outer limits: (bytes from which they hold, lowest ratio, highest ratio). Short
# texts carry the frame's overhead and have little to repeat, so theirs are wide.
BANDS = [(0, 0.0, 9.0), (128, 0.45, 1.10), (256, 0.43, 0.95), (512, 0.40, 0.85), (1024, 0.37, 0.78),
         (4096, 0.33, 0.74), (16384, 0.29, 0.72), (65536, 0.26, 0.71)]
CHUNK_BYTES = 4096
# A band reaches this many times the distance from the median to the upper
# quartile to either side. Poor texts lie mostly below the median, so the upper
# half tells how far ordinary ones scatter. Near copies can make the distance
# tiny, so it counts as LEAST_SPREAD at least. Each length class is drawn towards
# the trend of those near it as if that were BORROWED more texts and chunks.
REACH, LEAST_SPREAD, BORROWED = 6, 0.005, 50
LEVEL = 3
_FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
           "n_repeat_words": "long", "ratio": "double", "classes": "array<int>", "ratios": "array<double>"}
# Length classes of texts below 2 GB, the most that a row can hold.
_CLASSES = 62


def repeated_words(words: list, width: int = 3) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    windows = list(zip(*(words[k:] for k in range(width))))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    again = np.fromiter(map(counts.__getitem__, windows), np.int64, len(windows)) > 1
    covered = np.zeros(len(words), bool)
    for k in range(width):
        covered[k:k + len(windows)] |= again
    return int(covered.sum())


def _ratio(packer: zstandard.ZstdCompressor, data: bytes) -> float:
    return len(packer.compress(data)) / len(data) if data else 1.0


def length_class(size: int) -> int:
    """Half octave of a size in bytes, from 0 for one byte."""
    return (size * size).bit_length() - 1


def measures(text: str, packer: zstandard.ZstdCompressor) -> tuple:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    chunks = [data[at:at + CHUNK_BYTES] for at in range(0, len(data), CHUNK_BYTES)]
    parts = [data, *chunks] if len(chunks) > 1 else chunks
    ratios = [_ratio(packer, part) for part in parts]
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), ratios[0] if ratios else 1.0,
            [length_class(len(part)) for part in parts], ratios)


def text_measures(text: Column) -> Column:
    """Word, symbol and repeat counts of a text and its compression ratio,
    then length classes and ratios of the whole text and of its chunks, if it
    has several. Words are split at ASCII white space. A null counts as an
    empty text, which has no words, ratio 1 and no length class."""
    @pandas_udf(", ".join(f"{name} {kind}" for name, kind in _FIELDS.items()))
    def of(texts: pd.Series) -> pd.DataFrame:
        packer = zstandard.ZstdCompressor(level=LEVEL)
        return pd.DataFrame(list(map(measures, texts.fillna(""), repeat(packer))), columns=list(_FIELDS))
    return of(text)


def learn_bands(measured: DataFrame) -> list[tuple[float, float]]:
    """Lowest and highest ratio per length class, from ``copy`` (equal for
    equal texts, which count once), ``classes`` and ``ratios``."""
    parts = (measured.select("copy", "classes", "ratios").distinct()
             .select(F.explode(F.arrays_zip("classes", "ratios")).alias("part")))
    found = parts.groupBy(F.col("part.classes").alias("length")).agg(
        F.count("*").alias("n"), F.percentile_approx("part.ratios", [0.5, 0.75], 10_000).alias("at")).collect()
    lengths, counts, ratios = (np.array([row[k] for row in found], float) for k in range(3))
    bands = []
    for length in range(_CLASSES):
        _, low, high = max(band for band in BANDS if band[0] <= 2 ** (length / 2))
        if found:
            # Lengths outside those seen are judged like the nearest of them.
            away = lengths - min(max(length, lengths.min()), lengths.max())
            trend = np.polyfit(away, ratios, min(1, len(found) - 1), w=np.sqrt(counts * np.exp(-np.abs(away))))[-1]
            own = counts * (away == 0)
            middle, upper = (own @ ratios + BORROWED * trend) / (own.sum() + BORROWED)
            reach = REACH * max(LEAST_SPREAD, upper - middle)
            low, high = max(low, middle - reach), min(high, middle + reach)
        bands.append((float(low), float(high)))
    return bands


def quality_rules(documents: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """One row per document: its measures, the share of ``bad_chunks`` outside
    their band, ``in_band`` if neither the text nor any chunk is outside,
    ``base_failed`` for texts that are too short or mostly repeat three-word
    windows, and ``kept`` for those that pass both. Repeated rows are judged
    alike; columns other than ``doc_id`` and ``text`` are not read."""
    measured = (documents.select("doc_id", F.xxhash64("text").alias("copy"), text_measures(F.col("text")).alias("m"))
                .select("doc_id", "copy", "m.*").checkpoint())
    lows, highs = map(F.lit, map(list, zip(*learn_bands(measured))))
    outside = F.zip_with("classes", "ratios", lambda length, ratio: (
        (ratio < F.get(lows, length)) | (ratio > F.get(highs, length))).cast("int"))
    n_bad = F.aggregate("outside", F.lit(0), lambda total, bad: total + bad)
    # The first part is the whole text.
    n_bad_chunks = n_bad - F.get("outside", F.lit(0))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (measured.withColumn("outside", outside)
            .withColumn("bad_chunks", F.when(F.size("outside") > 1, n_bad_chunks / (F.size("outside") - 1)).otherwise(0.0))
            .withColumn("in_band", n_bad == 0)
            .drop("copy", "classes", "ratios", "outside")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & F.col("in_band")))
