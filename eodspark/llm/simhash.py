"""Near-duplicate groups by SimHash fingerprints.

Every text becomes a 64-bit fingerprint of its word shingles; texts whose
fingerprints differ in few bits are linked, and linked texts form groups.

Links are found through an embedding. A fingerprint is cut into 32 segments
of two bits, and each segment is replaced by its number of set bits. Flipping
one bit moves one of these counts by one, so the Manhattan distance between
two count vectors never exceeds the number of differing bits. Fingerprints
that differ in up to three bits therefore have, in the first or the second 16
counts, vectors at most one step apart. That makes the join a look-up in
neighbouring cells of a grid; what meets in a cell is then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from eodspark.llm.components import connected_components

HASH_SEED = 42
# Fingerprints of one cell that are compared in one go; fuller cells are split.
CELL_ROWS = 4096
_PAIRS = 0x55555555
# Hashes whose bits are counted at once, which bounds memory for long texts.
_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    votes = np.zeros(64, np.uint64)
    for at in range(0, len(hashes), _BLOCK):
        block = hashes[at:at + _BLOCK].view(np.uint8)
        votes += np.unpackbits(block, bitorder="little").reshape(-1, 64).sum(0)
    return int(np.packbits(2 * votes > np.uint64(len(hashes)), bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint column. ASCII letters are lower-cased, words are split at
    ASCII white space; a text without words, or a null, has fingerprint 0."""
    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return of(text)


def _cells(nodes: DataFrame) -> DataFrame:
    """(cell, fingerprint): the cell of each half's counts, and the cells one
    step up. Two vectors one step apart meet in the higher one's cell."""
    half = F.explode(F.array(*(F.struct(F.lit(h << 32).alias("side"),
                                        F.shiftrightunsigned("fingerprint", 32 * h)
                                        .bitwiseAND(F.lit(0xFFFFFFFF)).alias("bits")) for h in (0, 1))))
    counts = (F.col("half.bits").bitwiseAND(F.lit(_PAIRS))
              + F.shiftrightunsigned("half.bits", 1).bitwiseAND(F.lit(_PAIRS)))
    steps = [F.when(F.shiftrightunsigned("counts", 2 * i).bitwiseAND(F.lit(3)) < 2,
                    F.col("counts") + F.lit(1 << 2 * i)) for i in range(16)]
    return (nodes.select("fingerprint", half.alias("half"))
            .select("fingerprint", "half.side", counts.alias("counts"))
            .select("fingerprint", "side", F.posexplode(F.array("counts", *steps)).alias("step", "counts"))
            .filter("counts is not null")
            .select((F.col("counts") + F.col("side")).alias("cell"), "fingerprint",
                    (F.col("step") == 0).alias("own")))


def forest(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect all members within ``max_bits`` of each other,
    directly or through others: one fewer than a group has members."""
    rest, reached = members, []
    while len(rest):
        if not reached:
            reached, rest = [rest[0]], rest[1:]
        at = reached.pop()
        near = np.bitwise_count(rest ^ at) <= max_bits
        found = rest[near]
        yield from zip(repeat(int(at)), found.tolist())
        reached.extend(found)
        rest = rest[~near]


def links(nodes: DataFrame, max_bits: int = 3) -> DataFrame:
    """(a, b): links that connect every two of the distinct fingerprints in
    ``nodes`` that differ in at most ``max_bits`` (3 or fewer) bits.

    A dense group yields a spanning set of links, not all its pairs. A cell
    with over ``CELL_ROWS`` members is dealt into blocks, and every two
    blocks are compared in a group of their own.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid finds links of at most 3 bits")
    cells = _cells(nodes)
    full = (cells.groupBy("cell").count().filter(F.col("count") > CELL_ROWS)
            .select("cell", F.ceil(F.col("count") / CELL_ROWS).cast("int").alias("blocks")).checkpoint())
    pair = F.lit(0)
    if not full.isEmpty():
        own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
        cells = (cells.join(full, "cell", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
                 .withColumn("block", own)
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
        pair = F.least("block", "other") * F.col("blocks") + F.greatest("block", "other")
    groups = (cells.groupBy("cell", pair.alias("pair"))
              .agg(F.collect_list("fingerprint").alias("members"), F.max("own").alias("owned"))
              .filter("owned and size(members) > 1").select("members"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [link for members in batch["members"] for link in forest(np.asarray(members, np.int64), max_bits)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return groups.mapInPandas(compare, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents``.

    ``component_id`` is the smallest doc_id reachable over links, the
    document's own included. Equal fingerprints are folded into one before
    the search, so exact copies cost one row however many there are. Null
    and empty texts share fingerprint 0 and are linked like any other text;
    repeated rows stay repeated; other columns are not read.
    """
    return (grouped(documents.select("doc_id", "text"), shingle_words, max_bits)
            .select("doc_id", "fingerprint", "component_id"))


def grouped(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``near_duplicates`` with all columns of ``documents`` but the text, and
    ``root``: the fingerprint that names a group, whatever ids its rows have."""
    given = documents.drop("fingerprint", "root", "component_id")
    marked = given.select(simhash(F.col("text"), shingle_words).alias("fingerprint"), "*").drop("text").checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    stars = connected_components(links(nodes, max_bits))
    rooted = (nodes.join(stars, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(groups, "root").select("fingerprint", "root", "component_id"), "fingerprint")
