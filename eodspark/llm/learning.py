"""Bounded samples of labelled documents for the trained classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most labelled rows a classifier learns from.
LEARN_ROWS = 20_000


def id_remainder(divisor: int, column: str = "doc_id") -> Column:
    """CRC-32 of the id as text modulo ``divisor``: a stable random split."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, learn: Column,
                    rows: int = LEARN_ROWS) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of labelled documents to learn from.

    ``learn`` selects the label rows that may be used; of those, at most
    ``rows`` enter, chosen by a hash of the id, so that the list is small
    enough to broadcast at any input size and reruns agree. Other label
    values and nulls are ignored; an id labelled twice counts as 1 if any of
    its rows says so.
    """
    chosen = (labels.filter(learn & F.col(label).isin(0, 1))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select(F.coalesce("text", F.lit("")).alias("text"), "label"))
