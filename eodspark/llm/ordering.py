"""Places in a sorted order, without gathering rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Spark's running row ids hold the partition in their upper bits and the row's
# place in it in the lower 33.
_ROW_BITS = (1 << 33) - 1


def numbered(rows: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """``rows`` sorted by ``order``, with their places from 0 in column ``name``.

    The sort deals the rows out by ranges; a row's place is its place in its
    partition plus the rows of earlier partitions, so only counts meet in a
    task. Rows that are equal in ``order`` keep the order they are read in,
    and many equal ones are still spread over several tasks. The sorted rows
    are checkpointed: both passes over them see the same partitions.
    """
    # A sort by ranges reads its input twice, so that is kept as well.
    kept = rows.withColumn("_read", F.monotonically_increasing_id()).checkpoint()
    ordered = kept.orderBy(*order, "_read").drop("_read").checkpoint()
    placed = ordered.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)).alias("_place"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("_part").agg(F.count("*").alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    # One row per partition.
    return (placed.join(F.broadcast(starts), "_part")
            .select(*rows.columns, (F.col("_start") + F.col("_place")).alias(name)))
