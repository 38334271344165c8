"""Price rows as delivered: one row per data line, all fields still text.

The ``price_rows`` table holds the data lines of every delivered file with
the fields already bound by header name, and ``price_files`` one row per
delivered file with its raw header line. Only ``.csv`` files (any case) are
price files; a file whose header line is null could not be read and yields
no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodspark.functions.text import ends_with_csv
from eodspark.operators.merge import broadcast_if_small
from eodspark.schemas import PRICE_FIELDS


def price_file_names(price_rows: DataFrame, price_files: DataFrame) -> DataFrame:
    """Every delivered ``.csv`` name with a ``readable`` flag.

    Names come from both tables; a name known only from its rows is
    readable. One row per name.
    """
    listed = (price_files.filter(ends_with_csv(F.col("source_file")))
              .select("source_file", F.col("header_line").isNotNull().alias("readable")))
    seen = (price_rows.filter(ends_with_csv(F.col("source_file")))
            .select("source_file").distinct()
            .withColumn("readable", F.lit(True)))
    return (listed.unionByName(seen)
            .groupBy("source_file")
            .agg(F.min("readable").alias("readable")))


def unreadable_files(price_files: DataFrame) -> DataFrame:
    """``.csv`` files whose header line could not be read."""
    return (price_files
            .filter(ends_with_csv(F.col("source_file")) & F.col("header_line").isNull())
            .select("source_file").distinct())


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least one partition per core.

    A compact input (one file, one row group) scans as a single partition,
    which would run the whole row-wise cleaning in one task. Large inputs
    already scan as many splits and are left alone, so this adds no shuffle
    at scale. Only the scan's split count is inspected; nothing runs.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def bar_rows(price_rows: DataFrame, price_files: DataFrame) -> DataFrame:
    """Data rows of readable ``.csv`` files, fields exactly as given."""
    rows = spread(price_rows).filter(ends_with_csv(F.col("source_file")))
    # The unreadable list holds one name per file, never rows. Broadcast
    # after a size check, it keeps the price rows from being shuffled by
    # file name, which would send all rows of one huge file to one task.
    rows = rows.join(broadcast_if_small(unreadable_files(price_files)), "source_file", "left_anti")
    return rows.select("source_file", F.col("row_index").cast("bigint"),
                       *[F.col(c).cast("string") for c in PRICE_FIELDS])
