"""The tables a deployment keeps, under one root folder.

Every table is Parquet and changes in one step (see ``sources.versions``): a
run that fails half-way leaves the table as it was. ``bars`` is partitioned by
the year and month of its trade date, so that an upsert rewrites only the
months it touches. A table that was never written reads as empty with its
declared schema.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eodspark import schemas
from eodspark.sources import versions
from eodspark.sources.tables import empty, remove_folder, write_table

INDICATORS = T.StructType(
    [f for f in schemas.BARS.fields if f.name != "timestamp"]
    + [T.StructField(c, T.DateType() if c.endswith("_date") else T.DoubleType())
       for c in schemas.indicator_columns()]
)
UNIVERSE_BARS = T.StructType([f for f in schemas.BARS.fields if f.name != "timestamp"])
LONG_BARS = T.StructType([
    T.StructField(long, schemas.BARS[short].dataType) for short, long in schemas.LONG_NAMES
])
LOAD_COUNTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_kept", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
])

TABLES: dict[str, T.StructType] = {
    "bars": schemas.BARS,
    "rejects": schemas.REJECTS,
    "load_marks": schemas.LOAD_MARKS,
    "loaded_files": schemas.LEDGER,
    "universe": schemas.UNIVERSE,
    "universe_bars": UNIVERSE_BARS,
    "indicators": INDICATORS,
    "action_log": schemas.ACTION_LOG,
    "pending_actions": schemas.PENDING_ACTIONS,
    "adjusted_bars": schemas.BARS,
    "adjusted_universe_bars": UNIVERSE_BARS,
    "long_bars": LONG_BARS,
    "load_counts": LOAD_COUNTS,
}

# Partition columns of tables that are rewritten in parts, from the trade date.
PARTITIONS: dict[str, list[str]] = {"bars": ["year", "month"], "indicators": ["year"]}


@dataclass(frozen=True)
class Warehouse:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def staging(self, name: str) -> str:
        """A fresh folder for one run's intermediate table."""
        return self.path(f"_staging/{name}-{uuid.uuid4().hex[:12]}")

    def read(self, spark: SparkSession, name: str, parts: list[str] | None = None) -> DataFrame:
        """A stored table, or only the given partitions of it (as ``parts_of``
        names them); the folders of others are not even listed."""
        _, folders = versions.current(spark, self.path(name))
        if parts is not None:
            folders = [folder for folder in folders if folder.partition("/")[2] in parts]
        if not folders:
            return empty(spark, TABLES[name])
        return (spark.read.schema(TABLES[name]).option("basePath", self.path(name))
                .parquet(*(f"{self.path(name)}/{folder}" for folder in folders))
                .select(*TABLES[name].fieldNames()))

    def write(self, df: DataFrame, name: str) -> None:
        """Replace a table. ``df`` may read it."""
        versions.write_version(self._laid_out(df, name), self.path(name), PARTITIONS.get(name, []))

    def append(self, df: DataFrame, name: str) -> None:
        versions.write_version(self._laid_out(df, name), self.path(name), PARTITIONS.get(name, []), lambda folder: True)

    def replace_parts(self, df: DataFrame, name: str, parts: list[str]) -> None:
        """Replace the given partitions by ``df``, which has rows of no others."""
        versions.write_version(self._laid_out(df, name), self.path(name), PARTITIONS[name],
                               lambda folder: folder.partition("/")[2] not in parts)

    def _laid_out(self, df: DataFrame, name: str) -> DataFrame:
        """The declared columns and types. Rows of a partition are gathered, so
        that it has few files; adaptive execution splits large ones."""
        typed = df.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[name].fields))
        if name not in PARTITIONS:
            return typed
        return typed.select("*", *_partition_columns(name)).hint("rebalance", *PARTITIONS[name])


def _partition_columns(name: str) -> list[Column]:
    return [getattr(F, column)("trade_date").alias(column) for column in PARTITIONS[name]]


def parts_of(df: DataFrame, name: str) -> list[str]:
    """Partitions of table ``name`` that the trade dates of ``df`` fall into,
    such as ``year=2021/month=6``: one small row per calendar month."""
    found = df.filter("trade_date is not null").select(*_partition_columns(name)).distinct().collect()
    return sorted("/".join(f"{column}={row[column]}" for column in PARTITIONS[name]) for row in found)


# Files per bucketed copy. A symbol lies in one of them, with all of its days.
SYMBOL_BUCKETS = 64


def by_symbol(spark: SparkSession, wh: Warehouse, name: str = "bars", buckets: int = SYMBOL_BUCKETS) -> DataFrame:
    """A stored table of bars, bucketed and sorted by symbol.

    Windows and joins by symbol on it (rolling extremes, price adjustment) move
    no bars. The copy is made when it is first asked for after a change of the
    table; it pays when several studies read the same bars. Each of
    the ``buckets`` is one file and one task. Joins leave the bars in place if
    there are at least as many as ``spark.sql.shuffle.partitions``.
    """
    copy = wh.path(f"{name}_by_symbol/{versions.current(spark, wh.path(name))[0]}-{buckets}")
    if not versions.current(spark, copy)[1]:
        rows = wh.read(spark, name).repartition(buckets, "symbol")
        versions.write_version(rows, copy, save=lambda writer, folder: (
            writer.bucketBy(buckets, "symbol").sortBy("symbol", "trade_date").option("path", folder)
            .saveAsTable(_table_name(folder))))
    folder = f"{copy}/{versions.current(spark, copy)[1][0]}"
    # A session that did not write the copy has to be told how it is laid out.
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TABLES[name].fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_table_name(folder)} ({columns}) USING parquet CLUSTERED BY (symbol) "
              f"SORTED BY (symbol, trade_date) INTO {buckets} BUCKETS LOCATION '{folder}'")
    return spark.table(_table_name(folder))


def _table_name(folder: str) -> str:
    return f"by_symbol_{folder.rpartition('-')[2]}"


class Staging:
    """Intermediate tables of one run, each in a fresh folder.

    Calling it writes a DataFrame and reads it back. This cuts the lineage at a
    durable point: a lost executor later costs a re-read, not a recomputation
    of everything upstream. The folders are removed at the end of the
    ``with`` block, also after a failure, so nothing that reads them may leave it.
    """

    def __init__(self, spark: SparkSession, wh: Warehouse):
        self.spark, self.wh = spark, wh
        self.made: list[str] = []

    def __enter__(self) -> Staging:
        return self

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        path = self.wh.staging(name)
        self.made.append(path)
        write_table(df, path)
        return self.spark.read.parquet(path)

    def __exit__(self, *fault) -> None:
        for path in self.made:
            remove_folder(self.spark, path)
