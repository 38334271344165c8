"""Parquet tables: input tables by name and typed tables kept by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path`` as it lies there; None if there is none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table with its declared columns; absent reads as empty. Any
    other fault, such as a damaged file, is raised.

    Partition columns used only for layout (such as ``month``) are dropped.
    """
    df = read_stored(spark, path)
    if df is None:
        return empty(spark, schema)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself, on any storage Spark reaches."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
