"""Tables that are replaced or extended in one step.

A table is a folder. Every write goes to a new data folder in it, and the
table's contents are a list of such folders, or of partitions in them. Lists
are numbered files; the highest number counts. A list is renamed into place
when all of its data is written, so readers see the table as it was before or
after a write, never in between, and a write that fails changes nothing.

Superseded data stays, because running queries may still read it;
``superseded`` names what can be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from eodspark.sources.tables import remove_folder

_LISTS = "_lists"


def _store(spark: SparkSession, path: str):
    """The file system that holds ``path``, and a function that makes its paths."""
    to_path = spark._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), to_path


def _numbers(spark: SparkSession, table: str) -> list[int]:
    files, to_path = _store(spark, table)
    folder = to_path(f"{table}/{_LISTS}")
    names = [found.getPath().getName() for found in files.listStatus(folder)] if files.exists(folder) else []
    return sorted(int(name) for name in names if name.isdecimal())


def _listed(spark: SparkSession, table: str, number: int) -> list[str]:
    files, to_path = _store(spark, table)
    stream = files.open(to_path(f"{table}/{_LISTS}/{number}"))
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split()
    finally:
        stream.close()


def current(spark: SparkSession, table: str) -> tuple[int, list[str]]:
    """Number and folders of the table's latest version; 0 if it has none."""
    numbers = _numbers(spark, table)
    return (numbers[-1], _listed(spark, table, numbers[-1])) if numbers else (0, [])


def _publish(spark: SparkSession, table: str, number: int, folders: Sequence[str]) -> None:
    files, to_path = _store(spark, table)
    draft, final = to_path(f"{table}/{_LISTS}/.{uuid.uuid4().hex}"), to_path(f"{table}/{_LISTS}/{number}")
    stream = files.create(draft, False)
    try:
        stream.write(bytearray("\n".join(folders), "utf-8"))
    finally:
        stream.close()
    if files.exists(final) or not files.rename(draft, final):
        files.delete(draft, False)
        raise RuntimeError(f"{table} was changed by another run; run this one again")


def write_version(df: DataFrame, table: str, partition_by: Sequence[str] = (),
                  keep: Callable[[str], bool] = lambda folder: False,
                  save: Callable[[DataFrameWriter, str], None] = DataFrameWriter.parquet) -> None:
    """Write ``df`` as new data of ``table``, which then consists of it and of
    those earlier folders that ``keep`` accepts. ``df`` may read the table.
    ``save`` writes the data to a given folder."""
    spark = df.sparkSession
    number, before = current(spark, table)
    added = f"version={number + 1}-{uuid.uuid4().hex[:8]}"
    files, to_path = _store(spark, table)
    try:
        save(df.write.partitionBy(*partition_by) if partition_by else df.write, f"{table}/{added}")
    except BaseException:
        remove_folder(spark, f"{table}/{added}")
        raise
    folders = [added]
    if partition_by:
        levels = "/".join(f"{column}=*" for column in partition_by)
        folders = ["/".join(part.getPath().toString().split("/")[-len(partition_by) - 1:])
                   for part in files.globStatus(to_path(f"{table}/{added}/{levels}"))]
    _publish(spark, table, number + 1, [*filter(keep, before), *folders])


def superseded(spark: SparkSession, table: str, versions: int = 2) -> list[str]:
    """Data folders that none of the latest ``versions`` versions uses."""
    numbers = _numbers(spark, table)
    used = {folder.split("/")[0] for number in numbers[-versions:] for folder in _listed(spark, table, number)}
    earlier = {folder.split("/")[0] for number in numbers[:-versions] for folder in _listed(spark, table, number)}
    return [f"{table}/{folder}" for folder in sorted(earlier - used)]
