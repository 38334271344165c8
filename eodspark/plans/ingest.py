"""Bar ingest: new price files -> cleaned bars, rejects, marks and ledger.

Safe to repeat: the files of a run are fixed once at the start, bars are
merged by key, rejects and marks are appended only when absent, and the
ledger is written last, so a run that fails half-way is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark.operators import clean, merge
from eodspark.plans.warehouse import Staging, Warehouse, parts_of
from eodspark.schemas import BAR_COLUMNS, BAR_KEY, ROW_KEY
from eodspark.session import scratch_root
from eodspark.sources.price_files import read_price_tables
from eodspark.sources.price_rows import bar_rows, price_file_names, unreadable_files


def files_to_load(price_rows: DataFrame, price_files: DataFrame, ledger: DataFrame,
                  reload_all: bool = False) -> DataFrame:
    """CSV files of this run with their ``readable`` flag."""
    names = price_file_names(price_rows, price_files)
    if reload_all:
        return names
    return names.join(merge.clean_ledger(ledger), "source_file", "left_anti")


def merge_into_bars(spark: SparkSession, wh: Warehouse, incoming: DataFrame) -> None:
    """Upsert ``incoming`` bars into the stored table, rewriting the months
    they touch. They are staged first, because the merge reads them more than
    once."""
    with Staging(spark, wh) as stage:
        merge_stored_bars(spark, wh, stage(incoming, "incoming"))


def merge_stored_bars(spark: SparkSession, wh: Warehouse, incoming: DataFrame) -> None:
    """``merge_into_bars`` for bars that are stored already."""
    if months := parts_of(incoming, "bars"):
        wh.replace_parts(merge.upsert_bars(wh.read(spark, "bars", months), incoming), "bars", months)


def append_rejects(spark: SparkSession, wh: Warehouse, rejects: DataFrame) -> None:
    """Append rejects not yet recorded under their (file, row) key."""
    wh.append(rejects.join(wh.read(spark, "rejects").select(*ROW_KEY), ROW_KEY, "left_anti"), "rejects")


def record_mark(spark: SparkSession, wh: Warehouse) -> None:
    """Append the latest stored trade date as a mark if it is new."""
    wh.append(merge.new_marks(wh.read(spark, "load_marks"), wh.read(spark, "bars").select("trade_date")), "load_marks")


def ingest_bars(spark: SparkSession, price_rows: DataFrame, price_files: DataFrame,
                wh: Warehouse, run_time: dt.datetime, reload_all: bool = False) -> DataFrame:
    """Load the price files the ledger does not list (all with
    ``reload_all``) and return the bars table after the run.

    All files of one run form one batch: a repeated key keeps the row of the
    greatest file name, then the lowest row index. Order of writes: bars,
    rejects, marks, then the ledger.
    """
    with Staging(spark, wh) as stage:
        ledger = wh.read(spark, "loaded_files")
        files = stage(files_to_load(price_rows, price_files, ledger, reload_all), "files")
        readable = files.filter(F.col("readable")).select("source_file")
        unreadable = files.filter(~F.col("readable")).select("source_file")

        # One name per file: broadcast after a size check rather than shuffling
        # the price rows by file name.
        rows = bar_rows(price_rows, price_files).join(merge.broadcast_if_small(readable),
                                                      "source_file", "left_semi")
        # One ranking pass yields both the winning bars and the rejected rows.
        ranked = stage(clean.ranked_rows(clean.cleaned_rows(rows)), "ranked")
        merge_stored_bars(spark, wh, clean.winners(ranked))

        when = F.lit(run_time).cast("timestamp")
        rejects = clean.ranked_rejects(ranked, when).unionByName(clean.file_rejects(unreadable, when))
        append_rejects(spark, wh, rejects)
        record_mark(spark, wh)

        names = files.select("source_file")
        if reload_all:
            wh.write(names.distinct(), "loaded_files")
        else:
            wh.append(names.join(merge.clean_ledger(ledger), "source_file", "left_anti"), "loaded_files")
    return wh.read(spark, "bars")


def ingest_folder(spark: SparkSession, path: str, wh: Warehouse, run_time: dt.datetime,
                  reload_all: bool = False) -> DataFrame:
    """``ingest_bars`` for the headed CSV price files below ``path``.

    Files that the ledger lists are not opened. The ledger knows files by
    name, so files of one name in several folders load together, and count as
    unreadable only if none of them has a header.
    """
    loaded = None if reload_all else merge.clean_ledger(wh.read(spark, "loaded_files"))
    rows, files = read_price_tables(spark, path, loaded)
    with Staging(spark, wh) as stage:
        files = stage(files.groupBy("source_file").agg(F.max("header_line").alias("header_line")), "price-files")
        return ingest_bars(spark, stage(rows, "price-rows"), files, wh, run_time, reload_all)


def withdraw_file(spark: SparkSession, price_rows: DataFrame, price_files: DataFrame, wh: Warehouse,
                  file_name: str) -> DataFrame:
    """Take a loaded price file back out of the bars table and return what that
    changed: (symbol, trade_date, restored_from, old_close, new_close) for every
    bar that came from the file.

    Each such bar falls back to the best row of the other files in the ledger,
    or goes if they have none. Files take precedence as in a full reload. Only
    months with such bars are rewritten. The file's rejects go too, and last its
    name in the ledger, so that a corrected file of that name loads and a run
    that fails half-way can be repeated. A file that the ledger does not list
    changes nothing.
    """
    scratch_root(spark)
    with Staging(spark, wh) as stage:
        ledger = stage(merge.clean_ledger(wh.read(spark, "loaded_files")), "ledger")
        own = F.col("source_file") == file_name
        loaded = merge.broadcast_if_small(ledger if not ledger.filter(own).isEmpty() else ledger.limit(0))
        rows = bar_rows(price_rows, price_files).join(loaded, "source_file", "left_semi")
        keys = stage(clean.dedupe_bars(clean.cleaned_rows(rows.filter(own))).select(*BAR_KEY).distinct(), "keys")
        bar = F.struct("source_file", *BAR_COLUMNS)
        others = F.when(~own, F.struct("source_file", -F.col("row_index")))
        days = merge.broadcast_if_small(keys.select("trade_date").distinct())
        versions = clean.rows_where(clean.cleaned_rows(clean.rows_of_days(rows, days)), F.col("error_reason").isNull(),
                                    [F.col("row_index"), bar.alias("bar")]).select("row_index", "bar.*")
        withdrawn = stage(versions.join(merge.broadcast_if_small(keys), BAR_KEY, "left_semi")
                          .groupBy(*BAR_KEY).agg(F.max("source_file").alias("source_file"), F.max_by(bar, others).alias("bar"))
                          .filter(own), "withdrawn")
        months = parts_of(withdrawn, "bars")
        stored = wh.read(spark, "bars", months)
        changes = (withdrawn.join(stored.select(*BAR_KEY, F.col("close").alias("old_close")), BAR_KEY, "left")
                   .select(*BAR_KEY, F.col("bar.source_file").alias("restored_from"), "old_close",
                           F.col("bar.close").alias("new_close")).checkpoint())
        if months:
            restored = withdrawn.filter("bar is not null").select("bar.*").select(*BAR_COLUMNS)
            wh.replace_parts(stored.join(withdrawn, BAR_KEY, "left_anti").unionByName(restored), "bars", months)
        wh.write(wh.read(spark, "rejects").filter(~own), "rejects")
        wh.write(ledger.filter(~own), "loaded_files")
    return changes


def legacy_load_bars(spark: SparkSession, price_rows: DataFrame, price_files: DataFrame,
                     wh: Warehouse, run_time: dt.datetime) -> DataFrame:
    """The older loader: no date backfill, no de-duplication; appends every
    surviving row under the long column names, logs rejects, unreadable files
    and counts. Returns the long table after the run."""
    when = F.lit(run_time).cast("timestamp")
    with Staging(spark, wh) as stage:
        cleaned = stage(clean.cleaned_rows(bar_rows(price_rows, price_files), backfill=False), "legacy-cleaned")
        wh.append(clean.legacy_rows(cleaned), "long_bars")
        append_rejects(spark, wh, clean.legacy_rejects(cleaned, when)
                       .unionByName(clean.file_rejects(unreadable_files(price_files), when)))
        wh.append(clean.legacy_summary(cleaned), "load_counts")
    return wh.read(spark, "long_bars")
