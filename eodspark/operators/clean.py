"""Cleaning of delivered price rows into daily bars.

The steps follow one another as columns of a single projection, so a whole
file set is cleaned in one scan stage: normalise text, parse numbers, fill a
missing trade-date text from a dated file name, parse the trade date, then
classify the row. Only the de-duplication needs a shuffle, and it ranks rows
by ``(symbol, trade_date)``, so no single file or symbol ends up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodspark.functions.dates import as_file_date_text, date_from_file_name, parse_trade_date
from eodspark.functions.numbers import lenient_double, lenient_long
from eodspark.functions.text import ends_with_csv, normalize_field, strip_ws
from eodspark.session import keep_methods_compilable
from eodspark.schemas import (
    BAR_COLUMNS, COUNT_FIELDS, DOUBLE_FIELDS, LONG_NAMES, NUMERIC_FIELDS,
    PRICE_FIELDS, ROW_KEY,
)

# Expected header names of a price file, in their standard order.
EXPECTED_HEADER = [c.upper() for c in PRICE_FIELDS]

MISSING_PK = "MISSING_PK"
MISSING_SYMBOL = "MISSING_SYMBOL"
INVALID_DATE = "INVALID_DATE"
CSV_READ_ERROR = "CSV_READ_ERROR"


# --- column-level steps -----------------------------------------------------

def normalized_fields(raw: DataFrame) -> list[Column]:
    """The 13 fields stripped, upper-cased (timestamp only stripped), with
    empty and ``NAN`` values as null."""
    return [normalize_field(F.col(c), upper=(c != "timestamp")).alias(c)
            for c in PRICE_FIELDS]


def backfilled_timestamp(timestamp: Column, source_file: Column) -> Column:
    """Keep a present date text; fill a missing one from a dated file name."""
    return F.coalesce(timestamp, as_file_date_text(date_from_file_name(source_file)))


def error_reason(symbol: Column, timestamp: Column, trade_date: Column) -> Column:
    """``MISSING_PK`` for a missing symbol or date text, ``INVALID_DATE`` for
    unparseable text, pipe-joined when both apply; null for a valid row."""
    missing = symbol.isNull() | timestamp.isNull()
    invalid = timestamp.isNotNull() & trade_date.isNull()
    reason = F.concat_ws("|", F.when(missing, F.lit(MISSING_PK)),
                         F.when(invalid, F.lit(INVALID_DATE)))
    return F.when(missing | invalid, reason)


# --- row-level operators ----------------------------------------------------

def normalize_strings(raw: DataFrame) -> DataFrame:
    return raw.select(*ROW_KEY, *normalized_fields(raw))


def coerce_numerics(normalized: DataFrame) -> DataFrame:
    cols = [(lenient_long if c in COUNT_FIELDS else lenient_double)(F.col(c)).alias(c)
            for c in NUMERIC_FIELDS]
    return normalized.select(*ROW_KEY, *cols)


def backfill_dates(normalized: DataFrame) -> DataFrame:
    return normalized.select(
        *ROW_KEY,
        backfilled_timestamp(F.col("timestamp"), F.col("source_file")).alias("timestamp"))


def cleaned_rows(raw: DataFrame, backfill: bool = True) -> DataFrame:
    """Every raw row with typed fields, trade date and rejection reason.

    Columns: ``source_file, row_index``, the 13 fields typed as in the bars
    table (timestamp as cleaned text), ``trade_date``, ``error_reason``, and
    the raw ``raw_timestamp`` and ``raw_row_json`` kept for the reject table.
    Unused columns are pruned by the optimizer.
    """
    keep_methods_compilable(raw.sparkSession)
    # Numbers are parsed from the raw text: missing values are no numbers either.
    norm = {c: F.col(c) if c in NUMERIC_FIELDS else normalize_field(F.col(c), upper=(c != "timestamp"))
            for c in PRICE_FIELDS}
    ts = norm["timestamp"]
    if backfill:
        ts = backfilled_timestamp(ts, F.col("source_file"))
    typed = {}
    for c in PRICE_FIELDS:
        if c in COUNT_FIELDS:
            typed[c] = lenient_long(norm[c])
        elif c in DOUBLE_FIELDS:
            typed[c] = lenient_double(norm[c])
        elif c == "timestamp":
            typed[c] = ts
        else:
            typed[c] = norm[c]
    staged = raw.select(
        *ROW_KEY,
        *[typed[c].alias(c) for c in PRICE_FIELDS],
        F.struct(*[F.col(c) for c in PRICE_FIELDS]).alias("_raw"),
    )
    with_date = staged.withColumn("trade_date", parse_trade_date(F.col("timestamp")))
    reason = with_date.withColumn(
        "error_reason",
        error_reason(F.col("symbol"), F.col("timestamp"), F.col("trade_date")))
    # Raw values are only kept (and only serialised) for rejected rows.
    rejected = F.col("error_reason").isNotNull()
    return reason.select(
        *[c for c in reason.columns if c != "_raw"],
        F.when(rejected, F.col("_raw.timestamp")).alias("raw_timestamp"),
        F.when(rejected, F.to_json(F.col("_raw"), {"ignoreNullFields": "false"})).alias("raw_row_json"))


def rows_of_days(raw: DataFrame, days: DataFrame) -> DataFrame:
    """Raw rows whose trade date is in ``days``. Nothing but the date is parsed,
    so that the other steps of cleaning can be kept to these rows."""
    text = backfilled_timestamp(normalize_field(F.col("timestamp"), upper=False), F.col("source_file"))
    dated = raw.withColumn("_text", text).withColumn("trade_date", parse_trade_date(F.col("_text")))
    return (rows_where(dated, F.col("trade_date").isNotNull(), [F.col(c) for c in ("trade_date", *raw.columns)])
            .join(days, "trade_date", "left_semi").select(*raw.columns))


def validate_keys(cleaned: DataFrame) -> DataFrame:
    return cleaned.select(*ROW_KEY, "error_reason")


def valid_rows(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("error_reason").isNull())


def dedupe_bars(cleaned: DataFrame) -> DataFrame:
    """Within each file, the lowest ``row_index`` per (symbol, trade_date).

    Invalid rows are grouped under their own ``row_index`` and dropped after
    the aggregation (see ``_rank_key``).
    """
    valid = F.col("error_reason").isNull()
    return (cleaned
            .groupBy("source_file", _rank_key(valid).alias("_key"), "trade_date",
                     valid.alias("_valid"))
            .agg(F.min("row_index").alias("row_index"))
            .filter(F.col("_valid"))
            .select("source_file", "row_index", F.col("_key").alias("symbol"), "trade_date"))


def _rank_key(valid: Column) -> Column:
    """Ranking key: the symbol for valid rows, a per-row key otherwise.

    Invalid rows travel through the ranking as singleton groups and are
    dropped after it. Filtering them first would let the optimizer inline
    the whole date parser into the filter and evaluate it twice per row.
    """
    return F.when(valid, F.col("symbol")).otherwise(
        F.concat_ws("/", F.col("source_file"), F.col("row_index").cast("string")))


def ranked_rows(cleaned: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Each bar's winning row plus every rejected row, in one shuffle.

    Valid rows are ranked per (symbol, trade_date): the greatest
    ``source_file`` wins, then the lowest ``row_index``; within one file that
    is the file's first row for the key, so the within-file and across-file
    rules collapse into one ranking. ``order`` may give another precedence
    (a list of sort columns). Rejected rows rank alone and all survive.

    The ranking shuffles on (symbol, trade_date): a key holds at most one
    row per delivered file, so no task receives an unbounded group, however
    large a single file (such as a history restatement) is.
    """
    if order is None:
        order = [F.col("source_file").desc(), F.col("row_index").asc()]
    valid = F.col("error_reason").isNull()
    # Spark would otherwise sort all rows once more before they move, which takes
    # memory for every row of a task's share of the files and drops few of them.
    keyed = cleaned.withColumn("_key", _rank_key(valid)).repartition("_key", "trade_date")
    w = Window.partitionBy("_key", "trade_date").orderBy(*order)
    return (keyed.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_key", "_rank"))


def latest_file_wins(cleaned: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """One bar per (symbol, trade_date) from valid rows (see ``ranked_rows``)."""
    return winners(ranked_rows(cleaned, order))


def winners(ranked: DataFrame) -> DataFrame:
    return ranked.filter(F.col("error_reason").isNull()).select(*BAR_COLUMNS)


def clean_bars(raw: DataFrame) -> DataFrame:
    """Cleaned daily bars, one per (symbol, trade_date), from raw rows."""
    return latest_file_wins(cleaned_rows(raw))


# --- rejects, counts, projections -------------------------------------------

def rows_where(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """``columns`` of the rows meeting ``condition``, without a Filter node.

    A plain filter on a cleaned column would be pushed below the cleaning
    projection, copying the date parser into the predicate and running it
    twice per row. Exploding a zero-or-one element list selects the same
    rows while every expression is still computed once.
    """
    picked = F.explode_outer(F.when(condition, F.array(F.struct(*columns))))
    return (df.select(picked.alias("_picked"))
            .filter(F.col("_picked").isNotNull())
            .select("_picked.*"))


def _reject_columns(run_time: Column) -> list[Column]:
    return [F.col(c) for c in ROW_KEY] + [
        F.col("error_reason"), F.col("raw_timestamp"), F.col("raw_row_json"),
        run_time.cast("timestamp").alias("execution_timestamp")]


def row_rejects(cleaned: DataFrame, run_time: Column) -> DataFrame:
    """Rejected rows with their raw values, straight from cleaned rows."""
    return rows_where(cleaned, F.col("error_reason").isNotNull(), _reject_columns(run_time))


def ranked_rejects(ranked: DataFrame, run_time: Column) -> DataFrame:
    """Rejected rows taken from ``ranked_rows`` output."""
    return ranked.filter(F.col("error_reason").isNotNull()).select(*_reject_columns(run_time))


def file_rejects(unreadable: DataFrame, run_time: Column) -> DataFrame:
    """One ``CSV_READ_ERROR`` row per unreadable file, ``row_index`` -1."""
    return unreadable.select(
        "source_file",
        F.lit(-1).cast("bigint").alias("row_index"),
        F.lit(CSV_READ_ERROR).alias("error_reason"),
        F.lit(None).cast("string").alias("raw_timestamp"),
        F.lit(None).cast("string").alias("raw_row_json"),
        run_time.cast("timestamp").alias("execution_timestamp"))


def reject_records(cleaned: DataFrame, unreadable: DataFrame, run_time: Column) -> DataFrame:
    return row_rejects(cleaned, run_time).unionByName(file_rejects(unreadable, run_time))


def reject_counts(cleaned: DataFrame, unreadable: DataFrame) -> DataFrame:
    """Rejected rows per reason and file, per reason, and in total.

    Rejected rows are counted per (reason, file) within each task before
    anything moves, so the shuffle carries one partial count per task, reason
    and file. An unreadable file counts once as ``CSV_READ_ERROR``. A row
    with a null ``source_file`` is the total of its reason; the row with both
    null is the total of all rejects.
    """
    rejected = rows_where(cleaned, F.col("error_reason").isNotNull(),
                           [F.col("source_file"), F.col("error_reason")])
    per_file = rejected.groupBy("error_reason", "source_file").agg(F.count(F.lit(1)).alias("n"))
    files = unreadable.select(F.lit(CSV_READ_ERROR).alias("error_reason"), "source_file",
                              F.lit(1).cast("bigint").alias("n"))
    return (per_file.unionByName(files)
            .rollup("error_reason", "source_file")
            .agg(F.sum("n").cast("bigint").alias("rejected_rows")))


def load_summary(cleaned: DataFrame) -> DataFrame:
    """Rows read, kept, rejected and dropped as repeats, per file and total.

    The first aggregation collapses each (file, symbol, date) group to a
    count map-side; the per-file rollup then works on small partial results.
    """
    valid = F.col("error_reason").isNull()
    groups = (cleaned
              .groupBy("source_file", "symbol", "trade_date", valid.alias("valid"))
              .agg(F.count(F.lit(1)).alias("n")))
    per_file = groups.select(
        "source_file",
        F.col("n"),
        F.when(~F.col("valid"), F.col("n")).otherwise(0).alias("rejected"),
        F.when(F.col("valid"), F.col("n") - 1).otherwise(0).alias("duplicate"))
    summary = (per_file.rollup("source_file")
               .agg(F.sum("n").alias("rows_read"),
                    F.sum("rejected").alias("rows_rejected"),
                    F.sum("duplicate").alias("rows_duplicate")))
    return summary.select(
        "source_file",
        F.col("rows_read").cast("bigint").alias("rows_read"),
        (F.col("rows_read") - F.col("rows_rejected") - F.col("rows_duplicate"))
        .cast("bigint").alias("rows_kept"),
        F.col("rows_rejected").cast("bigint").alias("rows_rejected"),
        F.col("rows_duplicate").cast("bigint").alias("rows_duplicate"))


def to_long_names(bars: DataFrame) -> DataFrame:
    """Bars under the older descriptive column names, without the date text."""
    return bars.select(*[F.col(short).alias(long) for short, long in LONG_NAMES])


def legacy_rows(cleaned_without_backfill: DataFrame) -> DataFrame:
    """Rows kept by the older loader: symbol and parsed date present; no
    de-duplication."""
    kept = F.col("symbol").isNotNull() & F.col("trade_date").isNotNull()
    return rows_where(cleaned_without_backfill, kept,
                       [F.col(short).alias(long) for short, long in LONG_NAMES])


def legacy_rejects(cleaned_without_backfill: DataFrame, run_time: Column) -> DataFrame:
    missing_symbol = F.col("symbol").isNull()
    missing_date = F.col("trade_date").isNull()
    reason = F.concat_ws("|", F.when(missing_symbol, F.lit(MISSING_SYMBOL)),
                         F.when(missing_date, F.lit(INVALID_DATE)))
    return rows_where(cleaned_without_backfill, missing_symbol | missing_date,
                       [F.col(c) for c in ROW_KEY] + [
                           reason.alias("error_reason"), F.col("raw_timestamp"),
                           F.col("raw_row_json"),
                           run_time.cast("timestamp").alias("execution_timestamp")])


def legacy_summary(cleaned_without_backfill: DataFrame) -> DataFrame:
    kept = F.col("symbol").isNotNull() & F.col("trade_date").isNotNull()
    return (cleaned_without_backfill
            .rollup("source_file")
            .agg(F.count(F.lit(1)).alias("rows_read"),
                 F.count_if(kept).alias("rows_kept"),
                 F.count_if(~kept).alias("rows_rejected")))


def conform_columns(price_files: DataFrame) -> DataFrame:
    """Header check of each readable ``.csv`` file.

    ``missing_columns`` lists expected names absent from the header in the
    standard order; ``extra_columns`` lists unexpected header names in header
    order, each once. Case, padding, order and empty names do not matter.
    """
    expected = F.array(*[F.lit(c) for c in EXPECTED_HEADER])
    names = F.filter(
        F.transform(F.split(F.col("header_line"), ","), lambda x: F.upper(strip_ws(x))),
        lambda x: x != "")
    files = price_files.filter(ends_with_csv(F.col("source_file"))
                               & F.col("header_line").isNotNull())
    return files.select(
        "source_file",
        F.filter(expected, lambda e: ~F.array_contains(names, e)).alias("missing_columns"),
        F.array_distinct(F.filter(names, lambda n: ~F.array_contains(expected, n)))
        .alias("extra_columns"))
