"""Column lists and declared schemas of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 fields of a daily price file, in the order of the standard header.
PRICE_FIELDS = [
    "symbol", "series", "open", "high", "low", "close", "last", "prevclose",
    "tottrdqty", "tottrdval", "timestamp", "totaltrades", "isin",
]
# Fields parsed as numbers; counts become bigint, the rest double.
PRICE_COLUMNS = ["open", "high", "low", "close", "last", "prevclose"]
DOUBLE_FIELDS = PRICE_COLUMNS + ["tottrdval"]
COUNT_FIELDS = ["tottrdqty", "totaltrades"]
NUMERIC_FIELDS = ["open", "high", "low", "close", "last", "prevclose",
                  "tottrdqty", "tottrdval", "totaltrades"]

BAR_KEY = ["symbol", "trade_date"]
ROW_KEY = ["source_file", "row_index"]
ACTION_KEY = ["symbol", "exec_date", "action_type"]

RAW_ROWS = T.StructType(
    [T.StructField("source_file", T.StringType()),
     T.StructField("row_index", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in PRICE_FIELDS]
)

BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("last", T.DoubleType()),
    T.StructField("prevclose", T.DoubleType()),
    T.StructField("tottrdqty", T.LongType()),
    T.StructField("tottrdval", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("totaltrades", T.LongType()),
    T.StructField("isin", T.StringType()),
    T.StructField("trade_date", T.DateType()),
])
BAR_COLUMNS = BARS.fieldNames()
UNIVERSE_BAR_COLUMNS = [c for c in BAR_COLUMNS if c != "timestamp"]

LONG_NAMES = [
    ("symbol", "symbol"), ("series", "series"), ("open", "open_price"),
    ("high", "high_price"), ("low", "low_price"), ("close", "close_price"),
    ("last", "last_price"), ("prevclose", "prev_close"),
    ("tottrdqty", "total_traded_qty"), ("tottrdval", "total_traded_val"),
    ("trade_date", "trade_date"), ("totaltrades", "total_trades"),
    ("isin", "isin"),
]

REJECTS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("row_index", T.LongType()),
    T.StructField("error_reason", T.StringType()),
    T.StructField("raw_timestamp", T.StringType()),
    T.StructField("raw_row_json", T.StringType()),
    T.StructField("execution_timestamp", T.TimestampType()),
])

ACTION_LOG = T.StructType([
    T.StructField("log_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exec_date", T.DateType()),
    T.StructField("action_type", T.StringType()),
    T.StructField("action_details", T.StringType()),
    T.StructField("adjustment_factor", T.DoubleType()),
    T.StructField("applied_timestamp", T.TimestampType()),
])

ACTIONS = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("row_index", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("exec_date", T.DateType()),
    T.StructField("action_type", T.StringType()),
    T.StructField("action_details", T.StringType()),
    T.StructField("adjustment_factor", T.DoubleType()),
])

PENDING_ACTIONS = T.StructType(
    ACTIONS.fields + [T.StructField("action_order", T.IntegerType())]
)

UNIVERSE = T.StructType([T.StructField("symbol", T.StringType())])
LOAD_MARKS = T.StructType([T.StructField("last_crawled_date", T.DateType())])
LEDGER = T.StructType([T.StructField("source_file", T.StringType())])

# Rolling-extreme horizons in weeks, as refreshed by default.
DEFAULT_HORIZONS = (4, 12, 24, 52)


def extreme_columns(weeks: int) -> list[str]:
    return [f"week_high_{weeks}", f"week_high_{weeks}_date",
            f"week_low_{weeks}", f"week_low_{weeks}_date"]


def indicator_columns(horizons=DEFAULT_HORIZONS) -> list[str]:
    out: list[str] = []
    for n in horizons:
        out += extreme_columns(n)
    return out
