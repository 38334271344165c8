"""Gaps in symbols' bar histories, to flag missing data before indicators run.

The market calendar is every trade date on which any symbol has a bar. A
gap is a run of calendar days with no bar for a symbol, between two of its
bars; days before a symbol's first bar or after its last are not gaps
(listings and delistings). Each gap is one row, however long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodspark.operators.merge import broadcast_if_small


def trading_calendar(bars: DataFrame) -> DataFrame:
    """Distinct trade dates numbered 1, 2, ... in date order.

    The numbering runs in one task over the distinct dates only, which
    number about 250 a year whatever the data volume.
    """
    dates = bars.select("trade_date").distinct()
    return dates.withColumn("day_number", F.row_number().over(Window.orderBy("trade_date")))


def history_gaps(bars: DataFrame) -> DataFrame:
    """One row per gap: ``symbol``, ``last_bar_date`` before the gap,
    ``next_bar_date`` after it, the first and last missing trading days and
    ``missing_days``.

    Bars are shuffled once by symbol; a symbol holds one bar per trading day,
    so its group is bounded by the length of the history.
    """
    calendar = broadcast_if_small(trading_calendar(bars))
    numbered = bars.select("symbol", "trade_date").join(calendar, "trade_date")
    w = Window.partitionBy("symbol").orderBy("trade_date")
    runs = numbered.select(
        "symbol", F.col("trade_date").alias("last_bar_date"), "day_number",
        F.lead("trade_date").over(w).alias("next_bar_date"),
        F.lead("day_number").over(w).alias("next_day_number"))
    gaps = runs.filter(F.col("next_day_number") - F.col("day_number") > 1)
    first = calendar.select(F.col("day_number").alias("_first_n"),
                            F.col("trade_date").alias("first_missing_date"))
    last = calendar.select(F.col("day_number").alias("_last_n"),
                           F.col("trade_date").alias("last_missing_date"))
    return (gaps
            .join(first, F.col("_first_n") == F.col("day_number") + 1)
            .join(last, F.col("_last_n") == F.col("next_day_number") - 1)
            .select("symbol", "last_bar_date", "next_bar_date", "first_missing_date",
                    "last_missing_date",
                    (F.col("next_day_number") - F.col("day_number") - 1).cast("int")
                    .alias("missing_days")))
