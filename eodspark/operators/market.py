"""Measures of trend per symbol, and of the whole market or an index per day.

Inputs are back-adjusted bars, at most one per symbol and trade date, so all
per-symbol steps see a group bounded by the length of the history. Two prices
count as equal if they differ by at most ``TOLERANCE`` of the larger one:
adjustment leaves such differences behind.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodspark.functions.text import strip_ws
from eodspark.operators.merge import broadcast_if_small
from eodspark.schemas import BAR_KEY

TOLERANCE = 1e-9
# Bars behind the smoothed measures, and those of the two moving averages.
SMOOTHED, AVERAGED = 14, (50, 200)


def above(a: Column, b: Column) -> Column:
    """Whether ``a`` is larger than ``b`` by more than the tolerance."""
    return a - b > TOLERANCE * F.greatest(F.abs(a), F.abs(b))


def _smoothed(values: np.ndarray) -> np.ndarray:
    """Per bar, the mean of the first ``SMOOTHED`` values, from which each later
    one moves a ``SMOOTHED``-th of the way to the bar's value. The first bar
    has no value."""
    found = np.full(len(values), np.nan)
    if len(values) > SMOOTHED:
        later = np.append(values[1:SMOOTHED + 1].mean(), values[SMOOTHED + 1:])
        found[SMOOTHED:] = pd.Series(later).ewm(alpha=1 / SMOOTHED, adjust=False).mean()
    return found


def _average(values: np.ndarray, bars: int) -> np.ndarray:
    """Mean of each value and those before it, ``bars`` in all, added up from
    the earliest on. There is none before that many values."""
    found = np.full(len(values), np.nan)
    if len(values) >= bars:
        total = np.zeros(len(values) - bars + 1)
        for first in range(bars):
            total += values[first:first + len(total)]
        found[bars - 1:] = total / bars
    return found


def _trend(bars: pd.DataFrame) -> pd.DataFrame:
    """One symbol's bars with all measures of trend."""
    bars = bars.sort_values("trade_date", ignore_index=True)
    close = bars["close"].to_numpy()
    prior = np.append(np.nan, close[:-1])
    change = close - prior
    change[np.abs(change) <= TOLERANCE * np.maximum(np.abs(close), np.abs(prior))] = 0
    gain, loss = _smoothed(np.maximum(change, 0)), _smoothed(np.maximum(-change, 0))
    moved = gain + loss
    moved[moved == 0] = np.nan
    reach = np.maximum(bars["high"], prior) - np.minimum(bars["low"], prior)
    averages = {f"sma_{n}": _average(close, n) for n in AVERAGED}
    return bars.drop(columns=["high", "low"]).assign(**averages, rsi_14=100 * gain / moved, atr_14=_smoothed(reach.to_numpy()))


def trend_indicators(adjusted: DataFrame) -> DataFrame:
    """Moving averages, relative strength index and average true range of every
    bar that has a high, a low and a close; null until there are enough bars.

    Smoothing refers to its own previous value, which no window can, and a window
    would add up the bars of an average anew for every bar. So both run per
    symbol in numpy and pandas.
    """
    known = adjusted.filter("high is not null and low is not null and close is not null")
    return (known.select(*BAR_KEY, "high", "low", "close").groupBy("symbol")
            .applyInPandas(_trend, "symbol string, trade_date date, close double, sma_50 double, sma_200 double, "
                                   "rsi_14 double, atr_14 double"))


def market_breadth(adjusted: DataFrame, weeks: int = 52) -> DataFrame:
    """Per trading day, how many closes rose, fell or stayed against the
    symbol's previous close, and how many highs are above, or below, every
    other high of the symbol's last ``weeks`` weeks."""
    day = F.unix_date("trade_date")
    by_day = Window.partitionBy("symbol").orderBy(day)
    others = by_day.rangeBetween(-7 * weeks, -1)
    compared = adjusted.select(
        "trade_date", "high", "close",
        F.last("close", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("prior"),
        F.max("high").over(others).alias("top"), F.min("high").over(others).alias("bottom"))
    close, prior, high = F.col("close"), F.col("prior"), F.col("high")
    return compared.groupBy("trade_date").agg(
        F.count("*").alias("bars"),
        F.count_if(above(close, prior)).alias("advances"), F.count_if(above(prior, close)).alias("declines"),
        F.count_if(~above(close, prior) & ~above(prior, close)).alias("unchanged"),
        F.count_if(above(high, F.col("top"))).alias("new_highs"),
        F.count_if(above(F.col("bottom"), high)).alias("new_lows"))


def members_since(index_members: DataFrame) -> DataFrame:
    """(index_code, symbol, since): the day from which a symbol is a member,
    null for one that has been from the start."""
    undated = F.bool_or(F.col("added_on").isNull())
    return (index_members.withColumn("symbol", F.upper(strip_ws(F.col("symbol")))).filter("symbol <> ''")
            .groupBy("index_code", "symbol").agg(F.when(~undated, F.min("added_on")).alias("since")))


def index_levels(adjusted: DataFrame, members: DataFrame) -> DataFrame:
    """Daily mean return of each index's members at the time, and the level
    that 100 at the start has grown to.

    Returns are averaged within each task before the shuffle. The level's window
    holds one row per trading day of an index.
    """
    by_day = Window.partitionBy("symbol").orderBy("trade_date")
    gains = (adjusted.filter("close <> 0")
             .select(*BAR_KEY, (F.col("close") / F.lag("close").over(by_day) - 1).alias("gain"))
             .filter("gain is not null"))
    so_far = Window.partitionBy("index_code").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return (gains.join(broadcast_if_small(members), "symbol").filter("since is null or trade_date >= since")
            .groupBy("index_code", "trade_date").agg(F.count("*").alias("members"), F.avg("gain").alias("mean_return"))
            .withColumn("level", 100 * F.product(1 + F.col("mean_return")).over(so_far)))
