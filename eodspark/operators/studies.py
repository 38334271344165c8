"""Studies over the bar history: weekly bars, leftover price jumps, total
returns, a replay of the near-high screen, and corrections between files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodspark.functions.announcements import DIVIDEND_AMOUNT, all_matches
from eodspark.operators import actions
from eodspark.operators.clean import rows_where
from eodspark.operators.indicators import with_extremes
from eodspark.operators.merge import broadcast_if_small
from eodspark.schemas import BAR_KEY, NUMERIC_FIELDS

# Ratios this close to a limit count as equal to it.
TOLERANCE = 1e-9
# Days after which the replayed screen's picks are sold.
HOLDING_DAYS = 28


def weekly_bars(bars: DataFrame) -> DataFrame:
    """One bar per symbol and week, Monday to Sunday, that has a daily bar.

    Nulls are passed over: the open is that of the earliest day with one, the
    close that of the latest. Daily bars are condensed within each task before
    the shuffle.
    """
    def day_with(price: str) -> Column:
        return F.when(F.col(price).isNotNull(), F.col("trade_date"))

    return (bars.groupBy("symbol", F.trunc("trade_date", "week").alias("week_start"))
            .agg(F.min_by("open", day_with("open")).alias("open"), F.max("high").alias("high"),
                 F.min("low").alias("low"), F.max_by("close", day_with("close")).alias("close"),
                 *(F.sum(c).alias(c) for c in ("tottrdqty", "tottrdval", "totaltrades")),
                 F.count("*").alias("trading_days")))


def _types_by_symbol(found: DataFrame, name: str) -> DataFrame:
    """The dated action types of each symbol as one list, which is bounded by
    the symbol's distinct actions."""
    return found.groupBy("symbol").agg(F.collect_set(F.struct("exec_date", "action_type")).alias(name))


def _types_between(name: str) -> Column:
    """Action types after the prior bar, up to the bar itself."""
    within = F.filter(name, lambda a: (a["exec_date"] > F.col("prior_trade_date"))
                      & (a["exec_date"] <= F.col("trade_date")))
    types = F.array_sort(F.array_distinct(F.transform(within, lambda a: a["action_type"])))
    return F.coalesce(types, F.array().cast("array<string>")).alias(name)


def price_jumps(adjusted: DataFrame, action_log: DataFrame, pending: DataFrame, limit: float = 0.2) -> DataFrame:
    """Closes of ``adjusted`` bars that differ from the symbol's previous close
    by more than ``limit``, with the types of logged and pending actions that
    fall between the two. Bars without a close, or with a zero, are left out.
    """
    by_day = Window.partitionBy("symbol").orderBy("trade_date")
    ratio = F.col("close") / F.col("prior_close")
    jumps = (adjusted.filter("close <> 0").select(*BAR_KEY, "close")
             .withColumn("prior_trade_date", F.lag("trade_date").over(by_day))
             .withColumn("prior_close", F.lag("close").over(by_day))
             .withColumn("ratio", ratio)
             .filter(F.abs(F.col("ratio") - 1) > limit + TOLERANCE))
    return (jumps.join(_types_by_symbol(action_log, "logged_types"), "symbol", "left")
            .join(_types_by_symbol(pending, "pending_types"), "symbol", "left")
            .select(*BAR_KEY, "prior_trade_date", "prior_close", "close", "ratio",
                    _types_between("logged_types"), _types_between("pending_types")))


def dividend_factors(parsed: DataFrame, bars: DataFrame) -> DataFrame:
    """(symbol, exec_date, factor): the share of the prior close that is left
    after the day's dividends, 1 without a prior close above them.

    Announcements that repeat a symbol, date and amount count once.
    """
    amounts = F.transform(all_matches(F.col("purpose"), DIVIDEND_AMOUNT, 1), lambda a: a.cast("double"))
    # Rounded so that equal amounts added in another order are still equal.
    paid = F.round(F.aggregate(amounts, F.lit(0.0), lambda total, a: total + a), 6)
    dividends = (parsed.select("symbol", "exec_date", paid.alias("paid")).filter("paid > 0").distinct()
                 .groupBy("symbol", "exec_date").agg(F.sum("paid").alias("paid")))
    left = F.when(F.col("prior_close") > F.col("paid"), 1 - F.col("paid") / F.col("prior_close"))
    return (actions.with_prior_close(dividends, bars)
            .select("symbol", "exec_date", F.coalesce(left, F.lit(1.0)).alias("factor")))


def total_return_prices(bars: DataFrame, action_log: DataFrame, parsed: DataFrame) -> DataFrame:
    """Raw close, close adjusted for logged actions, and that close adjusted
    for later dividends as well, for every bar. ``bars`` are read twice."""
    adjusted = actions.with_cumulative_factor(bars.select(*BAR_KEY, "close"), action_log, "_logged")
    both = actions.with_later_product(adjusted, dividend_factors(parsed, bars), "dividend_factor")
    close = F.col("close") * F.col("_logged")
    return both.select(*BAR_KEY, "close", close.alias("adjusted_close"), "dividend_factor",
                       (close * F.col("dividend_factor")).alias("total_return_close"))


def near_high_backtest(adjusted: DataFrame, members: DataFrame, threshold: float = 0.95) -> DataFrame:
    """The near-high screen on every past day, for every index in ``members``
    (index_code, symbol), with the mean return of its picks and of all members
    until the first close at least ``HOLDING_DAYS`` later.

    Highs and exits share one shuffle and sort by symbol.
    """
    day = F.unix_date("trade_date")
    later = (Window.partitionBy("symbol").orderBy(day.desc())
             .rangeBetween(Window.unboundedPreceding, -HOLDING_DAYS))
    # Days run backwards, so the last close seen is the earliest of the later ones.
    exit_close = F.last("close", ignorenulls=True).over(later)
    judged = (with_extremes(adjusted.select(*BAR_KEY, "high", "close", exit_close.alias("exit")), horizons=(52,))
              .select(*BAR_KEY,
                      (F.try_divide("close", "week_high_52") > threshold + TOLERANCE).alias("pick"),
                      (F.try_divide("exit", "close") - 1).alias("gain")))
    return (judged.join(broadcast_if_small(members), "symbol").groupBy("index_code", "trade_date")
            .agg(F.count("*").alias("members"), F.count_if("pick").alias("picks"),
                 F.avg(F.when(F.col("pick"), F.col("gain"))).alias("pick_return"),
                 F.avg("gain").alias("universe_return")))


def bar_changes(cleaned: DataFrame, price_files: DataFrame) -> DataFrame:
    """Every figure that a later file changed in a bar delivered before.

    A file's version of a bar is its first valid row for the symbol and day.
    Versions follow each other by arrival, files without an arrival first, then
    by name. Finding and comparing them takes one shuffle, by symbol and day,
    where a group holds a few rows per file at most.
    """
    arrivals = broadcast_if_small(price_files.select("source_file", "arrived_at"))
    versions = Window.partitionBy("symbol", "trade_date").orderBy("arrived_at", "source_file", "row_index")
    figures = F.struct(*(F.col(c).cast("double").alias(c) for c in NUMERIC_FIELDS))
    valid = rows_where(cleaned, F.col("error_reason").isNull(),
                       [F.col("source_file"), F.col("row_index"), F.col("symbol"), F.col("trade_date"),
                        figures.alias("new")])
    compared = (valid.join(arrivals, "source_file", "left")
                .withColumn("earlier", F.lag("source_file").over(versions))
                .filter("earlier is null or earlier <> source_file")
                .withColumn("old_file", F.lag("source_file").over(versions))
                .withColumn("old", F.lag("new").over(versions))
                .filter("old_file is not null"))
    fields = F.array(*(F.struct(F.lit(c).alias("field"), F.col(f"old.{c}").alias("old_value"),
                                F.col(f"new.{c}").alias("new_value")) for c in NUMERIC_FIELDS))
    changed = F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    return (compared.select("symbol", "trade_date", F.col("source_file").alias("new_file"), "old_file",
                            F.explode(changed).alias("change"))
            .select("symbol", "trade_date", "new_file", "change.field", "old_file",
                    "change.old_value", "change.new_value"))
