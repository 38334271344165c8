"""Corporate actions: from announcement lines to back-adjusted prices.

Announcements are parsed into factors with column expressions over the whole
table. The one lookup they need, the prior close, is an as-of join written
as a union of bars and announcements with a running window per symbol, so
each symbol's history is scanned once in date order instead of once per
announcement. Guards against the audit log and approvals are joins.

Adjusted prices are never stored over raw bars: they are derived from the
raw bars and the audit log, so a rerun or a late-arriving old bar is
adjusted exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodspark.functions.announcements import (
    BONUS_MARKER, BONUS_RATIO, RIGHTS_LEG, RIGHTS_MARKER, RIGHTS_PRICE,
    RIGHTS_RATIO, SPLIT_MARKER, SPLIT_NEW, SPLIT_OLD, all_matches, first_match,
)
from eodspark.functions.dates import parse_ex_date
from eodspark.functions.numbers import format_decimal
from eodspark.functions.text import strip_ws
from eodspark.schemas import ACTION_KEY, ACTIONS, BAR_COLUMNS, PRICE_COLUMNS

ANNOUNCEMENT_KEY = ["source_file", "row_index", "symbol", "exec_date"]

# Products this close to 1 change no price and are not actions.
NEUTRAL_TOLERANCE = 1e-9
# The audit log keeps factors to six decimals.
LOGGED_PRECISION = 1e-6

NO_HISTORY, BLENDED, ZERO, SIMPLE = "no_history", "blended", "zero", "simple"


# --- reading ------------------------------------------------------------------

def read_announcements(lines: DataFrame) -> DataFrame:
    """Lines with all six leading fields; symbol trimmed and upper-cased.

    A line without field 5 (the ex-date) is short and dropped.
    """
    return (lines.filter(F.col("ex_date").isNotNull())
            .select("source_file", F.col("row_index").cast("bigint"),
                    F.upper(strip_ws(F.col("symbol"))).alias("symbol"),
                    "purpose", "ex_date"))


def parse_announcements(read: DataFrame) -> DataFrame:
    """Purpose trimmed and upper-cased; ex-date parsed as ``d-MON-yyyy``.

    Lines without a symbol or with any other date form are dropped. Future
    ex-dates stay; repeated lines stay as separate rows.
    """
    exec_date = parse_ex_date(strip_ws(F.col("ex_date")))
    return (read.select("source_file", "row_index", "symbol",
                        F.upper(strip_ws(F.col("purpose"))).alias("purpose"),
                        exec_date.alias("exec_date"))
            .filter(F.col("symbol").isNotNull() & (F.col("symbol") != "")
                    & F.col("exec_date").isNotNull()))


# --- prior close (as-of join) -----------------------------------------------

def with_prior_close(parsed: DataFrame, bars: DataFrame) -> DataFrame:
    """``parsed`` plus the close and date of each symbol's latest bar
    strictly before the ex-date.

    Bars and announcements are unioned and ordered per symbol by date, with
    an announcement placed before a bar of the same day; the running last
    bar seen is then the as-of match, however old. Both columns are null
    when no earlier bar exists. One shuffle by symbol; a symbol's group is
    bounded by its trading days and announcements.
    """
    extra = [c for c in parsed.columns if c not in ("symbol", "exec_date")]
    bar_points = bars.select(
        "symbol",
        F.col("trade_date").alias("_at"),
        F.lit(1).alias("_kind"),
        F.struct(F.col("trade_date").alias("trade_date"), F.col("close").alias("close")).alias("_bar"),
        *[F.lit(None).cast(parsed.schema[c].dataType).alias(c) for c in extra],
    )
    probes = parsed.select(
        "symbol",
        F.col("exec_date").alias("_at"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast("struct<trade_date:date,close:double>").alias("_bar"),
        *extra,
    )
    w = (Window.partitionBy("symbol").orderBy("_at", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = (bar_points.unionByName(probes)
               .withColumn("_prior", F.last("_bar", ignorenulls=True).over(w))
               .filter(F.col("_kind") == 0))
    return matched.select(
        *[F.col("_at").alias("exec_date") if c == "exec_date" else F.col(c) for c in parsed.columns],
        F.col("_prior.trade_date").alias("prior_trade_date"),
        F.col("_prior.close").alias("prior_close"))


def prior_close(parsed: DataFrame, bars: DataFrame) -> DataFrame:
    return with_prior_close(parsed, bars).select(
        "source_file", "row_index", "symbol", "exec_date", "prior_trade_date", "prior_close")


# --- factor parts -------------------------------------------------------------

def _split_cols(purpose: Column) -> dict[str, Column]:
    has = purpose.contains(SPLIT_MARKER)
    old = F.when(has, first_match(purpose, SPLIT_OLD).try_cast("double"))
    new = F.when(has, first_match(purpose, SPLIT_NEW).try_cast("double"))
    return {"split_old": old, "split_new": new,
            "split_factor": F.when(old != 0, F.try_divide(new, old))}


def _bonus_cols(purpose: Column) -> dict[str, Column]:
    has = purpose.contains(BONUS_MARKER) & purpose.rlike(BONUS_RATIO)
    new = F.when(has, F.regexp_extract(purpose, BONUS_RATIO, 1).try_cast("bigint"))
    old = F.when(has, F.regexp_extract(purpose, BONUS_RATIO, 2).try_cast("bigint"))
    total = old + new
    return {"bonus_new": new, "bonus_old": old,
            "bonus_factor": F.when(total != 0, old.cast("double") / total)}


def _rights_cols(purpose: Column, close: Column) -> dict[str, Column]:
    has = purpose.contains(RIGHTS_MARKER)
    ratio_found = purpose.rlike(RIGHTS_RATIO)
    new = F.when(has & ratio_found, F.regexp_extract(purpose, RIGHTS_RATIO, 1).try_cast("bigint"))
    old = F.when(has & ratio_found, F.regexp_extract(purpose, RIGHTS_RATIO, 2).try_cast("bigint"))
    price = F.when(has, first_match(purpose, RIGHTS_PRICE).try_cast("double"))
    status = (F.when(~has, F.lit(None).cast("string"))
              .when(close.isNull(), F.lit(NO_HISTORY))
              .when(new.isNull() | old.isNull() | price.isNull(), F.lit(BLENDED))
              .when((price == 0) | (close == 0) | ((old + new) == 0), F.lit(ZERO))
              .otherwise(F.lit(SIMPLE)))
    factor = F.when(status == SIMPLE,
                    (close * old + price * new) / ((old + new).cast("double") * close))
    return {"rights_new": new, "rights_old": old, "rights_price": price,
            "rights_status": status, "rights_factor": factor}


def _legs(purpose: Column) -> Column:
    news = all_matches(purpose, RIGHTS_LEG, 1)
    olds = all_matches(purpose, RIGHTS_LEG, 2)
    prices = all_matches(purpose, RIGHTS_LEG, 3)
    return F.transform(news, lambda n, i: F.struct(
        n.try_cast("bigint").alias("new_shares"),
        olds[i].try_cast("bigint").alias("old_shares"),
        prices[i].try_cast("double").alias("price")))


def blended_factor(legs: Column, close: Column) -> Column:
    """(C + sum r*P) / ((1 + sum r) * C) with r = new/old per leg.

    1.0 when C or any leg's old share count is zero; null without legs.
    """
    ratio = lambda leg: leg["new_shares"].cast("double") / leg["old_shares"]
    sum_r = F.aggregate(legs, F.lit(0.0), lambda acc, leg: acc + ratio(leg))
    sum_rp = F.aggregate(legs, F.lit(0.0), lambda acc, leg: acc + ratio(leg) * leg["price"])
    any_zero = F.exists(legs, lambda leg: leg["old_shares"] == 0)
    return (F.when(F.size(legs) == 0, F.lit(None).cast("double"))
            .when((close == 0) | any_zero, F.lit(1.0))
            .otherwise((close + sum_rp) / ((sum_r + 1.0) * close)))


def with_effect_markers(parsed: DataFrame) -> DataFrame:
    """Announcements naming a split, bonus or rights issue.

    Only these can yield a factor; dividends and other purposes are set
    aside before the prior-close lookup.
    """
    p = F.col("purpose")
    return parsed.filter(p.contains(SPLIT_MARKER) | p.contains(BONUS_MARKER)
                         | p.contains(RIGHTS_MARKER))


def action_parts(joined: DataFrame) -> DataFrame:
    """Every announcement (from ``with_prior_close``) with all factor parts."""
    p = F.col("purpose")
    close = F.col("prior_close")
    cols = {}
    cols.update(_split_cols(p))
    cols.update(_bonus_cols(p))
    cols.update(_rights_cols(p, close))
    staged = joined.select(*ANNOUNCEMENT_KEY, "purpose", "prior_trade_date", "prior_close",
                           *[v.alias(k) for k, v in cols.items()])
    is_blended = F.col("rights_status") == BLENDED
    legs = F.when(is_blended, _legs(p))
    return (staged.withColumn("legs", legs)
            .withColumn("blended_factor", F.when(is_blended, blended_factor(F.col("legs"), close))))


def split_factors(parsed: DataFrame) -> DataFrame:
    """Face-value split: new face value over old, from the purpose text."""
    cols = _split_cols(F.col("purpose"))
    return parsed.select(*ANNOUNCEMENT_KEY, *[v.alias(k) for k, v in cols.items()])


def bonus_factors(parsed: DataFrame) -> DataFrame:
    """Bonus issue: old shares over old plus new, from the purpose text."""
    cols = _bonus_cols(F.col("purpose"))
    return parsed.select(*ANNOUNCEMENT_KEY, *[v.alias(k) for k, v in cols.items()])


def rights_factors(parts: DataFrame) -> DataFrame:
    return (parts.filter(F.col("purpose").contains(RIGHTS_MARKER))
            .select(*ANNOUNCEMENT_KEY, "rights_new", "rights_old", "rights_price",
                    "prior_close", "rights_factor", "rights_status"))


def blended_rights_factors(parts: DataFrame) -> DataFrame:
    return (parts.filter(F.col("rights_status") == BLENDED)
            .select(*ANNOUNCEMENT_KEY,
                    F.coalesce(F.col("legs"), F.array().cast(
                        "array<struct<new_shares:bigint,old_shares:bigint,price:double>>")).alias("legs"),
                    "prior_close", "blended_factor"))


# --- combining ---------------------------------------------------------------

def _details(close_text: Column) -> list[Column]:
    leg_text = F.array_join(F.transform(F.col("legs"), lambda leg: F.concat(
        leg["new_shares"].cast("string"), F.lit(":"), leg["old_shares"].cast("string"),
        F.lit(" at "), format_decimal(leg["price"]))), ", ")
    based_on = F.concat(F.lit(" (based on close price "), close_text, F.lit(")"))
    return [
        F.when(F.col("split_factor").isNotNull(), F.concat(
            F.lit("Face Split: "), format_decimal(F.col("split_old")), F.lit(":"),
            format_decimal(F.col("split_new")))),
        F.when(F.col("bonus_factor").isNotNull(), F.concat(
            F.lit("Bonus: "), F.col("bonus_new").cast("string"), F.lit(":"),
            F.col("bonus_old").cast("string"))),
        F.when(F.col("rights_factor").isNotNull(), F.concat(
            F.lit("Rights: "), F.col("rights_new").cast("string"), F.lit(":"),
            F.col("rights_old").cast("string"), based_on)),
        F.when(F.col("blended_factor").isNotNull(), F.concat(
            F.lit("Blended Rights: "), leg_text, based_on)),
    ]


def combined_actions(parts: DataFrame) -> DataFrame:
    """Announcements that change prices, with factor, type and details.

    Dropped: a rights part without an earlier close or with a zero price,
    close or ratio (the whole announcement goes), a zero old face value or
    bonus ratio, no factor at all, a zero product, or a product within 1e-9
    of 1. Factors multiply in the order split, bonus, rights, blended.
    Keeps ``prior_trade_date`` for the history guard.
    """
    factors = ["split_factor", "bonus_factor", "rights_factor", "blended_factor"]
    names = ["Face Split", "Bonus", "Rights", "Blended Rights"]
    product = F.lit(1.0)
    for f in factors:
        product = product * F.coalesce(F.col(f), F.lit(1.0))
    present = F.lit(False)
    for f in factors:
        present = present | F.col(f).isNotNull()
    dropped = (F.coalesce(F.col("rights_status").isin(NO_HISTORY, ZERO), F.lit(False))
               | F.coalesce(F.col("split_old") == 0, F.lit(False))
               | F.coalesce((F.col("bonus_old") + F.col("bonus_new")) == 0, F.lit(False)))
    action_type = F.concat_ws(" & ", *[F.when(F.col(f).isNotNull(), F.lit(n))
                                       for f, n in zip(factors, names)])
    details = F.concat_ws(", ", *_details(format_decimal(F.col("prior_close"))))
    return (parts
            .withColumn("adjustment_factor", product)
            .filter(~dropped & present & (F.col("adjustment_factor") != 0)
                    & (F.abs(F.col("adjustment_factor") - 1.0) >= NEUTRAL_TOLERANCE))
            .select(*ANNOUNCEMENT_KEY, action_type.alias("action_type"),
                    details.alias("action_details"), "adjustment_factor", "prior_trade_date"))


def combine_factors(parts: DataFrame) -> DataFrame:
    return combined_actions(parts).select(*ACTIONS.fieldNames())


def with_action_order(actions: DataFrame) -> DataFrame:
    """1-based processing order per symbol: ex-date, then file order."""
    w = Window.partitionBy("symbol").orderBy("exec_date", "source_file", "row_index")
    return actions.withColumn("action_order", F.row_number().over(w).cast("int"))


def order_actions(actions: DataFrame) -> DataFrame:
    return with_action_order(actions).select(
        "source_file", "row_index", "symbol", "exec_date", "action_order")


def unapplied(actions: DataFrame, action_log: DataFrame) -> DataFrame:
    """Actions whose (symbol, exec_date, action_type) is not logged; among
    repeats of one key in this run only the first in processing order."""
    logged = action_log.select(*ACTION_KEY).distinct()
    fresh = actions.join(logged, ACTION_KEY, "left_anti")
    w = Window.partitionBy(*ACTION_KEY).orderBy("source_file", "row_index")
    return (fresh.withColumn("_n", F.row_number().over(w))
            .filter(F.col("_n") == 1).drop("_n"))


def with_history(actions: DataFrame) -> DataFrame:
    """Actions with at least one bar of the symbol before the ex-date."""
    return actions.filter(F.col("prior_trade_date").isNotNull())


def pending(actions: DataFrame, action_log: DataFrame) -> DataFrame:
    """Unlogged, unrepeated actions with history, with their processing order."""
    ordered = with_action_order(actions)
    return (with_history(unapplied(ordered, action_log))
            .select(*ACTIONS.fieldNames(), "action_order"))


# --- approval and logging ------------------------------------------------------

APPROVED = "approved"
DECLINED = "declined"
UNANSWERED = "unanswered"


def latest_answers(approvals: DataFrame) -> DataFrame:
    """Each action key's latest answer time and what it decided.

    The key is ``approved`` when every answer at its latest time says ``y``
    (any case, padded), otherwise ``declined``. One aggregation per key: the
    maximum of (answered_at, not-yes) is a not-yes answer exactly when some
    answer at the latest time is not yes.
    """
    not_yes = F.coalesce(F.lower(strip_ws(F.col("answer"))) != "y", F.lit(True))
    latest = F.max(F.struct(F.col("answered_at").alias("at"), not_yes.alias("no")))
    return (approvals.groupBy(*ACTION_KEY).agg(latest.alias("_last"))
            .select(*ACTION_KEY, F.col("_last.at").alias("answered_at"),
                    F.when(F.col("_last.no"), F.lit(DECLINED)).otherwise(F.lit(APPROVED))
                    .alias("review_status")))


def approved_keys(approvals: DataFrame) -> DataFrame:
    """Action keys whose latest answers all say ``y``."""
    return (latest_answers(approvals)
            .filter(F.col("review_status") == APPROVED).select(*ACTION_KEY))


def review_queue(pending_actions: DataFrame, approvals: DataFrame) -> DataFrame:
    """Pending actions with their latest review answer, in review order.

    Actions nobody answered yet are ``unanswered`` with a null
    ``answered_at``; declined actions stay in the queue and come up again.
    Rows are ordered by symbol and then by processing order.
    """
    return (pending_actions.join(latest_answers(approvals), ACTION_KEY, "left")
            .withColumn("review_status", F.coalesce(F.col("review_status"), F.lit(UNANSWERED)))
            .select(*pending_actions.columns, "review_status", "answered_at")
            .orderBy("symbol", "action_order"))


def approve(pending_actions: DataFrame, approvals: DataFrame | None,
            approve_all: bool = False) -> DataFrame:
    if approve_all:
        return pending_actions
    return pending_actions.join(approved_keys(approvals), ACTION_KEY, "left_semi")


def log_rows(approved: DataFrame, run_time: Column) -> DataFrame:
    """Audit rows: a new UUID, the action and the run time."""
    return approved.select(
        F.expr("uuid()").alias("log_id"), "symbol", "exec_date", "action_type",
        "action_details", "adjustment_factor",
        run_time.cast("timestamp").alias("applied_timestamp"))


def audit_log(action_log: DataFrame, announced: DataFrame) -> DataFrame:
    """Every logged action against the factors that the announcements give.

    ``announced`` are ``combine_factors`` rows. A factor is ``confirmed`` if it
    equals the announced one to the six decimals that the log keeps, else it is
    a ``wrong_factor``. An action announced for that day under another type only
    is an ``other_type``, which the next run would apply again; one without any
    announcement is ``unannounced``. The list per symbol and day holds the
    announcements of that day.
    """
    listed = F.array_sort(F.collect_list(F.struct("source_file", "row_index", "action_type", "adjustment_factor")))
    by_day = announced.groupBy("symbol", "exec_date").agg(listed.alias("_announced"))
    same = F.filter("_announced", lambda a: a["action_type"] == F.col("action_type"))
    types = F.array_sort(F.array_distinct(F.transform("_announced", lambda a: a["action_type"])))
    finding = (F.when(F.abs(F.col("logged_factor") - F.col("expected_factor")) <= LOGGED_PRECISION, "confirmed")
               .when(F.col("expected_factor").isNotNull(), "wrong_factor")
               .when(F.size("announced_types") > 0, "other_type").otherwise("unannounced"))
    return (logged_factors(action_log).withColumnRenamed("factor", "logged_factor")
            .join(by_day, ["symbol", "exec_date"], "left")
            .select(*ACTION_KEY, "logged_factor", F.get(same, F.lit(0))["adjustment_factor"].alias("expected_factor"),
                    F.coalesce(types, F.array().cast("array<string>")).alias("announced_types"))
            .withColumn("finding", finding))


# --- back-adjustment -------------------------------------------------------------

def logged_factors(action_log: DataFrame) -> DataFrame:
    """One factor per logged key: the row first applied, then smallest id."""
    first = F.min(F.struct("applied_timestamp", "log_id", "adjustment_factor"))
    return (action_log.groupBy(*ACTION_KEY).agg(first.alias("_first"))
            .select(*ACTION_KEY, F.col("_first.adjustment_factor").alias("factor")))


def symbol_factor_lists(factors: DataFrame) -> DataFrame:
    """Each symbol's factors as one list sorted by ex-date.

    The list is bounded by the distinct ex-dates and types of one symbol,
    not by data volume.
    """
    return (factors
            .groupBy("symbol")
            .agg(F.array_sort(F.collect_list(F.struct("exec_date", "factor"))).alias("_actions")))


def with_later_product(bars: DataFrame, factors: DataFrame, name: str) -> DataFrame:
    """``bars`` plus the product of their symbol's ``factors`` (symbol,
    exec_date, factor) dated after the bar, 1 when there is none.

    The per-symbol lists join the bars on symbol; adaptive execution
    broadcasts them when they are small and otherwise shuffles both sides
    by symbol, a partitioning later per-symbol windows reuse.
    """
    joined = bars.join(symbol_factor_lists(factors), "symbol", "left")
    later = F.filter(F.col("_actions"), lambda a: a["exec_date"] > F.col("trade_date"))
    factor = F.aggregate(later, F.lit(1.0), lambda acc, a: acc * a["factor"])
    return joined.withColumn(name, F.coalesce(factor, F.lit(1.0))).drop("_actions")


def with_cumulative_factor(bars: DataFrame, action_log: DataFrame,
                           name: str = "adjustment_factor") -> DataFrame:
    """``bars`` plus the product of factors of later-dated logged actions."""
    return with_later_product(bars, logged_factors(action_log), name)


def cumulative_factors(bars: DataFrame, action_log: DataFrame) -> DataFrame:
    return with_cumulative_factor(bars.select("symbol", "trade_date"), action_log).select(
        "symbol", "trade_date", "adjustment_factor")


def adjust_prices(bars: DataFrame, action_log: DataFrame) -> DataFrame:
    """Back-adjusted bars: the six prices times the cumulative factor.

    Quantities, traded value, trade counts and text columns are unchanged,
    and so is every bar from the latest ex-date on.
    """
    f = with_cumulative_factor(bars, action_log, "_f")
    cols = [(F.col(c) * F.col("_f")).alias(c) if c in PRICE_COLUMNS else F.col(c)
            for c in bars.columns]
    return f.select(*cols)


def adjusted_bars(bars: DataFrame, action_log: DataFrame) -> DataFrame:
    return adjust_prices(bars, action_log).select(*[c for c in BAR_COLUMNS if c in bars.columns])
