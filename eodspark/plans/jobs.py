"""Jobs over a folder of input tables, one per published result.

Each function takes a ``SparkSession`` and the folder holding the input
tables (``price_rows``, ``price_files``, ``announcements``,
``index_members``, ``action_log``, ``approvals``, ``loaded_files``,
``crawl_marks``, one Parquet file each) and returns a DataFrame. Jobs that
keep state write it to a new warehouse folder below the session's
checkpoint folder, seeded with the given ledger, marks and audit log, and
return the table they produced, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodspark.operators import actions, clean, gaps, indicators, market, merge, securities, studies
from eodspark.plans import adjust, ingest, refresh
from eodspark.plans.warehouse import Warehouse
from eodspark.schemas import ACTIONS, BAR_COLUMNS, UNIVERSE_BAR_COLUMNS
from eodspark.session import fresh_dir, scratch_root
from eodspark.sources.price_rows import bar_rows, price_file_names, unreadable_files
from eodspark.sources.tables import read_source

# The universe the indicator table follows.
UNIVERSE_INDEX = "LARGE50"
# Screen threshold: close above this fraction of the 52-week high.
NEAR_HIGH_THRESHOLD = 0.95
# Day up to which the download range is asked for.
PENDING_AS_OF = dt.date(2025, 1, 10)
# The delivered file that is taken back.
WITHDRAWN_FILE = "history_restated_2021.csv"


def _run_time() -> dt.datetime:
    """Now, with its zone: a time without one would be read as local time."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_source(spark, folder, name)


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return bar_rows(_t(spark, folder, "price_rows"), _t(spark, folder, "price_files"))


def _cleaned(spark: SparkSession, folder: str, backfill: bool = True) -> DataFrame:
    return clean.cleaned_rows(_raw(spark, folder), backfill=backfill)


def _bars(spark: SparkSession, folder: str) -> DataFrame:
    return clean.latest_file_wins(_cleaned(spark, folder))


def _warehouse(spark: SparkSession, folder: str, name: str, seed: tuple[str, ...] = ()) -> Warehouse:
    """A new warehouse; ``seed`` names tables copied from the input folder."""
    wh = Warehouse(fresh_dir(spark, name))
    sources = {"loaded_files": "loaded_files", "load_marks": "crawl_marks",
               "action_log": "action_log"}
    for table in seed:
        df = _t(spark, folder, sources[table])
        if table == "load_marks":
            df = df.select("last_crawled_date").distinct()
        wh.write(df, table)
    return wh


def _universe(spark: SparkSession, folder: str) -> DataFrame:
    empty = spark.createDataFrame([], "symbol string")
    return merge.upsert_universe(empty, _t(spark, folder, "index_members"), UNIVERSE_INDEX)


def _universe_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Bars of the universe. Rows are ranked per symbol, so those of other
    symbols are dropped before the ranking shuffles anything."""
    members = merge.broadcast_if_small(_universe(spark, folder))
    rows = _cleaned(spark, folder).join(members, "symbol", "left_semi")
    return clean.latest_file_wins(rows).select(*UNIVERSE_BAR_COLUMNS)


def _kept(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the checkpoint folder, for plans that
    read it twice (such as a scalar subquery over the same rows)."""
    scratch_root(spark)
    return df.checkpoint(eager=True)


# --- price files and cleaning ------------------------------------------------------

def read_bar_files(spark: SparkSession, folder: str) -> DataFrame:
    """All price rows; files that cannot be read go to the reject table."""
    unreadable = unreadable_files(_t(spark, folder, "price_files"))
    ingest.append_rejects(spark, _warehouse(spark, folder, "read-files"),
                          clean.file_rejects(unreadable, F.lit(_run_time())))
    return _raw(spark, folder)


def conform_columns(spark: SparkSession, folder: str) -> DataFrame:
    return clean.conform_columns(_t(spark, folder, "price_files"))


def normalize_strings(spark: SparkSession, folder: str) -> DataFrame:
    return clean.normalize_strings(_raw(spark, folder))


def coerce_numerics(spark: SparkSession, folder: str) -> DataFrame:
    return clean.coerce_numerics(clean.normalize_strings(_raw(spark, folder)))


def backfill_dates(spark: SparkSession, folder: str) -> DataFrame:
    return clean.backfill_dates(clean.normalize_strings(_raw(spark, folder)))


def parse_trade_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _cleaned(spark, folder).select("source_file", "row_index", "trade_date")


def validate_keys(spark: SparkSession, folder: str) -> DataFrame:
    return clean.validate_keys(_cleaned(spark, folder))


def reject_records(spark: SparkSession, folder: str) -> DataFrame:
    unreadable = unreadable_files(_t(spark, folder, "price_files"))
    wh = _warehouse(spark, folder, "rejects")
    ingest.append_rejects(spark, wh, clean.reject_records(_cleaned(spark, folder), unreadable, F.lit(_run_time())))
    return wh.read(spark, "rejects")


def dedupe_bars(spark: SparkSession, folder: str) -> DataFrame:
    return clean.dedupe_bars(_cleaned(spark, folder))


def clean_bars(spark: SparkSession, folder: str) -> DataFrame:
    return _bars(spark, folder)


def symbol_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return gaps.history_gaps(_kept(spark, _bars(spark, folder).select("symbol", "trade_date")))


def to_long_names(spark: SparkSession, folder: str) -> DataFrame:
    return clean.to_long_names(_bars(spark, folder))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    return clean.load_summary(_cleaned(spark, folder))


def rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    unreadable = unreadable_files(_t(spark, folder, "price_files"))
    return clean.reject_counts(_cleaned(spark, folder), unreadable)


def legacy_load_bars(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "legacy-load")
    return ingest.legacy_load_bars(spark, _t(spark, folder, "price_rows"),
                                   _t(spark, folder, "price_files"), wh, _run_time())


def legacy_load_errors(spark: SparkSession, folder: str) -> DataFrame:
    """What the older loader could not load, from its reject table."""
    wh = _warehouse(spark, folder, "legacy-errors")
    ingest.legacy_load_bars(spark, _t(spark, folder, "price_rows"), _t(spark, folder, "price_files"),
                            wh, _run_time())
    return wh.read(spark, "rejects").drop("execution_timestamp")


def bar_change_history(spark: SparkSession, folder: str) -> DataFrame:
    return studies.bar_changes(_cleaned(spark, folder), _t(spark, folder, "price_files"))


# --- files, ledger, marks, stored bars ---------------------------------------------

def select_new_files(spark: SparkSession, folder: str) -> DataFrame:
    names = price_file_names(_t(spark, folder, "price_rows"), _t(spark, folder, "price_files"))
    return merge.select_new_files(names, _t(spark, folder, "loaded_files"))


def _ingest(spark: SparkSession, folder: str, reload_all: bool = False) -> Warehouse:
    wh = _warehouse(spark, folder, "ingest", ("loaded_files", "load_marks"))
    ingest.ingest_bars(spark, _t(spark, folder, "price_rows"), _t(spark, folder, "price_files"),
                       wh, _run_time(), reload_all=reload_all)
    return wh


def ingest_bars(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).read(spark, "bars")


def reingest_all_bars(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder, reload_all=True).read(spark, "bars")


def update_file_ledger(spark: SparkSession, folder: str) -> DataFrame:
    wh = _ingest(spark, folder)
    return merge.clean_ledger(wh.read(spark, "loaded_files"))


def high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).read(spark, "load_marks").distinct()


def pending_date_range(spark: SparkSession, folder: str) -> DataFrame:
    marks = _ingest(spark, folder).read(spark, "load_marks")
    return merge.pending_date_range(marks, PENDING_AS_OF)


def write_bars_table(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "bars-table")
    ingest.merge_into_bars(spark, wh, _bars(spark, folder))
    return wh.read(spark, "bars")


def withdraw_price_file(spark: SparkSession, folder: str) -> DataFrame:
    """What changes when a file is taken out of the fully loaded bars table."""
    return ingest.withdraw_file(spark, _t(spark, folder, "price_rows"), _t(spark, folder, "price_files"),
                                _ingest(spark, folder, reload_all=True), WITHDRAWN_FILE)


def renamed_symbols(spark: SparkSession, folder: str) -> DataFrame:
    return securities.renamed_symbols(_kept(spark, _bars(spark, folder).select("symbol", "isin", "trade_date")))


# --- universe and indicators ----------------------------------------------------------

def upsert_universe(spark: SparkSession, folder: str) -> DataFrame:
    return _universe(spark, folder)


def universe_bars(spark: SparkSession, folder: str) -> DataFrame:
    return _universe_bars(spark, folder)


def rolling_high(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.rolling_high(_bars(spark, folder), 52)


def rolling_low(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.rolling_low(_bars(spark, folder), 52)


def rolling_low_of_lows(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.rolling_low(_bars(spark, folder), 52, low_source="low")


def rolling_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.rolling_extremes(_bars(spark, folder))


def refresh_indicators(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "indicators")
    return refresh.refresh_indicators(spark, wh, _universe_bars(spark, folder))


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.snapshot_from_bars(_kept(spark, _universe_bars(spark, folder)))


def near_high_screen(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.near_high_screen(latest_snapshot(spark, folder), NEAR_HIGH_THRESHOLD)


def adjusted_rolling_extremes(spark: SparkSession, folder: str) -> DataFrame:
    adjusted = actions.adjust_prices(_bars(spark, folder), _t(spark, folder, "action_log"))
    return indicators.rolling_extremes(adjusted)


def adjusted_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The 52-week snapshot on back-adjusted prices. Only bars of the last 52
    weeks reach the latest date's frame, so only they are adjusted."""
    ubars = _kept(spark, _universe_bars(spark, folder))
    recent = indicators.latest_rows(ubars, lookback_days=7 * 52)
    adjusted = actions.adjust_prices(recent, _t(spark, folder, "action_log"))
    return indicators.latest_snapshot(indicators.with_extremes(adjusted, horizons=(52,)))


def adjusted_near_high_screen(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.near_high_screen(adjusted_latest_snapshot(spark, folder),
                                       NEAR_HIGH_THRESHOLD)


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "daily", ("loaded_files", "load_marks", "action_log"))
    return refresh.daily_refresh(
        spark, wh, price_rows=_t(spark, folder, "price_rows"),
        price_files=_t(spark, folder, "price_files"),
        index_members=_t(spark, folder, "index_members"),
        announcements=_t(spark, folder, "announcements"),
        approvals=_t(spark, folder, "approvals"), run_time=_run_time(),
        index_code=UNIVERSE_INDEX)


# --- corporate actions ----------------------------------------------------------------

def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return actions.parse_announcements(actions.read_announcements(_t(spark, folder, "announcements")))


def _parts(spark: SparkSession, folder: str) -> DataFrame:
    parsed = actions.with_effect_markers(_parsed(spark, folder))
    return actions.action_parts(actions.with_prior_close(parsed, _bars(spark, folder)))


def _candidates(spark: SparkSession, folder: str) -> DataFrame:
    return actions.combined_actions(_parts(spark, folder))


def read_announcements(spark: SparkSession, folder: str) -> DataFrame:
    return actions.read_announcements(_t(spark, folder, "announcements"))


def parse_announcements(spark: SparkSession, folder: str) -> DataFrame:
    return _parsed(spark, folder)


def split_factors(spark: SparkSession, folder: str) -> DataFrame:
    return actions.split_factors(_parsed(spark, folder))


def bonus_factors(spark: SparkSession, folder: str) -> DataFrame:
    return actions.bonus_factors(_parsed(spark, folder))


def prior_close(spark: SparkSession, folder: str) -> DataFrame:
    return actions.prior_close(_parsed(spark, folder), _bars(spark, folder))


def rights_factors(spark: SparkSession, folder: str) -> DataFrame:
    return actions.rights_factors(_parts(spark, folder))


def blended_rights_factors(spark: SparkSession, folder: str) -> DataFrame:
    return actions.blended_rights_factors(_parts(spark, folder))


def combine_factors(spark: SparkSession, folder: str) -> DataFrame:
    return actions.combine_factors(_parts(spark, folder))


def order_actions(spark: SparkSession, folder: str) -> DataFrame:
    return actions.order_actions(_candidates(spark, folder))


def unapplied_actions(spark: SparkSession, folder: str) -> DataFrame:
    return (actions.unapplied(_candidates(spark, folder), _t(spark, folder, "action_log"))
            .select(*ACTIONS.fieldNames()))


def actions_with_history(spark: SparkSession, folder: str) -> DataFrame:
    return actions.with_history(_candidates(spark, folder)).select(*ACTIONS.fieldNames())


def pending_actions(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "pending")
    wh.write(actions.pending(_candidates(spark, folder), _t(spark, folder, "action_log")),
             "pending_actions")
    return wh.read(spark, "pending_actions")


def action_review_queue(spark: SparkSession, folder: str) -> DataFrame:
    waiting = actions.pending(_candidates(spark, folder), _t(spark, folder, "action_log"))
    return actions.review_queue(waiting, _t(spark, folder, "approvals"))


def approve_actions(spark: SparkSession, folder: str) -> DataFrame:
    waiting = actions.pending(_candidates(spark, folder), _t(spark, folder, "action_log"))
    return actions.approve(waiting, _t(spark, folder, "approvals"), approve_all=False)


def log_actions(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "log-actions", ("action_log",))
    before = _t(spark, folder, "action_log").select("log_id")
    adjust.log_approved_actions(
        spark, _t(spark, folder, "announcements"), _bars(spark, folder),
        _t(spark, folder, "approvals"), wh, _run_time())
    return wh.read(spark, "action_log").join(before, "log_id", "left_anti")


def cumulative_adjustment_factors(spark: SparkSession, folder: str) -> DataFrame:
    return actions.cumulative_factors(_bars(spark, folder), _t(spark, folder, "action_log"))


def adjust_prices(spark: SparkSession, folder: str) -> DataFrame:
    return actions.adjusted_bars(_bars(spark, folder), _t(spark, folder, "action_log"))


def action_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    return actions.audit_log(_t(spark, folder, "action_log"), combine_factors(spark, folder))


def apply_corporate_actions(spark: SparkSession, folder: str) -> DataFrame:
    wh = _warehouse(spark, folder, "corporate-actions", ("action_log",))
    return adjust.apply_corporate_actions(
        spark, _t(spark, folder, "announcements"), _kept(spark, _bars(spark, folder)),
        _t(spark, folder, "approvals"), wh, _run_time())


# --- studies on adjusted prices -------------------------------------------------------

def weekly_adjusted_bars(spark: SparkSession, folder: str) -> DataFrame:
    return studies.weekly_bars(adjust_prices(spark, folder))


def unadjusted_price_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Jumps left in adjusted closes: actions missed, pending or wrong."""
    bars, log = _kept(spark, _bars(spark, folder)), _t(spark, folder, "action_log")
    parsed = actions.with_effect_markers(_parsed(spark, folder))
    found = actions.combined_actions(actions.action_parts(actions.with_prior_close(parsed, bars)))
    return studies.price_jumps(actions.adjust_prices(bars, log), log, actions.pending(found, log))


def total_return_prices(spark: SparkSession, folder: str) -> DataFrame:
    bars = _kept(spark, _bars(spark, folder).select("symbol", "trade_date", "close"))
    return studies.total_return_prices(bars, _t(spark, folder, "action_log"), _parsed(spark, folder))


def trend_indicators(spark: SparkSession, folder: str) -> DataFrame:
    return market.trend_indicators(adjust_prices(spark, folder))


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    return market.market_breadth(adjust_prices(spark, folder))


def _index_bars(spark: SparkSession, folder: str, members: DataFrame) -> DataFrame:
    """Adjusted bars of the symbols in ``members``. Rows of others are dropped
    before any ranking."""
    listed = merge.broadcast_if_small(members.select("symbol").distinct())
    bars = clean.latest_file_wins(_cleaned(spark, folder).join(listed, "symbol", "left_semi"))
    return actions.adjust_prices(bars, _t(spark, folder, "action_log"))


def index_levels(spark: SparkSession, folder: str) -> DataFrame:
    members = market.members_since(_t(spark, folder, "index_members"))
    return market.index_levels(_index_bars(spark, folder, members), members)


def near_high_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The near-high screen replayed for every index."""
    members = merge.memberships(_t(spark, folder, "index_members"))
    return studies.near_high_backtest(_index_bars(spark, folder, members), members)
