"""Keyed merges of bars, the universe list, file ledger and download marks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodspark.functions.text import strip_ws
from eodspark.schemas import BAR_KEY, UNIVERSE_BAR_COLUMNS

# Largest side broadcast without a shuffle in a join with a small list.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for ``df`` only when it has at most ``max_rows`` rows.

    Rows are counted where they lie, so only counts are moved. Beyond the
    limit the join falls back to a shuffle join, which adaptive execution may
    still turn into a broadcast once it has measured both sides.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


# --- bars ----------------------------------------------------------------------

def upsert_bars(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert new keys; on conflict every non-key column comes from
    ``incoming``, even when it is null. Applying it twice changes nothing."""
    kept = existing.join(incoming.select(*BAR_KEY), BAR_KEY, "left_anti")
    return kept.unionByName(incoming.select(*existing.columns))


def insert_missing_bars(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Insert only absent keys; stored rows win over later corrections."""
    added = incoming.join(existing.select(*BAR_KEY), BAR_KEY, "left_anti")
    return existing.unionByName(added.select(*existing.columns))


# --- universe --------------------------------------------------------------------

def memberships(index_members: DataFrame) -> DataFrame:
    """Distinct (index_code, symbol), symbols trimmed and upper-cased."""
    return (index_members.select("index_code", F.upper(strip_ws(F.col("symbol"))).alias("symbol"))
            .filter(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
            .distinct())


def index_symbols(index_members: DataFrame, index_code: str) -> DataFrame:
    """Distinct members of one index."""
    return memberships(index_members).filter(F.col("index_code") == index_code).select("symbol")


def upsert_universe(current: DataFrame, index_members: DataFrame, index_code: str) -> DataFrame:
    """The membership list with the index's symbols added; none removed."""
    return current.select("symbol").unionByName(index_symbols(index_members, index_code)).distinct()


def universe_bars(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Bars of the universe's symbols, without the raw date text.

    A semi-join: the list is unique, so no bar is repeated. The list is
    broadcast only after its size is checked.
    """
    members = broadcast_if_small(universe.select("symbol").distinct())
    return bars.join(members, "symbol", "left_semi").select(*UNIVERSE_BAR_COLUMNS)


# --- files and marks ---------------------------------------------------------------

def clean_ledger(ledger: DataFrame) -> DataFrame:
    """Ledger lines trimmed; empty lines ignored; one row per name."""
    name = strip_ws(F.col("source_file"))
    return (ledger.select(name.alias("source_file"))
            .filter(F.col("source_file").isNotNull() & (F.col("source_file") != ""))
            .distinct())


def select_new_files(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidate names not in the ledger (exact, case-sensitive)."""
    return (candidates.select("source_file").distinct()
            .join(clean_ledger(ledger), "source_file", "left_anti"))


def new_marks(marks: DataFrame, bars: DataFrame) -> DataFrame:
    """The latest trade date, unless a mark equals it or there are no bars."""
    latest = (bars.agg(F.max("trade_date").alias("last_crawled_date"))
              .filter(F.col("last_crawled_date").isNotNull()))
    return latest.join(marks.select("last_crawled_date"), "last_crawled_date", "left_anti")


def pending_date_range(marks: DataFrame, as_of: dt.date) -> DataFrame:
    """One row (latest mark, ``as_of``) when the mark is not after ``as_of``."""
    latest = marks.agg(F.max("last_crawled_date").alias("from_date"))
    return (latest.select("from_date", F.lit(as_of).cast("date").alias("to_date"))
            .filter(F.col("from_date").isNotNull() & (F.col("from_date") <= F.col("to_date"))))
