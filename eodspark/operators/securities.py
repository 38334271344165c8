"""Securities followed through changes of their symbol or identifier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodspark.functions.text import strip_ws

ISIN = r"^[A-Z]{2}[A-Z0-9]{9}[0-9]$"


def linked_symbols(links: DataFrame) -> DataFrame:
    """(symbol, security) for ``links`` (symbol, isin): ``security`` is the
    smallest symbol that can be reached through shared identifiers.

    Each round passes the smallest name from symbols to their identifiers and
    back, until nothing changes: one round per change of name in the longest
    chain. Rounds are aggregates and joins over one row per symbol and
    identifier; checkpoints keep their plans short.
    """
    links = links.distinct().checkpoint()
    found = links.select("symbol", F.col("symbol").alias("security")).distinct()
    while True:
        by_isin = links.join(found, "symbol").groupBy("isin").agg(F.min("security").alias("security"))
        passed = (links.join(by_isin, "isin").groupBy("symbol").agg(F.min("security").alias("next"))
                  .join(found, "symbol").checkpoint())
        found = passed.select("symbol", F.col("next").alias("security"))
        if passed.filter("next <> security").isEmpty():
            return found


def renamed_symbols(bars: DataFrame) -> DataFrame:
    """Every symbol with its first and last trade date and the symbol under
    which its security traded last; on a tie, the first in string order.

    Symbols are of one security if bars of both carry the same valid ISIN, or
    if a chain of such pairs links them. ``bars`` are read twice.
    """
    isin = F.upper(strip_ws(F.col("isin")))
    spans = bars.groupBy("symbol").agg(F.min("trade_date").alias("first_date"), F.max("trade_date").alias("last_date"))
    securities = linked_symbols(bars.select("symbol", isin.alias("isin")).filter(F.col("isin").rlike(ISIN)))
    named = (spans.join(securities, "symbol", "left")
             .withColumn("security", F.coalesce("security", "symbol")))
    latest = F.min(F.struct(-F.unix_date("last_date"), F.col("symbol").alias("current_symbol")))
    current = named.groupBy("security").agg(latest.alias("latest"))
    return named.join(current, "security").select("symbol", "latest.current_symbol", "first_date", "last_date")
