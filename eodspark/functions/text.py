"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a field: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (not only spaces, unlike ``trim``)."""
    return F.trim(c, F.lit(WHITESPACE))


def null_if_missing(c: Column) -> Column:
    """Empty text and ``NAN`` in any case mean a missing value."""
    return F.when((c == "") | (F.upper(c) == "NAN"), F.lit(None)).otherwise(c)


def normalize_field(c: Column, upper: bool = True) -> Column:
    """Strip, optionally upper-case, and turn empty or ``NAN`` into null.

    Markers such as ``NA``, ``N.A.`` and ``-`` stay as text; the numeric
    parser rejects them later.
    """
    t = strip_ws(c)
    if upper:
        t = F.upper(t)
    return null_if_missing(t)


def ends_with_csv(c: Column) -> Column:
    """File names of price files: ``.csv`` in any case."""
    return F.lower(c).endswith(".csv")
