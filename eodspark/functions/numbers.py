"""Lenient number parsing and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eodspark.functions.text import strip_ws

# A plain decimal number after commas and spaces are removed.
PLAIN_NUMBER = r"^(-?\d+(?:\.\d+)?)$"
# A whole number, possibly written with a zero fraction such as 12.0.
WHOLE_NUMBER = r"^(-?\d+)(?:\.0+)?$"
# Numbers and counts that can be cast as they stand, and nothing around them.
BARE_NUMBER = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
BARE_COUNT = r"\A-?[0-9]++\z"


def _number_text(c: Column, as_it_stands: str, pattern: str) -> Column:
    """The number in ``c`` as a cast reads it; null if there is none.

    Most values need no change. They are matched once as they stand, since
    cutting and rewriting a text costs several times more than that.
    """
    compact = F.replace(F.replace(strip_ws(c), F.lit(","), F.lit("")), F.lit(" "), F.lit(""))
    return F.when(c.rlike(as_it_stands), c).otherwise(F.nullif(F.regexp_extract(compact, pattern, 1), F.lit("")))


def lenient_double(c: Column) -> Column:
    """Parse ``"1,234.50"`` and friends to double; anything else is null.

    White space around the number does not matter. The pattern guard does: a
    bare cast would accept ``NaN``, ``INF`` and exponent forms, which the files
    never mean as prices.
    """
    return _number_text(c, BARE_NUMBER, PLAIN_NUMBER).try_cast("double")


def lenient_long(c: Column) -> Column:
    """Parse a count; ``12.0`` and ``1,200`` are whole, ``12.5`` is null."""
    return _number_text(c, BARE_COUNT, WHOLE_NUMBER).try_cast("bigint")


def format_decimal(c: Column) -> Column:
    """Shortest text that reads back as the same double, with at least one
    fractional digit: 10.0, 2.5, 1234.55, 12345678.0.

    Spark prints doubles from 1e7 up (and below 1e-3) in exponent form; those
    are rewritten in plain positional form through an exact decimal.
    """
    as_text = c.cast("string")
    plain = F.regexp_replace(
        F.regexp_replace(c.cast("decimal(38,18)").cast("string"), "0+$", ""),
        r"\.$", ".0")
    needs_plain = as_text.contains("E") & (F.abs(c) >= F.lit(1e-4)) & (F.abs(c) < F.lit(1e16))
    return F.when(needs_plain, plain).otherwise(as_text)
