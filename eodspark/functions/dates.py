"""Trade-date and ex-date parsing.

Price files write the trade date in many ways. ``parse_trade_date`` tries,
in order: blank -> null; day serial numbers (days after 1899-12-30, valid for
1..60000); ``d-MON-yyyy``; ``d-MON-yy``; both with a `` HH:mm:ss`` suffix;
then the fallback formats below. Time of day is dropped. Parsing is strict,
so impossible dates such as 31-FEB-2022 give null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day serial numbers count days after this date (spreadsheet convention).
SERIAL_EPOCH = "1899-12-30"
SERIAL_MAX = 60000

# Formats tried after the month-name forms, in order.
FALLBACK_FORMATS = ("d/M/yyyy", "d-M-yyyy", "d.M.yyyy", "d MMM yyyy", "yyyy-M-d")


def _two_digit_year(d: Column) -> Column:
    """Two-digit years 69-99 are 19yy; Spark reads them as 20yy."""
    return F.when(F.year(d) >= 2069, F.add_months(d, -1200)).otherwise(d)


def _may_fit(c: Column, fmt: str) -> Column:
    """False for text that surely does not have the format. A failed attempt to
    parse costs many times more than these checks."""
    named = c.rlike("[^-+0-9/. :]")
    fits = (named if "MMM" in fmt else ~named) & (c.contains(":") if ":" in fmt else ~c.contains(":"))
    day = fmt.partition(" HH")[0]
    separator = next(ch for ch in day if not ch.isalpha())
    fits = fits & c.contains(separator)
    if day == fmt and day.endswith("y"):
        year = F.length(F.substring_index(c, separator, -1))
        fits = fits & (year >= 4 if day.endswith("yyyy") else year == 2)
    return fits


def _date(c: Column, fmt: str) -> Column:
    parsed = F.to_date(F.try_to_timestamp(c, F.lit(fmt))) if ":" in fmt else F.try_to_date(c, fmt)
    return F.when(_may_fit(c, fmt), parsed)


def _month_name_date(c: Column) -> Column:
    return F.coalesce(
        _date(c, "d-MMM-yyyy"),
        _two_digit_year(_date(c, "d-MMM-yy")),
        _date(c, "d-MMM-yyyy HH:mm:ss"),
        _two_digit_year(_date(c, "d-MMM-yy HH:mm:ss")),
    )


def parse_trade_date(c: Column, fallback_formats=FALLBACK_FORMATS) -> Column:
    """Trade date from already trimmed text (see the module docstring)."""
    serial = F.regexp_extract(c, r"^(\d+)(\.0+)?$", 1).try_cast("bigint")
    is_serial = c.rlike(r"^\d+(\.0+)?$")
    from_serial = F.when(
        (serial > 0) & (serial <= SERIAL_MAX),
        F.date_add(F.lit(SERIAL_EPOCH).cast("date"), serial.cast("int")),
    )
    parsed = F.coalesce(
        _month_name_date(c),
        *[_date(c, fmt) for fmt in fallback_formats],
    )
    return (F.when(c.isNull() | (F.trim(c) == ""), F.lit(None).cast("date"))
            .when(is_serial, from_serial)
            .otherwise(parsed))


def date_from_file_name(source_file: Column) -> Column:
    """Trade day of a ``YYYYMMDD_...`` file name, or null."""
    prefix = F.regexp_extract(source_file, r"^(\d{8})_", 1)
    return F.when(prefix != "", F.try_to_date(prefix, "yyyyMMdd"))


def as_file_date_text(d: Column) -> Column:
    """Date written the way price files write it: ``23-JUN-2021``."""
    return F.upper(F.date_format(d, "dd-MMM-yyyy"))


def parse_ex_date(c: Column) -> Column:
    """Announcement ex-dates accept one form only: ``d-MON-yyyy``."""
    return F.try_to_date(c, "d-MMM-yyyy")
