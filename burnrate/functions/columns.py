"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,9)"
SUM_MONEY = "decimal(38,9)"
ROUNDED = "decimal(38,4)"

# White space as understood by "trim all white space": ASCII, Unicode
# separators and the byte-order mark.
_WS = r"[\s\p{Z}\x{FEFF}]"


def trim_all(col: Column) -> Column:
    """Trim every kind of white space from both ends (``trim`` keeps tabs)."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+$", "")


def text_amount(col: Column) -> Column:
    """Parse a money cell into ``decimal(28,9)``; null when it is not a number.

    Trims, treats a value wholly enclosed in parentheses as negative, drops
    ``$ € £``, commas and spaces, then accepts only a plain decimal number
    (optional sign, digits, at most one dot, no exponent, no NaN).
    """
    return amount_from_trimmed(trim_all(col))


def amount_from_trimmed(t: Column) -> Column:
    """``text_amount`` for text that is already trimmed."""
    neg = t.rlike(r"^\(.*\)$")
    inner = F.when(neg, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t)
    cleaned = F.regexp_replace(inner, r"[$€£, ]", "")
    ok = cleaned.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")
    value = F.when(ok, cleaned.try_cast(MONEY))
    return F.when(neg, -value).otherwise(value)


def loose_number(col: Column) -> Column:
    """Read trimmed text as a plain decimal number; anything else, ``NaN`` and ``12f`` included, reads as 0."""
    text = trim_all(col)
    plain = text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?$")
    return F.coalesce(F.when(plain, text.try_cast("double")), F.lit(0.0))


def round4(col: Column) -> Column:
    """Round half away from zero to 4 places as ``decimal(38,4)``."""
    return F.round(col.cast(SUM_MONEY), 4).cast(ROUNDED)


def rounds_to_zero(col: Column) -> Column:
    return F.round(col.cast(SUM_MONEY), 4) == 0


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), ts))


def local_date(ts: Column, zone: str) -> Column:
    """Calendar date of an instant in a named time zone."""
    return F.to_date(F.convert_timezone(None, F.lit(zone), ts))


def utc_midnight(d: Column) -> Column:
    """Midnight UTC of a date as a timestamp, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * 86400)


def truncate_utc(ts: Column, granularity: str) -> Column:
    """Start of the UTC hour, day or month containing an instant."""
    g = granularity.upper()
    secs = F.unix_seconds(ts)
    if g == "HOURLY":
        return F.timestamp_seconds(F.floor(secs / 3600) * 3600)
    if g == "DAILY":
        return F.timestamp_seconds(F.floor(secs / 86400) * 86400)
    if g == "MONTHLY":
        return utc_midnight(F.trunc(utc_date(ts), "MM"))
    raise ValueError(f"unknown granularity {granularity!r}")


def week_end_friday(d: Column) -> Column:
    """The first Friday on or after a date (a Friday is its own week end)."""
    return F.next_day(F.date_sub(d, 1), "Fri")


def month_start(period: str) -> str:
    """First day of a ``YYYY-MM`` period as ISO text."""
    year, month = period.split("-")
    return f"{int(year):04d}-{int(month):02d}-01"


def next_month_start(period: str) -> str:
    year, month = (int(x) for x in period.split("-"))
    year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01"
