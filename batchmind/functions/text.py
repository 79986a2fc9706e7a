"""Text column helpers, all native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that makes a text blank: ASCII space, tab, CR, LF and the
# ideographic space U+3000 used in Japanese text.
BLANK_CHARS = " \t\r\n　"
_BLANK_CLASS = "[ \\t\\r\\n\\u3000]"


def is_blank(text: Column) -> Column:
    """True when the text is empty or only white space; NULL stays NULL."""
    return text.rlike(f"\\A{_BLANK_CLASS}*\\z")


def has_edge_space(text: Column) -> Column:
    """True when the text starts or ends with white space."""
    return text.rlike(f"\\A{_BLANK_CLASS}|{_BLANK_CLASS}\\z")


def has_non_ascii(text: Column) -> Column:
    """True when any code point is above 127."""
    return text.rlike("[^\\x00-\\x7F]")


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space, ideographic space included."""
    return F.regexp_replace(text, "\\A[\\s\\u3000]+|[\\s\\u3000]+\\z", "")


def strip_ascii_space(text: Column) -> Column:
    """Remove leading and trailing ASCII white space only."""
    return F.regexp_replace(text, "\\A[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+\\z", "")


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone.

    Stored times are UTC; ``to_date`` would render them in the session zone,
    so the date is taken from the epoch day instead.
    """
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_monday(ts: Column) -> Column:
    """Monday of the ISO week holding the timestamp's UTC date."""
    d = utc_date(ts)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def utc_month(ts: Column) -> Column:
    """First day of the month of the timestamp's UTC date."""
    return F.trunc(utc_date(ts), "month")
