"""Date and time column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma followed by a US date (two digits, slash, two digits, slash, four
# digits), rewritten as the comma and an ISO timestamp at midnight.
US_DATE_PATTERN = r",([0-9]{2})/([0-9]{2})/([0-9]{4})"
ISO_MIDNIGHT = r",$3-$1-$2 00:00:00"


def normalize_us_dates(line: Column) -> Column:
    """Rewrite every ``,MM/DD/YYYY`` in a raw CSV line as ``,YYYY-MM-DD 00:00:00``.

    Works on the text alone: quoting is ignored and nothing is validated, so
    ``13/45/2001`` becomes ``2001-13-45 00:00:00`` and fails later when typed.
    """
    return F.regexp_replace(line, US_DATE_PATTERN, ISO_MIDNIGHT)


def format_utc(ts: Column) -> Column:
    """Timestamp as text with microseconds: ``YYYY-MM-DD HH:MM:SS.ffffff``."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 for a TIMESTAMP_NTZ value."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when reversed)."""
    return F.datediff(later, earlier).cast("bigint")


def year_of(ts: Column) -> Column:
    return F.year(ts).cast("bigint")
