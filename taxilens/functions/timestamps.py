"""Timestamp parsing and calendar helpers.

All are plain Column expressions, so they stay inside whole-stage code
generation and never call Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time: 'T' or space between them, up to six fraction
# digits, and an optional zone 'Z' or '+hh:mm' / '-hh:mm'.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def parse_instant(text: Column | str) -> Column:
    """ISO-8601 text to a UTC timestamp; anything else becomes null.

    Text must match the ISO shape before Spark's cast sees it, so date-only
    text or other forms the cast would accept still give null. Text without a
    zone is read as UTC whatever the session zone is. Impossible dates and
    times ('2010-02-30', '0000-00-00T00:00:00') give null through try_cast;
    no row ever fails.
    """
    s = F.col(text) if isinstance(text, str) else text
    # Once the shape matches, a zone is present exactly when the text ends in
    # 'Z' or has a sign six characters from its end ('+hh:mm' / '-hh:mm').
    has_zone = s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(ISO_INSTANT_PATTERN), zoned.try_cast("timestamp"))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds, truncating any fraction (toward minus infinity)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c.cast("timestamp"))


def duration_seconds(start: Column | str, end: Column | str) -> Column:
    """End minus start in whole seconds, each end truncated first.

    From 00:00:00.9 to 00:00:01.1 is 1 second. Null if either end is null;
    negative when the end precedes the start.
    """
    return epoch_seconds(end) - epoch_seconds(start)


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's calendar month, as a date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def year_range_filter(ts: Column | str, year: int) -> Column:
    """True for timestamps inside one calendar year.

    A range on the raw column, unlike year(ts) = y, can be pushed to a
    columnar scan of a typed table and prune row groups.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    start = F.lit(f"{year:04d}-01-01 00:00:00").cast("timestamp")
    end = F.lit(f"{year + 1:04d}-01-01 00:00:00").cast("timestamp")
    return (c >= start) & (c < end)
