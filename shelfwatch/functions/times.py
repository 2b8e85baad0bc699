"""Arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def hours(count: int) -> Column:
    """Return an interval of `count` hours."""
    return F.expr(f"INTERVAL {count:d} HOURS")


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed seconds, including fractions, between two named timestamp columns."""
    return F.expr(f"double(cast({end} - {start} AS decimal(18, 6)))")


def week_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week, as a date."""
    return F.trunc(F.to_date(timestamp), "week")
