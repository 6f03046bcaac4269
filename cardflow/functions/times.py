"""Arithmetic on `timestamp_ntz` columns that is independent of the session time zone.

`date_trunc`, `unix_timestamp` and `timestampdiff` convert to the session time zone first, which
shifts timestamps that fall in a daylight saving time gap.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, trunc


def interval_literal(**duration: float) -> Column:
    """Build an interval literal from `timedelta` arguments, e.g. `interval_literal(minutes=30)`."""
    return lit(f"{timedelta(**duration).total_seconds():.6f}").cast("interval second")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from `start` to a later `end`, rounded down."""
    return (end - start).cast("long")


def time_bucket_index(timestamp: Column, **duration: float) -> Column:
    """Return the index of the fixed-width bucket containing `timestamp`, counted from year 0."""
    seconds_since_origin = seconds_between(
        lit("0000-01-01").cast("timestamp_ntz"), timestamp
    )
    return call_function(
        "div", seconds_since_origin, lit(int(timedelta(**duration).total_seconds()))
    )


def truncate_to_day(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a date or timestamp column to the first day of its month."""
    return trunc(truncate_to_day(timestamp_col), "month")
