"""Date and time helpers in UTC, independent of the session's time zone and locale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    current_timestamp,
    date_add,
    date_from_unix_date,
    dayname,
    dayofweek,
    explode,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

from spendtrail.functions.columns import ColumnOrName, as_column

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def weekday_parts(date: ColumnOrName) -> list[Column]:
    """Return the ``dow`` (1 = Sunday to 7 = Saturday) and ``weekday`` (``Sun`` to ``Sat``) columns."""
    return [dayofweek(date).alias("dow"), dayname(date).alias("weekday")]


def is_weekend(date: ColumnOrName) -> Column:
    """Check whether a date is a Saturday or a Sunday."""
    return weekday(date) >= 5


def relative_date(days: int, as_of: dt.date | None = None) -> Column:
    """Return the date ``days`` after ``as_of``, which defaults to the current UTC date."""
    return date_add(lit(as_of) if as_of else utc_date(current_timestamp()), days)


def utc_midnight(date: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(date).cast("bigint") * DAY_SECONDS)


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing a timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(timestamp, DAY_SECONDS).cast("int"))


def explode_int_range(start: Column | int, end: Column | int) -> Column:
    """Generate one row per integer from ``start`` to ``end`` inclusive, or no rows if ``end`` is smaller or null."""
    start, end = lit(start), lit(end)
    return explode(when(end >= start, sequence(start, end)))


def explode_date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per date from ``start`` to ``end`` inclusive, or no rows if ``end`` is earlier or null."""
    start, end = as_column(start), as_column(end)
    return explode(when(end >= start, sequence(start, end)))
