"""Arithmetic on wall-clock times (TIMESTAMP_NTZ), independent of the session time zone.

Spark's ``date_trunc`` and ``timestampdiff`` first convert to the session time zone, which shifts
any timestamp that falls in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    minute,
    month,
    trunc,
    year,
)

from tripledger.functions.values import Expr, as_column

MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 1440
SECONDS_PER_HOUR = 3600


def timestamp_ntz_literal(value: datetime | date | str) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return lit(str(value)).cast("timestamp_ntz")


def minutes_interval(minutes: int) -> Column:
    """Return an interval literal of the given number of minutes."""
    return expr(f"INTERVAL {minutes:d} MINUTES")


def event_date(ts: Expr) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(ts).cast("date")


def month_start(ts: Expr) -> Column:
    """Return the first day of the month as a date."""
    return trunc(event_date(ts), "month")


def month_index(ts: Expr) -> Column:
    """Return a month index in which consecutive calendar months differ by 1."""
    day = event_date(ts)
    return year(day) * 12 + month(day)


def time_bucket_start(ts: Expr, bucket_minutes: int) -> Column:
    """Floor a timestamp to the start of its bucket. The bucket size must divide a day evenly."""
    if bucket_minutes <= 0 or MINUTES_PER_DAY % bucket_minutes:
        raise ValueError(f"slots of {bucket_minutes} minutes don't tile a day")
    bucket_index = floor(_minute_of_day(ts) / bucket_minutes)
    return (
        event_date(ts).cast("timestamp_ntz")
        + minutes_interval(bucket_minutes) * bucket_index
    )


def hour_start(ts: Expr) -> Column:
    """Truncate a timestamp to the hour."""
    return time_bucket_start(ts, MINUTES_PER_HOUR)


def date_key(day: Expr) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    day = as_column(day)
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def duration_minutes(start: Expr, end: Expr) -> Column:
    """Return the signed number of minute boundaries crossed: 10:00:59 to 10:01:00 is 1."""
    days = datediff(event_date(end), event_date(start)).cast("long")
    return days * MINUTES_PER_DAY + _minute_of_day(end) - _minute_of_day(start)


def seconds_between(start: Expr, end: Expr) -> Column:
    """Return the signed elapsed time in seconds as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(19,6)")


def _minute_of_day(ts: Expr) -> Column:
    ts = as_column(ts)
    return hour(ts) * MINUTES_PER_HOUR + minute(ts)
