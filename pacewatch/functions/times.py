"""Timestamp arithmetic in integer microseconds. Days and hours are always UTC."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    transform,
    unix_date,
    unix_micros,
    weekday,
)

from pacewatch.functions.values import ColumnOrName, floor_to

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def time_bucket(timestamp: ColumnOrName, width_micros: Column | int) -> Column:
    """Return the start of the bucket containing ``timestamp``, in epoch microseconds."""
    return floor_to(unix_micros(timestamp), width_micros)


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate ``timestamp`` to the UTC hour."""
    return timestamp_micros(time_bucket(timestamp, HOUR))


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date((time_bucket(timestamp, DAY) / DAY).cast("int"))


def day_start(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of ``day``."""
    return timestamp_micros(unix_date(day).cast("bigint") * DAY)


def hours_in_day(day: ColumnOrName) -> Column:
    """Return an array of the start timestamps of the 24 hours in ``day``."""
    midnight = unix_micros(day_start(day))
    return transform(
        sequence(midnight, midnight + DAY - HOUR, lit(HOUR)), timestamp_micros
    )


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return (pmod(unix_micros(timestamp), DAY) / HOUR).cast("int")


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Check whether ``timestamp`` falls on a Saturday or Sunday."""
    return weekday(utc_day(timestamp)) >= 5


def add_micros(timestamp: ColumnOrName, micros: Column | int) -> Column:
    """Add a number of microseconds to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def elapsed_micros(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, with microsecond precision."""
    return elapsed_micros(start, end) / SECOND
