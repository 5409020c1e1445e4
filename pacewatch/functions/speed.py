"""Speed and travel time calculations. Speeds are in km/h and distances in km."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, floor, isnan, lit, try_divide, when

from pacewatch.functions.times import SECOND
from pacewatch.functions.values import ColumnOrName, to_column, is_positive

SECONDS_PER_HOUR = 3600

# Readings above this speed are treated as sensor faults.
MAX_PLAUSIBLE_SPEED = 300

_MAX_LONG = 2**63 - 1


def is_speeding(speed: ColumnOrName, limit: ColumnOrName) -> Column:
    """Check that a speed exceeds the limit. Excludes NaN, which Spark sorts above every number."""
    speed, limit = to_column(speed), to_column(limit)
    return speed.isNotNull() & limit.isNotNull() & ~isnan(speed) & (speed > limit)


def is_plausible(speed: ColumnOrName) -> Column:
    """Check that a speed is positive and at most ``MAX_PLAUSIBLE_SPEED``."""
    return is_positive(speed) & (to_column(speed) <= MAX_PLAUSIBLE_SPEED)


def average_speed(distance_km: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return the average speed in km/h, or null if the duration is zero."""
    return try_divide(distance_km, to_column(seconds) / SECONDS_PER_HOUR)


def min_travel_micros(distance_km: ColumnOrName, limit: ColumnOrName) -> Column:
    """Return the minimum legal travel time, or null unless both inputs are positive and finite.

    The time is rounded to nanoseconds before being truncated to microseconds. Otherwise the
    floating-point error in ``0.3 - 0.1`` km would turn 8 s at 90 km/h into 7.999999 s. On
    overflow, the result is capped at the maximum bigint.
    """
    seconds = try_divide(distance_km, to_column(limit) / SECONDS_PER_HOUR)
    uncapped_micros = floor(seconds.try_cast("decimal(22,9)") * SECOND)
    micros = coalesce(uncapped_micros.try_cast("bigint"), lit(_MAX_LONG))
    return when(is_positive(distance_km) & is_positive(limit), micros)
