"""Validation and deduplication of sightings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, isnull

from pacewatch.functions.values import first_failed_check, has_text

# Deduplication key: a pass is one plate at one camera at one instant, however often reported.
PASS_KEY = ("car_plate", "camera_id", "event_time")


def has_pass_key() -> Column:
    """Check that a sighting has a non-empty plate, a camera id and an event time."""
    return has_text("car_plate") & isnotnull("camera_id") & isnotnull("event_time")


def filter_usable_sightings(sightings: DataFrame) -> DataFrame:
    """Return the sightings that have a complete pass key and a speed reading."""
    return sightings.filter(has_pass_key() & isnotnull("speed_reading"))


def unusable_reason() -> Column:
    """Return the name of the first check a sighting fails, or null if it is usable."""
    return first_failed_check(
        no_plate=~has_text("car_plate"),
        no_camera=isnull("camera_id"),
        bad_time=isnull("event_time"),
        no_speed=isnull("speed_reading"),
    )


def find_unusable_sightings(sightings: DataFrame) -> DataFrame:
    """Return the sightings that fail validation, each with its ``reason``."""
    return sightings.withColumn("reason", unusable_reason()).filter(isnotnull("reason"))


def deduplicate_passes(sightings: DataFrame) -> DataFrame:
    """Return one row per pass. Partial aggregation drops duplicates before the shuffle."""
    return sightings.filter(has_pass_key()).select(*PASS_KEY).distinct()
