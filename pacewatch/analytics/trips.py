"""Per-plate movement analytics: report bursts, segment passages and trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, struct, when

from pacewatch.detection.pairing import MAX_PASSAGE_DURATION
from pacewatch.detection.segments import build_road_segments
from pacewatch.detection.sightings import PASS_KEY, has_pass_key
from pacewatch.functions.plates import is_readable_plate
from pacewatch.functions.times import (
    MINUTE,
    SECOND,
    elapsed_micros,
    elapsed_seconds,
    time_bucket,
)
from pacewatch.functions.values import is_finite, is_positive
from pacewatch.operators.ordered import with_adjacent_rows
from pacewatch.operators.sessions import aggregate_sessions, merge_intervals
from pacewatch.operators.sizing import broadcast_if_small

BURST_GAP = SECOND
TRIP_GAP = 30 * MINUTE

# Limits how much of one plate's history a task sorts at a time.
HISTORY_BLOCK_WIDTH = 10 * MINUTE


def merge_report_bursts(sightings: DataFrame) -> DataFrame:
    """Sessionize reports by plate and camera with a one-second gap, returning one row per pass."""
    finite_speed = when(is_finite("speed_reading"), col("speed_reading"))
    reports = (
        sightings.filter(has_pass_key())
        .groupBy(*PASS_KEY, "event_id")
        .agg(count("*").alias("copies"), F.max(finite_speed).alias("speed"))
    )
    bursts = aggregate_sessions(
        reports,
        ["car_plate", "camera_id"],
        "event_time",
        BURST_GAP,
        F.max("event_time").alias("last_time"),
        F.sum("copies").alias("row_count"),
        count_distinct("event_id").alias("event_id_count"),
        F.max("speed").alias("top_speed"),
    )
    return bursts.withColumnRenamed("session_start", "first_time")


def with_adjacent_passes(
    passes: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the plate's ``previous`` and ``following`` pass to each row, ordered by time and camera."""
    bucket = time_bucket("event_time", HISTORY_BLOCK_WIDTH)
    return with_adjacent_rows(
        passes, ["car_plate"], ["event_time", "camera_id"], bucket, extra_cols
    )


def find_segment_passages(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return consecutive passes of a plate at a segment's start and end, at most an hour apart.

    Includes vehicles within the speed limit, and only segments of positive length. ``gap_us`` is
    the travel time. Each reading is the maximum positive speed of its pass, or null if none.
    """
    reading = when(is_positive("speed_reading"), col("speed_reading"))
    passes = (
        sightings.filter(has_pass_key())
        .groupBy(*PASS_KEY)
        .agg(F.max(reading).alias("reading"))
    )
    transitions = with_adjacent_passes(passes, ["reading"]).select(
        "car_plate",
        col("camera_id").alias("camera_id_start"),
        col("following.camera_id").alias("camera_id_end"),
        col("event_time").alias("timestamp_start"),
        elapsed_micros("event_time", "following.event_time").alias("gap_us"),
        col("reading").alias("reading_start"),
        col("following.reading").alias("reading_end"),
    )
    segment_key = ["camera_id_start", "camera_id_end"]
    segments = build_road_segments(cameras).filter(is_positive("distance_km"))
    return transitions.filter(col("gap_us").between(1, MAX_PASSAGE_DURATION)).join(
        broadcast_if_small(segments.select(*segment_key, "distance_km", "speed_limit")),
        segment_key,
    )


def count_trips_by_origin_destination(sightings: DataFrame) -> DataFrame:
    """Count trips by origin and destination camera. A gap of over 30 minutes ends a trip."""
    waypoint = struct("event_time", "camera_id")
    intervals = sightings.filter(
        has_pass_key() & is_readable_plate("car_plate")
    ).select(
        "car_plate",
        col("event_time").alias("span_start"),
        col("event_time").alias("span_end"),
        waypoint.alias("first"),
        waypoint.alias("last"),
    )
    trips = merge_intervals(intervals, ["car_plate"], TRIP_GAP, first=F.min, last=F.max)
    return trips.groupBy(
        col("first.camera_id").alias("origin_camera_id"),
        col("last.camera_id").alias("destination_camera_id"),
    ).agg(
        count("*").alias("trip_count"),
        count_distinct("car_plate").alias("plate_count"),
        avg(elapsed_seconds("span_start", "span_end")).alias("mean_seconds"),
    )
