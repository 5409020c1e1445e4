"""Operational dashboard tables: camera load, violation counts and outages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lead,
    lit,
    window,
)

from pacewatch.detection.segments import filter_to_known_cameras, with_speed_limit
from pacewatch.functions.speed import is_speeding
from pacewatch.functions.times import HOUR, elapsed_micros, utc_day, utc_hour
from pacewatch.functions.values import is_finite
from pacewatch.operators.sessions import merge_intervals
from pacewatch.schemas import (
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    VIOLATION_SCHEMA,
    build_schema,
)
from pacewatch.sources.scratch import staged
from pacewatch.sources.store import Store
from pacewatch.sources.tables import MicroBatchId, StoredTable
from pacewatch.streaming.detector import build_violation_job
from pacewatch.streaming.jobs import StreamJob
from pacewatch.streaming.repeats import find_existing_keys
from pacewatch.streaming.watermarks import (
    FeedStream,
    union_without_watermark,
    unshift_event_time,
    union_with_watermarks,
)

LOAD_WINDOW_DURATION = "15 minutes"
LOAD_SLIDE_DURATION = "5 minutes"
OUTAGE_THRESHOLD = 2 * HOUR

CAMERA_LOAD_SCHEMA = build_schema(
    camera_id=LONG,
    period_start=TIMESTAMP,
    reading_count=LONG,
    mean_speed=DOUBLE,
    top_speed=DOUBLE,
    speeding_count=LONG,
)
VIOLATION_COUNTS_SCHEMA = build_schema(
    hour_start=TIMESTAMP,
    camera_id_end=LONG,
    violation_type=STRING,
    violation_count=LONG,
    top_speed=DOUBLE,
)
ACTIVITY_SCHEMA = build_schema(camera_id=LONG, span_start=TIMESTAMP, span_end=TIMESTAMP)
OUTAGE_SCHEMA = build_schema(
    camera_id=LONG, silent_from=TIMESTAMP, resumed_at=TIMESTAMP
)


def get_camera_load_table(store: Store) -> StoredTable:
    """Return the table of volume and speed per camera (15-minute window, 5-minute slide)."""
    return store.live_table(
        "camera_load", build_schema(CAMERA_LOAD_SCHEMA, day=DATE), "day"
    )


def get_violation_counts_table(store: Store) -> StoredTable:
    """Return the table of distinct violation counts per hour, end camera and type."""
    return store.live_table(
        "violation_counts", build_schema(VIOLATION_COUNTS_SCHEMA, day=DATE), "day"
    )


def get_camera_outages_table(store: Store) -> StoredTable:
    """Return the table of reporting gaps over two hours. ``resumed_at`` is null while ongoing."""
    return store.live_table("camera_outages", OUTAGE_SCHEMA)


def camera_load_job(store: Store, feeds: Sequence[FeedStream]) -> StreamJob:
    """Build a job that upserts each window into ``camera_load`` from its first reading onward."""
    name = "camera_load"
    readings_df = union_with_watermarks(store, name, feeds).filter(
        is_finite("speed_reading")
    )
    windowed_df = (
        with_speed_limit(readings_df, store.cameras_in_force())
        .groupBy(
            "camera_id", window("event_time", LOAD_WINDOW_DURATION, LOAD_SLIDE_DURATION)
        )
        .agg(
            count("*").alias("reading_count"),
            avg("speed_reading").alias("mean_speed"),
            F.max("speed_reading").alias("top_speed"),
            count_if(is_speeding("speed_reading", "speed_limit")).alias(
                "speeding_count"
            ),
        )
        .withColumn("period_start", unshift_event_time("window.start"))
        .select(*CAMERA_LOAD_SCHEMA.names, utc_day("period_start").alias("day"))
    )

    def write_batch(updates_df: DataFrame, _: MicroBatchId) -> None:
        get_camera_load_table(store).upsert(updates_df, ["camera_id", "period_start"])

    return StreamJob(name, windowed_df, write_batch, output_mode="update")


def violation_counts_job(store: Store, feeds: Sequence[FeedStream]) -> StreamJob:
    """Build a job that maintains ``violation_counts``, counting each distinct violation once.

    Counted violations are tracked in a table partitioned by day. It is updated after the counts,
    so a micro-batch replayed after a crash between the two writes finds the same new violations.
    """
    name = "violation_counts"
    counts_table = get_violation_counts_table(store)
    dedup_table = store.live_table(
        "counted_violations", build_schema(VIOLATION_SCHEMA, day=DATE), "day"
    )

    def write_batch(violations_df: DataFrame, batch_id: MicroBatchId) -> None:
        batch_df = violations_df.withColumn("day", utc_day("timestamp_start"))
        days = dedup_table.partitions_of(batch_df)
        existing_df = find_existing_keys(
            dedup_table, batch_df, VIOLATION_SCHEMA.names, "timestamp_start"
        )
        uncounted_df = batch_df.distinct().join(
            existing_df, VIOLATION_SCHEMA.names, "left_anti"
        )
        with staged(store.spark, uncounted_df) as staged_df:
            counts_table.rewrite(
                lambda df: _update_violation_counts(df, staged_df), days, batch_id
            )
            dedup_table.append(staged_df, batch_id)

    return build_violation_job(store, name, feeds, write_batch)


def camera_silence_job(store: Store, feeds: Sequence[FeedStream]) -> StreamJob:
    """Build a job that maintains ``camera_outages`` using event time only.

    The job stores each camera's activity intervals, one row per outage, and merges every batch
    into them. A late-arriving sighting can therefore shorten or remove an outage.
    """
    activity_table = store.live_table("camera_activity", ACTIVITY_SCHEMA)

    def write_batch(batch_df: DataFrame, _: MicroBatchId) -> None:
        activity_table.rewrite(
            lambda df: merge_intervals(
                df.union(batch_df), ["camera_id"], OUTAGE_THRESHOLD
            )
        )
        get_camera_outages_table(store).replace(_find_outages(activity_table.read()))

    sightings_df = union_without_watermark(feeds).filter(isnotnull("event_time"))
    intervals_df = filter_to_known_cameras(
        sightings_df, store.cameras_in_force()
    ).select(
        "camera_id",
        col("event_time").alias("span_start"),
        col("event_time").alias("span_end"),
    )
    return StreamJob("camera_silence", intervals_df, write_batch)


def _update_violation_counts(
    counts_df: DataFrame, violations_df: DataFrame
) -> DataFrame:
    increments_df = violations_df.select(
        utc_hour("timestamp_start").alias("hour_start"),
        "camera_id_end",
        "violation_type",
        lit(1).alias("violation_count"),
        col("speed_reading").alias("top_speed"),
        "day",
    )
    return (
        counts_df.unionByName(increments_df)
        .groupBy("day", "hour_start", "camera_id_end", "violation_type")
        .agg(
            F.sum("violation_count").alias("violation_count"),
            F.max("top_speed").alias("top_speed"),
        )
    )


def _find_outages(activity_df: DataFrame) -> DataFrame:
    """Find gaps over the threshold, measuring ongoing ones to the latest event from any camera."""
    resumed_at = lead("span_start").over(
        Window.partitionBy("camera_id").orderBy("span_start")
    )
    gaps_df = activity_df.select(
        "camera_id",
        col("span_end").alias("silent_from"),
        resumed_at.alias("resumed_at"),
    )
    gap_end = coalesce("resumed_at", activity_df.agg(F.max("span_end")).scalar())
    return gaps_df.filter(elapsed_micros("silent_from", gap_end) > OUTAGE_THRESHOLD)
