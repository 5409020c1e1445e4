"""Streaming jobs that sessionize sightings into trips and track each plate's latest sighting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    session_window,
    size,
    struct,
)

from pacewatch.analytics.trips import TRIP_GAP
from pacewatch.detection.sightings import has_pass_key
from pacewatch.functions.times import utc_day
from pacewatch.schemas import DATE, LONG, STRING, TIMESTAMP, build_schema
from pacewatch.sources.store import Store
from pacewatch.sources.tables import StoredTable
from pacewatch.streaming.jobs import StreamJob
from pacewatch.streaming.watermarks import (
    FeedStream,
    union_without_watermark,
    unshift_event_time,
    union_with_watermarks,
)

TRIP_SCHEMA = build_schema(
    car_plate=STRING,
    trip_start=TIMESTAMP,
    trip_end=TIMESTAMP,
    first_camera_id=LONG,
    last_camera_id=LONG,
    sighting_count=LONG,
    camera_count=LONG,
)
PLATE_TOTALS_SCHEMA = build_schema(
    car_plate=STRING,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    last_camera_id=LONG,
    sighting_count=LONG,
)


def get_plate_trips_table(store: Store) -> StoredTable:
    """Return the table of completed trips, partitioned by end date."""
    return store.live_table("plate_trips", build_schema(TRIP_SCHEMA, day=DATE), "day")


def last_seen(store: Store) -> DataFrame:
    """Return one row per plate with its latest sighting and registered ``owner_name``."""
    owners_df = store.vehicles.read().select("car_plate", "owner_name")
    return _get_plate_totals_table(store).read().join(owners_df, "car_plate", "left")


def plate_trips_job(store: Store, feeds: Sequence[FeedStream]) -> StreamJob:
    """Build a job that appends each trip to ``plate_trips`` after over 30 minutes of inactivity."""
    job_name = "plate_trips"
    time_and_camera = struct("event_time", "camera_id")
    trips_df = (
        union_with_watermarks(store, job_name, feeds)
        .filter(has_pass_key())
        .groupBy("car_plate", session_window("event_time", f"{TRIP_GAP} microseconds"))
        .agg(
            unshift_event_time(F.min(time_and_camera)["event_time"]).alias(
                "trip_start"
            ),
            unshift_event_time(F.max(time_and_camera)["event_time"]).alias("trip_end"),
            F.min(time_and_camera)["camera_id"].alias("first_camera_id"),
            F.max(time_and_camera)["camera_id"].alias("last_camera_id"),
            count("*").alias("sighting_count"),
            size(collect_set("camera_id")).alias("camera_count"),
        )
        .select(*TRIP_SCHEMA.names, utc_day("trip_end").alias("day"))
    )
    return StreamJob(
        job_name,
        trips_df,
        get_plate_trips_table(store).append,
        waits_for_watermark=True,
    )


def last_seen_job(store: Store, feeds: Sequence[FeedStream]) -> StreamJob:
    """Build a job that updates ``last_seen`` by appending one row per changed plate in each batch.

    Merging totals is order-independent, so the job is stateless and unaffected by late arrival.
    """
    sightings_df = union_without_watermark(feeds).filter(has_pass_key())
    partial_totals_df = sightings_df.select(
        "car_plate",
        col("event_time").alias("first_seen"),
        col("event_time").alias("last_seen"),
        col("camera_id").alias("last_camera_id"),
        lit(1).alias("sighting_count"),
    )
    return StreamJob(
        "last_seen", partial_totals_df, _get_plate_totals_table(store).append
    )


def _get_plate_totals_table(store: Store) -> StoredTable:
    return store.live_table("last_seen", PLATE_TOTALS_SCHEMA, merge=_merge_plate_totals)


def _merge_plate_totals(totals: DataFrame) -> DataFrame:
    latest = F.max(struct("last_seen", "last_camera_id"))
    return totals.groupBy("car_plate").agg(
        F.min("first_seen").alias("first_seen"),
        latest["last_seen"].alias("last_seen"),
        latest["last_camera_id"].alias("last_camera_id"),
        F.sum("sighting_count").alias("sighting_count"),
    )
