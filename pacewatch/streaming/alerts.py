"""Patrol alerts for repeat speeders.

A *hit* is a distinct plate and event time with a reading above the limit. It raises an alert if it
is at least the plate's third within ten minutes and the plate has had no alert for an hour or more.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    row_number,
    timestamp_micros,
    unix_micros,
)

from pacewatch.detection.segments import with_speed_limit
from pacewatch.functions.speed import is_speeding
from pacewatch.functions.times import HOUR, MINUTE, elapsed_micros, add_micros, utc_day
from pacewatch.functions.values import has_text, is_finite
from pacewatch.operators.pacing import throttle_events, trailing_counts
from pacewatch.schemas import DATE, LONG, STRING, TIMESTAMP, build_schema
from pacewatch.sources.store import Store
from pacewatch.sources.tables import MicroBatchId, StoredTable
from pacewatch.streaming.jobs import StreamJob
from pacewatch.streaming.watermarks import (
    FeedStream,
    unshift_event_time,
    union_with_watermarks,
)

ALERT_HIT_THRESHOLD = 3
HIT_WINDOW = 10 * MINUTE
ALERT_COOLDOWN = HOUR

HIT_SCHEMA = build_schema(car_plate=STRING, event_time=TIMESTAMP)
ALERT_SCHEMA = build_schema(car_plate=STRING, alert_time=TIMESTAMP, hit_count=LONG)


def speeder_alerts(store: Store) -> DataFrame:
    """Return all alerts, numbered per plate by ``alert_no``. A plate has at most one per hour."""
    alert_no = row_number().over(Window.partitionBy("car_plate").orderBy("alert_time"))
    numbered_df = (
        _get_alerts_table(store).read().withColumn("alert_no", alert_no.cast("bigint"))
    )
    return numbered_df.select("car_plate", "alert_time", "alert_no", "hit_count")


def speeder_alerts_job(store: Store, feeds: Sequence[FeedStream]) -> StreamJob:
    """Build a job that appends to ``speeder_alerts`` as hits are finalized.

    Alerts cannot be retracted, so hits are buffered in state until the watermark passes them and
    reach the sink in event-time order. State is keyed by plate and event time, not by plate alone,
    to avoid skew from a hot plate. Each batch looks back over only ten minutes of hits and one
    hour of alerts.
    """
    name = "speeder_alerts"
    alerts_table = _get_alerts_table(store)
    hits_table = store.live_table("recent_hits", HIT_SCHEMA)

    def write_batch(hits_df: DataFrame, batch_id: MicroBatchId) -> None:
        lookback_start = add_micros("event_time", -ALERT_COOLDOWN)
        day = explode(array(utc_day(lookback_start), utc_day("event_time"))).alias(
            "day"
        )
        (cutoff_micros,) = hits_df.agg(unix_micros(F.min(lookback_start))).first()
        alerts_df = alerts_table.read(alerts_table.partitions_of(hits_df.select(day)))
        recent_alerts_df = alerts_df.filter(
            col("alert_time") > timestamp_micros(lit(cutoff_micros))
        )
        new_alerts_df = detect_new_alerts(hits_df, hits_table.read(), recent_alerts_df)
        alerts_table.append(
            new_alerts_df.withColumn("day", utc_day("alert_time")), batch_id
        )
        hits_table.rewrite(
            lambda df: _filter_recent_hits(df.union(hits_df)), delivery=batch_id
        )

    hits_df = (
        with_speed_limit(
            union_with_watermarks(store, name, feeds), store.cameras_in_force()
        )
        .filter(has_text("car_plate") & is_finite("speed_reading"))
        .filter(is_speeding("speed_reading", "speed_limit"))
        .groupBy(*HIT_SCHEMA.names)
        .count()
        .select("car_plate", unshift_event_time("event_time").alias("event_time"))
    )
    return StreamJob(name, hits_df, write_batch, waits_for_watermark=True)


def detect_new_alerts(
    hits_df: DataFrame, prior_hits_df: DataFrame, prior_alerts_df: DataFrame
) -> DataFrame:
    """Return the alerts raised by ``hits_df``. Prior hits and alerts must precede all its rows."""
    all_hits_df = hits_df.withColumn("is_new", lit(True)).unionByName(
        prior_hits_df.withColumn("is_new", lit(False))
    )
    counts_df = trailing_counts(all_hits_df, "car_plate", "event_time", HIT_WINDOW)
    last_alert_df = prior_alerts_df.groupBy("car_plate").agg(
        F.max("alert_time").alias("last_alert")
    )
    cooldown_elapsed = isnull("last_alert") | (
        elapsed_micros("last_alert", "event_time") >= ALERT_COOLDOWN
    )
    candidates_df = (
        counts_df.filter(col("is_new") & (col("trailing_count") >= ALERT_HIT_THRESHOLD))
        .join(last_alert_df, "car_plate", "left")
        .filter(cooldown_elapsed)
    )
    return throttle_events(
        candidates_df, "car_plate", "event_time", ALERT_COOLDOWN
    ).select(
        "car_plate",
        col("event_time").alias("alert_time"),
        col("trailing_count").alias("hit_count"),
    )


def _get_alerts_table(store: Store) -> StoredTable:
    return store.live_table(
        "speeder_alerts", build_schema(ALERT_SCHEMA, day=DATE), "day"
    )


def _filter_recent_hits(hits_df: DataFrame) -> DataFrame:
    max_event_time = hits_df.agg(F.max("event_time")).scalar()
    return hits_df.filter(elapsed_micros("event_time", max_event_time) <= HIT_WINDOW)
