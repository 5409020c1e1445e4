"""Queries that return the streaming output tables after a replay of the snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, percentile_approx, unix_seconds, when

from pacewatch import retention
from pacewatch.functions.times import utc_day
from pacewatch.plans import shared_sql as sql
from pacewatch.plans.rehearsal import ReplayEnvironment
from pacewatch.streaming import alerts, archive, dashboards, tracking
from pacewatch.streaming.intake import build_intake_jobs, read_landed_feeds


def stream_sighting_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded messages in two batches and return the resulting sighting archive."""
    env = ReplayEnvironment(spark, data_dir)
    store = env.store
    messages = env.table("feed_messages")
    feeds = env.message_feeds()
    broker_time_s = unix_seconds("broker_time")
    is_first_half = broker_time_s <= (
        messages.agg(percentile_approx(broker_time_s, 0.5)).first()[0] or 0
    )
    intake_jobs = build_intake_jobs(store, env.topics, feeds)
    archive_job = archive.archive_job(store, read_landed_feeds(store, feeds))
    for batch in (messages.filter(is_first_half), messages.filter(~is_first_half)):
        env.deliver_messages(feeds, batch)
        env.runner.drain(*intake_jobs, archive_job)
    archived = archive.get_sighting_archive(store).read()
    return archived.select(
        *archive.SIGHTING_DEDUP_KEYS, "event_date", "event_id", "producer_id"
    )


def archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anonymize non-violating sightings older than a week and label each row's retention action."""
    env = ReplayEnvironment(spark, data_dir)
    archive_table = archive.get_sighting_archive(env.store)
    archive_table.replace(
        env.table("sightings").withColumn("event_date", utc_day("event_time"))
    )
    retention.anonymize_expired_sightings(archive_table, env.table("cameras"))
    action = (
        when(
            ~retention.is_expired(retention.get_last_expired_day(archive_table)),
            "recent",
        )
        .when(isnotnull("car_plate"), "evidence")
        .otherwise("erased")
    )
    return archive_table.read().withColumn("action", action).drop("event_date")


ARCHIVE_RETENTION_SQL = f"""
WITH pairs AS MATERIALIZED {sql.average_violations()},
judged AS (
    SELECT sightings.*,
           CASE WHEN CAST(event_time AS DATE) + 7 > CAST(max(event_time) OVER () AS DATE)
                THEN 'recent'
                WHEN car_plate <> '' AND event_time IS NOT NULL AND speed_reading IS NOT NULL
                 AND (is_paired OR {sql.IS_SPEEDING}) THEN 'evidence'
                ELSE 'erased' END AS action
    FROM sightings LEFT JOIN cameras USING (camera_id)
    LEFT JOIN (SELECT car_plate, camera_id_start, timestamp_start, true FROM pairs
               UNION SELECT car_plate, camera_id_end, timestamp_end, true FROM pairs
    ) paired(car_plate, camera_id, event_time, is_paired) USING (car_plate, camera_id, event_time))
SELECT * REPLACE (CASE WHEN action <> 'erased' THEN event_id END AS event_id,
                  CASE WHEN action <> 'erased' THEN car_plate END AS car_plate)
FROM judged
"""


def stream_camera_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each camera's volume and speed over 15-minute windows sliding every 5 minutes."""
    store = ReplayEnvironment(spark, data_dir).replay_archive(
        dashboards.camera_load_job, "cameras"
    )
    return dashboards.get_camera_load_table(store).read().drop("day")


STREAM_CAMERA_LOAD_SQL = """
SELECT camera_id, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back) AS period_start,
       count(*) AS reading_count, avg(speed_reading) AS mean_speed,
       max(speed_reading) AS top_speed,
       count(*) FILTER (speed_reading > speed_limit) AS speeding_count
FROM sightings JOIN cameras USING (camera_id), unnest([0, 5, 10]) steps(back)
WHERE event_time IS NOT NULL AND isfinite(speed_reading) GROUP BY ALL
"""


def stream_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's distinct violation counts per hour, end camera and type."""
    store = ReplayEnvironment(spark, data_dir).replay_archive(
        dashboards.violation_counts_job, "cameras"
    )
    return dashboards.get_violation_counts_table(store).read().drop("day")


STREAM_VIOLATION_COUNTS_SQL = f"""
SELECT date_trunc('hour', timestamp_start) AS hour_start, camera_id_end, violation_type,
       count(*) AS violation_count, max(speed_reading) AS top_speed
FROM {sql.violations()} GROUP BY ALL
"""


def stream_camera_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect camera outages, defined as more than two hours without a sighting."""
    store = ReplayEnvironment(spark, data_dir).replay_archive(
        dashboards.camera_silence_job, "cameras"
    )
    return dashboards.get_camera_outages_table(store).read()


STREAM_CAMERA_SILENCE_SQL = """
SELECT camera_id, event_time AS silent_from,
       lead(event_time) OVER (PARTITION BY camera_id ORDER BY event_time) AS resumed_at
FROM sightings SEMI JOIN cameras USING (camera_id) WHERE event_time IS NOT NULL
QUALIFY coalesce(resumed_at, max(event_time) OVER ()) > silent_from + INTERVAL 2 HOUR
"""


def stream_plate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each plate's sightings into trips, splitting on gaps of over 30 minutes."""
    store = ReplayEnvironment(spark, data_dir).replay_archive(tracking.plate_trips_job)
    return tracking.get_plate_trips_table(store).read().drop("day")


STREAM_PLATE_TRIPS_SQL = f"SELECT * FROM {sql.TRIPS}"


def stream_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the camera and time of each plate's latest sighting, with its registered owner."""
    store = ReplayEnvironment(spark, data_dir).replay_archive(
        tracking.last_seen_job, "vehicles"
    )
    return tracking.last_seen(store)


STREAM_LAST_SEEN_SQL = f"""
SELECT seen.*, owner_name
FROM (SELECT car_plate, min(event_time) AS first_seen, max(event_time) AS last_seen,
             last(camera_id ORDER BY event_time, camera_id) AS last_camera_id,
             count(*) AS sighting_count
      FROM {sql.LOCATED_SIGHTINGS} GROUP BY ALL) seen
LEFT JOIN vehicles USING (car_plate)
"""


def stream_persistent_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for speeding three times in ten minutes, at most one per plate per hour."""
    store = ReplayEnvironment(spark, data_dir).replay_archive(
        alerts.speeder_alerts_job, "cameras"
    )
    return alerts.speeder_alerts(store)


STREAM_PERSISTENT_SPEEDERS_SQL = """
WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY car_plate ORDER BY event_time
                             RANGE INTERVAL 10 MINUTE PRECEDING) AS hit_count
    FROM (SELECT DISTINCT car_plate, event_time FROM sightings JOIN cameras USING (camera_id)
          WHERE car_plate <> '' AND event_time IS NOT NULL
            AND isfinite(speed_reading) AND speed_reading > speed_limit)
    QUALIFY hit_count >= 3),
alerts AS (
    SELECT car_plate, min(event_time) AS alert_time, CAST(1 AS BIGINT) AS alert_no,
           arg_min(hit_count, event_time) AS hit_count
    FROM candidates GROUP BY car_plate
    UNION ALL
    SELECT c.car_plate, min(c.event_time), a.alert_no + 1, arg_min(c.hit_count, c.event_time)
    FROM alerts a JOIN candidates c
      ON c.car_plate = a.car_plate AND c.event_time >= a.alert_time + INTERVAL 1 HOUR
    GROUP BY c.car_plate, a.alert_no)
SELECT * FROM alerts
"""
