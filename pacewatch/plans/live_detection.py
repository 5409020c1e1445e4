"""Queries that replay recorded messages and archived sightings through the streaming detector."""

import logging
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, percentile_approx, unix_micros

from pacewatch.deployment import run_deployment
from pacewatch.detection.pairing import pair_sightings
from pacewatch.detection.sightings import filter_usable_sightings
from pacewatch.feeds import FEEDS, MAX_WATERMARK_DELAY, Feed
from pacewatch.operators.sizing import with_group_totals
from pacewatch.plans import shared_sql as sql
from pacewatch.plans.rehearsal import ReplayEnvironment
from pacewatch.registry.loading import load_cameras
from pacewatch.review import read_export, review_tables
from pacewatch.schemas import VIOLATION_SCHEMA
from pacewatch.session import run_concurrently
from pacewatch.sources.scratch import new_scratch_path, materialize_to_parquet
from pacewatch.sources.store import Store
from pacewatch.streaming import detector
from pacewatch.streaming.intake import build_intake_jobs, read_landed_feeds
from pacewatch.streaming.jobs import JobFactory
from pacewatch.streaming.replay import Replay
from pacewatch.streaming.runner import get_late_row_count
from pacewatch.streaming.watermarks import FeedStream

log = logging.getLogger(__name__)

Result = TypeVar("Result")

_WITH_DECODED = f"WITH decoded AS MATERIALIZED {sql.MESSAGE_SIGHTINGS}"


def stream_violation_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full detector on the recorded messages and return the resulting ledger."""
    return _run_check(spark, data_dir, detector.ledger_job).ledger.violations()


STREAM_VIOLATION_LEDGER_SQL = f"{_WITH_DECODED} {sql.flat_ledger_sql('decoded')}"


def stream_instant_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded messages and return the instantaneous speed violations detected."""
    store = _run_check(spark, data_dir, detector.instant_job)
    return (
        detector.get_instant_violations_table(store)
        .read()
        .select(*VIOLATION_SCHEMA.names)
    )


STREAM_INSTANT_VIOLATIONS_SQL = (
    f"{_WITH_DECODED} SELECT * FROM {sql.instant_violations_sql('decoded')}"
)


def stream_average_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded messages and return the average-speed violations detected."""
    store = _run_check(spark, data_dir, detector.average_job)
    return (
        detector.get_average_violations_table(store)
        .read()
        .select(*VIOLATION_SCHEMA.names)
    )


STREAM_AVERAGE_VIOLATIONS_SQL = f"""
{_WITH_DECODED} SELECT car_plate, {sql.VIOLATION_DETAIL_COLUMNS} FROM {sql.average_violations("decoded")}
"""


def stream_unmatched_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recorded sightings whose join window expires without a speeding match."""
    store = _run_check(spark, data_dir, detector.unmatched_job)
    return (
        detector.unmatched_audit(store).read().select(*detector.UNMATCHED_SCHEMA.names)
    )


STREAM_UNMATCHED_AUDIT_SQL = f"""
{_WITH_DECODED}
SELECT car_plate, camera_id_start, timestamp_start, producer_id, processing_time
FROM {sql.speeding_pairs_sql("decoded")} WHERE camera_id_end IS NULL
"""


def audit_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the detector's unmatched sightings and rejected messages, then read them back."""
    store = _run_check(spark, data_dir, detector.ledger_job)
    export_dir = new_scratch_path(spark, "export")
    review_tables(store, ["unmatched", "refused_messages"], export_dir)
    unmatched = read_export(store, "unmatched", export_dir).select(
        lit("unmatched").alias("table_name"), *detector.UNMATCHED_SCHEMA.names
    )
    rejected = read_export(store, "refused_messages", export_dir).select(
        lit("quarantine").alias("table_name"),
        "topic",
        "msg_partition",
        "msg_offset",
        "reason",
        col("msg_value").alias("value_hex"),
    )
    return unmatched.unionByName(rejected, allowMissingColumns=True)


AUDIT_EXPORT_SQL = f"""
SELECT 'unmatched' AS table_name, * FROM ({STREAM_UNMATCHED_AUDIT_SQL})
UNION ALL BY NAME
SELECT 'quarantine' AS table_name, topic, msg_partition, msg_offset, reason,
       hex(msg_value) AS value_hex
FROM {sql.DECODED_MESSAGES} WHERE reason IS NOT NULL
"""


def stream_independent_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run separate detectors for feeds A to B, B to C and C to A, with feed C initially idle.

    ``stored_early`` flags the output rows written before feed C delivered any messages.
    """
    env = ReplayEnvironment(spark, data_dir)
    store, (*active_feeds, idle_feed) = env.store, FEEDS
    _run_with_cameras(env, lambda: env.deliver_messages(active_feeds))
    streams = dict(zip((feed.producer_id for feed in FEEDS), read_landed_feeds(store)))
    jobs = build_intake_jobs(store, env.topics) + [
        detector.ledger_job(store, [streams[start]], [streams[end]], name=start + end)
        for start, end in ("AB", "BC", "CA")
    ]
    env.runner.drain(*jobs)
    early_results = materialize_to_parquet(
        _read_detection_results(store), "early-outcomes"
    )
    env.deliver_messages([idle_feed])
    env.runner.finish(*jobs)
    later_results = (
        _read_detection_results(store)
        .exceptAll(early_results)
        .withColumn("stored_early", lit(False))
    )
    return later_results.unionByName(
        early_results.withColumn("stored_early", lit(True))
    )


# Reference SQL for the query above, with each row's first source feed instead of ``stored_early``.
FEED_PAIR_OUTCOMES_SQL = f"""
WITH decoded AS MATERIALIZED (
    SELECT * FROM {sql.MESSAGE_SIGHTINGS}
    JOIN (VALUES ('A', 'B'), ('B', 'C'), ('C', 'A')) feeds(feed, next_feed)
      ON topic = 'camera-events-' || feed),
pairs AS MATERIALIZED (
    SELECT a.car_plate, a.camera_id AS camera_id_start, b.camera_id AS camera_id_end,
           a.event_time AS timestamp_start, b.event_time AS timestamp_end,
           distance_km / ({sql.micros_between_sql("a.event_time", "b.event_time")} / 1e6 / 3600)
               AS speed_reading,
           a.feed
    FROM decoded a JOIN {sql.segments()} s ON s.camera_id_start = a.camera_id
    LEFT JOIN decoded b
      ON b.feed = a.next_feed AND b.car_plate = a.car_plate AND b.camera_id = s.camera_id_end
     AND b.event_time > a.event_time
     AND epoch_us(b.event_time) < epoch_us(a.event_time) + s.min_travel_us)
SELECT 'UNMATCHED' AS outcome, * FROM pairs WHERE camera_id_end IS NULL
UNION ALL
SELECT 'AVERAGE', * EXCLUDE (feed), min(feed) FROM pairs WHERE camera_id_end IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT 'INSTANTANEOUS', car_plate, camera_id, camera_id, event_time, event_time, speed_reading,
       min(feed)
FROM decoded JOIN cameras USING (camera_id) WHERE {sql.IS_SPEEDING} GROUP BY ALL
"""


def stream_from_latest_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger from a detector that starts midway through each partition's offsets.

    The lower half of each offset range is already on the topic at startup and is skipped as
    backlog. The remaining messages arrive afterwards, with their offset gaps preserved.
    """
    env = ReplayEnvironment(spark, data_dir)
    messages = env.table("feed_messages")
    midpoint_offset = (F.min("msg_offset") / 2 + F.max("msg_offset") / 2).alias(
        "middle"
    )
    with_midpoint = with_group_totals(
        messages, ["topic", "msg_partition"], midpoint_offset
    )
    is_backlog = col("msg_offset") <= col("middle")

    feeds = _populate_topics(env, with_midpoint.filter(is_backlog))
    jobs = detector.build_detector_jobs(env.store, env.topics, feeds, skip_backlog=True)
    env.deliver_messages(feeds, with_midpoint.filter(~is_backlog))
    env.runner.finish(*jobs)
    return env.store.ledger.violations()


STREAM_FROM_LATEST_OFFSETS_SQL = f"""
WITH decoded AS MATERIALIZED (
    SELECT * FROM {sql.MESSAGE_SIGHTINGS}
    JOIN (SELECT topic, msg_partition, (min(msg_offset) + max(msg_offset)) / 2 AS middle
          FROM feed_messages GROUP BY ALL) USING (topic, msg_partition)
    WHERE msg_offset > middle)
{sql.flat_ledger_sql("decoded")}
"""


def enforcement_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run setup, publishing and detection end to end from CSV files and return the ledger."""
    env = ReplayEnvironment(spark, data_dir)
    input_files = run_concurrently(
        spark, env.vehicle_files, env.camera_files, env.event_files
    )
    run_deployment(env.runner, env.topics, *input_files, multiline=True)
    return env.store.ledger.violations()


ENFORCEMENT_END_TO_END_SQL = f"""
WITH loaded AS {sql.LOADED_CAMERAS},
published AS MATERIALIZED (
    SELECT *, {sql.instant("event_timestamp")} AS event_time, NULL AS processing_time
    FROM {sql.TYPED_EVENTS})
{sql.flat_ledger_sql("published", "loaded")}
"""


def stream_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after restarting the detector between the two sightings of a pair."""
    env = ReplayEnvironment(spark, data_dir)
    sightings = env.sightings()
    pairs = pair_sightings(sightings, env.table("cameras"))
    median_start = pairs.agg(percentile_approx(unix_micros("timestamp_start"), 0.5))
    (cutoff_us,) = _run_with_cameras(env, median_start.first)

    replay = Replay(sightings, unix_micros("event_time"), [cutoff_us or 0])
    feeds = [FeedStream(replay.stream, MAX_WATERMARK_DELAY)]
    for _ in replay.deliveries():
        env.runner.drain(detector.ledger_only_job(env.store, feeds))
    return env.store.ledger.violations()


STREAM_RESTART_RESUME_SQL = sql.flat_ledger_sql()


def stream_late_data(
    spark: SparkSession, data_dir: str, deliveries: int = 4
) -> DataFrame:
    """Replay the archive in its original arrival order and return the distinct violations.

    Sightings arrive out of event-time order. A pair can only be missed if one of its sightings is
    later than its feed's watermark delay allows, and increasing ``deliveries`` drops more of those
    pairs. The late sighting count is stored with the job's progress and logged as a warning.
    """
    env = ReplayEnvironment(spark, data_dir)
    store, producer = env.store, col("producer_id")
    is_replayable = producer.isin([feed.producer_id for feed in FEEDS]) & isnotnull(
        "batch_id"
    )
    sightings = env.sightings().filter(is_replayable)
    replay = _run_with_cameras(
        env, lambda: Replay.evenly(sightings, col("batch_id"), deliveries)
    )
    feeds = [
        FeedStream(replay.stream.filter(producer == feed.producer_id), feed.allowance)
        for feed in FEEDS
    ]
    jobs = detector.instant_job(store, feeds), detector.average_job(store, feeds)
    for _ in replay.deliveries():
        env.runner.drain(*jobs)
    log.warning(
        "%d sightings came too late to be paired",
        get_late_row_count(store, jobs[1].name),
    )

    violation_tables = detector.get_instant_violations_table(
        store
    ), detector.get_average_violations_table(store)
    instant_df, average_df = (
        table.read().select(*VIOLATION_SCHEMA.names) for table in violation_tables
    )
    return instant_df.unionByName(average_df).distinct()


def stream_camera_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speeding readings when updated cameras are loaded at the event-time midpoint."""
    env = ReplayEnvironment(spark, data_dir)
    store = env.store
    sightings = filter_usable_sightings(env.sightings())
    event_time_us = unix_micros("event_time")
    earliest, latest = _run_with_cameras(
        env, sightings.agg(F.min(event_time_us), F.max(event_time_us)).first
    )
    replay = Replay(sightings, event_time_us, [((earliest or 0) + (latest or 0)) // 2])
    feeds = [FeedStream(replay.stream, MAX_WATERMARK_DELAY)]
    for delivery_no in replay.deliveries():
        if delivery_no == 2:
            load_cameras(store, env.table("camera_rows"))
        env.runner.drain(detector.instant_job(store, feeds))
    return (
        detector.get_instant_violations_table(store)
        .read()
        .select(
            col("camera_version").alias("run_no"),
            "car_plate",
            col("camera_id_start").alias("camera_id"),
            col("timestamp_start").alias("event_time"),
            "speed_reading",
            "speed_limit",
        )
    )


STREAM_CAMERA_RELOAD_SQL = f"""
SELECT run_no, car_plate, camera_id, event_time, speed_reading, speed_limit
FROM (SELECT *, CASE WHEN 2 * micros <= min(micros) OVER () + max(micros) OVER ()
                     THEN 1 ELSE 2 END AS run_no
      FROM (SELECT *, epoch_us(event_time) AS micros FROM {sql.valid_sightings_sql()}))
JOIN (SELECT 1 AS run_no, camera_id, speed_limit FROM cameras
      UNION ALL SELECT 2, camera_id, speed_limit FROM {sql.LOADED_CAMERAS})
    USING (run_no, camera_id)
WHERE {sql.IS_SPEEDING}
"""


def _run_with_cameras(env: ReplayEnvironment, action: Callable[[], Result]) -> Result:
    """Run ``action`` while copying the snapshot's cameras to the store, and return its result."""
    return run_concurrently(env.spark, action, lambda: env.copy_to_store("cameras"))[0]


def _populate_topics(
    env: ReplayEnvironment, messages: DataFrame | None = None
) -> list[Feed]:
    """Load the cameras into the store, publish the messages and return the feeds."""

    def publish_messages() -> list[Feed]:
        feeds = env.message_feeds()
        env.deliver_messages(feeds, messages)
        return feeds

    return _run_with_cameras(env, publish_messages)


def _run_check(spark: SparkSession, data_dir: str, declare: JobFactory) -> Store:
    """Run the intake jobs and one detection job on all recorded messages and return the store."""
    env = ReplayEnvironment(spark, data_dir)
    store, feeds = env.store, _populate_topics(env)
    detection_job = declare(store, read_landed_feeds(store, feeds))
    env.runner.finish(*build_intake_jobs(store, env.topics, feeds), detection_job)
    return store


def _read_detection_results(store: Store) -> DataFrame:
    """Return the union of the violations and unmatched sightings currently in the store."""
    violations = store.ledger.violations().withColumnRenamed(
        "violation_type", "outcome"
    )
    unmatched = (
        detector.unmatched_audit(store).read().withColumn("outcome", lit("UNMATCHED"))
    )
    results = violations.unionByName(unmatched, allowMissingColumns=True)
    return results.select(
        "outcome",
        *(name for name in VIOLATION_SCHEMA.names if name != "violation_type"),
    )
