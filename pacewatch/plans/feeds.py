"""Queries for publishing and decoding feeds and measuring message loss and lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from pacewatch.analytics import feed_health
from pacewatch.ingest.events import validate_events, build_event_batches, cast_events
from pacewatch.ingest.messages import decode_messages, parse_message_bodies
from pacewatch.ingest.publish import publish_feeds
from pacewatch.ingest.quarantine import (
    as_quarantined_messages,
    get_message_quarantine_table,
)
from pacewatch.plans import shared_sql as sql
from pacewatch.plans.rehearsal import ReplayEnvironment
from pacewatch.schemas import SIGHTING_SCHEMA
from pacewatch.session import union_all
from pacewatch.sources.snapshot import read_table, read_tables

_MESSAGE_KEY = ("topic", "msg_partition", "msg_offset")


def sighting_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event records the publisher accepts, with numeric fields cast to their types."""
    return cast_events(
        validate_events(read_table(spark, data_dir, "camera_event_rows"))
    )


SIGHTING_TYPED_SQL = f"SELECT * FROM {sql.TYPED_EVENTS}"


def event_row_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event records the publisher rejects, flagging their invalid numeric fields."""
    rejected = validate_events(
        read_table(spark, data_dir, "camera_event_rows")
    ).rejected
    return rejected.select(
        "line_no", "producer_id", "bad_batch_id", "bad_camera_id", "bad_speed"
    )


EVENT_ROW_REJECTS_SQL = f"""
SELECT line_no, producer_id, {sql.parse_integer_sql("batch_id")} IS NULL AS bad_batch_id,
       {sql.parse_integer_sql("camera_id")} IS NULL AS bad_camera_id,
       {sql.number("speed_reading")} IS NULL AS bad_speed
FROM camera_event_rows WHERE bad_batch_id OR bad_camera_id OR bad_speed
"""


def sighting_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each feed's records into batches, numbered in publish order."""
    return build_event_batches(sighting_typed(spark, data_dir))


SIGHTING_BATCHES_SQL = f"""
SELECT producer_id, batch_id,
       row_number() OVER (PARTITION BY producer_id ORDER BY min(line_no)) AS send_order,
       min(line_no) AS first_line_no, count(*) AS event_count,
       list(event_id ORDER BY line_no) AS event_ids
FROM {sql.TYPED_EVENTS} GROUP BY producer_id, batch_id
"""


def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each feed's CSV files and read the messages back from the topics."""
    env = ReplayEnvironment(spark, data_dir)
    event_files = env.event_files()
    publish_feeds(env.store, env.topics, event_files, multiline=True)
    messages = union_all(env.topics.read(feed.topic) for feed in event_files)
    return parse_message_bodies(messages).withColumnRenamed(
        "timestamp", "event_timestamp"
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid messages into typed sightings with their topic, partition and offset."""
    decoded = decode_messages(read_table(spark, data_dir, "feed_messages"))
    return decoded.accepted.select(*_MESSAGE_KEY, *SIGHTING_SCHEMA.names)


MESSAGE_DECODE_SQL = f"SELECT * FROM {sql.MESSAGE_SIGHTINGS}"


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return their topic, partition, offset, reason and size."""
    env = ReplayEnvironment(spark, data_dir)
    rejected = decode_messages(env.table("feed_messages")).rejected
    quarantine = get_message_quarantine_table(env.store)
    quarantine.append(as_quarantined_messages(rejected))
    value_bytes = octet_length("msg_value").cast("bigint").alias("value_bytes")
    return quarantine.read().select(*_MESSAGE_KEY, "reason", value_bytes)


MESSAGE_REJECTS_SQL = f"""
SELECT topic, msg_partition, msg_offset, reason, octet_length(msg_value) AS value_bytes
FROM {sql.DECODED_MESSAGES} WHERE reason IS NOT NULL
"""


def feed_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges lost by the broker in each topic partition."""
    return feed_health.find_offset_gaps(read_table(spark, data_dir, "feed_messages"))


FEED_OFFSET_GAPS_SQL = """
SELECT topic, msg_partition, lag(msg_offset) OVER in_order + 1 AS first_missing,
       msg_offset - 1 AS last_missing,
       msg_offset - lag(msg_offset) OVER in_order - 1 AS missing_count,
       lag(broker_time) OVER in_order AS time_before, broker_time AS time_after
FROM feed_messages WINDOW in_order AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0
"""


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's lateness relative to the latest event time seen on that feed."""
    return feed_health.summarize_lateness(read_table(spark, data_dir, "sightings"))


FEED_LATENESS_SQL = f"""
SELECT producer_id, count(*) AS row_count, count(DISTINCT batch_id) AS batch_count,
       count(*) FILTER (lag_us > 0) AS lagging_rows, max(lag_us) AS max_lag_us
FROM {sql.sighting_lag_sql()} GROUP BY ALL
"""


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sightings and violation evidence each candidate watermark delay could drop."""
    return feed_health.evaluate_watermark_delays(
        *read_tables(spark, data_dir, "sightings", "cameras")
    )


LATENESS_TRADEOFF_SQL = f"""
WITH found AS {sql.average_violations()},
evidence(car_plate, camera_id, event_time, is_paired) AS (
    SELECT car_plate, camera_id_start, timestamp_start, true FROM found
    UNION SELECT car_plate, camera_id_end, timestamp_end, true FROM found)
SELECT producer_id, allowance_s, count(*) FILTER (is_late) AS late_rows,
       count(*) FILTER (is_late) / count(*) AS late_share,
       count(*) FILTER (is_late AND is_paired AND speed_reading IS NOT NULL) AS late_evidence_rows
FROM (SELECT *, lag_us >= allowance_s * 1e6 AS is_late
      FROM {sql.sighting_lag_sql()} LEFT JOIN evidence USING (car_plate, camera_id, event_time),
           unnest([5, 60, 660, 1860, 3600, 21600]) a(allowance_s))
GROUP BY ALL
"""
