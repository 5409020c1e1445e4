"""Tests for publishing event files as messages and decoding messages into sightings."""

import json
import math

from pyspark.sql.functions import lit, spark_partition_id, try_to_timestamp

from pacewatch import schemas
from pacewatch.feeds import Feed
from pacewatch.ingest.messages import decode_messages, encode_events
from pacewatch.ingest.publish import publish_feed, get_skipped_events_table
from pacewatch.plans import feeds
from pacewatch.sources.store import Store
from pacewatch.sources.topics import FileTopics, KafkaTopics, kafka_rows_to_messages
from tests.builders import time_at, table
from tests.comparison import assert_same_result, assert_same_rows, run_sql

VALID_BODY = {
    "car_plate": "P",
    "camera_id": 1,
    "timestamp": "2024-04-01T00:00:01",
    "speed_reading": 80,
}
HEADER = "event_id,batch_id,car_plate,camera_id,timestamp,speed_reading\n"


def make_message_body(**overrides) -> bytes:
    return json.dumps(VALID_BODY | overrides).encode()


def test_invalid_messages_get_first_matching_rejection_reason(spark):
    # These messages are intentionally malformed.
    payloads_by_reason = {
        None: [
            make_message_body(),
            b" " + make_message_body() + b"\n",
            make_message_body(
                speed_reading=math.nan, batch_id=None, kafka_timestamp="soon"
            ),
            make_message_body(
                car_plate='Infinity \\" INF', _seal=1, debug={"camera_id": "x"}
            ),
        ],
        "not_json": [
            *(
                None,
                b"",
                b"null",
                b"[]",
                b"\xff",
                make_message_body()[:-1],
                make_message_body().replace(b'"', b"'"),
            ),
            *(
                make_message_body() + b"x",
                make_message_body() + make_message_body(),
                make_message_body() + b"," + make_message_body(),
                make_message_body() + b',{"_seal":1}]',
            ),
            *(
                b"[" + make_message_body() + b"]",
                make_message_body().replace(b"P", b"\xed\xa0\x80"),
            ),
            make_message_body(speed_reading=math.inf),
        ],
        "wrong_type": [
            *(
                make_message_body(camera_id=1.0),
                make_message_body(camera_id="1"),
                make_message_body(batch_id=2**63),
                make_message_body(event_id=7),
            ),
            *(
                make_message_body(speed_reading="NaN"),
                make_message_body(speed_reading=True),
                make_message_body(car_plate=["P"]),
            ),
            make_message_body(car_plate=None, kafka_timestamp=0),
        ],
        "no_plate": [b"{}", make_message_body(car_plate="", camera_id=None)],
        "no_camera": [make_message_body(camera_id=None, timestamp=None)],
        "bad_time": [make_message_body(timestamp="2024-02-30", speed_reading=None)],
        "no_speed": [make_message_body(speed_reading=None)],
    }
    rows = [
        (payload, reason)
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    ]
    messages = table(
        spark, schemas.MESSAGE_SCHEMA, [{"msg_value": payload} for payload, _ in rows]
    )
    assert_same_rows(decode_messages(messages).rows.select("msg_value", "reason"), rows)


def test_encode_decode_round_trip(spark):
    plate = '"speed_reading":"NaN" \\ é😀\n'
    speeds = [math.nan, math.inf, -math.inf, 0.1 + 0.2, 1e-300, 123456789012345.67]
    schema = schemas.build_schema(
        schemas.MESSAGE_BODY_SCHEMA, event_timestamp=schemas.STRING
    )
    fields = {
        "event_id": "",
        "batch_id": -(2**63),
        "car_plate": plate,
        "camera_id": 2**63 - 1,
    }
    fields |= {"event_timestamp": "2024-04-01T00:00:00.000001", "producer_id": "A"}
    events = table(
        spark, schema, [fields | {"speed_reading": speed} for speed in speeds]
    )

    messages = encode_events(events, lit(time_at(2.000003))).select("msg_value")
    decoded = decode_messages(messages).accepted.drop("msg_value")
    expected = [
        (
            "",
            -(2**63),
            plate,
            2**63 - 1,
            time_at(0.000001),
            speed,
            "A",
            time_at(2.000003),
        )
        for speed in speeds
    ]
    assert_same_rows(decoded, expected)
    assert {repr(row.speed_reading) for row in decoded.collect()} == set(
        map(repr, speeds)
    )


def test_publish_keeps_batches_contiguous_and_records_skipped_events(
    spark, store, tmp_path
):
    batch_ids = {"a": "9", "b": "2", "c": "009", "bad": "2.5", "d": "1", "e": "2"}
    lines = [
        f"{event_id},{batch_id},P,1,no clock,80\n"
        for event_id, batch_id in batch_ids.items()
    ]
    (tmp_path / "events.csv").write_text(HEADER + "".join(lines) + "short,1\n")
    topics = FileTopics(spark, f"{tmp_path}/topics")
    feed = Feed.of_producer("A")
    for _ in range(2):
        publish_feed(store, topics, feed, f"{tmp_path}/events.csv")

    published = (
        topics.read("camera-events-A").orderBy("msg_partition", "msg_offset").collect()
    )
    assert [json.loads(row.msg_value)["event_id"] for row in published] == list(
        "acbed"
    ) * 2
    assert [row.msg_offset for row in published] == list(range(10))
    skipped = (
        get_skipped_events_table(store, feed)
        .read()
        .select("event_id", "reason")
        .distinct()
    )
    assert_same_rows(
        skipped, [("bad", "bad_batch_id"), ("short", "bad_camera_id,bad_speed")]
    )


def test_batches_stay_contiguous_when_published_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    batch_ids = [line_no * 7 % 5 for line_no in range(3_000)]
    lines = (
        f"{line_no},{batch_id},P,1,2024-04-01,80\n"
        for line_no, batch_id in enumerate(batch_ids)
    )
    (tmp_path / "events.csv").write_text(HEADER + "".join(lines))
    topics = FileTopics(session, f"{tmp_path}/topics")
    feed = Feed.of_producer("A")
    publish_feed(
        Store(session, f"{tmp_path}/store"), topics, feed, f"{tmp_path}/events.csv"
    )

    assert len(topics.read(feed.topic).inputFiles()) > 5
    published = topics.read(feed.topic).orderBy("msg_offset").collect()
    assert [(row.msg_partition, row.msg_offset) for row in published] == [
        (0, n) for n in range(3_000)
    ]
    expected_order = sorted(
        range(3_000), key=lambda line_no: batch_ids.index(batch_ids[line_no])
    )
    assert [
        int(json.loads(row.msg_value)["event_id"]) for row in published
    ] == expected_order


def test_publish_does_not_read_existing_messages(spark, tmp_path):
    topics = FileTopics(spark, str(tmp_path))
    topics.restore(
        "t", table(spark, schemas.MESSAGE_SCHEMA, [("t", 0, 41, time_at(0), b"old")])
    )
    # Corrupt the existing files so that publishing fails if it reads them.
    for path in tmp_path.glob("topic-t/*.parquet"):
        path.write_bytes(b"unreadable")
    topics.publish(
        "t", spark.range(1).selectExpr("id AS place", "binary('new') AS msg_value")
    )
    reader = spark.read.schema(schemas.MESSAGE_SCHEMA).option(
        "ignoreCorruptFiles", True
    )
    assert_same_rows(
        reader.parquet(f"{tmp_path}/topic-t").select("msg_offset"), [(42,)]
    )


def test_each_batch_maps_to_one_kafka_partition_and_one_task(spark):
    values = spark.range(60).selectExpr(
        "id % 5 AS batch_id", "-id AS place", "id AS msg_value"
    )
    records = KafkaTopics(spark, "broker.example:9092", partitions=3).records(values)
    actual = records.select("*", spark_partition_id()).collect()
    expected = [(value % 5 % 3, value, value % 5 % 3) for value in reversed(range(60))]
    assert actual == sorted(expected, key=lambda record: record[0])


def test_published_messages_match_typed_records(spark, snapshots):
    expected_sql = f"""
        SELECT 'camera-events-' || producer_id AS topic, * EXCLUDE (line_no, producer_id),
               producer_id
        FROM ({feeds.SIGHTING_TYPED_SQL})"""
    for data_dir in (snapshots["medium"], snapshots["odd"]):
        published = feeds.feed_publish(spark, data_dir)
        assert published.filter(try_to_timestamp("kafka_timestamp").isNull()).isEmpty()
        assert_same_result(
            published.drop("kafka_timestamp"), run_sql(expected_sql, data_dir)
        )


def test_kafka_reader_options_support_skipping_backlog_and_tolerate_data_loss(spark):
    topics = KafkaTopics(spark, "broker.example:9092", max_per_batch=500)
    assert (
        topics.reader_options("t", skip_backlog=False)["startingOffsets"] == "earliest"
    )
    assert topics.reader_options("t", skip_backlog=True) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "t",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_rows_convert_to_message_schema(spark):
    kafka_schema = schemas.build_schema(
        key=schemas.BINARY,
        value=schemas.BINARY,
        topic=schemas.STRING,
        partition=schemas.INT,
        offset=schemas.LONG,
        timestamp=schemas.TIMESTAMP,
        timestampType=schemas.INT,
    )
    messages = kafka_rows_to_messages(
        table(spark, kafka_schema, [(None, b"{}", "t", 1, 7, time_at(0), 0)])
    )
    assert_same_result(
        messages, table(spark, schemas.MESSAGE_SCHEMA, [("t", 1, 7, time_at(0), b"{}")])
    )
