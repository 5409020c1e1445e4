"""Tests for the streaming detector: out-of-order and late data, restarts and failures."""

import json
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, unix_micros, xxhash64

from pacewatch.detection.pairing import PAIR_SIDE_SCHEMA
from pacewatch.feeds import FEEDS
from pacewatch.ingest.quarantine import get_message_quarantine_table
from pacewatch.plans import shared_sql as sql
from pacewatch.plans.live_detection import (
    FEED_PAIR_OUTCOMES_SQL,
    stream_independent_detectors,
    stream_late_data,
)
from pacewatch.schemas import MESSAGE_SCHEMA
from pacewatch.sources.tables import StoredTable
from pacewatch.sources.topics import FileTopics
from pacewatch.streaming import detector
from pacewatch.streaming.intake import build_intake_jobs, read_landed_feeds
from pacewatch.streaming.replay import Replay
from pacewatch.streaming.runner import Runner, get_late_row_count
from pacewatch.streaming.waiting import get_pending_sightings_table
from tests.builders import time_at, cameras, make_sighting, table
from tests.comparison import (
    assert_same_result,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.live import ManualFeed, with_failure_after_write
from tests.metrics import measure_scanned_rows


@pytest.fixture
def feed(spark, store, tmp_path):
    store.cameras.replace(cameras(spark))
    return ManualFeed(spark, tmp_path / "feed")


def read_ledger_speeds(store):
    return store.ledger.violations().select("violation_type", "speed_reading")


def unmatched(store):
    return detector.unmatched_audit(store).read().select("car_plate", "camera_id_start")


def count_pairing_rows_read(runner, job) -> int:
    """Drain a job and return the number of rows scanned while pairing its micro-batches."""
    counts = []

    @contextmanager
    def counting_step(batch_df, batch_id):
        def run_pairing():
            with job.step(batch_df, batch_id):
                pass

        counts.extend(measure_scanned_rows(runner.store.spark, run_pairing))
        yield batch_df.limit(0)

    runner.drain(replace(job, step=counting_step))
    return sum(counts)


def test_pending_sighting_survives_restart_with_state_on_disk(store, feed):
    def restart():
        return Runner(store).drain(detector.ledger_job(store, [feed.stream]))[
            "detector"
        ]

    feed.send((1, 0, 130.0))
    restart()
    feed.send((2, 30))
    restart()
    assert_same_rows(
        read_ledger_speeds(store), [("INSTANTANEOUS", 130.0), ("AVERAGE", 120.0)]
    )

    version = store.ledger.parts.version()
    assert restart().batches == 0
    assert store.ledger.parts.version() == version


def test_batch_replay_after_crash_is_idempotent(store, runner, feed):
    feed.send((1, 0, 130.0), (2, 30))
    job = detector.ledger_job(store, [feed.stream])
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="power cut"):
            runner.finish(with_failure_after_write(job))
    runner.finish(job)
    assert_same_rows(
        read_ledger_speeds(store), [("INSTANTANEOUS", 130.0), ("AVERAGE", 120.0)]
    )
    assert_same_rows(unmatched(store), [("P", 2)])


def test_sighting_is_unmatched_only_after_timeout(store, runner, feed):
    job = detector.unmatched_job(store, [feed.stream])
    feed.send(
        make_sighting(1, 0, plate="early"), make_sighting(1, 1000, plate="recent")
    )
    runner.drain(job)
    assert_same_rows(unmatched(store), [("early", 1)])

    with pytest.raises(StreamingQueryException, match="power cut"):
        runner.finish(with_failure_after_write(job))
    runner.finish(job)
    assert_same_rows(unmatched(store), [("early", 1), ("recent", 1)])


def test_allowed_lateness_applies_per_feed(spark, store, runner, feed, tmp_path):
    slow_feed = ManualFeed(spark, tmp_path / "slow", allowance=660)
    streams = [feed.stream, slow_feed.stream]
    jobs = detector.average_job(store, streams), detector.instant_job(store, streams)
    feed.send(
        make_sighting(2, 30, plate="too late"),
        make_sighting(2, 1380, plate="in time"),
        (3, 2000),
    )
    slow_feed.send((3, 2000))
    runner.drain(*jobs)
    feed.send((3, 2000))
    runner.drain(*jobs)

    slow_feed.send(
        make_sighting(1, 0, 150.0, plate="too late"),
        make_sighting(1, 1350, plate="in time"),
    )
    reports = runner.drain(*jobs)
    assert_same_rows(
        detector.get_average_violations_table(store).read().select("car_plate"),
        [("in time",)],
    )
    assert_same_rows(
        detector.get_instant_violations_table(store).read().select("car_plate"),
        [("too late",)],
    )
    assert [report.late_rows for report in reports.values()] == [1, 0]


def test_pending_sighting_still_pairs_after_speed_limits_change(
    spark, store, runner, feed
):
    feed.send((1, 100))
    runner.drain(detector.average_job(store, [feed.stream]))
    store.cameras.replace(cameras(spark, [(1, 10.0, 70), (2, 11.0, 70)]))
    feed.send((2, 130))
    runner.drain(detector.average_job(store, [feed.stream]))
    assert_same_rows(
        detector.get_average_violations_table(store).read().select("speed_reading"),
        [(120.0,)],
    )


def test_restart_skips_pending_sightings_outside_join_window(store, runner, feed):
    job = detector.ledger_only_job(store, [feed.stream])
    num_rows = 100_000
    feed.send(
        *(make_sighting(1, second, plate=f"P{second}") for second in range(num_rows))
    )
    runner.drain(job)
    feed.send((2, num_rows))
    assert 0 < count_pairing_rows_read(runner, job) < num_rows


def test_sighting_just_behind_watermark_still_pairs_with_pending_sighting(
    store, runner, feed
):
    job = detector.average_job(store, [feed.stream])
    feed.send(
        (1, 0),
        (1, 0),
        make_sighting(2, 530, plate="Q"),
        make_sighting(1, 0, plate=None),
        (3, 9000),
    )
    runner.drain(job)
    feed.send(
        (2, 30), make_sighting(1, 500, plate="Q"), make_sighting(2, 30, plate=None)
    )
    runner.drain(job)
    actual_df = detector.get_average_violations_table(store).read().select("car_plate")
    assert_same_rows(actual_df, [("P",), ("P",), ("Q",)])


def test_pending_start_keeps_original_time_bound_after_speed_limits_increase(
    spark, store, runner, feed
):
    store.cameras.replace(cameras(spark, [(1, 10.0, 10), (2, 11.0, 10)]))
    feed.send((1, 0), make_sighting(1, 300, plate="Q"))
    runner.drain(detector.average_job(store, [feed.stream]))
    store.cameras.replace(cameras(spark))
    feed.send((2, 300))
    runner.drain(detector.average_job(store, [feed.stream]))
    assert_same_rows(
        detector.get_average_violations_table(store).read().select("speed_reading"),
        [(12.0,)],
    )


def test_buffering_scans_batch_once_and_stores_one_row_per_sighting(
    store, runner, feed
):
    job = detector.average_job(store, [feed.stream])
    num_rows = 1000
    feed.send(*(make_sighting(2, 0, plate=f"P{i}") for i in range(num_rows)))
    # One scan buffers the batch; the other two are the sides of the join.
    assert count_pairing_rows_read(runner, job) // num_rows == 3
    assert get_pending_sightings_table(store, job.name).read().count() == num_rows


def test_duplicate_camera_id_does_not_duplicate_pairs(spark, store, runner, feed):
    store.cameras.replace(cameras(spark).union(cameras(spark)))
    job = detector.average_job(store, [feed.stream])
    feed.send((1, 280), (2, 310), (3, 346))
    runner.drain(job)
    actual_df = (
        detector.get_average_violations_table(store).read().select("speed_reading")
    )
    assert_same_rows(actual_df, [(100.0,), (120.0,)])


def test_end_sighting_saved_with_legacy_schema_still_pairs(spark, store, runner, feed):
    job = detector.average_job(store, [feed.stream])
    legacy_schema = PAIR_SIDE_SCHEMA[: PAIR_SIDE_SCHEMA.names.index("end_segment")]
    end_df = table(
        spark, legacy_schema, [make_sighting(2, 30, is_start=False, segment=1)]
    )
    end_df = end_df.withColumn(
        "meeting", xxhash64("car_plate", "segment", unix_micros(lit(time_at(0))))
    )
    StoredTable(
        spark, get_pending_sightings_table(store, job.name).path, legacy_schema
    ).replace(end_df)
    feed.send((1, 0))
    runner.drain(job)
    assert_same_rows(
        detector.get_average_violations_table(store).read().select("speed_reading"),
        [(120.0,)],
    )


def test_state_store_does_not_grow_with_sighting_count(spark, store, runner, feed):
    job = detector.average_job(store, [feed.stream])
    for camera, second in [(1, 0), (2, 30)]:
        feed.send(
            *(make_sighting(camera, second, plate=f"P{i}") for i in range(10_000))
        )
        runner.drain(job)
    assert detector.get_average_violations_table(store).read().count() == 10_000
    checkpoint = f"{store.progress_path(job.name)}/checkpoint"
    state_metadata_df = spark.read.format("state-metadata").load(checkpoint)
    assert_same_rows(state_metadata_df.select("operatorName"), [("dedupe",)])
    assert spark.read.format("statestore").load(checkpoint).count() < 5_000


def test_pending_sightings_are_evicted_after_allowed_lateness(store, runner, feed):
    job = detector.unmatched_job(store, [feed.stream])
    for row in [(1, 0), (2, 30), (3, 95), make_sighting(1, 1000, plate="recent")]:
        feed.send(row)
        runner.drain(job)
    pending_table = get_pending_sightings_table(store, job.name)
    assert_same_rows(pending_table.read().select("car_plate"), [("recent",)])
    assert pending_table.unused_folders() == []
    assert_same_rows(unmatched(store), [("P", 2)])


def test_batch_replayed_after_buffering_does_not_duplicate_pairs(store, runner, feed):
    job = detector.average_job(store, [feed.stream])

    @contextmanager
    def crashing_step(batch_df, batch_id):
        with job.step(batch_df, batch_id) as output_df:
            yield output_df
        raise RuntimeError("power cut")

    feed.send((1, 0))
    with pytest.raises(StreamingQueryException, match="power cut"):
        runner.drain(replace(job, step=crashing_step))
    feed.send((2, 30))
    runner.drain(job)
    assert_same_rows(
        detector.get_average_violations_table(store).read().select("speed_reading"),
        [(120.0,)],
    )


def test_query_failure_stops_all_queries(spark, store, runner, feed):
    feed.send((1, 0, 130.0))
    healthy_job = detector.average_job(store, [feed.stream])
    failing_job = with_failure_after_write(detector.instant_job(store, [feed.stream]))
    with pytest.raises(StreamingQueryException, match="power cut"):
        runner.follow(healthy_job, failing_job)
    assert not spark.streams.active


def test_store_without_cameras_is_rejected(spark, store, tmp_path):
    with pytest.raises(ValueError, match="no cameras"):
        detector.ledger_job(store, [ManualFeed(spark, tmp_path / "feed").stream])


def test_backlog_is_skipped_once_and_malformed_messages_are_quarantined(
    spark, store, runner, feed, tmp_path
):
    topics = FileTopics(spark, f"{tmp_path}/topics")
    topic = FEEDS[0].topic

    def send(offset, value=None):
        body = {"car_plate": str(offset), "camera_id": 1, "timestamp": "2024-04-01"}
        value = value or json.dumps(body | {"speed_reading": 150}).encode()
        topics.restore(
            topic, table(spark, MESSAGE_SCHEMA, [(topic, 0, offset, time_at(0), value)])
        )

    def restart():
        intake_jobs = build_intake_jobs(store, topics, skip_backlog=True)
        runner.drain(
            *intake_jobs, detector.instant_job(store, read_landed_feeds(store))
        )

    send(10)
    restart()
    send(11)
    # Send a deliberately corrupt message, followed by an offset gap to simulate data loss.
    send(12, b"\xff{")
    send(90)
    restart()
    assert_same_rows(
        detector.get_instant_violations_table(store).read().select("car_plate"),
        [("11",), ("90",)],
    )
    quarantined_df = (
        get_message_quarantine_table(store)
        .read()
        .select("msg_offset", "msg_value", "reason")
    )
    assert_same_rows(quarantined_df, [(12, b"\xff{", "not_json")])


@pytest.mark.parametrize("snapshot", ["medium", "odd", "ancient"])
def test_only_pairs_with_a_late_sighting_can_be_dropped(spark, snapshots, snapshot):
    feed_sightings_sql = (
        f"(SELECT * FROM {sql.sighting_lag_sql()} WHERE producer_id IN ('A', 'B', 'C'))"
    )
    on_time_sql = f"""(
        SELECT * FROM {feed_sightings_sql}
        WHERE lag_us < 1e6 * CASE producer_id WHEN 'A' THEN 5 WHEN 'B' THEN 660 ELSE 1860 END)"""
    required_sql = f"FROM {sql.violations(on_time_sql)} UNION FROM {sql.instant_violations_sql(feed_sightings_sql)}"
    allowed_sql = f"FROM {sql.violations(feed_sightings_sql)}"

    actual = collect_sorted_rows(stream_late_data(spark, snapshots[snapshot]))
    required, allowed = (
        set(collect_sorted_rows(run_sql(query, snapshots[snapshot])))
        for query in (required_sql, allowed_sql)
    )
    assert required <= set(actual) <= allowed
    assert len(actual) == len(set(actual))


def test_late_sighting_at_intermediate_camera_is_counted_once(store, runner, feed):
    job = detector.average_job(store, [feed.stream])
    for row in [(3, 2000), (3, 2000), (2, 10)]:
        feed.send(row)
        report = runner.drain(job)[job.name]
    assert report.late_rows == get_late_row_count(store, job.name) == 1


def test_replay_batch_boundaries_are_independent_of_partitioning(spark):
    for num_partitions in (1, 7):
        df = spark.range(0, 40, 1, num_partitions).select(
            (col("id") % 8 * 10**6).alias("batch")
        )
        replay = Replay.evenly(df, col("batch"), 4)
        assert replay.cuts == [10**6, 3 * 10**6, 5 * 10**6]


def test_idle_feed_blocks_only_dependent_detectors(spark, store, feed, tmp_path):
    feed_b, feed_c = (ManualFeed(spark, tmp_path / name) for name in "bc")
    ab_job = detector.ledger_job(
        store, [feed.stream], [feed_b.stream], name="AB", segments=[1]
    )
    bc_job = detector.ledger_job(store, [feed_b.stream], [feed_c.stream], name="BC")
    feed.send((1, 0), make_sighting(2, 0, plate="other segment"), (3, 9000))
    feed_b.send((2, 100), (3, 9000))
    Runner(store, state_partitions=2).drain(ab_job, bc_job)
    assert_same_rows(unmatched(store), [("P", 1)])
    assert (
        len(list(Path(store.progress_path("AB"), "checkpoint/state/0").glob("[0-9]*")))
        == 2
    )

    feed_c.send((3, 130))
    Runner(store).finish(bc_job)
    assert_same_rows(read_ledger_speeds(store), [("AVERAGE", 120.0)])
    assert_same_rows(unmatched(store), [("P", 1)])


def test_backlog_processed_in_multiple_batches_has_no_data_loss(
    spark, store, runner, feed, tmp_path
):
    topics = FileTopics(spark, f"{tmp_path}/topics", max_per_batch=1)
    feeds = FEEDS[:1]
    for offset, (camera, second) in enumerate([(1, 0), (2, 30), (1, 5000), (2, 5030)]):
        body = {
            "car_plate": "P",
            "camera_id": camera,
            "timestamp": time_at(second).isoformat(),
        }
        value = json.dumps(body | {"speed_reading": 80}).encode()
        message_df = table(
            spark, MESSAGE_SCHEMA, [(feeds[0].topic, 0, offset, time_at(0), value)]
        )
        topics.restore(feeds[0].topic, message_df)
    job = detector.ledger_job(store, read_landed_feeds(store, feeds, paced=True))
    report = runner.finish(*build_intake_jobs(store, topics, feeds), job)[job.name]
    assert report.batches > 4 and report.late_rows == 0
    assert_same_rows(read_ledger_speeds(store), [("AVERAGE", 120.0)] * 2)
    assert_same_rows(unmatched(store), [("P", 2)] * 2)


@pytest.mark.parametrize("snapshot", ["medium", "odd"])
def test_independent_detectors_emit_each_outcome_exactly_once(
    spark, snapshots, snapshot
):
    actual = stream_independent_detectors(spark, snapshots[snapshot]).toArrow()
    expected = run_sql(FEED_PAIR_OUTCOMES_SQL, snapshots[snapshot])
    assert_same_result(
        actual.drop_columns("stored_early"), expected.drop_columns("feed")
    )

    allowed_sql = f"""
        SELECT * EXCLUDE (feed) FROM ({FEED_PAIR_OUTCOMES_SQL})
        WHERE (feed = 'A' OR (feed = 'B' AND outcome = 'INSTANTANEOUS'))"""
    required_sql = f"""{allowed_sql} AND (outcome <> 'UNMATCHED' OR epoch_us(timestamp_start)
        + (SELECT 3600e6 + 2 * max(min_travel_us) FROM {sql.segments()}) < ALL (
            SELECT epoch_us(max(event_time)) FROM {sql.MESSAGE_SIGHTINGS}
            WHERE topic IN ('camera-events-A', 'camera-events-B') GROUP BY topic))"""
    stored_early = actual.filter(actual["stored_early"]).drop_columns("stored_early")
    required, allowed = (
        run_sql(query, snapshots[snapshot]) for query in (required_sql, allowed_sql)
    )
    assert (
        Counter(collect_sorted_rows(required))
        <= Counter(collect_sorted_rows(stored_early))
        <= Counter(collect_sorted_rows(allowed))
    )
