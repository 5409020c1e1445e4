"""Tests for the streaming output tables: out-of-order data, restarts and replayed batches."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pacewatch.functions.times import utc_day
from pacewatch.plans.feeds import MESSAGE_DECODE_SQL
from pacewatch.plans.live_tables import stream_sighting_archive
from pacewatch.schemas import VEHICLE_SCHEMA
from pacewatch.sources.scratch import materialize_to_parquet
from pacewatch.streaming import alerts, archive, dashboards, tracking
from pacewatch.streaming.repeats import find_existing_keys
from tests.builders import time_at, cameras, make_sighting, sightings, table
from tests.comparison import (
    assert_same_result,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.live import ManualFeed, with_failure_after_write

HOUR_S = 3600


@pytest.fixture
def feed(spark, store, tmp_path):
    store.cameras.replace(cameras(spark))
    return ManualFeed(spark, tmp_path / "feed", allowance=600)


def drain_with_replay(runner, job):
    with pytest.raises(StreamingQueryException, match="power cut"):
        runner.drain(with_failure_after_write(job))
    runner.drain(job)


def test_archive_deduplicates_resent_sighting_after_any_delay(store, runner, feed):
    job = archive.archive_job(store, [feed.stream])
    feed.send(
        make_sighting(1, 0, math.nan, event_id="first"),
        make_sighting(1, 900 * HOUR_S, event_id="new"),
    )
    runner.drain(job)
    feed.send(
        make_sighting(1, 0, math.nan, event_id="again"),
        make_sighting(1, 0, 81.0, event_id="other"),
    )
    drain_with_replay(runner, job)
    archived_df = archive.get_sighting_archive(store).read(["2024-04-01"])
    assert_same_rows(archived_df.select("event_id"), [("first",), ("other",)])


@pytest.mark.parametrize("snapshot", ["medium", "odd"])
def test_archive_stores_one_source_message_per_sighting(spark, snapshots, snapshot):
    key_columns = f"{', '.join(archive.SIGHTING_DEDUP_KEYS)}, CAST(event_time AS DATE) AS event_date"
    distinct_keys = run_sql(
        f"SELECT DISTINCT {key_columns} FROM ({MESSAGE_DECODE_SQL})",
        snapshots[snapshot],
    )
    source_messages = run_sql(
        f"SELECT {key_columns}, event_id, producer_id FROM ({MESSAGE_DECODE_SQL})",
        snapshots[snapshot],
    )
    archived_df = stream_sighting_archive(spark, snapshots[snapshot])
    assert_same_result(archived_df.drop("event_id", "producer_id"), distinct_keys)
    assert set(map(repr, collect_sorted_rows(archived_df))) <= set(
        map(repr, collect_sorted_rows(source_messages))
    )


def test_camera_load_updates_open_windows(store, runner, feed):
    job = dashboards.camera_load_job(store, [feed.stream])
    feed.send((1, 300, 100.0))
    runner.drain(job)
    feed.send((1, 299, 120.0))
    drain_with_replay(runner, job)
    combined_metrics = (2, 110.0, 120.0, 1)
    assert_same_rows(
        dashboards.get_camera_load_table(store).read().drop("camera_id", "day"),
        [
            (time_at(-600), 1, 120.0, 120.0, 1),
            (time_at(-300), *combined_metrics),
            (time_at(0), *combined_metrics),
            (time_at(300), 1, 100.0, 100.0, 0),
        ],
    )


def test_violation_is_counted_once_across_batches_and_crashes(store, runner, feed):
    job = dashboards.violation_counts_job(store, [feed.stream])
    feed.send((1, 0, 120.0))
    runner.drain(job)
    feed.send((1, 0, 120.0), (1, 5, 150.0), (2, 35))
    drain_with_replay(runner, job)
    assert_same_rows(
        dashboards.get_violation_counts_table(store).read().drop("day"),
        [
            (time_at(0), 1, "INSTANTANEOUS", 2, 150.0),
            (time_at(0), 2, "AVERAGE", 1, 120.0),
        ],
    )


def test_late_sighting_retracts_outage(store, runner, feed):
    job = dashboards.camera_silence_job(store, [feed.stream])
    outages_table = dashboards.get_camera_outages_table(store)
    feed.send((1, 0), (1, 4 * HOUR_S), (2, HOUR_S), (3, 2 * HOUR_S), (99, 9 * HOUR_S))
    runner.drain(job)
    assert_same_rows(
        outages_table.read(),
        [(1, time_at(0), time_at(4 * HOUR_S)), (2, time_at(HOUR_S), None)],
    )

    feed.send((1, 2 * HOUR_S))
    drain_with_replay(runner, job)
    assert_same_rows(outages_table.read(), [(2, time_at(HOUR_S), None)])


def test_trip_closes_when_session_gap_exceeds_thirty_minutes(store, runner, feed):
    job = tracking.plate_trips_job(store, [feed.stream])
    feed.send((1, 0), (3, 2100))
    runner.drain(job)
    feed.send((2, 1800), (1, 3900.000001), make_sighting(1, 5000, plate="Q"))
    drain_with_replay(runner, job)
    trips_table = tracking.get_plate_trips_table(store)
    assert_same_rows(
        trips_table.read().drop("day"), [("P", time_at(0), time_at(2100), 1, 3, 3, 3)]
    )

    runner.finish(job)
    assert trips_table.read().count() == 3


def test_older_sighting_does_not_overwrite_last_seen(spark, store, runner, feed):
    store.vehicles.replace(
        table(spark, VEHICLE_SCHEMA, [("P", "Made-up Owner", "", "", time_at(0))])
    )
    job = tracking.last_seen_job(store, [feed.stream])
    feed.send((2, 900 * HOUR_S), make_sighting(99, 0, plate="Q"))
    runner.drain(job)
    feed.send((3, 0))
    drain_with_replay(runner, job)
    assert_same_rows(
        tracking.last_seen(store),
        [
            ("P", time_at(0), time_at(900 * HOUR_S), 2, 2, "Made-up Owner"),
            ("Q", time_at(0), time_at(0), 99, 1, None),
        ],
    )


def test_recent_violations_and_last_alert_survive_restarts(store, runner, feed):
    def send_violations_and_build_job(advance_to_second, *violation_seconds):
        feed.send(
            *((1, second, 150.0) for second in violation_seconds),
            (3, advance_to_second),
        )
        return alerts.speeder_alerts_job(store, [feed.stream])

    runner.drain(send_violations_and_build_job(1000, 0, 300))
    drain_with_replay(runner, send_violations_and_build_job(2000, 700, 600))
    runner.drain(send_violations_and_build_job(4300, 4200, 4000))
    runner.finish(send_violations_and_build_job(4300, 4199, 4100))
    alerts_df = alerts.speeder_alerts(store)
    assert_same_rows(alerts_df, [("P", time_at(600), 1, 3), ("P", time_at(4200), 2, 4)])


def test_last_seen_appends_only_plates_in_current_batch(store, runner, feed):
    job = tracking.last_seen_job(store, [feed.stream])
    for num_plates in (500, 1):
        feed.send(
            *(make_sighting(1, num_plates, plate=f"P{i}") for i in range(num_plates))
        )
        runner.drain(job)
    stored_files = Path(store.root).glob("live/*/tables/last_seen/**/*.parquet")
    assert sum(pq.read_metadata(path).num_rows for path in stored_files) == 501
    assert tracking.last_seen(store).count() == 500


def test_duplicate_lookup_does_not_shuffle_archive(spark, store, capsys):
    def make_dated_sightings(*rows):
        return sightings(spark, rows).withColumn("event_date", utc_day("event_time"))

    archive_table = archive.get_sighting_archive(store)
    archive_table.append(make_dated_sightings((1, 0), (1, 50), (1, 99 * HOUR_S)))
    batch_df = materialize_to_parquet(make_dated_sightings((1, 50), (2, 60)), "batch")
    existing_keys_df = find_existing_keys(
        archive_table, batch_df, archive.SIGHTING_DEDUP_KEYS, "event_time"
    )
    existing_keys_df.explain()
    archive_plan = capsys.readouterr().out.partition("BroadcastExchange")[0]
    assert "FileScan" in archive_plan and "Exchange" not in archive_plan
    assert_same_rows(existing_keys_df, [("P", 1, time_at(50), 80.0)])


def test_alerts_from_earlier_days_are_not_reread(store, runner, feed):
    job = alerts.speeder_alerts_job(store, [feed.stream])
    feed.send(*((1, second, 150.0) for second in range(3)), (3, HOUR_S))
    runner.drain(job)
    (first_day_file,) = Path(store.root).glob(
        "live/*/tables/speeder_alerts/**/*.parquet"
    )
    # Temporarily corrupt the first day's alert file so the job fails if it reads it.
    original_bytes = first_day_file.read_bytes()
    first_day_file.write_bytes(b"unreadable")
    feed.send(
        *((1, 99 * HOUR_S + second, 150.0) for second in range(3)), (3, 100 * HOUR_S)
    )
    runner.drain(job)
    first_day_file.write_bytes(original_bytes)
    assert_same_rows(alerts.speeder_alerts(store).select("alert_no"), [(1,), (2,)])
