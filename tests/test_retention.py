"""Tests that anonymizing non-offenders preserves violation evidence and leaves no stale copies."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pacewatch.detection.violations import detect_all
from pacewatch.functions.times import utc_day
from pacewatch.retention import anonymize_expired_sightings
from pacewatch.sources.store import Store
from pacewatch.streaming.archive import get_sighting_archive
from tests.builders import cameras, make_sighting, sightings
from tests.comparison import assert_same_rows, collect_sorted_rows

DAY_S = 86400


@pytest.fixture
def archive(spark, store):
    rows = [
        make_sighting(1, 0, plate="lawful", event_id="shared"),
        make_sighting(1, 0, plate="undated", event_time=None),
        make_sighting(1, 5, 150.0, plate="fast", event_id="shared"),
        make_sighting(1, DAY_S - 10, plate="pair"),
        make_sighting(1, DAY_S - 10, None, plate="pair"),
        make_sighting(2, DAY_S + 10, plate="pair"),
        make_sighting(1, 7 * DAY_S, plate="recent"),
    ]
    archive_table = get_sighting_archive(store)
    archive_table.replace(
        sightings(spark, rows).withColumn("event_date", utc_day("event_time"))
    )
    return archive_table


def test_retains_plates_only_for_evidence_and_recent_sightings(spark, archive):
    violations_before = collect_sorted_rows(detect_all(archive.read(), cameras(spark)))
    recent_files = archive.read(["2024-04-02"]).inputFiles()
    assert anonymize_expired_sightings(archive, cameras(spark)) == []

    parquet_tables = [
        pq.ParquetFile(path).read() for path in Path(archive.path).rglob("*.parquet")
    ]
    plates = [
        plate or ""
        for table in parquet_tables
        for plate in table["car_plate"].to_pylist()
    ]
    assert sorted(plates) == ["", "", "", "fast", "pair", "pair", "recent"]
    assert archive.read(["2024-04-02"]).inputFiles() == recent_files
    assert_same_rows(detect_all(archive.read(), cameras(spark)), violations_before)

    version = archive.version()
    anonymize_expired_sightings(archive, cameras(spark))
    assert archive.version() == version


def test_reports_stale_folders_from_previous_run_for_manual_cleanup(
    spark, store, archive
):
    reopened_archive = get_sighting_archive(Store(spark, store.root))
    stale_folders = anonymize_expired_sightings(reopened_archive, cameras(spark))
    assert len(stale_folders) == 2 and all(
        Path(folder).is_dir() for folder in stale_folders
    )
    assert (
        reopened_archive.read().filter("car_plate IN ('lawful', 'undated')").isEmpty()
    )
