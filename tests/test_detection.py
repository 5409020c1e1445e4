"""Tests for the instantaneous and average speed detection rules."""

import math
from typing import NamedTuple

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from pacewatch.detection.pairing import (
    pair_sightings,
    filter_paired_rows,
    find_unmatched_passes,
)
from pacewatch.detection.segments import build_road_segments
from pacewatch.detection.violations import compare_camera_tables, detect_all
from pacewatch.sources.snapshot import read_tables
from tests.builders import time_at, cameras, make_sighting, sightings
from tests.comparison import assert_same_result, assert_same_rows


class DetectionCase(NamedTuple):
    """Input sightings (camera, second, speed) with the expected speeds and unmatched camera IDs."""

    seen: list[tuple]
    instant: list[float]
    average: list[float]
    unmatched: list[int]


CASES = {
    "at the limit": DetectionCase([(1, 0, 110.0)], [], [], [1]),
    "just over": DetectionCase([(3, 0, 90.1)], [90.1], [], []),
    "unknown camera": DetectionCase([(99, 0, 300.0)], [], [], []),
    "NaN reading": DetectionCase([(2, 0, math.nan), (3, 36, math.nan)], [], [100], []),
    "missing reading": DetectionCase([(1, 0), (2, 30, None)], [], [], [1]),
    "fast between cameras": DetectionCase([(1, 0), (2, 30)], [], [120], [2]),
    "lawful between cameras": DetectionCase([(1, 0), (2, 36)], [], [], [1, 2]),
    "limit of the end camera": DetectionCase([(2, 0), (3, 36)], [], [100], []),
    "exactly the bound": DetectionCase([(2, 0), (3, 40)], [], [], [2]),
    "just inside the bound": DetectionCase(
        [(2, 0), (3, 39.999999)], [], [90.000002], []
    ),
    "bound cut to microseconds": DetectionCase(
        [(1, 0), (2, 32.727272)], [], [], [1, 2]
    ),
    "just inside the cut bound": DetectionCase(
        [(1, 0), (2, 32.727271)], [], [110.000006], [2]
    ),
    "same instant": DetectionCase([(1, 0), (2, 0)], [], [], [1, 2]),
    "wrong direction": DetectionCase([(2, 0), (1, 10)], [], [], [1, 2]),
    "skipped camera": DetectionCase([(1, 0), (3, 20)], [], [], [1]),
    "two ends": DetectionCase([(1, 0), (2, 20), (2, 25)], [], [144, 180], [2, 2]),
    "repeated start": DetectionCase([(2, 0), (2, 0), (3, 20)], [], [180, 180], []),
    "both kinds": DetectionCase(
        [(1, 0, 130.0), (2, 30), (3, 60, 95.0)], [95, 130], [120, 120], []
    ),
    "across midnight": DetectionCase([(2, -10), (3, 20)], [], [120], []),
}


@pytest.fixture(scope="module")
def findings(spark):
    """Return violations and unmatched starts for all cases, using the case name as the plate."""
    rows = [
        make_sighting(*row, plate=name)
        for name, case in CASES.items()
        for row in case.seen
    ]
    sightings_df = sightings(spark, rows)
    cameras_df = cameras(spark)
    unmatched_df = pair_sightings(sightings_df, cameras_df, "left").filter(
        "camera_id_end IS NULL"
    )
    return detect_all(sightings_df, cameras_df).collect(), unmatched_df.collect()


@pytest.mark.parametrize("name", CASES)
def test_detection_case(findings, name):
    violations, unmatched = (
        [row for row in rows if row.car_plate == name] for rows in findings
    )

    def get_speeds(violation_type):
        return sorted(
            row.speed_reading
            for row in violations
            if row.violation_type == violation_type
        )

    assert get_speeds("INSTANTANEOUS") == CASES[name].instant
    assert get_speeds("AVERAGE") == pytest.approx(CASES[name].average, abs=1e-6)
    assert sorted(row.camera_id_start for row in unmatched) == CASES[name].unmatched


def test_segment_min_travel_times(spark):
    camera_rows = [
        (1, 0.1, 50),
        (4, 0.3, 90),
        (5, 0.3, 90),
        (6, 0.0, 90),
        (7, 1.0, 110),
        (8, 2.0, 0),
    ]
    bounds_df = build_road_segments(cameras(spark, camera_rows)).select(
        "camera_id_start", "min_travel_us"
    )
    assert_same_rows(
        bounds_df, [(1, 8_000_000), (4, None), (5, None), (6, 32_727_272), (7, None)]
    )


def test_extremely_long_segment_pairs_any_later_sighting(spark):
    cameras_df = cameras(spark, [(1, 0.0, 50), (2, 1e300, 1)])
    assert (
        pair_sightings(sightings(spark, [(1, -9e9), (2, 9e9)]), cameras_df).count() == 1
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_collapsing_duplicates_does_not_change_pairs(spark, snapshots, how):
    sightings_df, cameras_df = read_tables(
        spark, snapshots["odd"], "sightings", "cameras"
    )
    assert_same_result(
        *(
            pair_sightings(sightings_df, cameras_df, how, collapse)
            for collapse in (True, False)
        )
    )


def test_skewed_sighting_is_spread_across_partitions(spark):
    sightings_df = sightings(spark, [(1, 0), (1, 0), *[(2, 30)] * 45_001])
    partition_counts_df = (
        pair_sightings(sightings_df, cameras(spark))
        .groupBy(spark_partition_id())
        .count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 2 * 45_001
    assert len(sizes) > 1 or spark.sparkContext.defaultParallelism == 1


def test_identical_camera_tables_add_no_offenders(spark):
    sightings_df = sightings(spark, CASES["both kinds"].seen)
    impact = compare_camera_tables(
        sightings_df, cameras(spark), cameras(spark)
    ).collect()
    assert [tuple(row)[2:] for row in impact] == [(1, 1, 0)] * 4


TIMES = st.sets(st.integers(-40, 40).map(lambda step: step * 10), min_size=8)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(starts=TIMES, ends=TIMES)
def test_pairing_across_time_buckets_matches_brute_force(spark, starts, ends):
    sightings_df = sightings(
        spark, [(2, start) for start in starts] + [(3, end) for end in ends]
    )
    cameras_df = cameras(spark)
    pairs = [(start, end) for start in starts for end in ends if 0 < end - start < 40]
    paired = {(2, time_at(start)) for start, _ in pairs} | {
        (3, time_at(end)) for _, end in pairs
    }
    unmatched = [
        (time_at(start),) for start in starts if (2, time_at(start)) not in paired
    ]

    actual_df = pair_sightings(sightings_df, cameras_df).select(
        "timestamp_start", "timestamp_end"
    )
    assert_same_rows(
        actual_df, [(time_at(start), time_at(end)) for start, end in pairs]
    )
    assert_same_rows(
        filter_paired_rows(sightings_df, cameras_df).select("camera_id", "event_time"),
        list(paired),
    )
    assert_same_rows(
        find_unmatched_passes(sightings_df, cameras_df).select("timestamp_start"),
        unmatched,
    )


def test_extremely_long_segment_pairs_without_overflow(spark):
    cameras_df = cameras(spark, [(1, 0.0, 36), (2, 5e10, 36), (3, 1e300, 36)])
    assert_same_rows(
        build_road_segments(cameras_df).select("min_travel_us"),
        [(5 * 10**18,), (2**63 - 1,)],
    )
    assert (
        pair_sightings(
            sightings(spark, [(1, 0), (2, 10**9), (3, 10**10)]), cameras_df
        ).count()
        == 2
    )
