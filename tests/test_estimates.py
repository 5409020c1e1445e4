"""Tests that sketches and samples match the exact results within their stated error bounds."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from pacewatch.analytics import estimates as sketches
from pacewatch.analytics.enforcement import stratified_sample
from pacewatch.plans import estimates
from pacewatch.plans import shared_sql as sql
from pacewatch.plans.offences import violation_audit_sample
from tests.builders import instant, make_sighting, sightings, violations
from tests.comparison import collect_sorted_rows, run_sql


@pytest.fixture(params=["large", "odd"])
def data_dir(request, snapshots):
    return snapshots[request.param]


def assert_within_tolerance(errors_and_sizes):
    """Assert that at least 99% of errors are within max(5%, 2) and all are within max(10%, 3)."""
    within_tight_bound = [
        abs(error) <= max(0.05 * size, 2) for error, size in errors_and_sizes
    ]
    assert sum(within_tight_bound) >= 0.99 * len(within_tight_bound) > 0
    assert all(abs(error) <= max(0.1 * size, 3) for error, size in errors_and_sizes)


def test_distinct_plates(spark, data_dir):
    query = f"""
        SELECT camera_id, day, count(*), count(DISTINCT car_plate)
        FROM (SELECT *, CAST(event_time AS DATE) AS day FROM {sql.LOCATED_SIGHTINGS})
        GROUP BY CUBE (camera_id, day)"""
    exact = {row[:3]: row[3] for row in collect_sorted_rows(run_sql(query, data_dir))}
    approx = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            estimates.approx_distinct_plates(spark, data_dir)
        )
    }
    assert approx.keys() == exact.keys()
    assert_within_tolerance([(approx[key] - size, size) for key, size in exact.items()])


def test_sketch_update_preserves_and_merges_with_other_days(spark, store):
    for second, plates in [(0, "ABX"), (86400, "BC"), (0, "AB")]:
        sightings_df = sightings(
            spark, [make_sighting(1, second, plate=plate) for plate in plates]
        )
        sketches.update_plate_sketches(store, sightings_df)
    totals_df = sketches.estimate_distinct_plates(
        sketches.get_plate_sketch_table(store).read()
    )
    assert (None, None, 4, 3) in collect_sorted_rows(totals_df)


def test_delay_quantiles(spark, data_dir):
    query = f"""
        SELECT producer_id, CAST(event_time AS DATE), list(delay ORDER BY delay)
        FROM (SELECT *, {sql.micros_between_sql("event_time", "processing_time")} / 1e6 AS delay
              FROM sightings)
        WHERE producer_id IS NOT NULL AND delay IS NOT NULL GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in collect_sorted_rows(run_sql(query, data_dir))}
    approx = collect_sorted_rows(estimates.approx_feed_delay_quantiles(spark, data_dir))
    assert len(approx) == len(exact)
    for producer, day, count, max_delay, *quantile_estimates in approx:
        delays = exact[producer, day]
        assert (count, max_delay) == (len(delays), delays[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), quantile_estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def assert_heavy_hitters_found(actual_df, exact_counts: dict):
    totals = Counter()
    for (producer, _), count in exact_counts.items():
        totals[producer] += count
    reported = {row[:2]: row[2:] for row in collect_sorted_rows(actual_df)}
    heavy_hitters = {
        key for key, count in exact_counts.items() if count >= 0.005 * totals[key[0]]
    }
    assert heavy_hitters <= set(reported)
    for key, (feed_rows, estimate) in reported.items():
        assert feed_rows == totals[key[0]]
        assert exact_counts[key] >= 0.004 * feed_rows
        assert abs(estimate - exact_counts[key]) <= 0.001 * feed_rows


def test_frequent_plates(spark, data_dir):
    query = """
        SELECT producer_id, car_plate, count(*) FROM sightings
        WHERE producer_id IS NOT NULL AND car_plate <> '' GROUP BY ALL"""
    exact_counts = {
        row[:2]: row[2] for row in collect_sorted_rows(run_sql(query, data_dir))
    }
    assert_heavy_hitters_found(
        estimates.approx_frequent_plates(spark, data_dir), exact_counts
    )


def test_frequent_plates_when_cardinality_far_exceeds_sketch_size(spark):
    row_id = col("id")
    plate = when(row_id % 200 == 0, "in").when(row_id % 252 == 1, "out")
    plate = plate.otherwise(row_id.cast("string")).alias("car_plate")
    sightings_df = spark.range(200_000).select(lit("A").alias("producer_id"), plate)
    assert_heavy_hitters_found(
        sketches.find_heavy_hitter_plates(sightings_df),
        Counter(map(tuple, sightings_df.toPandas().values)),
    )


def test_camera_overlap(spark, data_dir):
    query = """
        SELECT camera_id, list(DISTINCT car_plate) FROM sightings JOIN cameras USING (camera_id)
        WHERE car_plate <> '' GROUP BY ALL"""
    plates = {
        camera: set(camera_plates)
        for camera, camera_plates in collect_sorted_rows(run_sql(query, data_dir))
    }
    approx = collect_sorted_rows(estimates.approx_camera_overlap(spark, data_dir))
    assert sorted(row[:2] for row in approx) == list(combinations(sorted(plates), 2))
    errors = []
    for a, b, intersection, union in approx:
        assert 0 <= intersection <= union
        exact_intersection = len(plates[a] & plates[b])
        exact_union = len(plates[a] | plates[b])
        errors.append(
            (
                max(abs(intersection - exact_intersection), abs(union - exact_union)),
                exact_union,
            )
        )
    assert_within_tolerance(errors)


def test_offender_screen(spark, data_dir):
    query = """
        SELECT car_plate, count(*), max(event_time),
               car_plate IN (SELECT car_plate FROM violation_ledger WHERE len(violations) > 0)
        FROM sightings WHERE car_plate <> '' GROUP BY car_plate"""
    exact = {row[:3]: row[3] for row in collect_sorted_rows(run_sql(query, data_dir))}
    offenders = {row for row, is_offender in exact.items() if is_offender}
    flagged = set(
        collect_sorted_rows(estimates.approx_offender_screen(spark, data_dir))
    )
    assert offenders <= flagged <= set(exact)
    assert len(flagged - offenders) <= max(0.01 * (len(exact) - len(offenders)), 5)


def test_stored_offender_filter_uses_at_most_four_bytes_per_plate(spark, store):
    plate_col = col("id").cast("string").alias("car_plate")
    violations_col = lit([1]).alias("violations")
    sketches.update_offender_filter(
        store, spark.range(200_000).select(plate_col, violations_col)
    )
    stored_files = [path for path in Path(store.root).rglob("*") if path.is_file()]
    assert sum(path.stat().st_size for path in stored_files) <= 4 * 200_000


def test_audit_sample_has_exact_sizes_and_weights(spark, data_dir):
    strata = defaultdict(set)
    population = run_sql(f"FROM {sql.VALID_VIOLATIONS}", data_dir)
    for plate, violation_type, start_camera, end_camera, *rest in collect_sorted_rows(
        population
    ):
        strata[end_camera, violation_type].add((plate, start_camera, *rest))
    samples = defaultdict(list)
    for row in collect_sorted_rows(violation_audit_sample(spark, data_dir)):
        samples[row[:2]].append(row[2:])

    assert samples.keys() == strata.keys()
    for stratum, members in strata.items():
        stratum_size, sample_size = len(members), min(len(members), 20)
        expected = [
            (rank, stratum_size, stratum_size / sample_size)
            for rank in range(1, sample_size + 1)
        ]
        assert sorted(row[:3] for row in samples[stratum]) == expected
        assert len({row[3:] for row in samples[stratum]} & members) == sample_size


def test_audit_sample_is_uniform_and_ignores_row_order(spark):
    rows = [
        instant("P", n, 100.0 + n, camera) for camera in range(100) for n in range(100)
    ]
    sample = collect_sorted_rows(stratified_sample(violations(spark, rows)))
    assert (
        collect_sorted_rows(
            stratified_sample(violations(spark, rows[::-1]).repartition(3))
        )
        == sample
    )
    decile_counts = Counter(row[-1] // 10 for row in sample)
    assert len(decile_counts) == 10 and all(
        150 <= count <= 250 for count in decile_counts.values()
    )
