"""Tests comparing named queries with their reference SQL on realistic, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pacewatch.plans.catalog import discover_queries, get_query_sql
from tests.comparison import assert_same_result, run_sql

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]
QUERIES_WITH_WATERMARK = [
    "enforcement_end_to_end",
    "stream_average_violations",
    "stream_camera_load",
    "stream_from_latest_offsets",
    "stream_persistent_speeders",
    "stream_plate_trips",
    "stream_restart_resume",
    "stream_unmatched_audit",
    "stream_violation_counts",
    "stream_violation_ledger",
]


@pytest.fixture(scope="module")
def results(request, spark, snapshots):
    """Run the selected tests' queries in a thread pool, since small queries are latency-bound."""

    def run_query(name, snapshot):
        return QUERIES[name](spark.newSession(), snapshots[snapshot]).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["snapshot"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("snapshot", ["medium", "scattered", "odd", "empty"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(results, snapshots, name, snapshot):
    expected = run_sql(get_query_sql(QUERIES[name]), snapshots[snapshot])
    assert expected.num_rows > 0 or snapshot == "empty"
    assert_same_result(results[name, snapshot].result(), expected)


@pytest.mark.parametrize("snapshot", ["ancient"])
@pytest.mark.parametrize("name", QUERIES_WITH_WATERMARK)
def test_watermark_does_not_drop_sightings_at_or_before_epoch(
    results, snapshots, name, snapshot
):
    expected = run_sql(get_query_sql(QUERIES[name]), snapshots[snapshot])
    assert_same_result(results[name, snapshot].result(), expected)


@pytest.mark.parametrize("snapshot", ["empty"])
@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_input(results, name, snapshot):
    assert results[name, snapshot].result().num_rows == 0
