"""Tests for physical plan properties that let jobs scale to large tables."""

import re
import uuid

import pytest

from pacewatch.analytics.trips import find_segment_passages
from pacewatch.plans import cameras, feeds, ledger
from pacewatch.sources.snapshot import read_table, read_tables


@pytest.fixture
def plan_of(spark, snapshots, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)

    def explain(query) -> str:
        query(session, snapshots["small"]).explain()
        return capsys.readouterr().out

    return explain


def test_filters_do_not_repeat_json_parsing(plan_of):
    plan_nodes = plan_of(feeds.message_decode).splitlines()
    (parse_node,) = [node for node in plan_nodes if "from_json" in node]
    assert "Generate" in parse_node
    assert re.findall(r"from_json\((\w+)", parse_node) == ["StructField", "ArrayType"]


def test_segment_passages_scan_sightings_once(plan_of):
    def query(spark, data_dir):
        return find_segment_passages(
            *read_tables(spark, data_dir, "sightings", "cameras")
        )

    plan = plan_of(query)
    assert (plan.count("sightings.parquet"), plan.count("hashpartitioning")) == (1, 3)


def count_rows_read(spark, action) -> int:
    """Run an action and return the total number of rows its tasks read from files."""
    jvm_context = spark.sparkContext._jsc.sc()

    def sum_input_records() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        jobs = [
            tracker.getJobInfo(job_id)
            for job_id in tracker.getJobIdsForGroup(job_group_id)
        ]
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        return sum(
            jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return sum_input_records()


@pytest.mark.parametrize(
    ("query", "table", "scans"),
    [
        (feeds.sighting_batches, "camera_event_rows", 1),
        (ledger.ledger_backfill, "sightings", 2),
    ],
)
def test_large_table_has_no_redundant_scans(spark, snapshots, query, table, scans):
    row_count = read_table(spark, snapshots["large"], table).count()
    assert (
        count_rows_read(spark, lambda: query(spark, snapshots["large"]).toArrow())
        // row_count
        == scans
    )
