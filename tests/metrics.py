"""Helpers for collecting Spark stage metrics for an action."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_shuffle_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run the action and return the shuffle bytes written by each stage."""
    return [
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    ]


def measure_scanned_rows(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run the action and return the number of rows each stage read from files."""
    return [stage.inputRecords() for stage in _collect_stage_metrics(spark, action)]


def _collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    job_group = uuid.uuid4().hex
    sc = spark.sparkContext
    previous_job_group = sc.getLocalProperty("spark.jobGroup.id")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", previous_job_group)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    return [
        *map(
            status_store.lastStageAttempt,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
    ]
