"""Streaming violation detection.

``build_detector_jobs`` builds the full pipeline: one join finds both the average-speed violations
and the unmatched sightings for any number of cameras. That join waits for its slowest feed, so if
an idle feed must not block the others, define a named ``ledger_job`` per pair of feeds instead.
The other jobs each run one part of the pipeline.

A job reads the camera table once, when it is built. Speed limit changes require a restart.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull, lit
from pyspark.sql.types import StructType

from pacewatch import schemas
from pacewatch.detection.violations import (
    as_average_violations,
    as_instant_violations,
    detect_instant,
    filter_speeding_sightings,
)
from pacewatch.feeds import FEEDS, Feed
from pacewatch.functions.times import utc_day
from pacewatch.ledger.writer import RetryPolicy, upsert_violations
from pacewatch.session import run_concurrently
from pacewatch.sources.store import Store
from pacewatch.sources.tables import MicroBatchId, StoredTable
from pacewatch.sources.topics import Topics
from pacewatch.streaming.intake import build_intake_jobs, read_landed_feeds
from pacewatch.streaming.jobs import Job, StreamJob
from pacewatch.streaming.waiting import build_pairing_job
from pacewatch.streaming.watermarks import FeedStream, union_without_watermark

DETECTOR_JOB_NAME = "detector"

UNMATCHED_SCHEMA = schemas.build_schema(
    car_plate=schemas.STRING,
    camera_id_start=schemas.LONG,
    timestamp_start=schemas.TIMESTAMP,
    producer_id=schemas.STRING,
    processing_time=schemas.TIMESTAMP,
)


def unmatched_audit(store: Store) -> StoredTable:
    """Return the table of sightings that expired without a speeding match at the next camera."""
    return _get_date_partitioned_table(store, "unmatched_audit", UNMATCHED_SCHEMA)


def get_instant_violations_table(store: Store) -> StoredTable:
    """Return the instantaneous violations table, with each row's limit and camera table version."""
    schema = schemas.build_schema(
        schemas.VIOLATION_SCHEMA, speed_limit=schemas.INT, camera_version=schemas.INT
    )
    return _get_date_partitioned_table(store, "instant_violations", schema)


def get_average_violations_table(store: Store) -> StoredTable:
    """Return the average-speed violations table, which may contain duplicates."""
    return _get_date_partitioned_table(
        store, "average_violations", schemas.VIOLATION_SCHEMA
    )


def build_detector_jobs(
    store: Store,
    topics: Topics,
    feeds: Sequence[Feed] = FEEDS,
    skip_backlog: bool = False,
) -> list[Job]:
    """Build jobs to ingest topics, run both checks, and write the ledger, audit and quarantine."""
    intake_jobs = build_intake_jobs(store, topics, feeds, skip_backlog)
    return [*intake_jobs, ledger_job(store, read_landed_feeds(store, feeds))]


def ledger_job(
    store: Store,
    feeds: Sequence[FeedStream],
    end_feeds: Sequence[FeedStream] | None = None,
    *,
    name: str = DETECTOR_JOB_NAME,
    segments: Collection[int] | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> StreamJob:
    """Build a job that detects violations in ``feeds`` and writes the ledger and unmatched audit.

    Sightings are joined to ``end_feeds`` (default: the same feeds) on the segments whose start
    cameras are listed in ``segments`` (default: all). The job waits for no other feed.
    Jobs with different names checkpoint separately and can share a store; each sighting at a
    segment's start should be evaluated by only one of them.
    """
    cameras = store.cameras_in_force()

    def build_output(pairs_df: DataFrame, sightings_df: DataFrame) -> DataFrame:
        average_df = as_average_violations(pairs_df, "producer_id", "processing_time")
        return average_df.unionByName(
            detect_instant(sightings_df, cameras), allowMissingColumns=True
        )

    def write_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        has_end = isnotnull("timestamp_end")
        unmatched_df = _with_start_date(batch_df.filter(~has_end))
        run_concurrently(
            store.spark,
            lambda: upsert_violations(store, batch_df.filter(has_end), batch_id, retry),
            lambda: retry.run(
                lambda: unmatched_audit(store).append(unmatched_df, batch_id)
            ),
        )

    return build_pairing_job(
        store,
        name,
        feeds,
        build_output,
        write_batch,
        end_feeds=end_feeds,
        how="left",
        segments=segments,
    )


def build_violation_job(
    store: Store,
    name: str,
    feeds: Sequence[FeedStream],
    write_batch: Callable[[DataFrame, MicroBatchId], object],
) -> StreamJob:
    """Build a job that streams both violation types to ``write_batch``, without deduplication."""
    cameras = store.cameras_in_force()

    def build_output(pairs_df: DataFrame, sightings_df: DataFrame) -> DataFrame:
        return as_average_violations(pairs_df).unionByName(
            detect_instant(sightings_df, cameras)
        )

    return build_pairing_job(store, name, feeds, build_output, write_batch)


def ledger_only_job(store: Store, feeds: Sequence[FeedStream]) -> StreamJob:
    """Build a ledger job that skips the unmatched audit, which receives nearly every sighting."""
    return build_violation_job(
        store, "ledger_only", feeds, partial(upsert_violations, store)
    )


def instant_job(store: Store, feeds: Sequence[FeedStream]) -> StreamJob:
    """Build a job that records every reading above its camera's speed limit."""
    camera_version = lit(store.cameras.version())
    speeding_df = filter_speeding_sightings(
        union_without_watermark(feeds), store.cameras_in_force()
    )
    violations_df = as_instant_violations(speeding_df, "speed_limit").withColumn(
        "camera_version", camera_version
    )
    return StreamJob(
        "instant_violations",
        _with_start_date(violations_df),
        get_instant_violations_table(store).append,
    )


def average_job(store: Store, feeds: Sequence[FeedStream]) -> StreamJob:
    """Build a job that records each speeding pair once both sightings arrive, in either order."""

    def build_output(pairs_df: DataFrame, _: DataFrame) -> DataFrame:
        return _with_start_date(as_average_violations(pairs_df))

    return build_pairing_job(
        store,
        "average_violations",
        feeds,
        build_output,
        get_average_violations_table(store).append,
    )


def unmatched_job(store: Store, feeds: Sequence[FeedStream]) -> StreamJob:
    """Build a job for the unmatched audit only. Do not run with ``ledger_job``: both write it."""

    def build_output(pairs_df: DataFrame, _: DataFrame) -> DataFrame:
        return _with_start_date(
            pairs_df.filter(isnull("timestamp_end")).select(*UNMATCHED_SCHEMA.names)
        )

    write_batch = unmatched_audit(store).append
    return build_pairing_job(
        store, "unmatched_audit", feeds, build_output, write_batch, how="left"
    )


def _with_start_date(df: DataFrame) -> DataFrame:
    return df.withColumn("start_date", utc_day("timestamp_start"))


def _get_date_partitioned_table(
    store: Store, name: str, schema: StructType
) -> StoredTable:
    return store.live_table(
        name, schemas.build_schema(schema, start_date=schemas.DATE), "start_date"
    )
