"""Start, monitor and stop a group of streaming queries together."""

import logging
import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from pacewatch.session import (
    PARQUET_TIMESTAMP_CONF,
    use_conf_defaults,
    temporary_settings,
)
from pacewatch.sources import files
from pacewatch.sources.store import Store
from pacewatch.streaming.jobs import Job, LandingJob, StreamJob
from pacewatch.streaming.watermarks import get_checkpoint_path, signal_end_of_input

log = logging.getLogger(__name__)

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Store state in RocksDB so that its size is limited by executor disk rather than heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count requires a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise each state store preallocates megabytes of disk per partition, even when empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Local filesystems have atomic renames, and Hadoop already writes checksums for them. The default
# implementation of both guarantees spawns several processes per file.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Poll regularly because Spark retains only the last 100 progress reports per query.
_METRICS_INTERVAL_SECONDS = 10

# A query copies the session config on startup, so queries must be started one at a time.
_START_LOCK = threading.Lock()


@dataclass
class RunReport:
    """Metrics for a single run of a streaming query.

    ``late_rows`` counts data dropped by the watermark. Pairing jobs count each late sighting
    once; aggregation jobs count the groups that the late sightings would have updated.
    """

    batches: int = 0
    late_rows: int = 0
    last_batch: int = -1


def get_late_row_count(store: Store, job_name: str) -> int:
    """Return the total ``late_rows`` recorded for a job since its progress was last reset."""
    counts_dir = _get_late_counts_dir(store, job_name)
    file_names = files.list_names(store.spark, counts_dir)
    return sum(
        int(files.read_text(store.spark, f"{counts_dir}/{name}")) for name in file_names
    )


@dataclass(frozen=True)
class Runner:
    """Run jobs, resuming each from its own checkpoint in the store. If one fails, all are stopped.

    ``state_partitions`` should be sized for the largest cluster a job will ever run on, and
    defaults to the session's shuffle partitions. ``state_in_memory`` is faster as long as the
    state fits in executor heap. Neither can be changed after a job's first start.

    Set ``paced=False`` if no source is rate-limited, which avoids a restart in ``finish``.
    """

    store: Store
    state_partitions: int | None = None
    state_in_memory: bool = False
    interval: str = "5 seconds"
    paced: bool = True

    def follow(self, *jobs: Job) -> dict[str, RunReport]:
        """Process new input once per ``interval`` until any job terminates."""
        reports = {job.name: RunReport() for job in jobs}
        self._run(jobs, reports, {"processingTime": self.interval}, keep_waiting=all)
        return reports

    def drain(self, *jobs: Job) -> dict[str, RunReport]:
        """Process all currently available input and stop. Pending rows remain in state.

        Landing jobs run first so that downstream jobs see all of their output.
        """
        return self._drain(jobs, {job.name: RunReport() for job in jobs})

    def finish(self, *jobs: Job) -> dict[str, RunReport]:
        """Drain the remaining input and flush all pending rows. Any subsequent row will be late."""
        reports = {job.name: RunReport() for job in jobs}
        jobs_to_flush = [job for job in jobs if job.waits_for_watermark]
        if self.paced:
            # Drain first, or the end-of-input signal would make the remaining batches late.
            self._drain(jobs, reports)
            jobs = jobs_to_flush
        for job in jobs_to_flush:
            signal_end_of_input(self.store, job.name)
        return self._drain(jobs, reports)

    def _drain(
        self, jobs: Sequence[Job], reports: dict[str, RunReport]
    ) -> dict[str, RunReport]:
        for job_type in (LandingJob, StreamJob):
            stage_jobs = [job for job in jobs if isinstance(job, job_type)]
            self._run(stage_jobs, reports, {"availableNow": True}, keep_waiting=any)
        return reports

    def _run(
        self,
        jobs: Sequence[Job],
        reports: dict[str, RunReport],
        trigger: dict,
        keep_waiting: Callable[[list[bool]], bool],
    ) -> None:
        queries: list[StreamingQuery] = []

        def collect_metrics() -> None:
            for job, query in zip(jobs, queries):
                self._tally(job.name, query, reports[job.name])

        try:
            with use_conf_defaults(self.store.spark, PARQUET_TIMESTAMP_CONF):
                for job in jobs:
                    queries.append(self._start(job, trigger))
                _monitor_queries(queries, keep_waiting, collect_metrics)
        finally:
            for query in queries:
                query.stop()
            collect_metrics()

    def _tally(self, job_name: str, query: StreamingQuery, report: RunReport) -> None:
        """Update ``report`` with metrics from the micro-batches completed since the last call."""
        for progress in query.recentProgress:
            if (
                progress.batchId <= report.last_batch
                or "addBatch" not in progress.durationMs
            ):
                continue
            dedup_operators = [
                op for op in progress.stateOperators if op.operatorName == "dedupe"
            ]
            late_count = sum(
                op.numRowsDroppedByWatermark
                for op in dedup_operators or progress.stateOperators
            )
            if late_count:
                log.warning("%s dropped %d late rows", query.name, late_count)
                count_path = (
                    f"{_get_late_counts_dir(self.store, job_name)}/{progress.batchId}"
                )
                files.create_text_file_atomically(
                    self.store.spark, count_path, str(late_count)
                )
            report.batches += 1
            report.late_rows += late_count
            report.last_batch = progress.batchId

    def _start(self, job: Job, trigger: dict) -> StreamingQuery:
        writer = (
            job.writer(self.store)
            .queryName(f"{job.name}@{self.store.root}")
            .option("checkpointLocation", get_checkpoint_path(self.store, job.name))
            .trigger(**trigger)
        )
        spark = self.store.spark
        num_partitions = self.state_partitions
        overrides = (
            {"spark.sql.shuffle.partitions": str(num_partitions)}
            if num_partitions
            else {}
        )
        with _START_LOCK, temporary_settings(spark, overrides):
            with use_conf_defaults(spark, self._settings(job)):
                return writer.start()

    def _settings(self, job: Job) -> dict[str, str]:
        """Return config defaults for the session that a query clones on startup."""
        spark = self.store.spark
        settings = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                job.waits_for_watermark
            ).lower(),
            # Per-feed plan branches differ only in constants, so this lets them share compiled code.
            "spark.sql.codegen.useIdInClassName": "false",
            # Merge a hot key's sessions within each partition before shuffling them to one task.
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
        }
        if not self.state_in_memory:
            settings |= _ROCKSDB_STATE_CONF
        if files.is_local_filesystem(spark, self.store.root):
            settings |= _LOCAL_CHECKPOINT_CONF
        return settings


def _get_late_counts_dir(store: Store, job_name: str) -> str:
    return f"{store.progress_path(job_name)}/late"


def _monitor_queries(
    queries: Sequence[StreamingQuery],
    keep_waiting: Callable[[list[bool]], bool],
    collect_metrics: Callable[[], None],
) -> None:
    """Block while ``keep_waiting`` is true for the ``isActive`` flags; raise the first failure."""
    last_collected_at = time.monotonic()
    while True:
        active_flags = [query.isActive for query in queries]
        for query in queries:
            if error := query.exception():
                raise error
        if not keep_waiting(active_flags):
            return
        if time.monotonic() - last_collected_at > _METRICS_INTERVAL_SECONDS:
            last_collected_at = time.monotonic()
            collect_metrics()
        queries[active_flags.index(True)].awaitTermination(1)
