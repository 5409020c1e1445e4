"""Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old files before the new ones exist, so a crash loses
data. Instead, each write goes to a new directory and is committed by a small manifest that lists
the directories in the table::

    <table>/data/write=<id>/<partition column>=<value>/*.parquet
    <table>/manifests/<version>.json

Readers see a snapshot of the version they opened. Concurrent appends are safe; if two writers
replace the same rows, the second fails.
"""

import json
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from pacewatch.session import empty_table, estimate_input_bytes
from pacewatch.sources import files

# How long a replaced directory is retained for queries that started before it was replaced.
READER_GRACE_SECONDS = 3600

# Compact a partition's small directories once appends have spread it over this many.
MAX_FOLDERS_PER_PARTITION = 50

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

SMALL_WRITE_BYTES = 4 * 1024 * 1024
SMALL_WRITE_TASKS = 8

PartitionDirs = dict[str, list[str]]


class WriteConflictError(FileExistsError):
    """A concurrent writer has already replaced the rows targeted by this write."""


class MicroBatchId(NamedTuple):
    """Identifies a streaming query's micro-batch, so that a table commits it only once."""

    query: str
    number: int


@dataclass(frozen=True)
class StagedWrite:
    """Written but uncommitted rows, which can be validated before they are published."""

    rows: DataFrame
    publish: Callable[[], None]


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    folders: PartitionDirs = field(default_factory=dict)
    deliveries: dict[str, int] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return f"manifests/{self.version:012d}.json"

    def holds(self, delivery: MicroBatchId | None) -> bool:
        return delivery is not None and delivery.number <= self.deliveries.get(
            delivery.query, -1
        )


class StoredTable:
    """A versioned table at ``path``, optionally partitioned by one date or integer column.

    ``merge`` reduces rows to one per key and must be safe to reapply to its own output. A table
    that uses it is updated by appending, and is merged on read and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._merge = merge
        self._lock = threading.Lock()
        self._made_here: set[str] = set()
        self._replaced_at: dict[str, float] = {}

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        return self._manifest().version

    def holds(self, delivery: MicroBatchId) -> bool:
        """Return whether the micro-batch ``delivery`` has already been committed."""
        return self._manifest().holds(delivery)

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions, as strings."""
        return sorted(self._manifest().folders)

    def partitions_of(self, rows: DataFrame) -> list[str | None]:
        """Return the distinct partition values in ``rows``, as strings."""
        values_df = rows.select(col(self.partition_by).cast("string")).distinct()
        return [value for (value,) in values_df.collect()]

    def unused_folders(self) -> list[str]:
        """List the data directories not referenced by the current version, for manual cleanup.

        These include earlier versions and failed writes, but also any write still in progress.
        """
        referenced_dirs = _flatten_dirs(self._manifest().folders)
        dirs = self._children("data")
        if self.partition_by:
            dirs = [child for write_dir in dirs for child in self._children(write_dir)]
        return [
            f"{self.path}/{data_dir}"
            for data_dir in dirs
            if data_dir not in referenced_dirs
        ]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current snapshot, or only the given partitions. Empty if never written."""
        return self._merge(
            self._scan(_select_partitions(self._manifest().folders, partitions))
        )

    def draft(self, rows: DataFrame) -> StagedWrite:
        """Stage a full overwrite of the table without committing it."""
        base = self._manifest()
        dirs = self._write(rows)
        return StagedWrite(self._scan(dirs), lambda: self._commit(base, dirs))

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``."""
        self._commit(self._manifest(), self._write(rows))

    def clear(self) -> None:
        """Truncate the table."""
        self._commit(self._manifest(), {})

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Iterable[object] | None = None,
        delivery: MicroBatchId | None = None,
    ) -> None:
        """Overwrite the given partitions (default: all) with their rows after ``transform``."""
        base = self._manifest()
        if not base.holds(delivery):
            self._rewrite(
                _select_partitions(base.folders, partitions), transform, delivery
            )

    def append(self, rows: DataFrame, delivery: MicroBatchId | None = None) -> None:
        """Append ``rows``, compacting the small directories of any partition that has too many."""
        base = self._manifest()
        if base.holds(delivery):
            return

        def merge_new_rows(existing_df: DataFrame) -> DataFrame:
            return self._merge(existing_df.unionByName(rows.select(*self.schema.names)))

        dirs_to_compact = {
            value: self._worth_merging(dirs) for value, dirs in base.folders.items()
        }
        try:
            self._rewrite(dirs_to_compact, merge_new_rows, delivery)
        except WriteConflictError:
            self._rewrite({}, merge_new_rows, delivery)

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``rows`` by ``keys``. A key must not move to another partition."""
        self.rewrite(
            lambda existing_df: existing_df.join(
                rows, list(keys), "left_anti"
            ).unionByName(rows),
            self.partitions_of(rows) if self.partition_by else None,
        )

    def remove_own_leftovers(self, grace_seconds: float) -> None:
        """Free disk space by deleting versions superseded at least ``grace_seconds`` ago.

        Only files written by this instance are deleted.
        """
        with self._lock:
            latest, now = self._manifest(), time.monotonic()
            for name in self._made_here - _flatten_dirs(latest.folders) - {latest.name}:
                if now - self._replaced_at.setdefault(name, now) >= grace_seconds:
                    fs, hadoop_path = files.resolve_hadoop_path(
                        self.spark, f"{self.path}/{name}"
                    )
                    fs.delete(hadoop_path, True)
                    self._made_here.remove(name)
                    del self._replaced_at[name]

    def _worth_merging(self, dirs: list[str]) -> list[str]:
        """Select directories to compact, each at most half their total, to limit write amplification."""
        if len(dirs) < MAX_FOLDERS_PER_PARTITION:
            return []
        sizes = {
            data_dir: files.get_dir_size(self.spark, f"{self.path}/{data_dir}")
            for data_dir in dirs
        }
        candidates = sorted(dirs, key=sizes.get)
        while candidates and 2 * sizes[candidates[-1]] > sum(
            map(sizes.get, candidates)
        ):
            candidates.pop()
        return candidates

    def _rewrite(
        self,
        old_dirs: PartitionDirs,
        transform: Callable[[DataFrame], DataFrame],
        delivery: MicroBatchId | None,
    ) -> None:
        """Replace ``old_dirs`` with their transformed rows, preserving concurrent appends."""
        removed = _flatten_dirs(old_dirs)
        added = self._write(transform(self._scan(old_dirs)))
        while True:
            base = self._manifest()
            if not removed <= _flatten_dirs(base.folders):
                raise WriteConflictError(self.path)
            partition_dirs = dict(added)
            for value, dirs in base.folders.items():
                if retained := [
                    data_dir for data_dir in dirs if data_dir not in removed
                ]:
                    partition_dirs[value] = retained + added.get(value, [])
            with suppress(FileExistsError):
                return self._commit(base, partition_dirs, delivery)

    def _scan(self, partition_dirs: PartitionDirs) -> DataFrame:
        if not any(partition_dirs.values()):
            return empty_table(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", f"{self.path}/data"
        )
        paths = [
            f"{self.path}/{data_dir}"
            for dirs in partition_dirs.values()
            for data_dir in dirs
        ]
        return reader.parquet(*paths).select(*self.schema.names)

    def _write(self, rows: DataFrame) -> PartitionDirs:
        write_dir = f"data/write=w{uuid.uuid4().hex}"
        output_path = f"{self.path}/{write_dir}"
        rows = rows.select(*self.schema.names).to(self.schema)
        if self.partition_by:
            _repartition_for_write(rows, self.partition_by).write.parquet(
                output_path, partitionBy=self.partition_by
            )
            dirs = {
                child.rpartition("=")[2]: [child] for child in self._children(write_dir)
            }
        else:
            rows.write.parquet(output_path)
            dirs = {"": [write_dir]}
        return dirs

    def _children(self, parent_dir: str) -> list[str]:
        names = files.list_names(self.spark, f"{self.path}/{parent_dir}")
        return [f"{parent_dir}/{name}" for name in names]

    def _manifest(self) -> _Manifest:
        latest_path = files.find_last_match(
            self.spark, f"{self.path}/manifests", "[0-9]*.json"
        )
        if latest_path is None:
            return _Manifest()
        return _Manifest(**json.loads(files.read_text(self.spark, latest_path)))

    def _commit(
        self, base: _Manifest, dirs: PartitionDirs, delivery: MicroBatchId | None = None
    ) -> None:
        """Commit the next version. Fails if another writer has committed since ``base``."""
        committed_batches = base.deliveries | (
            {delivery.query: delivery.number} if delivery else {}
        )
        manifest = _Manifest(base.version + 1, dirs, committed_batches)
        files.create_text_file_atomically(
            self.spark, f"{self.path}/{manifest.name}", json.dumps(asdict(manifest))
        )
        with self._lock:
            self._made_here |= {manifest.name} | _flatten_dirs(dirs) - _flatten_dirs(
                base.folders
            )
        self.remove_own_leftovers(READER_GRACE_SECONDS)


def _repartition_for_write(rows: DataFrame, partition_by: str) -> DataFrame:
    """Repartition so that a small partition gets one file and a large one is split across tasks.

    The rebalance hint does both, but would make a single task open every file of a small write.
    """
    if estimate_input_bytes(rows) <= SMALL_WRITE_BYTES:
        return rows.repartition(SMALL_WRITE_TASKS, partition_by)
    return rows.hint("rebalance", partition_by)


def _select_partitions(
    partition_dirs: PartitionDirs, partitions: Iterable[object] | None
) -> PartitionDirs:
    if partitions is None:
        return partition_dirs
    values = (_NULL_PARTITION if value is None else str(value) for value in partitions)
    return {value: partition_dirs[value] for value in values if value in partition_dirs}


def _flatten_dirs(partition_dirs: PartitionDirs) -> set[str]:
    return set().union(*partition_dirs.values())
