"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is written there outlives any executor. Results are read from it lazily, so the library
leaves most of it in place; give the folder an expiry rule.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pacewatch.session import is_local
from pacewatch.sources import files


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode has a temp fallback."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="pacewatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. The checkpoint survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, the result is columnar and gives the planner accurate size statistics.
    """
    return _round_trip_parquet(
        rows.sparkSession, rows, new_scratch_path(rows.sparkSession, purpose)
    )


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize_to_parquet``, but read back with ``spark`` and delete the files on exit."""
    staging_dir = new_scratch_path(spark, "staged")
    try:
        yield _round_trip_parquet(spark, rows, staging_dir)
    finally:
        fs, hadoop_path = files.resolve_hadoop_path(spark, staging_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory shared by all tasks, and delete it on exit."""
    temp_dir = files.ensure_dir(spark, new_scratch_path(spark, purpose))
    fs, hadoop_path = files.resolve_hadoop_path(spark, temp_dir)
    try:
        yield fs.makeQualified(hadoop_path).toString()
    finally:
        fs.delete(hadoop_path, True)


def _round_trip_parquet(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
