"""Shared utilities for operators that run in Python workers."""

import os
import re
from pathlib import Path

from pyarrow import fs
from pyspark.sql import SparkSession

BATCH_BYTES = 6 * 1024 * 1024

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Configure the session's Python workers for text processing, preserving user settings.

    Limits Arrow batches by bytes, since row sizes vary widely, and disables tokenizer parallelism
    so each task uses one core. Also adds this package's location to the workers' ``PYTHONPATH``,
    so a checkout runs on a single machine without being installed.
    """
    environment = spark.sparkContext.environment
    environment.setdefault("TOKENIZERS_PARALLELISM", "false")
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to an Arrow filesystem and a path within it."""
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), os.path.abspath(
            re.sub("^file:(//)?", "", location)
        )
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
