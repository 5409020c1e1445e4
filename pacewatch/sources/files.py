"""File utilities for any Hadoop-compatible file system: local, HDFS or object store."""

import os
import posixpath
import re
import uuid

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_local_filesystem(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a local disk or network mount, not HDFS or an object store."""
    return resolve_hadoop_path(spark, path)[0].getScheme() == "file"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create a directory and its parents if missing, and return its path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_dir_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def find_last_match(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the last path, by name, in ``directory`` that matches a glob pattern, or ``None``."""
    escaped_dir = re.sub(r"[][{}*?]", r"\\\g<0>", directory)
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escaped_dir}/{pattern}")
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` rather than overwriting the target."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        resolve_hadoop_path(spark, source)[1], target_path
    ):
        error_type = FileExistsError if fs.exists(target_path) else OSError
        raise error_type(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write.

    If two writers race for the same path, one gets ``FileExistsError``.
    """
    temp_path = posixpath.join(posixpath.dirname(path), f"_{uuid.uuid4().hex}")
    fs, temp_hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(temp_hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    try:
        if fs.getScheme() == "file":
            # Use a hard link, since a local rename could overwrite a concurrent writer's file.
            os.link(
                temp_hadoop_path.toUri().getPath(),
                resolve_hadoop_path(spark, path)[1].toUri().getPath(),
            )
        else:
            move(spark, temp_path, path)
    finally:
        fs.delete(temp_hadoop_path, False)
