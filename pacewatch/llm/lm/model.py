"""Model storage: a directory with a small metadata file and flat arrays that tasks memory-map."""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark.sql import SparkSession

from pacewatch.llm.lm.exchange import deserialize_table, serialize_table
from pacewatch.llm.workers import resolve_filesystem
from pacewatch.sources import files

# Each job writes shuffle files about the size of the corpus, and the next job does not need them.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class NgramModel(NamedTuple):
    """Model metadata: storage path, shard counts and training token counts."""

    path: str
    trie_shards: int
    word_shards: int
    tokens: int
    distinct_tokens: int

    def save(self, spark: SparkSession) -> None:
        """Write the metadata file, which marks the model as complete."""
        files.create_text_file_atomically(
            spark, f"{self.path}/model.json", json.dumps(self._asdict())
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NgramModel":
        """Load the model metadata from a directory."""
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        return cls(**{**metadata, "path": qualify_path(spark, path)})


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that every task resolves it as Spark does."""
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def save_arrays(location: str, arrays: Mapping[str, np.ndarray | pa.Array]) -> None:
    """Write arrays to a single Arrow file."""
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    batch = pa.record_batch(list_columns)
    with _atomic_write(location) as sink, pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)


def mmap_arrays(location: str) -> dict[str, np.ndarray | pa.Array]:
    """Read a file written by ``save_arrays``: memory-map it if local, download it if remote."""
    fs, path = resolve_filesystem(location)
    open_file = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    with open_file(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    arrays = {name: batch[name].values for name in batch.schema.names}
    return {
        name: a if pa.types.is_string(a.type) else a.to_numpy()
        for name, a in arrays.items()
    }


def save_table(location: str, table: pa.Table) -> None:
    """Write a table to a single Parquet file."""
    with _atomic_write(location) as sink:
        sink.write(serialize_table(table))


def load_table(location: str) -> pa.Table:
    """Read a table written by ``save_table``."""
    fs, path = resolve_filesystem(location)
    with fs.open_input_file(path) as source:
        return deserialize_table(source.read_buffer())


@contextmanager
def _atomic_write(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it, so output is complete even if a task runs twice."""
    fs, path = resolve_filesystem(location)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as sink:
        yield sink
    fs.move(temp_path, path)
