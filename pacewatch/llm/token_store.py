"""Store a tokenized corpus as ORC files, in ascending order of document id.

ORC stores the token ids with integer run-length encoding, in stripes that tasks can read in
parallel. Its row indexes hold ``doc_id`` min/max statistics and a Bloom filter for every thousand
documents, so a filter on ``doc_id`` skips the files, stripes and row groups that cannot match.

A store has two directories. ``tokens`` holds one file per shard and records each document's offset
within its shard. ``shards`` records each shard's starting offset in the whole corpus.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from pacewatch.llm.encoding import TextEncoder
from pacewatch.llm.words import bounded_slices, lengths_to_offsets
from pacewatch.llm.workers import configure_workers
from pacewatch.operators.sizing import broadcast_if_small

STRIPE_BYTES = 16 * 1024 * 1024
ROWS_PER_INDEX_ENTRY = 1_000

_TOKEN_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, ids array<int>"
)
_SHARD_SCHEMA = "shard int, shard_start long"


def write_token_store(
    documents: DataFrame,
    path: str,
    encoder: TextEncoder,
    shards: int | None = None,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Encode each row's ``text`` and write a new store at ``path``.

    Null or empty text encodes to just the end token id. Every row is stored: a null ``doc_id``
    sorts first, and ties are broken by a hash of the text. If ``shards`` is not set, Spark's usual
    shuffle partitioning determines the file sizes.
    """
    spark = documents.sparkSession
    configure_workers(spark)
    # Sort before encoding, because range partitioning evaluates its input twice.
    sort_keys = ["doc_id", "tie"]
    texts = documents.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
    )
    partitioned = texts.repartitionByRange(*([shards] if shards else []), *sort_keys)
    ordered = partitioned.sortWithinPartitions(*sort_keys).withColumn(
        "shard", spark_partition_id()
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROWS_PER_INDEX_ENTRY,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded = ordered.mapInArrow(partial(_encode_shard, encoder=encoder), _TOKEN_SCHEMA)
    encoded.write.options(**orc_options).orc(f"{path}/tokens")

    # The unpartitioned window is safe because its input has only one row per file.
    shard_sizes = (
        _read_tokens(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    )
    start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", start.alias("shard_start")).write.orc(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
    shards = broadcast_if_small(spark.read.schema(_SHARD_SCHEMA).orc(f"{path}/shards"))
    start = col("shard_start") + col("shard_offset")
    joined = _read_tokens(spark, path).join(shards, "shard")
    return joined.select("doc_id", start.alias("start"), "n_tokens", "ids")


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")


def _encode_shard(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in batches:
        for rows in bounded_slices(batch["text"]):
            ids = encoder.encode(batch["text"][rows])
            lengths = ids.value_lengths().cast(pa.int64())
            bounds = offset + lengths_to_offsets(lengths.to_numpy())
            offset = bounds[-1]
            key_columns = {name: batch[name][rows] for name in ("doc_id", "shard")}
            yield pa.record_batch(
                {
                    **key_columns,
                    "shard_offset": bounds[:-1],
                    "n_tokens": lengths,
                    "ids": ids,
                }
            )
