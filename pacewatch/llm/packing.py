"""Pack documents into training sequences that each mix the sources in fixed proportions.

Each source is a queue of tokens, with its documents in pseudorandom hash order. A running sum gives
each document its offset in the queue, and is computed in blocks to distribute large sources across
tasks. Each task then uses ``Mixture`` to map its tokens to output positions. Texts are encoded
once, and token ids are shuffled once, or twice for small sources, which share a queue.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    rpad,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pacewatch.llm.encoding import TextEncoder
from pacewatch.llm.mixture import Mixture
from pacewatch.llm.words import bounded_slices, lengths_to_offsets
from pacewatch.llm.workers import configure_workers
from pacewatch.operators.ordered import sum_before, sum_overall, with_running_aggregates
from pacewatch.sources.scratch import materialize_to_parquet

SEQUENCE_TOKENS = 4_096

# Sources below this fraction of all tokens share one queue, with each spread evenly across it.
# This limits the number of queues and avoids splitting them into pieces of one or two tokens.
MIN_QUEUE_SHARE = 1 / 256

_BLOCK_TOKENS = 1_000_000
_ID = np.dtype("<u4")
_PIECES = (
    "doc_id long, source string, doc_tokens long, start long, length long,"
    " sequence_id long, offset long, ids binary"
)


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    shares: Mapping[str, float] | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Split (``doc_id``, ``source``, ``text``) rows into pieces assigned to training sequences.

    ``shares`` maps sources to their target fraction of each sequence. Unlisted sources split the
    remainder in proportion to their size. When a source is exhausted its share is redistributed,
    so every token is packed exactly once and only the last sequence can be short.

    Each output row has its document's ``doc_id``, ``source`` and ``doc_tokens``, its ``start`` and
    ``length`` in that document, its ``sequence_id`` and ``offset`` in that sequence, and its
    ``ids`` as little-endian uint32 values. The result does not depend on partitioning. A null or
    empty text yields only the end token, and a null source goes to the shared queue. Every row is
    packed, even if its ``doc_id`` is duplicated or null.
    """
    shares = dict(shares or {})
    if (
        sequence_tokens < 1
        or min(shares.values(), default=0) < 0
        or sum(shares.values()) > 1.0001
    ):
        raise ValueError(
            "sequences need a token, and shares must be fractions of one whole"
        )
    configure_workers(documents.sparkSession)
    id_dtype = np.min_scalar_type(encoder.largest_id).newbyteorder("<")
    encoded_df = materialize_to_parquet(
        _encode_documents(documents, encoder, id_dtype), "encoded-documents"
    )
    sources, sizes = _queue_sizes(encoded_df, shares)
    mixture = Mixture(
        sizes, _compute_queue_weights([*sources, None], sizes, shares), sequence_tokens
    )

    rank = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text_hash"), 1)
    block_counts = [size // _BLOCK_TOKENS + 1.0 for size in sizes]
    ranked_df = encoded_df.withColumns(
        {"queue": _queue_index(sources), "rank": rank, "progress": rank / 2.0**63}
    )
    if sizes[-1]:
        in_shared_queue = col("queue") == len(sources)
        shared_df = _normalise_progress_by_source(
            ranked_df.filter(in_shared_queue), block_counts[-1], seed
        )
        ranked_df = ranked_df.filter(~in_shared_queue).unionByName(shared_df)
    queued_df = with_running_aggregates(
        ranked_df,
        keys=["queue"],
        order=["progress", "rank", "doc_id", "source"],
        block=floor(col("progress") * lit(block_counts)[col("queue")]),
        first=sum_before("doc_tokens"),
    )
    return queued_df.mapInArrow(
        partial(_split_into_pieces, mixture=mixture, narrow=id_dtype), _PIECES
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``.

    A short sequence is padded to ``sequence_tokens`` unless its length is a power of two, which is
    already accelerator-friendly. ``n_tokens`` excludes padding.
    """
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        sequence_tokens
    )
    padding = lit(np.array(pad_id, _ID).tobytes())
    return grouped_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        rpad(token_ids, (padded_length * _ID.itemsize).cast("int"), padding).alias(
            "ids"
        ),
    )


def _encode_documents(
    documents: DataFrame, encoder: TextEncoder, narrow: np.dtype
) -> DataFrame:
    """Encode documents as token ``ids`` using ``narrow``, the smallest dtype that fits them."""

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return _to_binary_array(
            ids.flatten().to_numpy().astype(narrow), ids.value_lengths().to_numpy()
        )

    return documents.select(
        col("doc_id").cast("long"),
        col("source").cast("string"),
        xxhash64("text").alias("text_hash"),
        encode("text").alias("ids"),
    ).withColumn("doc_tokens", (length("ids") / narrow.itemsize).cast("long"))


def _queue_sizes(
    encoded_df: DataFrame, shares: Mapping[str, float]
) -> tuple[list[str], list[int]]:
    """Return the sources with a dedicated queue and each queue's token count, shared queue last."""
    total_tokens = encoded_df.agg(F.sum("doc_tokens")).first()[0] or 0
    source_sizes_df = (
        encoded_df.groupBy("source").agg(F.sum("doc_tokens").alias("size")).dropna()
    )
    has_dedicated_queue = (col("size") >= total_tokens * MIN_QUEUE_SHARE) | col(
        "source"
    ).isin(list(shares))
    dedicated_sizes = dict(
        sorted(source_sizes_df.filter(has_dedicated_queue).collect())
    )
    return list(dedicated_sizes), [
        *dedicated_sizes.values(),
        total_tokens - sum(dedicated_sizes.values()),
    ]


def _compute_queue_weights(
    sources: list[str | None], sizes: list[int], shares: Mapping[str, float]
) -> list[int]:
    """Return each queue's target token count as its weight, at least 1 so every queue drains."""
    unallocated_tokens = (1 - sum(shares.get(source, 0) for source in sources)) * sum(
        sizes
    )
    unlisted_tokens = sum(
        size for source, size in zip(sources, sizes) if source not in shares
    )
    targets = (
        (
            shares[source] * sum(sizes)
            if source in shares
            else unallocated_tokens * size / max(unlisted_tokens, 1)
        )
        for source, size in zip(sources, sizes)
    )
    return [max(1, round(target)) for target in targets]


def _queue_index(sources: list[str]) -> Column:
    position = array_position(lit(sources).cast("array<string>"), col("source"))
    return when(position > 0, position - 1).otherwise(len(sources)).cast("int")


def _normalise_progress_by_source(
    ranked_df: DataFrame, n_blocks: float, seed: int
) -> DataFrame:
    """Set ``progress`` to each document's position as a fraction of its source's tokens.

    The position is measured at a per-source pseudorandom fraction of the document's length. With
    a fixed fraction, all single-document sources would cluster at the same position.
    """
    source_keys = {
        "has_source": col("source").isNotNull(),
        "name": coalesce("source", lit("")),
    }
    cumulative_df = with_running_aggregates(
        ranked_df.withColumns(source_keys),
        keys=list(source_keys),
        order=["rank", "doc_id"],
        block=floor(col("progress") * n_blocks),
        before=sum_before("doc_tokens"),
        source_tokens=sum_overall("doc_tokens"),
    )
    jitter = shiftrightunsigned(xxhash64(lit(seed), "source"), 1) / 2.0**63
    progress = (col("before") + jitter * col("doc_tokens")) / col("source_tokens")
    return cumulative_df.withColumn("progress", progress).select(*ranked_df.columns)


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], mixture: Mixture, narrow: np.dtype
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in bounded_slices(batch["ids"])
    )
    for rows in filter(len, chunks):
        document_starts = lengths_to_offsets(rows["doc_tokens"].to_numpy())
        spans = np.concatenate(
            [
                mixture.pieces(*token_range)
                for token_range in _iter_contiguous_ranges(rows)
            ]
        )
        span_starts = lengths_to_offsets(spans[:, 1])
        # Documents and scheduled spans both cover the ids in order. Split at either's boundaries.
        boundaries = np.sort(np.concatenate([document_starts, span_starts]))
        gaps = np.diff(boundaries)
        piece_starts = boundaries[:-1][gaps > 0]
        lengths = gaps[gaps > 0]
        span_indices = np.searchsorted(span_starts, piece_starts, side="right") - 1
        positions = spans[span_indices, 0] + piece_starts - span_starts[span_indices]
        doc_indices = np.searchsorted(document_starts, piece_starts, side="right") - 1
        ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), narrow).astype(_ID)
        yield pa.record_batch(
            {
                **{
                    name: rows[name].take(doc_indices)
                    for name in ("doc_id", "source", "doc_tokens")
                },
                "start": piece_starts - document_starts[doc_indices],
                "length": lengths,
                "sequence_id": positions // mixture.window,
                "offset": positions % mixture.window,
                "ids": _to_binary_array(ids, lengths),
            }
        )


def _iter_contiguous_ranges(rows: pa.RecordBatch) -> Iterator[tuple[int, int, int]]:
    """Return (queue, start offset, token count) for each run of rows contiguous in a queue."""
    queues, offsets, counts = (
        rows[name].to_numpy() for name in ("queue", "first", "doc_tokens")
    )
    is_contiguous = (np.diff(queues) == 0) & (np.diff(offsets) == counts[:-1])
    run_starts = np.flatnonzero(np.append(True, ~is_contiguous))
    sizes = np.add.reduceat(counts, run_starts)
    return zip(
        queues[run_starts].tolist(), offsets[run_starts].tolist(), sizes.tolist()
    )


def _to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Wrap consecutive slices of ``values`` in an Arrow binary array without copying the data."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values)]
    )
