"""Assign a unique id to every training word and encode texts with those ids.

The vocabulary grows with the corpus, so it is sharded rather than loaded into a single task. A
word's hash only selects the shard that stores it; its id is derived from its index in that shard.
Texts are split into blocks of a few megabytes, and each block looks up its distinct words in the
shards. The block's dictionary-encoded tokens are staged in a scratch file, which is read by the
task that receives the lookup results.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, spark_partition_id

from pacewatch.llm.lm import tokens
from pacewatch.llm.lm.exchange import (
    Batches,
    Route,
    Tables,
    request_responses,
    repartition_by_target,
    deserialize_table,
    serialize_table,
    map_shards,
)
from pacewatch.llm.lm.model import (
    NgramModel,
    load_table,
    mmap_arrays,
    save_arrays,
    save_table,
)
from pacewatch.llm.lm.tokens import END_WORD, UNSEEN_ID
from pacewatch.sources.scratch import staged, working_folder

_BLOCKS_PER_TASK = 3

_BLOCK_SCHEMA = "place int, words binary, codes_file string, doc_id array<long>, n_tokens array<long>"
_WORD_COUNT_SCHEMA = pa.schema({"word": pa.string(), "count": pa.int64()})
_LOOKUP_REQUEST_SCHEMA = pa.schema(
    {"block": pa.int32(), "code": pa.int32(), "word": pa.string()}
)
_LOOKUP_RESULT_SCHEMA = pa.schema(
    {"block": pa.int32(), "code": pa.int32(), "id": pa.uint32()}
)

TokenMetric = Callable[[int, np.ndarray], np.ndarray]


class TokenizedBlocks(NamedTuple):
    """``size`` blocks of tokenized text, one per row, with a zero-based block id in ``target``."""

    rows: DataFrame
    size: int


@contextmanager
def staged_blocks(documents: DataFrame) -> Iterator[TokenizedBlocks]:
    """Tokenize (``doc_id``, ``text``) rows into blocks.

    The blocks are materialized so that every reader sees the same block boundaries.
    """
    spark = documents.sparkSession
    with working_folder(spark, "token-codes") as folder:
        blocks_df = documents.mapInArrow(
            partial(_tokenize_blocks, folder), _BLOCK_SCHEMA
        )
        with staged(
            spark, blocks_df.withColumn("task", spark_partition_id())
        ) as staged_df:
            block_counts = dict(staged_df.groupBy("task").count().collect())
            task_offsets = [
                0,
                *accumulate(
                    block_counts.get(task, 0)
                    for task in range(max(block_counts, default=0))
                ),
            ]
            block_id = lit(task_offsets)[col("task")] + col("place")
            yield TokenizedBlocks(
                staged_df.withColumn("target", block_id), sum(block_counts.values())
            )


def build_vocabulary(
    blocks: TokenizedBlocks, path: str, shards: int
) -> tuple[int, int]:
    """Write the words and their counts, and return the total and distinct token counts."""
    route = Route(_WORD_COUNT_SCHEMA, tokens.by_word, shards)
    write_shard = partial(_write_vocabulary_shard, path, shards)
    words_df = blocks.rows.select("words")
    stats_df = map_shards(
        words_df, _word_counts, route, write_shard, "tokens long, distinct long"
    )
    return tuple(stats_df.agg(F.sum("tokens"), F.sum("distinct")).first())


def encode_blocks(
    blocks: TokenizedBlocks, model: NgramModel, **measures: TokenMetric
) -> DataFrame:
    """Encode each block as token ``ids``, with per-document ``doc_id`` and ``n_tokens`` arrays.

    Each metric in ``measures`` adds an array of its sums over each document's tokens. It is called
    with a shard id and word indices within that shard. Out-of-vocabulary words get the index one
    past the shard's last word.
    """
    request_route = Route(_LOOKUP_REQUEST_SCHEMA, tokens.by_word, model.word_shards)
    response_route = Route(_LOOKUP_RESULT_SCHEMA, _partition_by_block, blocks.size)
    lookup = partial(_lookup_word_ids, model, measures)
    results_df = request_responses(
        blocks.rows.select("target", "words"),
        _build_lookup_requests,
        request_route,
        lookup,
        response_route,
    )
    blocks_df = blocks.rows.select("target", "codes_file", "doc_id", "n_tokens")
    # Spark would size these partitions by the lookup results, which are smaller than the output.
    n_partitions = blocks.size // _BLOCKS_PER_TASK + 1
    results_df = repartition_by_target(results_df, n_partitions)
    blocks_df = repartition_by_target(blocks_df, n_partitions)
    grouped_df = results_df.groupBy("target").agg(
        collect_list("parcel").alias("answers")
    )
    metric_fields = (f"{name} array<double>" for name in measures)
    output_schema = ", ".join(
        ["ids binary, doc_id array<long>, n_tokens array<long>", *metric_fields]
    )
    return blocks_df.join(grouped_df.hint("merge"), "target").mapInArrow(
        _apply_lookup_results, output_schema
    )


def iter_block_token_ids(
    batches: Batches,
) -> Iterator[tuple[dict[str, pa.Scalar], np.ndarray]]:
    """Yield each row produced by ``encode_blocks`` with its deserialized token ids."""
    for block in _iter_rows(batches):
        yield block, deserialize_table(block["ids"].as_buffer())["id"].to_numpy()


def get_document_indices(block: dict[str, pa.Scalar]) -> np.ndarray:
    """Return the index of each token's document within the block."""
    lengths = block["n_tokens"].values.to_numpy()
    return np.repeat(np.arange(len(lengths)), lengths)


def _iter_rows(batches: Batches) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        yield from (dict(zip(batch.schema.names, row)) for row in zip(*batch.columns))


def _build_single_row_batch(
    tables: dict[str, pa.Table], list_columns: dict[str, np.ndarray | pa.Array]
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: [serialize_table(table)] for name, table in tables.items()}
        | {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
    )


def _tokenize_blocks(folder: str, batches: Batches) -> Batches:
    for block_index, (rows, (distinct_words, codes, doc_offsets)) in enumerate(
        tokens.tokenize(batches)
    ):
        word_counts = pa.table(
            [distinct_words, np.bincount(codes, minlength=len(distinct_words))],
            schema=_WORD_COUNT_SCHEMA,
        )
        # Block boundaries can differ between task attempts, so each attempt writes its own files.
        codes_file = f"{folder}/{uuid.uuid4().hex}.parquet"
        save_table(codes_file, pa.table({"code": codes}))
        row = _build_single_row_batch(
            {"words": word_counts},
            {"doc_id": rows["doc_id"], "n_tokens": np.diff(doc_offsets)},
        )
        row = row.add_column(1, "codes_file", pa.array([codes_file]))
        yield row.add_column(0, "place", pa.array([block_index], pa.int32()))


def _word_counts(batches: Batches) -> Tables:
    for block in _iter_rows(batches):
        word_counts = deserialize_table(block["words"].as_buffer())
        yield word_counts.filter(word_counts["count"].to_numpy() > 0)


def _write_vocabulary_shard(
    path: str, shards: int, shard: int, tables: Tables
) -> Batches:
    """Write a vocabulary shard in deterministic order: end token first, then by descending count.

    This gives frequent words small ids, which compress well.
    """
    vocab = _WORD_COUNT_SCHEMA.empty_table()
    for table in tables:
        grouped = pa.concat_tables([vocab, table]).group_by("word", use_threads=False)
        vocab = grouped.aggregate([("count", "sum")]).rename_columns(
            _WORD_COUNT_SCHEMA.names
        )
    if (len(vocab) - 1) * shards + shard >= UNSEEN_ID:
        raise OverflowError("the corpus has more distinct words than there are ids")
    vocab = vocab.append_column("is_end", pc.equal(vocab["word"], END_WORD))
    vocab = vocab.sort_by(
        [(name, "descending") for name in ("is_end", "count", "word")]
    )
    words = vocab["word"].combine_chunks()
    counts = vocab["count"].to_numpy()
    save_arrays(f"{path}/words-{shard}.arrow", {"words": words, "counts": counts})
    yield pa.record_batch({"tokens": [int(counts.sum())], "distinct": [len(words)]})


def _build_lookup_requests(batches: Batches) -> Tables:
    for block in _iter_rows(batches):
        words = deserialize_table(block["words"].as_buffer())["word"]
        codes = np.arange(len(words), dtype=np.int32)
        block_ids = np.full_like(codes, block["target"].as_py())
        yield pa.table([block_ids, codes, words], schema=_LOOKUP_REQUEST_SCHEMA)


def _lookup_word_ids(
    model: NgramModel, measures: dict[str, TokenMetric], shard: int, tables: Tables
) -> Tables:
    vocab = mmap_arrays(f"{model.path}/words-{shard}.arrow")["words"]
    for table in tables:
        local_indices = pc.index_in(table["word"], value_set=vocab).fill_null(
            len(vocab)
        )
        local_indices = local_indices.to_numpy().astype(np.int64)
        word_ids = np.where(
            local_indices < len(vocab),
            local_indices * model.word_shards + shard,
            UNSEEN_ID,
        )
        columns = [table["block"], table["code"], word_ids.astype(np.uint32)]
        metric_columns = [metric(shard, local_indices) for metric in measures.values()]
        yield pa.table(
            columns + metric_columns, [*_LOOKUP_RESULT_SCHEMA.names, *measures]
        )


def _partition_by_block(answers: pa.Table) -> np.ndarray:
    return answers["block"].to_numpy()


def _apply_lookup_results(batches: Batches) -> Batches:
    for block in _iter_rows(batches):
        payloads = block["answers"].values
        results = pa.concat_tables(
            deserialize_table(payload.as_buffer()) for payload in payloads
        )
        codes = load_table(block["codes_file"].as_py())["code"].to_numpy()
        result_indices = tokens.argsort_paths([results["code"].to_numpy()])[codes]
        doc_indices = get_document_indices(block)
        list_columns = {name: block[name].values for name in ("doc_id", "n_tokens")}
        for name in results.column_names[len(_LOOKUP_RESULT_SCHEMA) :]:
            list_columns[name] = np.bincount(
                doc_indices, results[name].to_numpy()[result_indices]
            ).astype(float)
        yield _build_single_row_batch(
            {"ids": pa.table({"id": results["id"].to_numpy()[result_indices]})},
            list_columns,
        )
