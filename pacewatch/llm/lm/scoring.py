"""Score documents by looking up words and trigrams in their shards and summing per document."""

from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline

from pacewatch.llm.lm import tokens
from pacewatch.llm.lm.exchange import Batches, Route, Tables, request_and_consume
from pacewatch.llm.lm.model import SHUFFLE_CLEANUP_CONF, NgramModel, mmap_arrays
from pacewatch.llm.lm.trie import VALUE_STEP, Trie, unpack_quantised
from pacewatch.llm.lm.vocabulary import (
    iter_block_token_ids,
    encode_blocks,
    get_document_indices,
    staged_blocks,
)
from pacewatch.llm.workers import configure_workers
from pacewatch.session import use_conf_defaults
from pacewatch.sources.scratch import staged, materialize_to_parquet

_REQUEST_SCHEMA = pa.schema({**tokens.PATH_FIELDS, "doc_id": pa.int64()})
_PARTIAL_SUM_SCHEMA = pa.schema({"doc_id": pa.int64(), "steps": pa.float64()})


def score_documents(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Score every token of ``text`` and return one row per ``doc_id``.

    - ``n_tokens``, the token count including the end token, and ``n_known``, those seen in training;
    - ``base_score``, the log10 probability under unigram counts with add-0.5 smoothing;
    - ``score``, the log10 probability under the trigram model.

    Null text is scored as a single end token. Rows that share a ``doc_id``, including null, are
    scored as separate texts and summed.
    """
    spark = documents.sparkSession
    configure_workers(spark)
    df = documents.select(col("doc_id").cast("long"), "text")
    metrics = {
        "n_known": partial(_is_known, model.path),
        "log_counts": partial(_look_up_log_counts, model.path),
        "steps": partial(_look_up_unigram_steps, model.path),
    }
    with use_conf_defaults(spark, SHUFFLE_CLEANUP_CONF), ExitStack() as stack:
        with staged_blocks(df) as blocks:
            encoded_df = stack.enter_context(
                staged(spark, encode_blocks(blocks, model, **metrics))
            )
        unigram_df = encoded_df.select(
            inline(arrays_zip("doc_id", "n_tokens", *metrics))
        )
        unigram_df = materialize_to_parquet(unigram_df, "document-scores")
        ngram_df = materialize_to_parquet(
            _compute_ngram_gains(encoded_df.drop(*metrics), model), "document-scores"
        )
    log_total = float(np.log10(model.tokens + 0.5 * (model.distinct_tokens + 1)))
    return _sum_columns_by_document(
        unigram_df.unionByName(ngram_df, allowMissingColumns=True)
    ).select(
        "doc_id",
        col("n_tokens").cast("long"),
        col("n_known").cast("long"),
        (col("log_counts") - col("n_tokens") * log_total).alias("base_score"),
        (col("steps") * VALUE_STEP).alias("score"),
    )


def _look_up_counts(path: str, shard: int, places: np.ndarray) -> np.ndarray:
    return np.append(mmap_arrays(f"{path}/words-{shard}.arrow")["counts"], 0)[places]


def _is_known(path: str, shard: int, places: np.ndarray) -> np.ndarray:
    return np.int32(_look_up_counts(path, shard, places) > 0)


def _look_up_log_counts(path: str, shard: int, places: np.ndarray) -> np.ndarray:
    return np.log10(_look_up_counts(path, shard, places) + 0.5)


def _look_up_unigram_steps(path: str, shard: int, places: np.ndarray) -> np.ndarray:
    return np.int32(
        unpack_quantised(mmap_arrays(f"{path}/root-{shard}.arrow")["values"], places)
    )


def _compute_ngram_gains(encoded_df: DataFrame, model: NgramModel) -> DataFrame:
    """Compute each document's gain from longer n-grams over unigrams, in quantisation ``steps``.

    Every shard that a document touches produces a partial sum, so with many shards there are
    nearly as many partial sums as tokens. They are therefore also shuffled as batched payloads.
    """
    num_partitions = int(
        encoded_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    request_route = Route(_REQUEST_SCHEMA, tokens.by_ending, model.trie_shards)
    response_route = Route(_PARTIAL_SUM_SCHEMA, _hash_doc_ids, num_partitions)
    respond = partial(_look_up_ngrams, model.path)
    output_schema = "doc_id long, steps double"
    return _sum_columns_by_document(
        request_and_consume(
            encoded_df,
            _build_requests,
            request_route,
            respond,
            response_route,
            _merge_partial_sums,
            output_schema,
        )
    )


def _hash_doc_ids(parts: pa.Table) -> np.ndarray:
    return tokens.fibonacci_hash(parts["doc_id"].fill_null(0).to_numpy())


def _merge_partial_sums(_shard: int, tables: Tables) -> Batches:
    for table in tables:
        yield from _sum_steps_by_document(
            table["doc_id"], table["steps"].to_numpy()
        ).to_batches()


def _sum_columns_by_document(parts: DataFrame) -> DataFrame:
    return parts.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in parts.columns[1:])
    )


def _build_requests(batches: Batches) -> Tables:
    for block, ids in iter_block_token_ids(batches):
        paths = tokens.build_trigrams(ids)
        doc_ids = block["doc_id"].values.take(get_document_indices(block))
        yield pa.table([*paths, doc_ids], schema=_REQUEST_SCHEMA).take(
            tokens.argsort_paths(paths)
        )


def _look_up_ngrams(path: str, shard: int, tables: Tables) -> Tables:
    trie = Trie(mmap_arrays(f"{path}/trie-{shard}.arrow"))
    for table in tables:
        table = table.take(tokens.argsort_paths(tokens.get_paths(table)))
        paths = tokens.get_paths(table)
        zeros = np.zeros(len(table), np.int64)
        gains = trie.longest_match(paths, zeros) - trie.longest_match(paths[:1], zeros)
        yield _sum_steps_by_document(table["doc_id"], gains)


def _sum_steps_by_document(doc_ids: pa.ChunkedArray, steps: np.ndarray) -> pa.Table:
    """Sum ``steps`` grouped by document id."""
    encoded = doc_ids.combine_chunks().dictionary_encode(null_encoding="encode")
    sums = np.bincount(encoded.indices.to_numpy().astype(np.intp), steps).astype(float)
    return pa.table([encoded.dictionary, sums], schema=_PARTIAL_SUM_SCHEMA)
