"""Train a trigram language model: count n-grams and store their smoothed probabilities.

The model uses interpolated absolute discounting with the Kneser-Ney unigram distribution, which
weights a word by its continuation count (the number of distinct words that precede it):

    P(w | h) = (max(c(h w) - D, 0) + reserve(h) * P(w | h without its first word)) / (c(h) + S)

where ``reserve(h)`` is the total count removed by the discount D in context h, plus a strength S.
The backoff weight of h is ``reserve(h) / (c(h) + S)``, which is 1 for an unseen context.

The tries store n-grams in reverse order, so all matches for a token are in one shard, but the
backoff weights it may need are in other shards. Following Heafield et al., "Language Model Rest
Costs and Space-Efficient Storage" (2012), each token's score therefore includes the backoff weights
for the next token, and a longer match divides out the unused ones. These adjustments cancel over a
document, so each node stores a single value.
"""

from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from pacewatch.llm.lm import tokens
from pacewatch.llm.lm.exchange import (
    PARCELS,
    Batches,
    Route,
    Tables,
    pack,
    get_shard_ids,
    map_shards,
    unpack,
)
from pacewatch.llm.lm.model import (
    SHUFFLE_CLEANUP_CONF,
    NgramModel,
    qualify_path,
    load_table,
    save_arrays,
    save_table,
)
from pacewatch.llm.lm.tokens import (
    END_ID,
    PATH_FIELDS,
    Paths,
    pack_ids,
    get_paths,
    flag_run_starts,
    argsort_paths,
)
from pacewatch.llm.lm.trie import encode_trie, quantise
from pacewatch.llm.lm.vocabulary import (
    build_vocabulary,
    iter_block_token_ids,
    encode_blocks,
    staged_blocks,
)
from pacewatch.llm.workers import configure_workers
from pacewatch.session import use_conf_defaults
from pacewatch.sources import files
from pacewatch.sources.scratch import staged, working_folder

# About 1.5 million tokens.
TEXT_BYTES_PER_SHARD = 10 * 1024 * 1024

_TRIES_PER_WORD_SHARD = 4
_PAYLOAD_ROWS = 250_000

# Build the tries in several rounds to limit how many nodes are in shuffle files at once.
_NUM_ROUNDS = 3

_TRIGRAM_SCHEMA = pa.schema({**PATH_FIELDS, "count": pa.int64()})
# ``weight`` is a unigram's probability, or a trigram's discounted count divided by its context's
# reserve. ``backoff``, ``reserve`` and ``trie`` (the target shard) are only set for unigrams.
_NODE_SCHEMA = pa.schema(
    {**PATH_FIELDS, "order": pa.int32(), "trie": pa.int32()}
    | dict.fromkeys(["weight", "backoff", "reserve"], pa.float32())
)
_BIGRAM_SCHEMA = pa.schema(
    dict.fromkeys("wv", pa.uint32()) | dict.fromkeys(["count", "backoff"], pa.float32())
)
# Per-word partial aggregates over the bigrams of one trie shard.
_WORD_STATS_SCHEMA = pa.schema(
    {"w": pa.uint32(), "trie": pa.int32()}
    | dict.fromkeys(["count", "reserve", "follows"], pa.float64())
)
_SIZED_PAYLOAD_SCHEMA = f"{PARCELS}, level long, turn long, size long"


class Smoothing(NamedTuple):
    """Smoothing parameters, all of which must be positive.

    With discounts below 1, every observed n-gram keeps some probability mass, so none is pruned.
    """

    bigram_discount: float = 0.8
    trigram_discount: float = 0.8
    strength: float = 2.0


def train_model(
    documents: DataFrame,
    path: str,
    smoothing: Smoothing = Smoothing(),
    shards: int | None = None,
) -> NgramModel:
    """Train on all tokens in the ``text`` column and write the model to the new directory ``path``.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended. A null
    text yields only the end token, and rows are not deduplicated. A model trained on an empty
    corpus gives every text probability 1. ``shards`` is derived from the corpus size by default
    and does not affect scores.
    """
    spark = documents.sparkSession
    if min(smoothing) <= 0:
        raise ValueError("the discounts and the strength must be positive")
    if files.list_names(spark, path):
        raise FileExistsError(path)
    configure_workers(spark)
    path = files.ensure_dir(spark, qualify_path(spark, path))
    texts_df = documents.select(lit(None).cast("long").alias("doc_id"), "text")
    if shards is None:
        text_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
        shards = text_bytes // TEXT_BYTES_PER_SHARD + 1
    word_shards = -(-shards // _TRIES_PER_WORD_SHARD)

    context_route = Route(_TRIGRAM_SCHEMA, tokens.by_context, shards)
    with use_conf_defaults(spark, SHUFFLE_CLEANUP_CONF), ExitStack() as build_stack:
        bigram_folder = build_stack.enter_context(working_folder(spark, "bigrams"))
        apply_discounts = partial(_apply_discounts, smoothing, bigram_folder, shards)
        with ExitStack() as count_stack:
            with staged_blocks(texts_df) as blocks:
                vocab_stats = build_vocabulary(blocks, path, word_shards)
                model = NgramModel(path, shards, word_shards, *vocab_stats)
                encoded_df = count_stack.enter_context(
                    staged(spark, encode_blocks(blocks, model))
                )
            counts_df = map_shards(
                encoded_df,
                _count_trigrams,
                context_route,
                apply_discounts,
                _SIZED_PAYLOAD_SCHEMA,
            )
            counts_df = build_stack.enter_context(staged(spark, counts_df))
        with staged(
            spark, _build_unigram_nodes(counts_df, model, smoothing)
        ) as unigrams_df:
            nodes_df = counts_df.where("level = 3").union(unigrams_df)
            _build_tries(nodes_df, bigram_folder, model, smoothing)
    model.save(spark)
    return model


def _count_trigrams(batches: Batches) -> Tables:
    for _, ids in iter_block_token_ids(batches):
        ones = np.ones(len(ids), np.int64)
        yield _aggregate_trigrams(
            pa.table([*tokens.build_trigrams(ids), ones], schema=_TRIGRAM_SCHEMA)
        )


def _aggregate_trigrams(trigrams: pa.Table) -> pa.Table:
    """Return the total count of each distinct trigram, sorted by context."""
    sort_indices = argsort_paths(get_paths(trigrams, "vuw"))
    paths = [ids[sort_indices] for ids in get_paths(trigrams)]
    run_starts = np.flatnonzero(flag_run_starts(*paths))
    counts = np.add.reduceat(trigrams["count"].to_numpy()[sort_indices], run_starts)
    return pa.table(
        [*(ids[run_starts] for ids in paths), counts], schema=_TRIGRAM_SCHEMA
    )


def _merge_trigram_counts(tables: Tables) -> pa.Table:
    """Merge partial trigram counts into one table.

    Re-aggregating whenever the table doubles keeps memory proportional to the distinct trigrams.
    """
    merged = _TRIGRAM_SCHEMA.empty_table()
    n_distinct = 0
    for table in tables:
        if len(merged) > 2 * max(n_distinct, len(table)):
            merged = _aggregate_trigrams(merged)
            n_distinct = len(merged)
        merged = pa.concat_tables([merged, table])
    return _aggregate_trigrams(merged)


def _apply_discounts(
    smoothing: Smoothing, bigram_folder: str, shards: int, shard: int, tables: Tables
) -> Batches:
    """Compute word statistics, bigrams and trigram nodes from trigrams partitioned by context.

    This shard's contexts are the bigrams of the trie with the same shard id. They need no shuffle,
    so they are written to a file for that trie's task and only their row count is emitted.
    """
    trigrams = _merge_trigram_counts(tables)
    (w, v, u), counts = get_paths(trigrams), trigrams["count"].to_numpy()
    is_run_start = flag_run_starts(v, u)
    context_indices = np.cumsum(is_run_start) - 1
    context_counts = np.bincount(context_indices, counts)
    discount_totals = np.bincount(
        context_indices, counts.clip(max=smoothing.trigram_discount)
    )
    reserves = discount_totals + smoothing.strength
    yield from _pack_counts(
        _compute_word_stats(
            smoothing, shard, (v[is_run_start], u[is_run_start]), context_counts
        ),
        level=1,
    )

    # Contexts never cross a document boundary.
    backoffs = np.where(
        v[is_run_start] == END_ID, 1, reserves / (context_counts + smoothing.strength)
    )
    save_table(
        f"{bigram_folder}/{shard}.parquet",
        pa.table(
            [
                v[is_run_start],
                u[is_run_start],
                np.float32(context_counts),
                np.float32(backoffs),
            ],
            schema=_BIGRAM_SCHEMA,
        ),
    )
    yield _add_labels(
        pack(_NODE_SCHEMA.empty_table()), level=2, turn=0, size=len(context_counts)
    )

    retained = np.flatnonzero((counts > smoothing.trigram_discount) & (v != END_ID))
    retained = retained[argsort_paths([w[retained], v[retained]])]
    weights = (counts[retained] - smoothing.trigram_discount) / reserves[
        context_indices[retained]
    ]
    yield from _serialize_nodes(
        3, shards, w=w[retained], v=v[retained], u=u[retained], weight=weights
    )


def _compute_word_stats(
    smoothing: Smoothing, trie_shard: int, bigrams: Paths, counts: np.ndarray
) -> pa.Table:
    ids = np.concatenate(bigrams)
    sort_indices = argsort_paths([ids])
    is_run_start = flag_run_starts(ids[sort_indices])
    word_indices = np.empty_like(sort_indices)
    word_ids, word_indices[sort_indices] = (
        ids[sort_indices[is_run_start]],
        np.cumsum(is_run_start) - 1,
    )
    w_indices, v_indices = np.split(word_indices, 2)
    bincount_args = [
        (v_indices, counts),
        (v_indices, counts.clip(max=smoothing.bigram_discount)),
        (w_indices, None),
    ]
    sums = (
        np.bincount(*args, minlength=len(word_ids)).astype(float)
        for args in bincount_args
    )
    return pa.table(
        [word_ids, np.full(len(word_ids), trie_shard, np.int32), *sums],
        schema=_WORD_STATS_SCHEMA,
    )


def _serialize_nodes(order: int, shards: int, **columns: np.ndarray) -> Batches:
    """Serialize nodes of one n-gram order, grouped by round. Unused columns are zero-filled."""
    zeros = np.zeros(len(columns["w"]), np.int32)
    columns["order"] = zeros + order
    dtypes = {field.name: field.type.to_pandas_dtype() for field in _NODE_SCHEMA}
    arrays = [
        np.asarray(columns.get(name, zeros.view(dtype)), dtype)
        for name, dtype in dtypes.items()
    ]
    nodes = pa.table(arrays, schema=_NODE_SCHEMA)
    round_ids = get_shard_ids(_get_trie_shards(shards, nodes), _NUM_ROUNDS)
    for round_id in range(_NUM_ROUNDS):
        yield from _pack_counts(nodes.filter(round_ids == round_id), order, round_id)


def _pack_counts(table: pa.Table, level: int, round_id: int = 0) -> Batches:
    for batch in table.to_batches(_PAYLOAD_ROWS):
        yield _add_labels(
            pack(pa.table(batch)), level=level, turn=round_id, size=len(batch)
        )


def _add_labels(row: pa.RecordBatch, **labels: int) -> pa.RecordBatch:
    for name, value in labels.items():
        row = row.append_column(name, pa.array([value]))
    return row


def _build_unigram_nodes(
    counts_df: DataFrame, model: NgramModel, smoothing: Smoothing
) -> DataFrame:
    """Return serialized unigram nodes, replicated for each trie shard that needs them.

    Evaluating the result also writes the root shards.
    """
    n_bigrams = counts_df.where("level = 2").agg(F.sum("size")).first()[0] or 0
    # All out-of-vocabulary words count as a single event.
    mass = n_bigrams + 0.5 * (model.distinct_tokens + 1)
    route = Route(_WORD_STATS_SCHEMA, _partition_by_word_id, model.word_shards)
    write_shard = partial(_write_root_shard, model, smoothing, mass)
    return map_shards(
        counts_df.where("level = 1"), unpack, route, write_shard, _SIZED_PAYLOAD_SCHEMA
    )


def _partition_by_word_id(table: pa.Table) -> np.ndarray:
    return table["w"].to_numpy()


def _write_root_shard(
    model: NgramModel, smoothing: Smoothing, mass: float, shard: int, tables: Tables
) -> Batches:
    """Write one vocabulary shard's unigram values and return its serialized nodes.

    The last value written is for out-of-vocabulary words.
    """
    word_stats = pa.concat_tables(tables)
    word_ids = _partition_by_word_id(word_stats)
    local_indices = word_ids.astype(np.int64) // model.word_shards
    counts, discount_totals, continuation_counts = (
        np.append(np.bincount(local_indices, word_stats[name].to_numpy()), 0)
        for name in _WORD_STATS_SCHEMA.names[2:]
    )
    reserves = discount_totals + smoothing.strength
    root_columns = {
        "weight": np.float32((continuation_counts + 0.5) / mass),
        "backoff": np.float32(reserves / (counts + smoothing.strength)),
        "reserve": np.float32(reserves),
    }
    values = quantise(
        np.log10(root_columns["weight"].astype(float) * root_columns["backoff"])
    )
    save_arrays(f"{model.path}/root-{shard}.arrow", {"values": values})
    node_columns = {
        name: column[local_indices] for name, column in root_columns.items()
    }
    return _serialize_nodes(
        1,
        model.trie_shards,
        w=word_ids,
        trie=word_stats["trie"].to_numpy(),
        **node_columns,
    )


def _build_tries(
    nodes: DataFrame, bigram_folder: str, model: NgramModel, smoothing: Smoothing
) -> None:
    for round_id in range(min(_NUM_ROUNDS, model.trie_shards)):
        shard_ids = range(round_id, model.trie_shards, _NUM_ROUNDS)
        route = Route(
            _NODE_SCHEMA,
            partial(_partition_within_pass, model.trie_shards),
            len(shard_ids),
        )
        write_shard = partial(
            _write_trie_shard, model.path, bigram_folder, smoothing, shard_ids
        )
        round_df = nodes.where(col("turn") == round_id)
        map_shards(round_df, unpack, route, write_shard, "nodes long").agg(
            F.sum("nodes")
        ).collect()


def _get_trie_shards(shards: int, nodes: pa.Table) -> np.ndarray:
    is_unigram = nodes["order"].to_numpy() == 1
    return np.where(
        is_unigram,
        nodes["trie"].to_numpy(),
        get_shard_ids(tokens.by_ending(nodes), shards),
    )


def _partition_within_pass(shards: int, nodes: pa.Table) -> np.ndarray:
    return _get_trie_shards(shards, nodes) // _NUM_ROUNDS


def _write_trie_shard(
    path: str,
    bigram_folder: str,
    smoothing: Smoothing,
    tries: range,
    place: int,
    tables: Tables,
) -> Batches:
    """Write the trie of n-grams ``u v w`` and ``v w`` whose last two words map to this shard."""
    bigrams = load_table(f"{bigram_folder}/{tries[place]}.parquet")
    levels = _levels(smoothing, pa.concat_tables(tables), bigrams)
    save_arrays(f"{path}/trie-{tries[place]}.arrow", encode_trie(levels))
    yield pa.record_batch({"nodes": [sum(len(values) for _, values in levels)]})


def _levels(
    smoothing: Smoothing, nodes: pa.Table, bigrams: pa.Table
) -> list[tuple[Paths, np.ndarray]]:
    """Build a trie's levels from its unigram and trigram ``nodes`` and its sorted ``bigrams``."""
    (word_ids,), unigram_probs, backoffs, reserves = _select_ngram_order(
        nodes, 1, "backoff", "reserve"
    )
    bigram_paths = get_paths(bigrams, "wv")
    counts, bigram_backoffs = (
        bigrams[name].to_numpy().astype(float) for name in _BIGRAM_SCHEMA.names[2:]
    )
    trigram_paths, weights = _select_ngram_order(nodes, 3)
    w, v = (
        pc.index_in(ids, value_set=pa.array(word_ids)).to_numpy()
        for ids in bigram_paths
    )

    # Each score is a probability divided by the backoff weights applied at the previous token.
    discounted_mass = (counts - smoothing.bigram_discount).clip(min=0) / reserves[v]
    bigram_scores = unigram_probs[w] + discounted_mass
    parents = np.searchsorted(pack_ids(*bigram_paths), pack_ids(*trigram_paths[:2]))
    trigram_scores = bigram_scores[parents] + weights / backoffs[v[parents]]

    next_backoffs = bigram_backoffs * backoffs[w]
    unigram_indices = w[flag_run_starts(w)]
    return [
        (
            [word_ids[unigram_indices]],
            np.log10(unigram_probs[unigram_indices] * backoffs[unigram_indices]),
        ),
        (bigram_paths, np.log10(bigram_scores * next_backoffs)),
        (trigram_paths, np.log10(trigram_scores * next_backoffs[parents])),
    ]


def _select_ngram_order(nodes: pa.Table, order: int, *extra_columns: str) -> tuple:
    """Return the paths, weights and ``extra_columns`` for one n-gram order, sorted by path."""
    ngrams = nodes.select([*PATH_FIELDS, "weight", *extra_columns]).filter(
        nodes["order"].to_numpy() == order
    )
    paths = get_paths(ngrams)
    sort_indices = argsort_paths(paths[:order])
    values = (
        ngrams[name].to_numpy()[sort_indices].astype(float)
        for name in ("weight", *extra_columns)
    )
    return [ids[sort_indices] for ids in paths[:order]], *values
