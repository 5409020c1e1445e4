"""Test Elias-Fano coding against NumPy arrays and the n-gram model against a Python reference."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pacewatch.llm import queries
from pacewatch.llm.lm import exchange
from pacewatch.llm.lm.elias_fano import EliasFano
from pacewatch.llm.lm.model import NgramModel
from pacewatch.llm.lm.scoring import score_documents
from pacewatch.llm.lm.tokens import argsort_paths
from pacewatch.llm.lm.training import Smoothing, train_model
from pacewatch.llm.lm.trie import VALUE_STEP, Trie, encode_trie
from pacewatch.llm.lm.vocabulary import encode_blocks, staged_blocks
from pacewatch.sources import files
from pacewatch.sources.scratch import get_shared_dir
from tests.llm import corpus
from tests.metrics import measure_shuffle_bytes


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


class ReferenceModel:
    """Dictionary-based interpolated trigram model with no precomputed scores or quantization."""

    def __init__(self, texts, smoothing=Smoothing()):
        self.smoothing = smoothing
        self.words = Counter(
            word for text in texts for word in reference_tokenize(text)
        )
        self.after = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for context in {history, history[-1:]}:
                    self.after[context][word] += 1
        self.follows = Counter(
            w for h, counts in self.after.items() if len(h) == 1 for w in counts
        )
        self.follows_mass = self.follows.total() + 0.5 * (len(self.follows) + 1)
        self.word_mass = self.words.total() + 0.5 * (len(self.words) + 1)
        self.sums = {
            h: (
                counts.total(),
                sum(min(n, smoothing[len(h) - 1]) for n in counts.values()),
            )
            for h, counts in self.after.items()
        }

    def events(self, text):
        history = (b"",)
        for word in reference_tokenize(text):
            yield history, word
            history = history[-1], word

    def probability(self, history, word):
        if not history:
            return (self.follows[word] + 0.5) / self.follows_mass
        total, discount_mass = self.sums.get(history, (0, 0))
        discounted_count = max(
            self.after[history][word] - self.smoothing[len(history) - 1], 0
        )
        backoff = (discount_mass + self.smoothing.strength) * self.probability(
            history[1:], word
        )
        return (discounted_count + backoff) / (total + self.smoothing.strength)

    def assert_matches(self, row, text):
        counts = [self.words[word] for word in reference_tokenize(text)]
        base_score = sum(math.log10((count + 0.5) / self.word_mass) for count in counts)
        score = sum(math.log10(self.probability(*event)) for event in self.events(text))
        assert (row["n_tokens"], row["n_known"]) == (
            len(counts),
            np.count_nonzero(counts),
        )
        assert row["base_score"] == pytest.approx(base_score, rel=1e-9, abs=1e-9)
        assert row["score"] == pytest.approx(
            score, abs=0.501 * VALUE_STEP * len(counts)
        )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**45), min_size=1))
def test_elias_fano_indexing_and_successor_match_numpy(values):
    sorted_values = np.sort(values)
    encoded = EliasFano(*EliasFano.encode(sorted_values))
    targets = np.concatenate(
        [sorted_values, sorted_values + 1, sorted_values // 2, [2**60]]
    )
    assert encoded[np.arange(len(sorted_values))].tolist() == sorted_values.tolist()
    assert (
        encoded.successor(targets).tolist()
        == np.searchsorted(sorted_values, targets).tolist()
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**45), min_size=1))
def test_elias_fano_finds_only_stored_values(values):
    sorted_values = sorted(values)
    targets = [
        0,
        2**60,
        *(value + offset for value in sorted_values for offset in (0, 1, 2**20)),
    ]
    actual = EliasFano(*EliasFano.encode(np.array(sorted_values))).find(
        np.array(targets)
    )
    assert actual.tolist() == [
        sorted_values.index(x) if x in sorted_values else -1 for x in targets
    ]


def test_elias_fano_size_is_near_theoretical_bound():
    values = np.sort(np.random.default_rng(1).integers(0, 2**10 * 100_000, 100_000))
    assert 8 * sum(map(len, EliasFano.encode(values))) <= (2 + 10.01) * len(values)


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 9, 2**32 - 1]), min_size=1, max_size=3))
)
def test_trie_finds_longest_stored_prefix(ngrams):
    prefixes = sorted(
        {tuple(ngram[: size + 1]) for ngram in ngrams for size in range(len(ngram))}
    )
    levels = []
    for size in (1, 2, 3):
        level_ngrams = [ngram for ngram in prefixes if len(ngram) == size]
        paths = np.array(level_ngrams, np.uint32).reshape(-1, size).T
        levels.append(
            (paths, np.array(list(map(prefixes.index, level_ngrams))) * VALUE_STEP)
        )
    ids = [0, 1, 5, 9, 2**32 - 1]
    query_paths = [(a, b, c) for a in ids for b in ids for c in ids]
    expected = [
        max(
            (n for n, ngram in enumerate(prefixes) if path[: len(ngram)] == ngram),
            default=-7,
        )
        for path in query_paths
    ]
    actual = Trie(encode_trie(levels)).longest_match(
        np.uint32(query_paths).T, np.full(125, -7)
    )
    assert actual.tolist() == expected


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**21, 2**31, 2**32 - 1])] * 3)))
def test_argsort_paths_uses_all_id_bits(paths):
    order = argsort_paths(np.array(paths, np.uint32).reshape(-1, 3).T)
    assert [paths[index] for index in order] == sorted(paths)


@pytest.mark.parametrize(
    "bits", [[0], [3], [32, 32], [2, 17, 32], [1, 0, 2], [32, 32, 32]]
)
def test_argsort_paths_is_stable_for_any_path_length(bits):
    rng = np.random.default_rng(1)
    paths = [
        rng.choice(rng.integers(0, 2**width, 9, np.uint32), 20_000) for width in bits
    ]
    assert argsort_paths(paths).tolist() == np.lexsort(paths[::-1]).tolist()


def test_serialize_table_marks_only_columns_with_nulls_as_nullable():
    table = pa.table(
        {"doc_id": [7, None], "w": np.uint32([1, 2]), "weight": np.float32([0, 0])}
    )
    payload = pa.py_buffer(exchange.serialize_table(table))
    schema = pq.read_schema(pa.BufferReader(payload))
    assert [field.nullable for field in schema] == [True, False, False]
    assert exchange.deserialize_table(payload).equals(table)


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel(["a b a b c", "a b", "", "c c c c"])
    words = [*model.follows, b"unseen"]
    for history in [*model.after, (b"unseen", b"a"), (b"unseen", b"unseen")]:
        assert sum(model.probability(history, word) for word in words) == pytest.approx(
            1
        )


def test_words_with_colliding_hashes_do_not_share_contexts(spark, tmp_path):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    train_texts = ["a plumless tree"] * 20
    texts = ["a plumless tree", "a buckeroo tree", "a leafless tree"]
    model = train_model(corpus.make_documents(spark, train_texts), str(tmp_path))
    actual = corpus.collect_by_id(
        score_documents(corpus.make_documents(spark, texts), model)
    )
    assert actual[0]["score"] > actual[1]["score"] == actual[2]["score"]
    for doc_id, text in enumerate(texts):
        ReferenceModel(train_texts).assert_matches(actual[doc_id], text)


def test_singleton_trigram_is_matched(spark, tmp_path):
    # Both texts have equally frequent bigrams, but only the first occurs as a trigram in training.
    model = train_model(corpus.make_documents(spark, ["a b c", "d b e"]), str(tmp_path))
    actual = corpus.collect_by_id(
        score_documents(corpus.make_documents(spark, ["a b c", "a b e"]), model)
    )
    assert actual[0]["score"] > actual[1]["score"] + 2 * VALUE_STEP


@pytest.mark.parametrize(
    ("shards", "smoothing"), [(1, Smoothing()), (5, Smoothing(0.5, 0.7, 0.1))]
)
def test_scores_match_reference_for_any_shard_count(
    spark, tmp_path, monkeypatch, shards, smoothing
):
    monkeypatch.setattr(exchange, "FAN_OUT", 3)
    rng = random.Random(1)
    # The first two words have the same CRC-32, and so share a shard.
    vocabulary = ["plumless", "buckeroo", "a", "B", "b", "c"]
    random_texts = [
        " ".join(rng.choices(vocabulary, k=rng.randrange(7))) for _ in range(200)
    ]
    train_texts = [
        *corpus.EDGE_CASE_TEXTS,
        *random_texts[:100],
        corpus.generate_text(1, 20_000),
    ]
    texts = [
        *train_texts,
        *random_texts[100:],
        "never seen a b",
        corpus.generate_text(2, 50),
    ]
    train_model(
        corpus.make_documents(spark, train_texts), str(tmp_path), smoothing, shards
    )
    documents = corpus.with_conflicting_columns(
        corpus.make_documents(spark, texts), "score", "path", "target"
    )
    actual = corpus.collect_by_id(
        score_documents(documents, NgramModel.load(spark, str(tmp_path)))
    )
    reference = ReferenceModel(train_texts, smoothing)
    for doc_id, text in enumerate(texts):
        reference.assert_matches(actual[doc_id], text)
    with pytest.raises(FileExistsError):
        train_model(documents, str(tmp_path))


def test_scoring_handles_empty_model_and_duplicate_ids(spark, tmp_path):
    model = train_model(corpus.make_documents(spark, []), str(tmp_path))
    documents = corpus.make_dataframe(
        spark, [(None, "a b"), (1, None), (1, None)], corpus.TEXT_SCHEMA
    )
    actual = score_documents(documents, model).orderBy("doc_id").collect()
    assert actual == [
        (None, 3, 0, pytest.approx(0), 0.0),
        (1, 2, 0, pytest.approx(0), 0.0),
    ]
    assert score_documents(documents.limit(0), model).collect() == []


def test_encode_blocks_shuffles_distinct_words_not_full_text(spark, tmp_path):
    words = random.Random(1).choices([f"w{i}" for i in range(256)], k=200_000)
    documents = corpus.make_documents(spark, [" ".join(words)])
    model = train_model(documents, str(tmp_path))
    with staged_blocks(documents.select("doc_id", "text")) as blocks:
        shuffle_bytes = measure_shuffle_bytes(
            spark, encode_blocks(blocks, model).collect
        )
    # Any encoding of the full text would need at least one byte per word.
    assert sum(shuffle_bytes) < len(words) / 10


def test_shards_without_bigrams_preserve_scores_and_leave_no_temp_files(
    spark, tmp_path
):
    rows = [(None, "a a"), (None, ""), (1, None), (2, "a"), (2, "a")]
    documents = corpus.make_dataframe(spark, rows, corpus.TEXT_SCHEMA)
    scores = []
    for shards in (1, 9):
        files_before = files.list_names(spark, get_shared_dir(spark))
        model = train_model(documents, str(tmp_path / str(shards)), shards=shards)
        assert set(files.list_names(spark, get_shared_dir(spark))) <= set(files_before)
        scores.append(score_documents(documents, model).orderBy("doc_id").collect())
    assert scores[0] == scores[1]
    assert [row[:3] for row in scores[0]] == [(None, 4, 4), (1, 1, 1), (2, 4, 4)]


def test_query_beats_unigram_baseline_on_held_out_documents(spark):
    actual = corpus.collect_by_id(
        queries.language_model_scores(spark, corpus.get_sample_data_dir())
    )
    texts = {row["doc_id"]: row["text"] for row in corpus.read_sample_rows("documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 5 == 1}
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out]
    )
    for doc_id, row in actual.items():
        reference.assert_matches(row, texts.pop(doc_id))
        assert (row["held_out"], row["train_tokens"]) == (
            doc_id in held_out,
            reference.words.total(),
        )
    assert not texts
    gains = [
        actual[doc_id]["score"] - actual[doc_id]["base_score"] for doc_id in held_out
    ]
    assert np.median(gains) > 0
