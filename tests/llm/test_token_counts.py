"""Test token counts against brute-force greedy matching and a WordPiece tokenizer."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from pacewatch.llm import queries
from pacewatch.llm.token_counts import (
    PieceCounter,
    count_tokens,
    sentencepiece_vocabulary,
)
from pacewatch.llm.words import WordCache
from pacewatch.llm.workers import tokenizer_path
from tests.llm import corpus

pytestmark = pytest.mark.usefixtures("tokenizer_files")


def count_tokens_greedily(word, vocabulary):
    count = 0
    while word:
        prefix = "##" if count else ""
        match_lengths = [
            n for n in range(1, len(word) + 1) if prefix + word[:n] in vocabulary
        ]
        if not match_lengths:
            return None
        word, count = word[max(match_lengths) :], count + 1
    return count


@pytest.fixture(scope="module")
def vocabulary():
    return sentencepiece_vocabulary(tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def expected_counts(vocabulary):
    piece_to_id = {
        piece: token_id for token_id, piece in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(models.WordPiece(piece_to_id, max_input_chars_per_word=10**9))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()

    def compute_counts(text):
        encoding = tokenizer.encode(text or "")
        return len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0)

    return compute_counts


@settings(max_examples=400, deadline=None)
@given(
    st.sets(
        st.builds(str.__add__, st.sampled_from(["", "##"]), st.text("ab", min_size=1))
    ),
    st.text("ab", min_size=1, max_size=14),
)
def test_piece_counter_matches_greedy_reference(pieces, word):
    assert PieceCounter(pieces).count(word) == count_tokens_greedily(word, pieces)


def test_failure_transition_can_emit_multiple_pieces():
    counter = PieceCounter(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [counter.count(word) for word in ("abcdz", "abcdx", "abcd")] == [4, 1, None]


def test_counts_match_wordpiece_for_edge_cases(spark, vocabulary, expected_counts):
    texts = [text and text[:500] for text in corpus.EDGE_CASE_TEXTS]
    documents = corpus.with_conflicting_columns(
        corpus.make_documents(spark, texts), "counts", "n_tokens"
    )
    actual = sorted(count_tokens(documents.union(documents), vocabulary).collect())
    assert actual == [
        (i, *expected_counts(text)) for i, text in enumerate(texts) for _ in range(2)
    ]


def test_very_long_word_is_counted_without_truncation(spark):
    documents = corpus.make_documents(spark, ["a" * 1_000_001])
    assert count_tokens(documents, ["a", "##aa", "aaab"]).collect() == [
        (0, 1, 500_001, 0)
    ]
    assert count_tokens(documents.limit(0), ["a"]).count() == 0


def test_query_counts_tokens_for_every_document(spark, expected_counts):
    actual = sorted(queries.token_counts(spark, corpus.get_sample_data_dir()).collect())
    rows = corpus.read_sample_rows("documents")
    assert actual == sorted(
        (row["doc_id"], *expected_counts(row["text"])) for row in rows
    )


def test_word_cache_reuses_values_and_is_correct_after_eviction():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths, max_bytes=60)
    for words in (["a", "bb"], ["bb", "ccc", "a"], ["d" * 50, "a"], ["ccc", "a"]):
        assert cache.values_of(pa.array(words)).to_pylist() == [
            len(word) for word in words
        ]
    assert cache_misses == ["a", "bb", "ccc", "d" * 50, "ccc"]
