"""Test winnowing-based decontamination against a brute-force n-gram search."""

import hashlib
import random
import re

import duckdb
import pytest

from pacewatch.llm import decontamination, queries
from pacewatch.llm.decontamination import drop_contaminated, find_contamination
from tests.comparison import assert_same_result
from tests.llm import corpus
from tests.llm.corpus import generate_text

BENCHMARK_SCHEMA = "item_id long, text string"


def words_of(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_overlaps_brute_force(texts, items):
    """Yield each text's word count, matched word positions and sorted matching item IDs."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 13]), set()).add(
                item_id
            )
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for words in map(words_of, texts):
        hit_positions, matched_ids = set(), set()
        for start in range(len(words)):
            for ngram in item_ids_by_ngram.keys() & {
                tuple(words[start : start + n]) for n in lengths
            }:
                hit_positions |= set(range(start, start + len(ngram)))
                matched_ids |= item_ids_by_ngram[ngram]
        yield len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


def assert_matches_brute_force(spark, texts, items):
    documents_df = corpus.with_conflicting_columns(
        corpus.make_documents(spark, texts), "words", "start", "length"
    )
    benchmark_df = corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, items, BENCHMARK_SCHEMA), "window", "doc_id"
    )
    actual = corpus.collect_by_id(
        find_contamination(documents_df.union(documents_df), benchmark_df)
    )
    assert len(actual) == len(texts)
    for doc_id, (n_words, hit_positions, item_ids) in enumerate(
        find_overlaps_brute_force(texts, items)
    ):
        row = actual[doc_id]
        assert [
            position for span in row["spans"] for position in range(*span.values())
        ] == hit_positions
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert row["contaminated"] == (
            len(hit_positions) > 0 and 20 * len(hit_positions) >= n_words
        )


@pytest.mark.parametrize("broadcast_limit", [0, 1_000_000])
def test_matches_ngrams_of_varying_length_with_tied_hashes(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_FINGERPRINTS", broadcast_limit)
    rng = random.Random(broadcast_limit)

    def generate_repetitive_text(num_words):
        return " ".join(rng.choices(["a", "B", "c"], [12, 12, 1], k=num_words))

    items = [(n, generate_repetitive_text(n)) for n in [*range(5, 20), 200]] + [
        (1, "c c"),
        (2, "a " * 30),
    ]
    texts = [generate_repetitive_text(n) for n in [*range(20), 300, 3_000]] + [
        "a " * 600,
        "a " * 12,
    ]
    assert_matches_brute_force(spark, texts + [text for _, text in items], items)


def test_matches_13_grams_but_not_12_grams_at_every_offset(spark):
    item_words = generate_text(1, 40).split()
    texts = [
        " ".join(
            [
                generate_text(offset + 10, offset),
                *item_words[offset : offset + size],
                generate_text(99, offset % 3),
            ]
        )
        for offset in range(28)
        for size in (12, 13)
    ]
    assert_matches_brute_force(spark, texts, [(7, ", ".join(item_words).upper())])


def test_edge_case_documents_and_items(spark):
    items = [
        (1, None),
        (2, "..."),
        (3, "ONE"),
        (3, "ONE"),
        (10, "one"),
        (None, "two words"),
    ]
    items += [(4, "École école"), (5, "nul byte"), (6, generate_text(5, 15))]
    long_text = f"{generate_text(4, 50_000)} {generate_text(5, 15)}"
    assert_matches_brute_force(spark, [*corpus.EDGE_CASE_TEXTS, long_text], items)


def test_empty_tables(spark):
    assert_matches_brute_force(spark, ["some text", None], [])
    assert_matches_brute_force(spark, [], [(1, "an item")])


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item_text = generate_text(1, 13)
    texts = [
        f"{item_text} {generate_text(2, 247)}",
        f"{item_text} {generate_text(2, 248)}",
        None,
    ]
    documents_df = corpus.with_conflicting_columns(
        corpus.make_documents(spark, texts), "contaminated"
    )
    clean_df = drop_contaminated(
        documents_df, corpus.make_dataframe(spark, [(1, item_text)], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == documents_df.columns
    assert sorted(corpus.collect_by_id(clean_df)) == [1, 2]


def test_query_tokenizes_each_text_once_and_matches_brute_force(spark):
    result_df = queries.benchmark_overlap(spark, corpus.get_sample_data_dir())
    corpus.assert_native_plan(result_df)
    assert corpus.get_physical_plan(result_df).count("translate(") == 1
    rows = corpus.read_sample_rows("documents")
    actual = corpus.collect_by_id(result_df)
    items = [
        (item["item_id"], item["text"]) for item in corpus.read_sample_rows("benchmark")
    ]
    for row, (n_words, hit_positions, item_ids) in zip(
        rows, find_overlaps_brute_force([row["text"] for row in rows], items)
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert list(actual[row["doc_id"]].values())[1:5] == [
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
        ]
    assert any(row["contaminated"] for row in actual.values())


def test_query_matches_reference_sql(spark):
    data_dir = corpus.get_sample_data_dir()
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(queries.BENCHMARK_OVERLAP_SQL).to_arrow_table()
    assert_same_result(queries.benchmark_overlap(spark, data_dir), expected)
