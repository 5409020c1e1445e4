"""Test the quality rules against a pure-Python reference implementation."""

import re
from collections import Counter

import pytest

from pacewatch.llm import queries
from pacewatch.llm.quality import (
    Rule,
    assess_quality,
    filter_by_quality,
    rules_from_table,
)
from tests.llm import corpus
from tests.llm.corpus import generate_text

BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_base_counts(text):
    text = text or ""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeats),
    )


def test_counts_match_reference_for_edge_cases_and_long_texts(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "a b c a b c",
        "a b c d a b",
        f"{generate_text(1, 60_000)} {generate_text(1, 900)}",
    ]
    documents = corpus.with_conflicting_columns(
        corpus.make_documents(spark, texts), "counts", "kept", "n_words"
    )
    actual = sorted(
        assess_quality(documents).select("doc_id", *BASE_COUNT_COLUMNS).collect()
    )
    assert actual == [
        (doc_id, *compute_base_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_rejects_only_violating_documents(spark):
    # Each rejected text is built to violate exactly one rule.
    lines = [generate_text(seed, 12) for seed in range(6)]
    cases = {
        generate_text(0, 50): [],
        generate_text(0, 49): ["n_words"],
        f"{generate_text(0, 15)} {generate_text(1, 30)} {generate_text(0, 15)}": [],
        f"{generate_text(0, 16)} {generate_text(1, 30)} {generate_text(0, 16)}": [
            "repeat_word_share"
        ],
        f"{generate_text(0, 60)} {'z' * 900}": ["mean_word_length"],
        f"{generate_text(0, 60)} ########": ["symbols_per_word"],
        generate_text(0, 60).replace(" ", "q "): ["stop_word_share"],
        generate_text(0, 60) + "\nhome" * 5: ["dup_line_share"],
        "\n".join(f" - {line}" for line in lines): ["bullet_line_share"],
        "\n".join(f"{line}... " for line in lines): ["ellipsis_line_share"],
    }
    documents = corpus.with_conflicting_columns(
        corpus.make_documents(spark, cases), "kept"
    )
    actual = sorted(
        assess_quality(documents).select("doc_id", "failed_rules", "kept").collect()
    )
    assert actual == [
        (i, failed, not failed) for i, failed in enumerate(cases.values())
    ]
    filtered = filter_by_quality(documents.union(documents))
    assert filtered.columns == documents.columns
    assert sorted(row.doc_id for row in filtered.collect()) == [0, 0, 2, 2]


def test_loads_rules_from_table(spark):
    schema = "measure string, minimum double, maximum double"
    rules = rules_from_table(
        corpus.make_dataframe(spark, [("n_words", None, 1.0)], schema, 1)
    )
    documents = corpus.make_documents(spark, [None, "one", "two words"])
    assert sorted(
        row.doc_id for row in filter_by_quality(documents, rules).collect()
    ) == [0, 1]
    assert filter_by_quality(documents, rules=[]).count() == 3
    assert assess_quality(documents.limit(0)).count() == 0
    with pytest.raises(ValueError, match="unknown measure"):
        assess_quality(documents, [Rule("beauty", 1)])


def test_query_is_shuffle_free_and_matches_reference(spark):
    report = queries.quality_report(spark, corpus.get_sample_data_dir())
    corpus.assert_native_plan(report)
    assert "Exchange" not in corpus.get_physical_plan(report)
    assert corpus.get_physical_plan(report).count("sort_array") == 1
    actual = corpus.collect_by_id(report)
    for row in corpus.read_sample_rows("documents"):
        result, counts = actual[row["doc_id"]], compute_base_counts(row["text"])
        assert tuple(result[name] for name in BASE_COUNT_COLUMNS) == counts
        assert result["base_failed"] == (counts[0] < 50 or 2 * counts[-1] > counts[0])
    for label in corpus.read_sample_rows("labels"):
        result = actual[label["doc_id"]]
        assert result["kept"] == (label["quality"] == 1 and not result["base_failed"])
