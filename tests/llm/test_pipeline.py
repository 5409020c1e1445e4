"""Test the corpus pipeline on synthetic documents with known outcomes."""

import pytest

import corpus_pipeline
from pacewatch.sources.scratch import materialize_to_parquet
from tests.llm import corpus
from tests.llm.corpus import generate_text

pytestmark = pytest.mark.usefixtures("tokenizer_files")


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = corpus.make_dataframe(
        spark, [(1, generate_text(99, 30))], "item_id long, text string", 1
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    rows = [
        (1, generate_text(1, 4_000), "en", "web"),
        (1, generate_text(1, 4_000), "en", "web"),
        (2, generate_text(2, 80), None, None),
        (3, None, "en", "web"),
        (4, "too short", "en", "web"),
        (5, generate_text(1, 4_000).upper(), "en", "books"),
        (6, generate_text(1, 4_001), "en", "books"),
        (7, f"{generate_text(7, 80)} {generate_text(99, 20)}", "en", "web"),
        (8, f"{generate_text(8, 900)} {generate_text(99, 20)}", "en", "books"),
    ]
    docs = corpus.make_dataframe(spark, rows, corpus.DOCUMENT_SCHEMA)
    docs = corpus.with_conflicting_columns(
        docs, "kept", "score", "fingerprint", "count", "contaminated", "ids"
    )
    input_columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize_to_parquet(stage(spark, docs, folder), name)
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    assert set(ids_by_stage.pop("packing")) == {1, 2, 8}
    assert ids_by_stage == {
        "quality_rules": [1, 1, 2, 5, 6, 7, 8],
        "language_id": [1, 1, 2, 5, 6, 7, 8],
        "simhash_near_dedup": [1, 2, 7, 8],
        "benchmark_decontamination": [1, 2, 8],
    }


def test_empty_input_produces_no_sequences(spark, folder):
    corpus.make_documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.main(["--data", folder, "--out", f"{folder}/sequences"], spark)
    sequences = spark.read.parquet(f"{folder}/sequences")
    assert sequences.columns == ["sequence_id", "n_tokens", "piece_offsets", "ids"]
    assert sequences.collect() == []
