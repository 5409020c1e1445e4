"""Test the GRU's gradients and the language identifier's held-out accuracy."""

import zlib

import numpy as np
import pytest

from pacewatch.llm import gru, queries
from pacewatch.llm.language_id import (
    identify_language,
    filter_by_language,
    train_identifier,
)
from tests.llm import corpus


@pytest.fixture(scope="module")
def labelled(spark):
    return queries.read_corpus_table(spark, corpus.get_sample_data_dir(), "documents")


@pytest.fixture(scope="module")
def identifier(labelled):
    return train_identifier(labelled)


@pytest.fixture(scope="module")
def samples():
    """Return one high-quality sample text per language."""
    high_quality_ids = {
        row["doc_id"] for row in corpus.read_sample_rows("labels") if row["quality"]
    }
    rows = [
        row
        for row in corpus.read_sample_rows("documents")
        if row["doc_id"] in high_quality_ids
    ]
    return {row["lang"]: row["text"][:600] for row in rows if len(row["text"]) >= 600}


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.Network(
        *(param.astype(float) for param in gru.init_network(3, 2, rng))
    )
    segments = rng.integers(97, 101, (7, 4), np.uint8)
    labels = np.array([0, 1, 1, 0])
    segments[4:, 1] = gru.PADDING
    _, gradient = gru.compute_loss_and_gradient(network, segments, labels)
    for name, weights in network._asdict().items():
        delta = rng.normal(0, 1e-6, weights.shape)
        if name == "embedding":
            delta[:, gru.PADDING :: 256] = 0
        loss_plus, loss_minus = (
            gru.compute_loss_and_gradient(
                network._replace(**{name: perturbed}), segments, labels
            )[0]
            for perturbed in (weights + delta, weights - delta)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (getattr(gradient, name) * delta).sum(), rel=1e-4
        )


def test_byte_predictions_use_bidirectional_context_and_ignore_padding(identifier):
    def predict_middle_byte(text, padding=0):
        segment = np.frombuffer(text + bytes([gru.PADDING]) * padding, np.uint8)[
            :, None
        ]
        return gru.predict_byte_probabilities(identifier.network, segment)[:, 3, 0]

    assert np.allclose(
        predict_middle_byte(b"the and"), predict_middle_byte(b"the and", padding=20)
    )
    assert not np.allclose(
        predict_middle_byte(b"the and"), predict_middle_byte(b"que and")
    )
    assert not np.allclose(
        predict_middle_byte(b"the and"), predict_middle_byte(b"the que")
    )


def test_labels_bytes_in_mixed_language_text(identifier, samples):
    english, german = samples["en"], samples["de"]
    labels = identifier.label_bytes(english + german)
    expected = ["en"] * len(english.encode()) + ["de"] * len(german.encode())
    assert np.mean(np.array(labels) == expected) > 0.9


def test_long_document_prediction_uses_full_text(spark, identifier, samples):
    text = samples["en"] * 200 + samples["fr"] * 600
    (row,) = identify_language(
        corpus.make_documents(spark, [text]), identifier
    ).collect()
    assert (row.lang_pred, row.score) == ("fr", pytest.approx(0.75, abs=0.06))


def test_texts_without_letters_are_undetermined_and_dropped(spark, identifier, samples):
    texts = [None, "", " \n", "12 %% 😀", samples["es"], samples["de"]]
    documents_df = corpus.with_conflicting_columns(
        corpus.make_documents(spark, texts), "guess", "score"
    )
    predictions = sorted(identify_language(documents_df, identifier).collect())
    assert predictions[:4] == [(doc_id, "und", 0.0) for doc_id in range(4)]
    filtered_df = filter_by_language(documents_df.union(documents_df), identifier)
    assert filtered_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [4, 4, 5, 5]
    assert (
        corpus.get_physical_plan(filter_by_language(documents_df, identifier)).count(
            "guess("
        )
        == 1
    )
    assert set(
        corpus.collect_by_id(filter_by_language(documents_df, identifier, ["de"]))
    ) == {5}


def test_predicts_undetermined_without_usable_training_data(spark):
    rows = [(1, "words", None, None), (2, None, "en", None), (None, "123", "fr", None)]
    documents_df = corpus.make_dataframe(spark, rows, corpus.DOCUMENT_SCHEMA)
    for identifier in (
        train_identifier(documents_df),
        train_identifier(documents_df.limit(0)),
    ):
        predictions = identify_language(documents_df, identifier).collect()
        assert {row.lang_pred for row in predictions} == {"und"}


def test_training_does_not_depend_on_partitioning(labelled):
    model_a, model_b = (
        train_identifier(labelled.repartition(n), 30, steps=3) for n in (1, 5)
    )
    assert model_a.languages == model_b.languages == ("de", "en", "es", "fr")
    assert all(map(np.array_equal, model_a.network, model_b.network))


def test_query_is_accurate_on_held_out_documents(spark):
    predictions = corpus.collect_by_id(
        queries.document_languages(spark, corpus.get_sample_data_dir("sf0.01"))
    )
    is_correct = []
    for row in corpus.read_sample_rows("documents", "sf0.01"):
        prediction = predictions[row["doc_id"]]
        assert prediction["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        assert 0 <= prediction["score"] <= 1
        is_correct += [prediction["lang_pred"] == row["lang"]] * prediction["held_out"]
    assert np.mean(is_correct) >= 0.98
