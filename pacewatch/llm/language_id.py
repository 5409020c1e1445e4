"""Language identification with a byte-level recurrent network.

The network predicts language probabilities for every byte, which are averaged per document.
The full text is split into consecutive segments that are processed in batches, so memory use does
not depend on its length.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    greatest,
    lit,
    pmod,
    substring,
    xxhash64,
)

from pacewatch.llm import gru
from pacewatch.llm.workers import configure_workers
from pacewatch.operators.sizing import collect_small

UNDETERMINED = "und"
MAX_EXAMPLES = 4_000
MAX_LANGUAGES = 1_000
EXCERPT_CHARACTERS = 512

# Accepts an even mix of two languages, but rejects text that resembles no known language.
MIN_SCORE = 0.4

_LETTER_PATTERN = r"\p{L}"
_READ_BYTES, _READ_LANES = 256, 512
_TRAIN_BYTES, _TRAIN_LANES = 48, 64


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and the language for each of its class labels."""

    languages: tuple[str, ...]
    network: gru.Network

    def label_bytes(self, text: str) -> list[str]:
        """Return the most probable language for each UTF-8 byte of the text."""
        encoded = text.encode()
        labels = (probs.argmax(axis=0).T.ravel() for _, probs in self._read([encoded]))
        return [self.languages[label] for batch in labels for label in batch][
            : len(encoded)
        ]

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the mean per-byte probability by text and language; 0 for an empty text."""
        sums = np.zeros((len(texts), len(self.languages)))
        for text_indices, probs in self._read(texts):
            np.add.at(sums, text_indices, probs.sum(axis=1).T)
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)

    def _read(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text indices and probabilities (0 for padding) of each batch of segments."""
        segment_counts = [-(-len(text) // _READ_BYTES) for text in texts]
        text_indices = np.repeat(np.arange(len(texts)), np.array(segment_counts, int))
        segments = _pad_texts(texts, segment_counts, _READ_BYTES)
        for start in range(0, len(text_indices), _READ_LANES):
            batch = np.ascontiguousarray(segments[start : start + _READ_LANES].T)
            probs = gru.predict_byte_probabilities(self.network, batch)
            probs *= batch != gru.PADDING
            yield text_indices[start : start + _READ_LANES], probs


def train_identifier(
    labelled_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    units: int = 8,
    steps: int = 240,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a model on ``text`` and ``lang``, skipping rows with no language or no letters.

    The network is fitted on excerpts of ``EXCERPT_CHARACTERS`` from at most ``max_examples``
    rows, roughly balanced across languages. Rows are sampled by a hash of ``doc_id``, so the model
    does not depend on partitioning. More languages require more ``units`` and ``steps``. If there
    are no usable rows, the model has no languages.
    """
    excerpts_by_language: dict[str, set[bytes]] = {}
    for row in _collect_examples(labelled_df, max_examples, seed):
        excerpts_by_language.setdefault(row.lang, set()).add(row.excerpt.encode())
    languages = tuple(sorted(excerpts_by_language))
    rng = np.random.default_rng(seed)
    network = gru.init_network(units, len(languages), rng)
    if languages:
        batches = _generate_batches(
            [sorted(excerpts_by_language[language]) for language in languages], rng
        )
        network = gru.train(network, batches, np.linspace(0.06, 0.005, steps).tolist())
    return LanguageIdentifier(languages, network)


def identify_language(documents: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Predict the language of each ``text``, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the predicted language's probability. Text that is null or has no letters is
    ``UNDETERMINED`` with score 0, as is all text if the model has no languages. Ties go to the
    language that sorts first, and duplicate rows are each labelled. No shuffle is required.
    """
    configure_workers(documents.sparkSession)
    return documents.select("doc_id", _predict_language(model).alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageIdentifier,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``."""
    configure_workers(documents.sparkSession)
    prediction = _predict_language(model)
    allowed_languages = list(model.languages if languages is None else languages)
    return documents.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(model: LanguageIdentifier) -> Column:
    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if model.languages:
            has_letters = (
                pc.match_substring_regex(texts, _LETTER_PATTERN)
                .fill_null(False)
                .to_numpy(False)
            )
            probs = model.probabilities(
                texts.filter(has_letters).cast(pa.large_binary()).to_pylist()
            )
            labels[has_letters] = np.array(model.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[has_letters] = probs.max(axis=1)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict("text")


def _collect_examples(
    labelled_df: DataFrame, max_examples: int, seed: int
) -> list[Row]:
    df = labelled_df.select("doc_id", "text", col("lang").cast("string")).dropna(
        subset="lang"
    )
    language_counts = collect_small(
        df.groupBy("lang").count(), "languages", MAX_LANGUAGES
    )
    if not language_counts:
        return []
    doc_hash = pmod(xxhash64(lit(seed), "doc_id"), lit(2**31))
    # Estimate a row's rank within its language as its normalized hash times the language's count.
    rank = (
        doc_hash
        / 2**31
        * create_map(*(lit(value) for row in language_counts for value in row))[df.lang]
    )
    num_offsets = greatest(F.length("text") - EXCERPT_CHARACTERS, lit(0)) + 1
    excerpt = substring(
        "text", (doc_hash % num_offsets + 1).cast("int"), EXCERPT_CHARACTERS
    )
    ranked_df = df.select(rank.alias("rank"), "lang", excerpt.alias("excerpt"))
    eligible_df = ranked_df.filter(
        (col("rank") < max_examples) & col("excerpt").rlike(_LETTER_PATTERN)
    )
    return (
        eligible_df.orderBy(*eligible_df.columns)
        .limit(max_examples)
        .repartition(1)
        .collect()
    )


def _generate_batches(
    excerpts_by_language: list[list[bytes]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random, variable-length spans indefinitely, sampling languages uniformly."""
    while True:
        labels = rng.integers(len(excerpts_by_language), size=_TRAIN_LANES)
        lengths = np.minimum(
            rng.integers(4, 3 * _TRAIN_BYTES, _TRAIN_LANES), _TRAIN_BYTES
        )
        spans = []
        for label, length, (text_fraction, start_fraction) in zip(
            labels, lengths, rng.random((_TRAIN_LANES, 2))
        ):
            text = excerpts_by_language[label][
                int(text_fraction * len(excerpts_by_language[label]))
            ]
            start = int(start_fraction * max(len(text) - length + 1, 1))
            spans.append(text[start : start + length])
        yield _pad_texts(spans, [1] * _TRAIN_LANES, _TRAIN_BYTES).T, labels


def _pad_texts(texts: list[bytes], row_counts: list[int], width: int) -> np.ndarray:
    """Reshape the texts into rows of ``width`` bytes, padding each text to its row count."""
    pad_byte = bytes([gru.PADDING])
    padded = b"".join(
        text.ljust(count * width, pad_byte) for text, count in zip(texts, row_counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, width)
