"""Test encoding against the reference tokenizer, and the ORC store's round trips and metadata."""

import zlib
from dataclasses import replace
from itertools import accumulate, product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from pacewatch.llm import encoding, queries, words
from pacewatch.llm.encoding import TextEncoder
from pacewatch.llm.token_store import read_token_store, write_token_store
from pacewatch.llm.workers import tokenizer_path
from pacewatch.sources import files
from tests.llm import corpus

pytestmark = pytest.mark.usefixtures("tokenizer_files")


@pytest.fixture(scope="module")
def encoder():
    return queries.word_encoder(end_id=1)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text() | st.text("aAsΣé'.1 \t\n\v\f\r\x1ć ")))
def test_encoding_by_word_matches_tokenizer(encoder, plain_ids, texts):
    actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [[*plain_ids(text), 1] for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.text("aAJsßÉéİıĲŉЖЙёΣ\u030c'1.,;:!? ")
    | st.text(st.characters(max_codepoint=0x4FF))
)
def test_encoding_by_stem_matches_tokenizer(encoder, plain_ids, text):
    variants = [text, f"{text}.", f"A{text}<|endoftext|>, <|ENDOFTEXT|>"]
    actual = encoder.encode(pa.array(variants)).to_pylist()
    assert actual == [[*plain_ids(variant), 1] for variant in variants]


def test_case_and_punctuation_variants_are_tokenized_once(
    encoder, plain_ids, monkeypatch
):
    tokenizer = Tokenizer.from_str(encoder.definition)
    cache_misses = []

    def encode(batch):
        cache_misses.extend(batch)
        return pa.array(map(plain_ids, batch), encoding.IDS)

    monkeypatch.setattr(
        encoding, "_worker_state", lambda _: (tokenizer, words.WordCache(encode))
    )
    text = "Road road, ROAD. road Дорога дорога!"
    assert encoder.encode(pa.array([text])).to_pylist() == [[*plain_ids(text), 1]]
    assert [word for word in cache_misses if len(word) > 1] == ["road", "дорога"]


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: tokenizer.add_special_tokens(["Mr."]),
    ],
    ids=["case", "marks", "added"],
)
def test_case_or_punctuation_sensitive_tokenizer_receives_original_words(
    encoder, tmp_path, change
):
    tokenizer = Tokenizer.from_str(encoder.definition)
    path = f"{tmp_path}/tokenizer.json"
    change(tokenizer)
    tokenizer.save(path)
    actual = TextEncoder.from_file(path, 1, by_word=True).encode(
        pa.array(["Mr. Road, road"])
    )
    assert actual.to_pylist() == [[*tokenizer.encode("Mr. Road, road").ids, 1]]


def test_only_unusual_words_fall_back_to_tokenizer_preprocessing(
    encoder, plain_ids, monkeypatch
):
    tokenizer_spy = Mock(wraps=Tokenizer.from_str(encoder.definition))
    monkeypatch.setattr(encoding, "_load", lambda _: tokenizer_spy)
    monkeypatch.setattr(encoding, "_worker_state", encoding._worker_state.__wrapped__)
    fallback_words = ["道路", "cafe\u0301", "end<|endoftext|>"]
    text = " ".join(["Straße, (A7) isn't north-bound... Дорога", *fallback_words])
    assert encoder.encode(pa.array([text])).to_pylist() == [[*plain_ids(text), 1]]
    calls = tokenizer_spy.encode_batch_fast.call_args_list
    assert [word for call in calls for word in call.args[0]] == fallback_words


def test_encoding_matches_tokenizer_for_all_common_character_pairs(encoder, plain_ids):
    characters = [*map(chr, range(ord("!"), ord("~") + 1)), *encoding._list_letters()]
    texts = [" ".join(first + second for second in characters) for first in characters]
    parts = ["'", "S", "t", "re", "Ve", "m", "ll", "d", "é", "7", "-", "<|endoftext|>"]
    texts += map("".join, product(parts, repeat=4))
    actual = encoder.encode(pa.array(texts)).to_pylist()
    assert actual == [[*plain_ids(text), 1] for text in texts]


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("oa", "o")
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.Whitespace()
        ),
        lambda tokenizer: tokenizer.add_tokens(["oad"]),
    ],
    ids=["normalizer", "splitter", "added"],
)
def test_tokenizer_with_custom_pipeline_preprocesses_every_word(
    encoder, tmp_path, change
):
    tokenizer = Tokenizer.from_str(encoder.definition)
    path = f"{tmp_path}/tokenizer.json"
    change(tokenizer)
    tokenizer.save(path)
    text = "ROAD road's A70"
    actual = TextEncoder.from_file(path, 1, by_word=True).encode(pa.array([text]))
    assert actual.to_pylist() == [[*tokenizer.encode(text).ids, 1]]


@pytest.mark.parametrize("frugal", [False, True])
def test_large_batch_is_encoded_in_slices(encoder, plain_ids, monkeypatch, frugal):
    monkeypatch.setattr(words, "BATCH_BYTES", 50)
    monkeypatch.setattr(encoding, "_SLICE_BYTES", 50)
    actual = (
        replace(encoder, frugal=frugal)
        .encode(pa.array(corpus.EDGE_CASE_TEXTS))
        .to_pylist()
    )
    assert actual == [[*plain_ids(text), 1] for text in corpus.EDGE_CASE_TEXTS]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = tokenizer_path("byte_bpe_50k.json")
    text = "Two  words\n"
    with pytest.raises(ValueError, match="white space"):
        TextEncoder.from_file(path, 0, by_word=True)
    actual = TextEncoder.from_file(path, 0).encode(pa.array([text, None])).to_pylist()
    assert actual == [[*Tokenizer.from_file(path).encode(text).ids, 0], [0]]


def test_edge_cases_round_trip_in_doc_id_order(spark, tmp_path, encoder, plain_ids):
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(corpus.EDGE_CASE_TEXTS),
    ]
    rows.append((2**62, corpus.generate_text(1, 30_000)))
    documents = corpus.make_dataframe(spark, rows[::-1], corpus.TEXT_SCHEMA)
    write_token_store(
        corpus.with_conflicting_columns(documents, "ids", "shard"),
        str(tmp_path),
        encoder,
        4,
    )

    expected_ids = [[*plain_ids(text), 1] for _, text in rows]
    starts = accumulate(map(len, expected_ids), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, starts, expected_ids)
    ]
    assert read_token_store(spark, str(tmp_path)).orderBy("start").collect() == expected
    orc_table = pa.concat_tables(
        map(orc.read_table, sorted(tmp_path.glob("tokens/*.orc")))
    )
    assert orc_table["ids"].to_pylist() == expected_ids


def test_empty_input_produces_empty_store(spark, tmp_path, encoder):
    write_token_store(corpus.make_documents(spark, []), str(tmp_path), encoder)
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_stripes_are_read_in_parallel_and_pruned_by_their_indexes(
    spark, tmp_path, encoder
):
    documents = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    write_token_store(
        documents, str(tmp_path), encoder, shards=1, stripe_bytes=64 * 1024
    )

    (path,) = tmp_path.glob("tokens/*.orc")
    orc_file_class = spark._jvm.org.apache.orc.OrcFile
    options = orc_file_class.readerOptions(spark._jsc.hadoopConfiguration())
    reader = orc_file_class.createReader(
        files.resolve_hadoop_path(spark, str(path))[1], options
    )
    footer = reader.rows().readStripeFooter(reader.getStripes()[0]).toString()
    assert all(part in footer for part in ("ROW_INDEX", "BLOOM_FILTER", "DIRECT_V2"))

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 64 * 1024)
    session.conf.set("spark.sql.adaptive.enabled", False)
    store = read_token_store(session, str(tmp_path))
    assert store.selectExpr("spark_partition_id()").distinct().count() > 2

    def count_scanned_rows(doc_id):
        lookup = store.filter(f"doc_id = {doc_id}")
        lookup.collect()
        scan = lookup._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert count_scanned_rows(20_500) == 1_000
    # This ID is within a row group's min/max range, so only the Bloom filter can rule it out.
    assert count_scanned_rows(20_501) == 0


def test_query_matches_tokenizer(spark, plain_ids):
    expected, start = [], 0
    for row in sorted(
        corpus.read_sample_rows("documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*plain_ids(row["text"]), 1], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(queries.stored_tokens(spark, corpus.get_sample_data_dir()).collect())
        == expected
    )
