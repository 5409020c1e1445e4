"""Test scheduling against sequential deficit round-robin, and packing by rebuilding documents."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pacewatch.llm import packing, queries
from pacewatch.llm.mixture import Mixture, _Phase
from pacewatch.llm.packing import assemble_sequences, pack_documents
from tests.llm import corpus

pytestmark = pytest.mark.usefixtures("tokenizer_files")


@pytest.fixture(scope="module")
def encoder():
    return queries.word_encoder(end_id=2)


def get_token_positions(mixture, queue, start, count):
    pieces = mixture.pieces(queue, start, count) if count else []
    return [
        position + offset for position, length in pieces for offset in range(length)
    ]


def decode_token_ids(binary):
    return np.frombuffer(binary, "<u4").tolist()


def assert_contiguous(pieces, window):
    next_position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(next_position, window)
        assert 0 < piece.length <= window - piece.offset
        next_position += piece.length


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 60), st.integers(1, 50)), max_size=6),
    st.integers(1, 20),
)
def test_token_positions_are_unique_and_independent_of_start_offset(queues, window):
    sizes = [size for size, _ in queues]
    weights = [weight for _, weight in queues]
    mixture = Mixture(sizes, weights, window)
    all_positions = []
    for queue, size in enumerate(sizes):
        positions = get_token_positions(mixture, queue, 0, size)
        assert (
            positions
            == sorted(positions)
            == [get_token_positions(mixture, queue, n, 1)[0] for n in range(size)]
        )
        all_positions += positions
    assert sorted(all_positions) == list(range(sum(sizes)))


def test_deficit_carryover_matches_sequential_round_robin():
    weights, window = [7, 3, 11, 1], 16
    deficits, schedule = [0] * 4, []
    for _ in range(200):
        remaining = window
        for queue, weight in enumerate(weights):
            deficits[queue] += remaining * weight
            while deficits[queue] >= sum(weights[queue:]):
                deficits[queue] -= sum(weights[queue:])
                schedule.append(queue)
                remaining -= 1
    mixture = Mixture([10**15] * 4, weights, window)
    for queue in range(4):
        expected = [
            position for position, owner in enumerate(schedule) if owner == queue
        ][100:]
        assert get_token_positions(mixture, queue, 100, len(expected)) == expected


@pytest.mark.parametrize("scale", [1, 10**17])
def test_long_token_ranges_match_sequential_round_robin(scale):
    weights = [7 * scale, 3 * scale + 1, 11 * scale]
    window = 4
    deficits, schedule = [0] * 3, []
    for _ in range(10_000):
        remaining = window
        for queue, weight in enumerate(weights):
            tokens, deficits[queue] = divmod(
                deficits[queue] + remaining * weight, sum(weights[queue:])
            )
            schedule += [queue] * tokens
            remaining -= tokens
    mixture = Mixture([10**15] * 3, weights, window)
    for queue in range(3):
        expected = [
            position for position, owner in enumerate(schedule) if owner == queue
        ][100:]
        assert get_token_positions(mixture, queue, 100, len(expected)) == expected


def test_adjacent_documents_reuse_scheduling_rounds(monkeypatch):
    mixture = Mixture([10_000, 10_000], [1, 1], 16)
    original_play = _Phase.play
    calls = []
    doc_offsets = [(0, start) for start in range(0, 5_000, 10) if start != 70]
    doc_offsets += [(1, start) for start in range(5_000, 10_000, 10)]
    expected = [
        (doc_id, *divmod(position, 16), length)
        for doc_id, (queue, start) in enumerate(doc_offsets)
        for position, length in mixture.pieces(queue, start, 10)
    ]
    rows = [
        dict(
            doc_id=doc_id,
            source="s",
            queue=queue,
            first=start,
            doc_tokens=10,
            ids=bytes(20),
        )
        for doc_id, (queue, start) in enumerate(doc_offsets)
    ]
    monkeypatch.setattr(
        _Phase, "play", lambda *args: calls.append(args) or original_play(*args)
    )
    batch = pa.RecordBatch.from_pylist(rows)
    pieces = pa.Table.from_batches(
        packing._split_into_pieces([batch[:0], batch], mixture, np.dtype("<u2"))
    )
    columns = (
        pieces[name].to_pylist()
        for name in ("doc_id", "sequence_id", "offset", "length")
    )
    assert list(zip(*columns)) == expected
    assert len(calls) < 10


def test_sequences_match_target_shares_until_source_is_exhausted(spark, encoder):
    documents = corpus.make_documents(
        spark, [corpus.generate_text(seed, 60) for seed in range(45)]
    )
    pieces = pack_documents(
        documents, encoder, {"source0": 0.5, "source1": 0.3}, 128
    ).collect()
    assert_contiguous(pieces, 128)
    mixes = defaultdict(Counter)
    for piece in pieces:
        mixes[piece.sequence_id][piece.source] += piece.length
    last_sequence_ids = [
        max(n for n, mix in mixes.items() if f"source{source}" in mix)
        for source in range(3)
    ]
    assert 10 < last_sequence_ids[0] < last_sequence_ids[1] - 3 < last_sequence_ids[2]
    for sequence_id in range(last_sequence_ids[0]):
        assert mixes[sequence_id] == pytest.approx(
            dict(source0=64, source1=38.4, source2=25.6), abs=2
        )
    for sequence_id in range(last_sequence_ids[0] + 1, last_sequence_ids[1]):
        assert mixes[sequence_id] == pytest.approx(
            dict(source1=76.8, source2=51.2), abs=2
        )


def test_small_sources_are_interleaved_proportionally(spark, encoder, monkeypatch):
    monkeypatch.setattr(packing, "_BLOCK_TOKENS", 100)
    small_sources = [None, "", *(f"small{i}" for i in range(38))]
    rows = [
        (doc_id, "a", None, source) for doc_id, source in enumerate(small_sources * 10)
    ]
    rows.append((len(rows), corpus.generate_text(1, 6_000), None, "large"))
    pieces = pack_documents(
        corpus.make_dataframe(spark, rows, corpus.DOCUMENT_SCHEMA), encoder
    ).collect()
    assert_contiguous(pieces, 4_096)
    assert 20 < packing.MIN_QUEUE_SHARE * sum(piece.length for piece in pieces)
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    source_order = [
        piece.source for piece in pieces if piece.source != "large" and piece.start == 0
    ]
    for i in range(10):
        assert Counter(
            source_order[i * len(small_sources) : (i + 1) * len(small_sources)]
        ) == Counter(small_sources)


def test_edge_cases_are_fully_packed_for_any_partitioning(
    spark, encoder, plain_ids, monkeypatch
):
    rows = [
        (n, text, None, ["a", "b", None][n % 3])
        for n, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, "no id", None, "tiny"),
        (99, corpus.generate_text(1, 20_000), None, "a"),
    ]
    documents = corpus.make_dataframe(spark, rows, corpus.DOCUMENT_SCHEMA)
    pieces = pack_documents(
        corpus.with_conflicting_columns(documents, "ids", "queue"), encoder
    ).collect()
    assert_contiguous(pieces, 4_096)
    rebuilt = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(rebuilt[piece.doc_id])
        rebuilt[piece.doc_id] += decode_token_ids(piece.ids)
    assert rebuilt == {row[0]: [*plain_ids(row[1]), 2] for row in rows}

    monkeypatch.setattr(packing, "_BLOCK_TOKENS", 500)
    repartitioned_pieces = pack_documents(documents.repartition(5), encoder).collect()
    assert sorted(repartitioned_pieces, key=repr) == sorted(pieces, key=repr)


@pytest.mark.parametrize(("copies", "last_length"), [(5, 2), (6, 4), (7, 8)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, encoder, copies, last_length
):
    documents = corpus.make_dataframe(
        spark, [(1, "a", None, "s")] * copies, corpus.DOCUMENT_SCHEMA
    )
    pieces = pack_documents(documents, encoder, sequence_tokens=8)
    full, last = (
        assemble_sequences(pieces, 7, sequence_tokens=8)
        .orderBy("sequence_id")
        .collect()
    )
    assert (full.n_tokens, full.piece_offsets) == (8, [0, 2, 4, 6])
    assert last.n_tokens == 2 * copies - 8
    assert (
        decode_token_ids(last.ids)
        == (decode_token_ids(full.ids)[: last.n_tokens] + [7, 7])[:last_length]
    )


def test_rejects_shares_summing_to_more_than_one(spark, encoder):
    with pytest.raises(ValueError, match="fractions"):
        pack_documents(corpus.make_documents(spark, []), encoder, {"a": 0.8, "b": 0.8})


def test_query_packs_every_token_exactly_once(spark, plain_ids):
    pieces = queries.packed_pieces(spark, corpus.get_sample_data_dir()).collect()
    assert_contiguous(pieces, 4_096)
    ids_by_doc = {
        row["doc_id"]: [*plain_ids(row["text"]), 2]
        for row in corpus.read_sample_rows("documents")
    }
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = np.array(ids_by_doc[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
