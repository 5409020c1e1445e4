"""Test SimHash near-duplicate groups against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pacewatch.llm import queries
from pacewatch.llm.simhash import (
    Ring,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm import corpus
from tests.llm.corpus import generate_text


def fingerprint_of(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    shingles = [b" ".join(words[start : start + 3]) for start in starts]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def label_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def cluster_fingerprints(fingerprints, distance=2):
    pairs = combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    ]
    return label_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    "ring", [Ring(64, 2), Ring(39, 2), Ring(24, 3), Ring(9, 2), Ring(64, 1)]
)
def test_every_difference_at_max_hamming_distance_has_viable_chain(ring):
    def is_viable(bits, start):
        rotated = sum(1 << (bit - ring.cut(start)) % ring.width for bit in bits)
        budgets = [(2**ring.key_bits - 1, 0), *ring.budgets(start)]
        return all((rotated & mask).bit_count() <= budget for mask, budget in budgets)

    for bits in combinations(range(ring.width), ring.distance):
        assert any(is_viable(bits, start) for start in range(ring.segments))


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(2, 2_048), (2, 12), (3, 100), (0, 1)]
)
def test_connected_components_match_brute_force_with_skewed_buckets(
    spark, distance, max_bucket
):
    rng = random.Random(distance)
    centers = [rng.getrandbits(64) for _ in range(3)] + [0]
    unsigned = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 4)))
        for center in centers
        for _ in range(250)
    }
    signed = {value - (value >> 63 << 64) for value in unsigned}
    fingerprints = corpus.make_dataframe(
        spark, [(value,) for value in signed], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints, distance, max_bucket).collect()
    assert label_connected_components(signed, edges) == cluster_fingerprints(
        dict(zip(signed, signed)), distance
    )


def test_groups_match_reference_for_edge_cases_long_texts_and_duplicates(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "TWO\twords",
        generate_text(1, 40_000),
        generate_text(1, 40_001),
    ]
    documents = corpus.with_conflicting_columns(
        corpus.make_documents(spark, texts), "fingerprint", "start"
    )
    actual = corpus.collect_by_id(near_duplicate_groups(documents.union(documents)))
    fingerprints = dict(enumerate(map(fingerprint_of, texts)))
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {
        doc_id: row["component_id"] for doc_id, row in actual.items()
    } == cluster_fingerprints(fingerprints)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 3_000)
    text_b = generate_text(2, 3_000)
    rows = [
        (9, text_a),
        (4, text_a),
        (4, text_a),
        (6, text_a + " end"),
        (7, text_b),
        (None, "no id"),
    ]
    documents = corpus.with_conflicting_columns(
        corpus.make_dataframe(spark, rows, corpus.TEXT_SCHEMA), "row"
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert set(corpus.collect_by_id(deduplicated)) == {4, 7, None}


def test_query_matches_pairwise_comparison(spark):
    rows = corpus.read_sample_rows("documents", "sf0.01")
    fingerprints = {row["doc_id"]: fingerprint_of(row["text"]) for row in rows}
    groups = cluster_fingerprints(fingerprints)
    actual = sorted(
        queries.near_duplicates(spark, corpus.get_sample_data_dir("sf0.01")).collect()
    )
    assert actual == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    )
    assert len(set(groups.values())) < len(fingerprints)
