"""Near-duplicate detection with SimHash fingerprints and pigeonring filtering.

Based on Charikar (STOC 2002), and Qin and Xiao, "Pigeonring" (VLDB 2018). The bits are split into
a ring of m segments. If two fingerprints differ in at most d bits, there is a starting segment
from which every chain of n consecutive segments has at most n * d / m differing bits. With
m = 2d + 1 the first two segments of that chain are equal, so they serve as the bucket key. The
longer chains then prune a bucket's candidate pairs before the full Hamming distance check.

Oversized buckets are split rather than truncated. Their members share the key, so the remaining
bits form a smaller ring that is searched in the same way, until every bucket is small enough.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode_outer,
    get,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    when,
    xxhash64,
)

from pacewatch.llm.expressions import split_lowercase_words, window_starts
from pacewatch.llm.workers import configure_workers
from pacewatch.operators.components import connected_components, label_components
from pacewatch.operators.ordered import first_per_group
from pacewatch.operators.sizing import materialise_lookup_table, with_group_totals
from pacewatch.session import union_all
from pacewatch.sources.scratch import materialize_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET = 2_048

_BITS = 64


class Ring(NamedTuple):
    """A ring of the lowest ``width`` bits, segmented for a Hamming search up to ``distance``."""

    width: int
    distance: int

    @property
    def segments(self) -> int:
        """The minimum number of segments for which a two-segment chain must match exactly."""
        return 2 * self.distance + 1

    @property
    def key_bits(self) -> int:
        """The number of bits guaranteed to match at the start of a viable chain."""
        return min(self.width, self.cut(2))

    def cut(self, segment: int) -> int:
        """Return the bit offset of a segment, without wrapping around the ring."""
        return segment * self.width // self.segments

    def inner(self) -> "Ring":
        """Return the ring of the bits that remain after removing the bucket key."""
        return Ring(self.width - self.key_bits, self.distance)

    def budgets(self, start: int) -> list[tuple[int, int]]:
        """Return (bit mask, max distance) for each chain from ``start`` longer than the key."""
        return [
            (
                2 ** (self.cut(start + n) - self.cut(start)) - 1,
                n * self.distance // self.segments,
            )
            for n in range(3, self.segments)
        ]


def simhash(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each ``doc_id`` with the 64-bit ``fingerprint`` of its ``text``.

    Words are split on ASCII whitespace, and A to Z are lowercased. A bit is set if it is set in
    the XXH64 hashes of over half the shingles, including duplicates. Text shorter than a shingle
    forms one shingle, and null or blank text gives zero. Rows that share a ``doc_id``, including
    null, are aggregated together, so exact copies of a document do not change its fingerprint.
    """
    n_words, start = size("words"), col("start")
    shingle = concat_ws(" ", *(get("words", start + i) for i in range(shingle_words)))
    hashes = (
        documents.select("doc_id", split_lowercase_words("text").alias("words"))
        .select(
            "*", explode_outer(window_starts(n_words, shingle_words)).alias("start")
        )
        .select(
            "doc_id", when(n_words > 0, xxhash64(shingle)).otherwise(0).alias("hash")
        )
    )
    # Each sum packs the counters for two bit positions, one in each half of a long.
    half = _BITS // 2
    packed_sums = [
        F.sum(shiftright("hash", bit).bitwiseAND(2**half + 1)).alias(f"votes_{bit}")
        for bit in range(half)
    ]
    votes = [col(f"votes_{bit}").bitwiseAND(2**half - 1) for bit in range(half)]
    votes += [shiftright(f"votes_{bit}", half) for bit in range(half)]
    fingerprint = aggregate(
        array(*reversed(votes)),
        lit(0).cast("long"),
        lambda acc, count: shiftleft(acc, 1).bitwiseOR(
            (2 * count > col("total")).cast("long")
        ),
    )
    vote_counts = hashes.groupBy("doc_id").agg(
        F.count("*").alias("total"), *packed_sums
    )
    return vote_counts.select("doc_id", fingerprint.alias("fingerprint"))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return edges ``(a, b)`` connecting distinct ``fingerprint`` values into near-duplicate groups.

    Only spanning edges are returned; they give the same components as all pairs within
    ``max_distance``. Buckets larger than ``max_bucket`` are split, which does not change the groups.
    """
    if not 0 <= max_distance < _BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {_BITS // 2 - 1}")
    configure_workers(fingerprints.sparkSession)
    ring = Ring(_BITS, max_distance)
    small_buckets = []
    pending = fingerprints.select(
        "fingerprint", lit(0).alias("bucket"), col("fingerprint").alias("bits")
    )
    while True:
        entries = _expand_rotations(pending, ring)
        sizes = entries.groupBy("bucket").count()
        oversized = materialise_lookup_table(
            sizes.filter(col("count") > max_bucket).select("bucket")
        )
        if ring.inner().key_bits == 0 or oversized.isEmpty():
            break
        small_buckets.append(entries.join(oversized, "bucket", "left_anti"))
        pending = entries.join(oversized, "bucket", "left_semi").select(
            "fingerprint",
            "bucket",
            shiftrightunsigned("bits", ring.key_bits).alias("bits"),
        )
        ring = ring.inner()
        pending = materialize_to_parquet(pending, "crowded-buckets")

    return (
        union_all([*small_buckets, entries])
        .groupBy("width", "start", "bucket")
        .agg(collect_list(struct("bits", "fingerprint")).alias("members"))
        .filter(size("members") > 1)
        .mapInArrow(
            partial(_find_spanning_edges, distance=max_distance), "a long, b long"
        )
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return the ``simhash`` rows with each group's smallest ``doc_id`` as ``component_id``.

    Groups are the connected components of fingerprints that differ in at most ``max_distance``
    bits. Fingerprints are deduplicated first, so exact duplicates add no search cost. Texts
    without words all have fingerprint zero.
    """
    fingerprints = materialize_to_parquet(
        simhash(documents, shingle_words), "fingerprints"
    )
    deduplicated = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct = materialize_to_parquet(deduplicated, "distinct-fingerprints")
    edges = materialize_to_parquet(
        link_fingerprints(distinct, max_distance, max_bucket), "fingerprint-links"
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    duplicates = (
        distinct.join(components, "fingerprint", "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    labelled = with_group_totals(
        duplicates, ["component"], F.min("first_id").alias("component_id")
    )
    component_ids = materialise_lookup_table(
        labelled.select("fingerprint", "component_id")
    )
    return fingerprints.join(component_ids, "fingerprint", "left").select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the ``near_duplicate_groups``.

    Ties on ``doc_id`` are broken by ascending text. Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(documents, **options)
    ids_to_drop = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    retained = documents.join(
        materialise_lookup_table(ids_to_drop), "doc_id", "left_anti"
    ).select(documents["*"])
    id_counts = documents.filter(col("doc_id").isNotNull()).groupBy("doc_id").count()
    duplicate_ids = materialise_lookup_table(
        id_counts.filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return retained
    rows = retained.select("doc_id", struct("*").alias("row"))
    first_rows = first_per_group(
        rows.join(duplicate_ids, "doc_id", "left_semi"), ["doc_id"], ["row.text"]
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .union(first_rows)
        .select("row.*")
    )


def _expand_rotations(df: DataFrame, ring: Ring) -> DataFrame:
    """Emit each row once per ``start`` segment, with ``bits`` rotated to it and a new ``bucket``."""
    rotations = [
        _rotate_right(col("bits"), ring.cut(start), ring.width)
        for start in range(ring.segments)
    ]
    key = shiftleft("bits", _BITS - ring.key_bits)
    return df.select(
        "fingerprint", "bucket", posexplode(array(*rotations)).alias("start", "bits")
    ).withColumns(
        {"bucket": xxhash64("bucket", "start", key), "width": lit(ring.width)}
    )


def _rotate_right(bits: Column, shift: int, width: int) -> Column:
    if shift == 0:
        return bits
    wrapped = shiftrightunsigned(shiftleft(bits, _BITS - shift), _BITS - width)
    return shiftrightunsigned(bits, shift).bitwiseOR(wrapped)


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = batch["width"].to_numpy()
        starts = batch["start"].to_numpy()
        for width, start in set(zip(widths.tolist(), starts.tolist())):
            buckets = batch["members"].filter((widths == width) & (starts == start))
            bits, fingerprints = (
                column.to_numpy() for column in buckets.flatten().flatten()
            )
            bucket_sizes = buckets.value_lengths().to_numpy()
            thresholds = Ring(width, distance).budgets(start)
            matches = [np.empty((2, 0), np.int64)]
            for pairs in _iter_candidate_pairs(
                bits.view(np.uint64), bucket_sizes, thresholds
            ):
                diff_bits = reduce(np.bitwise_xor, fingerprints.view(np.uint64)[pairs])
                matches.append(pairs[:, np.bitwise_count(diff_bits) <= distance])
            roots = fingerprints[
                label_components(*np.hstack(matches), len(fingerprints))
            ]
            yield pa.record_batch({"a": fingerprints, "b": roots}).filter(
                fingerprints != roots
            )


def _iter_candidate_pairs(
    bits: np.ndarray, bucket_sizes: np.ndarray, thresholds: list[tuple[int, int]]
) -> Iterator[np.ndarray]:
    """Yield index pairs from the same bucket that meet every chain's distance threshold."""
    bucket_ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    active = np.arange(len(bits))
    for gap in range(1, bucket_sizes.max()):
        left = active = active[active + gap < bucket_ends[active]]
        for mask, threshold in thresholds:
            left = left[
                np.bitwise_count((bits[left] ^ bits[left + gap]) & mask) <= threshold
            ]
        yield np.stack([left, left + gap])
