"""Tests comparing generic operators with plain Python, using keys that span many buckets."""

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat, lit, sort_array, when

from pacewatch.functions.times import SECOND, time_bucket
from pacewatch.operators import ordered, quantiles, sizing
from pacewatch.operators.bloom import build_bloom_filter, apply_bloom_filter
from pacewatch.operators.components import connected_components
from pacewatch.operators.edits import one_edit_pairs
from pacewatch.operators.pacing import throttle_events, trailing_counts
from pacewatch.operators.sessions import aggregate_sessions, merge_intervals
from pacewatch.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from pacewatch.sources.snapshot import read_table
from tests.builders import time_at, table
from tests.comparison import assert_same_rows

# Event times in seconds: a hot key spanning several buckets, a sparse key and a single-event key.
SECONDS_BY_KEY = {
    "hot": [*range(-700, 1300), 1301, 1799, 1800, 2399, 2401, 2999, 3000, 3001],
    "sparse": sorted(random.Random(0).sample(range(-3000, 3000), 900)),
    "lone": [600],
}


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        (key, time_at(second), second)
        for key, seconds in SECONDS_BY_KEY.items()
        for second in seconds
    ]
    return table(spark, build_schema(key=STRING, time=TIMESTAMP, second=LONG), rows)


def test_adjacent_rows_cross_bucket_boundaries_and_skip_empty_buckets(events):
    bucket = time_bucket("time", 10 * SECOND)
    adjacent_df = ordered.with_adjacent_rows(
        events, ["key"], ["time"], bucket, ["second"]
    )
    expected = [
        (key, *triple)
        for key, seconds in SECONDS_BY_KEY.items()
        for triple in zip([None, *seconds], seconds, [*seconds[1:], None])
    ]
    actual = adjacent_df.select(
        "key", "previous.second", "second", "following.second"
    ).toDF(*"abcd")
    assert_same_rows(actual, expected)


def test_running_aggregates_cross_bucket_boundaries(events):
    multiple_of_three = when(col("second") % 3 == 0, col("second"))
    actual = ordered.with_running_aggregates(
        events,
        ["key"],
        ["time"],
        time_bucket("time", 10 * SECOND),
        before=ordered.sum_before("second"),
        overall=ordered.sum_overall("second"),
        last_third=ordered.max_before(multiple_of_three),
        next_third=ordered.min_after(multiple_of_three),
    )
    expected = [
        (
            key,
            second,
            sum(seconds[:index]),
            sum(seconds),
            max((other for other in seconds[:index] if other % 3 == 0), default=None),
            min(
                (other for other in seconds[index + 1 :] if other % 3 == 0),
                default=None,
            ),
        )
        for key, seconds in SECONDS_BY_KEY.items()
        for index, second in enumerate(seconds)
    ]
    assert_same_rows(actual.drop("time"), expected)


@pytest.mark.parametrize("gap", [1, 2])
def test_sessions_span_multiple_buckets(events, gap):
    sessions = []
    for key, seconds in SECONDS_BY_KEY.items():
        for previous, second in itertools.pairwise([-math.inf, *seconds]):
            if second - previous > gap:
                sessions.append((key, time_at(second), []))
            sessions[-1][2].append(second)
    sorted_seconds = sort_array(collect_list("second"))
    actual = aggregate_sessions(events, ["key"], "time", gap * SECOND, sorted_seconds)
    assert_same_rows(
        actual, [(key, start, tuple(seconds)) for key, start, seconds in sessions]
    )


def test_merges_nested_and_nearby_intervals(spark):
    intervals = [
        (0, 100),
        (20, 21),
        (60, 61),
        (110, 110),
        (120.000001, 125),
        (129, 130),
    ]
    schema = build_schema(
        key=STRING, span_start=TIMESTAMP, span_end=TIMESTAMP, size=LONG
    )
    intervals_df = table(
        spark,
        schema,
        [("k", time_at(start), time_at(end), 1) for start, end in intervals],
    )
    merged = merge_intervals(intervals_df, ["key"], 10 * SECOND, size=F.sum)
    assert_same_rows(
        merged,
        [
            ("k", time_at(0), time_at(110), 4),
            ("k", time_at(120.000001), time_at(130), 2),
        ],
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(1)
    edge_values = [5e-324, 7.0, 7.0, 1e300]
    groups = {
        size: [
            rng.choice([*edge_values, *[rng.uniform(6, 8)] * 6]) for _ in range(size)
        ]
        for size in (1, 2, 3, 20, 100, 501)
    }
    rows = [(size, value) for size, values in groups.items() for value in values]
    ranked = quantiles.ranked_values(
        table(spark, build_schema(size=LONG, x=DOUBLE), rows), ["size"], col("x")
    )
    actual = ranked.groupBy("size").agg(quantiles.median(), quantiles.percentile(85))
    expected = [
        (size, statistics.median(values), sorted(values)[-(-size * 85 // 100) - 1])
        for size, values in groups.items()
    ]
    assert_same_rows(actual, expected)


def test_trailing_counts_use_inclusive_window_bounds(events):
    expected = [
        (key, second, sum(second - 25 <= other <= second for other in seconds))
        for key, seconds in SECONDS_BY_KEY.items()
        for second in seconds
    ]
    assert_same_rows(
        trailing_counts(events, "key", "time", 25 * SECOND).drop("time"), expected
    )


@pytest.mark.parametrize("max_per_task", [10_000, 500], ids=["walking", "doubling"])
def test_throttle_interval_starts_at_last_retained_event(events, max_per_task):
    expected = []
    for key, seconds in SECONDS_BY_KEY.items():
        retained_seconds = seconds[:1]
        for second in seconds:
            if second >= retained_seconds[-1] + 450:
                retained_seconds.append(second)
        expected += [
            (key, second, row_number)
            for row_number, second in enumerate(retained_seconds, start=1)
        ]
    actual = throttle_events(events, "key", "time", 450 * SECOND, max_per_task)
    assert_same_rows(actual.drop("time"), expected)


@pytest.mark.parametrize(
    "links_per_batch", [1, 10_000], ids=["small chunks", "large chunks"]
)
def test_connected_components_of_path_star_cycle_and_self_loop(spark, links_per_batch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", links_per_batch)
    path = range(400)
    star = range(1000, 1300)
    cycle = range(2000, 2005)
    edges = [
        *itertools.pairwise(path),
        *((star[0], leaf) for leaf in star),
        (3000, 3000),
    ]
    edges += [*itertools.pairwise(cycle), (cycle[-1], cycle[0])] * 2
    random.Random(0).shuffle(edges)
    components = connected_components(
        table(session, build_schema(a=LONG, b=LONG), edges)
    )
    node_groups = (
        components.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .drop("component")
    )
    assert_same_rows(
        node_groups, [(tuple(nodes),) for nodes in (path, star, cycle, [3000])]
    )


def test_one_edit_pairs_match_brute_force(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("ab😀", repeat=length)
    ]

    def get_deletion_variants(text):
        return {text[:index] + text[index + 1 :] for index in range(len(text))}

    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return a in get_deletion_variants(b) or b in get_deletion_variants(a)

    texts_df = table(spark, build_schema(a=STRING), [(text,) for text in texts])
    expected = [
        pair for pair in itertools.product(texts, texts) if is_one_edit_apart(*pair)
    ]
    assert_same_rows(one_edit_pairs(texts_df, texts_df.toDF("b"), "a", "b"), expected)


def test_one_edit_pairs_avoid_broadcast_join_for_small_source_file(
    spark, tmp_path, capsys
):
    spark.range(1000).select(F.hex("id").alias("a")).write.parquet(f"{tmp_path}/texts")
    texts_df = spark.read.parquet(f"{tmp_path}/texts")
    one_edit_pairs(texts_df, texts_df.toDF("b"), "a", "b").explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


def test_sharded_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).select("id", concat(lit("K"), "id").alias("key"))
    bloom_filter = build_bloom_filter(keys_df.filter("id < 20000").select("key"))
    filtered_df = apply_bloom_filter(keys_df, "key", bloom_filter)
    assert bloom_filter.count() > 10
    assert filtered_df.filter("id < 20000").count() == 20_000
    assert filtered_df.filter("id >= 20000").count() <= 20


def test_broadcasts_only_tables_within_size_limit(spark, snapshots, monkeypatch):
    cameras_df = read_table(spark, snapshots["small"], "cameras")
    large_df = spark.range(10**9)
    assert sizing.broadcast_if_small(cameras_df) is not cameras_df
    assert sizing.broadcast_if_small(large_df) is large_df
    monkeypatch.setattr(sizing, "MAX_BROADCAST_BYTES", 100)
    assert sizing.broadcast_if_small(cameras_df) is cameras_df


def test_collect_small_raises_when_row_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 2 feeds"):
        sizing.collect_small(spark.range(3), "feeds", max_rows=2)
