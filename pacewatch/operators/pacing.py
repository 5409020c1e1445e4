"""Per-key rolling event counts and throttling to a minimum interval.

Events must be unique on ``key_col`` and ``time_col``. Durations are in microseconds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    lit,
    posexplode,
    sort_array,
    timestamp_micros,
    unix_micros,
    when,
)

from pacewatch.functions.times import time_bucket
from pacewatch.functions.values import floor_to
from pacewatch.operators.ordered import min_after, with_running_aggregates
from pacewatch.sources.scratch import checkpoint_reliably

# Maximum number of events per key to scan sequentially in a single task.
MAX_EVENTS_PER_TASK = 1_000_000


def trailing_counts(
    events: DataFrame, key_col: str, time_col: str, lookback: int
) -> DataFrame:
    """Add ``trailing_count``: the key's event count over the preceding ``lookback``, inclusive.

    Each event's count is computed within its own time bucket. Events in the lookback period
    before a bucket are replicated into it.
    """
    bucket_width = 4 * lookback
    micros = unix_micros(time_col)
    buckets = array_distinct(
        array(floor_to(micros, bucket_width), floor_to(micros + lookback, bucket_width))
    )
    bucket_window = Window.partitionBy(key_col, "_slot").orderBy("_micros")
    # Two expanding frames take one pass each, whereas a sliding frame is recomputed for every row.
    running_count = count("*").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_count = count("*").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, -lookback - 1)
    )
    return (
        events.select("*", micros.alias("_micros"), explode(buckets).alias("_slot"))
        .withColumn("trailing_count", running_count - expired_count)
        .filter(col("_slot") == time_bucket(time_col, bucket_width))
        .select(*events.columns, "trailing_count")
    )


def throttle_events(
    events: DataFrame,
    key_col: str,
    time_col: str,
    min_interval: int,
    max_per_task: int = MAX_EVENTS_PER_TASK,
) -> DataFrame:
    """Keep each key's first event, then each event at least ``min_interval`` after the last kept.

    ``ordinal`` numbers the retained events per key from 1. Each decision depends on the previous
    one, so keys are normally scanned sequentially. Hot keys with more than ``max_per_task``
    events use pointer doubling, which gives the same result.
    """
    events = checkpoint_reliably(events)
    event_times = events.select(
        col(key_col).alias("key"), unix_micros(time_col).alias("at")
    )
    hot_keys = checkpoint_reliably(
        event_times.groupBy("key").count().filter(col("count") > max_per_task)
    )
    if hot_keys.isEmpty():
        retained = _throttle_by_scan(event_times, min_interval)
    else:
        retained = _throttle_by_scan(
            event_times.join(hot_keys, "key", "left_anti"), min_interval
        ).unionByName(
            _throttle_by_pointer_doubling(
                event_times.join(hot_keys, "key", "left_semi"), min_interval
            )
        )
    retained = retained.select(
        col("key").alias(key_col), timestamp_micros("at").alias(time_col), "ordinal"
    )
    return events.join(retained, [key_col, time_col])


def _throttle_by_scan(events: DataFrame, min_interval: int) -> DataFrame:
    def append_if_eligible(acc: Column, event_time: Column) -> Column:
        is_eligible = event_time >= element_at(acc, -1) + min_interval
        return when(is_eligible, concat(acc, array(event_time))).otherwise(acc)

    times_by_key = events.groupBy("key").agg(
        sort_array(collect_list("at")).alias("times")
    )
    retained_times = aggregate("times", F.slice("times", 1, 1), append_if_eligible)
    return times_by_key.select(
        "key", posexplode(retained_times).alias("index", "at")
    ).select("key", "at", (col("index") + 1).cast("bigint").alias("ordinal"))


def _throttle_by_pointer_doubling(events: DataFrame, min_interval: int) -> DataFrame:
    """Follow next-eligible pointers from each key's first event, doubling the stride each step."""
    retained = events.groupBy("key").agg(F.min("at").alias("at"))
    retained = checkpoint_reliably(
        retained.withColumn("ordinal", lit(1).cast("bigint"))
    )
    pointers = checkpoint_reliably(_find_next_eligible_events(events, min_interval))
    stride = 1
    while True:
        reached = retained.join(pointers, ["key", "at"]).select(
            "key", col("target").alias("at"), (col("ordinal") + stride).alias("ordinal")
        )
        reached = checkpoint_reliably(reached)
        if reached.isEmpty():
            return retained
        retained = retained.unionByName(reached)
        first_hop = pointers.toDF("key", "at", "via")
        second_hop = pointers.toDF("key", "via", "target")
        pointers = checkpoint_reliably(
            first_hop.join(second_hop, ["key", "via"]).select("key", "at", "target")
        )
        stride *= 2


def _find_next_eligible_events(events: DataFrame, min_interval: int) -> DataFrame:
    """Map each event to its ``target``: the key's first event at least ``min_interval`` later."""
    # Forward as-of join: each probe is placed at the earliest eligible time and sorts before an
    # event with the same timestamp.
    probes = events.select("key", "at", (col("at") + min_interval).alias("when"))
    candidates = events.select("key", col("at").alias("when"), col("at").alias("event"))
    timeline = probes.unionByName(candidates, allowMissingColumns=True)
    block = floor_to("when", max(min_interval // 8, 1))
    matched = with_running_aggregates(
        timeline, ["key"], ["when", "event"], block, target=min_after("event")
    )
    return matched.select("key", "at", "target").dropna()
