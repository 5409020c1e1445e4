"""Per-key sessionisation: a new session starts after more than ``gap`` microseconds of inactivity."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lag, unix_micros, when

from pacewatch.functions.times import elapsed_micros, time_bucket
from pacewatch.functions.values import floor_to
from pacewatch.operators.sizing import materialise_lookup_table

# Block width for aggregate_sessions, in gaps. Wide enough that few sessions cross a boundary.
GAPS_PER_BLOCK = 600


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    gap: int,
    **measures: Callable[[str], Column]
) -> DataFrame:
    """Merge each key's intervals into sessions where they overlap or are at most ``gap`` apart.

    Both the input intervals and the returned sessions run from ``span_start`` to ``span_end``.
    ``measures`` maps additional columns to an aggregate function that can be reapplied to its own
    partial results, such as sum or max.

    Intervals that start in the same ``gap``-wide bucket always share a session, so they are
    pre-aggregated before the shuffle. The window then sees at most one row per bucket, even for
    hot keys. This suits gaps of minutes or more; for shorter gaps use ``aggregate_sessions``.
    """
    measures = {"span_start": F.min, "span_end": F.max, **measures}
    agg_exprs = [aggregate(name).alias(name) for name, aggregate in measures.items()]
    buckets = intervals.groupBy(
        *keys, time_bucket("span_start", gap).alias("_slot")
    ).agg(*agg_exprs)

    key_window = Window.partitionBy(*keys).orderBy("span_start")
    max_previous_end = F.max("span_end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        buckets.withColumn(
            "_opens", elapsed_micros(max_previous_end, "span_start") > gap
        )
        .withColumn("_session", count_if("_opens").over(running_window))
        .groupBy(*keys, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )


def aggregate_sessions(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: int, *aggregates: Column
) -> DataFrame:
    """Return one row per session with its keys, ``session_start`` and ``aggregates``.

    Sessions are identified within time blocks, and nearly all are aggregated within their block.
    Only blocks that share a session with an adjacent block need a second shuffle.
    """
    block_keys = [*keys, "_block"]
    linked_blocks = materialise_lookup_table(
        _find_blocks_with_shared_sessions(df, keys, time_col, gap)
    )
    df = df.withColumn("_block", time_bucket(time_col, gap * GAPS_PER_BLOCK))
    isolated_df, linked_df = (
        _with_session_start(
            df.join(linked_blocks, block_keys, join_type), block_keys, time_col, gap
        )
        for join_type in ("left_anti", "left_semi")
    )
    local_sessions = (
        isolated_df.groupBy(*block_keys, "session_start")
        .agg(*aggregates)
        .drop("_block")
    )
    cross_block_groups = _with_global_session_start(
        linked_df, keys, time_col, gap
    ).groupBy(*keys, "session_start")
    return local_sessions.unionByName(cross_block_groups.agg(*aggregates))


def _find_blocks_with_shared_sessions(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: int
) -> DataFrame:
    """Find adjacent blocks that share a session, using only rows within ``gap`` of a boundary."""
    block_width = gap * GAPS_PER_BLOCK
    micros = unix_micros(time_col)
    boundary = floor_to(micros + gap, block_width)
    boundary_gap = F.min(when(micros >= boundary, micros)) - F.max(
        when(micros < boundary, micros)
    )
    return (
        df.filter(micros < boundary + gap)
        .groupBy(*keys, boundary.alias("_edge"))
        .agg(boundary_gap.alias("_pause"))
        .filter(col("_pause") <= gap)
        .select(
            *keys, explode(array(col("_edge") - block_width, "_edge")).alias("_block")
        )
    )


def _with_session_start(
    df: DataFrame, block_keys: Sequence[str], time_col: str, gap: int
) -> DataFrame:
    block_window = Window.partitionBy(*block_keys).orderBy(time_col)
    continues_session = (
        elapsed_micros(lag(time_col).over(block_window), time_col) <= gap
    )
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    with_starts = df.withColumn(
        "_opening", when(continues_session, None).otherwise(col(time_col))
    )
    return with_starts.withColumn(
        "session_start", F.max("_opening").over(running_window)
    )


def _with_global_session_start(
    df: DataFrame, keys: Sequence[str], time_col: str, gap: int
) -> DataFrame:
    """Propagate each session's original ``session_start`` across all the blocks it spans."""
    block_keys = [*keys, "_block"]
    key_window = Window.partitionBy(*keys).orderBy("_block")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    spans_whole_block = col("_continues") & (col("_last_start") == col("_first"))
    new_session_start = when(spans_whole_block, None).otherwise(col("_last_start"))
    blocks = (
        df.groupBy(*block_keys)
        .agg(
            F.min(time_col).alias("_first"),
            F.max(time_col).alias("_last"),
            F.max("session_start").alias("_last_start"),
        )
        .withColumn(
            "_continues", elapsed_micros(lag("_last").over(key_window), "_first") <= gap
        )
        .withColumn("_inherited", F.max(new_session_start).over(preceding_window))
    )
    inherits_start = col("_continues") & (col("session_start") == col("_first"))
    global_start = when(inherits_start, col("_inherited")).otherwise(
        col("session_start")
    )
    return df.join(blocks, block_keys).withColumn("session_start", global_start)
