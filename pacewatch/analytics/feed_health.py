"""Feed health reports covering missing messages and late-arriving sightings.

A feed's batches arrive in ascending ``batch_id`` order. A sighting's *lag* is how far it trails
the maximum event time of the feed's earlier batches, on which the watermark is based.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    when,
)

from pacewatch.detection.pairing import filter_paired_rows
from pacewatch.detection.sightings import PASS_KEY, filter_usable_sightings
from pacewatch.functions.times import SECOND, elapsed_micros
from pacewatch.functions.values import floor_to
from pacewatch.operators.ordered import (
    max_before,
    sum_overall,
    with_adjacent_rows,
    with_running_aggregates,
)
from pacewatch.operators.sizing import materialise_lookup_table

CANDIDATE_WATERMARK_DELAYS_S = (5, 60, 660, 1860, 3600, 21600)

OFFSETS_PER_BLOCK = 1 << 18
BATCHES_PER_BLOCK = 1 << 14

_BATCH_KEY = ["producer_id", "batch_id"]


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between consecutive messages in each topic partition."""
    partition_key = ["topic", "msg_partition"]
    with_neighbours = with_adjacent_rows(
        messages.select(*partition_key, "msg_offset", "broker_time"),
        partition_key,
        ["msg_offset"],
        floor_to("msg_offset", OFFSETS_PER_BLOCK),
        carry=["broker_time"],
    )
    first_missing = col("previous.msg_offset") + 1
    last_missing = col("msg_offset") - 1
    return with_neighbours.filter(first_missing < col("msg_offset")).select(
        *partition_key,
        first_missing.alias("first_missing"),
        last_missing.alias("last_missing"),
        (last_missing - first_missing + 1).alias("missing_count"),
        col("previous.broker_time").alias("time_before"),
        col("broker_time").alias("time_after"),
    )


def summarize_lateness(sightings: DataFrame) -> DataFrame:
    """Report each feed's lagging row count and maximum lag (the watermark delay it needs)."""
    with_lag = _with_lag(sightings.filter(_has_lag_fields()))
    return with_lag.groupBy("producer_id").agg(
        count("*").alias("row_count"),
        F.max("batch_count").alias("batch_count"),
        count_if(col("lag_us") > 0).alias("lagging_rows"),
        F.max("lag_us").alias("max_lag_us"),
    )


def evaluate_watermark_delays(
    sightings: DataFrame,
    cameras: DataFrame,
    delays_s: Sequence[int] = CANDIDATE_WATERMARK_DELAYS_S,
) -> DataFrame:
    """Count late sightings per feed and candidate watermark delay, and how many are in a pair."""
    reached_delays = [
        when(col("lag_us") >= delay_s * SECOND, delay_s) for delay_s in delays_s
    ]
    bucketed = _with_lag(sightings).withColumn(
        "reached_s", greatest(lit(-1), *reached_delays)
    )
    bucket_key = ["producer_id", "reached_s"]
    total_counts = (
        bucketed.filter(_has_lag_fields())
        .groupBy(*bucket_key)
        .agg(count("*").alias("rows"))
    )
    pass_counts = (
        filter_usable_sightings(bucketed).groupBy(*PASS_KEY, *bucket_key).count()
    )
    paired_counts = (
        filter_paired_rows(pass_counts, cameras)
        .groupBy(*bucket_key)
        .agg(F.sum("count").alias("evidence"))
    )

    def sum_if_late(col_name: str) -> Column:
        is_late = col("reached_s") >= col("allowance_s")
        return coalesce(F.sum(when(is_late, col(col_name))), lit(0))

    return (
        total_counts.unionByName(
            paired_counts.filter(col("reached_s") > 0), allowMissingColumns=True
        )
        .withColumn("allowance_s", explode(lit(list(delays_s))))
        .groupBy("producer_id", "allowance_s")
        .agg(
            sum_if_late("rows").alias("late_rows"),
            (sum_if_late("rows") / F.sum("rows")).alias("late_share"),
            sum_if_late("evidence").alias("late_evidence_rows"),
        )
    )


def _has_lag_fields() -> Column:
    return isnotnull("producer_id") & isnotnull("batch_id") & isnotnull("event_time")


def _with_lag(sightings: DataFrame) -> DataFrame:
    """Add the feed's ``batch_count`` and each row's ``lag_us`` (zero for rows without a feed)."""
    max_event_time = F.max("event_time").alias("newest")
    batches = with_running_aggregates(
        sightings.filter(_has_lag_fields()).groupBy(*_BATCH_KEY).agg(max_event_time),
        ["producer_id"],
        ["batch_id"],
        floor_to("batch_id", BATCHES_PER_BLOCK),
        newest_before=max_before("newest"),
        batch_count=sum_overall(lit(1)),
    )
    lag = greatest(elapsed_micros("event_time", "newest_before"), lit(0))
    return sightings.join(
        materialise_lookup_table(batches), _BATCH_KEY, "left"
    ).withColumn("lag_us", lag)
