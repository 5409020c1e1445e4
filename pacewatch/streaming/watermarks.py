"""Per-feed watermarks and end-of-input handling.

Spark's watermark starts at the Unix epoch and treats earlier rows as late, but a camera whose
clock has been reset reports such timestamps. Stateful operators therefore use event times shifted
forward by a fixed number of days, and ``unshift_event_time`` converts their results back.
"""

import json
from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    xxhash64,
)

from pacewatch.functions.times import DAY, add_micros
from pacewatch.functions.values import ColumnOrName
from pacewatch.session import union_all
from pacewatch.sources import files
from pacewatch.sources.store import Store

# Over 2,700 years. Shifting by whole days preserves window and time slot alignment.
_EVENT_TIME_SHIFT = 1_000_000 * DAY

# Sentinel timestamp in epoch microseconds, later than any shifted event time from the year 9999.
_END_OF_INPUT = _EVENT_TIME_SHIFT + 3_000_000 * DAY

_LATE_COUNTER_KEYS = 4_096


class FeedStream(NamedTuple):
    """A stream of sightings and its allowed lateness relative to its latest event time."""

    sightings: DataFrame
    allowance: timedelta


def union_without_watermark(feeds: Sequence[FeedStream]) -> DataFrame:
    """Union the feeds without a watermark, for operators that accept arbitrarily late rows."""
    return union_all(feed.sightings for feed in feeds)


def union_with_watermarks(
    store: Store, job_name: str, feeds: Sequence[FeedStream]
) -> DataFrame:
    """Union the streams returned by ``apply_feed_watermarks``."""
    return union_all(apply_feed_watermarks(store, job_name, feeds).values())


def apply_feed_watermarks(
    store: Store, job_name: str, feeds: Sequence[FeedStream]
) -> dict[FeedStream, DataFrame]:
    """Shift each feed's event time and apply a watermark based on its allowed lateness.

    The job uses the minimum watermark, so a faster feed cannot cause a slower one to drop rows.
    Watermarks advance only when rows arrive. To let the job finish, each feed is unioned with a
    sentinel row from ``signal_end_of_input``, which advances the watermark and is then dropped.
    Spark pushes filters below the watermark, so the sentinel must look like a valid sighting.
    """
    sentinel_time = timestamp_micros(lit(_END_OF_INPUT))
    sentinel_df = store.spark.readStream.text(
        _ensure_signal_dir(store, job_name)
    ).select(
        sentinel_time.alias("event_time"),
        lit("END").alias("car_plate"),
        lit(0).alias("camera_id"),
        lit(0.0).alias("speed_reading"),
    )

    def with_watermark(feed: FeedStream) -> DataFrame:
        timestamped_df = feed.sightings.filter(isnotnull("event_time"))
        shifted_df = timestamped_df.withColumn(
            "event_time", add_micros("event_time", _EVENT_TIME_SHIFT)
        )
        combined_df = shifted_df.unionByName(sentinel_df, allowMissingColumns=True)
        delay = f"{feed.allowance // timedelta(milliseconds=1)} milliseconds"
        return combined_df.withWatermark("event_time", delay).filter(
            col("event_time") < sentinel_time
        )

    return {feed: with_watermark(feed) for feed in dict.fromkeys(feeds)}


def unshift_event_time(shifted_time: ColumnOrName) -> Column:
    """Convert a shifted timestamp back to the original event time."""
    return add_micros(shifted_time, -_EVENT_TIME_SHIFT)


def get_checkpoint_path(store: Store, job_name: str) -> str:
    """Return the job's streaming checkpoint location."""
    return f"{store.progress_path(job_name)}/checkpoint"


def get_batch_watermark(store: Store, job_name: str, batch_number: int) -> Column:
    """Return the unshifted watermark at the start of a micro-batch.

    A negative ``batch_number`` gives a timestamp in the distant past. Spark writes the watermark
    to the offset log before the batch runs, so a replayed batch reads the same value.
    """
    watermark_ms = 0
    if batch_number >= 0:
        offset_log = files.read_text(
            store.spark,
            f"{get_checkpoint_path(store, job_name)}/offsets/{batch_number}",
        )
        watermark_ms = json.loads(offset_log.splitlines()[1])["batchWatermarkMs"]
    return unshift_event_time(timestamp_millis(lit(watermark_ms)))


def with_late_row_metrics(result_df: DataFrame, sightings_df: DataFrame) -> DataFrame:
    """Add an empty branch to ``result_df`` that counts each late ``sightings_df`` row exactly once.

    Spark counts late rows only in stateful operators, so the branch deduplicates the sightings on
    a small, fixed set of keys. It emits no rows and exists only for its metrics.
    """
    dedup_key = pmod(xxhash64("car_plate", "event_time"), _LATE_COUNTER_KEYS).alias(
        "key"
    )
    deduplicated_df = sightings_df.select(dedup_key, "event_time").dropDuplicates(
        ["key"]
    )
    empty_df = deduplicated_df.filter(
        unix_micros("event_time") > _END_OF_INPUT
    ).select()
    return result_df.unionByName(empty_df, allowMissingColumns=True)


def signal_end_of_input(store: Store, job_name: str) -> None:
    """Signal that no more sightings will arrive after the job's next micro-batch."""
    path = f"{_ensure_signal_dir(store, job_name)}/end"
    if not files.exists(store.spark, path):
        files.create_text_file_atomically(store.spark, path, "end\n")


def _ensure_signal_dir(store: Store, job_name: str) -> str:
    return files.ensure_dir(store.spark, f"{store.progress_path(job_name)}/signal")
