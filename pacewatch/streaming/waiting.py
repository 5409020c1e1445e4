"""Join incoming sightings with pending sightings from earlier micro-batches.

Spark's stream-stream join reads, writes and later evicts every sighting in its state store, row
by row and on both sides. This module instead keeps pending sightings in a Parquet table next to
the job's checkpoint and runs a single batch join per micro-batch. Spark still tracks the
watermarks and counts late rows.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros

from pacewatch.detection.pairing import (
    PAIR_SIDE_SCHEMA,
    as_pair_sides,
    get_streaming_segments,
    pair_micro_batch,
)
from pacewatch.detection.sightings import PASS_KEY, filter_usable_sightings
from pacewatch.functions.times import add_micros
from pacewatch.session import union_all
from pacewatch.sources.scratch import staged
from pacewatch.sources.store import Store
from pacewatch.sources.tables import MicroBatchId, StoredTable
from pacewatch.streaming.jobs import StreamJob
from pacewatch.streaming.watermarks import (
    FeedStream,
    with_late_row_metrics,
    get_batch_watermark,
    union_with_watermarks,
)

_SIGHTING_COLUMNS = (*PASS_KEY, "speed_reading", "producer_id", "processing_time")


def get_pending_sightings_table(store: Store, job_name: str) -> StoredTable:
    """Return the job's state table of start and end sightings that may still be matched."""
    return store.table(f"{store.progress_id(job_name)}/waiting", PAIR_SIDE_SCHEMA)


def build_pairing_job(
    store: Store,
    job_name: str,
    feeds: Sequence[FeedStream],
    build_output: Callable[[DataFrame, DataFrame], DataFrame],
    write_batch: Callable[[DataFrame, MicroBatchId], object],
    *,
    end_feeds: Sequence[FeedStream] | None = None,
    how: str = "inner",
    segments: Collection[int] | None = None,
) -> StreamJob:
    """Build a job that joins start sightings from ``feeds`` to end sightings from ``end_feeds``.

    ``end_feeds`` defaults to ``feeds``. ``build_output`` receives a micro-batch's pairs and its
    sightings from ``feeds``, including late ones, and returns the rows passed to ``write_batch``.
    With ``how="left"``, unmatched starts are included in the pairs once they expire.
    """
    end_feeds = end_feeds or feeds
    all_feeds = list(dict.fromkeys([*feeds, *end_feeds]))
    streaming_segments, lookback_us = get_streaming_segments(
        store.cameras_in_force(), segments
    )
    pending_table = get_pending_sightings_table(store, job_name)

    def with_role_flags(feed: FeedStream) -> DataFrame:
        role_flags = {
            "may_start": lit(feed in feeds),
            "may_end": lit(feed in end_feeds),
        }
        return (
            filter_usable_sightings(feed.sightings)
            .select(*_SIGHTING_COLUMNS)
            .withColumns(role_flags)
        )

    @contextmanager
    def process_batch(
        batch_df: DataFrame, batch_id: MicroBatchId
    ) -> Iterator[DataFrame]:
        # The state table is committed last, so if it has this batch, the output is already written.
        if pending_table.holds(batch_id):
            yield batch_df.limit(0)
            return
        # Spark uses the previous batch's watermark to decide whether a row is late.
        prev_watermark, watermark = (
            get_batch_watermark(store, job_name, batch_id.number - lag)
            for lag in (1, 0)
        )
        on_time_df = batch_df.filter(col("event_time") > prev_watermark)
        expiry = add_micros(watermark, -lookback_us)
        incoming_df = as_pair_sides(on_time_df, streaming_segments)
        pending_df = pending_table.read()
        if how == "inner" and pending_table.version():
            pending_df = _filter_pairing_candidates(
                pending_df, on_time_df, watermark, lookback_us
            )
        pairs_df, next_pending_df = pair_micro_batch(
            pending_df, incoming_df, expiry, how
        )
        with staged(
            store.spark, build_output(pairs_df, batch_df.filter("may_start"))
        ) as output_df:
            yield output_df
        pending_table.rewrite(lambda _: next_pending_df, delivery=batch_id)
        pending_table.remove_own_leftovers(grace_seconds=0)

    watermarked_df = filter_usable_sightings(
        union_with_watermarks(store, job_name, all_feeds)
    )
    sightings_df = with_late_row_metrics(
        union_all(map(with_role_flags, all_feeds)), watermarked_df
    )
    return StreamJob(
        job_name,
        sightings_df,
        write_batch,
        waits_for_watermark=how == "left",
        step=process_batch,
    )


def _filter_pairing_candidates(
    pending_df: DataFrame, incoming_df: DataFrame, watermark: Column, lookback_us: int
) -> DataFrame:
    """Keep pending sightings that are unexpired or recent enough to match an incoming sighting.

    Few rows qualify after a large batch. Both predicates can be pushed down to Parquet, which
    skips the rest using column statistics.
    """
    behind_watermark_df = incoming_df.filter(col("event_time") < watermark)
    (earliest_us,) = behind_watermark_df.agg(
        unix_micros(coalesce(F.min("event_time"), watermark))
    ).first()
    is_recent = col("event_time") > timestamp_micros(lit(earliest_us - lookback_us))
    # A start ingested under earlier speed limits keeps its time bound, which may exceed the lookback.
    return pending_df.filter(is_recent | (col("min_travel_us") > lookback_us))
