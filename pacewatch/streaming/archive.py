"""Archive the live feeds in a typed table from which the ledger can be rebuilt."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from pacewatch.functions.times import utc_day
from pacewatch.schemas import DATE, SIGHTING_SCHEMA, build_schema
from pacewatch.sources.store import Store
from pacewatch.sources.tables import MicroBatchId, StoredTable
from pacewatch.streaming.jobs import StreamJob
from pacewatch.streaming.repeats import find_existing_keys
from pacewatch.streaming.watermarks import FeedStream, union_without_watermark

# Sightings that match on these columns are duplicates, regardless of their event IDs.
SIGHTING_DEDUP_KEYS = ["car_plate", "camera_id", "event_time", "speed_reading"]


def get_sighting_archive(store: Store) -> StoredTable:
    """Return the table of deduplicated sightings, partitioned by ``event_date``."""
    return store.table(
        "sighting_archive", build_schema(SIGHTING_SCHEMA, event_date=DATE), "event_date"
    )


def archive_job(store: Store, feeds: Sequence[FeedStream]) -> StreamJob:
    """Build a job that appends sightings not yet in the archive.

    Each batch is deduplicated against the date partitions it touches rather than streaming state,
    so a resend is detected after any delay and no watermark has to drop late data.
    """
    archive = get_sighting_archive(store)
    provenance = struct(
        *(name for name in SIGHTING_SCHEMA.names if name not in SIGHTING_DEDUP_KEYS)
    )

    def write_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        deduped_df = batch_df.groupBy(*SIGHTING_DEDUP_KEYS, "event_date").agg(
            F.min(provenance).alias("first")
        )
        existing_df = find_existing_keys(
            archive, batch_df, SIGHTING_DEDUP_KEYS, "event_time"
        )
        archive.append(
            deduped_df.join(existing_df, SIGHTING_DEDUP_KEYS, "left_anti").select(
                "*", "first.*"
            ),
            batch_id,
        )

    sightings_df = union_without_watermark(feeds).withColumn(
        "event_date", utc_day("event_time")
    )
    return StreamJob("sighting_archive", sightings_df, write_batch)
