"""Streaming ingestion: read the topics, decode each message once, and land the result as Parquet.

JSON parsing is the most expensive step per message, and every branch of every query re-reads its
source stream. All other jobs therefore stream from the landing directory, where they read only
the columns and topics they need.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, isnotnull, lit, when

from pacewatch.feeds import FEEDS, Feed
from pacewatch.ingest.messages import decode_messages
from pacewatch.ingest.quarantine import (
    as_quarantined_messages,
    get_message_quarantine_table,
)
from pacewatch.operators.checks import ValidationResult
from pacewatch.schemas import (
    LONG,
    MESSAGE_SCHEMA,
    SIGHTING_SCHEMA,
    STRING,
    build_schema,
)
from pacewatch.session import union_all
from pacewatch.sources import files
from pacewatch.sources.store import Store
from pacewatch.sources.topics import Topics
from pacewatch.streaming.jobs import Job, LandingJob, StreamJob
from pacewatch.streaming.watermarks import FeedStream

INTAKE_JOB_NAME = "intake"

# Partition by a checksum of the topic, since not every topic name is a valid directory name.
_LANDING_SCHEMA = build_schema(
    MESSAGE_SCHEMA, SIGHTING_SCHEMA, reason=STRING, topic_key=LONG
)


def build_intake_jobs(
    store: Store,
    topics: Topics,
    feeds: Sequence[Feed] = FEEDS,
    skip_backlog: bool = False,
) -> list[Job]:
    """Build jobs that land each feed and quarantine invalid messages without failing the stream.

    With ``skip_backlog``, the first run starts from each topic's latest offsets.
    """
    start_offsets_dir = (
        f"{store.progress_path(INTAKE_JOB_NAME)}/backlog" if skip_backlog else None
    )
    messages_df = union_all(
        topics.stream(feed.topic, start_offsets_dir) for feed in feeds
    )
    rejected_payload = when(isnotnull("reason"), col("msg_value"))
    decoded_df = decode_messages(messages_df).rows.withColumns(
        {"msg_value": rejected_payload, "topic_key": crc32("topic")}
    )
    if topics.max_per_batch:
        # Write one file per topic and batch, so a rate-limited reader never gets a partial batch.
        decoded_df = decoded_df.repartition(len(feeds), "topic_key")
    rejected_df = as_quarantined_messages(_read_landing_stream(store).rejected)
    return [
        LandingJob(
            INTAKE_JOB_NAME, decoded_df, _ensure_landing_dir(store), "topic_key"
        ),
        StreamJob(
            "quarantine", rejected_df, get_message_quarantine_table(store).append
        ),
    ]


def read_landed_feeds(
    store: Store, feeds: Sequence[Feed] = FEEDS, paced: bool = False
) -> list[FeedStream]:
    """Read the valid sightings from the landing directory, as one stream per feed.

    Set ``paced`` if the source topics have a ``max_per_batch``. A backlog is then read in the
    same bounded batches, oldest first, instead of being loaded into a job's state all at once.
    """
    valid_df = _read_landing_stream(
        store, **({"maxFilesPerTrigger": len(feeds)} if paced else {})
    ).accepted

    def filter_to_feed(feed: Feed) -> DataFrame:
        partition_df = valid_df.filter(col("topic_key") == crc32(lit(feed.topic)))
        return partition_df.filter(col("topic") == feed.topic).select(
            *SIGHTING_SCHEMA.names
        )

    return [FeedStream(filter_to_feed(feed), feed.allowance) for feed in feeds]


def _read_landing_stream(store: Store, **options) -> ValidationResult:
    reader = store.spark.readStream.schema(_LANDING_SCHEMA).options(**options)
    return ValidationResult(reader.parquet(_ensure_landing_dir(store)))


def _ensure_landing_dir(store: Store) -> str:
    return files.ensure_dir(
        store.spark, f"{store.progress_path(INTAKE_JOB_NAME)}/landed"
    )
