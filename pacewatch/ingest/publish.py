"""Publish each feed's event files to its topic."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql.functions import lit

from pacewatch.feeds import Feed
from pacewatch.ingest.events import validate_events, cast_events, with_send_order
from pacewatch.ingest.messages import encode_events
from pacewatch.ingest.quarantine import (
    as_quarantined_records,
    get_record_quarantine_table,
)
from pacewatch.operators.checks import ValidationResult
from pacewatch.session import run_concurrently
from pacewatch.sources.csv_files import EVENT_CSV, Paths, read_csv
from pacewatch.sources.scratch import staged
from pacewatch.sources.store import Store
from pacewatch.sources.tables import StoredTable
from pacewatch.sources.topics import Topics


def get_skipped_events_table(store: Store, feed: Feed) -> StoredTable:
    """Return the quarantine table of a feed's skipped records and their failed numeric checks."""
    return get_record_quarantine_table(
        store, f"events_{quote(feed.producer_id, safe='')}", EVENT_CSV
    )


def publish_feed(
    store: Store,
    topics: Topics,
    feed: Feed,
    paths: Paths,
    *,
    multiline: bool = False,
    sent_at: Column | None = None,
) -> None:
    """Publish one message per valid record, in batch order, and quarantine invalid records.

    Set ``multiline`` if quoted fields can contain line breaks; each file is then read by one task.
    ``sent_at`` overrides the send timestamp, which defaults to the current time.
    """
    records = read_csv(store.spark, paths, replace(EVENT_CSV, multiline=multiline))
    records = records.withColumn("producer_id", lit(feed.producer_id))
    with staged(store.spark, validate_events(records).rows) as staged_records:
        validation = ValidationResult(staged_records)
        messages = encode_events(with_send_order(cast_events(validation)), sent_at)
        run_concurrently(
            store.spark,
            lambda: topics.publish(feed.topic, messages),
            lambda: get_skipped_events_table(store, feed).append(
                as_quarantined_records(validation.rejected)
            ),
        )


def publish_feeds(
    store: Store,
    topics: Topics,
    files: Mapping[Feed, Paths],
    *,
    multiline: bool = False,
) -> None:
    """Run ``publish_feed`` for several feeds concurrently."""
    publish = partial(publish_feed, store, topics, multiline=multiline)
    run_concurrently(
        store.spark, *(partial(publish, feed, paths) for feed, paths in files.items())
    )
