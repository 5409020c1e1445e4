"""Ledger write jobs: upserting detected violations and backfilling from the archive."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from time import sleep

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count, isnull, lit, when

from pacewatch import schemas
from pacewatch.detection.pairing import get_max_pair_span
from pacewatch.detection.sightings import find_unusable_sightings, unusable_reason
from pacewatch.detection.violations import (
    as_instant_violations,
    detect_distinct_average,
    flag_speeding,
)
from pacewatch.functions.times import DAY, day_start, add_micros, utc_day
from pacewatch.ledger.records import build_parts, violations_to_entries
from pacewatch.ledger.rules import validate_violations
from pacewatch.session import run_concurrently
from pacewatch.sources.scratch import materialize_to_parquet
from pacewatch.sources.store import Store
from pacewatch.sources.tables import MicroBatchId, StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings for failed writes. An error on the final attempt is always raised."""

    attempts: int = 3
    pause_seconds: float = 2.0

    def run(self, write: Callable[[], None]) -> None:
        """Call ``write`` until it succeeds or all attempts are exhausted."""
        for attempt in range(1, self.attempts):
            try:
                return write()
            except Exception as error:
                log.warning(
                    "write attempt %d of %d failed: %s", attempt, self.attempts, error
                )
                sleep(self.pause_seconds)
        return write()


def refused_violations(store: Store) -> StoredTable:
    """Return the quarantine table of rejected violations, with batch ids and failing columns."""
    return store.quarantine("violations", schemas.VIOLATION_BATCH_SCHEMA)


def refused_sightings(store: Store) -> StoredTable:
    """Return the table of sightings quarantined by the latest backfill of each ``event_date``."""
    schema = schemas.build_schema(schemas.SIGHTING_SCHEMA, event_date=schemas.DATE)
    return store.quarantine("sightings", schema, "event_date")


def upsert_violations(
    store: Store,
    violations: DataFrame,
    delivery: MicroBatchId | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> None:
    """Upsert valid violations into the ledger and quarantine invalid ones.

    Only the batch's rows are written, atomically, and an empty batch is a no-op. Records have set
    semantics, so replaying or reordering batches does not change them. Quarantine writes are also
    idempotent for a given ``delivery``. ``violations`` may include a ``batch_id`` column. It is
    evaluated several times, so materialize it first if it is expensive to compute.
    """
    if "batch_id" not in violations.columns:
        violations = violations.withColumn(
            "batch_id", lit(delivery and delivery.number)
        )
    validation = validate_violations(
        violations.select(*schemas.VIOLATION_BATCH_SCHEMA.names)
    )
    total_count, rejected_count = validation.rows.agg(
        count("*"), count("reason")
    ).first()

    def write_accepted() -> None:
        if total_count > rejected_count:
            store.ledger.add(validation.accepted)

    def quarantine_rejected() -> None:
        if rejected_count:
            refused_violations(store).append(validation.rejected, delivery)

    run_concurrently(
        store.spark,
        lambda: retry.run(write_accepted),
        lambda: retry.run(quarantine_rejected),
    )


def backfill_ledger(
    store: Store,
    sightings: DataFrame,
    cameras: DataFrame,
    period: tuple[date, date] | None = None,
) -> None:
    """Rebuild daily ledger partitions from archived sightings, leaving other days unchanged.

    ``period`` is the inclusive date range to rebuild. If omitted, every day with a usable sighting
    is rebuilt, including days that no longer have any violations. The quarantine is overwritten
    for the days that were read and for sightings with no timestamp.
    """
    if "event_date" not in sightings.columns:
        sightings = sightings.withColumn("event_date", utc_day("event_time"))
    period_sightings = pairing_sightings = sightings
    if period:
        period_sightings, pairing_sightings = (
            _filter_to_period(sightings, *period, lookahead)
            for lookahead in (0, get_max_pair_span(cameras))
        )

    # The archive is scanned twice: once for row-level checks and once to pair sightings.
    observation = Observation()
    day = col("event_date").cast("string")
    is_usable = unusable_reason().isNull()
    day_metrics = collect_set(day).alias("read"), collect_set(
        when(is_usable, day)
    ).alias("usable")
    flagged = flag_speeding(
        period_sightings.observe(observation, *day_metrics), cameras
    )
    speeding_or_unusable, average_violations = run_concurrently(
        store.spark,
        lambda: materialize_to_parquet(
            flagged.filter(col("is_speeding") | ~is_usable), "notable-sightings"
        ),
        lambda: materialize_to_parquet(
            detect_distinct_average(pairing_sightings, cameras), "average-violations"
        ),
    )
    instant_violations = as_instant_violations(speeding_or_unusable.filter(is_usable))
    entries, days_to_rebuild = (
        violations_to_entries(instant_violations.unionByName(average_violations)),
        observation.get["usable"],
    )
    if period:
        first, last = period
        entries = entries.filter(col("violation_date").between(first, last))
        days_to_rebuild = [
            first + timedelta(offset) for offset in range((last - first).days + 1)
        ]
    unusable = find_unusable_sightings(speeding_or_unusable)
    run_concurrently(
        store.spark,
        lambda: store.ledger.parts.rewrite(
            lambda _: build_parts(entries), days_to_rebuild
        ),
        lambda: refused_sightings(store).rewrite(
            lambda _: unusable, [None, *observation.get["read"]]
        ),
    )


def _filter_to_period(
    sightings: DataFrame, first: date, last: date, lookahead_micros: int
) -> DataFrame:
    """Filter sightings to a date range extended by ``lookahead_micros``, keeping null timestamps.

    The date filter enables partition pruning, and the timestamp filter enables row group pruning.
    """
    start = day_start(lit(first))
    end = add_micros(day_start(lit(last)), DAY - 1 + lookahead_micros)
    return sightings.filter(
        col("event_date").between(first, utc_day(end)) | isnull("event_date")
    ).filter(col("event_time").between(start, end) | isnull("event_time"))
