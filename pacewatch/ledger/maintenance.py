"""Ledger maintenance jobs: compaction, import and purging."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, size

from pacewatch.ledger.records import build_parts, records_to_entries, with_record_ids
from pacewatch.operators.sizing import collect_small
from pacewatch.sources.store import Store

RETENTION_DAYS = 60


def compacted(records: DataFrame) -> DataFrame:
    """Merge records with the same plate and date, deduplicating their violations.

    Null elements are dropped. Elements never move to another date, and empty records are kept.
    """
    return build_parts(records_to_entries(records))


def compact_ledger(store: Store, days: Iterable[date] | None = None) -> None:
    """Compact ``days`` (default: all) to one record per plate and day, in the fewest parts.

    This merges duplicates left by concurrent writers and avoids merging upserted parts on read.
    """
    store.ledger.parts.rewrite(compacted, days)


def import_ledger(store: Store, records: DataFrame) -> None:
    """Replace the stored ledger with the compacted records of an external ledger."""
    store.ledger.parts.replace(compacted(records))


def purge_ledger(
    store: Store, cameras: DataFrame, retention_days: int = RETENTION_DAYS
) -> None:
    """Drop expired partitions and delete violations that reference a camera not in ``cameras``.

    Partitions at least ``retention_days`` older than the latest are dropped without being read.
    Records left empty are also dropped. The remaining records keep their id and element order.
    """
    partitions = store.ledger.parts.partitions()
    if not partitions:
        return
    cutoff_date = date_sub(lit(date.fromisoformat(partitions[-1])), retention_days)
    active_ids = [
        row.camera_id for row in collect_small(cameras.select("camera_id"), "cameras")
    ]

    def has_active_cameras(element: Column) -> Column:
        return element["camera_id_start"].isin(active_ids) & element[
            "camera_id_end"
        ].isin(active_ids)

    def purge_parts(parts: DataFrame) -> DataFrame:
        return (
            with_record_ids(parts.filter(col("violation_date") > cutoff_date))
            .withColumn("violations", F.filter("violations", has_active_cameras))
            .filter(size("violations") > 0)
        )

    store.ledger.parts.rewrite(purge_parts)
