"""Preview and export the audit, quarantine and live tables for manual review."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacewatch.functions.json_text import UTC_MICROS_OPTIONS
from pacewatch.ingest.quarantine import (
    get_message_quarantine_table,
    get_record_quarantine_table,
)
from pacewatch.ledger.writer import refused_sightings, refused_violations
from pacewatch.sources import files
from pacewatch.sources.csv_files import CAMERA_CSV, EVENT_CSV, VEHICLE_CSV
from pacewatch.sources.store import Store
from pacewatch.streaming import alerts, dashboards, detector, tracking

DEFAULT_PREVIEW_ROWS = 20


def get_table_readers(store: Store) -> dict[str, Callable[[], DataFrame]]:
    """Return a reader function for each audit, quarantine and live table, keyed by name."""
    quarantine_names = files.list_names(store.spark, f"{store.root}/quarantine")
    layouts = {"vehicles": VEHICLE_CSV, "cameras": CAMERA_CSV}
    layouts |= {
        name: EVENT_CSV for name in quarantine_names if name.startswith("events_")
    }
    tables = {
        "unmatched": detector.unmatched_audit(store),
        "refused_messages": get_message_quarantine_table(store),
        "refused_violations": refused_violations(store),
        "refused_sightings": refused_sightings(store),
        **{
            f"refused_{name}": get_record_quarantine_table(store, name, layout)
            for name, layout in layouts.items()
        },
        "instant_log": detector.get_instant_violations_table(store),
        "average_log": detector.get_average_violations_table(store),
        "camera_load": dashboards.get_camera_load_table(store),
        "violation_counts": dashboards.get_violation_counts_table(store),
        "camera_outages": dashboards.get_camera_outages_table(store),
        "trips": tracking.get_plate_trips_table(store),
    }
    return {name: table.read for name, table in tables.items()} | {
        "last_seen": partial(tracking.last_seen, store),
        "speeder_alerts": partial(alerts.speeder_alerts, store),
    }


def review_tables(
    store: Store,
    names: Iterable[str],
    export_dir: str | None = None,
    preview_rows: int = DEFAULT_PREVIEW_ROWS,
) -> None:
    """Export each named table in full to a new directory under ``export_dir``, or preview it if unset.

    Exports are JSON Lines, with nulls distinct from empty strings, timestamps in UTC at microsecond
    precision and binary values hex-encoded. Neither mode truncates values or modifies the store.
    """
    for name in names:
        if export_dir is None:
            _read_for_review(store, name).show(preview_rows, truncate=False)
        else:
            _read_for_review(store, name).write.options(**UTC_MICROS_OPTIONS).json(
                f"{export_dir}/{name}"
            )


def read_export(store: Store, name: str, export_dir: str) -> DataFrame:
    """Read a table exported by ``review_tables``, failing on malformed records."""
    reader = store.spark.read.schema(_read_for_review(store, name).schema)
    return reader.options(mode="FAILFAST", **UTC_MICROS_OPTIONS).json(
        f"{export_dir}/{name}"
    )


def _read_for_review(store: Store, name: str) -> DataFrame:
    readers = get_table_readers(store)
    if name not in readers:
        raise ValueError(f"no table named {name}; there are {', '.join(readers)}")
    df = readers[name]()
    return df.withColumns(
        {
            col_name: F.hex(col_name)
            for col_name, dtype in df.dtypes
            if dtype == "binary"
        }
    )
