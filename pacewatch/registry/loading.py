"""Idempotent jobs that load registry files into the store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from pacewatch.ingest.quarantine import (
    as_quarantined_records,
    get_record_quarantine_table,
)
from pacewatch.operators.checks import ValidationResult, require_constraints
from pacewatch.registry.cameras import camera_table, validate_cameras
from pacewatch.registry.vehicles import (
    validate_vehicles,
    upsert_vehicles,
    vehicle_table,
)
from pacewatch.session import run_concurrently
from pacewatch.sources.csv_files import CAMERA_CSV, VEHICLE_CSV, Paths, read_csv
from pacewatch.sources.scratch import staged
from pacewatch.sources.store import Store
from pacewatch.sources.tables import StagedWrite, StoredTable


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load. Superseded rows were valid but dropped by deduplication."""

    rows_read: int
    rows_rejected: int
    rows_superseded: int


@dataclass(frozen=True)
class _PreparedLoad:
    draft: StagedWrite
    report: LoadReport

    def publish(self) -> LoadReport:
        self.draft.publish()
        return self.report


def get_rejected_vehicles_table(store: Store) -> StoredTable:
    """Return the table of records rejected by the latest vehicle load or merge."""
    return get_record_quarantine_table(store, "vehicles", VEHICLE_CSV)


def get_rejected_cameras_table(store: Store) -> StoredTable:
    """Return the table of records rejected by the latest camera load."""
    return get_record_quarantine_table(store, "cameras", CAMERA_CSV)


def load_vehicles(store: Store, raw_df: DataFrame) -> LoadReport:
    """Overwrite the vehicle table with the latest registration per plate in ``raw_df``."""
    return _prepare_vehicle_load(store, raw_df, vehicle_table).publish()


def load_cameras(store: Store, raw_df: DataFrame) -> LoadReport:
    """Overwrite the camera table. A running detector picks up the change on restart."""
    return _prepare_camera_load(store, raw_df).publish()


def merge_vehicles(store: Store, raw_df: DataFrame) -> DataFrame:
    """Upsert ``raw_df`` into the vehicle table and return the ``action`` taken per plate."""
    existing_df = store.vehicles.read()

    def upsert(validation: ValidationResult) -> DataFrame:
        return upsert_vehicles(existing_df, vehicle_table(validation))

    _prepare_vehicle_load(store, raw_df, upsert).publish()
    return upsert(validate_vehicles(raw_df)).select("car_plate", "action")


def initialize_store(
    store: Store, vehicle_files: Paths, camera_files: Paths
) -> dict[str, LoadReport]:
    """Reload vehicles and cameras from their CSV files and truncate the ledger.

    Both new tables are staged and validated before anything is published, so a bad file leaves
    all three tables unchanged.
    """
    spark = store.spark

    def prepare_vehicles() -> _PreparedLoad:
        return _prepare_vehicle_load(
            store, read_csv(spark, vehicle_files, VEHICLE_CSV), vehicle_table
        )

    def prepare_cameras() -> _PreparedLoad:
        return _prepare_camera_load(store, read_csv(spark, camera_files, CAMERA_CSV))

    vehicle_load, camera_load = run_concurrently(
        spark, prepare_vehicles, prepare_cameras
    )
    reports = {"vehicles": vehicle_load.publish(), "cameras": camera_load.publish()}
    store.ledger.parts.clear()
    return reports


def _prepare_vehicle_load(
    store: Store,
    raw_df: DataFrame,
    build_table: Callable[[ValidationResult], DataFrame],
) -> _PreparedLoad:
    return _prepare_load(
        store.vehicles,
        get_rejected_vehicles_table(store),
        validate_vehicles(raw_df),
        build_table,
    )


def _prepare_camera_load(store: Store, raw_df: DataFrame) -> _PreparedLoad:
    return _prepare_load(
        store.cameras,
        get_rejected_cameras_table(store),
        validate_cameras(raw_df),
        camera_table,
    )


def _prepare_load(
    table: StoredTable,
    quarantine: StoredTable,
    validation: ValidationResult,
    build_table: Callable[[ValidationResult], DataFrame],
) -> _PreparedLoad:
    """Quarantine rejected records and stage a write. The table's first column is its unique key."""

    def stage_and_validate(validated_df: DataFrame) -> tuple[StagedWrite, int]:
        staged_write = table.draft(build_table(ValidationResult(validated_df)))
        return staged_write, require_constraints(
            staged_write.rows, table.schema.names[0], table.schema.names
        )

    with staged(table.spark, validation.rows) as validated_df:
        (staged_write, rows_written), (rows_read, rows_rejected), _ = run_concurrently(
            table.spark,
            lambda: stage_and_validate(validated_df),
            validated_df.agg(count("*"), count("reason")).first,
            lambda: quarantine.replace(
                as_quarantined_records(ValidationResult(validated_df).rejected)
            ),
        )
    return _PreparedLoad(
        staged_write,
        LoadReport(rows_read, rows_rejected, rows_read - rows_rejected - rows_written),
    )
