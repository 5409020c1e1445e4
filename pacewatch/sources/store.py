"""Storage layout for a deployment's tables and streaming checkpoints under one root directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pacewatch import schemas
from pacewatch.ledger.records import Ledger
from pacewatch.sources import files
from pacewatch.sources.tables import StoredTable


class Store:
    """Provides access to the tables under ``root``, which must be shared by all executors.

    Streaming checkpoints are stored under ``live/<generation>``, alongside the tables that would
    double-count rows if the feeds were replayed. This ensures that both are always reset together.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, StoredTable] = {}
        self.vehicles = self.table("vehicles", schemas.VEHICLE_SCHEMA)
        self.cameras = self.table("cameras", schemas.CAMERA)
        self.ledger = Ledger(
            self.table("violation_ledger", schemas.LEDGER_PART_SCHEMA, "violation_date")
        )

    def core_tables(self) -> dict[str, StoredTable | Ledger]:
        """Return the vehicle table, camera table and ledger, keyed by name."""
        return {
            "vehicles": self.vehicles,
            "cameras": self.cameras,
            "violation_ledger": self.ledger,
        }

    def cameras_in_force(self) -> DataFrame:
        """Read the current version of the camera table. Later reloads do not affect the result.

        Raises ``ValueError`` if cameras were never loaded, since detection would find nothing.
        """
        if not self.cameras.version():
            raise ValueError(f"no cameras have been loaded into {self.root}")
        return self.cameras.read()

    def table(
        self, name: str, schema: StructType, partition_by: str | None = None, **options
    ) -> StoredTable:
        """Return the table called ``name``, which is created on first write."""
        table = StoredTable(
            self.spark, f"{self.root}/{name}", schema, partition_by, **options
        )
        return self._tables.setdefault(name, table)

    def quarantine(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> StoredTable:
        """Return the table of rejected ``name`` rows, with ``schema`` plus a ``reason`` column."""
        quarantine_schema = schemas.build_schema(schema, reason=schemas.STRING)
        return self.table(f"quarantine/{name}", quarantine_schema, partition_by)

    def live_table(
        self, name: str, schema: StructType, partition_by: str | None = None, **options
    ) -> StoredTable:
        """Return a streaming output table, which starts empty after a checkpoint reset."""
        path = f"live/{self._generation()}/tables/{name}"
        return self.table(path, schema, partition_by, **options)

    def progress_id(self, query_name: str) -> str:
        """Return a streaming query's checkpoint ID, which changes on every reset."""
        return f"live/{self._generation()}/progress/{query_name}"

    def progress_path(self, query_name: str) -> str:
        """Return a streaming query's checkpoint location."""
        return f"{self.root}/{self.progress_id(query_name)}"

    def reset_progress(self) -> None:
        """Reset all streaming checkpoints by starting a new generation. Old files are not deleted."""
        files.ensure_dir(self.spark, f"{self.root}/live/{self._generation() + 1}")

    def _generation(self) -> int:
        return max(
            map(int, files.list_names(self.spark, f"{self.root}/live")), default=0
        )
