"""Read and write snapshots: directories that store each table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from pacewatch import schemas

TABLE_SCHEMAS = {
    "sightings": schemas.SIGHTING_SCHEMA,
    "feed_messages": schemas.MESSAGE_SCHEMA,
    "camera_event_rows": schemas.RAW_EVENT_SCHEMA,
    "vehicle_rows": schemas.RAW_VEHICLE_SCHEMA,
    "vehicles": schemas.VEHICLE_SCHEMA,
    "camera_rows": schemas.RAW_CAMERA_SCHEMA,
    "cameras": schemas.CAMERA,
    "violation_ledger": schemas.LEDGER_SCHEMA,
    "violation_batches": schemas.VIOLATION_BATCH_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the snapshot in ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from the snapshot in ``data_dir``, in the order of ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write a table to the snapshot in ``data_dir``, failing if it already exists."""
    df.select(*TABLE_SCHEMAS[name].names).write.parquet(f"{data_dir}/{name}.parquet")
