"""Quarantine tables that store rejected CSV records and messages for inspection and replay."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pacewatch import schemas
from pacewatch.functions.times import utc_day
from pacewatch.sources.csv_files import CsvLayout
from pacewatch.sources.store import Store
from pacewatch.sources.tables import StoredTable


def get_record_quarantine_table(
    store: Store, name: str, layout: CsvLayout
) -> StoredTable:
    """Return the quarantine table for a CSV layout, with line number, raw fields and reason."""
    columns = dict.fromkeys(["line_no", *layout.columns], schemas.STRING)
    return store.quarantine(name, schemas.build_schema(**columns))


def as_quarantined_records(rejected: DataFrame) -> DataFrame:
    """Convert rejected CSV records to the quarantine table's schema."""
    return rejected.withColumn("line_no", col("line_no").cast("string"))


def get_message_quarantine_table(store: Store) -> StoredTable:
    """Return the table of rejected messages and their raw bytes, partitioned by ``broker_date``."""
    schema = schemas.build_schema(
        schemas.MESSAGE_SCHEMA, broker_date=schemas.DATE, reason=schemas.STRING
    )
    return store.live_table("message_quarantine", schema, "broker_date")


def as_quarantined_messages(rejected: DataFrame) -> DataFrame:
    """Convert rejected messages to the quarantine table's schema."""
    broker_date = utc_day("broker_time").alias("broker_date")
    return rejected.select(*schemas.MESSAGE_SCHEMA.names, broker_date, "reason")
