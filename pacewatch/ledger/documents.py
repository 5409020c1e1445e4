"""Read and write the ledger as JSON Lines, for import into a document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer

from pacewatch import schemas
from pacewatch.functions.json_text import UTC_MICROS_OPTIONS
from pacewatch.ledger.records import RECORD_KEY

DOCUMENT_SCHEMA = schemas.build_schema(
    record_id=schemas.LONG,
    car_plate=schemas.STRING,
    date=schemas.DATE,
    violations=schemas.LEDGER_SCHEMA["violations"].dataType,
)


def export_documents(records: DataFrame, path: str) -> None:
    """Write one document per record to a new directory, with full timestamp and speed precision."""
    documents = records.withColumnRenamed("violation_date", "date").select(
        *DOCUMENT_SCHEMA.names
    )
    documents.write.options(**UTC_MICROS_OPTIONS).json(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read exported documents as ledger records, failing on any malformed document."""
    reader = spark.read.schema(DOCUMENT_SCHEMA).options(
        mode="FAILFAST", **UTC_MICROS_OPTIONS
    )
    return reader.json(path).withColumnRenamed("date", "violation_date")


def explode_elements(records: DataFrame) -> DataFrame:
    """Explode ``violations`` with a 1-based ``element_no``. Empty records get a row numbered 0."""
    exploded = records.select(
        "record_id",
        *RECORD_KEY,
        posexplode_outer("violations").alias("index", "element")
    )
    element_no = coalesce(col("index") + 1, lit(0)).alias("element_no")
    return exploded.select("record_id", element_no, *RECORD_KEY, "element.*")
