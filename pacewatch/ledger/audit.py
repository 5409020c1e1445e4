"""Integrity checks for the stored ledger and reconciliation against its input batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from pacewatch.functions.times import utc_day
from pacewatch.functions.values import coalesce_zero
from pacewatch.ledger.records import RECORD_KEY
from pacewatch.ledger.rules import validate_violations, is_invalid_element
from pacewatch.operators.sizing import materialise_lookup_table
from pacewatch.schemas import VIOLATION_SCHEMA, VIOLATION_DETAIL_SCHEMA


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Find records that are empty, have a duplicate key, or have invalid or wrong-date elements."""

    def has_date_mismatch(element: Column) -> Column:
        return utc_day(element["timestamp_start"]) != col("violation_date")

    record_stats = records.groupBy("record_id", *RECORD_KEY).agg(
        F.sum(size("violations")).alias("element_count"),
        F.sum(size(F.filter("violations", is_invalid_element))).alias(
            "invalid_elements"
        ),
        F.sum(size(F.filter("violations", has_date_mismatch))).alias(
            "misfiled_elements"
        ),
    )
    duplicate_keys = (
        record_stats.groupBy(*RECORD_KEY)
        .agg(count("*").alias("key_records"))
        .filter(col("key_records") > 1)
    )
    is_invalid = (
        (col("element_count") == 0)
        | (col("invalid_elements") + col("misfiled_elements") > 0)
        | isnotnull("key_records")
    )
    return (
        record_stats.join(materialise_lookup_table(duplicate_keys), RECORD_KEY, "left")
        .filter(is_invalid)
        .select(
            *record_stats.columns, coalesce("key_records", lit(1)).alias("key_records")
        )
    )


def reconcile_batches(batches: DataFrame, records: DataFrame) -> DataFrame:
    """Count each write batch's distinct valid violations stored in and missing from the ledger.

    ``status`` is ``complete`` if none is missing, ``unwritten`` if all are, else ``partial``.
    """
    source = batches.groupBy("batch_id", *VIOLATION_SCHEMA.names).agg(
        count("*").alias("copies")
    )
    stored = records.select("car_plate", inline("violations")).distinct()
    joined = validate_violations(source).rows.join(
        stored.withColumn("is_stored", lit(True)), VIOLATION_SCHEMA.names, "left"
    )
    is_rejected = isnotnull("reason")
    status = (
        when(col("missing_count") == 0, "complete")
        .when(col("stored_count") == 0, "unwritten")
        .otherwise("partial")
    )
    batch_counts = joined.groupBy("batch_id").agg(
        F.sum("copies").alias("offered_rows"),
        F.sum(when(is_rejected, col("copies")).otherwise(0)).alias("refused_rows"),
        count_if(~is_rejected & isnotnull("is_stored")).alias("stored_count"),
        count_if(~is_rejected & isnull("is_stored")).alias("missing_count"),
    )
    return batch_counts.withColumn("status", status)


def flag_new_violations(
    flat_ledger: DataFrame, previous_records: DataFrame
) -> DataFrame:
    """Add ``is_new``, true if ``previous_records`` lacks the violation for that plate and date."""
    join_keys = [*RECORD_KEY, "violation"]
    # Struct equality treats null fields as equal, matching how the ledger deduplicates.
    existing = previous_records.select(
        *RECORD_KEY, explode("violations").alias("violation")
    )
    return (
        flat_ledger.withColumn("violation", struct(*VIOLATION_DETAIL_SCHEMA.names))
        .join(existing.distinct().withColumn("is_known", lit(True)), join_keys, "left")
        .select(*flat_ledger.columns, isnull("is_known").alias("is_new"))
    )


def compare_daily_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare record and element counts of two ledger snapshots for each date in ``before``."""

    def count_by_date(records: DataFrame, suffix: str) -> DataFrame:
        return records.groupBy("violation_date").agg(
            count("*").alias(f"records_{suffix}"),
            F.sum(size("violations")).alias(f"elements_{suffix}"),
        )

    before_counts = count_by_date(before, "before")
    joined = before_counts.join(count_by_date(after, "after"), "violation_date", "left")
    return joined.select(
        *before_counts.columns,
        coalesce_zero("records_after"),
        coalesce_zero("elements_after"),
    )
