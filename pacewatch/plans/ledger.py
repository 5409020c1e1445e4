"""Queries for building, maintaining, validating and exporting the daily ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size

from pacewatch.ledger import audit, documents, maintenance, writer
from pacewatch.ledger.records import RECORD_KEY
from pacewatch.ledger.rules import validate_violations
from pacewatch.plans import shared_sql as sql
from pacewatch.plans.rehearsal import ReplayEnvironment
from pacewatch.sources.scratch import new_scratch_path
from pacewatch.sources.snapshot import read_table, read_tables


def ledger_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the nested ledger from the sighting archive and return its records."""
    env = ReplayEnvironment(spark, data_dir)
    store = env.store
    writer.backfill_ledger(store, env.table("sightings"), env.table("cameras"))
    return _with_violation_count(store.ledger.read()).drop("record_id")


LEDGER_BACKFILL_SQL = f"""
SELECT car_plate, CAST(timestamp_start AS DATE) AS violation_date, count(*) AS violation_count,
       list(struct_pack({sql.VIOLATION_DETAIL_COLUMNS}) ORDER BY {sql.VIOLATION_DETAIL_COLUMNS}) AS violations
FROM {sql.violations()} GROUP BY ALL
"""


def violation_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending violations that fail ledger validation, with their invalid columns."""
    validated = validate_violations(read_table(spark, data_dir, "violation_batches"))
    return validated.rejected.withColumnRenamed("reason", "bad_fields")


_CHECKED_BATCHES = """(
    SELECT *, concat_ws(',',
        CASE WHEN car_plate IS NULL THEN 'car_plate' END,
        CASE WHEN coalesce(violation_type, '') NOT IN ('INSTANTANEOUS', 'AVERAGE')
             THEN 'violation_type' END,
        CASE WHEN camera_id_start IS NULL THEN 'camera_id_start' END,
        CASE WHEN camera_id_end IS NULL THEN 'camera_id_end' END,
        CASE WHEN timestamp_start IS NULL THEN 'timestamp_start' END,
        CASE WHEN timestamp_end IS NULL THEN 'timestamp_end' END,
        CASE WHEN speed_reading IS NULL THEN 'speed_reading' END) AS bad_fields
    FROM violation_batches)"""

VIOLATION_VALIDATION_SQL = f"SELECT * FROM {_CHECKED_BATCHES} WHERE bad_fields <> ''"


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending batches into the ledger in two steps and return one row per violation."""
    env = ReplayEnvironment(spark, data_dir)
    store = env.store
    existing_ledger = env.table("violation_ledger")
    batches = env.table("violation_batches")
    maintenance.import_ledger(store, existing_ledger)
    min_batch_id, max_batch_id = batches.agg(
        F.min("batch_id"), F.max("batch_id")
    ).first()
    is_first_half = col("batch_id") <= ((min_batch_id or 0) + (max_batch_id or 0)) // 2
    writer.upsert_violations(store, batches.filter(is_first_half))
    writer.upsert_violations(store, batches.filter(~is_first_half))
    return audit.flag_new_violations(store.ledger.violations(), existing_ledger)


LEDGER_UPSERT_SQL = f"""
SELECT car_plate, violation_date, {sql.VIOLATION_DETAIL_COLUMNS},
       count(*) OVER (PARTITION BY car_plate, violation_date) AS record_size,
       bool_and(is_offered) AS is_new
FROM (SELECT car_plate, violation_date, {sql.VIOLATION_DETAIL_COLUMNS}, false AS is_offered
      FROM {sql.LEDGER_ELEMENTS}
      UNION ALL
      SELECT car_plate, CAST(timestamp_start AS DATE), {sql.VIOLATION_DETAIL_COLUMNS}, true
      FROM {_CHECKED_BATCHES} WHERE bad_fields = '')
GROUP BY car_plate, violation_date, {sql.VIOLATION_DETAIL_COLUMNS}
"""


def ledger_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the ledger and return each record with the number of source records it replaces."""
    env = ReplayEnvironment(spark, data_dir)
    env.copy_to_store("violation_ledger")
    maintenance.compact_ledger(env.store)
    source_groups = env.table("violation_ledger").groupBy(*RECORD_KEY)
    return (
        _with_violation_count(env.store.ledger.read())
        .join(source_groups.agg(count("*").alias("source_records")), RECORD_KEY)
        .select(
            *RECORD_KEY, "record_id", "source_records", "violation_count", "violations"
        )
    )


LEDGER_COMPACTION_SQL = f"""
SELECT car_plate, violation_date, record_id, source_records,
       coalesce(len(violations), 0) AS violation_count, coalesce(violations, []) AS violations
FROM (SELECT car_plate, violation_date, min(record_id) AS record_id, count(*) AS source_records
      FROM violation_ledger GROUP BY ALL)
LEFT JOIN (
    SELECT car_plate, violation_date,
           list(struct_pack({sql.VIOLATION_DETAIL_COLUMNS})
                ORDER BY {sql.VIOLATION_DETAIL_COLUMNS.replace(",", " NULLS FIRST,")} NULLS FIRST) AS violations
    FROM (SELECT DISTINCT * EXCLUDE (record_id) FROM {sql.LEDGER_ELEMENTS}) GROUP BY ALL
) USING (car_plate, violation_date)
"""


def ledger_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily ledger counts before and after purging expired days and retired cameras."""
    env = ReplayEnvironment(spark, data_dir)
    env.copy_to_store("violation_ledger")
    maintenance.purge_ledger(env.store, env.table("cameras"))
    ledger_after_purge = env.store.ledger.read()
    return audit.compare_daily_counts(env.table("violation_ledger"), ledger_after_purge)


LEDGER_PURGE_SQL = f"""
SELECT violation_date, count(*) AS records_before,
       CAST(sum(len(violations)) AS BIGINT) AS elements_before, count(kept) AS records_after,
       CAST(coalesce(sum(kept), 0) AS BIGINT) AS elements_after
FROM violation_ledger LEFT JOIN (
    SELECT record_id, count(*) AS kept FROM {sql.LEDGER_ELEMENTS}
    WHERE violation_date > (SELECT max(violation_date) - 60 FROM violation_ledger)
      AND camera_id_start IN (SELECT camera_id FROM cameras)
      AND camera_id_end IN (SELECT camera_id FROM cameras)
    GROUP BY ALL) USING (record_id)
GROUP BY ALL
"""


def ledger_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger records with no elements, invalid elements, wrong dates or duplicate keys."""
    return audit.find_invalid_records(read_table(spark, data_dir, "violation_ledger"))


LEDGER_VALIDATION_SQL = """
SELECT record_id, car_plate, violation_date, len(violations) AS element_count,
       len(list_filter(violations, lambda e:
           coalesce(e.violation_type, '') NOT IN ('INSTANTANEOUS', 'AVERAGE')
           OR e.camera_id_start IS NULL OR e.camera_id_end IS NULL OR e.timestamp_start IS NULL
           OR e.timestamp_end IS NULL OR e.speed_reading IS NULL)) AS invalid_elements,
       len(list_filter(violations, lambda e: CAST(e.timestamp_start AS DATE) <> violation_date))
           AS misfiled_elements,
       count(*) OVER (PARTITION BY car_plate, violation_date) AS key_records
FROM violation_ledger
QUALIFY element_count = 0 OR invalid_elements > 0 OR misfiled_elements > 0 OR key_records > 1
"""


def ledger_write_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each write batch against the ledger to report how much of it was stored."""
    batches, records = read_tables(
        spark, data_dir, "violation_batches", "violation_ledger"
    )
    return audit.reconcile_batches(batches, records)


LEDGER_WRITE_AUDIT_SQL = f"""
SELECT batch_id, count(*) AS offered_rows, count(*) FILTER (bad_fields <> '') AS refused_rows,
       count(DISTINCT (car_plate, {sql.VIOLATION_DETAIL_COLUMNS})) FILTER (bad_fields = '' AND is_stored)
           AS stored_count,
       count(DISTINCT (car_plate, {sql.VIOLATION_DETAIL_COLUMNS})) FILTER (bad_fields = '' AND is_stored IS NULL)
           AS missing_count,
       CASE WHEN missing_count = 0 THEN 'complete' WHEN stored_count = 0 THEN 'unwritten'
            ELSE 'partial' END AS status
FROM {_CHECKED_BATCHES}
LEFT JOIN (SELECT DISTINCT car_plate, {sql.VIOLATION_DETAIL_COLUMNS}, true AS is_stored FROM {sql.LEDGER_ELEMENTS})
    USING (car_plate, {sql.VIOLATION_DETAIL_COLUMNS})
GROUP BY batch_id
"""


def ledger_document_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as JSON documents, then read them back and explode their elements."""
    export_dir = new_scratch_path(spark, "documents")
    documents.export_documents(
        read_table(spark, data_dir, "violation_ledger"), export_dir
    )
    return documents.explode_elements(documents.read_documents(spark, export_dir))


LEDGER_DOCUMENT_EXPORT_SQL = """
SELECT record_id, CAST(element_no AS INTEGER) AS element_no, car_plate, violation_date, element.*
FROM (SELECT *, generate_subscripts(violations, 1) AS element_no, unnest(violations) AS element
      FROM violation_ledger
      UNION ALL SELECT *, 0, NULL FROM violation_ledger WHERE len(violations) = 0)
"""


def _with_violation_count(records: DataFrame) -> DataFrame:
    violation_count = size("violations").cast("bigint").alias("violation_count")
    return records.select("record_id", *RECORD_KEY, violation_count, "violations")
