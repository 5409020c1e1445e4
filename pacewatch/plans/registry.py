"""Validation and loading of the vehicle and camera files, and ownership history reports."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pacewatch.ledger.records import get_valid_violations
from pacewatch.plans import shared_sql as sql
from pacewatch.plans.rehearsal import ReplayEnvironment
from pacewatch.registry import loading, ownership
from pacewatch.registry.cameras import find_camera_field_errors
from pacewatch.registry.keys import find_duplicate_keys
from pacewatch.registry.vehicles import find_vehicle_field_errors
from pacewatch.session import run_concurrently, union_all
from pacewatch.sources.csv_files import CAMERA_CSV, VEHICLE_CSV, read_csv
from pacewatch.sources.snapshot import read_table, read_tables


def vehicle_registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry CSV files into the store and return the resulting vehicle table."""
    env = ReplayEnvironment(spark, data_dir)
    loading.load_vehicles(env.store, read_csv(spark, env.vehicle_files(), VEHICLE_CSV))
    return env.store.vehicles.read()


VEHICLE_REGISTRY_LOAD_SQL = f"""
SELECT car_plate, coalesce(owner_name, '') AS owner_name, coalesce(owner_addr, '') AS owner_addr,
       coalesce(vehicle_type, '') AS vehicle_type, registration_date
FROM {sql.REGISTRATIONS}
QUALIFY row_number() OVER (PARTITION BY car_plate ORDER BY registration_date DESC, line_no) = 1
"""


def camera_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the revised camera CSV file into the store and return the resulting camera table."""
    env = ReplayEnvironment(spark, data_dir)
    loading.load_cameras(env.store, read_csv(spark, env.camera_files(), CAMERA_CSV))
    return env.store.cameras.read()


CAMERA_TABLE_LOAD_SQL = f"SELECT * FROM {sql.LOADED_CAMERAS}"


def store_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reinitialize a populated store and count the rows read, rejected and stored per table."""
    env = ReplayEnvironment(spark, data_dir)
    tables = env.store.core_tables()
    vehicle_csv_path, camera_csv_path, _ = run_concurrently(
        spark,
        env.vehicle_files,
        env.camera_files,
        lambda: env.copy_to_store(*tables),
    )
    initial_dfs = {name: table.read() for name, table in tables.items()}
    load_reports = loading.initialize_store(
        env.store, vehicle_csv_path, camera_csv_path
    )

    def summarize_table(name: str) -> DataFrame:
        counts = asdict(load_reports.get(name, loading.LoadReport(0, 0, 0)))
        return (
            tables[name]
            .read()
            .agg(F.count("*").alias("rows_stored"))
            .select(
                lit(name).alias("table_name"),
                initial_dfs[name].agg(F.count("*")).scalar().alias("rows_before"),
                *(
                    lit(count).cast("bigint").alias(metric)
                    for metric, count in counts.items()
                ),
                "rows_stored",
            )
        )

    return union_all(map(summarize_table, tables))


STORE_SETUP_SQL = f"""
WITH counts(table_name, rows_before, rows_read, rows_valid, rows_stored) AS (VALUES
    ('vehicles', (SELECT count(*) FROM vehicles), (SELECT count(*) FROM vehicle_rows),
     (SELECT count(*) FROM {sql.REGISTRATIONS}),
     (SELECT count(DISTINCT car_plate) FROM {sql.REGISTRATIONS})),
    ('cameras', (SELECT count(*) FROM cameras), (SELECT count(*) FROM camera_rows),
     (SELECT count(*) FROM {sql.LOADED_CAMERAS}), (SELECT count(*) FROM {sql.LOADED_CAMERAS})),
    ('violation_ledger', (SELECT count(*) FROM violation_ledger), 0, 0, 0))
SELECT table_name, rows_before, rows_read, rows_read - rows_valid AS rows_rejected,
       rows_valid - rows_stored AS rows_superseded, rows_stored
FROM counts
"""


def vehicle_registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new registry file and return the vehicle table with each plate's merge action."""
    env = ReplayEnvironment(spark, data_dir)
    env.copy_to_store("vehicles")
    actions_df = loading.merge_vehicles(env.store, env.table("vehicle_rows"))
    return env.store.vehicles.read().join(actions_df, "car_plate")


VEHICLE_REGISTRY_MERGE_SQL = f"""
WITH incoming AS ({VEHICLE_REGISTRY_LOAD_SQL})
SELECT n.*, CASE WHEN o.car_plate IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM incoming n LEFT JOIN vehicles o ON o.car_plate = n.car_plate
WHERE o.car_plate IS NULL OR n.registration_date > o.registration_date
UNION ALL
SELECT o.*, CASE WHEN n.car_plate IS NULL THEN 'absent' ELSE 'kept' END
FROM vehicles o LEFT JOIN incoming n ON o.car_plate = n.car_plate
WHERE n.car_plate IS NULL OR n.registration_date <= o.registration_date
"""


def vehicle_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and malformed fields in the vehicle registry file."""
    return find_vehicle_field_errors(read_table(spark, data_dir, "vehicle_rows"))


VEHICLE_VALIDATION_SQL = f"""
SELECT line_no, field,
       CASE WHEN coalesce(raw_text, '') = '' THEN 'missing'
            WHEN field = 'registration_date' AND {sql.instant("raw_text")} IS NULL THEN 'bad_time'
       END AS fault,
       field IN ('car_plate', 'registration_date') AS refuses_row
FROM vehicle_rows, LATERAL (VALUES
    ('car_plate', car_plate), ('owner_name', owner_name), ('owner_addr', owner_addr),
    ('vehicle_type', vechicle_type), ('registration_date', registration_date)) f(field, raw_text)
WHERE fault IS NOT NULL
"""


def camera_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, malformed and out-of-range fields in the camera file."""
    return find_camera_field_errors(read_table(spark, data_dir, "camera_rows"))


CAMERA_VALIDATION_SQL = f"""
SELECT line_no, field,
       CASE WHEN coalesce(raw_text, '') = '' THEN 'missing'
            WHEN in_range IS NULL THEN 'ill_formed'
            WHEN NOT in_range THEN 'out_of_range' END AS fault,
       raw_text
FROM camera_rows, LATERAL (VALUES
    ('camera_id', camera_id, isfinite(CAST({sql.parse_integer_sql("camera_id")} AS DOUBLE))),
    ('latitude', latitude, abs({sql.number("latitude")}) <= 90),
    ('longitude', longitude, abs({sql.number("longitude")}) <= 180),
    ('position_km', position_km, isfinite({sql.number("position_km")})),
    ('speed_limit', speed_limit, {sql.parse_integer_sql("speed_limit")} BETWEEN 1 AND 2147483647)
) f(field, raw_text, in_range)
WHERE fault IS NOT NULL
"""


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate plates and camera ids in their source files."""
    return find_duplicate_keys(
        *read_tables(spark, data_dir, "vehicle_rows", "camera_rows")
    )


UNIQUE_KEY_CHECK_SQL = f"""
SELECT table_name, key_value, count(*) AS row_count,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM (SELECT 'vehicle_rows' AS table_name, car_plate AS key_value, line_no FROM vehicle_rows
      UNION ALL
      SELECT 'camera_rows', CAST({sql.parse_integer_sql("camera_id")} AS VARCHAR), line_no FROM camera_rows)
WHERE key_value <> '' GROUP BY ALL HAVING count(*) > 1
"""


def ownership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert registrations into ownership periods (SCD Type 2)."""
    return ownership.build_ownership_periods(
        read_table(spark, data_dir, "vehicle_rows")
    )


_VERSIONS = f"""(
    SELECT * FROM {sql.REGISTRATIONS}
    QUALIFY row_number() OVER (PARTITION BY car_plate, registration_date ORDER BY line_no) = 1)"""

OWNERSHIP_HISTORY_SQL = f"""
SELECT car_plate, row_number() OVER history AS version_no, line_no,
       coalesce(owner_name, '') AS owner_name, coalesce(owner_addr, '') AS owner_addr,
       registration_date AS valid_from, lead(registration_date) OVER history AS valid_to,
       coalesce(lag(coalesce(v.owner_name, '')) OVER history <> coalesce(v.owner_name, ''), false)
           AS owner_changed
FROM {_VERSIONS} v WINDOW history AS (PARTITION BY car_plate ORDER BY registration_date)
"""


def owner_at_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each plate's registered owner as of the time of each violation."""
    ledger_df, registry_df = read_tables(
        spark, data_dir, "violation_ledger", "vehicle_rows"
    )
    return ownership.find_owners_at_violation(
        get_valid_violations(ledger_df), registry_df
    )


OWNER_AT_VIOLATION_SQL = f"""
WITH versions AS {_VERSIONS}
SELECT m.*, v.line_no, v.owner_name, v.registration_date,
       EXISTS (SELECT 1 FROM versions later
               WHERE later.car_plate = m.car_plate AND later.registration_date > m.timestamp_start)
           AS registered_again
FROM (SELECT car_plate, timestamp_start, count(*) AS violation_count
      FROM {sql.VALID_VIOLATIONS} GROUP BY ALL) m
ASOF LEFT JOIN versions v ON v.car_plate = m.car_plate AND m.timestamp_start >= v.registration_date
"""


def ownership_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plates into networks connected by shared current or past owners."""
    return ownership.find_owner_networks(read_table(spark, data_dir, "vehicle_rows"))


OWNERSHIP_NETWORKS_SQL = f"""
WITH holdings AS (
    SELECT DISTINCT car_plate, owner_name, owner_addr FROM vehicle_rows
    WHERE car_plate <> '' AND owner_name <> '' AND owner_addr <> ''),
spokes AS (
    SELECT car_plate, min(car_plate) OVER (PARTITION BY owner_name, owner_addr) AS hub
    FROM holdings),
links(a, b) AS (SELECT car_plate, hub FROM spokes UNION SELECT hub, car_plate FROM spokes),
members AS (SELECT node AS car_plate, component AS network_plate FROM {sql.connected_components_sql("links")})
SELECT car_plate, network_plate, plate_count, owner_count
FROM members JOIN (
    SELECT network_plate, count(DISTINCT car_plate) AS plate_count,
           count(DISTINCT (owner_name, owner_addr)) AS owner_count
    FROM members JOIN holdings USING (car_plate) GROUP BY ALL) USING (network_plate)
"""
