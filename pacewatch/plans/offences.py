"""Reports on ledger violations by offender, location, time and severity."""

from pyspark.sql import DataFrame, SparkSession

from pacewatch.analytics import enforcement, offenders
from pacewatch.ledger.records import get_valid_violations
from pacewatch.plans import shared_sql as sql
from pacewatch.sources.snapshot import read_table, read_tables


def violation_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one notice per plate and day, addressed to the registered owner."""
    registry_dfs = read_tables(spark, data_dir, "vehicles", "cameras")
    return offenders.build_daily_notices(
        _read_valid_violations(spark, data_dir), *registry_dfs
    )


VIOLATION_NOTICES_SQL = f"""
SELECT car_plate, CAST(timestamp_start AS DATE) AS violation_date,
       count(*) FILTER (violation_type = 'INSTANTANEOUS') AS instant_count,
       count(*) FILTER (violation_type = 'AVERAGE') AS average_count,
       max(speed_reading) AS top_speed, max(speed_reading - speed_limit) AS top_excess,
       owner_name, owner_addr, vehicle_type
FROM {sql.VALID_VIOLATIONS}
LEFT JOIN cameras ON camera_id = camera_id_end LEFT JOIN vehicles USING (car_plate)
GROUP BY ALL
"""


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates with violations on at least three days in any 30-day window."""
    return offenders.find_habitual_offenders(_read_valid_violations(spark, data_dir))


REPEAT_OFFENDERS_SQL = f"""
WITH days AS (
    SELECT car_plate, CAST(timestamp_start AS DATE) AS day, count(*) AS violations
    FROM {sql.VALID_VIOLATIONS} GROUP BY ALL),
looking_back AS (
    SELECT a.*, a.day - b.day AS age,
           row_number() OVER (PARTITION BY a.car_plate, a.day ORDER BY b.day DESC) - 1 AS steps
    FROM days a JOIN days b ON a.car_plate = b.car_plate AND b.day <= a.day)
SELECT car_plate, min(day) FILTER (recent >= 3) AS qualified_on, max(recent) AS peak_days,
       count(*) AS offence_days, CAST(sum(violations) AS BIGINT) AS violation_count,
       max(streak) AS longest_streak
FROM (SELECT car_plate, day, violations, count(*) FILTER (age < 30) AS recent,
             count(*) FILTER (age = steps) AS streak
      FROM looking_back GROUP BY ALL)
GROUP BY ALL HAVING max(recent) >= 3
"""


def top_offenders_per_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five plates with the most violations at each camera."""
    return offenders.find_top_offenders(_read_valid_violations(spark, data_dir))


TOP_OFFENDERS_PER_CAMERA_SQL = f"""
SELECT camera_id, CAST(row_number() OVER worst_first AS INTEGER) AS place,
       car_plate, violation_count, top_speed
FROM (SELECT camera_id_end AS camera_id, car_plate, count(*) AS violation_count,
             max(speed_reading) AS top_speed
      FROM {sql.VALID_VIOLATIONS} GROUP BY ALL)
WINDOW worst_first AS (PARTITION BY camera_id
                       ORDER BY violation_count DESC, top_speed DESC, car_plate)
QUALIFY place <= 5
"""


def violation_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each plate's violations into one incident per drive."""
    return offenders.group_into_incidents(_read_valid_violations(spark, data_dir))


VIOLATION_INCIDENTS_SQL = f"""
WITH spans AS (
    SELECT *, greatest(timestamp_start, timestamp_end) AS span_end FROM {sql.VALID_VIOLATIONS}),
marked AS (
    SELECT *, timestamp_start > max(span_end) OVER earlier + INTERVAL 5 MINUTE AS opens
    FROM spans WINDOW earlier AS (PARTITION BY car_plate ORDER BY timestamp_start
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT car_plate, min(timestamp_start) AS incident_start, max(span_end) AS incident_end,
       count(*) AS violation_count, count(*) FILTER (violation_type = 'AVERAGE') AS average_count,
       max(speed_reading) AS top_speed
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY car_plate ORDER BY timestamp_start)
                    AS incident
      FROM marked)
GROUP BY car_plate, incident
"""


def speeding_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sustained speeding by chaining consecutive average-speed violations."""
    return offenders.find_sustained_speeding(_read_valid_violations(spark, data_dir))


SPEEDING_CHAINS_SQL = f"""
WITH averages AS MATERIALIZED (
    SELECT *, {{'plate': car_plate, 'time': timestamp_start, 'camera': camera_id_start}} AS a,
           {{'plate': car_plate, 'time': timestamp_end, 'camera': camera_id_end}} AS b
    FROM {sql.VALID_VIOLATIONS} WHERE violation_type = 'AVERAGE'),
links(a, b) AS (SELECT a, b FROM averages UNION SELECT b, a FROM averages)
SELECT head.plate AS car_plate, head.camera AS camera_id_start, head.time AS timestamp_start,
       tail.camera AS camera_id_end, tail.time AS timestamp_end,
       violation_count, segment_count, top_speed
FROM (SELECT component AS head, max(greatest(a, b)) AS tail, count(*) AS violation_count,
             count(DISTINCT (camera_id_start, camera_id_end)) AS segment_count,
             max(speed_reading) AS top_speed
      FROM averages JOIN {sql.connected_components_sql("links")} ON node = a GROUP BY component)
"""


def braking_at_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the speeding detected only by the average-speed check, per segment."""
    return enforcement.summarize_hidden_speeding(
        _read_valid_violations(spark, data_dir)
    )


BRAKING_AT_CAMERAS_SQL = f"""
WITH found AS MATERIALIZED {sql.VALID_VIOLATIONS}
SELECT camera_id_start, camera_id_end, count(*) AS average_count,
       count(*) FILTER (is_hidden) AS hidden_count,
       count(DISTINCT car_plate) FILTER (is_hidden) AS hidden_plates,
       count(*) FILTER (is_hidden) / count(*) AS hidden_share
FROM (SELECT *, NOT EXISTS (
          SELECT 1 FROM found i
          WHERE i.violation_type = 'INSTANTANEOUS' AND i.car_plate = a.car_plate
            AND (i.camera_id_start = a.camera_id_start AND i.timestamp_start = a.timestamp_start
                 OR i.camera_id_start = a.camera_id_end AND i.timestamp_start = a.timestamp_end)
      ) AS is_hidden FROM found a WHERE violation_type = 'AVERAGE')
GROUP BY ALL
"""


def violation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate violations by day, camera and type, with all subtotals and the grand total."""
    return enforcement.build_totals_cube(_read_valid_violations(spark, data_dir))


VIOLATION_TOTALS_SQL = f"""
SELECT violation_date, camera_id_end, violation_type, count(*) AS violation_count,
       count(DISTINCT car_plate) AS plate_count, avg(speed_reading) AS mean_speed,
       max(speed_reading) AS top_speed
FROM (SELECT *, CAST(timestamp_start AS DATE) AS violation_date FROM {sql.VALID_VIOLATIONS})
GROUP BY CUBE (violation_date, camera_id_end, violation_type) HAVING count(*) > 0
"""


def violation_hourly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled hourly violation counts per type, with a trailing mean and spike flag."""
    return enforcement.compute_hourly_trend(_read_valid_violations(spark, data_dir))


VIOLATION_HOURLY_TREND_SQL = f"""
WITH hourly AS MATERIALIZED (
    SELECT violation_type, date_trunc('hour', timestamp_start) AS hour_start,
           count(*) AS found, max(speed_reading) AS top_speed
    FROM {sql.VALID_VIOLATIONS} GROUP BY ALL),
grid AS (
    SELECT violation_type, midnight + to_hours(number) AS hour_start
    FROM (SELECT DISTINCT violation_type FROM hourly),
         (SELECT DISTINCT date_trunc('day', hour_start) AS midnight FROM hourly),
         range(24) hours(number))
SELECT violation_type, hour_start, coalesce(found, 0) AS violation_count, top_speed,
       coalesce(sum(found) OVER day_before, 0) / 24 AS trailing_mean,
       violation_count >= 5 AND violation_count > 3 * trailing_mean AS is_spike
FROM grid LEFT JOIN hourly USING (violation_type, hour_start)
WINDOW day_before AS (PARTITION BY violation_type ORDER BY hour_start
                      RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
"""


def excess_speed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket violations by speed over the limit for each vehicle type."""
    registry_dfs = read_tables(spark, data_dir, "vehicles", "cameras")
    return enforcement.compute_excess_speed_bands(
        _read_valid_violations(spark, data_dir), *registry_dfs
    )


EXCESS_SPEED_BANDS_SQL = f"""
SELECT *, violation_count / sum(violation_count) OVER (PARTITION BY vehicle_type, violation_type)
              AS band_share
FROM (SELECT coalesce(vehicle_type, '(unregistered)') AS vehicle_type, violation_type,
             CAST(least(50, greatest(0, floor((speed_reading - speed_limit) / 10) * 10)) AS INTEGER)
                 AS band_from,
             count(*) AS violation_count, count(DISTINCT car_plate) AS plate_count
      FROM {sql.VALID_VIOLATIONS}
      JOIN cameras ON camera_id = camera_id_end LEFT JOIN vehicles USING (car_plate)
      GROUP BY ALL)
"""


def violation_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per geographic grid cell, with totals that include neighbouring cells."""
    cameras_df = read_table(spark, data_dir, "cameras")
    return enforcement.build_heat_map(
        _read_valid_violations(spark, data_dir), cameras_df
    )


VIOLATION_HEAT_MAP_SQL = f"""
WITH cells AS (
    SELECT CAST(floor(location.coordinates[1] * 20) AS BIGINT) AS cell_x,
           CAST(floor(location.coordinates[2] * 20) AS BIGINT) AS cell_y,
           count(*) AS violation_count, count(DISTINCT car_plate) AS plate_count,
           count(DISTINCT camera_id) AS camera_count
    FROM {sql.VALID_VIOLATIONS} JOIN cameras ON camera_id = camera_id_end
    WHERE len(location.coordinates) = 2
      AND abs(location.coordinates[1]) <= 180 AND abs(location.coordinates[2]) <= 90
    GROUP BY ALL)
SELECT *, (SELECT CAST(sum(violation_count) AS BIGINT) FROM cells near
           WHERE abs(near.cell_x - here.cell_x) <= 1 AND abs(near.cell_y - here.cell_y) <= 1)
              AS nearby_count
FROM cells here
"""


def violation_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible weighted sample of 20 violations per camera and type for manual audit."""
    return enforcement.stratified_sample(_read_valid_violations(spark, data_dir))


def _read_valid_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_violations(read_table(spark, data_dir, "violation_ledger"))
