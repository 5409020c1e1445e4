"""Reports on all traffic in the sighting archive."""

from pyspark.sql import DataFrame, SparkSession

from pacewatch.analytics import traffic, trips
from pacewatch.plans import shared_sql as sql
from pacewatch.sources.snapshot import read_table, read_tables


def sighting_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sightings to one row per camera pass, merging repeats and double triggers."""
    return trips.merge_report_bursts(read_table(spark, data_dir, "sightings"))


SIGHTING_DEDUPLICATION_SQL = f"""
WITH marked AS (
    SELECT *, event_time > lag(event_time) OVER history + INTERVAL 1 SECOND AS opens
    FROM {sql.LOCATED_SIGHTINGS} WINDOW history AS (PARTITION BY car_plate, camera_id ORDER BY event_time))
SELECT car_plate, camera_id, min(event_time) AS first_time, max(event_time) AS last_time,
       count(*) AS row_count, count(DISTINCT event_id) AS event_id_count,
       max(speed_reading) FILTER (isfinite(speed_reading)) AS top_speed
FROM (SELECT *, count(*) FILTER (opens)
                    OVER (PARTITION BY car_plate, camera_id ORDER BY event_time) AS burst
      FROM marked)
GROUP BY car_plate, camera_id, burst
"""


def camera_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each camera's hourly volume, mean speed and speeding share, including empty hours."""
    return traffic.compute_hourly_traffic(
        *read_tables(spark, data_dir, "sightings", "cameras")
    )


CAMERA_HOURLY_TRAFFIC_SQL = """
WITH seen AS (
    SELECT camera_id, date_trunc('hour', event_time) AS hour_start, event_time, speed_limit,
           nullif(car_plate, '') AS plate,
           CASE WHEN isfinite(speed_reading) THEN speed_reading END AS speed
    FROM sightings JOIN cameras USING (camera_id) WHERE event_time IS NOT NULL),
grid AS (
    SELECT camera_id, midnight + to_hours(number) AS hour_start
    FROM cameras, (SELECT DISTINCT date_trunc('day', hour_start) AS midnight FROM seen),
         range(24) hours(number))
SELECT camera_id, hour_start, count(event_time) AS sighting_count,
       count(DISTINCT plate) AS plate_count, avg(speed) AS mean_speed,
       count(*) FILTER (speed > speed_limit) AS speeding_count,
       count(*) FILTER (speed > speed_limit) / nullif(count(speed), 0) AS speeding_share
FROM grid LEFT JOIN seen USING (camera_id, hour_start) GROUP BY ALL
"""


def camera_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 85th and 95th percentiles of each camera's speed readings."""
    return traffic.compute_speed_percentiles(
        *read_tables(spark, data_dir, "sightings", "cameras")
    )


CAMERA_SPEED_PERCENTILES_SQL = """
SELECT camera_id, speed_limit, n AS reading_count, speeds[(n * 50 + 99) // 100] AS p50,
       speeds[(n * 85 + 99) // 100] AS p85, speeds[(n * 95 + 99) // 100] AS p95,
       lawful / n AS lawful_share
FROM (SELECT camera_id, speed_limit, count(*) AS n,
             list(speed_reading ORDER BY speed_reading) AS speeds,
             count(*) FILTER (speed_reading <= speed_limit) AS lawful
      FROM sightings JOIN cameras USING (camera_id)
      WHERE isfinite(speed_reading) AND speed_reading > 0 GROUP BY ALL)
"""


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly travel time statistics for each segment."""
    return traffic.compute_travel_times(
        *read_tables(spark, data_dir, "sightings", "cameras")
    )


SEGMENT_TRAVEL_TIMES_SQL = f"""
SELECT camera_id_start, camera_id_end, date_trunc('hour', timestamp_start) AS hour_start,
       count(*) AS passage_count, median(seconds) AS median_seconds, max(seconds) AS max_seconds,
       any_value(distance_km) * count(*) / (sum(gap_us) / 1e6 / 3600) AS mean_speed
FROM {sql.PASSAGES} GROUP BY ALL
"""


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive congested hours on each segment."""
    return traffic.find_traffic_jams(
        *read_tables(spark, data_dir, "sightings", "cameras")
    )


CONGESTION_EPISODES_SQL = f"""
WITH jammed AS (
    SELECT camera_id_start, camera_id_end, date_trunc('hour', timestamp_start) AS hour_start,
           count(*) AS total, count(*) FILTER (speed < 0.7e0 * speed_limit) AS slow
    FROM {sql.PASSAGES} GROUP BY ALL HAVING total >= 3 AND slow > total / 2)
SELECT camera_id_start, camera_id_end, min(hour_start) AS episode_start,
       max(hour_start) + INTERVAL 1 HOUR AS episode_end,
       CAST(sum(total) AS BIGINT) AS passage_count, CAST(sum(slow) AS BIGINT) AS slow_count
FROM (SELECT *, hour_start - to_hours(row_number() OVER in_order) AS episode
      FROM jammed WINDOW in_order AS (PARTITION BY camera_id_start ORDER BY hour_start))
GROUP BY camera_id_start, camera_id_end, episode
"""


def origin_destination_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by origin and destination camera."""
    return trips.count_trips_by_origin_destination(
        read_table(spark, data_dir, "sightings")
    )


ORIGIN_DESTINATION_MATRIX_SQL = f"""
SELECT first_camera_id AS origin_camera_id, last_camera_id AS destination_camera_id,
       count(*) AS trip_count, count(DISTINCT car_plate) AS plate_count,
       avg({sql.micros_between_sql("trip_start", "trip_end")} / 1e6) AS mean_seconds
FROM {sql.TRIPS} WHERE car_plate <> 'NOREAD' GROUP BY ALL
"""
