"""Camera health and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from pacewatch.analytics import camera_health
from pacewatch.plans import shared_sql as sql
from pacewatch.sources.snapshot import read_tables


def camera_miss_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each camera's miss rate among vehicles seen by both adjacent cameras."""
    return camera_health.compute_miss_rates(
        *read_tables(spark, data_dir, "sightings", "cameras")
    )


CAMERA_MISS_RATES_SQL = f"""
WITH middles AS (
    SELECT a.camera_id_start AS lower, a.camera_id_end AS camera_id, b.camera_id_end AS higher
    FROM {sql.segments()} a JOIN {sql.segments()} b ON b.camera_id_start = a.camera_id_end
    WHERE a.distance_km > 0 AND b.distance_km > 0 AND isfinite(a.distance_km + b.distance_km)),
runs AS (
    SELECT camera_id AS lower, lead(camera_id) OVER history AS second,
           lead(camera_id, 2) OVER history AS third,
           lead(event_time) OVER history <= event_time + INTERVAL 10 MINUTE AS second_in_time,
           lead(event_time, 2) OVER history <= event_time + INTERVAL 10 MINUTE AS third_in_time
    FROM {sql.PASSES} WHERE car_plate <> 'NOREAD'
    WINDOW history AS (PARTITION BY car_plate ORDER BY event_time, camera_id))
SELECT camera_id,
       count(*) FILTER (second = camera_id AND third = higher AND third_in_time) AS seen_count,
       count(*) FILTER (second = higher AND second_in_time) AS missed_count,
       missed_count / nullif(seen_count + missed_count, 0) AS miss_rate
FROM middles LEFT JOIN runs USING (lower) GROUP BY camera_id
"""


def camera_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unread plates, invalid speeds, duplicate IDs and delayed rows per camera and day."""
    return camera_health.build_daily_scorecard(
        *read_tables(spark, data_dir, "sightings", "cameras")
    )


CAMERA_DATA_QUALITY_SQL = """
SELECT s.camera_id, CAST(event_time AS DATE) AS event_date, c.camera_id IS NOT NULL AS is_known,
       count(*) AS row_count, count(*) FILTER (coalesce(car_plate, '') = '') AS no_plate_rows,
       count(*) FILTER (car_plate = 'NOREAD') AS unread_rows,
       count(*) - count(*) FILTER (speed_reading > 0 AND speed_reading <= 300) AS bad_speed_rows,
       count(event_id) - count(DISTINCT event_id) AS repeated_id_rows,
       count(*) FILTER (processing_time > event_time + INTERVAL 31 MINUTE) AS delayed_rows
FROM sightings s LEFT JOIN cameras c ON c.camera_id = s.camera_id GROUP BY ALL
"""


def segment_speed_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each segment's average speeds with the readings at its start and end cameras."""
    return camera_health.compute_speed_consistency(
        *read_tables(spark, data_dir, "sightings", "cameras")
    )


SEGMENT_SPEED_CONSISTENCY_SQL = f"""
SELECT camera_id_start, camera_id_end, count(*) AS passage_count, median(ratio) AS median_ratio,
       count(*) FILTER (ratio < 0.8 OR ratio > 1.25) / count(*) AS off_share
FROM (SELECT *, speed / ((reading_start + reading_end) / 2) AS ratio FROM {sql.PASSAGES})
WHERE ratio IS NOT NULL GROUP BY ALL
"""


def camera_drift_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each camera's readings over time to detect sensor drift."""
    return camera_health.compute_drift_trends(
        *read_tables(spark, data_dir, "sightings", "cameras")
    )


CAMERA_DRIFT_TREND_SQL = """
SELECT camera_id, count(*) AS reading_count, avg(speed) AS mean_speed,
       CASE WHEN min(days) = max(days) THEN NULL WHEN min(speed) = max(speed) THEN 0
            ELSE regr_slope(speed, days) END AS slope_per_day,
       CASE WHEN min(days) < max(days) AND min(speed) < max(speed) THEN corr(speed, days)
       END AS correlation
FROM (SELECT camera_id, speed_reading AS speed,
             (epoch_us(event_time) - epoch_us(min(event_time) OVER (PARTITION BY camera_id)))
                 / 86400e6 AS days
      FROM sightings SEMI JOIN cameras USING (camera_id)
      WHERE event_time IS NOT NULL AND speed_reading > 0 AND speed_reading <= 300)
GROUP BY camera_id
"""
