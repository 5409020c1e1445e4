"""Queries that fit models on the snapshot. Predictions are returned alongside actual values."""

from pyspark.sql import DataFrame, SparkSession

from pacewatch.models.camera_bias import fit_camera_bias
from pacewatch.models.reoffence import predict_reoffending
from pacewatch.models.speed_profiles import learn_speed_profiles
from pacewatch.models.traffic_incidents import detect_incidents
from pacewatch.models.traffic_volume import backtest_forecast
from pacewatch.models.travel_time import backtest_travel_times
from pacewatch.sources.snapshot import read_table, read_tables


def camera_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bias factor of each camera's speed readings."""
    return fit_camera_bias(*read_tables(spark, data_dir, "sightings", "cameras"))


_BIAS_ITERATIONS = ",".join(f"""
effects_{step + 1} AS MATERIALIZED (
    SELECT camera_id, avg(x - plate_effect) AS effect
    FROM (SELECT *, avg(x - effect) OVER (PARTITION BY car_plate) AS plate_effect
          FROM readings JOIN effects_{step} USING (camera_id))
    GROUP BY camera_id)""" for step in range(10))

CAMERA_BIAS_FIT_SQL = f"""
WITH readings AS MATERIALIZED (
    SELECT car_plate, camera_id, speed_reading / speed_limit AS x
    FROM sightings JOIN cameras USING (camera_id)
    WHERE car_plate NOT IN ('', 'NOREAD') AND speed_reading > 0 AND speed_reading <= 300
      AND speed_limit > 0),
effects_0 AS (SELECT camera_id, 0e0 AS effect FROM cameras),{_BIAS_ITERATIONS}
SELECT camera_id, count(*) AS reading_count, avg(x) AS mean_ratio,
       1 + any_value(effect) AS bias_factor
FROM readings JOIN effects_10 USING (camera_id) GROUP BY camera_id
"""


def reoffence_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each known offender's risk of reoffending in the ledger's last four weeks."""
    return predict_reoffending(read_table(spark, data_dir, "violation_ledger"))


def travel_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest travel time predictions for every passage in the archive's last three days."""
    return backtest_travel_times(*read_tables(spark, data_dir, "sightings", "cameras"))


def traffic_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest forecasts of hourly sighting counts per camera on the archive's last three days."""
    return backtest_forecast(*read_tables(spark, data_dir, "sightings", "cameras"))


def driver_speed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster plates into three profiles by driving speed and speeding frequency."""
    return learn_speed_profiles(*read_tables(spark, data_dir, "sightings", "cameras"))


def traffic_incident_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours when a segment's speed or volume was far below its baseline for that time."""
    return detect_incidents(*read_tables(spark, data_dir, "sightings", "cameras"))
