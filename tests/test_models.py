"""Tests that models beat baselines on holdout data, avoid data leakage and are deterministic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from pacewatch.analytics.camera_health import compute_drift_trends
from pacewatch.functions.times import utc_day
from pacewatch.models.reoffence import predict_reoffending
from pacewatch.models.speed_profiles import learn_speed_profiles
from pacewatch.models.traffic_incidents import detect_incidents
from pacewatch.models.traffic_volume import backtest_forecast
from pacewatch.models.travel_time import backtest_travel_times
from pacewatch.plans import models
from pacewatch.plans import shared_sql as sql
from pacewatch.plans.traffic import CAMERA_HOURLY_TRAFFIC_SQL
from pacewatch.sources.snapshot import read_table, read_tables
from tests.builders import time_at, cameras, make_sighting, sightings
from tests.comparison import (
    assert_same_result,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)

HOUR_S = 3600
DAY_S = 24 * HOUR_S


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize(("snapshot", "allowed"), [("medium", 1.1), ("large", 0.97)])
def test_risk_model_meets_brier_score_and_auc_thresholds(
    spark, snapshots, snapshot, allowed
):
    scored = models.reoffence_risk_model(spark, snapshots[snapshot]).toPandas()
    labels = scored.reoffended
    assert ((scored.risk - labels) ** 2).mean() <= allowed * labels.var(ddof=0)
    baseline_auc = compute_roc_auc(scored.prior_days, labels)
    assert compute_roc_auc(scored.risk, labels) >= baseline_auc - 0.05


@pytest.mark.parametrize(
    ("days", "allowed"), [(31, 1.1), (35, 1.1), (42, 0.97), (56, 0.97)]
)
def test_risk_model_trains_on_short_ledger_history(spark, snapshots, days, allowed):
    ledger_df = read_table(spark, snapshots["large"], "violation_ledger")
    age_days = datediff(
        ledger_df.agg(F.max("violation_date")).scalar(), "violation_date"
    )
    scored = predict_reoffending(ledger_df.where(age_days < days)).toPandas()
    labels = scored.reoffended
    assert ((scored.risk - labels) ** 2).mean() <= allowed * labels.var(ddof=0)


def test_risk_model_scores_exactly_the_plates_with_prior_violations(spark, snapshots):
    expected_sql = """
        SELECT car_plate, count(*) FILTER (age >= 28) AS prior_days, min(age) < 28 AS reoffended
        FROM (SELECT DISTINCT car_plate, max(violation_date) OVER () - violation_date AS age
              FROM violation_ledger WHERE len(violations) > 0)
        GROUP BY ALL HAVING prior_days > 0"""
    scored = models.reoffence_risk_model(spark, snapshots["odd"])
    assert_same_result(scored.drop("risk"), run_sql(expected_sql, snapshots["odd"]))
    assert all(0 <= row.risk <= 1 for row in scored.collect())


def test_risk_scores_do_not_depend_on_holdout_labels(spark, snapshots):
    ledger_df = read_table(spark, snapshots["medium"], "violation_ledger")
    age_days = datediff(
        ledger_df.agg(F.max("violation_date")).scalar(), "violation_date"
    )
    altered_df = ledger_df.withColumn(
        "car_plate", when(age_days < 20, "X").otherwise(col("car_plate"))
    )
    original_scores, altered_scores = (
        collect_sorted_rows(predict_reoffending(df).drop("reoffended"))
        for df in (ledger_df, altered_df.repartition(5))
    )
    assert original_scores == altered_scores


HOLDOUT_PASSAGES_SQL = f"""
    WITH known AS (
        SELECT *, CAST(timestamp_start AS DATE) + 3
                  > (SELECT CAST(max(event_time) AS DATE) FROM {sql.PASSES}) AS is_held_out
        FROM {sql.PASSAGES})
    SELECT car_plate, camera_id_start, timestamp_start, seconds AS actual_seconds,
           median(seconds) FILTER (NOT is_held_out) OVER (PARTITION BY camera_id_start) AS usual
    FROM known QUALIFY is_held_out"""


@pytest.mark.parametrize("snapshot", ["medium", "odd"])
def test_travel_time_model_predicts_every_holdout_passage(spark, snapshots, snapshot):
    predictions = models.travel_time_model(spark, snapshots[snapshot]).toArrow()
    expected = run_sql(HOLDOUT_PASSAGES_SQL, snapshots[snapshot])
    assert_same_result(
        predictions.drop_columns("predicted_seconds"), expected.drop_columns("usual")
    )

    predictions = predictions.to_pandas()
    expected = expected.to_pandas()
    assert predictions.predicted_seconds.between(1e-6, HOUR_S).all()
    if snapshot == "medium":
        median_abs_error = (
            (predictions.predicted_seconds - predictions.actual_seconds).abs().median()
        )
        assert (
            median_abs_error
            <= 0.7 * (expected.usual - expected.actual_seconds).abs().median()
        )


def test_travel_time_model_trains_only_on_days_before_holdout(spark):
    training_rows = [(1, 0, 100.0), (2, 45)]
    holdout_rows = [(1, 3 * DAY_S, 50.0), (2, 3 * DAY_S + 7, 60.0), (3, 3 * DAY_S + 9)]
    null_speed_rows = [(1, 4 * DAY_S, None), (2, 4 * DAY_S + 8)]
    sightings_df = sightings(spark, training_rows + holdout_rows + null_speed_rows)
    predictions = backtest_travel_times(sightings_df, cameras(spark))
    travel_times = predictions.select("actual_seconds", "predicted_seconds")
    assert_same_rows(travel_times, [(7.0, 90.0), (2.0, 60.0), (8.0, 45.0)])


HOLDOUT_HOURS_SQL = f"""
    WITH hourly AS ({CAMERA_HOURLY_TRAFFIC_SQL})
    SELECT camera_id, hour_start, sighting_count AS actual_count,
           lag(sighting_count, 168) OVER (PARTITION BY camera_id ORDER BY hour_start) AS last_week
    FROM hourly QUALIFY hour_start > max(hour_start) OVER () - INTERVAL 72 HOUR"""


@pytest.mark.parametrize("snapshot", ["small", "medium", "large"])
def test_forecast_beats_seasonal_naive_baseline(spark, snapshots, snapshot):
    def trimmed_mse(predicted, actual):
        squared_errors = np.sort((predicted.to_numpy() - actual.to_numpy()) ** 2)
        return squared_errors[: int(0.98 * len(squared_errors))].mean()

    forecast = models.traffic_volume_forecast(spark, snapshots[snapshot]).toArrow()
    expected = run_sql(HOLDOUT_HOURS_SQL, snapshots[snapshot])
    assert_same_result(
        forecast.drop_columns("forecast_count"), expected.drop_columns("last_week")
    )
    baseline_mse = trimmed_mse(expected["last_week"], expected["actual_count"])
    assert (
        trimmed_mse(forecast["forecast_count"], forecast["actual_count"])
        <= 0.8 * baseline_mse
    )


def test_forecast_does_not_depend_on_holdout_days(spark, snapshots):
    sightings_df, cameras_df = read_tables(
        spark, snapshots["odd"], "sightings", "cameras"
    )
    last_day_df = sightings_df.where(
        utc_day("event_time") == sightings_df.agg(utc_day(F.max("event_time"))).scalar()
    )
    original_forecast, altered_forecast = (
        backtest_forecast(df, cameras_df).drop("actual_count")
        for df in (sightings_df, sightings_df.union(last_day_df))
    )
    assert (
        original_forecast.where("forecast_count BETWEEN 0 AND 1e6").count()
        == 72 * cameras_df.count()
    )
    assert collect_sorted_rows(original_forecast) == collect_sorted_rows(
        altered_forecast
    )


def test_camera_outage_does_not_lower_forecast(spark):
    camera_hours = [(camera, hour) for camera in (1, 2) for hour in range(5 * 24)]
    online_hours = [
        (camera, hour) for camera, hour in camera_hours if camera == 1 or hour >= 12
    ]
    sightings_df = sightings(
        spark, [(camera, hour * HOUR_S) for camera, hour in online_hours] * 40
    )
    forecast = (
        backtest_forecast(sightings_df, cameras(spark))
        .groupBy("camera_id")
        .avg("forecast_count")
    )
    assert dict(forecast.collect()) == pytest.approx({1: 40, 2: 40, 3: 0}, rel=0.02)


@pytest.mark.parametrize("snapshot", ["medium", "odd"])
def test_speed_profile_clustering_converges_and_is_deterministic(
    spark, snapshots, snapshot
):
    sightings_df, cameras_df = read_tables(
        spark, snapshots[snapshot], "sightings", "cameras"
    )
    profiles = models.driver_speed_profiles(spark, snapshots[snapshot]).toArrow()
    assert_same_result(
        learn_speed_profiles(sightings_df.repartition(7), cameras_df), profiles
    )
    expected_sql = """
        SELECT car_plate, count(*) AS reading_count, avg(speed_reading / speed_limit) AS mean_ratio,
               count(*) FILTER (speed_reading > speed_limit) / count(*) AS speeding_share
        FROM sightings JOIN cameras USING (camera_id)
        WHERE car_plate NOT IN ('', 'NOREAD') AND speed_reading > 0 AND speed_reading <= 300
          AND speed_limit > 0
        GROUP BY ALL HAVING reading_count >= 5"""
    assert_same_result(
        profiles.select(range(4)), run_sql(expected_sql, snapshots[snapshot])
    )

    profiles_pdf = profiles.to_pandas()
    features = profiles_pdf[["mean_ratio", "speeding_share"]]
    centroids = (
        profiles_pdf.groupby("profile")[["centre_ratio", "centre_share"]]
        .first()
        .to_numpy()
    )
    squared_distances = ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 3 and centroids.tolist() == sorted(centroids.tolist())
    assert (squared_distances.argmin(axis=1) + 1 == profiles_pdf.profile).all()
    assert (
        np.hypot(
            *(features.groupby(profiles_pdf.profile).mean().to_numpy() - centroids).T
        ).max()
        <= 0.01
    )
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.5 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    "speeds", [[80.0, 80.0], [80.0, 130.0], [80.0, 80.0, 80.1, 130.0]]
)
def test_small_input_gets_one_profile_per_distinct_point(spark, speeds):
    rows = [
        make_sighting(1, 0, speed, plate=f"P{index}")
        for index, speed in enumerate(speeds)
    ]
    profiles = learn_speed_profiles(
        sightings(spark, rows * 5), cameras(spark)
    ).collect()
    assert {row.profile for row in profiles} == set(range(1, len(set(speeds)) + 1))


def test_detects_slowdown_and_blockage_but_ignores_rush_hour(spark):
    crash_hour = 2 * 24 + 13
    blockage_hour = 3 * 24 + 10
    rows = []
    for hour in range(5 * 24):
        travel_seconds = 120 if hour == crash_hour or hour % 24 == 8 else 40
        for car in range(0 if hour == blockage_hour else 20):
            start, plate = hour * HOUR_S + car, f"P{car}"
            rows += [
                make_sighting(1, start, plate=plate),
                make_sighting(2, start + travel_seconds, plate=plate),
            ]
    incidents = detect_incidents(sightings(spark, rows), cameras(spark)).select(
        "hour_start", "kind"
    )
    assert_same_rows(
        incidents,
        [
            (time_at(crash_hour * HOUR_S), "slowdown"),
            (time_at(blockage_hour * HOUR_S), "blockage"),
        ],
    )


def test_camera_outage_is_not_reported_as_blockage(spark):
    outages = {(2, 2 * 24 + 13), (1, 3 * 24 + 10)}
    rows = [
        make_sighting(camera, hour * HOUR_S + 50 * camera + car, plate=f"P{car}")
        for hour in range(5 * 24)
        for camera in (1, 2, 3)
        for car in range(20)
        if (camera, hour) not in outages
    ]
    assert detect_incidents(sightings(spark, rows), cameras(spark)).collect() == []


def test_constant_readings_show_no_drift_regardless_of_partitioning(spark):
    cameras_df = cameras(spark, [(camera, float(camera), 100) for camera in range(100)])
    rows = [
        (camera, n * 977.3, 60.1 + 0.37 * camera)
        for camera in range(100)
        for n in range(23)
    ]
    trends = compute_drift_trends(sightings(spark, rows).repartition(4), cameras_df)
    assert trends.select("slope_per_day", "correlation").distinct().collect() == [
        (0.0, None)
    ]
