"""Forecast hourly sighting counts per camera.

Individual camera counts are noisy, but all cameras share a daily seasonality. Each count is
modelled as the camera's ``level`` times a seasonal factor (``rhythm``) for the hour of day and day
type (weekday or weekend). Iterative proportional fitting of the two factors to the observed
totals gives the Poisson maximum-likelihood estimate.

Window functions run over one row per camera and hour, regardless of the number of sightings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    isnotnull,
    lit,
    sequence,
    try_divide,
    when,
)

from pacewatch.detection.segments import filter_to_known_cameras
from pacewatch.functions.times import hour_of_day, is_weekend, utc_day, utc_hour
from pacewatch.operators.calendar import expand_to_hourly_grid
from pacewatch.sources.scratch import checkpoint_reliably

FORECAST_DAYS = 3

# An hour with no sightings is treated as an outage if at least this many were expected.
MIN_EXPECTED_FOR_OUTAGE = 8


def hourly_counts(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return ``actual_count`` per known camera and hour, omitting hours with no sightings."""
    valid_sightings = filter_to_known_cameras(
        sightings.filter(isnotnull("event_time")), cameras
    )
    grouped = valid_sightings.groupBy(
        "camera_id", utc_hour("event_time").alias("hour_start")
    )
    return grouped.agg(count("*").alias("actual_count"))


def forecast_counts(series: DataFrame, training_count: Column) -> DataFrame:
    """Add ``forecast_count`` per camera and hour, fitted on rows with a non-null ``training_count``.

    A rough initial fit is used only to distinguish outages from low traffic and exclude them.
    """
    expected = coalesce(col("level") * col("rhythm"), lit(0.0))
    is_outage = (col("known") == 0) & (expected >= MIN_EXPECTED_FOR_OUTAGE)
    features = series.withColumns(
        {
            "known": training_count,
            "hour": hour_of_day("hour_start"),
            "weekend": is_weekend("hour_start"),
        }
    )
    outages_masked = _fit(features, 1).withColumn(
        "known", when(~is_outage, col("known"))
    )
    # Round because the last digits depend on floating-point summation order.
    return _fit(outages_masked, 2).select(
        *series.columns, F.round(expected, 6).alias("forecast_count")
    )


def backtest_forecast(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return actual and forecast counts for the last three days, training on earlier days."""
    counts = checkpoint_reliably(hourly_counts(sightings, cameras))
    day = utc_day("hour_start")
    holdout_end = lit(counts.agg(F.max(day)).first()[0]).cast("date")
    holdout_start = date_sub(holdout_end, FORECAST_DAYS - 1)
    days = counts.select(
        explode(array_append(sequence(holdout_start, holdout_end), day))
    )
    grid = expand_to_hourly_grid(cameras.select("camera_id"), days)
    series = grid.join(counts, grid.columns, "left").fillna({"actual_count": 0})
    training_count = when(day < holdout_start, col("actual_count"))
    return forecast_counts(series, training_count).filter(day >= holdout_start)


def _fit(features: DataFrame, iterations: int) -> DataFrame:
    def estimate_factor(fixed_factor_col: str, *group_keys: str) -> Column:
        window = Window.partitionBy(*group_keys)
        exposure = F.sum(when(isnotnull("known"), col(fixed_factor_col)))
        return try_divide(F.sum("known").over(window), exposure.over(window))

    # Fall back to the hour-of-day factor if the history has only weekdays or only weekends.
    seasonality = coalesce(
        estimate_factor("level", "hour", "weekend"), estimate_factor("level", "hour")
    )
    fitted = features.withColumn("rhythm", lit(1.0))
    for _ in range(iterations):
        fitted = fitted.withColumn("level", estimate_factor("rhythm", "camera_id"))
        fitted = fitted.withColumn("rhythm", seasonality)
    return fitted
