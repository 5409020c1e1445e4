"""Estimate each camera's measurement bias, controlling for the vehicles that pass it.

The ratio of a reading to the speed limit is modelled as a plate effect plus a camera effect. The
effects are fitted by alternating least squares, each set as the mean residual given the other.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    get,
    inline,
    lit,
    struct,
)

from pacewatch.models.readings import compute_speed_ratios
from pacewatch.operators.sizing import collect_small
from pacewatch.sources.scratch import checkpoint_reliably


def fit_camera_bias(
    sightings: DataFrame, cameras: DataFrame, iterations: int = 10
) -> DataFrame:
    """Estimate each camera's ``bias_factor``: one plus its effect after the final iteration.

    Readings are shuffled once, into one row per plate with an array of per-camera totals. The
    array size is bounded by the number of cameras. Each iteration is then a single scan of those
    rows, and only the camera effects are collected to the driver between iterations.
    """
    plate_stats = checkpoint_reliably(
        compute_speed_ratios(sightings, cameras)
        .groupBy(
            "car_plate", "camera_id", col("camera_no").cast("int").alias("camera_no")
        )
        .agg(count("*").alias("readings"), F.sum("ratio").alias("total"))
        .groupBy("car_plate")
        .agg(
            collect_list(struct("camera_id", "camera_no", "readings", "total")).alias(
                "visits"
            ),
            F.sum("readings").alias("plate_readings"),
        )
        .drop("car_plate")
    )
    estimates = _refit(plate_stats, [])
    for _ in range(iterations - 1):
        effects = dict(
            collect_small(estimates.select("camera_no", "effect"), "cameras")
        )
        estimates = _refit(
            plate_stats, [effects.get(i) for i in range(max(effects, default=0) + 1)]
        )
    bias_factor = (1 + col("effect")).alias("bias_factor")
    return estimates.select("camera_id", "reading_count", "mean_ratio", bias_factor)


def _refit(
    plate_stats: DataFrame, effect_by_camera_no: list[float | None]
) -> DataFrame:
    """Fit the plate effects given the camera effects, then refit the camera effects."""
    effects = from_json(lit(json.dumps(effect_by_camera_no)), "array<double>")

    def add_residual(acc: Column, visit: Column) -> Column:
        effect = coalesce(get(effects, visit["camera_no"]), lit(0.0))
        return acc + visit["total"] - visit["readings"] * effect

    plate_effect = aggregate("visits", lit(0.0), add_residual) / col("plate_readings")
    reading_count = F.sum("readings")
    residual_sum = F.sum(col("total") - col("readings") * col("plate_effect"))
    return (
        plate_stats.select("visits", plate_effect.alias("plate_effect"))
        .select("plate_effect", inline("visits"))
        .groupBy("camera_id", "camera_no")
        .agg(
            reading_count.alias("reading_count"),
            (F.sum("total") / reading_count).alias("mean_ratio"),
            (residual_sum / reading_count).alias("effect"),
        )
    )
