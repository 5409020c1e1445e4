"""Predict a car's travel time from the start of a segment to the next camera.

At constant speed, travel time is the segment length divided by the entry speed. To account for
bends, gradients and speed limit changes, the model fits an *effective length* per segment: the
median of travel time multiplied by entry speed. The median is robust to congestion and misread
plates. Cars without a plausible speed reading fall back to the segment's median travel time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, greatest, least, lit, when

from pacewatch.analytics.trips import find_segment_passages
from pacewatch.detection.sightings import has_pass_key
from pacewatch.functions.speed import SECONDS_PER_HOUR, is_plausible
from pacewatch.functions.times import SECOND, utc_day
from pacewatch.operators import quantiles
from pacewatch.operators.sizing import broadcast_if_small
from pacewatch.sources.scratch import checkpoint_reliably

HELD_OUT_DAYS = 3


def fit_travel_times(passages: DataFrame) -> DataFrame:
    """Fit ``effective_km`` and ``usual_seconds`` per segment from the training ``passages``."""
    seconds = col("gap_us") / SECOND
    measures = passages.select(
        "camera_id_start",
        (seconds / SECONDS_PER_HOUR * _entry_speed()).alias("effective_km"),
        seconds.alias("usual_seconds"),
    )
    measure_cols = measures.columns[1:]
    unpivoted = measures.unpivot(
        "camera_id_start", measure_cols, "measure", "amount"
    ).filter("amount > 0")
    return (
        quantiles.ranked_values(
            unpivoted, ["camera_id_start", "measure"], col("amount")
        )
        .groupBy("camera_id_start")
        .pivot("measure", measure_cols)
        .agg(quantiles.median())
    )


def predicted_seconds() -> Column:
    """Return the predicted travel time for a passage joined to its fitted parameters.

    Segments not seen in training fall back to the distance between their road markers.
    """
    length_km = coalesce("effective_km", "distance_km")
    seconds = coalesce(
        length_km / _entry_speed() * SECONDS_PER_HOUR,
        col("usual_seconds"),
        length_km / greatest("speed_limit", lit(1)) * SECONDS_PER_HOUR,
    )
    return greatest(least(seconds, lit(SECONDS_PER_HOUR)), lit(1 / SECOND))


def backtest_travel_times(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return actual and predicted times for the last three days, training on earlier days."""
    last_day = (
        sightings.filter(has_pass_key()).agg(utc_day(F.max("event_time"))).scalar()
    )
    is_held_out = datediff(last_day, utc_day("timestamp_start")) < HELD_OUT_DAYS
    passages = checkpoint_reliably(
        find_segment_passages(sightings, cameras).withColumn("is_held_out", is_held_out)
    )
    model_params = fit_travel_times(passages.filter(~col("is_held_out")))
    return (
        passages.filter("is_held_out")
        .join(
            broadcast_if_small(model_params, bounded_by=cameras),
            "camera_id_start",
            "left",
        )
        .select(
            "car_plate",
            "camera_id_start",
            "timestamp_start",
            (col("gap_us") / SECOND).alias("actual_seconds"),
            predicted_seconds().alias("predicted_seconds"),
        )
    )


def _entry_speed() -> Column:
    return when(is_plausible("reading_start"), col("reading_start"))
