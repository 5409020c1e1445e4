"""Health reports that identify cameras in need of maintenance."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from pacewatch.analytics.trips import with_adjacent_passes, find_segment_passages
from pacewatch.detection.segments import filter_to_known_cameras
from pacewatch.detection.sightings import deduplicate_passes
from pacewatch.feeds import MAX_WATERMARK_DELAY
from pacewatch.functions.plates import is_readable_plate
from pacewatch.functions.speed import average_speed, is_plausible
from pacewatch.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    elapsed_micros,
    elapsed_seconds,
    utc_day,
)
from pacewatch.functions.values import has_text, is_finite, coalesce_zero
from pacewatch.operators import quantiles
from pacewatch.operators.sizing import broadcast_if_small
from pacewatch.schemas import UNREAD_PLATE

# A car seen by both neighbours of a camera within this time must have passed that camera.
MAX_TRANSIT_TIME = 10 * MINUTE

# Ratios of average speed to readings outside this range suggest a wrong camera position or clock.
CONSISTENT_RATIO_RANGE = (0.8, 1.25)


def compute_miss_rates(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Compute the fraction of cars missed by each camera between two others on a road."""

    def build_route(start_pass: Column, via: Column) -> Column:
        route = struct(
            start_pass["camera_id"].alias("lower"),
            via.alias("via"),
            col("following.camera_id").alias("higher"),
        )
        within_limit = (
            elapsed_micros(start_pass["event_time"], "following.event_time")
            <= MAX_TRANSIT_TIME
        )
        return when(within_limit, route)

    passes = with_adjacent_passes(
        deduplicate_passes(sightings.filter(is_readable_plate("car_plate")))
    )
    three_pass_route = build_route(col("previous"), col("camera_id"))
    two_pass_route = build_route(
        struct("event_time", "camera_id"), lit(None).cast("bigint")
    )
    interior_cameras = _get_interior_cameras(cameras)
    counts = (
        passes.select(inline(array(three_pass_route, two_pass_route)))
        .join(broadcast_if_small(interior_cameras), ["lower", "higher"])
        .groupBy("camera_id")
        .agg(
            count_if(col("via") == col("camera_id")).alias("seen_count"),
            count_if(isnull("via")).alias("missed_count"),
        )
    )
    miss_rate = try_divide("missed_count", col("seen_count") + col("missed_count"))
    return interior_cameras.join(counts, "camera_id", "left").select(
        "camera_id",
        coalesce_zero("seen_count"),
        coalesce_zero("missed_count"),
        miss_rate.alias("miss_rate"),
    )


def build_daily_scorecard(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Count data quality issues by type per camera and day. Null keys form their own groups."""
    delay = elapsed_seconds("event_time", "processing_time")
    daily_counts = sightings.groupBy(
        "camera_id", utc_day("event_time").alias("event_date")
    ).agg(
        count("*").alias("row_count"),
        count_if(~has_text("car_plate")).alias("no_plate_rows"),
        count_if(col("car_plate") == UNREAD_PLATE).alias("unread_rows"),
        count_if(~is_plausible("speed_reading")).alias("bad_speed_rows"),
        (count("event_id") - count_distinct("event_id")).alias("repeated_id_rows"),
        count_if(delay > MAX_WATERMARK_DELAY.total_seconds()).alias("delayed_rows"),
    )
    known_cameras = broadcast_if_small(
        cameras.select("camera_id", lit(True).alias("known"))
    )
    return daily_counts.join(known_cameras, "camera_id", "left").select(
        "camera_id",
        "event_date",
        isnotnull("known").alias("is_known"),
        *daily_counts.columns[2:]
    )


def compute_speed_consistency(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Compare average speeds with the mean of the start and end readings for each segment."""
    segment_key = ["camera_id_start", "camera_id_end"]
    passages = find_segment_passages(sightings, cameras).dropna(
        subset=["reading_start", "reading_end"]
    )
    mean_reading = (col("reading_start") + col("reading_end")) / 2
    ratio = average_speed("distance_km", col("gap_us") / SECOND) / mean_reading
    return (
        quantiles.ranked_values(passages, segment_key, ratio)
        .groupBy(*segment_key)
        .agg(
            F.sum("copies").alias("passage_count"),
            quantiles.median().alias("median_ratio"),
            quantiles.fraction_where(
                ~col("value").between(*CONSISTENT_RATIO_RANGE)
            ).alias("off_share"),
        )
    )


def compute_drift_trends(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Fit a least-squares trend to each camera's plausible readings, in km/h per day.

    The slope is null with fewer than two distinct timestamps. Constant readings have a slope of
    zero and a null correlation.
    """
    readings = sightings.filter(isnotnull("event_time") & is_plausible("speed_reading"))
    readings = filter_to_known_cameras(readings, cameras)
    # Measure time from each camera's first reading to preserve microsecond precision.
    origins = readings.groupBy("camera_id").agg(F.min("event_time").alias("origin"))
    elapsed_days = elapsed_micros("origin", "event_time") / DAY
    speed = col("speed_reading")
    # Merging partial moments adds rounding error, so use min and max to detect constant readings.
    has_variance = F.min(speed) < F.max(speed)
    covariance = when(has_variance, covar_pop(elapsed_days, speed)).otherwise(0.0)
    stddev_product = when(has_variance, sqrt(var_pop(elapsed_days) * var_pop(speed)))
    return (
        readings.join(broadcast_if_small(origins, bounded_by=cameras), "camera_id")
        .groupBy("camera_id")
        .agg(
            count("*").alias("reading_count"),
            avg(speed).alias("mean_speed"),
            try_divide(covariance, var_pop(elapsed_days)).alias("slope_per_day"),
            try_divide(covariance, stddev_product).alias("correlation"),
        )
    )


def _get_interior_cameras(cameras: DataFrame) -> DataFrame:
    """Return the cameras positioned strictly between their two neighbours."""
    window = Window.orderBy("camera_id")
    position = when(is_finite("position_km"), col("position_km"))
    is_increasing = (lag(position).over(window) < position) & (
        position < lead(position).over(window)
    )
    with_neighbours = cameras.select(
        "camera_id",
        lag("camera_id").over(window).alias("lower"),
        lead("camera_id").over(window).alias("higher"),
        is_increasing.alias("rising"),
    )
    return with_neighbours.filter("rising").drop("rising")
