"""Traffic volume and speed metrics for all vehicles, including those within the speed limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    nullif,
    try_divide,
    when,
)

from pacewatch.analytics.trips import find_segment_passages
from pacewatch.detection.segments import filter_to_known_cameras, with_speed_limit
from pacewatch.functions.speed import average_speed, is_speeding
from pacewatch.functions.times import HOUR, SECOND, add_micros, utc_day, utc_hour
from pacewatch.functions.values import is_finite, is_positive, coalesce_zero
from pacewatch.operators import quantiles
from pacewatch.operators.calendar import expand_to_hourly_grid
from pacewatch.operators.sessions import merge_intervals

SEGMENT_KEY = ["camera_id_start", "camera_id_end"]

# A passage is slow below this fraction of the speed limit. A jam needs this many passages per hour.
SLOW_SPEED_RATIO = 0.7
MIN_JAM_PASSAGES = 3


def compute_hourly_traffic(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Compute volume, speed and speeding metrics per camera for every hour of days with traffic."""
    timestamped = sightings.filter(isnotnull("event_time"))
    speed = when(is_finite("speed_reading"), col("speed_reading"))
    speeding_count = count_if(is_speeding(speed, "speed_limit"))
    hourly_stats = (
        with_speed_limit(timestamped, cameras)
        .groupBy("camera_id", utc_hour("event_time").alias("hour_start"))
        .agg(
            count("*").alias("sighting_count"),
            count_distinct(nullif("car_plate", lit(""))).alias("plate_count"),
            avg(speed).alias("mean_speed"),
            speeding_count.alias("speeding_count"),
            try_divide(speeding_count, count(speed)).alias("speeding_share"),
        )
    )
    days = filter_to_known_cameras(timestamped, cameras).select(utc_day("event_time"))
    hourly_grid = expand_to_hourly_grid(cameras.select("camera_id"), days)
    return hourly_grid.join(hourly_stats, hourly_grid.columns, "left").select(
        *hourly_grid.columns,
        coalesce_zero("sighting_count"),
        coalesce_zero("plate_count"),
        "mean_speed",
        coalesce_zero("speeding_count"),
        "speeding_share",
    )


def compute_speed_percentiles(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Compute the exact median, 85th and 95th percentile speed per camera, with its speed limit."""
    readings = sightings.filter(is_positive("speed_reading") & isnotnull("camera_id"))
    ranked = quantiles.ranked_values(readings, ["camera_id"], col("speed_reading"))
    return (
        with_speed_limit(ranked, cameras)
        .groupBy("camera_id", "speed_limit")
        .agg(
            F.sum("copies").alias("reading_count"),
            *(
                quantiles.percentile(percent).alias(f"p{percent}")
                for percent in (50, 85, 95)
            ),
            quantiles.fraction_where(col("value") <= col("speed_limit")).alias(
                "lawful_share"
            ),
        )
    )


def compute_travel_times(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Compute the median and maximum travel time and the mean speed per segment and hour.

    Mean speed is total distance over total time, so a few very short times cannot inflate it.
    """
    group_key = [*SEGMENT_KEY, "hour_start", "distance_km"]
    passages = find_segment_passages(sightings, cameras).withColumn(
        "hour_start", utc_hour("timestamp_start")
    )
    passage_count = F.sum("copies")
    total_seconds = F.sum(col("value") / SECOND * col("copies"))
    return (
        quantiles.ranked_values(passages, group_key, col("gap_us"))
        .groupBy(*group_key)
        .agg(
            passage_count.alias("passage_count"),
            (quantiles.median() / SECOND).alias("median_seconds"),
            (F.max("value") / SECOND).alias("max_seconds"),
            average_speed(col("distance_km") * passage_count, total_seconds).alias(
                "mean_speed"
            ),
        )
        .drop("distance_km")
    )


def find_traffic_jams(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return intervals of consecutive hours in which most vehicles on a segment were slow."""
    speed = average_speed("distance_km", col("gap_us") / SECOND)
    is_slow = speed < SLOW_SPEED_RATIO * col("speed_limit")
    passage_count = col("passage_count")
    slow_count = col("slow_count")
    jammed_hours = (
        find_segment_passages(sightings, cameras)
        .groupBy(*SEGMENT_KEY, utc_hour("timestamp_start").alias("span_start"))
        .agg(count("*").alias("passage_count"), count_if(is_slow).alias("slow_count"))
        .filter((passage_count >= MIN_JAM_PASSAGES) & (2 * slow_count > passage_count))
        .withColumn("span_end", col("span_start"))
    )
    jams = merge_intervals(
        jammed_hours, SEGMENT_KEY, HOUR, passage_count=F.sum, slow_count=F.sum
    )
    return jams.select(
        *SEGMENT_KEY,
        col("span_start").alias("episode_start"),
        add_micros("span_end", HOUR).alias("episode_end"),
        passage_count,
        slow_count,
    )
