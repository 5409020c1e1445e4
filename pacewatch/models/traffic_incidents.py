"""Detect hours in which a segment's traffic deviates from its baseline, e.g. after a crash.

The baseline is the median for the same hour of day and day type (weekday or weekend). Recurring
rush-hour congestion is therefore part of the baseline, while incidents are too rare to
affect it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    median,
    sequence,
    sqrt,
    when,
)

from pacewatch.analytics.traffic import SEGMENT_KEY
from pacewatch.analytics.trips import with_adjacent_passes, find_segment_passages
from pacewatch.detection.pairing import MAX_PASSAGE_DURATION
from pacewatch.detection.segments import build_road_segments
from pacewatch.detection.sightings import deduplicate_passes
from pacewatch.functions.plates import is_readable_plate
from pacewatch.functions.speed import average_speed
from pacewatch.functions.times import (
    SECOND,
    elapsed_micros,
    hour_of_day,
    is_weekend,
    utc_day,
    utc_hour,
)
from pacewatch.functions.values import first_failed_check, is_positive
from pacewatch.operators import quantiles
from pacewatch.operators.calendar import expand_to_hourly_grid
from pacewatch.operators.sizing import broadcast_if_small
from pacewatch.sources.scratch import checkpoint_reliably

# With fewer comparable hours, the baseline speed falls back to the segment's overall median.
MIN_COMPARABLE_HOURS = 3

# Slowdown: at least this many passages, with a median speed below this fraction of the baseline.
MIN_PASSAGES = 3
SLOWDOWN_SHARE = 0.6

# Blockage: at most this fraction of the baseline volume, and more than this many Poisson
# standard deviations below it.
BLOCKAGE_SHARE = 0.2
BLOCKAGE_DEVIATIONS = 3.5


def detect_incidents(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return one row per segment and hour whose ``kind`` is ``blockage`` or ``slowdown``.

    A camera outage also leaves both adjacent segments without passages. It is not reported as a
    blockage if ``untimed_count`` shows that traffic was still flowing.
    """
    hourly = checkpoint_reliably(_hourly_flow(sightings, cameras))
    time_bounds = hourly.agg(
        F.min("hour_start").alias("first"), F.max("hour_start").alias("last")
    )
    grid = expand_to_hourly_grid(
        hourly.select(*SEGMENT_KEY).distinct(), hourly.select(utc_day("hour_start"))
    )
    first_hour, last_hour = (
        time_bounds.select(name).scalar() for name in time_bounds.columns
    )
    series = (
        grid.filter(col("hour_start").between(first_hour, last_hour))
        .join(hourly, grid.columns, "left")
        .join(
            _untimed_flow(sightings, cameras), ["camera_id_start", "hour_start"], "left"
        )
        .fillna({"passage_count": 0, "untimed_count": 0})
        .select(*hourly.columns, "untimed_count")
    )
    return (
        _with_baseline(series)
        .withColumn("kind", _classify_incident())
        .filter(isnotnull("kind"))
    )


def _classify_incident() -> Column:
    passage_count = col("passage_count")
    baseline_count = col("usual_count")
    flow = passage_count + col("untimed_count")
    is_significant_drop = baseline_count - flow > BLOCKAGE_DEVIATIONS * sqrt(
        baseline_count
    )
    is_slow = col("median_speed") < SLOWDOWN_SHARE * col("usual_speed")
    return first_failed_check(
        blockage=(flow <= BLOCKAGE_SHARE * baseline_count) & is_significant_drop,
        slowdown=(passage_count >= MIN_PASSAGES) & is_slow,
    )


def _hourly_flow(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    group_keys = [*SEGMENT_KEY, "hour_start"]
    passages = find_segment_passages(sightings, cameras).withColumn(
        "hour_start", utc_hour("timestamp_start")
    )
    speed = average_speed("distance_km", col("gap_us") / SECOND)
    return (
        quantiles.ranked_values(passages, group_keys, speed)
        .groupBy(*group_keys)
        .agg(
            F.sum("copies").alias("passage_count"),
            quantiles.median().alias("median_speed"),
        )
    )


def _untimed_flow(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Count the cars per segment and hour that were missed by one of the segment's cameras.

    These are inferred from plates that skip cameras along a road. In hours when the start camera
    has no passes at all, every car at the end camera is counted.
    """
    road_id = count_if(~is_positive("distance_km")).over(Window.orderBy("segment_no"))
    segments = (
        build_road_segments(cameras)
        .withColumn("road", road_id)
        .filter(is_positive("distance_km"))
    )

    def build_segment_lookup(camera_col: str, segment_no_alias: str) -> DataFrame:
        lookup = segments.select(
            camera_col, "road", col("segment_no").alias(segment_no_alias)
        )
        return broadcast_if_small(lookup)

    passes = deduplicate_passes(sightings)
    skipped_counts = (
        with_adjacent_passes(passes.filter(is_readable_plate("car_plate")))
        .filter(
            elapsed_micros("event_time", "following.event_time") <= MAX_PASSAGE_DURATION
        )
        .select("camera_id", "following.camera_id", utc_hour("event_time"))
        .toDF(*SEGMENT_KEY, "hour_start")
        .join(build_segment_lookup("camera_id_start", "first"), "camera_id_start")
        .join(build_segment_lookup("camera_id_end", "last"), ["camera_id_end", "road"])
        .filter(col("first") < col("last"))
        .select(explode(sequence("first", "last")).alias("driven"), "hour_start")
        .groupBy("driven", "hour_start")
        .count()
        .join(build_segment_lookup("camera_id_start", "driven"), "driven")
    )
    keys = ["camera_id_start", "hour_start"]
    camera_counts = passes.groupBy(
        "camera_id", utc_hour("event_time").alias("hour_start")
    ).count()
    outage_counts = (
        camera_counts.withColumnRenamed("camera_id", "camera_id_end")
        .join(broadcast_if_small(segments), "camera_id_end")
        .join(
            camera_counts.withColumnRenamed("camera_id", "camera_id_start"),
            keys,
            "left_anti",
        )
    )
    combined = skipped_counts.select(*keys, "count").union(
        outage_counts.select(*keys, "count")
    )
    return combined.groupBy(*keys).agg(F.max("count").alias("untimed_count"))


def _with_baseline(series: DataFrame) -> DataFrame:
    """Add the ``usual_speed`` and ``usual_count`` baseline columns.

    Each window partition has one row per hour, so its size is bounded by the date range.
    """
    segment_window = Window.partitionBy(*SEGMENT_KEY)
    seasonal_window = Window.partitionBy(
        *SEGMENT_KEY, is_weekend("hour_start"), hour_of_day("hour_start")
    )
    speed = median("median_speed")
    has_enough_history = (
        count("median_speed").over(seasonal_window) >= MIN_COMPARABLE_HOURS
    )
    return series.withColumn("usual_speed", speed.over(segment_window)).withColumns(
        {
            "usual_speed": when(
                has_enough_history, speed.over(seasonal_window)
            ).otherwise(col("usual_speed")),
            "usual_count": median("passage_count").over(seasonal_window),
        }
    )
