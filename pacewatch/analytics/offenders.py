"""Offender reports. ``violations`` must be deduplicated, as returned by ``get_valid_violations``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from pacewatch.detection.segments import with_speed_limit
from pacewatch.functions.times import MINUTE, utc_day, utc_hour
from pacewatch.operators.components import connected_components
from pacewatch.operators.ordered import top_per_group
from pacewatch.operators.sessions import merge_intervals
from pacewatch.schemas import AVERAGE, INSTANTANEOUS
from pacewatch.sources.scratch import checkpoint_reliably

INCIDENT_GAP = 5 * MINUTE


def build_daily_notices(
    violations: DataFrame, vehicles: DataFrame, cameras: DataFrame
) -> DataFrame:
    """Build one notice per plate and day, addressed to the registered owner if there is one."""
    violation_type = col("violation_type")
    daily_stats = (
        with_speed_limit(violations, cameras, "camera_id_end", "left")
        .groupBy("car_plate", utc_day("timestamp_start").alias("violation_date"))
        .agg(
            count_if(violation_type == INSTANTANEOUS).alias("instant_count"),
            count_if(violation_type == AVERAGE).alias("average_count"),
            F.max("speed_reading").alias("top_speed"),
            F.max(col("speed_reading") - col("speed_limit")).alias("top_excess"),
        )
    )
    return daily_stats.join(vehicles.drop("registration_date"), "car_plate", "left")


def find_habitual_offenders(
    violations: DataFrame, min_days: int = 3, window_days: int = 30
) -> DataFrame:
    """Find plates with violations on at least ``min_days`` days in a rolling ``window_days`` window.

    The windows run over one row per plate and day, so the number of days bounds their size.
    """
    by_plate_day = violations.groupBy(
        "car_plate", unix_date(utc_day("timestamp_start")).alias("day")
    )
    window = Window.partitionBy("car_plate").orderBy("day")
    # Gaps and islands: day minus row number is constant across consecutive days.
    daily_stats = by_plate_day.count().withColumns(
        {
            "recent": count("*").over(window.rangeBetween(1 - window_days, 0)),
            "streak": col("day") - row_number().over(window),
        }
    )
    qualifying_day = when(col("recent") >= min_days, date_from_unix_date("day"))
    return (
        daily_stats.withColumn(
            "length", count("*").over(Window.partitionBy("car_plate", "streak"))
        )
        .groupBy("car_plate")
        .agg(
            F.min(qualifying_day).alias("qualified_on"),
            F.max("recent").alias("peak_days"),
            count("*").alias("offence_days"),
            F.sum("count").alias("violation_count"),
            F.max("length").alias("longest_streak"),
        )
        .filter(isnotnull("qualified_on"))
    )


def find_top_offenders(violations: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top plates by violation count per end camera, breaking ties by speed, then plate."""
    plate_stats = violations.groupBy(
        col("camera_id_end").alias("camera_id"), "car_plate"
    ).agg(
        count("*").alias("violation_count"), F.max("speed_reading").alias("top_speed")
    )
    sort_order = [desc("violation_count"), desc("top_speed"), "car_plate"]
    ranked = top_per_group(plate_stats, ["camera_id"], sort_order, top_n)
    return ranked.select(
        "camera_id", "place", "car_plate", "violation_count", "top_speed"
    )


def group_into_incidents(
    violations: DataFrame, max_gap: int = INCIDENT_GAP
) -> DataFrame:
    """Merge a plate's violations within ``max_gap`` of each other, so a trip is charged once."""
    intervals = violations.select(
        "car_plate",
        col("timestamp_start").alias("span_start"),
        greatest("timestamp_start", "timestamp_end").alias("span_end"),
        lit(1).alias("violation_count"),
        (col("violation_type") == AVERAGE).cast("int").alias("average_count"),
        col("speed_reading").alias("top_speed"),
    )
    merged = merge_intervals(
        intervals,
        ["car_plate"],
        max_gap,
        violation_count=F.sum,
        average_count=F.sum,
        top_speed=F.max,
    )
    return merged.withColumnsRenamed(
        {"span_start": "incident_start", "span_end": "incident_end"}
    )


def find_sustained_speeding(violations: DataFrame) -> DataFrame:
    """Find chains of average-speed violations linked transitively by shared sightings.

    Repeated camera triggers make chains fork and merge, so a chain is a connected component of
    the graph with sightings as nodes and violations as edges.
    """
    start, end = (
        struct(
            "car_plate",
            col(f"timestamp_{side}").alias("time"),
            col(f"camera_id_{side}").alias("camera"),
        ).alias(side)
        for side in ("start", "end")
    )
    average_violations = violations.filter(col("violation_type") == AVERAGE)
    # Partition by plate and hour so that nearly every chain resolves in a single iteration.
    partitioned = average_violations.repartition(
        "car_plate", utc_hour("timestamp_start")
    )
    edges = checkpoint_reliably(
        partitioned.select(start, end, "speed_reading").sortWithinPartitions("start")
    )
    chains = connected_components(edges.select("start", "end")).toDF("start", "chain")
    first_sighting = F.min(least("start", "end"))
    last_sighting = F.max(greatest("start", "end"))
    summary = (
        edges.join(chains, "start")
        .groupBy("chain")
        .agg(
            first_sighting["car_plate"].alias("car_plate"),
            first_sighting["camera"].alias("camera_id_start"),
            first_sighting["time"].alias("timestamp_start"),
            last_sighting["camera"].alias("camera_id_end"),
            last_sighting["time"].alias("timestamp_end"),
            count("*").alias("violation_count"),
            count_distinct("start.camera", "end.camera").alias("segment_count"),
            F.max("speed_reading").alias("top_speed"),
        )
    )
    return summary.drop("chain")
