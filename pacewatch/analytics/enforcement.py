"""Reports on the location, timing and severity of speed violations.

``violations`` must be deduplicated, as returned by ``get_valid_violations``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from pacewatch.detection.segments import with_speed_limit
from pacewatch.functions.geo import has_valid_coordinates, latitude_of, longitude_of
from pacewatch.functions.times import DAY, HOUR, utc_day, utc_hour
from pacewatch.operators.calendar import expand_to_hourly_grid
from pacewatch.operators.ordered import top_per_group
from pacewatch.operators.sizing import broadcast_if_small
from pacewatch.schemas import AVERAGE, INSTANTANEOUS, VIOLATION_SCHEMA
from pacewatch.sources.scratch import checkpoint_reliably

# An hour is a spike if it reaches the minimum count and exceeds this multiple of the trailing mean.
SPIKE_MIN_COUNT = 5
SPIKE_FACTOR = 3

# Excess speeds in km/h. The last band is open-ended.
BAND_WIDTH = 10
LAST_BAND_START = 50
UNREGISTERED = "(unregistered)"

CELLS_PER_DEGREE = 20


def build_totals_cube(violations: DataFrame) -> DataFrame:
    """Build a cube of totals by day, end camera and type. Rolled-up dimensions are null."""
    dimensions = ["violation_date", "camera_id_end", "violation_type"]
    return (
        violations.withColumn("violation_date", utc_day("timestamp_start"))
        .cube(*dimensions)
        .agg(
            F.count("*").alias("violation_count"),
            count_distinct("car_plate").alias("plate_count"),
            avg("speed_reading").alias("mean_speed"),
            F.max("speed_reading").alias("top_speed"),
        )
    )


def compute_hourly_trend(violations: DataFrame) -> DataFrame:
    """Compare hourly counts per type with the trailing 24-hour mean and flag spikes.

    The result covers every hour of each day that has violations.
    """
    join_key = ["violation_type", "hour_start"]
    hourly = checkpoint_reliably(
        violations.groupBy(
            "violation_type", utc_hour("timestamp_start").alias("hour_start")
        ).agg(
            F.count("*").alias("violation_count"),
            F.max("speed_reading").alias("top_speed"),
        )
    )
    violation_types = hourly.select("violation_type").distinct()
    days = hourly.select(utc_day("hour_start"))
    series = (
        expand_to_hourly_grid(violation_types, days)
        .join(hourly, join_key, "left")
        .fillna({"violation_count": 0})
    )

    window = Window.partitionBy("violation_type").orderBy(unix_micros("hour_start"))
    trailing_sum = zeroifnull(
        F.sum("violation_count").over(window.rangeBetween(-DAY, -HOUR))
    )
    count = col("violation_count")
    return series.withColumns(
        {
            "trailing_mean": trailing_sum / 24,
            "is_spike": (count >= SPIKE_MIN_COUNT)
            & (24 * count > SPIKE_FACTOR * trailing_sum),
        }
    )


def summarize_hidden_speeding(violations: DataFrame) -> DataFrame:
    """Count average-speed violations per segment with no instantaneous violation at either end."""
    violation_type = col("violation_type")
    instant_violations = violations.filter(violation_type == INSTANTANEOUS).select(
        "car_plate", "camera_id_start", "timestamp_start", lit(True)
    )
    average_violations = violations.filter(violation_type == AVERAGE)
    for side in ("start", "end"):
        join_key = ["car_plate", f"camera_id_{side}", f"timestamp_{side}"]
        instant_flags = instant_violations.distinct().toDF(
            *join_key, f"flashed_at_{side}"
        )
        average_violations = average_violations.join(instant_flags, join_key, "left")
    is_hidden = isnull("flashed_at_start") & isnull("flashed_at_end")
    return average_violations.groupBy("camera_id_start", "camera_id_end").agg(
        F.count("*").alias("average_count"),
        count_if(is_hidden).alias("hidden_count"),
        count_distinct(when(is_hidden, col("car_plate"))).alias("hidden_plates"),
        (count_if(is_hidden) / F.count("*")).alias("hidden_share"),
    )


def compute_excess_speed_bands(
    violations: DataFrame, vehicles: DataFrame, cameras: DataFrame
) -> DataFrame:
    """Compute the distribution of violations across excess speed bands per vehicle type."""
    excess = col("speed_reading") - col("speed_limit")
    clamped_excess = least(greatest(excess, lit(0)), lit(LAST_BAND_START))
    band = (
        (floor(clamped_excess / BAND_WIDTH) * BAND_WIDTH).cast("int").alias("band_from")
    )
    plate_counts = (
        with_speed_limit(violations, cameras, "camera_id_end")
        .groupBy("car_plate", "violation_type", band)
        .count()
    )
    vehicle_type = coalesce("vehicle_type", lit(UNREGISTERED)).alias("vehicle_type")
    band_counts = (
        plate_counts.join(vehicles, "car_plate", "left")
        .groupBy(vehicle_type, "violation_type", "band_from")
        .agg(F.sum("count").alias("violation_count"), F.count("*").alias("plate_count"))
    )
    group_total = F.sum("violation_count").over(
        Window.partitionBy("vehicle_type", "violation_type")
    )
    return band_counts.withColumn("band_share", col("violation_count") / group_total)


def build_heat_map(violations: DataFrame, cameras: DataFrame) -> DataFrame:
    """Count violations per grid cell of the end camera and in each cell's 3x3 neighbourhood."""
    camera_cells = cameras.filter(has_valid_coordinates("location")).select(
        col("camera_id").alias("camera_id_end"),
        floor(longitude_of("location") * CELLS_PER_DEGREE).alias("cell_x"),
        floor(latitude_of("location") * CELLS_PER_DEGREE).alias("cell_y"),
    )
    cell_counts = (
        violations.join(broadcast_if_small(camera_cells), "camera_id_end")
        .groupBy("cell_x", "cell_y")
        .agg(
            F.count("*").alias("violation_count"),
            count_distinct("car_plate").alias("plate_count"),
            count_distinct("camera_id_end").alias("camera_count"),
        )
    )
    # Sum violation counts over the 3x3 neighbourhood; take other metrics from the centre cell only.
    offsets = explode(lit([-1, 0, 1]))
    is_centre = (col("east") == 0) & (col("north") == 0)
    centre_metrics = [
        F.max(when(is_centre, col(name))).alias(name)
        for name in cell_counts.columns[2:]
    ]
    return (
        cell_counts.withColumn("east", offsets)
        .withColumn("north", offsets)
        .groupBy(
            (col("cell_x") + col("east")).alias("cell_x"),
            (col("cell_y") + col("north")).alias("cell_y"),
        )
        .agg(*centre_metrics, F.sum("violation_count").alias("nearby_count"))
        .filter(isnotnull("violation_count"))
    )


def stratified_sample(
    violations: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample uniformly without replacement per end camera and type, and add sampling weights.

    Rows are ranked by a seeded hash of all violation columns, so the sample is independent of
    row order and deterministic across task retries.
    """
    stratum_key = ["camera_id_end", "violation_type"]
    other_cols = [name for name in VIOLATION_SCHEMA.names if name not in stratum_key]
    row_hash = xxhash64(lit(seed), *VIOLATION_SCHEMA.names)
    sample = top_per_group(
        violations, stratum_key, [row_hash, *other_cols], per_stratum
    )
    stratum_sizes = violations.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return sample.join(stratum_sizes, stratum_key).select(
        *stratum_key,
        col("place").alias("draw_no"),
        "stratum_size",
        weight.alias("weight"),
        *other_cols,
    )
