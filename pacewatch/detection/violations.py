"""Detection of instantaneous violations at cameras and average-speed violations over segments.

The two checks are independent, so one trip can produce both violation types.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from pacewatch.detection.pairing import pair_sightings
from pacewatch.detection.segments import with_speed_limit
from pacewatch.detection.sightings import PASS_KEY, filter_usable_sightings
from pacewatch.functions.speed import average_speed, is_speeding
from pacewatch.functions.times import elapsed_seconds
from pacewatch.schemas import AVERAGE, INSTANTANEOUS, VIOLATION_SCHEMA


def flag_speeding(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Add ``speed_limit`` and ``is_speeding``, which is false at an unknown camera."""
    with_limits = with_speed_limit(sightings, cameras, how="left")
    speeding_flag = is_speeding("speed_reading", "speed_limit").alias("is_speeding")
    return with_limits.select(*sightings.columns, "speed_limit", speeding_flag)


def filter_speeding_sightings(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return the usable sightings above their camera's limit, with ``speed_limit`` added."""
    flagged = flag_speeding(filter_usable_sightings(sightings), cameras)
    return flagged.filter("is_speeding").drop("is_speeding")


def as_instant_violations(speeding_sightings: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert speeding sightings to violations that start and end at the same camera and time."""
    return speeding_sightings.select(
        "car_plate",
        lit(INSTANTANEOUS).alias("violation_type"),
        col("camera_id").alias("camera_id_start"),
        col("camera_id").alias("camera_id_end"),
        col("event_time").alias("timestamp_start"),
        col("event_time").alias("timestamp_end"),
        "speed_reading",
        *extra_cols,
    )


def as_average_violations(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert speeding pairs to violations, using the segment's average speed as the reading."""
    speed = average_speed(
        "distance_km", elapsed_seconds("timestamp_start", "timestamp_end")
    )
    violations = pairs.withColumns(
        {"violation_type": lit(AVERAGE), "speed_reading": speed}
    )
    return violations.select(*VIOLATION_SCHEMA.names, *extra_cols)


def detect_instant(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return one violation per sighting above its camera's limit, including duplicates."""
    return as_instant_violations(filter_speeding_sightings(sightings, cameras))


def detect_average(
    sightings: DataFrame, cameras: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return one violation per speeding pair with its ``extra_cols``, including duplicates."""
    return as_average_violations(pair_sightings(sightings, cameras), *extra_cols)


def detect_all(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return instantaneous and average-speed violations, including duplicates."""
    return detect_instant(sightings, cameras).unionByName(
        detect_average(sightings, cameras)
    )


def detect_distinct_average(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return the distinct average-speed violations.

    Sightings are deduplicated before pairing, where duplicates would cause fan-out.
    """
    passes = filter_usable_sightings(sightings).dropDuplicates(list(PASS_KEY))
    return as_average_violations(pair_sightings(passes, cameras, fold=False))


def detect_distinct(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return the distinct violations of both types in a batch of sightings."""
    instant_violations = detect_instant(sightings, cameras).distinct()
    return instant_violations.unionByName(detect_distinct_average(sightings, cameras))


def compare_camera_tables(
    sightings: DataFrame, current_cameras: DataFrame, revised_cameras: DataFrame
) -> DataFrame:
    """Compare violation counts under two camera tables, by end camera and violation type.

    ``newly_caught_plates`` counts the plates in each group flagged only under the revised table.
    """
    current = detect_distinct(sightings, current_cameras).withColumn(
        "is_revised", lit(False)
    )
    revised = detect_distinct(sightings, revised_cameras).withColumn(
        "is_revised", lit(True)
    )
    plate_counts = (
        current.unionByName(revised)
        .groupBy("camera_id_end", "violation_type", "car_plate")
        .agg(
            count_if(~col("is_revised")).alias("now"),
            count_if("is_revised").alias("then"),
        )
    )
    return plate_counts.groupBy("camera_id_end", "violation_type").agg(
        F.sum("now").alias("current_count"),
        F.sum("then").alias("revised_count"),
        count_if(col("now") == 0).alias("newly_caught_plates"),
    )
