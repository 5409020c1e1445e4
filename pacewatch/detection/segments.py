"""Road segments and camera lookups. Traffic passes the cameras in ascending id order.

The windows in this module are unpartitioned: the camera table has one row per installed camera
and does not grow with traffic volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, row_number

from pacewatch.functions.speed import min_travel_micros
from pacewatch.operators.sizing import broadcast_if_small


def order_cameras(cameras: DataFrame) -> DataFrame:
    """Return each camera's id, position and limit with a 1-based ``camera_no`` in driving order."""
    camera_no = row_number().over(Window.orderBy("camera_id")).cast("bigint")
    return cameras.select(
        camera_no.alias("camera_no"), "camera_id", "position_km", "speed_limit"
    )


def build_road_segments(cameras: DataFrame) -> DataFrame:
    """Build one segment per pair of adjacent cameras, using the end camera's speed limit.

    ``distance_km`` is the signed difference of the km markers. Where the markers restart or
    repeat it is not positive; ``min_travel_us`` is then null and the segment yields no pairs.
    """
    camera_window = Window.orderBy("camera_id")
    segments = cameras.select(
        lag("camera_id").over(camera_window).alias("camera_id_start"),
        col("camera_id").alias("camera_id_end"),
        (row_number().over(camera_window) - 1).cast("bigint").alias("segment_no"),
        (col("position_km") - lag("position_km").over(camera_window)).alias(
            "distance_km"
        ),
        "speed_limit",
    )
    return segments.filter(col("camera_id_start").isNotNull()).withColumn(
        "min_travel_us", min_travel_micros("distance_km", "speed_limit")
    )


def with_speed_limit(
    df: DataFrame, cameras: DataFrame, camera_col: str = "camera_id", how: str = "inner"
) -> DataFrame:
    """Add the ``speed_limit`` of each row's camera. Use a left join to keep unknown cameras."""
    limits = cameras.select(col("camera_id").alias(camera_col), "speed_limit")
    return df.join(broadcast_if_small(limits), camera_col, how)


def filter_to_known_cameras(df: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return the rows whose ``camera_id`` is in the camera table."""
    return df.join(
        broadcast_if_small(cameras.select("camera_id")), "camera_id", "left_semi"
    )
