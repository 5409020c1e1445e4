"""Prepare valid speed readings for modelling per-vehicle driving behaviour."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pacewatch.detection.segments import order_cameras
from pacewatch.functions.plates import is_readable_plate
from pacewatch.functions.speed import is_plausible
from pacewatch.operators.sizing import broadcast_if_small


def compute_speed_ratios(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return valid readings with their ``ratio`` of speed to speed limit.

    A valid reading has a readable plate, a plausible speed and a known camera with a positive limit.
    """
    limits = order_cameras(cameras).filter(col("speed_limit") > 0)
    return (
        sightings.filter(is_readable_plate("car_plate") & is_plausible("speed_reading"))
        .join(broadcast_if_small(limits), "camera_id")
        .withColumn("ratio", col("speed_reading") / col("speed_limit"))
    )
