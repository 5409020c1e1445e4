"""Detect duplicate keys in the registry files before loading them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pacewatch.functions.parsing import parse_integer
from pacewatch.functions.values import has_text


def find_duplicate_keys(
    raw_vehicles_df: DataFrame, raw_cameras_df: DataFrame
) -> DataFrame:
    """Return plates and camera IDs that appear in multiple records, including invalid records.

    Plates are compared as exact strings and camera IDs as integers, so ``07`` duplicates ``7``.
    """
    plates_df = raw_vehicles_df.select(
        lit("vehicle_rows").alias("table_name"),
        col("car_plate").alias("key_value"),
        "line_no",
    )
    camera_ids_df = raw_cameras_df.select(
        lit("camera_rows").alias("table_name"),
        parse_integer("camera_id").cast("string").alias("key_value"),
        "line_no",
    )
    return (
        plates_df.unionByName(camera_ids_df)
        .filter(has_text("key_value"))
        .groupBy("table_name", "key_value")
        .agg(
            count("*").alias("row_count"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .filter(col("row_count") > 1)
    )
