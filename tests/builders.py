"""Test data builders. All plates, people and addresses in the tests are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pacewatch import schemas

# A Monday.
BASE_TIME = datetime(2024, 4, 1, tzinfo=timezone.utc)

# (ID, km marker, speed limit). Minimum legal travel time: 32.727272 s from 1 to 2, 40 s from 2 to 3.
ROAD_CAMERAS = ((1, 10.0, 110), (2, 11.0, 110), (3, 12.0, 90))


def time_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``BASE_TIME``."""
    return BASE_TIME + timedelta(microseconds=round(seconds * 1e6))


def make_arrow_table(schema: StructType, rows: Iterable[dict | Sequence]) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Missing fields are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType, rows: Iterable[dict | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def cameras(
    spark: SparkSession, camera_specs: Iterable[tuple] = ROAD_CAMERAS
) -> DataFrame:
    point = {"type": "Point", "coordinates": [0.0, 0.0]}
    return table(
        spark,
        schemas.CAMERA,
        [(camera, point, km, limit) for camera, km, limit in camera_specs],
    )


def make_sighting(
    camera: int, seconds: float, speed: float = 80.0, plate: str = "P", **overrides
) -> dict:
    fields = {
        "car_plate": plate,
        "camera_id": camera,
        "speed_reading": speed,
        "producer_id": "A",
    }
    return {**fields, "event_time": time_at(seconds), **overrides}


def sightings(spark: SparkSession, rows: Iterable[dict | tuple]) -> DataFrame:
    """Build a sightings DataFrame from dicts or tuples of ``make_sighting`` arguments."""
    records = [row if isinstance(row, dict) else make_sighting(*row) for row in rows]
    return table(spark, schemas.SIGHTING_SCHEMA, records)


def instant(plate: str, seconds: float, speed: float = 120.0, camera: int = 1) -> tuple:
    """Build an instantaneous violation row."""
    return (
        plate,
        schemas.INSTANTANEOUS,
        camera,
        camera,
        time_at(seconds),
        time_at(seconds),
        speed,
    )


def violations(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, schemas.VIOLATION_SCHEMA, rows)
