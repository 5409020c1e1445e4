"""Explicit schemas for the input and stored tables. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
DATE = DateType()
BINARY = BinaryType()

# The two violation types, and the sentinel value a camera sends for an unreadable plate.
INSTANTANEOUS = "INSTANTANEOUS"
AVERAGE = "AVERAGE"
UNREAD_PLATE = "NOREAD"


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``fields`` as nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


SIGHTING_SCHEMA = build_schema(
    event_id=STRING,
    batch_id=LONG,
    car_plate=STRING,
    camera_id=LONG,
    event_time=TIMESTAMP,
    speed_reading=DOUBLE,
    producer_id=STRING,
    processing_time=TIMESTAMP,
)

MESSAGE_SCHEMA = build_schema(
    topic=STRING,
    msg_partition=INT,
    msg_offset=LONG,
    broker_time=TIMESTAMP,
    msg_value=BINARY,
)

# Schema of the JSON payload in a message's value.
MESSAGE_BODY_SCHEMA = build_schema(
    event_id=STRING,
    batch_id=LONG,
    car_plate=STRING,
    camera_id=LONG,
    timestamp=STRING,
    speed_reading=DOUBLE,
    producer_id=STRING,
    kafka_timestamp=STRING,
)

RAW_EVENT_SCHEMA = build_schema(
    line_no=LONG,
    producer_id=STRING,
    event_id=STRING,
    batch_id=STRING,
    car_plate=STRING,
    camera_id=STRING,
    event_timestamp=STRING,
    speed_reading=STRING,
)

RAW_VEHICLE_SCHEMA = build_schema(
    line_no=LONG,
    car_plate=STRING,
    owner_name=STRING,
    owner_addr=STRING,
    vechicle_type=STRING,
    registration_date=STRING,
)

RAW_CAMERA_SCHEMA = build_schema(
    line_no=LONG,
    camera_id=STRING,
    latitude=STRING,
    longitude=STRING,
    position_km=STRING,
    speed_limit=STRING,
)

VEHICLE_SCHEMA = build_schema(
    car_plate=STRING,
    owner_name=STRING,
    owner_addr=STRING,
    vehicle_type=STRING,
    registration_date=TIMESTAMP,
)

CAMERA = build_schema(
    camera_id=LONG,
    location=build_schema(type=STRING, coordinates=ArrayType(DOUBLE)),
    position_km=DOUBLE,
    speed_limit=INT,
)

# A violation's unique key is its plate plus these six fields.
VIOLATION_DETAIL_SCHEMA = build_schema(
    violation_type=STRING,
    camera_id_start=LONG,
    camera_id_end=LONG,
    timestamp_start=TIMESTAMP,
    timestamp_end=TIMESTAMP,
    speed_reading=DOUBLE,
)

VIOLATION_SCHEMA = build_schema(build_schema(car_plate=STRING), VIOLATION_DETAIL_SCHEMA)

VIOLATION_BATCH_SCHEMA = build_schema(build_schema(batch_id=LONG), VIOLATION_SCHEMA)

LEDGER_SCHEMA = build_schema(
    record_id=LONG,
    car_plate=STRING,
    violation_date=DATE,
    violations=ArrayType(VIOLATION_DETAIL_SCHEMA),
)

# Storage schema of the ledger; see ``pacewatch.ledger.records``.
LEDGER_PART_SCHEMA = build_schema(LEDGER_SCHEMA, part=INT)
