"""Encoding and decoding of the JSON messages that carry sightings to the detector."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    from_json,
    lit,
    replace,
    struct,
    to_json,
    when,
)

from pacewatch.detection.sightings import unusable_reason
from pacewatch.functions.json_text import UTC_MICROS_OPTIONS, parse_json_object
from pacewatch.functions.parsing import parse_time
from pacewatch.functions.values import is_finite
from pacewatch.operators.checks import ValidationResult, with_columns_evaluated_once
from pacewatch.schemas import MESSAGE_BODY_SCHEMA, SIGHTING_SCHEMA

# Spark serialises non-finite numbers as strings, which the decoder rejects as the wrong type.
# These replacement literals round-trip to the original values.
_NON_FINITE_LITERALS = {'"NaN"': "NaN", '"Infinity"': "1e999", '"-Infinity"': "-1e999"}


def encode_events(events: DataFrame, sent_at: Column | None = None) -> DataFrame:
    """Serialise each typed event and its send timestamp to UTF-8 JSON in ``msg_value``."""
    sent_at = current_timestamp() if sent_at is None else sent_at
    overrides = {"timestamp": col("event_timestamp"), "kafka_timestamp": sent_at}
    body = [
        overrides.get(name, col(name)).alias(name) for name in MESSAGE_BODY_SCHEMA.names
    ]
    raw_json = patched_json = to_json(struct(*body), UTC_MICROS_OPTIONS)
    for quoted, replacement in _NON_FINITE_LITERALS.items():
        prefix = '"speed_reading":'
        patched_json = replace(
            patched_json, lit(prefix + quoted), lit(prefix + replacement)
        )
    payload = when(is_finite("speed_reading"), raw_json).otherwise(patched_json)
    return events.withColumn("msg_value", payload.cast("binary"))


def parse_message_bodies(messages: DataFrame) -> DataFrame:
    """Return the topic and body fields of each message, without validation."""
    body = from_json(col("msg_value").cast("string"), MESSAGE_BODY_SCHEMA)
    return messages.select("topic", body.alias("body")).select("topic", "body.*")


def decode_messages(messages: DataFrame) -> ValidationResult:
    """Decode batch or streaming messages, adding sighting columns and a rejection ``reason``.

    The reason is the first that applies:

    * ``not_json``: the value is not exactly one UTF-8 JSON object. An unquoted NaN is allowed.
    * ``wrong_type``: a known field has the wrong type, such as ``1.5`` for an id.
    * ``no_plate``, ``no_camera``, ``bad_time``, ``no_speed``: that field is missing or invalid.

    Unknown fields are ignored, and a malformed send timestamp only leaves ``processing_time``
    null.
    """
    parsed = with_columns_evaluated_once(
        messages, body=parse_json_object("msg_value", MESSAGE_BODY_SCHEMA)
    )
    decoded = with_columns_evaluated_once(
        parsed.select(*messages.columns, "body.*"),
        event_time=parse_time("timestamp"),
        processing_time=parse_time("kafka_timestamp"),
    )
    reason = coalesce("fault", unusable_reason()).alias("reason")
    return ValidationResult(
        decoded.select(*messages.columns, *SIGHTING_SCHEMA.names, reason)
    )
