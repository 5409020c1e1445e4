"""Validation, type casting and batching of raw event records from the feeds' CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    isnull,
    lit,
    size,
    sort_array,
    struct,
)

from pacewatch.functions.parsing import parse_integer, parse_number
from pacewatch.functions.values import all_failed_checks, floor_to, or_blank
from pacewatch.operators.checks import ValidationResult, with_columns_evaluated_once
from pacewatch.operators.ordered import sum_before, with_running_aggregates
from pacewatch.operators.sizing import with_group_totals
from pacewatch.sources.scratch import materialize_to_parquet

LINES_PER_BLOCK = 1 << 20


def validate_events(records: DataFrame) -> ValidationResult:
    """Reject records with a malformed ``batch_id``, ``camera_id`` or ``speed_reading``.

    Plate and timestamp are validated later by the detector. Adds a ``parsed`` struct of the three
    numbers and a flag for each: ``bad_batch_id``, ``bad_camera_id`` and ``bad_speed``.
    """
    numeric_fields = struct(
        parse_integer("batch_id").alias("batch_id"),
        parse_integer("camera_id").alias("camera_id"),
        parse_number("speed_reading").alias("speed_reading"),
    )
    flags = {
        "bad_batch_id": isnull("parsed.batch_id"),
        "bad_camera_id": isnull("parsed.camera_id"),
        "bad_speed": isnull("parsed.speed_reading"),
    }
    parsed = with_columns_evaluated_once(records, parsed=numeric_fields)
    return ValidationResult(
        parsed.withColumns({**flags, "reason": all_failed_checks(**flags)})
    )


def cast_events(validation: ValidationResult) -> DataFrame:
    """Return the accepted records with typed numeric fields and empty strings for missing text."""
    return validation.accepted.select(
        "line_no",
        "producer_id",
        or_blank("event_id"),
        "parsed.batch_id",
        or_blank("car_plate"),
        "parsed.camera_id",
        or_blank("event_timestamp"),
        "parsed.speed_reading",
    )


def with_send_order(events: DataFrame) -> DataFrame:
    """Add a ``place`` sort key: the batch's first line number, then the event's line number."""
    first_line = F.min("line_no").alias("first_line_no")
    enriched = with_group_totals(events, ["producer_id", "batch_id"], first_line)
    return enriched.select(
        *events.columns, struct("first_line_no", "line_no").alias("place")
    )


def build_event_batches(events: DataFrame) -> DataFrame:
    """Return one row per feed and batch, with its send order and event ids.

    ``events`` must be typed, with an integer ``line_no``, and is scanned once. Each batch is sorted
    in blocks, so the task handling a very large batch only has to concatenate sorted blocks.
    """
    event_ids = sort_array(collect_list(struct("line_no", "event_id")))["event_id"]
    blocks = sort_array(collect_list(struct("first_line_no", "ids")))["ids"]
    batches = (
        events.groupBy("producer_id", "batch_id", floor_to("line_no", LINES_PER_BLOCK))
        .agg(F.min("line_no").alias("first_line_no"), event_ids.alias("ids"))
        .groupBy("producer_id", "batch_id")
        .agg(
            F.min("first_line_no").alias("first_line_no"),
            flatten(blocks).alias("event_ids"),
        )
    )
    ranked_batches = with_running_aggregates(
        materialize_to_parquet(batches, "batches"),
        ["producer_id"],
        ["first_line_no"],
        floor_to("first_line_no", LINES_PER_BLOCK),
        earlier=sum_before(lit(1)),
    )
    return ranked_batches.select(
        "producer_id",
        "batch_id",
        (col("earlier") + 1).alias("send_order"),
        "first_line_no",
        size("event_ids").cast("bigint").alias("event_count"),
        "event_ids",
    )
