"""Validate raw camera records and build a camera table with unique IDs and point locations."""

import sys
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from pacewatch.functions.geo import MAX_LATITUDE, MAX_LONGITUDE, geo_point
from pacewatch.functions.parsing import parse_integer, parse_number
from pacewatch.functions.values import all_failed_checks, first_failed_check, has_text
from pacewatch.operators.checks import ValidationResult, with_columns_evaluated_once


class _Rule(NamedTuple):
    parse: Callable[[str], Column]
    lowest: float
    highest: float


# Finite bounds also reject NaN, which Spark orders above every number.
_RULES = {
    "camera_id": _Rule(parse_integer, -(2**63), 2**63 - 1),
    "latitude": _Rule(parse_number, -MAX_LATITUDE, MAX_LATITUDE),
    "longitude": _Rule(parse_number, -MAX_LONGITUDE, MAX_LONGITUDE),
    "position_km": _Rule(parse_number, -sys.float_info.max, sys.float_info.max),
    "speed_limit": _Rule(parse_integer, 1, 2**31 - 1),
}


def validate_cameras(raw_df: DataFrame) -> ValidationResult:
    """Reject records with invalid fields and add a ``parsed`` struct of typed values.

    Otherwise valid records with a duplicate ID are all rejected, as the speed limit is ambiguous.
    """
    field_errors = all_failed_checks(
        **{f"bad_{name}": _build_field_error(name).isNotNull() for name in _RULES}
    )
    valid_count_per_id = count_if(isnull("reason")).over(
        Window.partitionBy("parsed.camera_id")
    )
    return ValidationResult(
        _with_parsed_fields(raw_df)
        .withColumn("reason", field_errors)
        .withColumn(
            "reason", coalesce("reason", when(valid_count_per_id > 1, "repeated_id"))
        )
    )


def find_camera_field_errors(raw_df: DataFrame) -> DataFrame:
    """Return one row per record and field that is ``missing``, ``ill_formed`` or ``out_of_range``."""
    error_structs = [
        struct(
            lit(name).alias("field"),
            _build_field_error(name).alias("fault"),
            col(name).alias("raw_text"),
        )
        for name in _RULES
    ]
    exploded_df = _with_parsed_fields(raw_df).select(
        "line_no", inline(array(*error_structs))
    )
    return exploded_df.filter(col("fault").isNotNull())


def camera_table(checked: ValidationResult) -> DataFrame:
    """Convert the accepted records to the camera table schema."""
    return checked.accepted.select("parsed.*").select(
        "camera_id",
        geo_point("longitude", "latitude").alias("location"),
        "position_km",
        col("speed_limit").try_cast("int").alias("speed_limit"),
    )


def _with_parsed_fields(raw_df: DataFrame) -> DataFrame:
    parsed_fields = struct(
        *(rule.parse(name).alias(name) for name, rule in _RULES.items())
    )
    return with_columns_evaluated_once(raw_df, parsed=parsed_fields)


def _build_field_error(name: str) -> Column:
    value, rule = col("parsed")[name], _RULES[name]
    return first_failed_check(
        missing=~has_text(name),
        ill_formed=value.isNull(),
        out_of_range=~value.between(rule.lowest, rule.highest),
    )
