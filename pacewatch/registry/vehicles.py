"""Validate raw registry records and build a vehicle table with one row per plate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnull, struct, when

from pacewatch.functions.parsing import parse_time
from pacewatch.functions.values import first_failed_check, has_text, or_blank
from pacewatch.operators.checks import ValidationResult, with_columns_evaluated_once
from pacewatch.operators.ordered import first_per_group
from pacewatch.schemas import VEHICLE_SCHEMA

# A vehicle is stored even if these are missing.
OPTIONAL_FIELDS = ("owner_name", "owner_addr", "vehicle_type")


def validate_vehicles(raw_df: DataFrame) -> ValidationResult:
    """Reject records without a plate or a valid date, and add the parsed date as ``registered_at``."""
    parsed_df = with_columns_evaluated_once(
        raw_df, registered_at=parse_time("registration_date")
    )
    reason = first_failed_check(
        no_plate=~has_text("car_plate"), bad_time=isnull("registered_at")
    )
    return ValidationResult(parsed_df.withColumn("reason", reason))


def find_vehicle_field_errors(raw_df: DataFrame) -> DataFrame:
    """Return one row per record and invalid field, flagging errors that would reject the record."""
    validated_df = validate_vehicles(raw_df).rows.withColumnRenamed(
        "vechicle_type", "vehicle_type"
    )
    field_errors = {
        name: when(~has_text(name), "missing") for name in VEHICLE_SCHEMA.names
    }
    field_errors["registration_date"] = first_failed_check(
        missing=~has_text("registration_date"), bad_time=isnull("registered_at")
    )
    return (
        validated_df.withColumns(field_errors)
        .unpivot("line_no", VEHICLE_SCHEMA.names, "field", "fault")
        .filter(col("fault").isNotNull())
        .withColumn("refuses_row", ~col("field").isin(*OPTIONAL_FIELDS))
    )


def select_valid_registrations(checked: ValidationResult) -> DataFrame:
    """Return the accepted records with the vehicle table's column names, plus ``line_no``."""
    return checked.accepted.select(
        "line_no",
        "car_plate",
        "owner_name",
        "owner_addr",
        col("vechicle_type").alias("vehicle_type"),
        col("registered_at").alias("registration_date"),
    )


def vehicle_table(checked: ValidationResult) -> DataFrame:
    """Return the latest registration for each plate, breaking ties by lowest ``line_no``."""
    latest_first = [desc("registration_date"), "line_no"]
    latest_df = first_per_group(
        select_valid_registrations(checked), ["car_plate"], latest_first
    )
    return latest_df.select(
        "car_plate", *map(or_blank, OPTIONAL_FIELDS), "registration_date"
    )


def upsert_vehicles(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert vehicles by plate, updating a row only if the incoming registration is strictly later.

    ``action`` holds the outcome for each plate: ``inserted``, ``updated``, ``kept``, or ``absent``
    (not in ``incoming_df`` and therefore unchanged).
    """
    details = struct(*VEHICLE_SCHEMA.names[1:])
    joined_df = existing_df.select("car_plate", details.alias("old")).join(
        incoming_df.select("car_plate", details.alias("new")), "car_plate", "full"
    )
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "absent")
        .when(col("new.registration_date") > col("old.registration_date"), "updated")
        .otherwise("kept")
    )
    merged_details = when(action.isin("inserted", "updated"), col("new")).otherwise(
        col("old")
    )
    merged_df = joined_df.select(
        "car_plate", merged_details.alias("vehicle"), action.alias("action")
    )
    return merged_df.select("car_plate", "vehicle.*", "action")
