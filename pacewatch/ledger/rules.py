"""Validation rules for violations written to the ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, struct

from pacewatch.functions.values import all_failed_checks
from pacewatch.operators.checks import ValidationResult
from pacewatch.schemas import AVERAGE, INSTANTANEOUS, VIOLATION_DETAIL_SCHEMA


def validate_violations(violations: DataFrame) -> ValidationResult:
    """Reject violations with a null field or unknown type; ``reason`` lists the failing columns."""
    field_checks = _build_field_checks(struct(*VIOLATION_DETAIL_SCHEMA.names))
    reason = all_failed_checks(car_plate=isnull("car_plate"), **field_checks)
    return ValidationResult(violations.withColumn("reason", reason))


def is_invalid_element(element: Column) -> Column:
    """Return whether a stored violation is null or fails the current validation rules."""
    return all_failed_checks(**_build_field_checks(element)).isNotNull()


def _build_field_checks(violation: Column) -> dict[str, Column]:
    field_checks = {
        name: violation[name].isNull() for name in VIOLATION_DETAIL_SCHEMA.names
    }
    field_checks["violation_type"] |= ~violation["violation_type"].isin(
        INSTANTANEOUS, AVERAGE
    )
    return field_checks
