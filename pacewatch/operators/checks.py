"""Split rows into accepted and rejected sets, and validate table constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, inline_outer, struct


class ConstraintError(ValueError):
    """Raised when a table violates a constraint that downstream consumers rely on."""


@dataclass(frozen=True)
class ValidationResult:
    """Validated rows, each accepted if its ``reason`` column is null and rejected otherwise."""

    rows: DataFrame

    @property
    def accepted(self) -> DataFrame:
        """Rows that passed validation."""
        return self.rows.filter(col("reason").isNull()).drop("reason")

    @property
    def rejected(self) -> DataFrame:
        """Rows that failed validation, with their rejection reason."""
        return self.rows.filter(col("reason").isNotNull())


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that must be evaluated only once per row, such as parsed text.

    The optimizer inlines a regular column's expression into every filter that references it.
    Generator output is not inlined, so these columns are wrapped in a generator.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline_outer(array(values)))


def require_constraints(
    df: DataFrame, key_col: str, required_cols: Sequence[str]
) -> int:
    """Raise unless ``key_col`` is unique and ``required_cols`` are non-null; return the row count."""
    row_count, distinct_key_count, *non_null_counts = df.agg(
        F.count("*"),
        count_distinct(key_col),
        *(F.count(name) for name in required_cols),
    ).first()
    incomplete = [
        name for name, count in zip(required_cols, non_null_counts) if count < row_count
    ]
    if incomplete:
        raise ConstraintError(f"nulls in {', '.join(incomplete)}")
    if distinct_key_count < row_count:
        raise ConstraintError(
            f"{row_count} rows share {distinct_key_count} values of {key_col}"
        )
    return row_count
