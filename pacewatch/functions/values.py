"""Scalar column helpers. Predicates return false, never null, for null input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
)

ColumnOrName = Column | str

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_NUMBER_BITS = 33


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def has_text(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty. Whitespace counts as text."""
    return to_column(text).isNotNull() & (to_column(text) != "")


def is_finite(number: ColumnOrName) -> Column:
    """Check that a number is not null, NaN or infinite."""
    return to_column(number).isNotNull() & (F.abs(number) < math.inf)


def is_positive(number: ColumnOrName) -> Column:
    """Check that a number is finite and greater than zero."""
    return is_finite(number) & (to_column(number) > 0)


def floor_to(number: ColumnOrName, step: Column | int) -> Column:
    """Round an integer towards negative infinity to a multiple of ``step``."""
    return to_column(number) - pmod(number, step)


def or_blank(name: str) -> Column:
    """Replace nulls in the string column ``name`` with the empty string."""
    return coalesce(name, lit("")).alias(name)


def coalesce_zero(name: str) -> Column:
    """Replace nulls in the numeric column ``name`` with zero."""
    return coalesce(name, lit(0)).alias(name)


def row_index_in_partition() -> Column:
    """Return the 0-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_NUMBER_BITS) - 1)


def first_failed_check(**checks: Column) -> Column:
    """Return the name of the first true failure condition, or null if there is none."""
    return coalesce(*(when(failed, name) for name, failed in checks.items()))


def all_failed_checks(**checks: Column) -> Column:
    """Return the comma-separated names of the true failure conditions, or null if there is none."""
    names = concat_ws(",", *(when(failed, name) for name, failed in checks.items()))
    return when(names != "", names)
