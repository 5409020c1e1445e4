"""Compare results as multisets of rows, with a tolerance for floating-point sums."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pacewatch.sources.snapshot import TABLE_SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the snapshot in ``data_dir`` and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps normalized to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted((_normalize_value(row) for row in table.to_pylist()), key=_sort_key)


def assert_same_result(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert _normalize_type(pa.struct(actual.schema)) == _normalize_type(
        pa.struct(expected.schema)
    )
    assert_same_rows(actual, collect_sorted_rows(expected))


def assert_same_rows(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that ``actual`` contains exactly the ``expected`` rows, in any order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = sorted(expected, key=_sort_key)
    mismatches = [
        (a, b) for a, b in zip(actual_rows, expected_rows) if not _values_match(a, b)
    ]
    assert (
        not mismatches
    ), f"{len(actual_rows)} rows for {len(expected_rows)}; first: {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return value


def _sort_key(row: tuple) -> tuple[str, str]:
    """Sort by non-float fields first so that floating-point error cannot reorder rows."""
    exact_values = [value for value in row if not isinstance(value, float)]
    return repr(exact_values), repr(
        [f"{value + 0.0:.9e}" for value in row if isinstance(value, float)]
    )


def _values_match(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _normalize_type(data_type: pa.DataType):
    if pa.types.is_struct(data_type):
        return [(field.name, _normalize_type(field.type)) for field in data_type]
    if pa.types.is_list(data_type):
        return ["list", _normalize_type(data_type.value_type)]
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)
