"""Size checks for broadcasting a DataFrame or collecting it to the driver."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema

from pacewatch.session import empty_table, estimate_input_bytes
from pacewatch.sources.scratch import materialize_to_parquet

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
MAX_COLLECTED_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, bounded_by: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to a lookup table if its input files are small enough.

    For an aggregate with at most one row per row of another table, pass that table as
    ``bounded_by`` to measure its files instead. Above the threshold, ``df`` is returned unchanged
    and Spark chooses the join strategy from its own size statistics.
    """
    size_source = df if bounded_by is None else bounded_by
    return (
        broadcast(df)
        if estimate_input_bytes(size_source) <= MAX_BROADCAST_BYTES
        else df
    )


def materialise_lookup_table(df: DataFrame) -> DataFrame:
    """Write an aggregate of unknown size to Parquet, and add a broadcast hint if it is small.

    Otherwise Spark only learns the size after shuffling the other side of the join. Spark can also
    split a skewed key on that side when the aggregate is read from files, but not when it is
    computed in the same stage as the join.
    """
    return broadcast_if_small(materialize_to_parquet(df, "lookup"))


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join group aggregates onto each row, avoiding a window that sends each group to one task.

    ``rows`` is read twice, and its keys must not be null.
    """
    return rows.join(
        materialise_lookup_table(rows.groupBy(*keys).agg(*aggregates)), list(keys)
    )


def collect_small(
    df: DataFrame, description: str, max_rows: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return rows


def collect_and_broadcast(df: DataFrame, description: str) -> DataFrame:
    """Eagerly collect a small DataFrame and recreate it with a broadcast hint.

    Unlike ``materialise_lookup_table``, this leaves no files behind, so it suits long-running jobs.
    """
    rows = [row.asDict() for row in collect_small(df, description)]
    if not rows:
        return empty_table(df.sparkSession, df.schema)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(df.schema))
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))
