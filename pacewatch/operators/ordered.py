"""Skew-resistant window functions for keys with too many rows for one task.

A standard window shuffles all rows of a key to one task. These operators split each key into
blocks, apply the window within each block, and combine the results in a second window over at
most two rows per block. The ``block`` expression must be non-decreasing in ``order``, e.g. a time
bucket. Keys and blocks must not be null.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
)

from pacewatch.functions.values import ColumnOrName


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add the ``previous`` (lag) and ``following`` (lead) row within each key, or null if none.

    Both are structs of the ``order`` and ``carry`` columns. ``order`` must have no ties.
    """
    row_struct = struct(*order, *carry)
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    with_neighbours = df.withColumn("_block", block).withColumns(
        {
            "previous": lag(row_struct).over(block_window),
            "following": lead(row_struct).over(block_window),
        }
    )
    # Block boundary rows share one window partition per key; interior rows stay in their block.
    is_interior = col("previous").isNotNull() & col("following").isNotNull()
    boundary_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    cross_block_exprs = {
        "previous": coalesce("previous", lag(row_struct).over(boundary_window)),
        "following": coalesce("following", lead(row_struct).over(boundary_window)),
    }
    regrouped = with_neighbours.withColumn("_block", when(is_interior, col("_block")))
    return regrouped.withColumns(cross_block_exprs).drop("_block")


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over the preceding rows, following rows or all rows of a key."""

    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    value: ColumnOrName
    side: Literal["before", "after", "all"]

    def window(self, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
        """Build the window spec. Following rows use a descending sort to keep the cost linear."""
        partitioned = Window.partitionBy(*keys)
        if self.side == "all":
            return partitioned
        direction = asc if self.side == "before" else desc
        ordered = partitioned.orderBy(*map(direction, order))
        return ordered.rowsBetween(Window.unboundedPreceding, -1)


def sum_before(value: ColumnOrName) -> RunningAggregate:
    """Return the sum over preceding rows, or zero for the first row."""
    return RunningAggregate(F.sum, _null_safe_add, value, "before")


def sum_overall(value: ColumnOrName) -> RunningAggregate:
    """Return the sum over all rows of the key."""
    return RunningAggregate(F.sum, _null_safe_add, value, "all")


def max_before(value: ColumnOrName) -> RunningAggregate:
    """Return the maximum over preceding rows, or null if they have no non-null value."""
    return RunningAggregate(F.max, greatest, value, "before")


def min_after(value: ColumnOrName) -> RunningAggregate:
    """Return the minimum over following rows, or null if they have no non-null value."""
    return RunningAggregate(F.min, least, value, "after")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one column for each running aggregate in ``measures``."""
    df = df.withColumn("_block", block)
    block_keys = [*keys, "_block"]
    partial_aggs = []
    cross_block_exprs = {}
    result_exprs = {}
    for name, measure in measures.items():
        partial_col = f"_{name}"
        agg_expr = measure.aggregate(measure.value)
        partial_aggs.append(agg_expr.alias(partial_col))
        cross_block_exprs[partial_col] = measure.aggregate(partial_col).over(
            measure.window(keys, ["_block"])
        )
        result_exprs[name] = col(partial_col)
        if measure.side != "all":
            in_block_agg = agg_expr.over(measure.window(block_keys, order))
            result_exprs[name] = measure.combine(col(partial_col), in_block_agg)
    cross_block_df = (
        df.groupBy(*block_keys).agg(*partial_aggs).withColumns(cross_block_exprs)
    )
    return (
        df.join(cross_block_df, block_keys)
        .withColumns(result_exprs)
        .drop("_block", *cross_block_exprs)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per
    key regardless of its input size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key."""
    return top_per_group(df, keys, order, 1).drop("place")


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))
