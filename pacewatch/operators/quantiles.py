"""Exact order statistics of positive values.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module
counts and ranks values across tasks, then selects the required ranks with a regular aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, log, when

from pacewatch.operators.ordered import sum_before, sum_overall, with_running_aggregates

# Values are ranked in log-scale blocks whose bounds are about 0.4% apart.
BLOCKS_PER_LOG_UNIT = 256


def ranked_values(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return one row per key and distinct ``value``, ready to be aggregated by key.

    ``copies`` counts the rows with that value, ``smaller`` the rows with a lower value and
    ``total`` all rows of the key. The aggregates in this module read these columns.
    """
    value_counts = df.groupBy(*keys, value.alias("value")).agg(
        count("*").alias("copies")
    )
    block = floor(log("value") * BLOCKS_PER_LOG_UNIT)
    return with_running_aggregates(
        value_counts,
        keys,
        ["value"],
        block,
        smaller=sum_before("copies"),
        total=sum_overall("copies"),
    )


def value_at_rank(rank: Column) -> Column:
    """Return the value at a 1-based ascending ``rank``, rounding fractional ranks up."""
    return F.max(when(col("smaller") < rank, col("value")))


def percentile(percent: int) -> Column:
    """Return the nearest-rank percentile, without interpolation."""
    return value_at_rank(col("total") * percent / 100)


def median() -> Column:
    """Return the median, averaging the two middle values for an even row count."""
    return (value_at_rank(col("total") / 2) + value_at_rank((col("total") + 1) / 2)) / 2


def fraction_where(condition: Column) -> Column:
    """Return the fraction of rows that satisfy ``condition``."""
    return F.sum(when(condition, col("copies")).otherwise(0)) / F.sum("copies")
