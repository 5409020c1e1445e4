"""Deduplicate rows for processing, then restore the duplicates afterwards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    count,
    explode,
    get,
    least,
    lit,
    sequence,
)

# A join key that reaches both thresholds has too many rows for a single task.
SKEW_MIN_ROWS = 40_000
SKEW_MIN_FRACTION = 0.001

DUPLICATES_PER_CHUNK = 10_000


def is_skewed(df: DataFrame, key: Column) -> bool:
    """Return whether ``df`` is skewed on the integer ``key``, using a fixed-size sketch."""
    most_frequent = call_function("approx_top_k", key, lit(1))
    row_count, top_count = df.agg(count("*"), get(most_frequent, 0)["count"]).first()
    return (top_count or 0) >= max(SKEW_MIN_ROWS, SKEW_MIN_FRACTION * row_count)


def deduplicate_with_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Return the distinct rows with their occurrence count in ``count_col``."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def replicate_rows(df: DataFrame, copy_count: Column) -> DataFrame:
    """Repeat each row ``copy_count`` times (at least once), splitting large counts across tasks."""
    chunk_starts = sequence(lit(0), copy_count - 1, lit(DUPLICATES_PER_CHUNK))
    chunk_size = least(copy_count - col("_start"), lit(DUPLICATES_PER_CHUNK)).cast(
        "int"
    )
    return (
        df.withColumn("_start", explode(chunk_starts))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .withColumn("_copy", explode(array_repeat(lit(True), chunk_size)))
        .select(*df.columns)
    )
