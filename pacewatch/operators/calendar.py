"""Gap-free hourly time series for reports that must include hours with no data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, explode

from pacewatch.functions.times import hours_in_day


def expand_to_hourly_grid(df: DataFrame, days: DataFrame) -> DataFrame:
    """Expand each row of ``df`` to one row per ``hour_start`` in the given days.

    ``days`` has a single date column and may contain duplicates. Only the distinct dates are
    sent to the tasks, so the size is bounded by 365 per year regardless of the row count.
    """
    distinct_days = days.toDF("day").distinct().agg(collect_list("day")).scalar()
    return (
        df.withColumn("_days", distinct_days)
        .withColumn("_day", explode("_days"))
        .select(*df.columns, explode(hours_in_day("_day")).alias("hour_start"))
    )
