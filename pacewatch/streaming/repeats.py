"""Key lookup for deduplicating a micro-batch against a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_micros, unix_micros

from pacewatch.functions.times import HOUR, time_bucket
from pacewatch.operators.sizing import broadcast_if_small
from pacewatch.sources.tables import StoredTable


def find_existing_keys(
    table: StoredTable, batch_df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return the batch's keys that already exist in the partitioned table.

    ``keys`` must include ``time_col``. The scan is pruned to the batch's partitions and time range,
    then filtered to its hours. A small batch is broadcast, so only matching rows reach a shuffle.
    """
    partition_col = col(table.partition_by).cast("string")
    micros = unix_micros(time_col)
    hour_bucket = time_bucket(time_col, HOUR)
    partitions, hours, *time_bounds = batch_df.agg(
        collect_set(partition_col),
        collect_set(hour_bucket),
        F.min(micros),
        F.max(micros),
    ).first()
    in_time_range = col(time_col).between(
        *(timestamp_micros(lit(bound)) for bound in time_bounds)
    )
    existing_df = (
        table.read(partitions)
        .filter(in_time_range & hour_bucket.isin(hours))
        .select(*keys)
    )
    return existing_df.join(
        broadcast_if_small(batch_df.select(*keys).distinct()), list(keys), "left_semi"
    )
