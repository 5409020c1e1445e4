"""Replay archived rows into a streaming job for backfills or testing."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, shiftright, size

from pacewatch.operators.ordered import sum_before, sum_overall, with_running_aggregates
from pacewatch.session import PARQUET_TIMESTAMP_CONF, use_conf_defaults
from pacewatch.sources import files
from pacewatch.sources.scratch import new_scratch_path

_BLOCK_BITS = 20


class Replay:
    """Split archived rows into batches and deliver them to a file stream one at a time.

    ``cuts`` lists the inclusive upper bounds of the batches on the integer ``order`` column, in
    ascending order. Rows with a null ``order`` go in the first batch.
    """

    def __init__(self, rows: DataFrame, order: Column, cuts: Sequence[int]):
        self._spark = rows.sparkSession
        self._folder = new_scratch_path(self._spark, "replay")
        self.cuts = list(cuts)
        self.count = len(cuts) + 1
        preceding_cuts = F.filter(
            lit(self.cuts).cast("array<bigint>"), lambda cut: cut < order
        )
        batched_df = rows.withColumn("delivery", size(preceding_cuts) + 1)
        with use_conf_defaults(self._spark, PARQUET_TIMESTAMP_CONF):
            batched_df.write.parquet(f"{self._folder}/held", partitionBy="delivery")
        reader = self._spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        self.stream = reader.parquet(
            files.ensure_dir(self._spark, f"{self._folder}/inbox")
        )

    @classmethod
    def evenly(cls, rows: DataFrame, order: Column, num_batches: int) -> "Replay":
        """Split the distinct values of ``order`` evenly into at most ``num_batches`` batches.

        The boundaries are exact quantiles, so they do not depend on how the rows are partitioned.
        """
        ranked_df = with_running_aggregates(
            rows.select(order.alias("value")).dropna().distinct(),
            [],
            ["value"],
            shiftright("value", _BLOCK_BITS),
            earlier=sum_before(lit(1)),
            total=sum_overall(lit(1)),
        )
        batch_index, next_batch_index = (
            floor((col("earlier") + offset) * num_batches / col("total"))
            for offset in (0, 1)
        )
        boundary_rows = ranked_df.filter(
            (batch_index < next_batch_index) & (next_batch_index < num_batches)
        ).collect()
        return cls(rows, order, sorted(row.value for row in boundary_rows))

    def deliveries(self) -> Iterator[int]:
        """Move each batch into the stream's input directory and yield its 1-based number."""
        for batch_number in range(1, self.count + 1):
            staged_path = f"{self._folder}/held/delivery={batch_number}"
            if files.exists(self._spark, staged_path):
                files.move(
                    self._spark, staged_path, f"{self._folder}/inbox/{batch_number}"
                )
            yield batch_number
