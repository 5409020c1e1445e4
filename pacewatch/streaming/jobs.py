"""The two kinds of named streaming query that a runner can start."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from pacewatch.sources.scratch import staged
from pacewatch.sources.store import Store
from pacewatch.sources.tables import MicroBatchId
from pacewatch.streaming.watermarks import FeedStream

BatchTransform = Callable[[DataFrame, MicroBatchId], AbstractContextManager[DataFrame]]


@dataclass(frozen=True)
class LandingJob:
    """A query that appends rows exactly once to a Parquet directory for downstream jobs."""

    name: str
    rows: DataFrame
    folder: str
    partition_by: str
    waits_for_watermark: ClassVar[bool] = False

    def writer(self, store: Store) -> DataStreamWriter:
        """Return the stream writer for the Parquet sink."""
        sink = self.rows.writeStream.format("parquet").option("path", self.folder)
        return sink.partitionBy(self.partition_by)


@dataclass(frozen=True)
class StreamJob:
    """A query that updates the store's tables through ``foreachBatch``.

    ``write`` receives each non-empty micro-batch and must be idempotent.
    ``waits_for_watermark`` marks a query that buffers rows until the watermark passes them.
    ``step`` transforms every micro-batch, even an empty one, into the input for ``write``. Its
    context manager exits after the write.
    """

    name: str
    rows: DataFrame
    write: Callable[[DataFrame, MicroBatchId], object]
    output_mode: str = "append"
    waits_for_watermark: bool = False
    step: BatchTransform = lambda batch_df, _: nullcontext(batch_df)

    def writer(self, store: Store) -> DataStreamWriter:
        """Return the stream writer for the ``foreachBatch`` sink."""
        progress_id = store.progress_id(self.name)

        def write_batch(batch_df: DataFrame, batch_number: int) -> None:
            batch_id = MicroBatchId(progress_id, batch_number)
            # Materialize the batch so stateful operators run exactly once, however often it is read.
            with staged(store.spark, batch_df) as staged_df, self.step(
                staged_df, batch_id
            ) as output_df:
                if not output_df.isEmpty():
                    self.write(output_df, batch_id)

        return self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            write_batch
        )


Job = LandingJob | StreamJob
JobFactory = Callable[[Store, Sequence[FeedStream]], StreamJob]
