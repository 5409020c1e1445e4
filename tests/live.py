"""Streaming test helpers: a manually driven source and failure injection."""

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from pacewatch.schemas import SIGHTING_SCHEMA
from pacewatch.streaming.watermarks import FeedStream
from tests.builders import make_arrow_table, make_sighting


class ManualFeed:
    """A file-based stream of sightings. ``allowance`` is the allowed lateness in seconds."""

    def __init__(self, spark: SparkSession, input_dir: Path, allowance: float = 60):
        input_dir.mkdir()
        self._folder = input_dir
        sightings_df = spark.readStream.schema(SIGHTING_SCHEMA).parquet(str(input_dir))
        self.stream = FeedStream(sightings_df, timedelta(seconds=allowance))

    def send(self, *rows: dict | tuple) -> None:
        records = [
            row if isinstance(row, dict) else make_sighting(*row) for row in rows
        ]
        file_index = len(list(self._folder.iterdir()))
        pq.write_table(
            make_arrow_table(SIGHTING_SCHEMA, records),
            self._folder / f"{file_index}.parquet",
        )


def with_failure_after_write(job):
    """Return a copy of the job that fails after each write, before Spark commits the batch."""

    def write_then_fail(batch_df, batch_id):
        job.write(batch_df, batch_id)
        raise RuntimeError("power cut")

    return replace(job, write=write_then_fail)
