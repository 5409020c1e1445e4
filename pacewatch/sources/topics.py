"""Message topics backed by Kafka or by files.

Both backends return ``schemas.MESSAGE_SCHEMA`` rows, so downstream code works with either.
"""

import json
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_
from pathlib import PurePosixPath
from typing import Protocol
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    from_json,
    lit,
    pmod,
    spark_partition_id,
)

from pacewatch.functions.values import row_index_in_partition
from pacewatch.schemas import MESSAGE_SCHEMA
from pacewatch.session import run_concurrently
from pacewatch.sources import files
from pacewatch.sources.scratch import staged


class Topics(Protocol):
    """The message broker interface used by the publisher and the detector."""

    max_per_batch: int | None

    def publish(self, topic: str, df: DataFrame) -> None:
        """Publish each row's ``msg_value`` to a topic, without a message key.

        Rows with the same ``batch_id`` go to the same partition, and each partition is written in
        ``place`` order.
        """

    def stream(self, topic: str, start_offsets_dir: str | None = None) -> DataFrame:
        """Stream a topic from its earliest offset, without failing on data loss.

        If ``start_offsets_dir`` is set, skip the backlog present when the reader first starts.
        A restart with the same directory skips no further messages.
        """


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics. Requires Spark's Kafka connector on the classpath.

    Publishing writes to the first ``partitions`` partitions of a topic, with one task for each.
    """

    spark: SparkSession
    bootstrap_servers: str
    max_per_batch: int | None = None
    partitions: int = 1

    def publish(self, topic: str, df: DataFrame) -> None:
        writer = self.records(df).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.bootstrap_servers).save(
            topic=topic
        )

    def stream(self, topic: str, start_offsets_dir: str | None = None) -> DataFrame:
        options = self.reader_options(topic, skip_backlog=start_offsets_dir is not None)
        return kafka_rows_to_messages(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def records(self, df: DataFrame) -> DataFrame:
        """Build the partitioned, sorted records for the Kafka sink."""
        partition = pmod("batch_id", lit(self.partitions)).cast("int")
        records_df = df.select(partition, "place", "msg_value").toDF(
            "partition", "place", "value"
        )
        partitioned_df = records_df.repartitionById(self.partitions, "partition")
        return partitioned_df.sortWithinPartitions("place").drop("place")

    def reader_options(self, topic: str, skip_backlog: bool) -> dict[str, str]:
        """Return the Kafka source options. Starting offsets are saved in the query's checkpoint."""
        options = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": topic,
            "startingOffsets": "latest" if skip_backlog else "earliest",
            "failOnDataLoss": "false",
        }
        if self.max_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_per_batch)
        return options


def kafka_rows_to_messages(kafka_df: DataFrame) -> DataFrame:
    """Select and rename the Kafka source columns to match ``schemas.MESSAGE_SCHEMA``."""
    selected_df = kafka_df.select("topic", "partition", "offset", "timestamp", "value")
    return selected_df.toDF(*MESSAGE_SCHEMA.names)


@dataclass(frozen=True)
class FileTopics:
    """File-backed topics, with one Parquet directory each. ``max_per_batch`` counts files.

    Uses Parquet rather than text lines because a malformed message may contain arbitrary bytes.
    The latest offsets are tracked in small metadata files, so finding a topic's end needs no scan.
    """

    spark: SparkSession
    root: str
    max_per_batch: int | None = None

    def publish(self, topic: str, df: DataFrame) -> None:
        """Publish to partition 0 with consecutive offsets, however many tasks sort and write."""
        task_id = spark_partition_id().alias("task")
        row_index = row_index_in_partition().alias("row")
        with staged(
            self.spark, df.orderBy("place").select(task_id, row_index, "msg_value")
        ) as staged_df:
            counts = dict(staged_df.groupBy("task").count().collect())
            task_sizes = (counts.get(i, 0) for i in range(max(counts, default=0) + 1))
            base_offsets = list(
                accumulate(
                    task_sizes, initial=self._newest_offsets(topic).get(0, -1) + 1
                )
            )
            base_offset = from_json(lit(json.dumps(base_offsets)), "array<bigint>")[
                col("task")
            ]
            metadata_cols = (
                lit(topic),
                lit(0),
                base_offset + col("row"),
                current_timestamp(),
            )
            # Reserve the offsets first, so a failed write leaves a gap and they are never reused.
            self._note_offsets(topic, {0: base_offsets[-1] - 1})
            self._write(
                topic,
                staged_df.select(*metadata_cols, "msg_value").toDF(
                    *MESSAGE_SCHEMA.names
                ),
            )

    def restore(self, topic: str, messages_df: DataFrame) -> None:
        """Append recorded messages to a topic, preserving their partitions and offsets."""
        run_concurrently(
            self.spark,
            lambda: self._note_offsets(topic, _get_latest_offsets(messages_df)),
            lambda: self._write(topic, messages_df),
        )

    def read(self, topic: str) -> DataFrame:
        """Read all messages currently in a topic."""
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(self._folder(topic))

    def stream(self, topic: str, start_offsets_dir: str | None = None) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).option(
            "ignoreMissingFiles", True
        )
        if self.max_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_per_batch)
        messages_df = reader.parquet(self._folder(topic))
        if start_offsets_dir is None:
            return messages_df
        # Simple comparisons allow predicate pushdown, so Parquet skips the backlog's row groups.
        end_offsets = self._backlog_end(topic, start_offsets_dir)
        partition_col = col("msg_partition")
        predicates = (
            (partition_col == p) & (col("msg_offset") > end)
            for p, end in end_offsets.items()
        )
        return messages_df.filter(
            reduce(or_, predicates, ~partition_col.isin(list(end_offsets)))
        )

    def _folder(self, topic: str) -> str:
        return files.ensure_dir(self.spark, f"{self.root}/{_encode_topic_name(topic)}")

    def _write(self, topic: str, messages_df: DataFrame) -> None:
        messages_df.select(*MESSAGE_SCHEMA.names).write.parquet(
            self._folder(topic), mode="append"
        )

    def _notes_folder(self, topic: str) -> str:
        return f"{self.root}/offsets/{_encode_topic_name(topic)}"

    def _newest_offsets(self, topic: str) -> dict[int, int]:
        """Read the latest offsets file. Only an externally populated topic has to be scanned."""
        if latest_path := files.find_last_match(
            self.spark, self._notes_folder(topic), "[0-9]*.json"
        ):
            return dict(json.loads(files.read_text(self.spark, latest_path)))
        if not files.list_names(self.spark, self._folder(topic)):
            return {}
        return _get_latest_offsets(self.read(topic))

    def _note_offsets(self, topic: str, new_offsets: dict[int, int]) -> None:
        offsets_dir = self._notes_folder(topic)
        latest_path = files.find_last_match(self.spark, offsets_dir, "[0-9]*.json")
        version = int(PurePosixPath(latest_path).stem) + 1 if latest_path else 0
        offsets = dict(
            sorted([*self._newest_offsets(topic).items(), *new_offsets.items()])
        )
        files.create_text_file_atomically(
            self.spark,
            f"{offsets_dir}/{version:012d}.json",
            json.dumps([*offsets.items()]),
        )

    def _backlog_end(self, topic: str, start_offsets_dir: str) -> dict[int, int]:
        path = f"{start_offsets_dir}/{_encode_topic_name(topic)}.json"
        if not files.exists(self.spark, path):
            offsets = sorted(self._newest_offsets(topic).items())
            files.create_text_file_atomically(self.spark, path, json.dumps(offsets))
        return dict(json.loads(files.read_text(self.spark, path)))


def _get_latest_offsets(messages_df: DataFrame) -> dict[int, int]:
    return dict(messages_df.groupBy("msg_partition").max("msg_offset").collect())


def _encode_topic_name(topic: str) -> str:
    return f"topic-{quote(topic, safe='')}"
