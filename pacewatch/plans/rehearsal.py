"""Run the write and streaming jobs on snapshot data, isolated from any real store."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds

from pacewatch.feeds import FEEDS, MAX_WATERMARK_DELAY, Feed
from pacewatch.operators.sizing import collect_small
from pacewatch.session import run_concurrently
from pacewatch.sources.csv_files import CAMERA_CSV, EVENT_CSV, VEHICLE_CSV, write_csv
from pacewatch.sources.scratch import new_scratch_path
from pacewatch.sources.snapshot import read_table
from pacewatch.sources.store import Store
from pacewatch.sources.topics import FileTopics
from pacewatch.streaming.jobs import JobFactory
from pacewatch.streaming.replay import Replay
from pacewatch.streaming.runner import Runner
from pacewatch.streaming.watermarks import FeedStream

# Bounds streaming state size. Batch boundaries do not affect the result of a time-ordered replay.
ROWS_PER_DELIVERY = 500_000_000

# Each feed runs as a separate stream, so the number of feeds must be capped.
MAX_FEEDS = 1_000


class ReplayEnvironment:
    """A scratch store and topics, with helpers that stage snapshot tables as job inputs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = new_scratch_path(spark, "rehearsal")
        self.store = Store(spark, f"{self.folder}/store")
        self.topics = FileTopics(spark, f"{self.folder}/topics")
        # No other cluster will resume from these checkpoints, so partition the state for this one.
        num_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
        num_partitions = int(num_partitions or spark.sparkContext.defaultParallelism)
        self.runner = Runner(self.store, num_partitions, paced=False)

    def table(self, name: str) -> DataFrame:
        """Read a table from the snapshot."""
        return read_table(self.spark, self.data_dir, name)

    def sightings(self) -> DataFrame:
        """Read the sighting archive for replay.

        Drops ``event_id``, which is the widest column and is not read by any replayed job.
        """
        return self.table("sightings").drop("event_id")

    def copy_to_store(self, *table_names: str) -> None:
        """Seed the store with the given snapshot tables (vehicles, cameras or ledger)."""
        tables = self.store.core_tables()
        copy_tasks = (
            partial(tables[name].replace, self.table(name)) for name in table_names
        )
        run_concurrently(self.spark, *copy_tasks)

    def vehicle_files(self) -> str:
        """Write the vehicle registry records as CSV and return the output path."""
        return write_csv(
            self.table("vehicle_rows"), f"{self.folder}/vehicles", VEHICLE_CSV
        )

    def camera_files(self) -> str:
        """Write the revised camera list as CSV and return the output path."""
        return write_csv(
            self.table("camera_rows"), f"{self.folder}/cameras", CAMERA_CSV
        )

    def event_files(self) -> dict[Feed, str]:
        """Write each feed's event records as CSV and return the output paths by feed."""
        events_df = self.table("camera_event_rows")
        feeds = _with_standard_feeds(
            map(Feed.of_producer, _values(events_df, "producer_id"))
        )

        def write_feed_csv(index: int, feed: Feed) -> str:
            feed_df = events_df.filter(col("producer_id") == feed.producer_id)
            return write_csv(feed_df, f"{self.folder}/events/{index}", EVENT_CSV)

        write_tasks = (
            partial(write_feed_csv, index, feed) for index, feed in enumerate(feeds)
        )
        return dict(zip(feeds, run_concurrently(self.spark, *write_tasks)))

    def message_feeds(self) -> list[Feed]:
        """Return the standard feeds plus any others with messages in the snapshot."""
        topics = _values(self.table("feed_messages"), "topic")
        return _with_standard_feeds(map(Feed.of_topic, topics))

    def deliver_messages(
        self, feeds: list[Feed], messages_df: DataFrame | None = None
    ) -> None:
        """Publish messages to the given feeds' topics, defaulting to the snapshot's messages."""
        messages_df = (
            self.table("feed_messages") if messages_df is None else messages_df
        )

        def publish(topic: str) -> None:
            self.topics.restore(topic, messages_df.filter(col("topic") == topic))

        run_concurrently(self.spark, *(partial(publish, feed.topic) for feed in feeds))

    def replay_archive(self, job_factory: JobFactory, *seed_tables: str) -> Store:
        """Run a job to completion over the sightings, in event-time order to avoid late data.

        The replay has at least two batches, and the job is restarted for each.
        """

        def build_replay() -> Replay:
            num_batches = self.sightings().count() // ROWS_PER_DELIVERY + 2
            return Replay.evenly(
                self.sightings(), unix_seconds("event_time"), num_batches
            )

        replay, _ = run_concurrently(
            self.spark, build_replay, lambda: self.copy_to_store(*seed_tables)
        )
        job = job_factory(self.store, [FeedStream(replay.stream, MAX_WATERMARK_DELAY)])
        for batch_number in replay.deliveries():
            run_job = (
                self.runner.finish
                if batch_number == replay.count
                else self.runner.drain
            )
            run_job(job)
        return self.store


def _values(df: DataFrame, name: str) -> list[str]:
    return sorted(
        row[0] for row in collect_small(df.select(name).distinct(), "feeds", MAX_FEEDS)
    )


def _with_standard_feeds(feeds: Iterable[Feed]) -> list[Feed]:
    return list(dict.fromkeys([*FEEDS, *feeds]))
