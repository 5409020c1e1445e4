"""Road-camera speed enforcement: load the store, run the detector and report on the results."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession

from pacewatch.deployment import reset_deployment
from pacewatch.feeds import WATERMARK_DELAYS, Feed
from pacewatch.ingest.publish import publish_feed
from pacewatch.ledger.documents import export_documents
from pacewatch.ledger.maintenance import RETENTION_DAYS, compact_ledger, purge_ledger
from pacewatch.ledger.writer import backfill_ledger
from pacewatch.plans.catalog import discover_queries
from pacewatch.registry import loading
from pacewatch.retention import PII_RETENTION_DAYS, anonymize_expired_sightings
from pacewatch.review import DEFAULT_PREVIEW_ROWS, review_tables, get_table_readers
from pacewatch.schemas import SIGHTING_SCHEMA
from pacewatch.session import create_session
from pacewatch.sources.csv_files import CAMERA_CSV, VEHICLE_CSV, read_csv
from pacewatch.sources.snapshot import write_table
from pacewatch.sources.store import Store
from pacewatch.sources.topics import FileTopics, KafkaTopics, Topics
from pacewatch.streaming import alerts, archive, dashboards, detector, tracking
from pacewatch.streaming.intake import build_intake_jobs, read_landed_feeds
from pacewatch.streaming.runner import Runner

STREAM_JOBS = {
    "detector": detector.ledger_job,
    "ledger-only": detector.ledger_only_job,
    "instant-log": detector.instant_job,
    "average-log": detector.average_job,
    "archive": archive.archive_job,
    "camera-load": dashboards.camera_load_job,
    "violation-counts": dashboards.violation_counts_job,
    "camera-silence": dashboards.camera_silence_job,
    "trips": tracking.plate_trips_job,
    "last-seen": tracking.last_seen_job,
    "speeder-alerts": alerts.speeder_alerts_job,
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, on ``spark`` or on a new session."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options.command(spark or create_session(), options)


def setup(spark: SparkSession, options: Namespace) -> None:
    """Load both registries, empty the ledger and reset the live jobs."""
    _print_reports(
        reset_deployment(Store(spark, options.store), options.vehicles, options.cameras)
    )


def load_cameras(spark: SparkSession, options: Namespace) -> None:
    """Replace the camera table. The detector takes it up at its next start."""
    records = read_csv(spark, options.files, CAMERA_CSV)
    _print_reports(
        {"cameras": loading.load_cameras(Store(spark, options.store), records)}
    )


def load_vehicles(spark: SparkSession, options: Namespace) -> None:
    """Replace the vehicle table, or merge a new registry file into it."""
    store = Store(spark, options.store)
    records = read_csv(spark, options.files, VEHICLE_CSV)
    if options.merge:
        loading.merge_vehicles(store, records).groupBy("action").count().show()
    else:
        _print_reports({"vehicles": loading.load_vehicles(store, records)})


def publish(spark: SparkSession, options: Namespace) -> None:
    """Send a feed's event files to its topic."""
    store = Store(spark, options.store)
    feed = Feed.of_producer(options.producer)
    topics = _create_topics(spark, options, kafka_partitions=options.kafka_partitions)
    publish_feed(store, topics, feed, options.files, multiline=options.multiline)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run the detector and any other live jobs, resuming where each of them stopped."""
    store = Store(spark, options.store)
    feeds = [Feed.of_producer(producer) for producer in options.producers]
    topics = _create_topics(spark, options, options.max_per_batch)
    paced = bool(options.max_per_batch)
    streams = read_landed_feeds(store, feeds, paced)
    by_producer = dict(zip(options.producers, streams))
    jobs = (
        []
        if options.no_intake
        else build_intake_jobs(store, topics, feeds, options.skip_backlog)
    )
    by_default = [] if options.detector else ["detector"]
    jobs += [STREAM_JOBS[name](store, streams) for name in options.jobs or by_default]
    for name, starts, ends, *segments in options.detector:
        sides = (
            [by_producer[producer] for producer in side.split(",")]
            for side in (starts, ends)
        )
        start_cameras = list(map(int, segments)) or None
        jobs.append(
            detector.ledger_job(store, *sides, name=name, segments=start_cameras)
        )
    runner = Runner(
        store, options.state_partitions, interval=options.interval, paced=paced
    )
    modes = {"follow": runner.follow, "drain": runner.drain, "finish": runner.finish}
    _print_reports(modes[options.mode](*jobs))


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild days of the ledger from the sighting archive."""
    store = Store(spark, options.store)
    if options.sightings:
        sightings = spark.read.schema(SIGHTING_SCHEMA).parquet(options.sightings)
    else:
        sightings = archive.get_sighting_archive(store).read()
    backfill_ledger(store, sightings, store.cameras_in_force(), options.days)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Unite the ledger's records and parts that share a plate and day."""
    compact_ledger(Store(spark, options.store), options.days)


def purge(spark: SparkSession, options: Namespace) -> None:
    """Drop the ledger's expired days and the violations of retired cameras."""
    store = Store(spark, options.store)
    purge_ledger(store, store.cameras_in_force(), options.retention_days)
    for folder in store.ledger.parts.unused_folders():
        print(f"no longer used: {folder}")


def anonymise(spark: SparkSession, options: Namespace) -> None:
    """Erase the plates of lawful drivers from the archive's expired days."""
    store = Store(spark, options.store)
    stored = archive.get_sighting_archive(store)
    cameras = store.cameras_in_force()
    for folder in anonymize_expired_sightings(stored, cameras, options.retention_days):
        print(f"delete to complete the erasure: {folder}")


def review(spark: SparkSession, options: Namespace) -> None:
    """Show or export the unmatched audit, quarantines or live tables; without names, list them."""
    store = Store(spark, options.store)
    if not options.names:
        print(*get_table_readers(store), sep="\n")
    review_tables(store, options.names, options.out, options.rows)


def export(spark: SparkSession, options: Namespace) -> None:
    """Write the ledger as JSON documents for a document store."""
    export_documents(Store(spark, options.store).ledger.read(), options.out)


def snapshot(spark: SparkSession, options: Namespace) -> None:
    """Copy the registries, the ledger and the archive to a folder that queries can read."""
    store = Store(spark, options.store)
    tables = {**store.core_tables(), "sightings": archive.get_sighting_archive(store)}
    for name, table in tables.items():
        write_table(table.read(), options.out, name)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a snapshot, and write its result as Parquet or show the first rows."""
    result = discover_queries()[options.name](spark, options.data)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pacewatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *, store: bool = True, topics: bool = False, **more
    ) -> Callable:
        name = command.__name__.replace("_", "-")
        summary = _get_doc_summary(command)
        own = commands.add_parser(name, help=summary, description=summary, **more)
        own.set_defaults(command=command)
        if store:
            own.add_argument("--store", required=True, help="the store's folder")
        if topics:
            broker = own.add_mutually_exclusive_group(required=True)
            broker.add_argument(
                "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
            )
            broker.add_argument(
                "--topics", metavar="FOLDER", help="a folder in place of Kafka"
            )
        return own.add_argument

    argument = add(setup)
    argument("--vehicles", nargs="+", required=True, metavar="CSV")
    argument("--cameras", nargs="+", required=True, metavar="CSV")

    add(load_cameras)("files", nargs="+", metavar="CSV")

    argument = add(load_vehicles)
    argument("files", nargs="+", metavar="CSV")
    argument("--merge", action="store_true", help="keep the plates that the file lacks")

    argument = add(publish, topics=True)
    argument("files", nargs="+", metavar="CSV")
    argument("--producer", required=True, help="the feed's id, such as A")
    argument("--multiline", action="store_true", help="fields may hold line breaks")
    argument(
        "--kafka-partitions",
        type=int,
        default=1,
        help="how many to spread the batches over",
    )

    argument = add(stream, topics=True)
    argument("--jobs", nargs="+", choices=STREAM_JOBS, help="by default, the detector")
    argument(
        "--detector",
        nargs="+",
        action="append",
        default=[],
        metavar=("NAME FROM TO", "CAMERA"),
        help="a named detector for pairs from some feeds to others, such as 'north A B,C',"
        " optionally only on the segments that start at the given cameras",
    )
    argument(
        "--no-intake", action="store_true", help="another process reads the topics"
    )
    argument(
        "--state-partitions", type=int, help="fixed for good at a job's first start"
    )
    argument("--producers", nargs="+", default=list(WATERMARK_DELAYS))
    argument("--mode", choices=["follow", "drain", "finish"], default="follow")
    argument(
        "--interval",
        default=Runner.interval,
        help="between micro-batches when following",
    )
    argument("--skip-backlog", action="store_true", help="begin at the newest offsets")
    argument(
        "--max-per-batch", type=int, help="messages from Kafka, or files from a folder"
    )

    argument = add(backfill)
    argument(
        "--sightings", metavar="PARQUET", help="an archive other than the store's own"
    )
    argument("--days", nargs=2, type=date.fromisoformat, metavar=("FIRST", "LAST"))

    add(compact)("--days", nargs="+", type=date.fromisoformat, help="by default, all")
    add(anonymise)("--retention-days", type=int, default=PII_RETENTION_DAYS)
    add(purge)("--retention-days", type=int, default=RETENTION_DAYS)
    add(export)("--out", required=True, help="a new folder")
    add(snapshot)("--out", required=True, help="a new folder")

    argument = add(review)
    argument("names", nargs="*", metavar="TABLE")
    argument("--out", help="export every row to new folders under this one")
    argument(
        "--rows", type=int, default=DEFAULT_PREVIEW_ROWS, help="how many rows to show"
    )

    queries = discover_queries()
    listing = "\n".join(
        f"  {name}: {_get_doc_summary(function)}" for name, function in queries.items()
    )
    layout = argparse.RawDescriptionHelpFormatter
    argument = add(
        query, store=False, epilog=f"queries:\n{listing}", formatter_class=layout
    )
    argument("name", choices=queries, metavar="NAME")
    argument("--data", required=True, help="the snapshot's folder")
    argument("--out", help="a new folder")
    return parser


def _create_topics(
    spark: SparkSession,
    options: Namespace,
    max_per_batch: int | None = None,
    kafka_partitions: int = 1,
) -> Topics:
    if options.kafka:
        return KafkaTopics(spark, options.kafka, max_per_batch, kafka_partitions)
    return FileTopics(spark, options.topics, max_per_batch)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _print_reports(reports: Mapping[str, object]) -> None:
    for name, report in reports.items():
        print(f"{name}: {report}")
