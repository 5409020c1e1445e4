"""End-to-end run from files: load the store, publish the event files and populate the ledger."""

from collections.abc import Mapping

from pacewatch.feeds import Feed
from pacewatch.ingest.publish import publish_feeds
from pacewatch.registry.loading import LoadReport, initialize_store
from pacewatch.sources.csv_files import Paths
from pacewatch.sources.store import Store
from pacewatch.sources.topics import Topics
from pacewatch.streaming.detector import build_detector_jobs
from pacewatch.streaming.runner import Runner, RunReport


def reset_deployment(
    store: Store, vehicle_files: Paths, camera_files: Paths
) -> dict[str, LoadReport]:
    """Reload the registries, truncate the ledger and reset all streaming jobs. Keep the archive."""
    reports = initialize_store(store, vehicle_files, camera_files)
    store.reset_progress()
    return reports


def run_deployment(
    runner: Runner,
    topics: Topics,
    vehicle_files: Paths,
    camera_files: Paths,
    event_files: Mapping[Feed, Paths],
    *,
    multiline: bool = False,
) -> dict[str, RunReport]:
    """Reset the deployment, publish the event files and run the detector on only those messages.

    The detector subscribes at the latest offsets before anything is published, so messages
    from earlier runs are skipped.
    """
    store = runner.store
    reset_deployment(store, vehicle_files, camera_files)
    intake_job, *downstream_jobs = build_detector_jobs(
        store, topics, list(event_files), skip_backlog=True
    )
    runner.drain(intake_job)
    publish_feeds(store, topics, event_files, multiline=multiline)
    return runner.finish(intake_job, *downstream_jobs)
