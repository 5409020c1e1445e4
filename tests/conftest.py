"""Fixtures shared by all tests."""

import os

import pytest

from pacewatch.session import create_session
from pacewatch.sources.store import Store
from pacewatch.streaming.runner import Runner
from tests.odd_snapshot import (
    HISTORICAL_DAYS,
    repartition_snapshot,
    write_empty_snapshot,
    write_edge_case_snapshot,
)


@pytest.fixture(scope="session")
def spark():
    """Create a session in a non-UTC time zone to catch results that depend on the zone."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        # Tests read stage metrics, and Spark evicts skipped stages first once this limit is reached.
        "spark.ui.retainedStages": "100000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    return create_session("local[*]", settings)


class Snapshots(dict):
    """Snapshot directories keyed by name. Requesting a missing snapshot skips the test."""

    def __missing__(self, name):
        pytest.skip(f"the {name} snapshot needs TEST_DATA_DIR")


@pytest.fixture(scope="session")
def snapshots(tmp_path_factory):
    """Provide the snapshot directories for end-to-end query tests."""
    snapshot_dirs = Snapshots(
        odd=write_edge_case_snapshot(tmp_path_factory.mktemp("odd")),
        ancient=write_edge_case_snapshot(
            tmp_path_factory.mktemp("ancient"), days=HISTORICAL_DAYS
        ),
        empty=write_empty_snapshot(tmp_path_factory.mktemp("empty")),
    )
    if data_dir := os.environ.get("TEST_DATA_DIR"):
        snapshot_dirs.update(
            small=f"{data_dir}/sf0.001",
            medium=f"{data_dir}/sf0.01",
            large=f"{data_dir}/sf0.1",
        )
        if os.path.isdir(f"{data_dir}/odd"):
            snapshot_dirs["scattered"] = repartition_snapshot(
                f"{data_dir}/odd", tmp_path_factory.mktemp("scattered")
            )
    return snapshot_dirs


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def runner(store):
    return Runner(store, state_partitions=2, state_in_memory=True)
