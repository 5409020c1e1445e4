"""Test that convoy detection stays exact when a stuck clock gives many plates one timestamp."""

import pytest

from pacewatch.analytics.convoys import find_convoy_pairs
from pacewatch.plans.plates import CONVOY_PAIRS_SQL
from pacewatch.sources.snapshot import read_table
from tests.builders import make_sighting, sightings
from tests.comparison import assert_same_result, assert_same_rows, run_sql


@pytest.mark.parametrize("max_per_cell", [1, 6])
def test_result_is_independent_of_skew_threshold(spark, snapshots, max_per_cell):
    result_df = find_convoy_pairs(
        read_table(spark, snapshots["odd"], "sightings"), max_per_cell
    )
    assert_same_result(result_df, run_sql(CONVOY_PAIRS_SQL, snapshots["odd"]))


def test_counts_skewed_cells_at_two_cameras_without_join_explosion(spark):
    # A full self-join of these skewed cells would produce 400 million pairs.
    skewed_rows = [
        make_sighting(camera_id, 0, plate=f"P{n}")
        for camera_id in (1, 2)
        for n in range(20_000)
    ]
    third_camera_rows = [
        make_sighting(3, 90_000, plate="P1"),
        make_sighting(3, 90_002, plate="P2"),
    ]
    result_df = find_convoy_pairs(sightings(spark, skewed_rows + third_camera_rows))
    assert_same_rows(result_df, [("P1", "P2", 3, 3, 2)])


@pytest.mark.parametrize("second", [0, 40_000])
def test_single_day_skew_at_three_cameras_avoids_join_explosion(spark, second):
    skewed_rows = [
        make_sighting(camera_id, second, plate=f"P{n}")
        for camera_id in (1, 2, 3)
        for n in range(20_000)
    ]
    next_day_rows = [
        make_sighting(1, 90_000, plate="P1"),
        make_sighting(1, 90_002, plate="P2"),
    ]
    result_df = find_convoy_pairs(sightings(spark, skewed_rows + next_day_rows))
    assert_same_rows(result_df, [("P1", "P2", 4, 3, 2)])


def test_single_day_plate_can_match_sighting_from_previous_day(spark):
    leader_rows = [
        make_sighting(camera_id, 100 * camera_id - 101, plate="A")
        for camera_id in (1, 2, 3)
    ]
    follower_rows = [
        make_sighting(camera_id, 100 * camera_id - 99.5, plate="B")
        for camera_id in (1, 2, 3)
    ]
    result_df = find_convoy_pairs(
        sightings(spark, leader_rows + follower_rows), max_per_cell=1
    )
    assert_same_rows(result_df, [("A", "B", 3, 3, 2)])
