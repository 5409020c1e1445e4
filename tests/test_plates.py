"""Tests for misread plate candidates and their supporting sightings."""

from pyspark.sql.functions import col, timestamp_seconds, when

from pacewatch.analytics.plates import find_misread_candidates
from pacewatch.schemas import STRING, build_schema
from tests.builders import make_sighting, sightings, table
from tests.comparison import assert_same_rows
from tests.metrics import measure_shuffle_bytes


def make_registry(spark, *plates):
    return table(spark, build_schema(car_plate=STRING), [(plate,) for plate in plates])


def test_support_window_extends_five_minutes_beyond_first_and_last_sighting(spark):
    sightings_by_plate = {
        "AB 1": [(1, 1000), (1, 5000), (1, 9000)],
        "AB 2": [(2, 700), (1, 5000), (2, 9300)],
        "AB 3": [(2, 699.999999), (2, 9300.000001), (2, 20_100)],
        "AC 3": [(1, 20_000)],
    }
    rows = [
        make_sighting(*event, plate=plate)
        for plate, events in sightings_by_plate.items()
        for event in events
    ]
    candidates = find_misread_candidates(
        sightings(spark, rows), make_registry(spark, "AB 2", "AB 3")
    )
    expected = [
        ("AB 1", "AB 2", 3, 2, 2),
        ("AB 1", "AB 3", 3, 0, 2),
        ("AC 3", "AB 3", 1, 1, 1),
    ]
    assert_same_rows(candidates, expected)


def test_deduplicates_sightings_and_ignores_incomplete_rows(spark):
    rows = [
        *[make_sighting(1, 0, plate="X"), make_sighting(2, 10, plate="Y")] * 2,
        *(make_sighting(1, 0, plate=plate) for plate in (None, "")),
        *(make_sighting(None, 5, plate=plate) for plate in "WXZ"),
        *(make_sighting(3, 0, plate=plate, event_time=None) for plate in "WXZ"),
    ]
    candidates = find_misread_candidates(
        sightings(spark, rows), make_registry(spark, "Y", "Y", "Z", "", None)
    )
    expected = [("X", plate, 1, int(plate == "Y"), 4) for plate in ("Y", "Y", "Z", "")]
    assert_same_rows(candidates, expected)


def test_sightings_of_non_candidate_plates_are_shuffled_once(spark):
    sightings_df = spark.range(200_000).select(
        when(col("id") == 0, "AB 1").otherwise("ZZ 99").alias("car_plate"),
        (col("id") % 7).alias("camera_id"),
        timestamp_seconds(col("id") * 1000).alias("event_time"),
    )
    single_shuffle_bytes = measure_shuffle_bytes(
        spark, sightings_df.repartition("car_plate").toArrow
    )
    vehicles_df = make_registry(spark, "AB 2", "ZZ 99")
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: find_misread_candidates(sightings_df, vehicles_df).collect()
    )
    assert sum(shuffle_bytes) < 1.5 * sum(single_shuffle_bytes)
