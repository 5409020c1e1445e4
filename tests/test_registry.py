"""Tests for loading the registries into the store. All owners and addresses are fictitious."""

import pytest

from pacewatch import schemas
from pacewatch.ledger.writer import upsert_violations
from pacewatch.operators.checks import ConstraintError, require_constraints
from pacewatch.registry import loading
from pacewatch.registry.loading import LoadReport
from tests.builders import time_at, instant, table, violations
from tests.comparison import assert_same_rows, collect_sorted_rows

VEHICLES_CSV_TEXT = """car_plate,owner_name,owner_addr,vechicle_type,registration_date
P 1,Old Owner,1 Elm Row,Van,2020-01-01
P 1,First Line,"2 ""Oak"" Way,
Flat 3",SUV,2024-04-01T05:30:00+05:30
P 1,Second Line,3 Ash Lane,SUV,2024-04-01
p 1,,,,2024-04-01
,Nobody,4 Fir Close,Van,2024-04-01
P 2,No Date,5 Yew Walk,Van,2023-02-29
"""
CAMERAS_CSV_TEXT = """camera_id,latitude,longitude,position,speed_limit
1,2.5,102.5,10.0,110
2,102.5,2.5,11.0,0
7,0,0,12.0,90
07,0,0,12.0,90
"""


@pytest.fixture
def csv_files(tmp_path):
    (tmp_path / "vehicles.csv").write_text(VEHICLES_CSV_TEXT)
    (tmp_path / "cameras.csv").write_text(CAMERAS_CSV_TEXT)
    return f"{tmp_path}/vehicles.csv", f"{tmp_path}/cameras.csv"


def test_initialize_store_loads_and_quarantines_rows_idempotently(
    spark, store, csv_files
):
    upsert_violations(store, violations(spark, [instant("P 1", 0)]))
    for _ in range(2):
        reports = loading.initialize_store(store, *csv_files)

        assert reports == {
            "vehicles": LoadReport(6, 2, 2),
            "cameras": LoadReport(4, 3, 0),
        }
        expected_vehicle = (
            "P 1",
            "First Line",
            '2 "Oak" Way,\nFlat 3',
            "SUV",
            time_at(0),
        )
        assert_same_rows(
            store.vehicles.read(), [expected_vehicle, ("p 1", "", "", "", time_at(0))]
        )
        assert_same_rows(
            store.cameras.read(), [(1, ("Point", (102.5, 2.5)), 10.0, 110)]
        )
        assert store.ledger.read().isEmpty()
        assert_same_rows(
            loading.get_rejected_vehicles_table(store)
            .read()
            .select("owner_name", "reason"),
            [("Nobody", "no_plate"), ("No Date", "bad_time")],
        )
        assert_same_rows(
            loading.get_rejected_cameras_table(store)
            .read()
            .select("camera_id", "reason"),
            [
                ("2", "bad_latitude,bad_speed_limit"),
                ("7", "repeated_id"),
                ("07", "repeated_id"),
            ],
        )


def test_initialize_store_with_invalid_file_leaves_tables_unchanged(
    spark, store, csv_files
):
    store.vehicles.replace(
        table(spark, schemas.VEHICLE_SCHEMA, [("Q 9", "", "", "", time_at(0))])
    )
    upsert_violations(store, violations(spark, [instant("Q 9", 0)]))
    rows_before = [
        collect_sorted_rows(stored_table.read())
        for stored_table in store.core_tables().values()
    ]

    with pytest.raises(ValueError, match="no column named"):
        loading.initialize_store(store, csv_files[0], csv_files[0])
    assert [
        collect_sorted_rows(stored_table.read())
        for stored_table in store.core_tables().values()
    ] == rows_before


def test_merge_vehicles_is_idempotent(spark, store):
    existing_rows = [
        (plate, "Stored", "", "", time_at(0)) for plate in ("later", "equal", "gone")
    ]
    registration_dates = {
        "later": "2024-04-02",
        "equal": "2024-04-01",
        "new": "2024-04-02",
    }
    incoming_rows = [
        (1, plate, "File", None, None, day) for plate, day in registration_dates.items()
    ]
    incoming_df = table(spark, schemas.RAW_VEHICLE_SCHEMA, incoming_rows)
    store.vehicles.replace(table(spark, schemas.VEHICLE_SCHEMA, existing_rows))

    actions = dict(loading.merge_vehicles(store, incoming_df).collect())
    assert actions == {
        "later": "updated",
        "equal": "kept",
        "gone": "absent",
        "new": "inserted",
    }
    merged_rows = collect_sorted_rows(store.vehicles.read())
    actions = dict(loading.merge_vehicles(store, incoming_df).collect())
    assert set(actions.values()) == {"kept", "absent"}
    assert collect_sorted_rows(store.vehicles.read()) == merged_rows


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([("P", "x"), ("P", "y")], "values of car_plate"),
        ([("P", None)], "nulls in owner_name"),
    ],
)
def test_constraints_reject_duplicate_keys_and_nulls(spark, rows, complaint):
    with pytest.raises(ConstraintError, match=complaint):
        require_constraints(
            table(spark, schemas.VEHICLE_SCHEMA, rows), "car_plate", ["owner_name"]
        )
