"""Tests for ledger writes: replays, failures, oversized records and backfills."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from pacewatch.cli import main
from pacewatch.ledger import records, writer
from pacewatch.ledger.audit import compare_daily_counts, find_invalid_records
from pacewatch.ledger.documents import read_documents
from pacewatch.ledger.maintenance import compact_ledger, purge_ledger
from pacewatch.ledger.writer import backfill_ledger, upsert_violations
from pacewatch.schemas import LEDGER_SCHEMA, VIOLATION_SCHEMA, VIOLATION_DETAIL_SCHEMA
from pacewatch.sources.snapshot import read_table
from pacewatch.sources.tables import MicroBatchId
from tests.builders import (
    time_at,
    cameras,
    instant,
    make_sighting,
    sightings,
    table,
    violations,
)
from tests.comparison import assert_same_rows, collect_sorted_rows

DAY_S = 86400


def read_stored_violations(store):
    return store.ledger.violations().select(*VIOLATION_SCHEMA.names)


def test_replaying_batches_out_of_order_is_idempotent(spark, store):
    invalid_row = ("P", "OTHER", 1, 1, time_at(0), None, 99.0)
    first_df = violations(
        spark, [instant("P", 5), instant("P", 5), instant("Q", DAY_S), invalid_row]
    )
    second_df = violations(spark, [instant("P", 5), instant("P", 1)])
    upsert_violations(store, first_df)
    upsert_violations(store, second_df)
    before = collect_sorted_rows(store.ledger.read())

    upsert_violations(store, second_df)
    upsert_violations(store, first_df)
    assert collect_sorted_rows(store.ledger.read()) == before
    assert len(before) == 2
    assert_same_rows(
        read_stored_violations(store),
        [instant("P", 1), instant("P", 5), instant("Q", DAY_S)],
    )


def test_invalid_row_is_quarantined_once_per_micro_batch(spark, store):
    invalid_row = ("P", "OTHER", 1, 1, time_at(0), None, 99.0)
    for batch_id in (4, 4, 5):
        upsert_violations(
            store, violations(spark, [invalid_row]), MicroBatchId("job", batch_id)
        )
    expected = [
        (batch_id, *invalid_row, "violation_type,timestamp_end") for batch_id in (4, 5)
    ]
    assert_same_rows(writer.refused_violations(store).read(), expected)


def test_upsert_modifies_only_the_start_date_partition(spark, store):
    upsert_violations(store, violations(spark, [instant("Q", -5), instant("Q", 5)]))
    april_files = store.ledger.parts.read(["2024-04-01"]).inputFiles()

    cross_midnight_row = ("P", "AVERAGE", 1, 2, time_at(-10), time_at(20), 120.0)
    upsert_violations(store, violations(spark, [cross_midnight_row]))
    assert store.ledger.parts.read(["2024-04-01"]).inputFiles() == april_files
    assert_same_rows(
        read_stored_violations(store),
        [instant("Q", -5), instant("Q", 5), cross_midnight_row],
    )


def test_empty_batch_writes_nothing(spark, store):
    upsert_violations(store, violations(spark, []))
    assert (
        store.ledger.parts.version() == writer.refused_violations(store).version() == 0
    )


@pytest.mark.parametrize("failures", [2, 3])
def test_write_retries_and_raises_after_three_failed_attempts(
    spark, store, monkeypatch, failures
):
    retry_delays = []
    errors = iter([OSError("store unreachable")] * failures)
    original_append = store.ledger.parts.append

    def flaky_append(*args):
        if error := next(errors, None):
            raise error
        original_append(*args)

    monkeypatch.setattr(store.ledger.parts, "append", flaky_append)
    monkeypatch.setattr(writer, "sleep", retry_delays.append)
    batch_df = violations(spark, [instant("P", 0)])
    if failures < 3:
        upsert_violations(store, batch_df)
    else:
        with pytest.raises(OSError, match="unreachable"):
            upsert_violations(store, batch_df)
    assert retry_delays == [2.0, 2.0]
    assert store.ledger.read().count() == (failures < 3)


def test_oversized_record_is_written_in_parts_and_read_as_one_record(
    spark, store, tmp_path
):
    size = 120_000
    timestamp_col = timestamp_micros(unix_micros("timestamp_start") + col("n"))
    batch_df = violations(spark, [instant("NOREAD", 0)]).withColumn(
        "n", explode(sequence(lit(0), lit(size - 1)))
    )
    upsert_violations(
        store,
        batch_df.withColumns(
            {"timestamp_start": timestamp_col, "timestamp_end": timestamp_col}
        ),
    )
    upsert_violations(
        store, violations(spark, [instant("NOREAD", 0), instant("NOREAD", 700)])
    )
    part_sizes_df = store.ledger.parts.read().select(F.size("violations"))
    part_sizes = sorted(length for (length,) in part_sizes_df.collect())
    assert (
        part_sizes[0] == 2
        and sum(part_sizes[1:]) == size
        and part_sizes[-1] <= records.PART_SIZE
    )

    purge_ledger(store, cameras(spark))
    for command in ("export", "snapshot"):
        main([command, "--store", store.root, "--out", f"{tmp_path}/{command}"], spark)
    snapshot_df = read_table(spark, f"{tmp_path}/snapshot", "violation_ledger")
    daily_counts_df = compare_daily_counts(
        snapshot_df, read_documents(spark, f"{tmp_path}/export")
    )
    assert_same_rows(daily_counts_df, [(date(2024, 4, 1), 1, size + 1, 1, size + 1)])
    assert find_invalid_records(snapshot_df).isEmpty()
    assert_same_rows(
        store.ledger.violations().groupBy("record_size").count(), [(size + 1,) * 2]
    )


@pytest.mark.parametrize("part_size", [2, 100])
def test_upserts_merge_into_imported_record_and_preserve_its_id(
    spark, store, monkeypatch, part_size
):
    monkeypatch.setattr(records, "PART_SIZE", part_size)
    day = date(2024, 4, 1)
    new_rows = [instant("P", second) for second in range(7)]
    store.ledger.replace(
        table(
            spark,
            LEDGER_SCHEMA,
            [(5, "P", day, to_violation_details(instant("P", 3, camera=99)))],
        )
    )
    upsert_violations(store, violations(spark, new_rows[:5]))
    upsert_violations(store, violations(spark, new_rows[3:]))
    purge_ledger(store, cameras(spark))
    for _ in range(2):
        assert_same_rows(
            store.ledger.read(), [(5, "P", day, tuple(row[1:] for row in new_rows))]
        )
        compact_ledger(store)


def test_date_range_backfill_preserves_quarantine_for_other_dates(spark, store):
    rows = [make_sighting(1, day * DAY_S, plate="") for day in (0, 1)]
    rows.append(make_sighting(1, 0, event_time=None))
    days = [date(2024, 4, 1), date(2024, 4, 2)]
    for day in days:
        backfill_ledger(store, sightings(spark, rows), cameras(spark), (day, day))
    quarantined_df = writer.refused_sightings(store).read().select("event_date")
    assert_same_rows(quarantined_df, [(day,) for day in (None, *days)])


def test_backfill_overwrites_covered_date_partitions(spark, store):
    upsert_violations(
        store, violations(spark, [instant("old", day * DAY_S) for day in (0, 1, 2)])
    )
    rows = [
        make_sighting(1, 5, 120.0),
        make_sighting(1, DAY_S, 50.0),
        make_sighting(1, 2 * DAY_S, plate=""),
    ]
    for _ in range(2):
        backfill_ledger(store, sightings(spark, rows), cameras(spark))
        assert_same_rows(
            read_stored_violations(store), [instant("P", 5), instant("old", 2 * DAY_S)]
        )
        assert_same_rows(
            writer.refused_sightings(store).read().select("reason"), [("no_plate",)]
        )


def test_date_range_backfill_includes_pairs_ending_after_range(spark, store):
    rows = [(1, -5, 120.0), (1, DAY_S - 10), (2, DAY_S + 20, 130.0)]
    backfill_ledger(
        store, sightings(spark, rows), cameras(spark), (date(2024, 4, 1),) * 2
    )
    pair = ("P", "AVERAGE", 1, 2, time_at(DAY_S - 10), time_at(DAY_S + 20), 120.0)
    assert_same_rows(read_stored_violations(store), [pair])


def to_violation_details(*rows):
    return [dict(zip(VIOLATION_DETAIL_SCHEMA.names, row[1:])) for row in rows]


def test_compaction_is_idempotent(spark, store):
    day = date(2024, 4, 1)
    earlier = instant("P", 1)
    later = instant("P", 9)
    duplicate_records = [
        (8, "P", day, to_violation_details(later, earlier)),
        (3, "P", day, [None, *to_violation_details(later)]),
    ]
    store.ledger.replace(table(spark, LEDGER_SCHEMA, duplicate_records))
    for _ in range(2):
        compact_ledger(store)
        assert_same_rows(store.ledger.read(), [(3, "P", day, (earlier[1:], later[1:]))])


def test_purge_preserves_ids_and_element_order(spark, store):
    later = instant("P", 9)
    retired = instant("P", 5, camera=99)
    earlier = instant("P", 1)
    records = [
        (1, "P", date(2024, 4, 1), to_violation_details(retired)),
        (
            2,
            "P",
            date(2024, 2, 2),
            to_violation_details(later, retired, earlier, later),
        ),
        (3, "P", date(2024, 2, 1), to_violation_details(earlier)),
    ]
    store.ledger.replace(table(spark, LEDGER_SCHEMA, records))
    purge_ledger(store, cameras(spark))
    expected = (2, "P", date(2024, 2, 2), (later[1:], earlier[1:], later[1:]))
    assert_same_rows(store.ledger.read(), [expected])
