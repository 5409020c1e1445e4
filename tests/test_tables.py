"""Tests for atomic commits and idempotent micro-batch writes to stored tables."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, upper, when

from pacewatch.schemas import INT, STRING, build_schema
from pacewatch.session import run_concurrently
from pacewatch.sources import tables
from pacewatch.sources.scratch import get_shared_dir
from pacewatch.sources.tables import MicroBatchId, StoredTable
from tests import builders
from tests.comparison import assert_same_rows

NOTE_SCHEMA = build_schema(text=STRING, day=INT)


@pytest.fixture
def notes(spark):
    return lambda *rows: builders.table(spark, NOTE_SCHEMA, rows)


@pytest.fixture
def table(spark, tmp_path, notes):
    stored_table = StoredTable(spark, f"{tmp_path}/my notes", NOTE_SCHEMA, "day")
    stored_table.replace(notes(("a", 1), ("b", 2)))
    return stored_table


def test_new_and_cleared_tables_are_empty_and_preserve_schema(spark, tmp_path, table):
    table.clear()
    for stored_table in (table, StoredTable(spark, f"{tmp_path}/new", NOTE_SCHEMA)):
        assert stored_table.read().schema == NOTE_SCHEMA
        assert stored_table.read().isEmpty()


def test_rewrite_modifies_only_specified_partitions(table):
    other_partition_files = table.read([2]).inputFiles()
    table.rewrite(lambda df: df.withColumn("text", upper("text")), [1])
    assert_same_rows(table.read(), [("A", 1), ("b", 2)])
    assert table.read([2]).inputFiles() == other_partition_files

    table.rewrite(lambda df: df.limit(0), [1])
    assert table.partitions() == ["2"]


def test_upsert_replaces_by_key(spark, tmp_path):
    schema = build_schema(NOTE_SCHEMA, count=INT)
    stored_table = StoredTable(spark, f"{tmp_path}/counts", schema, "day")
    stored_table.upsert(
        builders.table(spark, schema, [("a", 1, 1), ("b", 1, 1)]), ["text"]
    )
    stored_table.upsert(
        builders.table(spark, schema, [("b", 1, 5), ("c", 2, 1)]), ["text"]
    )
    assert_same_rows(stored_table.read(), [("a", 1, 1), ("b", 1, 5), ("c", 2, 1)])


def test_failed_write_leaves_table_unchanged(table):
    failing_expr = when(col("day") == 2, raise_error("disk full")).otherwise("changed")
    with pytest.raises(Exception, match="disk full"):
        table.rewrite(lambda df: df.withColumn("text", failing_expr))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_reads_have_snapshot_isolation(table, notes):
    snapshot_df = table.read()
    table.replace(notes(("c", 1)))
    assert_same_rows(snapshot_df, [("a", 1), ("b", 2)])


def test_replaced_folders_are_listed_as_unused(table):
    (replaced_folder,) = Path(table.path).glob("data/*/day=1")
    table.rewrite(lambda df: df, [1])
    assert table.unused_folders() == [str(replaced_folder)]


def test_finds_latest_version_when_path_contains_glob_characters(spark, tmp_path):
    stored_table = StoredTable(spark, f"{tmp_path}/[a]{{b}}*", NOTE_SCHEMA)
    for _ in range(12):
        stored_table.clear()
    assert stored_table.version() == 12


def test_conflicting_commit_fails(table, notes):
    pending_commit = table.draft(notes(("slow", 1)))
    table.replace(notes(("quick", 1)))
    with pytest.raises(FileExistsError):
        pending_commit.publish()
    assert_same_rows(table.read(), [("quick", 1)])


def test_replayed_micro_batch_is_appended_once(table, notes):
    for batch_id in (
        MicroBatchId("one", 0),
        MicroBatchId("one", 0),
        MicroBatchId("other", 0),
    ):
        table.append(notes((batch_id.query, 1)), batch_id)
    assert_same_rows(table.read([1]), [("a", 1), ("one", 1), ("other", 1)])


def test_fragmented_partition_is_compacted_without_data_loss(table, notes, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PARTITION", 3)
    for text in "xyz":
        table.append(notes((text, 1)))
    assert len(table.read([1]).inputFiles()) == 1
    assert_same_rows(table.read([1]), [(text, 1) for text in "axyz"])


def test_compaction_skips_large_folders(spark, table, notes, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PARTITION", 4)
    table.replace(spark.range(5_000).selectExpr("md5(string(id)) AS text", "1 AS day"))
    large_files = set(table.read().inputFiles())
    for text in "wxyz":
        table.append(notes((text, 1)))
    assert len(set(table.read().inputFiles()) ^ large_files) == 1
    assert table.read().count() == 5_004


def test_concurrent_appends_preserve_all_rows(spark, table, notes, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PARTITION", 3)

    def append_batches(query_name):
        writer_table = StoredTable(spark, table.path, NOTE_SCHEMA, "day")
        for batch_number in range(3):
            writer_table.append(
                notes((query_name, 3)), MicroBatchId(query_name, batch_number)
            )

    run_concurrently(
        spark, *(partial(append_batches, query_name) for query_name in "wxyz")
    )
    assert_same_rows(table.read([3]), [(query_name, 3) for query_name in "wxyz"] * 3)


def test_rewrite_preserves_concurrent_appends(table, notes):
    def uppercase_with_concurrent_append(df):
        table.append(notes(("new", 1)))
        return df.withColumn("text", upper("text"))

    table.rewrite(uppercase_with_concurrent_append)
    assert_same_rows(table.read(), [("A", 1), ("B", 2), ("new", 1)])


def test_writer_deletes_only_its_own_superseded_files(spark, table, notes, monkeypatch):
    monkeypatch.setattr(tables, "READER_GRACE_SECONDS", 0)
    original_files = set(Path(table.path).rglob("*.parquet"))
    reopened_table = StoredTable(spark, table.path, NOTE_SCHEMA, "day")
    reopened_table.replace(notes(("c", 1)))
    reopened_table.replace(notes(("d", 1)))

    remaining_files = set(Path(table.path).rglob("*.parquet"))
    assert original_files < remaining_files
    assert len(remaining_files - original_files) == 1
    assert_same_rows(table.read(), [("d", 1)])


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=fake_context, conf={}))
