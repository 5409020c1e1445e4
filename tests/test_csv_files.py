"""Tests for reading CSV columns by header name and preserving row order."""

import pytest

from pacewatch import schemas
from pacewatch.sources.csv_files import VEHICLE_CSV, CsvLayout, read_csv, write_csv
from tests.builders import table

TWO_COLUMN_LAYOUT = CsvLayout(("a", "b"), headers={"b": "second"}, multiline=False)


def collect_in_file_order(df):
    return [tuple(row) for row in df.orderBy("line_no").drop("line_no").collect()]


def test_round_trip_preserves_text(spark, tmp_path):
    texts = [
        " padded ",
        'a "b", c',
        '"',
        "back\\",
        '\\"',
        "1\n2",
        "1\r\n2\r",
        "#no",
        "é😀",
        "\0x",
    ]
    rows = [(-index, *[text] * 5) for index, text in enumerate(texts)]
    csv_dir = write_csv(
        table(spark, schemas.RAW_VEHICLE_SCHEMA, rows), f"{tmp_path}/csv", VEHICLE_CSV
    )
    assert collect_in_file_order(read_csv(spark, csv_dir, VEHICLE_CSV)) == [
        row[1:] for row in sorted(rows)
    ]


def test_resolves_columns_by_header_name(spark, tmp_path):
    (tmp_path / "one.csv").write_bytes("﻿second,other,a\r\n2,x,1\r\n4\r\n".encode())
    assert collect_in_file_order(read_csv(spark, str(tmp_path), TWO_COLUMN_LAYOUT)) == [
        ("1", "2"),
        (None, "4"),
    ]


def test_preserves_row_order_across_files_and_splits(spark, tmp_path):
    for name, numbers in {"1.csv": range(20), "2.csv": range(20, 3000)}.items():
        (tmp_path / name).write_text(
            "a,second\n" + "".join(f"{n},x\n" for n in numbers)
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    df = read_csv(session, str(tmp_path), TWO_COLUMN_LAYOUT)
    assert df.select("line_no.split").distinct().count() > 5
    assert [int(a) for a, _ in collect_in_file_order(df)] == list(range(3000))


def test_missing_column_raises(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="no column named second"):
        read_csv(spark, str(tmp_path), TWO_COLUMN_LAYOUT)


def test_header_mismatch_across_files_raises(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,second\n1,2\n")
    (tmp_path / "two.csv").write_text("second,a\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), TWO_COLUMN_LAYOUT).collect()
