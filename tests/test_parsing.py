"""Tests for the strict string parsers."""

import math
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from pacewatch.functions.parsing import parse_integer, parse_number, parse_time
from pacewatch.functions.plates import plain_form
from pacewatch.schemas import STRING, build_schema
from tests.builders import time_at, table
from tests.comparison import assert_same_rows


def assert_parses(spark, parser, expected: dict):
    input_df = table(spark, build_schema(text=STRING), [(text,) for text in expected])
    assert_same_rows(input_df.select("text", parser("text")), list(expected.items()))


def test_parse_integer(spark):
    valid = {"7": 7, " +007 ": 7, "-9223372036854775808": -(2**63)}
    invalid = [
        None,
        "",
        " ",
        "1.0",
        "1e3",
        "1 2",
        "cam12",
        "٣",
        "7\n",
        "\t7",
        "9223372036854775808",
    ]
    assert_parses(spark, parse_integer, valid | dict.fromkeys(invalid))


def test_parse_number(spark):
    valid = {"88": 88.0, " -.5 ": -0.5, "5.": 5.0, "6.14e+01": 61.4, "1E999": math.inf}
    non_finite = {
        "nan": math.nan,
        "NaN": math.nan,
        "INF": math.inf,
        "-Infinity": -math.inf,
    }
    invalid = [None, "", ".", "e5", "88,5", "88.5 km/h", "1.5d", "1f", "0x1p3", "1_000"]
    assert_parses(spark, parse_number, valid | non_finite | dict.fromkeys(invalid))


def test_parse_time(spark):
    valid = {
        "2024-04-01": time_at(0),
        "2024-04-01 00:00:01": time_at(1),
        "2024-04-01T00:00:01.5Z": time_at(1.5),
        "2024-04-01T05:30:00.000001+05:30": time_at(0.000001),
        "2024-03-31T23:00:00-01:00": time_at(0),
    }
    invalid = [
        *(
            None,
            "",
            "2024",
            "2024-4-1",
            "01/04/2024",
            "2023-02-29",
            "0000-01-01",
            "2024-04-01Z",
        ),
        *("2024-04-01T10:00", "2024-04-01T24:00:00", "2024-04-01T10:00:60"),
        *(
            "2024-04-01T10:00:00.1234567",
            "2024-04-01T10:00:00+0530",
            "2024-04-01T10:00:00 UTC",
        ),
    ]
    assert_parses(spark, parse_time, valid | dict.fromkeys(invalid))


OFFSETS = st.integers(-1439, 1439).map(
    lambda minutes: timezone(timedelta(minutes=minutes))
)
INSTANTS = st.datetimes(datetime(2, 1, 1), datetime(9998, 1, 1), timezones=OFFSETS)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(INSTANTS, min_size=20))
def test_parse_time_round_trips_iso_timestamps(spark, instants):
    expected = {
        instant.isoformat(): instant.astimezone(timezone.utc) for instant in instants
    }
    assert_parses(spark, parse_time, expected)


def test_plate_normalization_keeps_only_ascii_letters_and_digits(spark):
    expected = {
        "kt-0417 wb": "KT0417WB",
        "ＫＴ　０４１７ｗｂ": "KT0417WB",
        "ſé ß": "",
        None: None,
    }
    assert_parses(spark, plain_form, expected)
