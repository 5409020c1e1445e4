"""Strict string parsers that trim surrounding spaces and return null for malformed input.

Spark's casts are more lenient than the feed formats: they accept ``1.5d`` as a number and
``2024`` as a timestamp. Each parser therefore validates the format before casting.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import concat, left, length, lit, right, trim, when

from pacewatch.functions.times import MINUTE, add_micros
from pacewatch.functions.values import ColumnOrName

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = (
    r"(?i)\A[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)\z"
)
_NAN_PATTERN = r"(?i)\A[+-]?nan\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
_UTC_OFFSET_PATTERN = r"[+-]([01][0-9]|2[0-3]):[0-5][0-9]"


def parse_integer(text: ColumnOrName) -> Column:
    """Parse an optional sign followed by ASCII digits as a 64-bit integer."""
    trimmed = trim(text)
    return when(trimmed.rlike(_INTEGER_PATTERN), trimmed.try_cast("bigint"))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a double with optional sign, point and exponent, or ``nan``/``inf``/``infinity``."""
    trimmed = trim(text)
    number = when(trimmed.rlike(_NUMBER_PATTERN), trimmed.try_cast("double"))
    return number.when(trimmed.rlike(_NAN_PATTERN), math.nan)


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO date or timestamp to microsecond precision, assuming UTC if it has no offset."""
    trimmed = trim(text)

    def parse_as_utc(time_text: Column, suffix: str) -> Column:
        return concat(time_text, lit(suffix)).try_cast("timestamp_ltz")

    # Subtract the offset manually because Spark's cast rejects offsets over 18 hours.
    local_time = left(trimmed, length(trimmed) - len("+HH:MM"))
    offset = right(trimmed, lit(len("+HH:MM"))).try_cast("interval hour to minute")
    utc_time = add_micros(
        parse_as_utc(local_time, "Z"), -offset.cast("bigint") * MINUTE
    )
    return (
        when(
            trimmed.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}\z"),
            parse_as_utc(trimmed, "Z"),
        )
        .when(trimmed.rlike(rf"{_DATE_PATTERN}\z"), parse_as_utc(trimmed, "T00:00:00Z"))
        .when(
            trimmed.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}Z\z"),
            parse_as_utc(trimmed, ""),
        )
        .when(
            trimmed.rlike(rf"{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
            utc_time,
        )
    )
