"""Column expressions for text processing."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)

WHITE_SPACE = " \t\n\v\f\r"
NOT_ALPHANUMERIC = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression inside a higher-order function for every element.
    """
    return transform(F.array(value), lambda bound: body(bound))[0]


def coalesce_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def split_lowercase_words(text: Column | str, separators: str = WHITE_SPACE) -> Column:
    """Split text into words on ``separators``, lowercasing A to Z. Null yields an empty array."""
    normalized = translate(
        coalesce_empty(text),
        string.ascii_uppercase + separators,
        string.ascii_lowercase + " " * len(separators),
    )
    return array_remove(split(normalized, " "), "")


def window_starts(count: Column, width: Column | int) -> Column:
    """Return zero-based sliding window starts over ``count`` items, or [0] if ``count < width``."""
    return sequence(lit(0), greatest(count - width, lit(0)))


def flattened_offsets(arrays: Column) -> Column:
    """Return each inner array's zero-based offset after flattening. Runs in linear time."""
    local_indices = transform(arrays, lambda array: sequence(lit(0), size(array)))
    padded_starts = transform(
        flatten(local_indices), lambda index, pos: when(index == 0, pos)
    )
    return transform(
        array_compact(padded_starts), lambda pos, array_index: pos - array_index
    )
