"""Fuzzy join on a Levenshtein distance of exactly one, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    substr,
    xxhash64,
)


def one_edit_pairs(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Join rows whose strings differ by one inserted, deleted or substituted code point.

    Strings must be unique within each DataFrame, and the two must not share column names.

    Matching strings have the same prefix and suffix around the edit, so the join key is a hash of
    those two parts. Strings with the same key differ in only one position, which bounds the rows
    per key by the alphabet size. That join shuffles only hashes, regardless of string length. A
    final edit distance check filters out hash collisions.

    Merge hints prevent either side from being broadcast. Spark would underestimate the size of
    the keys from the source files, since each string produces two keys per character.
    """
    candidates = (
        _edit_keys(left, left_col, "_left")
        .join(_edit_keys(right, right_col, "_right").hint("merge"), "_edit_key")
        .select("_left", "_right")
        .distinct()
    )
    return (
        candidates.join(left.hint("merge"), col("_left") == xxhash64(left_col))
        .join(right.hint("merge"), col("_right") == xxhash64(right_col))
        .filter(levenshtein(left_col, right_col, threshold=1) == 1)
        .drop("_left", "_right")
    )


def _edit_keys(df: DataFrame, text_col: str, hash_col: str) -> DataFrame:
    """Return one row per string and edit position, with the string's hash and the join key."""
    # Even positions are insertion points; odd positions are the characters between them.
    position = explode(sequence(lit(0), 2 * length(text_col))).alias("_place")
    exploded = df.select(text_col, xxhash64(text_col).alias(hash_col)).select(
        "*", position
    )
    prefix = F.left(text_col, shiftright("_place", 1))
    suffix = substr(text_col, shiftright(col("_place") + 1, 1) + 1)
    return exploded.select(hash_col, xxhash64(prefix, suffix).alias("_edit_key"))
