"""A sharded Bloom filter stored as a DataFrame so that it can scale beyond one machine.

Each key hashes to a 4 KB shard that holds all of its bits. The filter is built by grouping by
shard and probed by joining on shard, so no task needs to load the whole filter.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from pacewatch.operators.sizing import broadcast_if_small
from pacewatch.schemas import BINARY, LONG, build_schema

BLOOM_FILTER = build_schema(shard=LONG, shard_count=LONG, bits=BINARY)

# Size of the bitmaps produced by bitmap_construct_agg.
SHARD_BITS = 32_768

# These settings give a false positive rate of about 1 in 5,000.
BITS_PER_KEY = 20
HASHES_PER_KEY = 7


def build_bloom_filter(keys_df: DataFrame) -> DataFrame:
    """Build a Bloom filter from one column of distinct keys. Stores hash bits, never raw keys."""
    (key_col,) = keys_df.columns
    shard_count = max(1, math.ceil(keys_df.count() * BITS_PER_KEY / SHARD_BITS))
    return (
        keys_df.select(
            _shard(key_col, shard_count),
            explode(array(*_bit_positions(key_col))).alias("bit"),
        )
        .groupBy("shard")
        .agg(bitmap_construct_agg("bit").alias("bits"))
        .select("shard", lit(shard_count).cast("bigint").alias("shard_count"), "bits")
    )


def apply_bloom_filter(
    df: DataFrame, key_col: str, bloom_filter: DataFrame
) -> DataFrame:
    """Keep rows whose key may be in the filter, with no false negatives and few false positives."""
    shard_count = bloom_filter.agg(F.max("shard_count")).first()[0] or 1
    all_bits_set = reduce(and_, map(_is_set, _bit_positions(key_col)))
    return (
        df.select("*", _shard(key_col, shard_count))
        .join(broadcast_if_small(bloom_filter.select("shard", "bits")), "shard")
        .filter(all_bits_set)
        .select(*df.columns)
    )


def _shard(key_col: str, shard_count: int) -> Column:
    return pmod(xxhash64(key_col), shard_count).alias("shard")


def _bit_positions(key_col: str) -> list[Column]:
    return [
        pmod(xxhash64(lit(seed), key_col), SHARD_BITS) for seed in range(HASHES_PER_KEY)
    ]


def _is_set(position: Column) -> Column:
    byte = substring("bits", shiftright(position, 3).cast("int") + 1, 1)
    return (
        getbit(conv(F.hex(byte), 16, 10).cast("int"), (position % 8).cast("int")) == 1
    )
