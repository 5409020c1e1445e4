"""Approximate analytics using small, mergeable sketches where exact queries are expensive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    size,
)

from pacewatch.detection.segments import filter_to_known_cameras
from pacewatch.detection.sightings import has_pass_key
from pacewatch.functions.times import elapsed_seconds, utc_day
from pacewatch.functions.values import has_text
from pacewatch.operators.bloom import (
    BLOOM_FILTER,
    build_bloom_filter,
    apply_bloom_filter,
)
from pacewatch.schemas import BINARY, DATE, LONG, build_schema
from pacewatch.sources.scratch import checkpoint_reliably
from pacewatch.sources.store import Store
from pacewatch.sources.tables import StoredTable

# A HyperLogLog sketch of 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Minimum share of a feed's rows for a heavy hitter. This many counters keep the count error below
# 0.05% of the rows, so a plate at 0.5% is always reported and one below 0.4% never is.
HEAVY_HITTER_MIN_SHARE = 0.0045
HEAVY_HITTER_COUNTERS = 6_000

PLATE_SKETCH_SCHEMA = build_schema(
    camera_id=LONG, event_date=DATE, sighting_count=LONG, plates=BINARY
)


def get_plate_sketch_table(store: Store) -> StoredTable:
    """Return the table holding one HLL sketch of distinct plates per camera and day."""
    return store.table("plate_sketches", PLATE_SKETCH_SCHEMA, "event_date")


def get_offender_filter_table(store: Store) -> StoredTable:
    """Return the Bloom filter table of ledger plates, small enough to send to roadside devices."""
    return store.table("offender_filter", BLOOM_FILTER)


def update_plate_sketches(store: Store, sightings: DataFrame) -> None:
    """Overwrite the sketch partitions for the days in ``sightings``, leaving others unchanged."""
    table = get_plate_sketch_table(store)
    sketches = checkpoint_reliably(
        sightings.filter(has_pass_key())
        .groupBy("camera_id", utc_day("event_time").alias("event_date"))
        .agg(
            count("*").alias("sighting_count"),
            hll_sketch_agg("car_plate", HLL_REGISTER_BITS).alias("plates"),
        )
    )
    table.rewrite(lambda _: sketches, table.partitions_of(sketches))


def estimate_distinct_plates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct plates from sketches per camera and day, per camera, per day and overall."""
    return sketches.cube("camera_id", "event_date").agg(
        F.sum("sighting_count").alias("sighting_count"),
        hll_sketch_estimate(hll_union_agg("plates")).alias("approx_plates"),
    )


def estimate_delay_quantiles(sightings: DataFrame) -> DataFrame:
    """Estimate percentiles of the event-to-processing delay in seconds, per feed and day."""
    delay = elapsed_seconds("event_time", "processing_time")
    percentiles = (50, 95, 99)
    estimates = percentile_approx(
        delay, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        sightings.dropna(subset=["producer_id", "event_time", "processing_time"])
        .groupBy("producer_id", utc_day("event_time").alias("event_date"))
        .agg(
            count("*").alias("row_count"),
            F.max(delay).alias("max_delay_s"),
            *(
                estimates[index].alias(f"p{percentile}_s")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitter_plates(sightings: DataFrame) -> DataFrame:
    """Find plates that account for roughly 0.5% or more of a feed's rows, in a single pass."""
    max_candidates = int(1 / HEAVY_HITTER_MIN_SHARE) * 2
    top_k = call_function(
        "approx_top_k",
        col("car_plate"),
        lit(max_candidates),
        lit(HEAVY_HITTER_COUNTERS),
    )
    return (
        sightings.filter(isnotnull("producer_id") & has_text("car_plate"))
        .groupBy("producer_id")
        .agg(count("*").alias("feed_rows"), top_k.alias("top"))
        .select(
            "producer_id", "feed_rows", inline("top").alias("car_plate", "approx_count")
        )
        .filter(col("approx_count") >= HEAVY_HITTER_MIN_SHARE * col("feed_rows"))
        .select("producer_id", "car_plate", "feed_rows", "approx_count")
    )


def estimate_camera_overlaps(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Estimate the intersection and union sizes of the plate sets for each pair of cameras.

    Sightings are first aggregated to one sketch per camera, so the remaining work, like the
    result, scales only with the number of installed cameras.
    """
    sketches = checkpoint_reliably(
        filter_to_known_cameras(sightings.filter(has_text("car_plate")), cameras)
        .groupBy("camera_id")
        .agg(hll_sketch_agg("car_plate", HLL_REGISTER_BITS).alias("plates"))
        .withColumn("size", hll_sketch_estimate("plates"))
        .withColumn("place", row_number().over(Window.orderBy("camera_id")))
    )
    sketches_a = sketches.toDF(*(f"{name}_a" for name in sketches.columns))
    sketches_b = sketches.toDF(*(f"{name}_b" for name in sketches.columns))
    pairs = (
        sketches_b.filter(col("place_b") > 1)
        .repartition(sightings.sparkSession.sparkContext.defaultParallelism, "place_b")
        .withColumn("place_a", explode(sequence(lit(1), col("place_b") - 1)))
        .join(sketches_a, "place_a")
    )
    size_sum = col("size_a") + col("size_b")
    raw_union_size = hll_sketch_estimate(hll_union("plates_a", "plates_b"))
    union_size = least(greatest(raw_union_size, "size_a", "size_b"), size_sum)
    return pairs.withColumn("approx_union", union_size).select(
        "camera_id_a",
        "camera_id_b",
        (size_sum - col("approx_union")).alias("approx_shared"),
        "approx_union",
    )


def update_offender_filter(store: Store, records: DataFrame) -> None:
    """Rebuild the Bloom filter from ledger plates with a non-empty ``violations`` array."""
    offenders = records.filter(size("violations") > 0).select("car_plate").distinct()
    get_offender_filter_table(store).replace(
        build_bloom_filter(checkpoint_reliably(offenders))
    )


def screen_sightings(store: Store, sightings: DataFrame) -> DataFrame:
    """Return the sighted plates that match the stored offender Bloom filter.

    There are no false negatives, but a few false positives are possible.
    """
    by_plate = sightings.filter(has_text("car_plate")).groupBy("car_plate")
    plate_stats = by_plate.agg(
        count("*").alias("sighting_count"), F.max("event_time").alias("last_seen")
    )
    return apply_bloom_filter(
        plate_stats, "car_plate", get_offender_filter_table(store).read()
    )
