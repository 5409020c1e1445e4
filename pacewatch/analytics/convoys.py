"""Convoy detection: find plates that repeatedly pass cameras together.

An *encounter* is two plates passing the same camera at most two seconds apart. They form a
convoy pair if they have encounters at three or more cameras and on two or more days.

Encounters are found by a self-join within *buckets* (the ``cell`` column), each covering a few
seconds at one camera. A bucket normally holds a few cars, but a stuck camera clock can put any
number into one, making the self-join prohibitively expensive. When buckets are skewed, plates
seen too rarely to qualify are filtered out first. Where possible, the remaining skewed rows are
joined only to candidate pairs found elsewhere; ``_join_encounters_skew_aware`` explains why no
pair is lost. The rest go through a tiled self-join that distributes the work across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from pacewatch.detection.sightings import deduplicate_passes
from pacewatch.functions.plates import is_readable_plate
from pacewatch.functions.times import (
    SECOND,
    elapsed_micros,
    add_micros,
    time_bucket,
    utc_day,
)
from pacewatch.operators.components import connected_components
from pacewatch.operators.ordered import top_per_group
from pacewatch.operators.sizing import materialise_lookup_table, with_group_totals
from pacewatch.sources.scratch import checkpoint_reliably

MAX_ENCOUNTER_GAP = 2 * SECOND
MIN_CAMERAS = 3
MIN_DAYS = 2

BUCKET_WIDTH = 4 * MAX_ENCOUNTER_GAP
MAX_PASSES_PER_BUCKET = 500

_BUCKET_KEY = ["camera_id", "cell"]
_PAIR_KEY = ["plate_a", "plate_b"]


def find_convoy_pairs(
    sightings: DataFrame, max_per_cell: int = MAX_PASSES_PER_BUCKET
) -> DataFrame:
    """Return plate pairs that travel together, with their encounter, camera and day counts."""
    passes = checkpoint_reliably(
        deduplicate_passes(sightings.filter(is_readable_plate("car_plate")))
    )
    bucketed = _assign_buckets(passes)
    if _find_skewed_buckets(bucketed, max_per_cell).isEmpty():
        encounters = _join_encounters(bucketed)
    else:
        bucketed = _assign_buckets(
            checkpoint_reliably(_filter_candidate_passes(passes))
        )
        encounters = _join_encounters_skew_aware(
            bucketed, _find_skewed_buckets(bucketed, max_per_cell)
        )
    is_convoy = (col("camera_count") >= MIN_CAMERAS) & (col("day_count") >= MIN_DAYS)
    return _aggregate_by_pair(encounters).filter(is_convoy)


def find_convoy_groups(sightings: DataFrame) -> DataFrame:
    """Assign each plate in a convoy pair to its connected component in the graph of pairs."""
    edges = checkpoint_reliably(find_convoy_pairs(sightings).select(*_PAIR_KEY))
    degrees = (
        edges.select(explode(array(*_PAIR_KEY)).alias("car_plate"))
        .groupBy("car_plate")
        .agg(count("*").alias("link_count"))
    )
    components = connected_components(edges).toDF("car_plate", "group")
    group_aggs = F.min("car_plate").alias("group_plate"), count("*").alias("group_size")
    return (
        with_group_totals(components, ["group"], *group_aggs)
        .join(degrees, "car_plate")
        .drop("group")
    )


def _assign_buckets(passes: DataFrame) -> DataFrame:
    """Replicate each pass into every bucket that its encounters could belong to."""
    own_bucket = time_bucket("event_time", BUCKET_WIDTH)
    earliest_bucket = time_bucket(
        add_micros("event_time", -MAX_ENCOUNTER_GAP), BUCKET_WIDTH
    )
    return passes.withColumn(
        "cell", explode(array_distinct(array(own_bucket, earliest_bucket)))
    )


def _find_skewed_buckets(bucketed: DataFrame, max_per_cell: int) -> DataFrame:
    """Return the oversized buckets and the number of ``tiles`` to split each into."""
    tile_counts = bucketed.groupBy(*_BUCKET_KEY).agg(
        ceil(count("*") / max_per_cell).alias("tiles")
    )
    return tile_counts.filter(col("tiles") > 1)


def _filter_candidate_passes(passes: DataFrame) -> DataFrame:
    """Keep the passes of plates that could reach the camera and day thresholds.

    A pass just after midnight also counts towards the previous day if the same camera recorded
    a pass just before midnight.
    """
    day = utc_day("event_time")
    min_day, max_day = (
        utc_day(add_micros("event_time", gap))
        for gap in (-MAX_ENCOUNTER_GAP, MAX_ENCOUNTER_GAP)
    )
    day_boundaries = passes.filter(max_day > day).select(
        "camera_id", max_day.alias("day"), day.alias("eve")
    )
    dated_passes = passes.withColumn("day", day)
    possible_days = array_union(
        collect_set("day"), collect_set(when(min_day < day, col("eve")))
    )
    candidates = (
        dated_passes.join(
            materialise_lookup_table(day_boundaries.distinct()),
            ["camera_id", "day"],
            "left",
        )
        .groupBy("car_plate")
        .agg(
            size(collect_set("camera_id")).alias("cameras"),
            size(possible_days).alias("days"),
        )
        .filter((col("cameras") >= MIN_CAMERAS) & (col("days") >= MIN_DAYS))
    )
    return passes.join(
        materialise_lookup_table(candidates.select("car_plate")),
        "car_plate",
        "left_semi",
    )


def _select_join_side(bucketed: DataFrame, side: str, *extra_cols: Column) -> DataFrame:
    renames = {"car_plate": f"plate_{side}", "event_time": f"time_{side}"}
    return bucketed.select(*_BUCKET_KEY, *renames, *extra_cols).withColumnsRenamed(
        renames
    )


def _is_encounter() -> Column:
    """Match an encounter only in the bucket of its earlier pass, so it is counted exactly once."""
    within_gap = F.abs(elapsed_micros("time_a", "time_b")) <= MAX_ENCOUNTER_GAP
    return within_gap & (
        col("cell") == time_bucket(least("time_a", "time_b"), BUCKET_WIDTH)
    )


def _join_encounters(bucketed: DataFrame) -> DataFrame:
    pairs = _select_join_side(bucketed, "a").join(
        _select_join_side(bucketed, "b"), _BUCKET_KEY
    )
    return pairs.filter((col("plate_a") < col("plate_b")) & _is_encounter())


def _join_encounters_tiled(bucketed: DataFrame) -> DataFrame:
    """Like ``_join_encounters``, but salt the join key for each pair of ``tiles`` in a bucket."""
    salt = pmod(xxhash64("car_plate", "event_time"), "tiles")
    all_salts = explode(sequence(lit(0), col("tiles") - 1))
    left = _select_join_side(
        bucketed, "a", salt.alias("row"), all_salts.alias("column")
    )
    right = _select_join_side(
        bucketed, "b", all_salts.alias("row"), salt.alias("column")
    )
    pairs = left.join(
        right.hint("shuffle_merge"), [*_BUCKET_KEY, "row", "column"]
    ).drop("row", "column")
    return pairs.filter((col("plate_a") < col("plate_b")) & _is_encounter())


def _aggregate_by_pair(encounters: DataFrame) -> DataFrame:
    """Count encounters, distinct cameras and distinct days per plate pair.

    The collected sets hold only cameras and days, so they stay small even for frequent pairs.
    """
    day = utc_day(least("time_a", "time_b"))
    return encounters.groupBy(*_PAIR_KEY).agg(
        count("*").alias("meeting_count"),
        size(collect_set("camera_id")).cast("bigint").alias("camera_count"),
        size(collect_set(day)).cast("bigint").alias("day_count"),
    )


def _join_encounters_skew_aware(
    bucketed: DataFrame, skewed_buckets: DataFrame
) -> DataFrame:
    """Find all encounters of candidate pairs without a full self-join of the skewed buckets.

    Candidate generation excludes each plate's skewed buckets at the two highest camera ids where
    it has any. A qualifying pair with encounters only in skewed buckets shares at least three
    cameras, and the lowest of those is excluded for neither plate, so the pair is still found.
    """
    skewed_buckets = materialise_lookup_table(skewed_buckets)
    normal_passes, skewed_passes = (
        bucketed.join(skewed_buckets, _BUCKET_KEY, how)
        for how in ("left_anti", "inner")
    )
    visit_key = ["car_plate", "camera_id"]
    visits = skewed_passes.select(*visit_key).distinct()
    excluded_visits = top_per_group(
        visits, ["car_plate"], [desc("camera_id")], MIN_CAMERAS - 1
    )
    pruned_passes = skewed_passes.join(excluded_visits, visit_key, "left_anti")
    encounters = checkpoint_reliably(
        _join_encounters(normal_passes).unionByName(
            _join_encounters_tiled(pruned_passes)
        )
    )

    skewed_camera_count = skewed_buckets.select("camera_id").distinct().count()
    candidates = checkpoint_reliably(
        encounters.groupBy(*_PAIR_KEY)
        .agg(count_distinct("camera_id").alias("cameras"))
        .filter(col("cameras") + skewed_camera_count >= MIN_CAMERAS)
        .select(*_PAIR_KEY)
    )
    skewed_encounters = (
        candidates.join(_select_join_side(skewed_passes, "a"), "plate_a")
        .join(_select_join_side(skewed_passes, "b"), ["plate_b", *_BUCKET_KEY])
        .filter(_is_encounter())
    )
    normal_encounters = encounters.join(skewed_buckets, _BUCKET_KEY, "left_anti").join(
        candidates, _PAIR_KEY, "left_semi"
    )
    return normal_encounters.unionByName(skewed_encounters)
