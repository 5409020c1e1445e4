"""Plate anomaly detection: unregistered, inconsistently formatted, misread and cloned plates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    struct,
    unix_micros,
)

from pacewatch.analytics.trips import with_adjacent_passes
from pacewatch.detection.segments import filter_to_known_cameras
from pacewatch.detection.sightings import PASS_KEY, deduplicate_passes, has_pass_key
from pacewatch.functions.geo import great_circle_km, has_coordinates
from pacewatch.functions.plates import is_readable_plate, plain_form
from pacewatch.functions.speed import MAX_PLAUSIBLE_SPEED
from pacewatch.functions.times import HOUR, MINUTE, elapsed_micros, time_bucket
from pacewatch.functions.values import has_text, coalesce_zero
from pacewatch.operators.components import connected_components
from pacewatch.operators.edits import one_edit_pairs
from pacewatch.operators.sizing import broadcast_if_small, with_group_totals
from pacewatch.sources.scratch import checkpoint_reliably

# A pass of the registered plate within this window counts as evidence of a misread.
SUPPORT_WINDOW = 5 * MINUTE

# Impossible travel over shorter distances is attributed to camera clock skew, not a cloned plate.
MIN_CLONE_DISTANCE_KM = 10


def find_unregistered_plates(sightings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Return sighted plates missing from the vehicle table, and where each was last seen."""
    per_camera_stats = (
        deduplicate_passes(sightings)
        .groupBy("car_plate", "camera_id")
        .agg(
            count("*").alias("passes"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
    )
    return (
        per_camera_stats.join(vehicles, "car_plate", "left_anti")
        .groupBy("car_plate")
        .agg(
            F.sum("passes").alias("pass_count"),
            count("*").alias("camera_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
            F.max(struct("last", "camera_id"))["camera_id"].alias("last_camera_id"),
        )
    )


def find_normalized_matches(sightings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Match unregistered plates to registered ones, ignoring case, spacing and character width."""
    unregistered = (
        _count_sightings_by_plate(sightings)
        .join(vehicles, "car_plate", "left_anti")
        .withColumnRenamed("car_plate", "seen_plate")
        .withColumn("plain_form", plain_form("seen_plate"))
        .filter(has_text("plain_form"))
    )
    registered = vehicles.select(
        col("car_plate").alias("registered_plate"),
        plain_form("car_plate").alias("plain_form"),
    )
    match_counts = registered.groupBy("plain_form").agg(count("*").alias("match_count"))
    matches = unregistered.join(match_counts, "plain_form").join(
        registered, "plain_form"
    )
    return matches.select(
        "seen_plate", "registered_plate", "plain_form", "sighting_count", "match_count"
    )


def find_misread_candidates(sightings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Match unregistered plates to registered ones at edit distance 1.

    ``supported_passes`` counts the unregistered plate's passes for which another camera saw the
    registered plate within ``SUPPORT_WINDOW``, suggesting that both are the same vehicle.
    """
    pair_key = ["seen_plate", "registered_plate"]
    valid_sightings = sightings.filter(has_pass_key()).select(*PASS_KEY)
    unregistered = checkpoint_reliably(
        _summarize_unregistered_plates(valid_sightings, vehicles)
    )
    registered = vehicles.select(col("car_plate").alias("registered_plate"))
    candidates = checkpoint_reliably(
        one_edit_pairs(unregistered, registered, *pair_key)
    )
    unregistered_sightings, registered_sightings = _get_candidate_sightings(
        candidates, valid_sightings
    )
    passes = deduplicate_passes(unregistered_sightings).withColumnRenamed(
        "car_plate", "seen_plate"
    )
    counts = (
        passes.unionByName(candidates, allowMissingColumns=True)
        .groupBy("seen_plate")
        .agg(
            count("event_time").alias("pass_count"),
            count("registered_plate").alias("candidate_count"),
        )
    )
    return (
        candidates.join(
            _count_supported_passes(
                candidates.select(*pair_key), passes, registered_sightings
            ),
            pair_key,
            "left",
        )
        .join(counts, "seen_plate")
        .select(
            *pair_key,
            "pass_count",
            coalesce_zero("supported_passes"),
            "candidate_count"
        )
    )


def cluster_plate_variants(sightings: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Cluster sighted plates linked by single edits, labeling each cluster by its most seen plate.

    Two registered plates are different vehicles, so an edge needs at least one unregistered plate.
    """
    registered = vehicles.select("car_plate", lit(True).alias("is_registered"))
    plates = _count_sightings_by_plate(sightings).join(registered, "car_plate", "left")
    plates = checkpoint_reliably(plates.fillna({"is_registered": False}))
    unregistered = plates.filter(~col("is_registered")).select(
        col("car_plate").alias("variant")
    )
    edges = one_edit_pairs(
        unregistered, plates.select("car_plate"), "variant", "car_plate"
    )
    components = connected_components(checkpoint_reliably(edges)).toDF(
        "car_plate", "group"
    )
    members = checkpoint_reliably(plates.join(components, "car_plate"))
    most_frequent_plate = F.min(struct(-col("sighting_count"), "car_plate"))[
        "car_plate"
    ]
    cluster_aggs = most_frequent_plate.alias("main_plate"), count("*").alias(
        "group_size"
    )
    return with_group_totals(members, ["group"], *cluster_aggs).drop("group")


def find_impossible_travel(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return consecutive passes of a plate that are too far apart to be the same vehicle."""
    locations = cameras.filter(has_coordinates("location")).select(
        "camera_id", "location"
    )
    passes = deduplicate_passes(
        filter_to_known_cameras(
            sightings.filter(is_readable_plate("car_plate")), locations
        )
    )
    transitions = with_adjacent_passes(passes).select(
        "car_plate",
        col("camera_id").alias("camera_id_start"),
        col("event_time").alias("timestamp_start"),
        col("following.camera_id").alias("camera_id_end"),
        col("following.event_time").alias("timestamp_end"),
    )
    max_plausible_km = MAX_PLAUSIBLE_SPEED * (
        elapsed_micros("timestamp_start", "timestamp_end") / HOUR
    )
    return (
        transitions.join(
            broadcast_if_small(locations.toDF("camera_id_start", "here")),
            "camera_id_start",
        )
        .join(
            broadcast_if_small(locations.toDF("camera_id_end", "there")),
            "camera_id_end",
        )
        .select(
            *transitions.columns, great_circle_km("here", "there").alias("distance_km")
        )
        .filter(
            col("distance_km") > greatest(max_plausible_km, lit(MIN_CLONE_DISTANCE_KM))
        )
    )


def _count_sightings_by_plate(sightings: DataFrame) -> DataFrame:
    with_plate = sightings.filter(has_text("car_plate"))
    return with_plate.groupBy("car_plate").agg(count("*").alias("sighting_count"))


def _summarize_unregistered_plates(
    sightings: DataFrame, vehicles: DataFrame
) -> DataFrame:
    """Return the first and last sighting time of each unregistered plate.

    Uses a union because Spark may push an anti join below the aggregate and shuffle every sighting.
    """
    registered = vehicles.select("car_plate", lit(True).alias("is_registered"))
    return (
        sightings.unionByName(registered, allowMissingColumns=True)
        .groupBy(col("car_plate").alias("seen_plate"))
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            count("is_registered").alias("registrations"),
        )
        .filter(col("registrations") == 0)
        .drop("registrations")
    )


def _get_candidate_sightings(
    candidates: DataFrame, sightings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return sightings of the unregistered plates, and of their candidates in the same time range.

    This is the only shuffle of all sightings. The time ranges are materialized first, because
    Spark's skew join optimization applies only if the join's stage has no aggregation.
    """
    time_ranges = (
        candidates.withColumn(
            "car_plate", explode(array("seen_plate", "registered_plate"))
        )
        .groupBy(
            "car_plate", (col("car_plate") == col("seen_plate")).alias("is_doubtful")
        )
        .agg(
            (unix_micros(F.min("first_seen")) - SUPPORT_WINDOW).alias("since"),
            (unix_micros(F.max("last_seen")) + SUPPORT_WINDOW).alias("until"),
        )
    )
    candidate_sightings = checkpoint_reliably(
        sightings.join(checkpoint_reliably(time_ranges).hint("merge"), "car_plate")
        .filter(unix_micros("event_time").between(col("since"), col("until")))
        .select(*PASS_KEY, "is_doubtful")
    )
    return candidate_sightings.filter("is_doubtful"), candidate_sightings.filter(
        ~col("is_doubtful")
    )


def _count_supported_passes(
    candidates: DataFrame, passes: DataFrame, registered_sightings: DataFrame
) -> DataFrame:
    """Count ``supported_passes`` per candidate pair, omitting pairs with none.

    Sightings are grouped into time buckets as wide as the support window. If any pass in a bucket
    is within the window, so is its first or last, so only those two are kept per bucket and camera.
    """
    bucket = time_bucket("event_time", SUPPORT_WINDOW)
    registered_buckets = (
        registered_sightings.groupBy(
            col("car_plate").alias("witness"), "camera_id", bucket.alias("own_slot")
        )
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .withColumnRenamed("camera_id", "other_camera")
    )
    candidate_passes = candidates.join(passes, "seen_plate").withColumn(
        "slot", explode(array(bucket - SUPPORT_WINDOW, bucket, bucket + SUPPORT_WINDOW))
    )
    min_gap = least(
        *(F.abs(elapsed_micros("event_time", bound)) for bound in ("first", "last"))
    )
    join_conditions = [
        col("registered_plate") == col("witness"),
        col("slot") == col("own_slot"),
        col("camera_id") != col("other_camera"),
        min_gap <= SUPPORT_WINDOW,
    ]
    return (
        candidate_passes.join(registered_buckets, join_conditions, "left_semi")
        .groupBy(*candidates.columns)
        .agg(count_distinct("camera_id", "event_time").alias("supported_passes"))
    )
