"""Approximate, sketch-based queries over the sighting archive."""

from pyspark.sql import DataFrame, SparkSession

from pacewatch.analytics import estimates
from pacewatch.plans.rehearsal import ReplayEnvironment
from pacewatch.sources.snapshot import read_table, read_tables


def approx_distinct_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct plates per camera and day, with totals, from stored daily sketches."""
    env = ReplayEnvironment(spark, data_dir)
    estimates.update_plate_sketches(env.store, env.table("sightings"))
    return estimates.estimate_distinct_plates(
        estimates.get_plate_sketch_table(env.store).read()
    )


def approx_feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of each feed's delivery delay."""
    return estimates.estimate_delay_quantiles(read_table(spark, data_dir, "sightings"))


def approx_frequent_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter plates in each feed using bounded memory."""
    return estimates.find_heavy_hitter_plates(read_table(spark, data_dir, "sightings"))


def approx_camera_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of plates shared by each pair of cameras."""
    return estimates.estimate_camera_overlaps(
        *read_tables(spark, data_dir, "sightings", "cameras")
    )


def approx_offender_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sighted plates that match a stored Bloom filter of known offenders."""
    env = ReplayEnvironment(spark, data_dir)
    estimates.update_offender_filter(env.store, env.table("violation_ledger"))
    return estimates.screen_sightings(env.store, env.table("sightings"))
