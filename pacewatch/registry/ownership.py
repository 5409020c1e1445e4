"""Plate ownership over time, derived from the full registration history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    sha2,
    struct,
    unhex,
)

from pacewatch.functions.times import DAY, HOUR, time_bucket
from pacewatch.functions.values import has_text, or_blank
from pacewatch.operators.components import connected_components
from pacewatch.operators.ordered import (
    first_per_group,
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from pacewatch.operators.sizing import with_group_totals
from pacewatch.registry.vehicles import validate_vehicles, select_valid_registrations
from pacewatch.sources.scratch import checkpoint_reliably


def build_ownership_periods(raw_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history in which each registration is valid until the plate's next one."""
    date_col = "registration_date"
    versions_df = _get_registration_versions(raw_df).select(
        "car_plate", "line_no", or_blank("owner_name"), or_blank("owner_addr"), date_col
    )
    history_df = with_running_aggregates(
        versions_df,
        ["car_plate"],
        [date_col],
        time_bucket(date_col, DAY),
        earlier=sum_before(lit(1)),
        previous=max_before(struct(date_col, "owner_name")),
        valid_to=min_after(date_col),
    )
    owner_changed = col("previous").isNotNull() & (
        col("previous.owner_name") != col("owner_name")
    )
    return history_df.select(
        "car_plate",
        (col("earlier") + 1).alias("version_no"),
        "line_no",
        "owner_name",
        "owner_addr",
        col(date_col).alias("valid_from"),
        "valid_to",
        owner_changed.alias("owner_changed"),
    )


def find_owners_at_violation(violations_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return the registration in effect for each plate and violation start time.

    This as-of join unions registrations and violations into one timeline per plate, which avoids
    comparing each violation with every registration of its plate.
    """
    violation_counts_df = violations_df.groupBy(
        "car_plate", col("timestamp_start").alias("at")
    ).agg(count("*").alias("violation_count"))
    changes_df = _get_registration_versions(raw_df).select(
        "car_plate",
        col("registration_date").alias("at"),
        struct("registration_date", "line_no", "owner_name").alias("change"),
    )
    # Registrations have a null count, so they sort before violations with the same timestamp.
    timeline_df = with_running_aggregates(
        violation_counts_df.unionByName(changes_df, allowMissingColumns=True),
        ["car_plate"],
        ["at", "violation_count"],
        time_bucket("at", HOUR),
        in_force=max_before("change"),
        next_change=min_after("change.registration_date"),
    )
    return timeline_df.filter(col("violation_count").isNotNull()).select(
        "car_plate",
        col("at").alias("timestamp_start"),
        "violation_count",
        "in_force.line_no",
        "in_force.owner_name",
        "in_force.registration_date",
        col("next_change").isNotNull().alias("registered_again"),
    )


def find_owner_networks(raw_df: DataFrame) -> DataFrame:
    """Group plates into connected components by shared past or present owners.

    An owner is identified by name and address. Each plate is linked to its owner's minimum plate,
    so a fleet needs one edge per car instead of one per pair of cars.
    """
    is_complete = (
        has_text("car_plate") & has_text("owner_name") & has_text("owner_addr")
    )
    # Addresses are long, so hash the owner key to reduce shuffle size.
    owner_key = concat_ws(":", length("owner_name"), "owner_name", "owner_addr")
    owner_hash = unhex(sha2(owner_key, 256)).alias("owner")
    plate_owners_df = checkpoint_reliably(
        raw_df.filter(is_complete).select("car_plate", owner_hash).distinct()
    )
    fleets_df = with_group_totals(
        plate_owners_df, ["owner"], F.min("car_plate").alias("first_plate")
    )
    edges_df = checkpoint_reliably(fleets_df.select("car_plate", "first_plate"))

    is_first_plate = col("car_plate") == col("first_plate")
    components_df = connected_components(edges_df.filter(~is_first_plate)).toDF(
        "car_plate", "network"
    )
    plates_df = checkpoint_reliably(
        edges_df.groupBy("car_plate")
        .agg(count_if(is_first_plate).alias("owners"))
        .join(components_df, "car_plate", "left")
        .withColumn("network", coalesce("network", "car_plate"))
    )
    networks_df = with_group_totals(
        plates_df,
        ["network"],
        F.min("car_plate").alias("network_plate"),
        count("*").alias("plate_count"),
        F.sum("owners").alias("owner_count"),
    )
    return networks_df.drop("network", "owners")


def _get_registration_versions(raw_df: DataFrame) -> DataFrame:
    """Deduplicate valid registrations by plate and timestamp, keeping the lowest ``line_no``."""
    valid_df = select_valid_registrations(validate_vehicles(raw_df))
    return first_per_group(valid_df, ["car_plate", "registration_date"], ["line_no"])
