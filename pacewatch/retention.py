"""Remove PII from archived non-violation sightings once the retention period has passed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, unix_date, when

from pacewatch.detection.pairing import get_max_pair_span, filter_paired_rows
from pacewatch.detection.sightings import (
    PASS_KEY,
    deduplicate_passes,
    filter_usable_sightings,
    unusable_reason,
)
from pacewatch.detection.violations import flag_speeding
from pacewatch.functions.times import DAY
from pacewatch.operators.sizing import broadcast_if_small
from pacewatch.sources.scratch import staged
from pacewatch.sources.tables import StoredTable

PII_RETENTION_DAYS = 7

_PII_COLUMNS = ["car_plate", "event_id"]


def get_last_expired_day(
    archive: StoredTable, retention_days: int = PII_RETENTION_DAYS
) -> int:
    """Return the archive's latest event date minus ``retention_days``, in days since the epoch."""
    (latest_day,) = archive.read().agg(unix_date(F.max("event_date"))).first()
    return (latest_day or 0) - retention_days


def is_expired(cutoff_day: int) -> Column:
    """Return a predicate matching sightings dated on or before ``cutoff_day``, or with a null date."""
    return isnull("event_date") | (unix_date("event_date") <= cutoff_day)


def anonymize_expired_sightings(
    archive: StoredTable,
    cameras_df: DataFrame,
    retention_days: int = PII_RETENTION_DAYS,
) -> list[str]:
    """Null out the plate and event ID of expired sightings that are not evidence of a violation.

    Evidence is a reading above the limit or either sighting of an average-speed violation, so both
    speed checks give the same results afterwards. All rows are retained for traffic statistics.
    Only date partitions with PII left to remove are rewritten, so a second run is a no-op.

    Old files written by this process are deleted immediately. The directories of all other earlier
    versions are returned, and erasure is complete only once an operator has deleted them.
    """
    cutoff_day = get_last_expired_day(archive, retention_days)
    archive_df = archive.read()
    candidates_df = archive_df.filter(
        is_expired(cutoff_day + get_max_pair_span(cameras_df) // DAY + 1)
    )
    paired_df = filter_paired_rows(
        deduplicate_passes(filter_usable_sightings(candidates_df)), cameras_df
    )
    with staged(
        archive.spark, paired_df.withColumn("is_paired", lit(True))
    ) as paired_df:

        def flag_evidence(df: DataFrame) -> DataFrame:
            flagged_df = flag_speeding(df, cameras_df)
            is_violation = col("is_speeding") | isnotnull("is_paired")
            joined_df = flagged_df.join(
                broadcast_if_small(paired_df), list(PASS_KEY), "left"
            )
            return joined_df.withColumn(
                "is_evidence", unusable_reason().isNull() & is_violation
            )

        def anonymize(df: DataFrame) -> DataFrame:
            masked_cols = {
                name: when(col("is_evidence"), col(name)) for name in _PII_COLUMNS
            }
            return flag_evidence(df).withColumns(masked_cols)

        expired_pii_df = archive_df.filter(is_expired(cutoff_day)).dropna(
            "all", subset=_PII_COLUMNS
        )
        if partitions := archive.partitions_of(
            flag_evidence(expired_pii_df).filter(~col("is_evidence"))
        ):
            archive.rewrite(anonymize, partitions)
    archive.remove_own_leftovers(grace_seconds=0)
    return archive.unused_folders()
