"""Ledger records and their append-only storage format.

Every record is stored as one or more *parts*: rows holding its plate, its date and a subset of its
violations. A write appends new parts without reading existing ones, so its cost depends only on
the batch size. Each write numbers a record's parts from 1 and keeps them near ``PART_SIZE`` to
limit skew: no single task holds a full day of the placeholder used for unreadable plates. Part 0
marks a record that was imported unchanged. ``Ledger`` merges the parts on read.

A part with a null ``record_id`` belongs to the record with the lowest id for its plate and date.
If no part has an id, the id is a hash of that key. An *entry* is a row holding one violation with
its ``record_id``, plate and date.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    equal_null,
    explode_outer,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pacewatch.functions.times import utc_day
from pacewatch.functions.values import is_finite
from pacewatch.operators.sizing import (
    collect_and_broadcast,
    materialise_lookup_table,
    with_group_totals,
)
from pacewatch.schemas import (
    LEDGER_SCHEMA,
    LEDGER_PART_SCHEMA,
    VIOLATION_SCHEMA,
    VIOLATION_DETAIL_SCHEMA,
)
from pacewatch.sources.tables import StoredTable

RECORD_KEY = ["car_plate", "violation_date"]

PART_SIZE = 50_000

_RECORD = ["record_id", *RECORD_KEY]


@dataclass(frozen=True)
class Ledger:
    """The ledger table. Records stored as multiple ``parts`` are merged on read."""

    parts: StoredTable

    def read(self, days: Iterable[object] | None = None) -> DataFrame:
        """Return one row per record, optionally restricted to ``days``.

        Single-part records are returned as stored, without a shuffle. Multi-part records have
        their violations deduplicated and sorted. Prefer ``violations`` if no array is needed.
        """
        single_part_records, multi_part_entries = self._by_condition(days)
        merged_records = multi_part_entries.groupBy(*_RECORD).agg(
            _collect_sorted_violations()
        )
        return single_part_records.unionByName(merged_records)

    def violations(self, days: Iterable[object] | None = None) -> DataFrame:
        """Return one row per violation, with its record's violation count as ``record_size``."""
        single_part_records, multi_part_entries = self._by_condition(days)
        entries_with_size = with_group_totals(
            multi_part_entries, _RECORD, count("violation").alias("record_size")
        )
        record_size = size("violations").alias("record_size")
        return single_part_records.select(
            *RECORD_KEY, inline("violations"), record_size
        ).unionByName(
            entries_with_size.dropna(subset="violation").select(
                *RECORD_KEY, "violation.*", "record_size"
            )
        )

    def add(self, violations: DataFrame) -> None:
        """Append validated violations to their records, creating any missing records."""
        self.parts.append(build_parts(violations_to_entries(violations)))

    def replace(self, records: DataFrame) -> None:
        """Overwrite the entire ledger with ``records``, storing them unchanged."""
        self.parts.replace(records.withColumn("part", lit(0)))

    def _by_condition(
        self, days: Iterable[object] | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the single-part records and the deduplicated entries of multi-part records."""
        parts = with_record_ids(self.parts.read(days))
        multi_part_entries = records_to_entries(parts.filter("has_siblings")).distinct()
        return (
            parts.filter(~col("has_siblings")).select(*LEDGER_SCHEMA.names),
            multi_part_entries,
        )


def with_record_ids(parts: DataFrame) -> DataFrame:
    """Resolve each part's ``record_id`` and flag multi-part records with ``has_siblings``."""
    id_or_hash = coalesce(F.min("record_id"), xxhash64(*RECORD_KEY))
    # Writes only go to the lowest-id record of a plate and date, so only it can be multi-part.
    first_id = when((F.max("part") > 0) & (count("*") > 1), id_or_hash).alias(
        "first_id"
    )
    multi_part_keys = (
        parts.groupBy(*RECORD_KEY).agg(first_id).filter(isnotnull("first_id"))
    )
    record_id = coalesce("record_id", "first_id", xxhash64(*RECORD_KEY))
    return (
        parts.join(materialise_lookup_table(multi_part_keys), RECORD_KEY, "left")
        .withColumn("record_id", record_id)
        .select(
            *LEDGER_PART_SCHEMA.names,
            equal_null("record_id", "first_id").alias("has_siblings"),
        )
    )


def violations_to_entries(violations: DataFrame) -> DataFrame:
    """Convert violations to entries dated by UTC start day, even if they end after midnight."""
    return violations.select(
        lit(None).cast("bigint").alias("record_id"),
        "car_plate",
        utc_day("timestamp_start").alias("violation_date"),
        struct(*VIOLATION_DETAIL_SCHEMA.names).alias("violation"),
    )


def records_to_entries(records: DataFrame) -> DataFrame:
    """Explode records or parts into entries. An empty one yields a null ``violation``."""
    return records.select(*_RECORD, explode_outer("violations").alias("violation"))


def build_parts(entries: DataFrame) -> DataFrame:
    """Group entries by plate and date into parts with deduplicated, sorted violations.

    Each record keeps the lowest id among its entries. ``entries`` is scanned twice.
    """
    part_counts = entries.groupBy(*RECORD_KEY).agg(
        ceil(count("*") / PART_SIZE).alias("parts"),
        F.min("record_id").alias("lowest_id"),
    )
    skewed_keys = collect_and_broadcast(
        part_counts.filter(col("parts") > 1), "records of several parts"
    )
    part_number = pmod(xxhash64("violation"), coalesce("parts", lit(1))).cast("int") + 1
    return (
        entries.groupBy(*RECORD_KEY, "violation")
        .agg(F.min("record_id").alias("record_id"))
        .join(skewed_keys, RECORD_KEY, "left")
        .groupBy(*RECORD_KEY, part_number.alias("part"))
        .agg(
            F.min(least("record_id", "lowest_id")).alias("record_id"),
            _collect_sorted_violations(),
        )
    )


def get_valid_violations(records: DataFrame) -> DataFrame:
    """Return the distinct violations with no null fields and a finite speed, as input to reports.

    The result is unaffected by duplicates or by how violations are distributed across records.
    """
    exploded = records.select("car_plate", inline("violations"))
    return (
        exploded.dropna()
        .filter(is_finite("speed_reading"))
        .select(*VIOLATION_SCHEMA.names)
        .distinct()
    )


def _collect_sorted_violations() -> Column:
    return sort_array(collect_list("violation")).alias("violations")
