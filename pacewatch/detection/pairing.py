"""Join sightings at a segment's start to sightings of the same plate at its end.

Two sightings form a pair if the elapsed time is strictly positive and strictly less than the
segment's minimum legal travel time. No other speed check is needed.

Sightings are joined on plate, segment and time bucket. A start is assigned to its own bucket,
and an end is replicated to each bucket that could hold a matching start, two at most. This
spreads a skewed plate, such as the placeholder for unread plates, across all tasks, and each
start is compared only with ends that are close in time.

The three keys are hashed into one column, ``meeting``, because Spark sorts faster on a single
number. Plate and segment are still compared, so a hash collision cannot cause a false match.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    equal_null,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType

from pacewatch.detection.segments import build_road_segments
from pacewatch.detection.sightings import (
    PASS_KEY,
    deduplicate_passes,
    filter_usable_sightings,
)
from pacewatch.functions.times import HOUR, MINUTE, SECOND, elapsed_micros
from pacewatch.functions.values import floor_to
from pacewatch.operators.copies import (
    deduplicate_with_counts,
    is_skewed,
    replicate_rows,
)
from pacewatch.operators.sizing import broadcast_if_small
from pacewatch.schemas import DOUBLE, LONG, STRING, TIMESTAMP, build_schema
from pacewatch.sources.scratch import materialize_to_parquet

# Fixed for all typical segments, so that buffered sightings still match after speed limits change.
BUCKET_WIDTH = 5 * MINUTE

# A vehicle that takes longer than this on one segment is assumed to have left the road.
MAX_PASSAGE_DURATION = HOUR

PAIR_COLUMNS = (
    "car_plate",
    "camera_id_start",
    "camera_id_end",
    "timestamp_start",
    "timestamp_end",
    "speed_start",
    "speed_end",
    "producer_id",
    "processing_time",
)

# A sighting with its join keys as a start, and as an end in its own and the previous time bucket.
PAIR_SIDE_SCHEMA = build_schema(
    is_start=BooleanType(),
    meeting=LONG,
    car_plate=STRING,
    segment=LONG,
    camera_id=LONG,
    event_time=TIMESTAMP,
    speed_reading=DOUBLE,
    producer_id=STRING,
    processing_time=TIMESTAMP,
    distance_km=DOUBLE,
    min_travel_us=LONG,
    end_segment=LONG,
    end_meeting=LONG,
    earlier_meeting=LONG,
)

# Larger than any timestamp difference, but safe from overflow in 64-bit microsecond arithmetic.
_UNBOUNDED_MICROS = 10**18

_JOIN_KEY = ("meeting", "car_plate", "segment")
_START_ONLY_COLUMNS = ("producer_id", "processing_time", "distance_km", "min_travel_us")


def pair_sightings(
    sightings: DataFrame,
    cameras: DataFrame,
    how: str = "inner",
    fold: bool | None = None,
) -> DataFrame:
    """Return all speeding pairs, not only the nearest, as ``PAIR_COLUMNS`` plus ``distance_km``.

    With ``how="left"``, an unmatched start produces one row with null end columns.

    Time buckets cannot fix skew from duplicates of a single sighting. With ``fold``, rows are
    deduplicated before the join and replicated after it, giving the same result at the cost of
    extra shuffles. By default this is enabled when the batch is skewed on event time.
    """
    if fold is None:
        fold = is_skewed(sightings, unix_micros("event_time"))
    pairs = _pair_batch(filter_usable_sightings(sightings), cameras, how, fold)
    return pairs.select(*PAIR_COLUMNS, "distance_km")


def get_streaming_segments(
    cameras: DataFrame, start_cameras: Collection[int] | None = None
) -> tuple[DataFrame, int]:
    """Return segments indexed by camera, and a strict upper bound on pair duration in microseconds.

    ``start_cameras`` restricts the result to segments that start at those cameras.
    """
    segments = _get_keyed_segments(cameras)
    if start_cameras is not None:
        segments = segments.filter(col("segment").isin(list(start_cameras)))
    segments = materialize_to_parquet(segments, "segments")
    return (
        materialize_to_parquet(_index_segments_by_camera(segments), "segments"),
        (_get_max_travel_threshold(segments) // SECOND + 2) * SECOND,
    )


def as_pair_sides(sightings: DataFrame, segments: DataFrame) -> DataFrame:
    """Convert usable sightings to ``PAIR_SIDE_SCHEMA`` using ``get_streaming_segments`` output.

    The input columns ``may_start`` and ``may_end`` flag which sides of a pair a sighting can be.
    """
    event_us = unix_micros("event_time")
    end_travel_us = col("end_travel_us")
    is_start = col("may_start") & isnotnull("start_segment")
    is_end = col("may_end") & end_travel_us.isNotNull()
    bucket = _time_bucket(event_us, end_travel_us)
    earliest_bucket = _time_bucket(event_us - end_travel_us, end_travel_us)
    return (
        sightings.join(broadcast_if_small(segments), "camera_id")
        .filter(is_start | is_end)
        .withColumn("segment", col("end_segment"))
        .withColumn("end_meeting", when(is_end, _hash_join_key(bucket)))
        .withColumn(
            "earlier_meeting",
            when(is_end & (earliest_bucket != bucket), _hash_join_key(earliest_bucket)),
        )
        .withColumns({"segment": col("start_segment"), "is_start": is_start})
        .withColumn(
            "meeting", _hash_join_key(_time_bucket(event_us, col("min_travel_us")))
        )
        .select(*PAIR_SIDE_SCHEMA.names)
    )


def pair_micro_batch(
    state_df: DataFrame, batch_df: DataFrame, expiry: Column, how: str = "inner"
) -> tuple[DataFrame, DataFrame]:
    """Pair a micro-batch like ``pair_sightings``, returning the new pairs and the updated state.

    Both inputs use ``PAIR_SIDE_SCHEMA``. Rows at or before ``expiry`` are evicted from the state.
    In a left join, an unmatched start is emitted on eviction. Any matching end would be later
    than the start, so it cannot have been evicted first.
    """
    combined = _union_with_flag(batch_df, _migrate_legacy_state(state_df), "is_new")
    starts = _as_starts(combined.filter("is_start"), col("is_new"))
    ends = _as_ends(
        _explode_ends_by_join_key(combined), col("is_new").alias("end_is_new")
    )
    is_expired = col("timestamp_start") <= expiry
    is_new = col("is_new") | col("end_is_new")
    should_emit = when(isnull("timestamp_end"), is_expired).otherwise(is_new)
    pairs = starts.join(ends.hint("merge"), _pair_join_conditions(), how).filter(
        should_emit
    )
    next_state_df = combined.filter(col("event_time") > expiry).drop("is_new")
    return pairs.select(*PAIR_COLUMNS, "distance_km"), next_state_df


def get_max_pair_span(cameras: DataFrame) -> int:
    """Return the maximum time between the two sightings of a pair, in microseconds."""
    return _get_max_travel_threshold(_get_keyed_segments(cameras))


def find_unmatched_passes(sightings: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return passes at a segment's start that begin no speeding pair, with the reason.

    ``reason`` is ``no_bound`` if the segment has no minimum travel time, ``lawful`` if the vehicle
    reached the next camera within an hour (at ``timestamp_next``), and otherwise ``not_seen``.
    A start has a match if and only if its next end matches, so the pair join is not needed.
    """
    max_gap = greatest("min_travel_us", lit(MAX_PASSAGE_DURATION))
    timeline = _build_timeline(
        deduplicate_passes(filter_usable_sightings(sightings)),
        _get_keyed_segments(cameras),
        max_gap,
    )
    starts = timeline.withColumn("next_end", _next_end()).filter("is_start")
    gap = elapsed_micros("event_time", "next_end")
    reason = (
        when(isnull("min_travel_us"), "no_bound")
        .when(gap <= MAX_PASSAGE_DURATION, "lawful")
        .otherwise("not_seen")
    )
    return starts.filter(coalesce(gap >= col("min_travel_us"), lit(True))).select(
        "car_plate",
        col("camera_id").alias("camera_id_start"),
        col("event_time").alias("timestamp_start"),
        when(gap <= MAX_PASSAGE_DURATION, col("next_end")).alias("timestamp_next"),
        reason.alias("reason"),
    )


def filter_paired_rows(df: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return the distinct rows that start or end at least one pair, without running the pair join.

    ``df`` must contain the ``PASS_KEY`` columns. Any other columns are preserved.
    """
    min_travel_us = col("min_travel_us")
    timeline = _build_timeline(
        df, _get_keyed_segments(cameras), min_travel_us, df.columns
    )
    gap = when(col("is_start"), elapsed_micros("event_time", _next_end())).otherwise(
        elapsed_micros(_previous_start(), "event_time")
    )
    paired = timeline.withColumn("gap", gap).filter(col("gap") < min_travel_us)
    return paired.select(*df.columns).distinct()


def _pair_batch(
    sightings: DataFrame, cameras: DataFrame, how: str, fold: bool
) -> DataFrame:
    starts, ends = _prepare_join_sides(
        sightings, sightings, _get_keyed_segments(cameras)
    )
    if not fold:
        return starts.join(ends, _pair_join_conditions(), how)
    distinct_pairs = deduplicate_with_counts(starts, "starts").join(
        deduplicate_with_counts(ends, "ends"), _pair_join_conditions(), how
    )
    return replicate_rows(distinct_pairs, col("starts") * coalesce("ends", lit(1)))


def _index_segments_by_camera(segments: DataFrame) -> DataFrame:
    """Return each camera with its outgoing and incoming segment.

    Every segment is listed once at its start and once at its end, even if a camera id repeats.
    """
    window = Window.orderBy("segment_end")
    is_contiguous = lag("segment_end").over(window) == col("segment")
    linked = segments.withColumns(
        {
            "segment_before": when(is_contiguous, lag("segment").over(window)),
            "bound_before": when(is_contiguous, lag("min_travel_us").over(window)),
            "is_last": ~equal_null(lead("segment").over(window), "segment_end"),
        }
    )
    endpoints = linked.withColumn("at_start", explode(lit([True, False])))
    return endpoints.filter("at_start OR is_last").selectExpr(
        "if(at_start, segment, segment_end) AS camera_id",
        "if(at_start, segment, NULL) AS start_segment",
        "distance_km",
        "min_travel_us",
        "if(at_start, segment_before, segment) AS end_segment",
        "if(at_start, bound_before, min_travel_us) AS end_travel_us",
    )


def _migrate_legacy_state(state_df: DataFrame) -> DataFrame:
    """Migrate state from versions that stored an end as one row per bucket in the start columns."""
    is_legacy_end = ~col("is_start") & isnull("end_meeting")
    return state_df.withColumns(
        {
            f"end_{name}": when(is_legacy_end, col(name)).otherwise(col(f"end_{name}"))
            for name in ("segment", "meeting")
        }
    )


def _explode_ends_by_join_key(sides: DataFrame) -> DataFrame:
    """Explode the ends in a ``PAIR_SIDE_SCHEMA`` DataFrame into one row per join key."""
    join_keys = explode(array("end_meeting", "earlier_meeting"))
    exploded = sides.withColumn("meeting", join_keys).filter(isnotnull("meeting"))
    return exploded.withColumn("segment", col("end_segment"))


def _union_with_flag(left: DataFrame, right: DataFrame, flag_col: str) -> DataFrame:
    """Union two DataFrames, adding a ``flag_col`` column that is true for rows from ``left``."""
    right = right.withColumn(flag_col, lit(False))
    return left.withColumn(flag_col, lit(True)).unionByName(
        right, allowMissingColumns=True
    )


def _pair_join_conditions() -> list[Column]:
    # Express equality with "between" so that Spark does not add these columns to the sort key.
    return [
        col("meeting") == col("end_meeting"),
        col("car_plate").between(col("end_car_plate"), col("end_car_plate")),
        col("camera_id_start").between(col("end_segment"), col("end_segment")),
        _is_too_fast(),
    ]


def _get_max_travel_threshold(segments: DataFrame) -> int:
    return segments.agg(F.max("min_travel_us")).first()[0] or 0


def _is_too_fast() -> Column:
    is_later = col("timestamp_end") > col("timestamp_start")
    return is_later & (
        elapsed_micros("timestamp_start", "timestamp_end") < col("min_travel_us")
    )


def _get_keyed_segments(cameras: DataFrame) -> DataFrame:
    """Return the road segments keyed by start camera id."""
    min_travel_us = col("min_travel_us")
    return build_road_segments(cameras).select(
        col("camera_id_start").alias("segment"),
        col("camera_id_end").alias("segment_end"),
        "distance_km",
        when(min_travel_us > _UNBOUNDED_MICROS, _UNBOUNDED_MICROS)
        .otherwise(min_travel_us)
        .alias("min_travel_us"),
    )


def _time_bucket(micros: Column, max_gap: Column) -> Column:
    return floor_to(
        micros, when(max_gap > BUCKET_WIDTH, 2 * max_gap).otherwise(BUCKET_WIDTH)
    )


def _hash_join_key(bucket: Column) -> Column:
    return xxhash64("car_plate", "segment", bucket)


def _build_keyed_starts(
    df: DataFrame, segments: DataFrame, max_gap: Column
) -> DataFrame:
    joined = df.join(broadcast_if_small(segments), col("camera_id") == col("segment"))
    return joined.withColumn(
        "meeting", _hash_join_key(_time_bucket(unix_micros("event_time"), max_gap))
    )


def _ends(df: DataFrame, segments: DataFrame, max_gap: Column) -> DataFrame:
    """Explode each end into one row per time bucket within ``max_gap`` before it."""
    event_us = unix_micros("event_time")
    bucket = _time_bucket(event_us, max_gap)
    earliest_bucket = _time_bucket(event_us - max_gap, max_gap)
    buckets = when(bucket == earliest_bucket, array(bucket)).otherwise(
        array(bucket, earliest_bucket)
    )
    joined = df.join(
        broadcast_if_small(segments), col("camera_id") == col("segment_end")
    )
    exploded = joined.filter(max_gap.isNotNull()).withColumn("slot", explode(buckets))
    return exploded.withColumn("meeting", _hash_join_key(col("slot")))


def _prepare_join_sides(
    starts: DataFrame, ends: DataFrame, segments: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add join keys to the starts and ends, and rename their columns for the pair join."""
    min_travel_us = col("min_travel_us")
    return _as_starts(_build_keyed_starts(starts, segments, min_travel_us)), _as_ends(
        _ends(ends, segments, min_travel_us)
    )


def _as_starts(df: DataFrame, *extra_cols: Column) -> DataFrame:
    return df.select(
        *_JOIN_KEY,
        col("camera_id").alias("camera_id_start"),
        col("event_time").alias("timestamp_start"),
        col("speed_reading").alias("speed_start"),
        *_START_ONLY_COLUMNS,
        *extra_cols,
    )


def _as_ends(df: DataFrame, *extra_cols: Column) -> DataFrame:
    return df.select(
        *(col(name).alias(f"end_{name}") for name in _JOIN_KEY),
        col("camera_id").alias("camera_id_end"),
        col("event_time").alias("timestamp_end"),
        col("speed_reading").alias("speed_end"),
        *extra_cols,
    )


def _build_timeline(
    df: DataFrame,
    segments: DataFrame,
    max_gap: Column,
    keep_cols: Sequence[str] = PASS_KEY,
) -> DataFrame:
    """Union the starts and ends, flagged by ``is_start``."""
    columns = [*keep_cols, "meeting", "segment", "min_travel_us"]
    starts = _build_keyed_starts(df, segments, max_gap).select(
        *columns, lit(True).alias("is_start")
    )
    ends = _ends(df, segments, max_gap).select(*columns, lit(False).alias("is_start"))
    return starts.unionByName(ends)


def _next_end() -> Column:
    """Return a start's earliest strictly later end time. Tied ends sort after the start."""
    window = Window.partitionBy(*_JOIN_KEY).orderBy(
        desc("event_time"), desc("is_start")
    )
    end_time = when(~col("is_start"), col("event_time"))
    return F.min(end_time).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _previous_start() -> Column:
    """Return an end's latest strictly earlier start time. Tied starts sort after the end."""
    window = Window.partitionBy(*_JOIN_KEY).orderBy("event_time", "is_start")
    start_time = when(col("is_start"), col("event_time"))
    return F.max(start_time).over(window.rowsBetween(Window.unboundedPreceding, -1))
