"""DuckDB SQL fragments shared by several queries. The session time zone must be UTC."""

VIOLATION_DETAIL_COLUMNS = "violation_type, camera_id_start, camera_id_end, timestamp_start, timestamp_end, speed_reading"

# Parquet statistics exclude NaN, so DuckDB may wrongly infer that isnan() is always false.
IS_SPEEDING = (
    "(speed_reading > speed_limit AND CAST(speed_reading AS VARCHAR) NOT LIKE '%nan')"
)


def parse_integer_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a BIGINT, or null if it is malformed."""
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *')"
        f" THEN TRY_CAST(trim({expr}) AS BIGINT) END"
    )


def number(expr: str) -> str:
    """Return SQL that parses ``expr`` as a DOUBLE, or null if it is malformed."""
    pattern = r" *[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity) *"
    return (
        f"CASE WHEN regexp_full_match(lower({expr}), '{pattern}')"
        f" THEN TRY_CAST(trim({expr}) AS DOUBLE) END"
    )


def instant(expr: str) -> str:
    """Return SQL that parses ``expr`` as a TIMESTAMPTZ, or null if it is malformed."""
    time_pattern = (
        r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
    )
    return (
        rf"CASE WHEN regexp_full_match({expr}, ' *\d\d\d\d-\d\d-\d\d({time_pattern})? *')"
        f" THEN TRY_CAST(trim({expr}) AS TIMESTAMPTZ) END"
    )


def micros_between_sql(start: str, end: str) -> str:
    """Return SQL for the microseconds elapsed from ``start`` to ``end``."""
    return f"(epoch_us({end}) - epoch_us({start}))"


def segments(cameras: str = "cameras") -> str:
    """Return SQL for the road segments between consecutive cameras."""
    return f"""(
    SELECT *, CASE WHEN distance_km > 0 AND isfinite(distance_km) AND speed_limit > 0
                   THEN CAST(round(distance_km / (speed_limit / 3600) * 1e9) AS BIGINT) // 1000
              END AS min_travel_us
    FROM (SELECT lag(camera_id) OVER along AS camera_id_start, camera_id AS camera_id_end,
                 row_number() OVER along - 1 AS segment_no,
                 position_km - lag(position_km) OVER along AS distance_km, speed_limit
          FROM {cameras} WINDOW along AS (ORDER BY camera_id))
    WHERE segment_no > 0)"""


def valid_sightings_sql(sightings: str = "sightings") -> str:
    """Return SQL for the sightings that have a plate, camera, event time and speed reading."""
    return f"""(
    SELECT * FROM {sightings}
    WHERE car_plate <> '' AND camera_id IS NOT NULL AND event_time IS NOT NULL
      AND speed_reading IS NOT NULL)"""


def speeding_pairs_sql(sightings: str = "sightings", cameras: str = "cameras") -> str:
    """Return SQL that left-joins segment start sightings to end sightings that imply speeding."""
    return f"""(
    SELECT a.car_plate, a.camera_id AS camera_id_start, b.camera_id AS camera_id_end,
           a.event_time AS timestamp_start, b.event_time AS timestamp_end,
           a.speed_reading AS speed_start, b.speed_reading AS speed_end,
           a.producer_id, a.processing_time, s.distance_km
    FROM {valid_sightings_sql(sightings)} a
    JOIN {segments(cameras)} s ON s.camera_id_start = a.camera_id
    LEFT JOIN {valid_sightings_sql(sightings)} b
      ON b.car_plate = a.car_plate AND b.camera_id = s.camera_id_end
     AND b.event_time > a.event_time
     AND epoch_us(b.event_time) < epoch_us(a.event_time) + s.min_travel_us)"""


def instant_violations_sql(
    sightings: str = "sightings", cameras: str = "cameras"
) -> str:
    """Return SQL for instantaneous violations: readings above the camera's speed limit."""
    return f"""(
    SELECT car_plate, 'INSTANTANEOUS' AS violation_type,
           camera_id AS camera_id_start, camera_id AS camera_id_end,
           event_time AS timestamp_start, event_time AS timestamp_end, speed_reading
    FROM {valid_sightings_sql(sightings)} JOIN {cameras} USING (camera_id)
    WHERE {IS_SPEEDING})"""


def average_violations(sightings: str = "sightings", cameras: str = "cameras") -> str:
    """Return SQL for average-speed violations, with the speed readings at both cameras."""
    travel_time_us = micros_between_sql("timestamp_start", "timestamp_end")
    return f"""(
    SELECT car_plate, 'AVERAGE' AS violation_type, camera_id_start, camera_id_end,
           timestamp_start, timestamp_end, distance_km / ({travel_time_us} / 1e6 / 3600) AS speed_reading,
           speed_start, speed_end
    FROM {speeding_pairs_sql(sightings, cameras)} WHERE camera_id_end IS NOT NULL)"""


def violations(sightings: str = "sightings", cameras: str = "cameras") -> str:
    """Return SQL for the deduplicated union of instantaneous and average-speed violations."""
    return f"""(
    SELECT * FROM {instant_violations_sql(sightings, cameras)}
    UNION SELECT car_plate, {VIOLATION_DETAIL_COLUMNS} FROM {average_violations(sightings, cameras)})"""


def flat_ledger_sql(sightings: str = "sightings", cameras: str = "cameras") -> str:
    """Return SQL for the ledger derived from the sightings, flattened to one row per violation."""
    return f"""
    SELECT car_plate, CAST(timestamp_start AS DATE) AS violation_date, {VIOLATION_DETAIL_COLUMNS},
           count(*) OVER (PARTITION BY car_plate, CAST(timestamp_start AS DATE)) AS record_size
    FROM {violations(sightings, cameras)}"""


def sighting_lag_sql(sightings: str = "sightings") -> str:
    """Return SQL for each sighting's lag behind the latest event in its feed's earlier batches.

    Sightings without a producer id, batch id or event time are excluded.
    """
    return f"""(
    SELECT *, greatest(0, epoch_us(max(event_time) OVER earlier) - epoch_us(event_time)) AS lag_us
    FROM {sightings}
    WHERE producer_id IS NOT NULL AND batch_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW earlier AS (PARTITION BY producer_id ORDER BY batch_id
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def connected_components_sql(edges: str) -> str:
    """Return SQL that labels each node with the smallest node in its connected component.

    The ``edges(a, b)`` table must contain every edge in both directions.
    """
    return f"""(
    WITH RECURSIVE reach(node, other) AS (
        SELECT a, a FROM {edges}
        UNION SELECT l.a, r.other FROM reach r JOIN {edges} l ON l.b = r.node AND r.other < l.a)
    SELECT node, min(other) AS component FROM reach GROUP BY node)"""


LOCATED_SIGHTINGS = """(
    SELECT * FROM sightings
    WHERE car_plate <> '' AND camera_id IS NOT NULL AND event_time IS NOT NULL)"""

PASSES = f"""(
    SELECT car_plate, camera_id, event_time,
           max(speed_reading) FILTER (isfinite(speed_reading) AND speed_reading > 0) AS reading
    FROM {LOCATED_SIGHTINGS} GROUP BY ALL)"""

PASSAGES = f"""(
    SELECT *, gap_us / 1e6 AS seconds, distance_km / (gap_us / 1e6 / 3600) AS speed
    FROM (SELECT car_plate, camera_id AS camera_id_start, event_time AS timestamp_start,
                 lead(camera_id) OVER history AS camera_id_end,
                 epoch_us(lead(event_time) OVER history) - epoch_us(event_time) AS gap_us,
                 reading AS reading_start, lead(reading) OVER history AS reading_end
          FROM {PASSES}
          WINDOW history AS (PARTITION BY car_plate ORDER BY event_time, camera_id))
    JOIN {segments()} USING (camera_id_start, camera_id_end)
    WHERE gap_us BETWEEN 1 AND 3600000000 AND distance_km > 0 AND isfinite(distance_km))"""

TRIPS = f"""(
    SELECT car_plate, min(event_time) AS trip_start, max(event_time) AS trip_end,
           first(camera_id ORDER BY event_time, camera_id) AS first_camera_id,
           last(camera_id ORDER BY event_time, camera_id) AS last_camera_id,
           count(*) AS sighting_count, count(DISTINCT camera_id) AS camera_count
    FROM (SELECT *, count(*) FILTER (opens)
                        OVER (PARTITION BY car_plate ORDER BY event_time) AS trip
          FROM (SELECT *, event_time > lag(event_time) OVER history + INTERVAL 30 MINUTE AS opens
                FROM {LOCATED_SIGHTINGS} WINDOW history AS (PARTITION BY car_plate ORDER BY event_time)))
    GROUP BY car_plate, trip)"""

LEDGER_ELEMENTS = """(
    SELECT record_id, car_plate, violation_date, element.*
    FROM (SELECT *, unnest(violations) AS element FROM violation_ledger)
    WHERE element IS NOT NULL)"""

VALID_VIOLATIONS = f"""(
    SELECT DISTINCT car_plate, {VIOLATION_DETAIL_COLUMNS} FROM {LEDGER_ELEMENTS}
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(speed_reading))"""

REGISTRATIONS = f"""(
    SELECT * FROM (
        SELECT line_no, car_plate, owner_name, owner_addr, vechicle_type AS vehicle_type,
               {instant("registration_date")} AS registration_date
        FROM vehicle_rows)
    WHERE car_plate <> '' AND registration_date IS NOT NULL)"""

LOADED_CAMERAS = f"""(
    SELECT id AS camera_id, {{'type': 'Point', 'coordinates': [east, north]}} AS location,
           marker AS position_km, CAST(top AS INTEGER) AS speed_limit
    FROM (SELECT {parse_integer_sql("camera_id")} AS id, {number("latitude")} AS north,
                 {number("longitude")} AS east, {number("position_km")} AS marker,
                 {parse_integer_sql("speed_limit")} AS top
          FROM camera_rows)
    WHERE id IS NOT NULL AND abs(north) <= 90 AND abs(east) <= 180 AND isfinite(marker)
      AND top BETWEEN 1 AND 2147483647
    QUALIFY count(*) OVER (PARTITION BY id) = 1)"""

TYPED_EVENTS = f"""(
    SELECT * FROM (
        SELECT line_no, producer_id, coalesce(event_id, '') AS event_id,
               {parse_integer_sql("batch_id")} AS batch_id, coalesce(car_plate, '') AS car_plate,
               {parse_integer_sql("camera_id")} AS camera_id,
               coalesce(event_timestamp, '') AS event_timestamp,
               {number("speed_reading")} AS speed_reading
        FROM camera_event_rows)
    WHERE COLUMNS(*) IS NOT NULL)"""

DECODED_MESSAGES = rf"""(
    WITH texts AS (
        SELECT *, try(decode(msg_value)) AS text,
               regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g') AS skeleton
        FROM feed_messages),
    objects AS (
        SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT'
                        AND NOT regexp_matches(skeleton, '(?i:inf)|nan|,\s*[}}\]]')
                       THEN text END AS body
        FROM texts),
    fields AS (
        SELECT topic, msg_partition, msg_offset, msg_value, body,
               body ->> 'event_id' AS event_id,
               TRY_CAST(body ->> 'batch_id' AS BIGINT) AS batch_id,
               body ->> 'car_plate' AS car_plate,
               TRY_CAST(body ->> 'camera_id' AS BIGINT) AS camera_id,
               {instant("(body ->> 'timestamp')")} AS event_time,
               TRY_CAST(body ->> 'speed_reading' AS DOUBLE) AS speed_reading,
               body ->> 'producer_id' AS producer_id,
               {instant("(body ->> 'kafka_timestamp')")} AS processing_time,
               json_type(body, ['$.event_id', '$.car_plate', '$.timestamp', '$.producer_id',
                                '$.kafka_timestamp']) AS text_types,
               json_type(body, ['$.batch_id', '$.camera_id']) AS id_types
        FROM objects)
    SELECT * EXCLUDE (body, text_types, id_types),
           CASE WHEN body IS NULL THEN 'not_json'
                WHEN NOT list_has_all(['VARCHAR', 'NULL'], text_types)
                  OR NOT list_has_all(['BIGINT', 'UBIGINT', 'NULL'], id_types)
                  OR (id_types[1] <> 'NULL' AND batch_id IS NULL)
                  OR (id_types[2] <> 'NULL' AND camera_id IS NULL)
                  OR json_type(body, '$.speed_reading')
                     NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL') THEN 'wrong_type'
                WHEN coalesce(car_plate, '') = '' THEN 'no_plate'
                WHEN camera_id IS NULL THEN 'no_camera'
                WHEN event_time IS NULL THEN 'bad_time'
                WHEN speed_reading IS NULL THEN 'no_speed' END AS reason
    FROM fields)"""

MESSAGE_SIGHTINGS = f"""(
    SELECT * EXCLUDE (msg_value, reason) FROM {DECODED_MESSAGES} WHERE reason IS NULL)"""
