"""Reports on unregistered, misread and cloned plates, and on convoys."""

from pyspark.sql import DataFrame, SparkSession

from pacewatch.analytics import convoys, plates
from pacewatch.plans import shared_sql as sql
from pacewatch.sources.snapshot import read_table, read_tables


def _one_edit_apart_sql(a: str, b: str) -> str:
    """Return a SQL predicate that checks whether ``a`` and ``b`` have an edit distance of one.

    Compares by code point, because DuckDB's built-in edit distance counts bytes.
    """
    return f"""(
    abs(length({a}) - length({b})) <= 1 AND {a} <> {b}
    AND (left({a}, 3) = left({b}, 3) OR right({a}, 3) = right({b}, 3) OR length({a}) < 8)
    AND list_bool_or(list_transform(range(greatest(length({a}), length({b}))), lambda i:
        left({a}, i) = left({b}, i)
        AND substr({a}, i + 1 + CAST(length({a}) >= length({b}) AS INTEGER))
          = substr({b}, i + 1 + CAST(length({b}) >= length({a}) AS INTEGER)))))"""


def unregistered_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sighted plates that are missing from the vehicle table."""
    return plates.find_unregistered_plates(
        *read_tables(spark, data_dir, "sightings", "vehicles")
    )


UNREGISTERED_PLATES_SQL = f"""
SELECT car_plate, count(*) AS pass_count, count(DISTINCT camera_id) AS camera_count,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       last(camera_id ORDER BY event_time, camera_id) AS last_camera_id
FROM {sql.PASSES} ANTI JOIN vehicles USING (car_plate) GROUP BY ALL
"""


def plate_spelling_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unregistered plates to vehicles after normalizing case, spacing and character width."""
    return plates.find_normalized_matches(
        *read_tables(spark, data_dir, "sightings", "vehicles")
    )


_PLAIN_FORM = """upper(regexp_replace(array_to_string(list_transform(
    string_split(car_plate, ''),
    lambda c: CASE WHEN unicode(c) BETWEEN 65281 AND 65374 THEN chr(unicode(c) - 65248) ELSE c END
), ''), '[^A-Za-z0-9]', '', 'g'))"""

PLATE_SPELLING_MATCHES_SQL = f"""
SELECT seen_plate, registered_plate, plain_form, sighting_count,
       count(*) OVER (PARTITION BY seen_plate) AS match_count
FROM (SELECT car_plate AS seen_plate, {_PLAIN_FORM} AS plain_form, count(*) AS sighting_count
      FROM sightings ANTI JOIN vehicles USING (car_plate) GROUP BY car_plate)
JOIN (SELECT car_plate AS registered_plate, {_PLAIN_FORM} AS plain_form FROM vehicles)
    USING (plain_form)
WHERE plain_form <> ''
"""


def plate_misread_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible misreads by matching unregistered plates to registered ones one edit away."""
    return plates.find_misread_candidates(
        *read_tables(spark, data_dir, "sightings", "vehicles")
    )


PLATE_MISREAD_CANDIDATES_SQL = f"""
WITH passes AS MATERIALIZED {sql.PASSES},
seen AS MATERIALIZED (SELECT DISTINCT car_plate FROM passes ANTI JOIN vehicles USING (car_plate)),
candidates AS MATERIALIZED (
    SELECT s.car_plate AS seen_plate, v.car_plate AS registered_plate
    FROM seen s JOIN vehicles v ON {_one_edit_apart_sql("s.car_plate", "v.car_plate")})
SELECT seen_plate, registered_plate, count(*) AS pass_count,
       count(*) FILTER (is_supported) AS supported_passes,
       count(*) OVER (PARTITION BY seen_plate) AS candidate_count
FROM (SELECT *, EXISTS (
          SELECT 1 FROM passes w
          WHERE w.car_plate = registered_plate AND w.camera_id <> p.camera_id
            AND abs({sql.micros_between_sql("p.event_time", "w.event_time")}) <= 300000000
      ) AS is_supported FROM candidates JOIN passes p ON p.car_plate = seen_plate)
GROUP BY seen_plate, registered_plate
"""


def plate_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants that may be readings of the same plate."""
    return plates.cluster_plate_variants(
        *read_tables(spark, data_dir, "sightings", "vehicles")
    )


PLATE_VARIANT_GROUPS_SQL = f"""
WITH seen AS MATERIALIZED (
    SELECT car_plate, count(*) AS sighting_count,
           car_plate IN (SELECT car_plate FROM vehicles) AS is_registered
    FROM sightings WHERE car_plate <> '' GROUP BY car_plate),
near AS MATERIALIZED (
    SELECT s.car_plate AS a, t.car_plate AS b
    FROM (SELECT * FROM seen WHERE NOT is_registered) s
    JOIN seen t ON {_one_edit_apart_sql("s.car_plate", "t.car_plate")}),
links(a, b) AS MATERIALIZED (SELECT a, b FROM near UNION SELECT b, a FROM near)
SELECT car_plate, sighting_count, is_registered,
       first(car_plate) OVER (PARTITION BY component ORDER BY sighting_count DESC, car_plate)
           AS main_plate,
       count(*) OVER (PARTITION BY component) AS group_size
FROM seen JOIN {sql.connected_components_sql("links")} ON node = car_plate
"""


def cloned_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plates seen at two places too far apart for one car to have driven between them."""
    return plates.find_impossible_travel(
        *read_tables(spark, data_dir, "sightings", "cameras")
    )


CLONED_PLATES_SQL = f"""
WITH placed AS (
    SELECT *, radians(location.coordinates[1]) AS east, radians(location.coordinates[2]) AS north
    FROM {sql.PASSES} JOIN cameras USING (camera_id)
    WHERE car_plate <> 'NOREAD' AND len(location.coordinates) = 2 AND isfinite(east + north))
SELECT car_plate, camera_id AS camera_id_start, event_time AS timestamp_start,
       lead(camera_id) OVER history AS camera_id_end,
       lead(event_time) OVER history AS timestamp_end,
       2 * 6371 * asin(sqrt(
           sin((lead(north) OVER history - north) / 2) ** 2
           + cos(north) * cos(lead(north) OVER history)
             * sin((lead(east) OVER history - east) / 2) ** 2)) AS distance_km
FROM placed WINDOW history AS (PARTITION BY car_plate ORDER BY event_time, camera_id)
QUALIFY distance_km > 10
    AND distance_km > 300 * {sql.micros_between_sql("timestamp_start", "timestamp_end")} / 3600e6
"""


def convoy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of plates that repeatedly pass cameras within two seconds of each other."""
    return convoys.find_convoy_pairs(read_table(spark, data_dir, "sightings"))


CONVOY_PAIRS_SQL = f"""
WITH passes AS MATERIALIZED (
    SELECT *, epoch_us(event_time) AS micros FROM {sql.PASSES} WHERE car_plate <> 'NOREAD')
SELECT a.car_plate AS plate_a, b.car_plate AS plate_b, count(*) AS meeting_count,
       count(DISTINCT a.camera_id) AS camera_count,
       count(DISTINCT CAST(least(a.event_time, b.event_time) AS DATE)) AS day_count
FROM passes a JOIN passes b
  ON a.camera_id = b.camera_id AND b.micros BETWEEN a.micros - 2000000 AND a.micros + 2000000
WHERE a.car_plate < b.car_plate
GROUP BY ALL HAVING camera_count >= 3 AND day_count >= 2
"""


def convoy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plates that travel together, using the connected components of the convoy pairs."""
    return convoys.find_convoy_groups(read_table(spark, data_dir, "sightings"))


CONVOY_GROUPS_SQL = f"""
WITH together AS MATERIALIZED ({CONVOY_PAIRS_SQL}),
links(a, b) AS (SELECT plate_a, plate_b FROM together UNION SELECT plate_b, plate_a FROM together)
SELECT node AS car_plate, component AS group_plate,
       count(*) OVER (PARTITION BY component) AS group_size,
       (SELECT count(*) FROM links WHERE a = node) AS link_count
FROM {sql.connected_components_sql("links")}
"""
