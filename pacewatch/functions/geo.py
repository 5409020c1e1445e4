"""Camera locations as GeoJSON points, and distances between them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    cos,
    get,
    greatest,
    least,
    lit,
    radians,
    sin,
    size,
    sqrt,
    struct,
)

from pacewatch.functions.values import ColumnOrName, to_column, is_finite

EARTH_RADIUS_KM = 6371.0
MAX_LONGITUDE = 180
MAX_LATITUDE = 90


def geo_point(longitude: ColumnOrName, latitude: ColumnOrName) -> Column:
    """Build a GeoJSON point, with coordinates in longitude, latitude order."""
    return struct(
        lit("Point").alias("type"), array(longitude, latitude).alias("coordinates")
    )


def longitude_of(point: ColumnOrName) -> Column:
    """Return the longitude in degrees, or null if the point has no coordinates."""
    return get(to_column(point)["coordinates"], 0)


def latitude_of(point: ColumnOrName) -> Column:
    """Return the latitude in degrees, or null if the point has no second coordinate."""
    return get(to_column(point)["coordinates"], 1)


def has_coordinates(point: ColumnOrName) -> Column:
    """Check that a point has exactly two coordinates, both finite."""
    both_finite = is_finite(longitude_of(point)) & is_finite(latitude_of(point))
    return both_finite & (size(to_column(point)["coordinates"]) == 2)


def has_valid_coordinates(point: ColumnOrName) -> Column:
    """Check that a point has exactly two coordinates, both within their valid range."""
    return (
        has_coordinates(point)
        & (F.abs(longitude_of(point)) <= MAX_LONGITUDE)
        & (F.abs(latitude_of(point)) <= MAX_LATITUDE)
    )


def great_circle_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Compute the great-circle distance in km between two points using the haversine formula."""
    start_lat = radians(latitude_of(start))
    end_lat = radians(latitude_of(end))
    sin_half_dlat = sin((end_lat - start_lat) / 2)
    sin_half_dlon = sin(radians(longitude_of(end) - longitude_of(start)) / 2)
    haversine = sin_half_dlat**2 + cos(start_lat) * cos(end_lat) * sin_half_dlon**2
    clamped = least(greatest(haversine, lit(0.0)), lit(1.0))
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))
