"""Geometry on a spherical Earth. Coordinates are in degrees and distances in miles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that both coordinates are non-null, finite and in range."""
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def great_circle_miles(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the haversine distance between two points."""
    sin_half_dlat = F.sin(F.radians(lat - other_lat) / 2)
    sin_half_dlon = F.sin(F.radians(lon - other_lon) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat))
        * F.cos(F.radians(other_lat))
        * sin_half_dlon
        * sin_half_dlon
    )
    half_chord = F.when(haversine > 1.0, 1.0).otherwise(F.sqrt(haversine))
    return 2 * EARTH_RADIUS_MILES * F.asin(half_chord)


def to_cartesian(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred x, y and z in miles, avoiding pole and date line edge cases."""
    xy_radius = EARTH_RADIUS_MILES * F.cos(F.radians(lat))
    return (
        xy_radius * F.cos(F.radians(lon)),
        xy_radius * F.sin(F.radians(lon)),
        EARTH_RADIUS_MILES * F.sin(F.radians(lat)),
    )
