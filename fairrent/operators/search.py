"""Radius searches for active listings."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairrent.functions.geo import (
    EARTH_RADIUS_MILES,
    great_circle_miles,
    is_valid_coordinate,
    to_cartesian,
)
from fairrent.functions.numbers import finite
from fairrent.runtime import broadcast_if_small
from fairrent.schema import ACTIVE

# Default search centre (latitude, longitude) and radius in miles.
SEARCH_CENTRE = (40.8314005740992, -74.40197132373629)
SEARCH_RADIUS_MILES = 12.0

# Prefilters scale the radius by this factor so that rounding error never drops a match.
_MARGIN = 1.000001
_AXES = ("_x", "_y", "_z")


def _filter_active_with_coordinates(listings: DataFrame) -> DataFrame:
    has_coordinates = is_valid_coordinate(F.col("latitude"), F.col("longitude"))
    return listings.where((F.col("status") == ACTIVE) & has_coordinates)


def within_radius(
    listings: DataFrame,
    centre: tuple[float, float] = SEARCH_CENTRE,
    miles: float = SEARCH_RADIUS_MILES,
) -> DataFrame:
    """Return the active listings at most ``miles`` from the centre, with ``distance_miles``.

    A bounding box filter is also applied, because Parquet can use it to skip row groups.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    centre_lat, centre_lon = centre
    angular_radius = miles * _MARGIN / EARTH_RADIUS_MILES
    lat_delta = math.degrees(angular_radius)
    in_bbox = lat.between(centre_lat - lat_delta, centre_lat + lat_delta)
    if abs(centre_lat) + lat_delta < 90:
        lon_delta = math.degrees(
            math.asin(math.sin(angular_radius) / math.cos(math.radians(centre_lat)))
        )
        if abs(centre_lon) + lon_delta < 180:
            in_bbox &= lon.between(centre_lon - lon_delta, centre_lon + lon_delta)

    distance = great_circle_miles(lat, lon, F.lit(centre_lat), F.lit(centre_lon))
    return (
        _filter_active_with_coordinates(listings)
        .where(in_bbox)
        .withColumn("distance_miles", distance)
        .where(F.col("distance_miles") <= miles)
    )


def supply_around_stations(
    listings: DataFrame, stations: DataFrame, miles: float = 1.0
) -> DataFrame:
    """Return row count, distinct ids and mean rent of active listings within ``miles`` per station.

    The spatial join uses a 3D grid with cells one radius wide. A listing is compared only with
    stations in the same or adjacent cells, and counts toward every station within the radius.
    """

    def to_grid_cell(lat: str, lon: str) -> dict:
        position = to_cartesian(F.col(lat), F.col(lon))
        return {
            axis: F.floor(coord / (miles * _MARGIN))
            for axis, coord in zip(_AXES, position)
        }

    station_cells = stations.select("station", "lat", "lon").withColumns(
        to_grid_cell("lat", "lon")
    )
    for axis in _AXES:
        station_cells = station_cells.withColumn(
            axis, F.expr(f"explode(sequence({axis} - 1, {axis} + 1))")
        )

    distance = great_circle_miles(*map(F.col, ("latitude", "longitude", "lat", "lon")))
    supply = (
        _filter_active_with_coordinates(listings)
        .select("id", "latitude", "longitude", finite("price").alias("price"))
        .withColumns(to_grid_cell("latitude", "longitude"))
        .join(broadcast_if_small(station_cells), list(_AXES))
        .where(distance <= miles)
        .groupBy("station")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.avg("price").alias("avg_price"),
        )
    )
    all_stations = stations.select("station").join(supply, "station", "left")
    return all_stations.fillna(0, ["row_count", "distinct_ids"])
