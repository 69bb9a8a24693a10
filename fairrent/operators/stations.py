"""Spatial join that tags listings with a rail station."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairrent.schema import NO_STATION

# Half the side length of a station's bounding box in miles, and factors to convert it to degrees.
BOX_MILES = 0.75
MILES_PER_DEGREE_LATITUDE = 68.97
MILES_PER_DEGREE_LONGITUDE = 55.77

MAX_BROADCAST_STATIONS = 50_000


class StationIndex:
    """Grid index of station bounding boxes. Tagging is one equi-join that preserves the row count.

    A cell is half a box wide, so each box overlaps about nine cells. The index is broadcast when
    there are at most ``max_broadcast`` stations, which avoids shuffling the listings. Otherwise
    the join shuffles by cell and adaptive query execution splits the skewed partitions.
    """

    def __init__(
        self,
        stations: DataFrame,
        box_miles: float = BOX_MILES,
        max_broadcast: int = MAX_BROADCAST_STATIONS,
    ):
        self._half_height = box_miles / MILES_PER_DEGREE_LATITUDE
        self._half_width = box_miles / MILES_PER_DEGREE_LONGITUDE
        if stations.limit(max_broadcast + 1).offset(max_broadcast).isEmpty():
            self._cells = F.broadcast(self._boxes_by_cell(stations.coalesce(1)))
        else:
            self._cells = self._boxes_by_cell(stations)

    def tag(self, listings: DataFrame) -> DataFrame:
        """Set ``station`` from the containing bounding box with the lowest ``priority`` value.

        Bounds are inclusive, and the match is not necessarily the nearest station. Listings
        outside every box, or without coordinates, are tagged 'not close'.
        """
        cell_key = F.expr(
            f"xxhash64({self._row('latitude')}, {self._column('longitude')})"
        )
        return (
            listings.join(self._cells, cell_key == F.col("_cell"), "left")
            .withColumn("station", _first_matching_station())
            .drop("_cell", "_boxes")
        )

    def _boxes_by_cell(self, stations: DataFrame) -> DataFrame:
        dlat = f"{self._half_height!r}D"
        dlon = f"{self._half_width!r}D"
        box_expr = f"""struct(priority, station, lat - {dlat} AS south, lat + {dlat} AS north,
                         lon - {dlon} AS west, lon + {dlon} AS east) AS box"""
        grid_rows = f"sequence({self._row('box.south')}, {self._row('box.north')})"
        grid_columns = (
            f"sequence({self._column('box.west')}, {self._column('box.east')})"
        )
        return (
            stations.selectExpr(box_expr)
            .selectExpr("box", f"explode({grid_rows}) AS grid_row")
            .selectExpr("box", "grid_row", f"explode({grid_columns}) AS grid_column")
            .groupBy(F.expr("xxhash64(grid_row, grid_column) AS _cell"))
            .agg(F.expr("sort_array(collect_list(box)) AS _boxes"))
        )

    def _row(self, latitude: str) -> str:
        return f"floor({latitude} / {self._half_height!r}D)"

    def _column(self, longitude: str) -> str:
        return f"floor({longitude} / {self._half_width!r}D)"


def _first_matching_station() -> Column:
    in_box = """latitude >= box.south AND latitude <= box.north
               AND longitude >= box.west AND longitude <= box.east"""
    return F.coalesce(
        F.expr(f"get(filter(_boxes, box -> {in_box}), 0).station"), F.lit(NO_STATION)
    )
