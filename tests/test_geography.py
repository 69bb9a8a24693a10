import math
import random

import pytest

from fairrent.operators.search import supply_around_stations, within_radius
from fairrent.operators.stations import StationIndex
from tests.made_up import STATIONS, make_table_df, listing
from tests.support import column, get_physical_plan, records

HALF_HEIGHT = 0.75 / 68.97
HALF_WIDTH = 0.75 / 55.77


def make_listings_at(spark, points):
    rows = [
        listing(seq, latitude=lat, longitude=lon)
        for seq, (lat, lon) in enumerate(points)
    ]
    return make_table_df(spark, "listings", rows)


def first_matching_station(stations, lat, lon):
    for station in sorted(stations, key=lambda station: station["priority"]):
        in_lat_range = (
            station["lat"] - HALF_HEIGHT <= lat <= station["lat"] + HALF_HEIGHT
        )
        if (
            in_lat_range
            and station["lon"] - HALF_WIDTH <= lon <= station["lon"] + HALF_WIDTH
        ):
            return station["station"]
    return "not close"


def miles_between(point_a, point_b):
    def to_cartesian(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 3958.8
        * math.asin(math.dist(to_cartesian(*point_a), to_cartesian(*point_b)) / 2)
    )


@pytest.mark.parametrize(
    ("max_broadcast", "join"), [(30, "BroadcastHash"), (29, "SortMerge")]
)
def test_tagging_matches_brute_force_bounding_box_scan(
    spark, like_a_cluster, max_broadcast, join
):
    rng = random.Random(5)
    stations = [
        dict(
            station=f"s{n}",
            priority=priority,
            lat=rng.gauss(0, 0.02),
            lon=rng.gauss(0, 0.02),
        )
        for n, priority in enumerate(rng.sample(range(99), 30))
    ]
    points = [(rng.gauss(0, 0.03), rng.gauss(0, 0.03)) for _ in range(400)]
    for station in stations:
        for sign in (-1, 1):
            lat = station["lat"] + sign * HALF_HEIGHT
            lon = station["lon"] + sign * HALF_WIDTH
            just_outside = [
                (math.nextafter(lat, sign), lon),
                (lat, math.nextafter(lon, sign)),
            ]
            points += [(lat, lon), *just_outside]

    index = StationIndex(
        make_table_df(spark, "stations", stations), max_broadcast=max_broadcast
    )
    tagged_df = index.tag(make_listings_at(spark, points))
    expected = [first_matching_station(stations, *point) for point in points]
    assert column(tagged_df.orderBy("ingest_seq"), "station") == expected
    assert join in get_physical_plan(tagged_df)


def test_tagging_prefers_priority_over_distance_and_handles_invalid_coordinates(spark):
    points = [
        (40.835, -74.405),
        (None, -74.4),
        (math.nan, -74.4),
        (40.83, math.inf),
        (1e308, 0.0),
    ]
    tagged_df = StationIndex(make_table_df(spark, "stations", STATIONS)).tag(
        make_listings_at(spark, points)
    )
    assert column(tagged_df.orderBy("ingest_seq"), "station") == [
        "willow",
        *["not close"] * 4,
    ]


@pytest.mark.parametrize(
    ("centre", "spread"),
    [((40.8, -74.4), 0.03), ((-17.0, 179.999), 0.03), ((89.995, 10.0), 180)],
)
def test_radius_searches_match_brute_force_including_antimeridian_and_pole(
    spark, centre, spread
):
    rng = random.Random(9)
    points = [
        (
            min(centre[0] + rng.uniform(-0.03, 0.03), 90.0),
            (centre[1] + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
        for _ in range(300)
    ]
    expected = [
        seq for seq, point in enumerate(points) if miles_between(point, centre) <= 1
    ]
    assert 0 < len(expected) < len(points)

    listings_df = make_listings_at(spark, points)
    assert (
        sorted(column(within_radius(listings_df, centre, 1.0), "ingest_seq"))
        == expected
    )
    station = {"station": "hub", "priority": 0, "lat": centre[0], "lon": centre[1]}
    [supply] = records(
        supply_around_stations(listings_df, make_table_df(spark, "stations", [station]))
    )
    assert supply["row_count"] == len(expected)
