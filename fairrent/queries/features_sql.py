"""DuckDB SQL equivalents of the ``features`` queries."""

from fairrent.queries.shared_sql import (
    ACCUMULATED,
    BASE_SET,
    BATCHES,
    LATEST_FIRST,
    with_station_sql,
)

_SEARCHABLE = f"""(
    FROM {BATCHES} WHERE status = 'Active' AND abs(latitude) <= 90 AND abs(longitude) <= 180)"""


def _haversine_miles_sql(lat: str, lon: str) -> str:
    return f"""2 * 3958.8e0 * asin(least(1, sqrt(
        pow(sin(radians(latitude - {lat}) / 2), 2) + cos(radians(latitude)) * cos(radians({lat}))
        * pow(sin(radians(longitude - ({lon})) / 2), 2))))"""


SEARCH_AREA = f"""
SELECT ingest_seq, batch_date, id, price,
       {_haversine_miles_sql("40.8314005740992e0", "-74.40197132373629e0")} AS distance_miles
FROM {_SEARCHABLE} WHERE distance_miles <= 12
"""

SEARCH_AROUND_STATIONS = f"""
SELECT station, count(ingest_seq) AS row_count, count(DISTINCT id) AS distinct_ids,
       avg(price) AS avg_price
FROM stations LEFT JOIN {_SEARCHABLE} ON {_haversine_miles_sql("lat", "lon")} <= 1 GROUP BY station
"""

ASSIGN_STATION = f"SELECT ingest_seq, id, station FROM {with_station_sql(BATCHES)}"

BUILD_FEATURES = f"""
SELECT id, latitude, longitude, station, property_type, bedrooms, bathrooms, year_built, lot_size,
       price
FROM {with_station_sql(ACCUMULATED)}
"""

FIT_LABEL_ENCODER = f"""
SELECT *, (row_number() OVER (PARTITION BY column_name ORDER BY label) - 1)::INT AS code
FROM (SELECT DISTINCT column_name, label
      FROM {with_station_sql(BASE_SET)} UNPIVOT (label FOR column_name IN (property_type, station)))
"""

LABEL_ENCODE = f"""
WITH codes AS ({FIT_LABEL_ENCODER})
SELECT ingest_seq, property_type, station,
       coalesce(kinds.code, 0) AS property_type_code, coalesce(stops.code, 0) AS station_code
FROM {with_station_sql(BATCHES)}
LEFT JOIN codes kinds ON kinds.column_name = 'property_type' AND kinds.label = property_type
LEFT JOIN codes stops ON stops.column_name = 'station' AND stops.label = station
"""

STATION_RENT_TRENDS = f"""
WITH offers AS (
    SELECT *, date_trunc('week', batch_date)::DATE AS week_start FROM {with_station_sql(BATCHES)}
    QUALIFY row_number() OVER (PARTITION BY id, week_start ORDER BY {LATEST_FIRST}) = 1
), weeks AS (
    SELECT station, week_start, count(*) AS listing_count, median(price) AS median_price
    FROM offers WHERE price IS NOT NULL GROUP BY station, week_start
)
SELECT weeks.*, earlier.median_price AS previous_median,
       weeks.median_price / nullif(earlier.median_price, 0) AS median_ratio
FROM weeks LEFT JOIN weeks earlier
    ON earlier.station = weeks.station AND earlier.week_start = weeks.week_start - 7
"""
