"""DuckDB reference SQL for the ``quality`` queries."""

from collections.abc import Sequence

from fairrent.queries.shared_sql import (
    ACCUMULATED,
    BASE_COLUMNS_SQL,
    BASE_SET,
    BASELINE,
    BATCHES,
    LISTING_COLUMNS_SQL,
    NEWEST_BATCH,
)
from fairrent.schema import BASE_COLUMNS, LISTING_COLUMNS

_PRICE_AGGREGATES = """avg(price) AS avg_price, median(price) AS median_price,
    stddev_samp(price) AS price_std, min(price) AS min_price, max(price) AS max_price"""
_LOCATION_AGGREGATES = """count(DISTINCT [latitude, longitude]) AS unique_locations,
    max(latitude) - min(latitude) AS lat_range, max(longitude) - min(longitude) AS lon_range"""


def _null_count_sql(columns: Sequence[str]) -> str:
    return "(" + " + ".join(f"count(*) - count({name})" for name in columns) + ")"


MISSING_SHARE = f"""
SELECT batch_date, count(*) AS total_rows, {_null_count_sql(LISTING_COLUMNS)} AS missing_cells,
       missing_cells / (14 * total_rows) AS missing_share
FROM {BATCHES} GROUP BY batch_date
"""

DUPLICATE_ROWS = f"""
SELECT batch_date, count(*) AS total_rows,
       count(*) - count(DISTINCT struct_pack({LISTING_COLUMNS_SQL})) AS duplicate_rows
FROM {BATCHES} GROUP BY batch_date
"""

PRICE_STATS = f"""
SELECT batch_date, count(price) AS price_count, {_PRICE_AGGREGATES}
FROM {BATCHES} GROUP BY ROLLUP (batch_date)
"""

LOCATION_STATS = (
    f"SELECT batch_date, {_LOCATION_AGGREGATES} FROM {BATCHES} GROUP BY batch_date"
)


def _profile_sql(label: str, relation: str, columns: Sequence[str]) -> str:
    return f"""
    SELECT '{label}' AS data_type, count(*) AS total_rows,
           {_null_count_sql(columns)} / nullif({len(columns)} * count(*), 0) AS missing_share,
           count(*) - count(DISTINCT struct_pack({", ".join(columns)})) AS duplicate_rows,
           {_PRICE_AGGREGATES}, {_LOCATION_AGGREGATES}
    FROM {relation}"""


QUALITY_PROFILE = f"""
{_profile_sql("base", BASE_SET, BASE_COLUMNS)}
UNION ALL {_profile_sql("accumulated", ACCUMULATED, LISTING_COLUMNS)}
UNION ALL {_profile_sql("latest_batch", NEWEST_BATCH, LISTING_COLUMNS)}
"""


def _missing_by_column_sql(relation: str, date_expr: str) -> str:
    missing_flags = ", ".join(
        f"coalesce({name}::VARCHAR, '') = '' AS {name}" for name in BASE_COLUMNS
    )
    return f"""(
    SELECT batch_date, coalesce(cell, '*') AS column_name, count(*) FILTER (blank) AS missing_count,
           missing_count / count(*) AS share
    FROM (SELECT {date_expr} AS batch_date, {missing_flags} FROM {relation}) UNPIVOT (blank FOR cell IN ({BASE_COLUMNS_SQL}))
    GROUP BY batch_date, ROLLUP (cell))"""


DATASET_MISSING_VALUES = f"""
SELECT own.batch_date, column_name, own.missing_count, own.share AS current_share,
       base.share AS baseline_share
FROM {_missing_by_column_sql(BATCHES, "batch_date")} own
LEFT JOIN {_missing_by_column_sql(BASELINE, "NULL")} base USING (column_name)
"""

QUALITY_ALERTS = f"""
WITH shares AS ({MISSING_SHARE})
SELECT batch_date, 'High missing values' AS issue, missing_share AS value, 0.2e0 AS threshold
FROM shares WHERE missing_share > 0.2e0
UNION ALL
SELECT batch_date, 'Low data volume', total_rows, 50 FROM shares WHERE total_rows < 50
"""
