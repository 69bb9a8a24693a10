"""Shared SQL fragments for the DuckDB reference queries.

The queries implement each result's definition directly, using plain window functions and
cross joins. They are independent of the Spark implementation and intended for test-sized tables.
"""

from collections.abc import Sequence

from fairrent.schema import (
    BASE_COLUMNS,
    FEED_FIELD_NAMES,
    LISTING_COLUMNS,
    METRIC_TYPES,
    NUMERIC_COLUMNS,
)

BASE_COLUMNS_SQL = ", ".join(BASE_COLUMNS)
LISTING_COLUMNS_SQL = ", ".join(LISTING_COLUMNS)


def finite_or_null(expr: str) -> str:
    """Build a SQL expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def _null_non_finite_sql(table: str, columns: Sequence[str] = NUMERIC_COLUMNS) -> str:
    return f"(SELECT * REPLACE ({', '.join(f'{finite_or_null(c)} AS {c}' for c in columns)}) FROM {table})"


BATCHES = _null_non_finite_sql("listings")
BASE_SET = _null_non_finite_sql("training_base")
BASELINE = _null_non_finite_sql("drift_baseline")
RUNS = _null_non_finite_sql(
    "run_metrics", [name for name, dtype in METRIC_TYPES.items() if dtype == "double"]
)
ALL_ROWS = f"(FROM {BASE_SET} UNION ALL BY NAME FROM {BATCHES})"
NEWEST_BATCH = (
    f"(FROM {BATCHES} WHERE batch_date = (SELECT max(batch_date) FROM listings))"
)
LATEST_FIRST = "batch_date DESC NULLS LAST, ingest_seq DESC NULLS LAST"
ACCUMULATED = f"""(
    FROM {ALL_ROWS}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST}, row_no DESC) = 1)"""
LIVE_VERSION = """(
    SELECT coalesce(max(model_version) FILTER (pinned), max(model_version)) FROM model_versions)"""


def with_station_sql(relation: str) -> str:
    """Build a subquery that adds a ``station`` column to ``relation``."""
    return f"""(
    SELECT listing.*, coalesce((
        SELECT arg_min(station, priority) FROM stations
        WHERE listing.latitude BETWEEN lat - 0.75e0 / 68.97e0 AND lat + 0.75e0 / 68.97e0
          AND listing.longitude BETWEEN lon - 0.75e0 / 55.77e0 AND lon + 0.75e0 / 55.77e0
    ), 'not close') AS station
    FROM {relation} listing)"""


def scored(relation: str, models: str = f"model_version = {LIVE_VERSION}") -> str:
    """Build a subquery that adds station, prediction and residual for each model matching ``models``."""
    numeric_cases = " ".join(
        f"WHEN '{c}' THEN {c}" for c in NUMERIC_COLUMNS if c != "price"
    )
    return f"""(
    WITH RECURSIVE inputs AS MATERIALIZED (
        SELECT row_number() OVER () AS input_no, listing.*, model_version, base_score,
               if(property_type IS NULL, 0,
                  coalesce(list_position(property_types, property_type), 1) - 1) AS type_code,
               coalesce(list_position(station_names, station), 1) - 1 AS station_code
        FROM {with_station_sql(relation)} listing JOIN model_versions ON {models}
    ), walk AS (
        SELECT input_no, model_version, tree_no, 1::BIGINT AS node_no
        FROM inputs JOIN model_nodes USING (model_version) WHERE node_no = 1
        UNION ALL
        SELECT input_no, model_version, tree_no, 2 * node_no + if(coalesce(
            CASE feature {numeric_cases} WHEN 'property_type' THEN type_code
                 WHEN 'station' THEN station_code END < amount, missing_left), 0, 1)
        FROM walk JOIN model_nodes USING (model_version, tree_no, node_no)
                  JOIN inputs USING (input_no, model_version)
        WHERE feature <> 'leaf'
    ), leaves AS (
        SELECT input_no, sum(amount) AS leaf_sum
        FROM walk JOIN model_nodes USING (model_version, tree_no, node_no)
        WHERE feature = 'leaf' GROUP BY input_no
    )
    SELECT * EXCLUDE (input_no, base_score, type_code, station_code, leaf_sum),
           base_score + coalesce(leaf_sum, 0) AS price_preds, price - price_preds AS price_diff
    FROM inputs LEFT JOIN leaves USING (input_no))"""


SCORED = scored(BATCHES)


def feed_columns(text_template: str, numeric_template: str) -> str:
    """Build the listing select list from templates in which '@' stands for the feed field name."""
    return ", ".join(
        f"{(numeric_template if name in NUMERIC_COLUMNS else text_template).replace('@', key)} AS {name}"
        for name, key in FEED_FIELD_NAMES.items()
    )
