"""DuckDB SQL equivalents of the ``drift`` queries."""

from collections.abc import Sequence

from fairrent.queries.scoring_sql import COLUMN_SUMMARY
from fairrent.queries.shared_sql import (
    BASE_SET,
    BASELINE,
    BATCHES,
    SCORED,
    scored,
    with_station_sql,
)
from fairrent.schema import (
    BASE_COLUMNS,
    CATEGORICAL_FEATURES,
    MONITORED_COLUMNS,
    NUMERIC_COLUMNS,
)

_NUMERIC_COLUMNS = (*NUMERIC_COLUMNS, "price_preds")


def _fill_missing_sql(name: str) -> str:
    return (
        f"coalesce({name}, 0)" if name in _NUMERIC_COLUMNS else f"coalesce({name}, '0')"
    )


def _value_counts_sql(relation: str, columns: Sequence[str], group_key: str) -> str:
    def value_struct_sql(name: str) -> str:
        number, label = (
            (_fill_missing_sql(name), "NULL")
            if name in _NUMERIC_COLUMNS
            else ("NULL", _fill_missing_sql(name))
        )
        return (
            f"{{column_name: '{name}', x: {number}::DOUBLE, label: {label}::VARCHAR}}"
        )

    return f"""(
    SELECT *, count(*) AS n
    FROM (SELECT {group_key} AS part, unnest([{", ".join(map(value_struct_sql, columns))}], recursive := true)
          FROM {relation})
    GROUP BY ALL)"""


def comparison_sql(
    baseline: str,
    current: str,
    columns: Sequence[str],
    group_key: str = "batch_date",
    baseline_group_key: str = "NULL",
) -> str:
    """Build SQL for drift statistics per group and column, replicating the baseline per group."""
    return f"""(
    WITH own AS MATERIALIZED {_value_counts_sql(current, columns, group_key)}, merged AS (
        SELECT part, column_name, x, label, sum(n_own) AS n_own, sum(n_base) AS n_base
        FROM (SELECT part, column_name, x, label, n AS n_own, 0 AS n_base FROM own
              UNION ALL
              SELECT parts.part, column_name, x, label, 0, n
              FROM {_value_counts_sql(baseline, columns, baseline_group_key)} base
              JOIN (SELECT DISTINCT part FROM own) parts ON coalesce(base.part = parts.part, true))
        GROUP BY ALL
    ), shares AS (
        SELECT *, sum(n_own) OVER whole AS m, nullif(sum(n_base) OVER whole, 0) AS n,
               n_own / m AS q, n_base / n AS p,
               abs(sum(n_own) OVER upto / m - sum(n_base) OVER upto / n) AS gap,
               coalesce(lead(x) OVER upto - x, 0) AS width,
               sum(n_base * x) OVER whole / n AS centre, (n_own + n_base) / (m + n) AS pooled
        FROM merged
        WINDOW whole AS (PARTITION BY part, column_name), upto AS (whole ORDER BY x, label)
    )
    SELECT part AS {group_key}, column_name, sum(n_base)::BIGINT AS n_baseline,
           sum(n_own)::BIGINT AS n_current, count(*) AS categories,
           count(*) FILTER (n_base = 0) AS new_categories, count(x) > 5 AS continuous,
           max(centre) AS baseline_mean, sum(q * x) AS current_mean, max(gap) AS ks,
           sum(gap * width) AS area,
           area / greatest(0.001e0, sqrt(sum(p * pow(x - centre, 2)))) AS wasserstein,
           sqrt(abs(sum(if(p > 0, p * ln(2 * p / (p + q)), 0)
                        + if(q > 0, q * ln(2 * q / (p + q)), 0))) / 2) AS jensen_shannon,
           if(new_categories = 0, sum(pow(n_own - p * m, 2) / (p * m)), NULL) AS chi_square,
           max(if(pooled = 1, 0, abs(q - p) / sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)))) AS z
    FROM shares GROUP BY part, column_name)"""


def _zero_tiny_p_value(p_value: str) -> str:
    return f"if({p_value} < 1e-9, 0, {p_value})"


def _gamma_tail(shape: str, x: str) -> str:
    """Build SQL for the regularized upper incomplete gamma function via the lower gamma series."""
    return _zero_tiny_p_value(f"""
    CASE WHEN {x} <= 0 OR {shape} <= 0 THEN 1 WHEN {x} > 2 * {shape} + 60 THEN 0
         ELSE 1 - list_sum([exp(({shape} + k) * ln({x}) - {x} - lgamma({shape} + k + 1))
                            FOR k IN range((3 * {shape} + 300)::BIGINT)]) END""")


_SCALED_KS = "(ks * sqrt(n_baseline::DOUBLE * n_current / (n_baseline + n_current)))"
_KS_P_VALUE = _zero_tiny_p_value(
    f"""if({_SCALED_KS} < 0.05, 1,
    2 * list_sum([pow(-1, k - 1) * exp(-2 * pow(k * {_SCALED_KS}, 2)) FOR k IN range(1, 200)]))"""
)
_CHI_SQUARE_TAIL = _gamma_tail("((categories - 1) / 2)", "(chi_square / 2)")
_CHI_SQUARE_P_VALUE = f"if(new_categories > 0, 0, {_CHI_SQUARE_TAIL})"
_Z_P_VALUE = _gamma_tail("0.5e0", "(z * z / 2)")

_ALIGNED = ", ".join(
    f"{_fill_missing_sql(c)} AS {c}" for c in (*BASE_COLUMNS, "station", "price_preds")
)

ALIGN_FOR_DRIFT = f"""
SELECT 'current' AS side, ingest_seq AS seq_no, batch_date, {_ALIGNED} FROM {SCORED}
UNION ALL SELECT 'baseline', row_no, NULL, {_ALIGNED} FROM {scored(BASELINE)}
"""

DRIFT_KS = f"""
SELECT batch_date, column_name, n_baseline, n_current, ks AS statistic, {_KS_P_VALUE} AS p_value,
       p_value < 0.05e0 AS drifted
FROM {comparison_sql(BASELINE, BATCHES, NUMERIC_COLUMNS)}
"""

DRIFT_CHI_SQUARE = f"""
SELECT batch_date, column_name, categories, new_categories, chi_square AS statistic,
       {_CHI_SQUARE_P_VALUE} AS p_value, p_value < 0.05e0 AS drifted
FROM {comparison_sql(with_station_sql(BASELINE), with_station_sql(BATCHES), CATEGORICAL_FEATURES)}
"""


def _indicators_sql(relation: str) -> str:
    return f"""(
    SELECT *, coalesce(status = 'Active', false)::INT AS active,
           (station <> 'not close')::INT AS near_station FROM {with_station_sql(relation)}
    ) UNPIVOT (holds FOR trait IN (active, near_station))"""


DRIFT_Z = f"""
WITH base AS (
    SELECT trait, count(*) AS n, sum(holds) AS base_hits FROM {_indicators_sql(BASELINE)} GROUP BY ALL
), own AS (
    SELECT batch_date, trait, count(*) AS m, sum(holds) AS hits FROM {_indicators_sql(BATCHES)} GROUP BY ALL
), tested AS (
    SELECT *, base_hits / n AS baseline_share, hits / m AS current_share,
           (hits + base_hits) / (m + n) AS p,
           if(p IN (0, 1), 0,
              (current_share - baseline_share) / sqrt(p * (1 - p) * (1 / n + 1 / m))) AS z
    FROM own LEFT JOIN base USING (trait)
)
SELECT batch_date, trait, baseline_share, current_share, z AS z_score, {_Z_P_VALUE} AS p_value,
       p_value < 0.05e0 AS drifted
FROM tested
"""

DRIFT_WASSERSTEIN = f"""
SELECT batch_date, column_name, area AS distance, wasserstein AS score, score >= 0.1e0 AS drifted
FROM {comparison_sql(BASE_SET, BATCHES, NUMERIC_COLUMNS)}
"""

DRIFT_JENSEN_SHANNON = f"""
SELECT batch_date, column_name, categories, jensen_shannon AS score, score >= 0.1e0 AS drifted
FROM {comparison_sql(with_station_sql(BASE_SET), with_station_sql(BATCHES), CATEGORICAL_FEATURES)}
"""

_BASELINE_COMPARISON = comparison_sql(scored(BASELINE), SCORED, MONITORED_COLUMNS)
_DISTANCE_NAME = "if(continuous, 'wasserstein', 'jensen_shannon')"
DISTANCE = "if(continuous, wasserstein, jensen_shannon)"

COLUMN_DRIFT = f"""
SELECT baseline, batch_date, column_name,
       CASE WHEN n_baseline > 1000 THEN {_DISTANCE_NAME} WHEN continuous THEN 'ks'
            WHEN categories > 2 THEN 'chi_square' ELSE 'z' END AS test_name,
       CASE test_name WHEN 'ks' THEN {_KS_P_VALUE} WHEN 'chi_square' THEN {_CHI_SQUARE_P_VALUE}
            WHEN 'z' THEN {_Z_P_VALUE} ELSE {DISTANCE} END AS score,
       if(n_baseline > 1000, score >= 0.1e0, score < 0.05e0) AS drifted
FROM (SELECT 'drift_baseline' AS baseline, * FROM {_BASELINE_COMPARISON}
      UNION ALL
      SELECT 'training_base', * FROM {comparison_sql(scored(BASE_SET), SCORED, MONITORED_COLUMNS)})
"""

WRITE_DRIFT_REPORT = f"""
SELECT batch_date, column_name, {_DISTANCE_NAME} AS test_name, {DISTANCE} AS score,
       score >= 0.1e0 AS drifted,
       count(*) FILTER (drifted) OVER (PARTITION BY batch_date) AS num_drifted_columns,
       num_drifted_columns >= 5 AS dataset_drift
FROM {_BASELINE_COMPARISON}
"""

DATASET_DRIFT = f"""
SELECT batch_date, num_drifted_columns,
       coalesce(list(column_name ORDER BY column_name) FILTER (drifted), []) AS drifted_columns,
       num_drifted_columns / 10 AS drifted_share, dataset_drift
FROM ({WRITE_DRIFT_REPORT}) GROUP BY ALL
"""

_BLANK_CELLS = " + ".join(
    f"(coalesce({name}::VARCHAR, '') = '')::INT" for name in BASE_COLUMNS
)

DAILY_METRICS = f"""
WITH drifts AS (
    SELECT batch_date, num_drifted_columns,
           coalesce(max(score) FILTER (column_name = 'price_preds'), 0) AS prediction_drift,
           coalesce(max(score) FILTER (column_name = 'price'), 0) AS target_drift
    FROM ({WRITE_DRIFT_REPORT}) GROUP BY ALL
)
SELECT batch_date + INTERVAL 12 HOURS AS run_ts, prediction_drift, num_drifted_columns,
       sum({_BLANK_CELLS}) / (12 * count(*)) AS share_missing_values, target_drift,
       coalesce(avg(abs(price_diff)), 0) AS prediction_mae,
       coalesce(sqrt(avg(price_diff * price_diff)), 0) AS prediction_rmse, count(*) AS data_points,
       avg(price_preds) AS avg_predicted_price, coalesce(avg(price), 0) AS avg_actual_price,
       coalesce(stddev_samp(price_diff), 0) AS price_diff_std,
       count(*) FILTER (price_diff < -100) AS good_deals_count
FROM {SCORED} JOIN drifts USING (batch_date) GROUP BY ALL
"""

MONITOR_WITHOUT_RENTS = f"""
WITH drifts AS (
    SELECT batch_date, max(score) FILTER (column_name = 'price_preds') AS prediction_drift,
           count(*) FILTER (drifted AND column_name <> 'price') AS num_drifted_columns
    FROM ({WRITE_DRIFT_REPORT}) GROUP BY batch_date
), blanks AS (
    SELECT batch_date, sum({_BLANK_CELLS} - (price IS NULL)::INT) / (11 * count(*)) AS share
    FROM {BATCHES} GROUP BY batch_date
)
SELECT drifts.*, share AS share_missing_values, 0e0 AS target_drift, 0e0 AS prediction_mae,
       0e0 AS prediction_rmse, value_count AS data_points, mean_value AS avg_predicted_price,
       0e0 AS avg_actual_price, 0e0 AS price_diff_std, 0::BIGINT AS good_deals_count,
       std_value, min_value, p25, p50, p75, max_value, distinct_count, mode_value
FROM drifts JOIN blanks USING (batch_date) JOIN ({COLUMN_SUMMARY}) USING (batch_date)
"""

_LATEST_WEEK = f"""(
    FROM {with_station_sql(BATCHES)}
    WHERE price IS NOT NULL AND batch_date >= (SELECT max(batch_date) - 6 FROM listings))"""
_PRICED_BASE = f"(FROM {with_station_sql(BASE_SET)} WHERE price IS NOT NULL)"

DRIFT_BY_STATION = f"""
SELECT station, n_baseline, n_current, baseline_mean, current_mean, wasserstein AS score,
       score >= 0.1e0 AS drifted
FROM {comparison_sql(_PRICED_BASE, _LATEST_WEEK, ["price"], "station", "station")} WHERE n_baseline > 0
"""
