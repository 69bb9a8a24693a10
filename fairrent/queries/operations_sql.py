"""DuckDB reference SQL for the ``operations`` queries."""

from fairrent.queries.drift_sql import DAILY_METRICS
from fairrent.queries.shared_sql import BATCHES, RUNS, finite_or_null
from fairrent.schema import METRIC_COLUMNS

_METRIC_COLUMNS = ", ".join(METRIC_COLUMNS)
_ORDER_BY_LATEST = "ORDER BY run_ts DESC, metric_id DESC"
_LATEST_RUN = f"(FROM {RUNS} {_ORDER_BY_LATEST} LIMIT 1)"
_LAST_WEEK_RUNS = f"(FROM {RUNS} WHERE run_ts BETWEEN TIMESTAMP '2025-02-22' AND TIMESTAMP '2025-03-01')"
_RETENTION_FILTER = "run_ts >= TIMESTAMP '2025-03-01' - INTERVAL 30 DAYS"

APPEND_METRICS = f"""
SELECT 'old_' || metric_id AS run_id, run_ts, {_METRIC_COLUMNS} FROM {RUNS}
UNION ALL
SELECT 'daily_' || batch_date, batch_date + INTERVAL 12 HOURS, 0, 0, 0, 0, 0, 0, count(*), 0,
       coalesce(avg(price), 0), 0, 0
FROM {BATCHES} GROUP BY batch_date
"""

ARCHIVE_OLD_METRICS = f"""
SELECT if({_RETENTION_FILTER}, 'live', 'archive') AS store_name,
       date_trunc('month', run_ts)::DATE AS month_start, count(*) AS row_count,
       min(run_ts) AS first_ts, max(run_ts) AS last_ts
FROM run_metrics GROUP BY ALL
"""

DRIFT_SERIES = (
    f"SELECT metric_id, run_ts, prediction_drift, target_drift FROM {_LAST_WEEK_RUNS}"
)
DRIFTED_COLUMNS_SERIES = (
    f"SELECT metric_id, run_ts, num_drifted_columns FROM {_LAST_WEEK_RUNS}"
)
PRICE_SERIES = f"SELECT metric_id, run_ts, avg_predicted_price, avg_actual_price FROM {_LAST_WEEK_RUNS}"
DEALS_SERIES = f"SELECT metric_id, run_ts, good_deals_count FROM {_LAST_WEEK_RUNS}"
ERROR_SERIES = f"""
SELECT metric_id, run_ts, prediction_mae, prediction_rmse FROM {_LAST_WEEK_RUNS} WHERE prediction_mae > 0
"""
VOLUME_SERIES = f"SELECT metric_id, run_ts, data_points FROM {_LAST_WEEK_RUNS}"


def _points(panel: str, series_sql: str) -> str:
    return f"""
    SELECT '{panel}' AS panel, series,
           row_number() OVER (PARTITION BY series ORDER BY run_ts, metric_id) AS point_no,
           metric_id, run_ts, amount::DOUBLE AS value
    FROM ({series_sql})
    UNPIVOT INCLUDE NULLS (amount FOR series IN (COLUMNS(* EXCLUDE (metric_id, run_ts))))"""


DASHBOARD_SERIES = f"""
{_points("drift", DRIFT_SERIES)}
UNION ALL {_points("drifted_columns", DRIFTED_COLUMNS_SERIES)}
UNION ALL {_points("price", PRICE_SERIES)}
UNION ALL {_points("deals", DEALS_SERIES)}
UNION ALL {_points("error", ERROR_SERIES)}
UNION ALL {_points("volume", VOLUME_SERIES)}
"""

LATEST_GAUGES = f"SELECT metric_id, run_ts, share_missing_values, prediction_drift FROM {_LATEST_RUN}"

LATEST_DEAL_BREAKDOWN = f"""
SELECT 'Good Deals' AS category, good_deals_count AS value, metric_id FROM {_LATEST_RUN}
UNION ALL SELECT 'Regular Listings', data_points - good_deals_count, metric_id FROM {_LATEST_RUN}
"""

RECENT_METRICS = f"""
SELECT row_number() OVER ({_ORDER_BY_LATEST}) AS recency, * FROM {RUNS} WHERE {_RETENTION_FILTER}
"""

LATEST_RUNS = f"""
SELECT row_number() OVER ({_ORDER_BY_LATEST}) AS recency, metric_id, run_ts, {_METRIC_COLUMNS},
       count(*) OVER () AS total_runs
FROM {RUNS} QUALIFY recency <= 10
"""

LIVE_DASHBOARD = f"""
WITH runs AS (
    SELECT *, good_deals_count AS "Good Deals",
           data_points - good_deals_count AS "Regular Listings",
           run_ts BETWEEN TIMESTAMP '2025-03-01' AND TIMESTAMP '2025-03-08' AS in_week,
           prediction_mae > 0 AS has_error,
           row_number() OVER (ORDER BY run_ts DESC, metric_id DESC NULLS FIRST) = 1 AS is_newest
    FROM (SELECT 'old_' || metric_id AS run_id, * FROM {RUNS} UNION ALL BY NAME
          SELECT 'daily_' || run_ts::DATE AS run_id, * FROM ({DAILY_METRICS}))
), layout AS (
    SELECT panel, unnest(shown) AS series FROM (VALUES
        ('drift', ['prediction_drift', 'target_drift']),
        ('drifted_columns', ['num_drifted_columns']),
        ('price', ['avg_predicted_price', 'avg_actual_price']), ('deals', ['good_deals_count']),
        ('error', ['prediction_mae', 'prediction_rmse']), ('volume', ['data_points']),
        ('gauges', ['share_missing_values', 'prediction_drift']),
        ('breakdown', ['Good Deals', 'Regular Listings']), ('recent', {list(METRIC_COLUMNS)})
    ) panels(panel, shown)
)
SELECT panel, series, run_id, run_ts, amount::DOUBLE AS value
FROM (FROM runs UNPIVOT INCLUDE NULLS
          (amount FOR series IN ({_METRIC_COLUMNS}, "Good Deals", "Regular Listings")))
JOIN layout USING (series)
WHERE CASE WHEN panel IN ('gauges', 'breakdown') THEN is_newest
           WHEN panel = 'recent' THEN run_ts >= TIMESTAMP '2025-02-06'
           ELSE in_week AND (panel <> 'error' OR has_error) END
"""

_MESSAGES = """(
    SELECT DISTINCT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT'
                            THEN payload END AS document
    FROM job_events)"""


def _payload_number(key: str) -> str:
    return finite_or_null(f"""try_cast(CASE
        WHEN json_type(json_extract(document, '$.' || {key})) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract_string(document, '$.' || {key}) END AS DOUBLE)""")


PERFORMANCE_ALERTS = f"""
SELECT origin, source_id, alert_ts, 'High RMSE detected' AS issue, value, 500e0 AS threshold
FROM (SELECT 'training' AS origin, event_id AS source_id, logged_at AS alert_ts,
             {_payload_number("'rmse'")} AS value
      FROM {_MESSAGES} WHERE kind = 'performance'
      UNION ALL SELECT 'daily', metric_id, run_ts, prediction_rmse FROM {RUNS})
WHERE value > 500
"""

FAILURE_ALERTS = f"""
SELECT event_id, job_type, logged_at AS alert_ts, 'Pipeline Failure Alert' AS issue,
       if(json_type(document, '$.error') = 'VARCHAR', document ->> '$.error', NULL) AS error_text
FROM {_MESSAGES} WHERE kind = 'failure'
UNION ALL
SELECT NULL, 'daily_predictions', TIMESTAMP '2025-03-03 12:00:00', 'Pipeline Failure Alert',
       'No data available - both fresh pull and cached data failed'
"""

DRIFT_ALERTS = f"""
SELECT metric_id, 'Significant data drift detected' AS issue, run_ts,
       num_drifted_columns::DOUBLE AS value, 3e0 AS threshold
FROM {RUNS} WHERE num_drifted_columns > 3
UNION ALL
SELECT metric_id, 'High prediction drift detected', run_ts, prediction_drift, 0.5e0
FROM {RUNS} WHERE prediction_drift > 0.5e0
"""


def _severity_sql(metric: str, operator: str, warning: float, critical: float) -> str:
    return f"""
    SELECT metric_id, '{metric}' AS metric, run_ts, {metric}::DOUBLE AS value,
           CASE WHEN value {operator} {critical}e0 THEN 'critical'
                WHEN value {operator} {warning}e0 THEN 'warning'
                WHEN value IS NOT NULL THEN 'ok' END AS severity
    FROM {RUNS}"""


_DRIFT_SEVERITY = _severity_sql("prediction_drift", ">", 0.2, 0.5)
_MISSING_SEVERITY = _severity_sql("share_missing_values", ">", 0.1, 0.2)

SEVERITY_BANDS = f"""
{_DRIFT_SEVERITY} UNION ALL {_MISSING_SEVERITY}
UNION ALL {_severity_sql("num_drifted_columns", ">", 2, 5)}
UNION ALL {_severity_sql("prediction_mae", ">", 150, 250)}
UNION ALL {_severity_sql("data_points", "<", 100, 50)}
"""

LATEST_MISSING_SHARE = f"{_MISSING_SEVERITY} {_ORDER_BY_LATEST} LIMIT 1"
LATEST_PREDICTION_DRIFT = f"{_DRIFT_SEVERITY} {_ORDER_BY_LATEST} LIMIT 1"

METRIC_POINTS = f"""
WITH sources (kind, job, field, metric) AS (VALUES
    ('success', 'daily_predictions', 'total_predictions', 'daily_predictions_count'),
    ('success', 'daily_predictions', 'best_deals_count', 'good_deals_found'),
    ('success', 'daily_predictions', 'avg_predicted_price', 'avg_predicted_price'),
    ('success', 'training', 'best_rmse', 'training_rmse'),
    ('success', 'training', 'training_samples', 'training_data_size'),
    ('quality', NULL, 'missing_values_pct', 'data_quality_missing_pct'),
    ('quality', NULL, 'total_rows', 'data_quality_row_count'),
    ('quality', NULL, 'duplicate_rows', 'data_quality_duplicates'),
    ('quality', NULL, 'avg_price', 'avg_price'),
    ('performance', NULL, 'rmse', 'model_rmse'),
    ('performance', NULL, 'training_samples', 'training_samples'),
    ('performance', NULL, 'test_samples', 'test_samples'),
    ('drift', NULL, 'prediction_drift', 'prediction_drift_score'),
    ('drift', NULL, 'num_drifted_columns', 'num_drifted_columns'),
    ('drift', NULL, 'share_missing_values', 'missing_values_share'))
SELECT event_id, metric, logged_at,
       CASE kind WHEN 'quality' THEN json_extract_string(document, '$.data_type')
            WHEN 'performance' THEN 'training' WHEN 'drift' THEN 'monitoring'
            ELSE job_type END AS dimension,
       {_payload_number("field")} * if(field = 'missing_values_pct', 100, 1) AS value
FROM {_MESSAGES} JOIN sources USING (kind)
WHERE coalesce(job, job_type) = job_type AND value IS NOT NULL
UNION ALL
SELECT event_id, 'pipeline_' || kind, logged_at, job_type, 1 FROM {_MESSAGES}
WHERE kind IN ('start', 'success', 'failure')
"""

JOB_OUTCOMES = f"""
WITH endings AS (
    FROM {_MESSAGES} WHERE kind IN ('success', 'failure')
    QUALIFY row_number() OVER (PARTITION BY attempt_id ORDER BY logged_at DESC, event_id DESC) = 1
), attempts AS (
    SELECT attempt_id, first(job_type ORDER BY logged_at, event_id) AS job_type,
           min(logged_at) FILTER (kind = 'start') AS started_at
    FROM job_events GROUP BY attempt_id
)
SELECT attempts.*, logged_at AS ended_at, coalesce(kind, 'unfinished') AS outcome,
       if(kind = 'failure', json_extract_string(document, '$.error'), NULL) AS error_text
FROM attempts LEFT JOIN endings USING (attempt_id)
"""
