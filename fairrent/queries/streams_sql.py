"""DuckDB reference SQL for the final results of the ``streams`` queries."""

from fairrent.queries.drift_sql import comparison_sql
from fairrent.queries.ingest_sql import INGEST_PAGES
from fairrent.queries.quality_sql import MISSING_SHARE, PRICE_STATS
from fairrent.queries.shared_sql import (
    ACCUMULATED,
    BASELINE,
    BATCHES,
    SCORED,
    with_station_sql,
)

INCREMENTAL_RUN = f"""
SELECT id, batch_date, ingest_seq, latitude, longitude, station, property_type, bedrooms,
       bathrooms, year_built, lot_size, price
FROM {with_station_sql(ACCUMULATED)}
"""

STREAM_INGEST_PAGES = (
    f"SELECT pull_id, page_no, pos, batch_date, id, price FROM ({INGEST_PAGES})"
)

STREAM_DEAL_ALERTS = f"""
SELECT ingest_seq, batch_date, id, station, price, price_preds, price_diff
FROM {SCORED} WHERE price_diff < -100
QUALIFY row_number() OVER (PARTITION BY id, price ORDER BY ingest_seq) = 1
"""

STREAM_QUALITY_MONITOR = f"""
SELECT batch_date, total_rows, missing_share, avg_price, missing_share > 0.2e0 AS high_missing,
       total_rows < 50 AS low_volume
FROM ({MISSING_SHARE}) JOIN ({PRICE_STATS}) USING (batch_date)
"""

STREAM_PRICE_DRIFT = f"""
SELECT batch_date, n_current, wasserstein AS target_drift, target_drift >= 0.1e0 AS drifted
FROM {comparison_sql(BASELINE, BATCHES, ["price"])}
"""

STREAM_JOB_COUNTERS = """
SELECT logged_at::DATE AS log_date, job_type, count(DISTINCT event_id) AS messages,
       count(DISTINCT event_id) FILTER (kind = 'start') AS starts,
       count(DISTINCT event_id) FILTER (kind = 'success') AS successes,
       count(DISTINCT event_id) FILTER (kind = 'failure') AS failures
FROM job_events GROUP BY ALL
"""
