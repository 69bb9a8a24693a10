"""DuckDB SQL equivalents of the ``jobs`` queries that do not train a model."""

from fairrent.queries.drift_sql import DAILY_METRICS, DISTANCE, comparison_sql
from fairrent.queries.ingest_sql import ENTRIES, FEED_NUMBER, INGEST_PAGES
from fairrent.queries.scoring_sql import SCORING_SUMMARY
from fairrent.queries.shared_sql import (
    ACCUMULATED,
    BASELINE,
    LIVE_VERSION,
    NEWEST_BATCH,
    SCORED,
    scored,
)
from fairrent.queries.training_data_sql import ACCUMULATION_STATS
from fairrent.schema import FEED_FIELD_NAMES

_TODAYS_BATCH = f"""(
    WITH fresh AS MATERIALIZED (
        FROM ({INGEST_PAGES}) WHERE batch_date = (SELECT max(batch_date) FROM listing_pages))
    FROM fresh UNION ALL BY NAME FROM {NEWEST_BATCH} WHERE NOT EXISTS (FROM fresh))"""

DAILY_RUN = f"""
SELECT row_number() OVER (ORDER BY price_diff NULLS LAST, pull_id, page_no, pos, ingest_seq)
           AS deal_rank,
       batch_date, id, station, price, price_preds, price_diff,
       coalesce(price_diff < -100, false) AS is_deal
FROM {scored(_TODAYS_BATCH)}
"""

DAILY_RUN_FROM_CACHE = f"""
SELECT batch_date, total_predictions, figures.avg_predicted_price, figures.avg_actual_price,
       figures.price_diff_std, figures.good_deals_count AS best_deals_count, prediction_drift,
       target_drift, num_drifted_columns, share_missing_values,
       (SELECT count(*) FROM {ACCUMULATED}) AS training_rows
FROM ({SCORING_SUMMARY}) figures JOIN ({DAILY_METRICS}) ON run_ts::DATE = batch_date
ORDER BY batch_date DESC LIMIT 1
"""

DAILY_BACKFILL = f"""
WITH best AS (
    SELECT batch_date, first(ingest_seq ORDER BY price_diff, ingest_seq)
                           FILTER (price_diff IS NOT NULL) AS best_deal_seq
    FROM {SCORED} GROUP BY batch_date
)
SELECT batch_date, data_points, good_deals_count, prediction_mae, target_drift, best_deal_seq,
       final_size AS training_rows, 1::BIGINT AS metrics_rows
FROM best JOIN ({ACCUMULATION_STATS}) USING (batch_date)
JOIN ({DAILY_METRICS}) ON run_ts::DATE = batch_date
"""

FEED_TO_TRAINING_SET = f"""
WITH fed AS MATERIALIZED (
    SELECT pull_id, page_no, pos, batch_date, batch_date AS fed_on, entry ->> 'id' AS id,
           {FEED_NUMBER.replace("@", "price")} AS price,
           list_sort([key FOR key IN json_keys(entry)
                      IF key NOT IN {("history", *FEED_FIELD_NAMES.values())}
                         AND json_type(entry, key) <> 'NULL']) AS extra_keys,
           entry ->> 'listedDate' AS listed_date,
           {FEED_NUMBER.replace("@", "daysOnMarket")} AS days_on_market
    FROM {ENTRIES}
), everything AS MATERIALIZED (FROM {ACCUMULATED} UNION ALL BY NAME FROM fed
), upserts AS (
    SELECT day AS fed_on, count(*) FILTER (fed_on = day) AS added_rows,
           count(DISTINCT [id]) AS final_size,
           count(DISTINCT [id]) FILTER (fed_on IS DISTINCT FROM day) + added_rows - final_size
               AS duplicates_removed
    FROM (SELECT DISTINCT fed_on AS day FROM fed) JOIN everything ON coalesce(fed_on <= day, true)
    GROUP BY day
)
SELECT id, batch_date, price, extra_keys, listed_date, days_on_market,
       added_rows, final_size, duplicates_removed
FROM everything LEFT JOIN upserts USING (fed_on)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_date DESC NULLS LAST,
                           pull_id DESC NULLS LAST, page_no DESC, pos DESC) = 1
"""

_ROLLBACK_MODEL_FILTER = f"""model_version = (
    SELECT max(model_version) FROM model_versions WHERE run_id = (
        SELECT run_id FROM model_versions
        WHERE model_version = {LIVE_VERSION}
              OR training_completed AND model_version < {LIVE_VERSION}
        ORDER BY model_version = {LIVE_VERSION}, model_version DESC LIMIT 1))"""
_RESCORED = scored(NEWEST_BATCH, _ROLLBACK_MODEL_FILTER)

ROLLBACK_MODEL = f"""
SELECT ingest_seq, later.id, later.price, earlier.model_version AS old_version,
       earlier.price_preds AS old_preds, later.model_version, run_id, later.price_preds,
       later.price_diff, coalesce(later.price_diff < -100, false) AS is_deal,
       (SELECT coalesce({DISTANCE}, 0)
        FROM {comparison_sql(scored(BASELINE, _ROLLBACK_MODEL_FILTER), _RESCORED, ["price_preds"])}
       ) AS prediction_drift
FROM {_RESCORED} later JOIN model_versions USING (model_version)
JOIN {scored(NEWEST_BATCH)} earlier USING (ingest_seq)
"""
