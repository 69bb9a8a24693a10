"""DuckDB reference SQL for the ``scoring`` queries."""

from fairrent.queries.shared_sql import BATCHES, LIVE_VERSION, SCORED, scored
from fairrent.queries.training_data_sql import DEDUP_KEEP_LAST

_PRICE_COLUMNS = "price, price_preds, price_diff"

SCORE_LISTINGS = f"""
SELECT ingest_seq, batch_date, id, station, model_version, {_PRICE_COLUMNS} FROM {SCORED}
"""

PRICE_RESIDUAL = f"""
SELECT ingest_seq, {_PRICE_COLUMNS}, price_diff / nullif(price_preds, 0) AS relative_diff FROM {SCORED}
"""

GOOD_DEALS = f"""
SELECT ingest_seq, batch_date, if(price_diff < 0, 'under', 'over') AS direction, id, station,
       {_PRICE_COLUMNS}
FROM {SCORED} WHERE price_diff < -100 OR price_diff > 100
"""

CUSTOM_DEALS = f"""
SELECT ingest_seq, batch_date, id, station, bedrooms, year_built, {_PRICE_COLUMNS} FROM {SCORED}
WHERE price_diff < -100 AND bedrooms >= 2 AND year_built >= 2000 AND station <> 'not close'
"""

TOP_DEALS = f"""
SELECT batch_date, direction, deal_rank, ingest_seq, id, station, {_PRICE_COLUMNS}
FROM (SELECT *,
          row_number() OVER (PARTITION BY batch_date ORDER BY price_diff, ingest_seq) AS "under",
          row_number() OVER (PARTITION BY batch_date ORDER BY price_diff DESC, ingest_seq) AS "over"
      FROM {SCORED} WHERE price IS NOT NULL)
UNPIVOT (deal_rank FOR direction IN ("under", "over"))
WHERE deal_rank <= 10
"""

RANKED_LISTINGS = f"""
SELECT ingest_seq, batch_date,
       row_number() OVER (PARTITION BY batch_date ORDER BY price_diff NULLS LAST, ingest_seq)
           AS deal_rank,
       id, {_PRICE_COLUMNS}
FROM {SCORED}
"""

SCORING_SUMMARY = f"""
SELECT batch_date, count(*) AS total_predictions, avg(price_preds) AS avg_predicted_price,
       avg(price) AS avg_actual_price, stddev_samp(price_diff) AS price_diff_std,
       count(*) FILTER (price_diff < -100) AS good_deals_count
FROM {SCORED} GROUP BY batch_date
"""

REGRESSION_QUALITY = f"""
SELECT batch_date, count(price) AS rated_rows, avg(abs(price_diff)) AS mae,
       avg(price_diff * price_diff) AS mse, sqrt(mse) AS rmse
FROM {SCORED} GROUP BY ROLLUP (batch_date)
"""


def _format_dollars_sql(total: str, count: str = "1") -> str:
    """Build SQL to format ``total / count`` as dollars, rounding half to even with integer arithmetic."""
    micros = f"({total} * 1000000)::HUGEINT"
    divisor = f"({count} * 10000)"
    cents = f"({micros} // {divisor})"
    rounded = f"({cents} + (2 * ({micros} % {divisor}) + {cents} % 2 > {divisor})::INT)::BIGINT"
    return f"printf('$%d.%02d', {rounded} // 100, {rounded} % 100)"


REPORT_SUMMARY = f"""
SELECT * FROM (
    SELECT batch_date, count(*)::VARCHAR AS "Total Predictions",
           {_format_dollars_sql("sum(price_preds::DECIMAL(18, 6))", "count(*)")} AS "Average Rent",
           {_format_dollars_sql("min(price_preds)")} AS "Min Rent", {_format_dollars_sql("max(price_preds)")} AS "Max Rent"
    FROM {SCORED} GROUP BY batch_date
) UNPIVOT (value FOR metric IN ("Total Predictions", "Average Rent", "Min Rent", "Max Rent"))
"""

COLUMN_SUMMARY = f"""
SELECT batch_date, count(price_preds) AS value_count, count(*) - value_count AS missing_count,
       avg(price_preds) AS mean_value, stddev_samp(price_preds) AS std_value,
       min(price_preds) AS min_value, quantile_cont(price_preds, 0.25) AS p25,
       quantile_cont(price_preds, 0.5) AS p50, quantile_cont(price_preds, 0.75) AS p75,
       max(price_preds) AS max_value, count(DISTINCT price_preds) AS distinct_count,
       first(price_preds ORDER BY copies DESC, price_preds) AS mode_value
FROM (SELECT *, count(*) OVER (PARTITION BY batch_date, price_preds) AS copies FROM {SCORED})
GROUP BY batch_date
"""

DEALS_BY_STATION = f"""
SELECT station, count(*) AS listing_count, count(*) FILTER (price_diff < -100) AS deal_count,
       deal_count / listing_count AS deal_share,
       avg(price_preds - price) FILTER (price_diff < -100) AS avg_saving,
       first(ingest_seq ORDER BY price_diff, ingest_seq) FILTER (price_diff < -100)
           AS best_deal_seq,
       first(id ORDER BY price_diff, ingest_seq) FILTER (price_diff < -100) AS best_deal_id
FROM {scored(f"({DEDUP_KEEP_LAST})")}
WHERE price IS NOT NULL AND status = 'Active' GROUP BY station
"""

COMPARE_MODEL_VERSIONS = f"""
WITH every_model AS MATERIALIZED {scored(BATCHES, models="true")}
SELECT own.model_version, own.model_version = {LIVE_VERSION} AS is_live,
       count(own.price) AS rated_rows, avg(abs(own.price_diff)) AS mae,
       sqrt(avg(own.price_diff * own.price_diff)) AS rmse,
       count(*) FILTER (own.price_diff < -100) AS deal_count,
       count(*) FILTER ((own.price_diff < -100) <> (live.price_diff < -100)) AS flipped_deals
FROM every_model own JOIN every_model live USING (ingest_seq)
WHERE live.model_version = {LIVE_VERSION} GROUP BY own.model_version
"""

WRITE_PREDICTIONS = f"""
SELECT ingest_seq, strftime(batch_date, '%Y%m%d_1200') AS run_stamp, nullif(id, '') AS id,
       nullif(station, '') AS station, nullif(remarks, '') AS remarks, {_PRICE_COLUMNS}
FROM {SCORED}
"""
