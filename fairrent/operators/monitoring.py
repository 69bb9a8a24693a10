"""Monitoring metrics for scored batches: drift, missing values, model error and deals.

All metrics are derived from one table of value counts. Listings are therefore read and scored
once, and late-arriving rows can be merged into a day's counts without reprocessing earlier rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairrent.functions.times import daily_run_id, daily_run_time
from fairrent.operators import drift
from fairrent.operators.deals import DEAL_MARGIN
from fairrent.operators.distances import COUNT_TYPES, compare_counts, value_counts
from fairrent.operators.quality import blank_predicates
from fairrent.operators.summaries import SUMMARY_TYPES, describe
from fairrent.runtime import materialize
from fairrent.schema import BASE_COLUMNS, METRIC_COLUMNS, MONITORED_COLUMNS, to_ddl

MONITORING_COUNT_TYPES = {"is_baseline": "boolean", "batch_date": "date", **COUNT_TYPES}
PREDICTION_SUMMARY = f"struct<{to_ddl(SUMMARY_TYPES)}>"

_COUNTED_COLUMNS = (*MONITORED_COLUMNS, "price_diff", "blank_share")
_DATE_KEYS = ["batch_date"]


def monitor_batches(scored_df: DataFrame) -> DataFrame:
    """Return one row per ``batch_date`` with all metrics, the drift flag and a nested ``columns``.

    ``scored_df`` contains both baseline and batch rows, scored by the same model. Without a
    ``price`` column, model error cannot be computed and ``prediction_summary`` describes the
    predictions instead. The absent column then counts as neither drifted nor missing.
    """
    counts = materialize(count_monitored_values(scored_df))
    batch_metrics = monitor_from_counts(counts)
    if "price" in scored_df.columns:
        return batch_metrics.withColumn(
            "prediction_summary", F.lit(None).cast(PREDICTION_SUMMARY)
        )
    predictions = counts.where(
        f"NOT is_baseline AND {_column_predicate('price_preds')}"
    )
    summaries = describe(predictions, "number", _DATE_KEYS, weight="n")
    nested = summaries.select(
        *_DATE_KEYS, F.struct(*SUMMARY_TYPES).alias("prediction_summary")
    )
    return batch_metrics.join(nested, _DATE_KEYS)


def count_monitored_values(scored_df: DataFrame) -> DataFrame:
    """Return value counts for scored baseline and batch rows, with schema ``MONITORING_COUNT_TYPES``.

    Imputed values are used only for drift, so missing values still count toward the missing share
    and do not distort errors or means.
    """
    base_columns = [name for name in scored_df.columns if name in BASE_COLUMNS]
    blank_count = " + ".join(
        f"int({sql})" for sql in blank_predicates(scored_df, base_columns).values()
    )
    df = scored_df.withColumn("blank_share", F.expr(blank_count) / len(base_columns))
    df = drift.fill_missing_values(
        df, [name for name in MONITORED_COLUMNS if name in scored_df.columns]
    )
    if "price" not in scored_df.columns:
        df = df.withColumn("price", F.lit(None).cast("double"))
    return value_counts(df, _COUNTED_COLUMNS, ["is_baseline", *_DATE_KEYS]).where(
        "number IS NOT NULL"
    )


def monitor_from_counts(counts: DataFrame) -> DataFrame:
    """Like ``monitor_batches``, but from materialized value counts and without the summary."""
    monitored_counts = counts.where(F.col("column_no") < len(MONITORED_COLUMNS))
    statistics = compare_counts(
        monitored_counts, MONITORED_COLUMNS, _DATE_KEYS, with_area=True
    )
    column_result = F.struct("column_name", "test_name", "score", "drifted")
    drift_metrics = (
        drift.choose_scores(statistics, _DATE_KEYS)
        .groupBy(*_DATE_KEYS)
        .agg(
            F.expr(
                "max(if(column_name = 'price_preds', score, 0)) AS prediction_drift"
            ),
            F.expr("max(if(column_name = 'price', score, 0)) AS target_drift"),
            *drift.dataset_drift_aggregates(),
            F.sort_array(F.collect_list(column_result)).alias("columns"),
        )
    )
    return _compute_basic_metrics(counts.where("NOT is_baseline")).join(
        drift_metrics, _DATE_KEYS
    )


def _column_predicate(column: str) -> str:
    return f"column_no = {_COUNTED_COLUMNS.index(column)}"


def _compute_basic_metrics(counts: DataFrame) -> DataFrame:
    def weighted_sum(column: str, expr: str) -> str:
        return f"sum(if({_column_predicate(column)}, n * {expr}, 0))"

    row_count = weighted_sum("price_preds", "1")
    priced_count = f"nullif({weighted_sum('price_diff', '1')}, 0)"
    sum_squares = weighted_sum("price_diff", "number * number")
    sum_sq_deviations = f"abs({sum_squares} - pow({weighted_sum('price_diff', 'number')}, 2) / {priced_count})"
    # Force zero variance when all differences are equal, regardless of floating-point error.
    sum_sq_deviations = (
        f"if(count_if({_column_predicate('price_diff')}) > 1, {sum_sq_deviations}, 0)"
    )
    metrics = {
        "share_missing_values": f"{weighted_sum('blank_share', 'number')} / {row_count}",
        "prediction_mae": f"{weighted_sum('price_diff', 'abs(number)')} / {priced_count}",
        "prediction_rmse": f"sqrt({sum_squares} / {priced_count})",
        "data_points": row_count,
        "avg_predicted_price": f"{weighted_sum('price_preds', 'number')} / {row_count}",
        "avg_actual_price": f"{weighted_sum('price', 'number')} / {priced_count}",
        "price_diff_std": f"sqrt(try_divide({sum_sq_deviations}, {priced_count} - 1))",
        "good_deals_count": weighted_sum("price_diff", f"int(number < -{DEAL_MARGIN})"),
    }
    return counts.groupBy(*_DATE_KEYS).agg(
        *(F.expr(sql).alias(name) for name, sql in metrics.items())
    )


def metrics_rows(batch_metrics: DataFrame) -> DataFrame:
    """Convert ``monitor_batches`` output to metrics table rows, filling missing metrics with 0."""
    return batch_metrics.select(
        daily_run_id().alias("run_id"),
        daily_run_time().alias("run_ts"),
        *METRIC_COLUMNS,
    ).fillna(0, METRIC_COLUMNS)
