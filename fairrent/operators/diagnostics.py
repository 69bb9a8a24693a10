"""The full monitoring report: model error analysis, drift and missing values.

All sections share one schema, so a single table can serve any panel:
(batch_date, section, subject, segment, measure, value).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairrent.operators import deals
from fairrent.operators.monitoring import monitor_batches
from fairrent.operators.quality import compare_missing_to_baseline
from fairrent.operators.rows import union_by_name
from fairrent.operators.summaries import QUARTILES, describe
from fairrent.runtime import (
    broadcast_if_small,
    materialize,
    run_concurrently,
    materialize_as_parquet,
)
from fairrent.schema import BASE_COLUMNS, FEATURES, CATEGORICAL_FEATURES, METRIC_COLUMNS

HISTOGRAM_BIN_WIDTH = 100
ERROR_QUANTILES = {"p05": 0.05, **QUARTILES, "p95": 0.95}
SEGMENT_COLUMNS = ("station", "property_type", "bedrooms")
# Minimum rows with a rent, and the ratio to daily MAE to exceed, for a segment to be flagged.
MIN_SEGMENT_ROWS = 10
UNDERPERFORMING_RATIO = 1.25

_DATE_KEYS = ["batch_date"]


def monitoring_report(combined_df: DataFrame) -> DataFrame:
    """Build all sections for each batch date from the union of scored baseline and batch rows."""
    materialized_df = materialize_as_parquet(combined_df)
    baseline_df = materialized_df.where("is_baseline")
    scored_df = materialized_df.where("NOT is_baseline")
    metrics_df, errors_df = run_concurrently(
        scored_df.sparkSession,
        lambda: materialize(monitor_batches(materialized_df)),
        lambda: broadcast_if_small(error_profile(scored_df)),
    )
    drift_df = metrics_df.select(*_DATE_KEYS, F.inline("columns"))
    missing_df = compare_missing_to_baseline(
        baseline_df, scored_df, BASE_COLUMNS, _DATE_KEYS
    )
    summary_df = metrics_df.select(
        *_DATE_KEYS, *METRIC_COLUMNS, "drifted_share", "dataset_drift"
    )
    return union_by_name(
        _to_report_section("summary", summary_df, F.lit("batch")),
        _to_report_section("drift", drift_df, "column_name", "test_name"),
        _to_report_section("missing_values", missing_df, "column_name"),
        _to_report_section("regression_quality", errors_df, F.lit("price_diff")),
        _to_report_section(
            "error_distribution",
            error_histogram(scored_df),
            F.lit("price_diff"),
            "band",
        ),
        _to_report_section(
            "error_bias", error_bias(scored_df, errors_df), "feature", "error_group"
        ),
        _to_report_section(
            "underperforming_segments",
            find_high_error_segments(scored_df, errors_df),
            "feature",
            "label",
        ),
    )


def error_profile(scored_df: DataFrame) -> DataFrame:
    """Compute daily ``price_diff`` summary statistics, MAE, MSE, RMSE, MAPE and R squared."""
    distribution_df = describe(
        scored_df, "price_diff", _DATE_KEYS, ERROR_QUANTILES
    ).selectExpr(
        *_DATE_KEYS,
        "value_count AS rated_rows",
        "mean_value AS mean_error",
        "std_value AS error_std",
        "min_value AS min_error",
        *ERROR_QUANTILES,
        "max_value AS max_error",
    )
    metrics_df = scored_df.groupBy(*_DATE_KEYS).agg(
        *deals.error_aggregates(),
        F.expr("100 * avg(abs(try_divide(price_diff, price))) AS mape"),
        F.expr(
            "1 - try_divide(avg(price_diff * price_diff), var_pop(price)) AS r_squared"
        ),
    )
    return distribution_df.join(metrics_df, _DATE_KEYS)


def error_histogram(
    scored_df: DataFrame, bin_width: int = HISTOGRAM_BIN_WIDTH
) -> DataFrame:
    """Count rows per day and ``price_diff`` bin. ``band`` holds the bin's lower bound."""
    bin_start = F.floor(F.col("price_diff") / bin_width) * bin_width
    labeled_df = scored_df.where("price_diff IS NOT NULL")
    return labeled_df.groupBy(*_DATE_KEYS, bin_start.alias("band")).agg(
        F.count("*").alias("row_count")
    )


def error_bias(scored_df: DataFrame, errors_df: DataFrame) -> DataFrame:
    """Compute daily numeric feature means for the most over- and underpredicted 5% and the rest.

    A large difference in means between groups indicates a feature the model handles poorly.
    """
    numeric_features = [name for name in FEATURES if name not in CATEGORICAL_FEATURES]
    error_group = """CASE WHEN price_diff <= p05 THEN 'overpredicted'
                    WHEN price_diff >= p95 THEN 'underpredicted'
                    ELSE 'majority' END AS error_group"""
    agg_exprs = [
        f"struct(count({c}) AS row_count, avg({c}) AS mean) AS {c}"
        for c in numeric_features
    ]
    return (
        scored_df.where("price_diff IS NOT NULL")
        .join(errors_df.select(*_DATE_KEYS, "p05", "p95"), _DATE_KEYS)
        .groupBy(*_DATE_KEYS, F.expr(error_group))
        .agg(*map(F.expr, agg_exprs))
        .unpivot([*_DATE_KEYS, "error_group"], None, "feature", "figures")
        .select(*_DATE_KEYS, "feature", "error_group", "figures.*")
    )


def find_high_error_segments(
    scored_df: DataFrame,
    errors_df: DataFrame,
    min_rows: int = MIN_SEGMENT_ROWS,
    ratio_threshold: float = UNDERPERFORMING_RATIO,
) -> DataFrame:
    """Find stations, property types and bedroom counts whose MAE is well above the daily MAE."""
    segment_columns = [F.col(name).cast("string") for name in SEGMENT_COLUMNS]
    segments_df = (
        scored_df.select(*_DATE_KEYS, "price_diff", *segment_columns)
        .unpivot([*_DATE_KEYS, "price_diff"], None, "feature", "label")
        .groupBy(*_DATE_KEYS, "feature", "label")
        .agg(
            F.expr("count(price_diff) AS row_count"),
            F.expr("avg(price_diff) AS mean_error"),
            F.expr("avg(abs(price_diff)) AS mae"),
        )
    )
    return (
        segments_df.join(
            errors_df.selectExpr(*_DATE_KEYS, "mae AS batch_mae"), _DATE_KEYS
        )
        .withColumn("mae_ratio", F.try_divide("mae", "batch_mae"))
        .where(
            (F.col("row_count") >= min_rows) & (F.col("mae_ratio") > ratio_threshold)
        )
        .drop("batch_mae")
    )


def _to_report_section(
    section: str, stats_df: DataFrame, subject: Column | str, segment: str | None = None
) -> DataFrame:
    """Unpivot statistics into the report schema. Each non-key column becomes a measure."""
    keys = [*_DATE_KEYS, segment, *([subject] if isinstance(subject, str) else [])]
    dimensions = {
        "section": F.lit(section),
        "subject": F.col(subject) if isinstance(subject, str) else subject,
        "segment": F.col(segment).cast("string") if segment else F.lit("all"),
    }
    wide_df = stats_df.select(
        *_DATE_KEYS,
        *(value.alias(name) for name, value in dimensions.items()),
        *(
            F.col(measure).cast("double")
            for measure in stats_df.columns
            if measure not in keys
        ),
    )
    return wide_df.unpivot([*_DATE_KEYS, *dimensions], None, "measure", "value")
