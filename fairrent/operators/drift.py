"""Drift detection: statistical tests, distance metrics, per-column selection and thresholds.

Each comparison takes the output of ``distances.union_with_baseline`` and compares every ``by``
group of current rows with the baseline. Missing values are filled first, so a column whose values
go missing registers as drift.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, NumericType, StructType

from fairrent.functions.tails import (
    chi_square_tail,
    kolmogorov_tail,
    normal_tails,
    zero_small_p_value,
)
from fairrent.operators.distances import compare_distributions, z_score
from fairrent.schema import quoted

# Drift is flagged for p-values below SIGNIFICANCE and distances at or above DISTANCE_LIMIT.
SIGNIFICANCE = 0.05
DISTANCE_LIMIT = 0.1
# Statistical tests flag almost everything on larger baselines, so distances are used instead.
MAX_TESTED_BASELINE_ROWS = 1000
# Numeric columns with at most this many distinct values are treated as categorical.
MAX_CATEGORICAL_VALUES = 5
# Lower bound on the standard deviation used to normalize the Wasserstein distance.
MIN_DEVIATION = 0.001
# Minimum share of drifted columns for a batch to be flagged with dataset drift.
DATASET_DRIFT_SHARE = 0.5


def fill_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill null or non-finite numbers with 0 and other nulls with '0'; JSON-encode nested types."""
    fill_exprs, schema = {}, df.schema
    for name in columns:
        data_type = schema[name].dataType
        column = quoted(name)
        if isinstance(data_type, NumericType):
            fill_exprs[name] = F.expr(f"if(abs({column}) < double('inf'), {column}, 0)")
        elif isinstance(data_type, ArrayType | MapType | StructType):
            fill_exprs[name] = F.expr(f"coalesce(to_json({column}), '0')")
        else:
            fill_exprs[name] = F.expr(f"coalesce(string({column}), '0')")
    return df.withColumns(fill_exprs)


def _compare_filled(
    combined_df: DataFrame, columns: Sequence[str], by: Sequence[str], **options
) -> DataFrame:
    return compare_distributions(
        fill_missing_values(combined_df, columns), columns, by, **options
    )


def _ks_p_value() -> Column:
    scaled_ks = F.expr(
        "ks * sqrt(double(n_baseline) * n_current / (n_baseline + n_current))"
    )
    return zero_small_p_value(kolmogorov_tail(scaled_ks))


def _chi_square_p_value() -> Column:
    p_value = zero_small_p_value(
        chi_square_tail(F.col("chi_square"), F.col("categories") - 1)
    )
    return F.when(F.col("new_categories") > 0, 0.0).otherwise(p_value)


def _normalized_wasserstein() -> Column:
    return F.col("area") / F.greatest("baseline_std", F.lit(MIN_DEVIATION))


def _flag_by_p_value(stats_df: DataFrame, p_value: Column) -> DataFrame:
    results_df = stats_df.withColumn("p_value", p_value)
    return results_df.withColumn("drifted", F.col("p_value") < SIGNIFICANCE)


def _flag_by_distance(stats_df: DataFrame, score: Column) -> DataFrame:
    scores_df = stats_df.withColumn("score", score)
    return scores_df.withColumn("drifted", F.col("score") >= DISTANCE_LIMIT)


def kolmogorov_smirnov(
    combined_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test with an exact statistic and asymptotic p-value."""
    results_df = _flag_by_p_value(
        _compare_filled(combined_df, columns, by), _ks_p_value()
    )
    return results_df.selectExpr(
        *by,
        "column_name",
        "n_baseline",
        "n_current",
        "ks AS statistic",
        "p_value",
        "drifted",
    )


def chi_square(
    combined_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run the chi-square goodness-of-fit test. Unseen categories give a null statistic, p = 0."""
    stats_df = _compare_filled(combined_df, columns, by)
    return _flag_by_p_value(stats_df, _chi_square_p_value()).selectExpr(
        *by,
        "column_name",
        "categories",
        "new_categories",
        "chi_square AS statistic",
        "p_value",
        "drifted",
    )


def two_proportion_z(
    combined_df: DataFrame, conditions: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Run a pooled two-proportion z-test for each named condition, treating null as false."""

    def compute_shares(df: DataFrame, keys: Sequence[str], sample: str) -> DataFrame:
        share_exprs = [
            F.try_divide(F.count_if(c), F.count("*")).alias(n)
            for n, c in conditions.items()
        ]
        shares_df = df.groupBy(*keys).agg(
            F.count("*").alias(f"n_{sample}"), *share_exprs
        )
        return shares_df.unpivot(
            [*keys, f"n_{sample}"], None, "trait", f"{sample}_share"
        )

    baseline_df = F.broadcast(
        compute_shares(combined_df.where("is_baseline"), [], "baseline")
    )
    current_df = compute_shares(combined_df.where("NOT is_baseline"), by, "current")
    z = F.expr(z_score("current_share", "n_current", "baseline_share", "n_baseline"))
    stats_df = current_df.join(baseline_df, "trait").withColumn("z_score", z)
    return _flag_by_p_value(
        stats_df, zero_small_p_value(normal_tails(F.col("z_score")))
    ).select(
        *by, "trait", "baseline_share", "current_share", "z_score", "p_value", "drifted"
    )


def wasserstein(
    combined_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    within: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Compute the exact Wasserstein ``distance`` and a ``score`` normalized by baseline stddev.

    See ``distances.compare_distributions`` for ``within`` and ``weight``.
    """
    stats_df = _compare_filled(
        combined_df, columns, by, within=within, weight=weight, with_area=True
    )
    return _flag_by_distance(stats_df, _normalized_wasserstein()).selectExpr(
        *by,
        *within,
        "column_name",
        "n_baseline",
        "n_current",
        "baseline_mean",
        "current_mean",
        "area AS distance",
        "score",
        "drifted",
    )


def jensen_shannon(
    combined_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Jensen-Shannon distance between value distributions, using natural logarithms."""
    stats_df = _compare_filled(combined_df, columns, by)
    return _flag_by_distance(stats_df, F.col("jensen_shannon")).select(
        *by, "column_name", "categories", "score", "drifted"
    )


def score_columns(
    combined_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    method: str = "distance",
    baselines: Sequence[str] = (),
) -> DataFrame:
    """Score each column with a suitable drift metric: (column_name, test_name, score, drifted).

    With method 'distance', a higher score always means more drift, as alert rules assume. With
    'auto', small baselines use statistical tests instead, and the score is a p-value.
    See ``distances.compare_distributions`` for ``baselines``.
    """
    stats_df = _compare_filled(
        combined_df, columns, by, with_area=True, baselines=baselines
    )
    return choose_scores(stats_df, ["baseline", *by] if baselines else by, method)


def choose_scores(
    stats_df: DataFrame, keys: Sequence[str], method: str = "distance"
) -> DataFrame:
    """Select scores as in ``score_columns`` from statistics computed with ``with_area=True``."""
    if method not in ("distance", "auto"):
        raise ValueError(f"Unknown drift method {method!r}; use 'distance' or 'auto'")
    is_continuous = F.col("is_number") & (F.col("categories") > MAX_CATEGORICAL_VALUES)
    test_name = F.when(is_continuous, "wasserstein").otherwise("jensen_shannon")
    score = F.when(is_continuous, _normalized_wasserstein()).otherwise(
        F.col("jensen_shannon")
    )
    drifted = F.col("score") >= DISTANCE_LIMIT
    if method == "auto":
        is_large_baseline = F.col("n_baseline") > MAX_TESTED_BASELINE_ROWS
        is_multiclass = F.col("categories") > 2
        test_name = (
            F.when(is_large_baseline, test_name)
            .when(is_continuous, "ks")
            .when(is_multiclass, "chi_square")
            .otherwise("z")
        )
        score = (
            F.when(is_large_baseline, score)
            .when(is_continuous, _ks_p_value())
            .when(is_multiclass, _chi_square_p_value())
            .otherwise(zero_small_p_value(normal_tails(F.col("z"))))
        )
        drifted = F.when(is_large_baseline, drifted).otherwise(
            F.col("score") < SIGNIFICANCE
        )
    scores_df = stats_df.withColumns({"test_name": test_name, "score": score})
    return scores_df.select(
        *keys, "column_name", "test_name", "score", drifted.alias("drifted")
    )


def dataset_drift_aggregates() -> list[Column]:
    """Return aggregates that summarize ``score_columns`` output at the batch level."""
    drifted_share = F.count_if("drifted") / F.count("*")
    return [
        F.count_if("drifted").alias("num_drifted_columns"),
        F.expr(
            "sort_array(collect_list(if(drifted, column_name, null))) AS drifted_columns"
        ),
        drifted_share.alias("drifted_share"),
        (drifted_share >= DATASET_DRIFT_SHARE).alias("dataset_drift"),
    ]
