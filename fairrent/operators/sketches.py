"""Estimates from mergeable sketches: one scan, with a shuffle size independent of the row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairrent.functions.hashing import fingerprint
from fairrent.functions.numbers import finite
from fairrent.operators.drift import fill_missing_values
from fairrent.operators.rows import with_overall_group
from fairrent.operators.summaries import QUARTILES

# 2 ** 14 registers take 8 KB and give a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# Number and accuracy of the evenly spaced quantiles used to approximate a distribution.
KS_QUANTILE_COUNT = 500
KS_QUANTILE_ACCURACY = 1000


def _distinct_sketch(columns: Sequence[str]) -> Column:
    return F.hll_sketch_agg(fingerprint(columns), HLL_PRECISION)


def estimate_quartiles(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the exact value count as ``<column>_count`` and approximate quartiles per group."""
    estimates = F.percentile_approx(
        finite(column), list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return df.groupBy(*by).agg(
        F.count(finite(column)).alias(f"{column}_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
    )


def estimate_distinct(listings: DataFrame) -> DataFrame:
    """Count rows and estimate distinct ids and locations, per batch date and overall (null date)."""
    daily = listings.groupBy("batch_date").agg(
        F.count("*").alias("size"),
        _distinct_sketch(["id"]).alias("ids"),
        _distinct_sketch(["latitude", "longitude"]).alias("points"),
    )
    return (
        with_overall_group(daily)
        .groupBy("batch_date")
        .agg(
            F.expr("coalesce(sum(size), 0) AS total_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(ids)) AS approx_ids"),
            F.expr("hll_sketch_estimate(hll_union_agg(points)) AS approx_locations"),
        )
    )


def summarize_ids(df: DataFrame) -> DataFrame:
    """Return the row count and an HLL sketch of the ids per batch date."""
    return df.groupBy("batch_date").agg(
        F.count("*").alias("row_count"), _distinct_sketch(["id"]).alias("ids")
    )


def estimate_growth(summaries: DataFrame) -> DataFrame:
    """Return cumulative row counts and approximate distinct ids per date of ``summarize_ids``.

    A null date sorts first, so it contributes to every total, but is excluded from the output.
    """
    cumulative_window = Window.orderBy("batch_date")
    return summaries.select(
        "batch_date",
        F.sum("row_count").over(cumulative_window).alias("rows_seen"),
        F.hll_sketch_estimate(F.hll_union_agg("ids").over(cumulative_window)).alias(
            "approx_size"
        ),
    ).where("batch_date IS NOT NULL")


def estimate_ks(
    combined: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistic per group and column, to within 0.005.

    The statistic is computed on evenly spaced quantiles that approximate the baseline and current
    distributions. A frequent value simply appears in multiple quantiles.
    """
    midpoints = (
        f"{(index + 0.5) / KS_QUANTILE_COUNT!r}D" for index in range(KS_QUANTILE_COUNT)
    )
    probabilities = F.expr(f"array({', '.join(midpoints)})")

    def compute_quantiles(df: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
        quantiles = [
            F.percentile_approx(c, probabilities, KS_QUANTILE_ACCURACY).alias(c)
            for c in columns
        ]
        wide = (
            fill_missing_values(df, columns)
            .groupBy(*keys)
            .agg(F.count("*").alias(f"n_{side}"), *quantiles)
        )
        return wide.unpivot([*keys, f"n_{side}"], None, "column_name", f"{side}_points")

    baseline = F.broadcast(
        compute_quantiles(combined.where("is_baseline"), [], "baseline")
    )
    current = compute_quantiles(combined.where("NOT is_baseline"), by, "current")
    steps = """sort_array(concat(transform(current_points, x -> struct(x AS x, 1 AS step)),
                                 transform(baseline_points, x -> struct(x AS x, -1 AS step))))"""
    max_cdf_gap = f"""aggregate(
        {steps},
        struct(double('-inf') AS x, 0 AS gap, 0 AS widest),
        (seen, point) -> struct(
            point.x AS x,
            seen.gap + point.step AS gap,
            if(point.x > seen.x, greatest(seen.widest, abs(seen.gap)), seen.widest) AS widest)
    ).widest"""
    return current.join(baseline, "column_name").selectExpr(
        *by,
        "column_name",
        "n_baseline",
        "n_current",
        f"{max_cdf_gap} / {KS_QUANTILE_COUNT} AS statistic",
    )
