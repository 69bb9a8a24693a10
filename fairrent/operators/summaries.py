"""Exact descriptive statistics, including quantiles, for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairrent.functions.numbers import finite
from fairrent.operators.ordering import RangePartitions, Total

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
SUMMARY_TYPES = {
    **dict.fromkeys(["value_count", "missing_count"], "bigint"),
    **dict.fromkeys(
        ["mean_value", "std_value", "min_value", *QUARTILES, "max_value"], "double"
    ),
    "distinct_count": "bigint",
    "mode_value": "double",
}


def describe(
    df: DataFrame,
    column: str,
    group_by: Sequence[str] = (),
    quantiles: Mapping[str, float] = QUARTILES,
    weight: str = "1",
) -> DataFrame:
    """Compute counts, mean, sample stddev, min, max, quantiles, distinct count and mode per group.

    Quantiles are interpolated linearly, and mode ties resolve to the smallest value. Rows are
    aggregated to value counts and ranked in range partitions, because the built-in ``percentile``
    and ``mode`` hold all of a group's values in one task. ``weight`` is a SQL expression for each
    row's frequency weight.
    """
    value_counts = df.groupBy(*group_by, finite(column).alias("value")).agg(
        F.sum(F.nvl2(finite(column), F.expr(weight), F.lit(0))).alias("n"),
        F.sum(F.expr(weight)).alias("cells"),
    )
    cumulative_df = RangePartitions(value_counts, ["value"], group_by).running_totals(
        {"n": Total("n"), "sum": Total("n * value")}
    )
    sum_of_squares = "sum(n * pow(value - try_divide(sum_total, n_total), 2))"
    agg_exprs = [
        "coalesce(sum(n), 0) AS value_count",
        "coalesce(sum(cells - n), 0) AS missing_count",
        "try_divide(sum(n * value), sum(n)) AS mean_value",
        f"sqrt(try_divide({sum_of_squares}, sum(n) - 1)) AS std_value",
        "min(value) AS min_value",
        *(
            f"{_quantile(probability)} AS {name}"
            for name, probability in quantiles.items()
        ),
        "max(value) AS max_value",
        "count(value) AS distinct_count",
        "min_by(value, struct(-n, value)) AS mode_value",
    ]
    return cumulative_df.groupBy(*group_by).agg(*map(F.expr, agg_exprs))


def _quantile(probability: float) -> str:
    """Build SQL for a group's interpolated value at zero-based rank ``probability * (n - 1)``."""
    position = f"{probability}D * (n_total - 1)"
    lower = f"min(if(n_upto > floor({position}), value, null))"
    upper = f"min(if(n_upto > ceil({position}), value, null))"
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
