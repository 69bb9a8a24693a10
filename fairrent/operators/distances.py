"""Exact two-sample statistics between a baseline and many groups of current rows.

Both samples are reduced to value counts, then range-partitioned and sorted together once. This
gives each current value its cumulative share in its own group and in the baseline, and every
statistic is an aggregate over those shares. The baseline is never replicated per group, so cost
scales with the sum of the groups' and the baseline's distinct values rather than their product.
Values are pre-aggregated within each partition; only those where the cumulative distribution
functions (CDFs) cross are passed downstream individually.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fairrent.functions.json_text import string_array_literal
from fairrent.operators.ordering import RangePartitions, Total
from fairrent.operators.rows import union_by_name
from fairrent.runtime import broadcast_if_small, materialize
from fairrent.schema import quoted

COUNT_TYPES = {
    "column_no": "int",
    "is_number": "boolean",
    "number": "double",
    "label": "string",
    "n": "bigint",
}

_BASELINE_TOTALS = {
    "base": Total("if(is_baseline, n, 0)"),
    "base_sum": Total("if(is_baseline, n * number, 0)"),
    "base_values": Total("int(is_baseline)"),
}
_ENDS = ("below", "upto")
_AREA_SUBTOTALS = (
    "sum(area) AS area",
    *(
        f"max({name}_{end}) AS {name}_{end}"
        for name in ("share", "turn")
        for end in _ENDS
    ),
)


def z_score(
    current_share: str, n_current: str, baseline_share: str, n_baseline: str
) -> str:
    """Return SQL for the pooled two-proportion z statistic, which is 0 for equal proportions."""
    pooled = (
        f"(({current_share}) * {n_current} + ({baseline_share}) * {n_baseline})"
        f" / ({n_current} + {n_baseline})"
    )
    variance = (
        f"{pooled} * (1 - {pooled}) * (try_divide(1, {n_baseline}) + 1 / {n_current})"
    )
    diff = f"({current_share}) - ({baseline_share})"
    return f"if({diff} = 0, 0D, try_divide({diff}, sqrt({variance})))"


def union_with_baseline(
    baseline_df: DataFrame, current_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Union both samples with ``is_baseline``, the current rows' ``by`` and the shared columns.

    Tagging or scoring the union applies the same logic to both samples and is planned only once.
    """
    baseline_columns = set(baseline_df.columns) - set(by)
    shared_columns = [
        quoted(name) for name in current_df.columns if name in baseline_columns
    ]
    return union_by_name(
        current_df.selectExpr("false AS is_baseline", *by, *shared_columns),
        baseline_df.selectExpr("true AS is_baseline", *shared_columns),
    )


def compare_distributions(
    combined_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    within: Sequence[str] = (),
    with_area: bool = False,
    weight: str = "1",
    baselines: Sequence[str] = (),
) -> DataFrame:
    """Compare each ``by`` group of current rows with the baseline, column by column.

    ``combined_df`` comes from ``union_with_baseline`` and must have no missing values in
    ``columns``. ``within`` lists columns that stratify both samples, and ``weight`` is a SQL
    expression for each row's frequency weight. To compare against several baselines in one scan,
    list their names in ``baselines`` and label each baseline row in the ``baseline`` column.
    The result has one row per group and ``column_name``:

    - ``n_baseline``, ``n_current``, ``is_number``, ``current_mean``, ``baseline_mean``,
      ``baseline_std``
    - ``categories`` (distinct values across both samples) and ``new_categories``
    - the statistics ``ks``, ``chi_square``, ``z`` and ``jensen_shannon``
    - if ``with_area``: the ``area`` between the CDFs (Wasserstein distance)

    Statistics are null if the baseline is empty.
    """
    within = [*within, "baseline"] if baselines else within
    counts_df = materialize(
        value_counts(combined_df, columns, [*within, "is_baseline", *by], weight)
    )
    if baselines:
        names = F.when(F.col("is_baseline"), F.array("baseline")).otherwise(
            string_array_literal(baselines)
        )
        counts_df = counts_df.withColumn("baseline", F.explode(names))
    return compare_counts(counts_df, columns, by, within, with_area)


def value_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Count each column's values by ``keys``, returning the keys and ``COUNT_TYPES`` columns."""
    return merge_counts(_cells(df, columns, keys, weight))


def merge_counts(*count_dfs: DataFrame) -> DataFrame:
    """Merge value-count DataFrames by summing ``n`` per key and value."""
    union_df = union_by_name(*count_dfs)
    return union_df.groupBy(*union_df.drop("n").columns).agg(F.sum("n").alias("n"))


def compare_counts(
    counts_df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    within: Sequence[str] = (),
    with_area: bool = False,
) -> DataFrame:
    """Compute the ``compare_distributions`` statistics from precomputed ``value_counts``.

    ``counts_df`` is read three times; materialize it first if it is expensive to compute.
    """
    strata = [*within, "column_no", "is_number"]
    sample_keys = ["is_baseline", *by]
    partitions = RangePartitions(
        counts_df, ["number", "label"], strata, counts_df.count()
    )

    shares_df = _with_shares(partitions, sample_keys)
    partition_keys = ["_slice", *strata, *sample_keys]
    partial_aggs = _partial_aggregates()
    final_aggs = _final_aggregates()
    if with_area:
        grouped = _with_area_terms(shares_df, partition_keys).groupBy(
            *partition_keys, "turning_point"
        )
        partials_df = grouped.agg(*map(F.expr, [*partial_aggs, *_AREA_SUBTOTALS]))
        partials_df = _with_areas(
            partials_df, _quantile_steps(partitions, strata), strata
        )
        final_aggs["area"] = "abs(sum(area))"
    else:
        partials_df = shares_df.groupBy(*partition_keys).agg(*map(F.expr, partial_aggs))

    stats_df = partials_df.groupBy(*strata, *sample_keys).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in final_aggs.items())
    )
    # The baseline is aggregated like any other group; propagate its stddev across the stratum.
    baseline_std = F.max(F.when(F.col("is_baseline"), F.col("std")))
    return (
        stats_df.withColumn(
            "baseline_std", baseline_std.over(Window.partitionBy(*strata))
        )
        .where("NOT is_baseline")
        .withColumn("column_name", string_array_literal(columns)[F.col("column_no")])
        .drop("is_baseline", "column_no", "std")
    )


def _cells(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], weight: str
) -> DataFrame:
    """Unpivot to one row per cell, separating numbers from labels so they sort numerically.

    The unused column holds a constant because Spark's fast aggregation path excludes null keys.
    """
    numeric_columns = {
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    }
    stack_args = ", ".join(
        (
            f"{index}, true, double({quoted(name)}), ''"
            if name in numeric_columns
            else f"{index}, false, 0D, string({quoted(name)})"
        )
        for index, name in enumerate(columns)
    )
    return df.selectExpr(
        *keys,
        f"bigint({weight}) AS n",
        f"stack({len(columns)}, {stack_args}) AS (column_no, is_number, number, label)",
    )


def _with_shares(partitions: RangePartitions, side: Sequence[str]) -> DataFrame:
    """Add the share of rows at, below and up to each value, in its group and in the baseline."""
    return partitions.sliced_totals(
        {**_BASELINE_TOTALS, "own": Total("n", side)}
    ).selectExpr(
        "*",
        "n / own_total AS share",
        "(own_upto - n) / own_total AS share_below",
        "own_upto / own_total AS share_upto",
        "try_divide(base_tied, base_total) AS base_share",
        "try_divide(base_upto - base_tied, base_total) AS base_share_below",
        "try_divide(base_upto, base_total) AS base_share_upto",
    )


def _partial_aggregates() -> list[str]:
    """Return SQL aggregates over any subset of a group's values, for ``_final_aggregates``."""
    mixture = "((share + base_share) / 2)"
    baseline_mean = "try_divide(base_sum_total, base_total)"
    return [
        "sum(n) AS n",
        "sum(n * number) AS amount",
        "max(base_total) AS base_total",
        "max(base_values_total) AS base_values_total",
        "sum(base_tied) AS matched",
        f"max({baseline_mean}) AS baseline_mean",
        f"sum(share * pow(number - {baseline_mean}, 2)) AS variance",
        "count_if(base_tied = 0) AS new_values",
        # A group's CDF is flat between its values, so the maximum gap is at or just below one.
        """max(greatest(abs(share_below - base_share_below),
                        abs(share_upto - base_share_upto))) AS ks""",
        "sum(try_divide(pow(share - base_share, 2), base_share)) AS misfit",
        f"max(abs({z_score('share', 'own_total', 'base_share', 'base_total')})) AS z",
        f"""sum(share * ln(share / {mixture})
                + if(base_tied > 0, base_share * ln(base_share / {mixture}), 0)) AS divergence""",
    ]


def _final_aggregates() -> dict[str, str]:
    """Return SQL to merge a group's ``_partial_aggregates``. Baseline-only values form one term."""
    unmatched_share = "try_divide(max(base_total) - sum(matched), max(base_total))"
    return {
        "n_baseline": "max(base_total)",
        "n_current": "sum(n)",
        "baseline_mean": "max(baseline_mean)",
        "current_mean": "sum(amount) / sum(n)",
        "std": "sqrt(sum(variance))",
        "categories": "max(base_values_total) + sum(new_values)",
        "new_categories": "coalesce(sum(new_values), 0)",
        "ks": "max(ks)",
        "chi_square": f"if(sum(new_values) = 0, sum(n) * (sum(misfit) + {unmatched_share}), null)",
        "z": "max(z)",
        "jensen_shannon": f"sqrt(abs(sum(divergence) + {unmatched_share} * ln(2)) / 2)",
    }


def _share_bucket(share: str) -> str:
    """Return SQL to bucket a share. One bucket per baseline value gives about two steps in each."""
    return f"floor({share} * base_values_total)"


def _quantile_steps(partitions: RangePartitions, strata: Sequence[str]) -> DataFrame:
    """Build a lookup table for the baseline's quantile function.

    Each distinct value is one step, covering cumulative shares in (``first``, ``last``].
    ``integral`` is the function's integral from 0 to ``last``. Steps are replicated to every
    bucket they overlap.
    """
    steps_df = partitions.running_totals(
        _BASELINE_TOTALS, where="is_baseline"
    ).selectExpr(
        "*",
        """struct(number AS height, (base_upto - n) / base_total AS first,
                  base_upto / base_total AS last, base_sum_upto / base_total AS integral
        ) AS step""",
    )
    buckets = f"sequence({_share_bucket('step.first')}, {_share_bucket('step.last')})"
    bucketed_df = steps_df.where("is_number").selectExpr(
        "*", f"explode({buckets}) AS bucket"
    )
    return broadcast_if_small(
        bucketed_df.select(F.struct(*strata, "bucket").alias("slot"), "step")
    )


def _with_area_terms(shares_df: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Add each value's contribution to the area between the CDFs, excluding integral lookups.

    That area equals the area between the quantile functions. A value spans the interval from
    ``share_below`` to ``share_upto``, and the baseline's quantile function crosses the value at
    ``base_share_upto``. The area from there to either endpoint follows from the function's integral
    at that endpoint. Adjacent values share an endpoint, so the integral cancels unless the CDFs
    cross between them. ``turn_below`` and ``turn_upto`` are the coefficients of the remaining
    integrals, and ``turning_point`` is null when both are zero. Nothing cancels at the boundaries
    of a window partition, where there is no adjacent value.
    """
    over_clause = f"OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY number)"
    sign, local_terms = {}, {}
    for end in _ENDS:
        width = f"(share_{end} - base_share_upto)"
        sign[end] = f"if(is_number AND NOT is_baseline, signum({width}), 0)"
        local_terms[end] = (
            f"{sign[end]} * (try_divide(base_sum_upto, base_total) + number * {width})"
        )
    return shares_df.selectExpr(
        "*",
        f"{local_terms['below']} - {local_terms['upto']} AS area",
        f"lag({sign['upto']}, 1, 0) {over_clause} - {sign['below']} AS turn_below",
        f"if(lead(n) {over_clause} IS NULL, {sign['upto']}, 0) AS turn_upto",
    ).withColumn(
        "turning_point", F.expr("if(turn_below != 0 OR turn_upto != 0, number, null)")
    )


def _with_areas(parts: DataFrame, steps: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Look up the integrals deferred by ``_with_area_terms`` and add them to ``area``."""
    for end in _ENDS:
        share = f"share_{end}"
        join_key = F.struct(*strata, F.expr(f"{_share_bucket(share)} AS bucket"))
        range_condition = F.expr(f"{share} > step.first AND {share} <= step.last")
        integral = f"coalesce(step.integral - step.height * (step.last - {share}), 0)"
        parts = (
            parts.join(steps, (join_key == F.col("slot")) & range_condition, "left")
            .withColumn("area", F.expr(f"area + turn_{end} * {integral}"))
            .drop("slot", "step")
        )
    return parts
