"""Data quality metrics. Missing numeric values must be null; see ``rows.null_non_finite``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairrent.operators.rows import union_by_name
from fairrent.operators.summaries import describe
from fairrent.runtime import create_local_df
from fairrent.schema import quoted

ALL_COLUMNS = "*"

PROFILE_TYPES = {
    "data_type": "string",
    "total_rows": "bigint",
    "missing_share": "double",
    "duplicate_rows": "bigint",
    "avg_price": "double",
    "median_price": "double",
    "price_std": "double",
    "min_price": "double",
    "max_price": "double",
    "unique_locations": "bigint",
    "lat_range": "double",
    "lon_range": "double",
}


def count_null_cells(columns: Sequence[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return F.expr(" + ".join(f"int({quoted(name)} IS NULL)" for name in columns))


def blank_predicates(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return a SQL predicate per column that matches nulls and empty strings."""
    types = dict(df.dtypes)
    return {
        name: (
            f"coalesce({quoted(name)}, '') = ''"
            if types[name] == "string"
            else f"{quoted(name)} IS NULL"
        )
        for name in columns
    }


def missing_value_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the row count and the count and share of null cells."""
    null_count = F.sum(count_null_cells(columns))
    return [
        F.count("*").alias("total_rows"),
        F.coalesce(null_count, F.lit(0)).alias("missing_cells"),
        F.try_divide(null_count, F.count("*") * len(columns)).alias("missing_share"),
    ]


def count_duplicates(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count total rows and duplicates on ``columns`` (excluding first occurrences) per group."""
    counts = df.groupBy(*by, *map(quoted, columns)).agg(F.count("*").alias("_copies"))
    return counts.groupBy(*by).agg(
        F.expr("coalesce(sum(_copies), 0) AS total_rows"),
        F.expr("coalesce(sum(_copies - 1), 0) AS duplicate_rows"),
    )


def price_statistics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the rent count, mean, exact median, sample standard deviation, min and max per group."""
    return describe(df, "price", by, {"median_price": 0.5}).selectExpr(
        *by,
        "value_count AS price_count",
        "mean_value AS avg_price",
        "median_price",
        "std_value AS price_std",
        "min_value AS min_price",
        "max_value AS max_price",
    )


def location_statistics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct location count (including nulls) and coordinate ranges per group."""
    locations = df.select(*by, "latitude", "longitude").distinct()
    return locations.groupBy(*by).agg(
        F.expr("count(*) AS unique_locations"),
        F.expr("max(latitude) - min(latitude) AS lat_range"),
        F.expr("max(longitude) - min(longitude) AS lon_range"),
    )


def profile_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return one data quality profile per labelled dataset, covering all of its columns.

    Empty datasets still get a row. Rent and location metrics require the corresponding columns.
    """
    spark = next(iter(datasets.values())).sparkSession
    by = ["data_type"]
    labelled_dfs = [
        df.withColumn("data_type", F.lit(label)) for label, df in datasets.items()
    ]
    combined = union_by_name(*labelled_dfs)

    metric_dfs = [
        create_local_df(
            spark, ({"data_type": label} for label in datasets), PROFILE_TYPES
        ),
        *(
            df.groupBy(*by).agg(*missing_value_aggregates(df.drop(*by).columns))
            for df in labelled_dfs
        ),
        count_duplicates(combined, combined.drop(*by).columns, by),
    ]
    if "price" in combined.columns:
        metric_dfs.append(price_statistics(combined, by))
    if location_dfs := [
        df for df in labelled_dfs if {"latitude", "longitude"} <= set(df.columns)
    ]:
        metric_dfs.append(location_statistics(union_by_name(*location_dfs), by))

    aggregates = [
        F.expr(f"max({name}) AS {name}") for name in PROFILE_TYPES if name not in by
    ]
    profiles = union_by_name(*metric_dfs).groupBy(*by).agg(*aggregates)
    return profiles.fillna(0, ["total_rows", "duplicate_rows", "unique_locations"])


def count_missing_by_column(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count and share of null or empty values per group and column ('*' for all)."""
    counts = {
        name: f"count_if({sql})" for name, sql in blank_predicates(df, columns).items()
    }

    def build_entry(name: str, count_sql: str, num_columns: int) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"{count_sql} AS missing_count"),
            F.expr(f"try_divide({count_sql}, {num_columns} * count(*)) AS share"),
        )

    entries = [build_entry(name, count_sql, 1) for name, count_sql in counts.items()]
    entries.append(build_entry(ALL_COLUMNS, " + ".join(counts.values()), len(columns)))
    per_group = df.groupBy(*by).agg(F.array(*entries).alias("entries"))
    return per_group.select(*by, F.inline("entries"))


def compare_missing_to_baseline(
    baseline: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``count_missing_by_column`` for ``current``, joined to the baseline's missing share."""
    baseline_shares = count_missing_by_column(baseline, columns).selectExpr(
        "column_name", "share AS baseline_share"
    )
    return (
        count_missing_by_column(current, columns, by)
        .join(F.broadcast(baseline_shares), "column_name")
        .selectExpr(
            *by,
            "column_name",
            "missing_count",
            "share AS current_share",
            "baseline_share",
        )
    )
