"""Row-level operations: cleaning, unions and deduplication by key."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairrent.functions.numbers import finite
from fairrent.schema import ARRIVAL_ORDER, PREDICTION_COLUMNS, quoted


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, so missing numbers have one representation."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return (
        df.withColumns({name: finite(name) for name in float_columns})
        if float_columns
        else df
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but evaluate the value once per row regardless of downstream use.

    Predicate pushdown inlines the definition of each column that a filter references. The optimizer
    cannot inline a generator's output, while filters on other columns still reach the scan.
    """
    computed = df.withColumn("_computed", value)
    return computed.withColumn(name, F.expr("explode(array(_computed))")).drop(
        "_computed"
    )


def align_to_schema(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Select the columns in ``types``, in order, adding any missing ones as typed nulls."""
    present = set(df.columns)
    return df.select(
        *(n if n in present else F.lit(None).cast(types[n]).alias(n) for n in types)
    )


def drop_predictions(df: DataFrame) -> DataFrame:
    """Drop the prediction columns, if present, so they never leak into training."""
    return df.drop(*PREDICTION_COLUMNS)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_distinct_rows(dfs: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns`` across all DataFrames. Nulls compare equal."""
    return union_by_name(*dfs).select(*columns).distinct()


def keep_last(
    df: DataFrame, keys: Sequence[str] = ("id",), order: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the last row in ``order`` (arrival order by default).

    Null is treated as a regular key. This is an aggregation, so a heavily skewed key is reduced
    to one row per task before the shuffle.
    """
    order = order or [name for name in ARRIVAL_ORDER if name in df.columns]
    if not order:
        raise ValueError(
            f"Rows need one of {', '.join(ARRIVAL_ORDER)} to tell which is last"
        )
    non_key_columns = ", ".join(quoted(name) for name in df.columns if name not in keys)
    last_row = F.expr(
        f"max_by(struct({non_key_columns}), struct({', '.join(order)})) AS _winner"
    )
    columns = [
        quoted(name) if name in keys else f"_winner.{quoted(name)}"
        for name in df.columns
    ]
    return df.groupBy(*keys).agg(last_row).selectExpr(*columns)


def with_overall_group(df: DataFrame, key: str = "batch_date") -> DataFrame:
    """Duplicate every row with a null ``key``, so grouping by it also yields a grand total.

    One all-null row is added so the total exists even for empty input; aggregate with
    functions that ignore nulls.
    """
    duplicated = df.withColumn(key, F.explode(F.array(key, F.lit(None))))
    return union_by_name(
        duplicated, df.sparkSession.range(0, 1, numPartitions=1).select()
    )
