"""Label encoding for categorical features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairrent.operators.ordering import with_row_number
from fairrent.runtime import MAX_BROADCAST_ROWS, create_local_df
from fairrent.schema import CATEGORICAL_FEATURES

CODE_TYPES = {"column_name": "string", "label": "string", "code": "int"}


def distinct_labels(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Return the distinct non-null labels as (column_name, label), skipping missing columns."""
    present = [name for name in columns if name in df.columns]
    return df.unpivot([], present, "column_name", "label").dropna().distinct()


def fit_label_codes(
    df: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Index each column's labels from 0 in code point order, as (column_name, label, code)."""
    numbered = with_row_number(
        distinct_labels(df, columns), "place", ["label"], ["column_name"]
    )
    return numbered.selectExpr("column_name", "label", "int(place - 1) AS code")


def build_label_codes(
    spark: SparkSession, labels: Mapping[str, Sequence[str | None]]
) -> DataFrame:
    """Build a lookup table that maps each label to its first index in its column's list."""
    first_indices = {}
    for name, column_labels in labels.items():
        for index, label in enumerate(column_labels):
            first_indices.setdefault((name, label), index)
    records = [
        dict(zip(CODE_TYPES, (*key, index))) for key, index in first_indices.items()
    ]
    codes = create_local_df(spark, records, CODE_TYPES)
    return F.broadcast(codes) if len(records) <= MAX_BROADCAST_ROWS else codes


def encode_labels(
    df: DataFrame, codes: DataFrame, columns: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Add ``<column>_code`` for each column. Null and unseen labels get 0, like the first label.

    ``codes`` is joined once per column, so pass it through ``broadcast_if_small`` first.
    """
    for name in (name for name in columns if name in df.columns):
        column_codes = codes.where(F.col("column_name") == name).selectExpr(
            "label AS _label", f"code AS {name}_code"
        )
        df = df.join(column_codes, F.col(name) == F.col("_label"), "left").drop(
            "_label"
        )
        df = df.withColumn(f"{name}_code", F.coalesce(f"{name}_code", F.lit(0)))
    return df
