"""The fitted rent model and listing scoring."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairrent.functions.numbers import finite
from fairrent.model.trees import Tree, leaf_sum
from fairrent.operators.encoding import encode_labels
from fairrent.operators.rows import with_column_evaluated_once
from fairrent.operators.stations import StationIndex
from fairrent.schema import FEATURES, CATEGORICAL_FEATURES

_CODE_COLUMNS = {name: f"{name}_code" for name in CATEGORICAL_FEATURES}


def feature_value(name: str) -> Column:
    """Return a feature of label-encoded rows as a double: a label code, finite number or null."""
    return (
        F.col(_CODE_COLUMNS[name]).cast("double")
        if name in _CODE_COLUMNS
        else finite(name)
    )


@dataclass(frozen=True)
class RentModel:
    """A boosted tree ensemble and its label encoding table, ``codes``, which can be any size.

    ``version`` and ``run_id`` are assigned when the model is published.
    """

    base_score: float
    codes: DataFrame = field(compare=False)
    trees: Sequence[Tree]
    version: int | None = None
    run_id: str | None = None

    @cached_property
    def _leaf_sum(self) -> Callable[..., Column]:
        return leaf_sum(self.codes.sparkSession, self.trees, self.base_score)

    def predict(self, df: DataFrame, name: str = "price_preds") -> DataFrame:
        """Add a prediction column to a DataFrame with the eight features. No rows are dropped."""
        prediction = self._leaf_sum(*map(feature_value, FEATURES))
        predicted_df = with_column_evaluated_once(
            encode_labels(df, self.codes), name, prediction
        )
        return predicted_df.drop(*_CODE_COLUMNS.values())

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``price_preds`` and ``price_diff``, the asking price minus the prediction.

        ``price_diff`` is null if the price is null or non-finite, or the column is absent.
        """
        asking_price = finite("price") if "price" in df.columns else F.lit(None)
        return self.predict(df).withColumn(
            "price_diff", asking_price - F.col("price_preds")
        )


@dataclass(frozen=True)
class Scorer:
    """Scores raw listings using a station index and a model."""

    stations: StationIndex
    model: RentModel

    def __call__(self, listings: DataFrame) -> DataFrame:
        """Add ``station``, ``price_preds`` and ``price_diff``."""
        return self.model.score(self.stations.tag(listings))
