"""Fitting the rent model with MLlib's gradient-boosted trees."""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairrent.functions.numbers import finite
from fairrent.model.scoring import RentModel, feature_value
from fairrent.model.trees import Split, Tree
from fairrent.operators.encoding import encode_labels, fit_label_codes
from fairrent.operators.sampling import SEED
from fairrent.operators.stations import StationIndex
from fairrent.runtime import (
    broadcast_if_small,
    materialize,
    run_concurrently,
    new_scratch_path,
)
from fairrent.schema import FEATURES, CATEGORICAL_FEATURES

FINAL_TREES = 1000
SPLIT_CANDIDATES = 64

# MLlib trees don't support missing values. Each numeric feature appears twice, imputed with a very
# low and a very high sentinel, so every split can still learn a direction for missing values.
_MISSING_SENTINEL = 1e300
_FEATURE_SLOTS = [(name, -_MISSING_SENTINEL) for name in FEATURES] + [
    (name, _MISSING_SENTINEL) for name in FEATURES if name not in CATEGORICAL_FEATURES
]


@dataclass(frozen=True)
class Hyperparameters:
    """Tunable boosting parameters.

    Rows have unit weight, so ``min_child_weight`` is the minimum number of rows per leaf.
    """

    learning_rate: float = 0.3
    max_depth: int = 5
    min_child_weight: float = 1.0
    min_split_gain: float = 0.0
    subsample: float = 1.0


def build_feature_table(
    listings: DataFrame, stations: StationIndex, *keep: str
) -> DataFrame:
    """Select the ``keep`` columns, eight features and target. The station is always recomputed."""
    return stations.tag(listings).select(*keep, *FEATURES, "price")


def priced(df: DataFrame) -> DataFrame:
    """Filter to rows with a finite price, as required for training and evaluation."""
    return df.where(finite("price").isNotNull())


class ModelTrainer:
    """Fits any number of models on one training set, which is encoded and materialized once.

    ``train_df`` needs the eight features and a price. Materialize it first, since it is scanned
    three times.
    """

    def __init__(self, train_df: DataFrame, seed: int = SEED):
        self._spark = train_df.sparkSession
        self._seed = seed
        (self.size, self.mean_price), self.codes = run_concurrently(
            self._spark,
            train_df.agg(F.count("*"), F.avg("price")).first,
            lambda: broadcast_if_small(fit_label_codes(train_df)),
        )
        self._vectors = materialize(self.vectors(train_df))

    def vectors(self, df: DataFrame) -> DataFrame:
        """Assemble MLlib feature vectors. The label is the price minus the training mean."""
        slots = [
            F.coalesce(feature_value(name), F.lit(sentinel))
            for name, sentinel in _FEATURE_SLOTS
        ]
        return encode_labels(df, self.codes).select(
            array_to_vector(F.array(*slots)).alias("features"),
            (F.col("price") - self.mean_price).alias("label"),
        )

    def boost(self, params: Hyperparameters, trees: int) -> GBTRegressionModel:
        """Train a GBT model with squared-error loss. Only split statistics leave the executors."""
        if not self.size:
            raise ValueError("There is no listing with a price to learn from")
        return GBTRegressor(
            lossType="squared",
            maxIter=trees,
            # MLlib fits every tree after the first to twice the residual.
            stepSize=params.learning_rate / 2,
            maxDepth=params.max_depth,
            minInstancesPerNode=math.ceil(params.min_child_weight),
            minInfoGain=params.min_split_gain,
            subsamplingRate=params.subsample,
            maxBins=SPLIT_CANDIDATES,
            seed=self._seed,
        ).fit(self._vectors)

    def fit(
        self, params: Hyperparameters = Hyperparameters(), trees: int = FINAL_TREES
    ) -> RentModel:
        """Train a GBT model and convert it to a ``RentModel`` for the registry and scoring jobs."""
        model = self.boost(params, trees)
        model_path = new_scratch_path(self._spark, "boosted")
        model.save(model_path)
        nodes_df = self._spark.read.parquet(f"{model_path}/data").selectExpr(
            "treeID", "nodeData.*", "nodeData.split.*"
        )
        nodes = defaultdict(dict)
        for node in nodes_df.drop("split", "impurityStats").toArrow().to_pylist():
            nodes[node["treeID"]][node["id"]] = node
        ensemble = [
            _convert_mllib_tree(nodes[i], weight)
            for i, weight in enumerate(model.treeWeights)
        ]
        return RentModel(self.mean_price, self.codes, ensemble)


def _convert_mllib_tree(
    nodes: Mapping[int, Mapping[str, Any]], weight: float, node_id: int = 0
) -> Tree:
    """Build a tree from the node table of a saved MLlib model."""
    node = nodes[node_id]
    if node["leftChild"] < 0:
        return weight * node["prediction"]
    (feature, sentinel), [threshold] = (
        _FEATURE_SLOTS[node["featureIndex"]],
        node["leftCategoriesOrThreshold"],
    )
    left, right = (
        _convert_mllib_tree(nodes, weight, node[side])
        for side in ("leftChild", "rightChild")
    )
    return Split(
        feature, math.nextafter(threshold, math.inf), sentinel <= threshold, left, right
    )
