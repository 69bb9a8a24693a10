"""Regression trees, their serialization, and ensemble prediction as a Spark column."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from fairrent.schema import FEATURES


class Split(NamedTuple):
    """An internal node. Values below the threshold go left, as do nulls if ``missing_left``."""

    feature: str
    threshold: float
    missing_left: bool
    left: "Tree"
    right: "Tree"


Tree = Split | float


def from_nodes(nodes: Mapping[int, Mapping[str, Any]], node_no: int = 1) -> Tree:
    """Deserialize a tree from node records, where node n has children 2n and 2n + 1.

    An absent node becomes a leaf with value 0, and an unknown feature is treated as missing.
    """
    node = nodes.get(node_no)
    if node is None:
        return 0.0
    if node["feature"] == "leaf":
        return node["amount"]
    left = from_nodes(nodes, 2 * node_no)
    right = from_nodes(nodes, 2 * node_no + 1)
    if node["feature"] not in FEATURES:
        return left if node["missing_left"] else right
    threshold = -math.inf if math.isnan(node["amount"]) else node["amount"]
    return Split(node["feature"], threshold, node["missing_left"], left, right)


def to_nodes(tree: Tree, node_no: int = 1) -> Iterator[dict[str, Any]]:
    """Serialize a tree to node records; the inverse of ``from_nodes``."""
    if not isinstance(tree, Split):
        yield {
            "node_no": node_no,
            "feature": "leaf",
            "amount": tree,
            "missing_left": False,
        }
        return
    yield {
        "node_no": node_no,
        "feature": tree.feature,
        "amount": tree.threshold,
        "missing_left": tree.missing_left,
    }
    yield from to_nodes(tree.left, 2 * node_no)
    yield from to_nodes(tree.right, 2 * node_no + 1)


def leaf_sum(
    spark: SparkSession, trees: Sequence[Tree], base_score: float
) -> Callable[..., Column]:
    """Build a UDF over the eight nullable features that adds each tree's output to ``base_score``.

    The trees are broadcast and traversed level by level over Arrow batches. Expressing a thousand
    trees as conditionals would make the query plan too large to compile.
    """
    broadcast_trees = spark.sparkContext.broadcast([_to_arrays(tree) for tree in trees])

    @F.arrow_udf("double")
    def walk_trees(*inputs: pa.Array) -> pa.Array:
        features = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in inputs]
        )
        # Missing values are NaN in the first copy (always left), inf in the second (always right).
        flat_features = np.hstack(
            [features, np.nan_to_num(features, nan=np.inf)]
        ).ravel()
        row_offsets = np.arange(0, flat_features.size, 2 * len(inputs))
        predictions = np.full(len(features), base_score, dtype=np.float64)
        for (
            depth,
            slots,
            thresholds,
            left_children,
            leaf_values,
        ) in broadcast_trees.value:
            node = 0
            for _ in range(depth):
                values = flat_features.take(row_offsets + slots.take(node))
                node = left_children.take(node) + (values >= thresholds.take(node))
            predictions += leaf_values.take(node)
        return pa.array(predictions)

    return walk_trees


def _to_arrays(tree: Tree) -> tuple:
    """Flatten a tree breadth-first, returning its depth and its nodes as parallel arrays.

    A right child directly follows its left sibling, and a leaf points to itself. Splits that send
    missing values right index into the second half of the feature row.
    """
    queue, nodes = [(tree, 0)], []
    for index, (node, depth) in enumerate(queue):
        if isinstance(node, Split):
            slot = FEATURES.index(node.feature) + (
                0 if node.missing_left else len(FEATURES)
            )
            nodes.append((slot, node.threshold, len(queue), 0.0))
            queue += [(node.left, depth + 1), (node.right, depth + 1)]
        else:
            nodes.append((0, math.nan, index, node))
    return (queue[-1][1], *map(np.array, zip(*nodes)))
