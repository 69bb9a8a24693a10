"""Connected components of a graph represented as a DataFrame of edges."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairrent.llm.batches import Batches, Columns, map_batches
from fairrent.llm.frames import prepare_lookup
from fairrent.runtime import materialize

LINKS_PER_TASK = 500_000


def connected_components(
    df: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each ``id`` with the smallest reachable id as its ``component``, omitting the roots.

    ``df`` is an edge list with two integer columns; order does not matter and duplicates are
    allowed. Each partition is first contracted locally. Components that span partitions are merged
    by hooking and pointer jumping (Liu and Tarjan, 2019), which takes few iterations even for long
    chains and never adds edges. Every iteration is checkpointed.
    """
    edges_df = materialize(_normalize_edges(df))
    num_partitions = math.ceil(edges_df.count() / edges_per_task) or 1
    contracted_df = map_batches(
        edges_df.repartition(num_partitions),
        _contract_partition,
        "id long, parent long",
    )
    edges_df = materialize(_normalize_edges(contracted_df))
    while not _is_star_forest(edges_df):
        edges_df = materialize(_hook_and_jump(edges_df))
    return edges_df.toDF("id", "component")


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left`` and ``right`` indices pairwise, labelling components by minimum index."""
    while (unmerged := labels[left] != labels[right]).any():
        left, right = left[unmerged], right[unmerged]
        endpoint_labels = labels[left], labels[right]
        np.minimum.at(
            labels, np.maximum(*endpoint_labels), np.minimum(*endpoint_labels)
        )
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def _normalize_edges(df: DataFrame) -> DataFrame:
    edges_df = df.toDF("a", "b").where("a != b")
    return edges_df.selectExpr(
        "greatest(a, b) AS id", "least(a, b) AS parent"
    ).distinct()


def _contract_partition(batches: Batches) -> Iterator[Columns]:
    if all_batches := list(batches):
        edges = pa.concat_batches(all_batches)
        ids, endpoint_indices = np.unique(
            [edges["id"], edges["parent"]], return_inverse=True
        )
        yield ids, ids[
            merge_labels(np.arange(len(ids)), *endpoint_indices.reshape(2, -1))
        ]


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check that no id has multiple parents or is both a child and a parent."""
    roles_df = edges_df.selectExpr(
        "stack(2, id, 1, 0, parent, 0, 1) AS (id, is_child, is_parent)"
    )
    role_counts_df = roles_df.groupBy("id").agg(
        F.expr("sum(is_child) + max(is_parent) AS roles")
    )
    return role_counts_df.where("roles > 1").isEmpty()


def _hook_and_jump(edges_df: DataFrame) -> DataFrame:
    """Run one iteration of hooking and pointer jumping.

    Each id's edge to its minimum parent is redirected to the grandparent, and its other edges are
    reassigned to that minimum parent.
    """
    min_parents_df = prepare_lookup(edges_df.groupBy("id").agg(F.min("parent")))
    joined_df = edges_df.join(min_parents_df.toDF("id", "least"), "id")
    joined_df = joined_df.join(
        min_parents_df.toDF("parent", "grandparent"), "parent", "left"
    )
    relinked_df = joined_df.selectExpr(
        "if(parent = least, id, least)", "coalesce(grandparent, parent)"
    )
    return _normalize_edges(relinked_df)
