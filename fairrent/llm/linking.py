"""Link similar members within groups of any size without materializing candidate pairs.

A group that fits in one block is searched in a single task. A larger group is hash-partitioned into
blocks, with its first member replicated to each. Members connected to it within their block form
the group's core and need no comparison with the rest of the core, so a huge group of near
duplicates takes linear time. The remaining members are then compared with all members, one pair of
blocks at a time, so no link is missed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fairrent.llm.batches import Columns, map_tiles
from fairrent.llm.frames import prepare_lookup
from fairrent.runtime import materialize

# Takes a tile's payloads and returns a predicate: (index, candidate indices) -> similarity mask.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def link_within_groups(
    members: DataFrame, payloads: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return (``id``, ``root``) edges with the same connectivity as all similar within-group pairs.

    ``members`` has distinct (``group``, ``id``) rows with a ``weight``, and ``payloads`` has one
    ``payload`` per ``id``. A task holds a total weight of about twice ``block_weight`` at a time.
    """
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("id").alias("first"),
        F.ceil(F.sum("weight") / block_weight).alias("blocks"),
    )
    blocks_expr = (
        "if(id = first, sequence(0, blocks - 1), array(pmod(xxhash64(id), blocks)))"
    )
    assignments = members.join(
        prepare_lookup(groups.where("size > 1").drop("size")), "group"
    ).selectExpr(
        "group",
        f"explode({blocks_expr}) AS tile",
        "id",
        "weight",
        "first",
        "blocks > 1 AS is_split",
    )
    within_block = materialize(
        _search_tiles(assignments, payloads, matcher).where("is_split OR id != root")
    )
    edges = within_block.select("id", "root")

    split_members = within_block.where("is_split").selectExpr(
        "group", "id", "weight", "root = first AS in_core"
    )
    if split_members.where("NOT in_core").isEmpty():
        return edges
    cross_block = _search_tiles(
        _assign_block_pairs(split_members, block_weight), payloads, matcher
    )
    return edges.union(cross_block.select("id", "root"))


def _assign_block_pairs(split_members: DataFrame, block_weight: int) -> DataFrame:
    """Assign members to one tile per pair of blocks in their group, skipping core-core pairs."""
    block_counts = split_members.groupBy("group").agg(
        F.expr(f"ceil(sum(if(in_core, 0, weight)) / {block_weight}) AS loose"),
        F.expr(f"ceil(sum(if(in_core, weight, 0)) / {block_weight}) AS core"),
    )
    tile_expr = "least(block, other) * (loose + core) + greatest(block, other) AS tile"
    return (
        split_members.distinct()
        .join(prepare_lookup(block_counts.where("loose > 0")), "group")
        .withColumn("draw", F.xxhash64("id"))
        .withColumn(
            "block", F.expr("if(in_core, loose + pmod(draw, core), pmod(draw, loose))")
        )
        .withColumn(
            "other", F.expr("explode(sequence(0, loose + if(in_core, 0, core) - 1))")
        )
        .selectExpr("group", tile_expr, "id")
    )


def _search_tiles(
    assignments: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Add ``root``, the minimum id in each member's connected component within its tile."""

    def assign_roots(batch: pa.RecordBatch, tiles: list[slice]) -> Iterator[Columns]:
        roots = batch["id"].to_numpy().copy()
        batch_payloads = batch["payload"]
        for tile in tiles:
            ids = roots[tile]
            for cluster in _find_clusters(len(ids), matcher(batch_payloads[tile])):
                ids[cluster] = ids[cluster].min()
        yield *batch.columns[:-1], roots

    with_payloads = payloads.join(prepare_lookup(assignments), "id").select(
        *assignments.columns, "payload"
    )
    schema = StructType([*assignments.schema, StructField("root", LongType())])
    return map_tiles(with_payloads, ["group", "tile"], assign_roots, schema)


def _find_clusters(
    size: int, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[list[int]]:
    """Yield clusters by breadth-first search, comparing each member only with unvisited ones."""
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        cluster, unvisited = [unvisited[0]], unvisited[1:]
        for member in cluster:
            is_match = is_similar(member, unvisited)
            cluster.extend(unvisited[is_match])
            unvisited = unvisited[~is_match]
            if not len(unvisited):
                break
        yield cluster
