"""Near-duplicate detection for embeddings, using product quantisation and an exact cosine rerank.

Identical vectors are deduplicated before the search. Each distinct vector is encoded in its
assigned inverted list (``home``) and probes the nearest lists. Lists are partitioned into tiles of
bounded size, where table lookups on the codes select candidates and double-precision cosine
similarity verifies them. Each tile emits link counts and spanning edges instead of all its pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from fairrent.functions.hashing import hash_to_uniform
from fairrent.llm.batches import Columns, derive_columns, map_tiles
from fairrent.llm.components import connected_components, merge_labels
from fairrent.llm.frames import prepare_lookup, deduplicate_by_id
from fairrent.llm.quantizer import Quantizer, batch_slices, l2_normalize
from fairrent.llm.ragged import (
    Ragged,
    matrix_from_bytes,
    matrix_to_bytes,
    lengths_to_offsets,
)
from fairrent.operators.rows import union_by_name
from fairrent.runtime import materialize, materialize_as_parquet

MATCH_SCHEMA = "id long, root long, links long"


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and index settings for the near-duplicate search.

    The index is fitted on at most ``sample_size`` vectors and has at most one inverted list per 16
    of them, so increase it as the table grows. Enough lists are probed to reach ``recall`` for
    pairs exactly at ``threshold``; recall is higher for more similar pairs. Codes use one byte per
    ``subspace`` dimensions. The tile sizes bound per-task memory and do not affect the result.
    """

    threshold: float = 0.9
    recall: float = 0.99
    sample_size: int = 65_536
    subspace: int = 8
    seed: int = 0
    tile_members: int = 4_096
    tile_queries: int = 8_192


def find_near_duplicate_vectors(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` (smallest connected id) and ``kept`` per ``vec_id``.

    Pairs below the threshold are never linked; pairs exactly at it may be. An ``embedding`` that is
    null, empty or zero, or contains a null or non-finite value, has no links, and vectors of
    different lengths are never linked. Rows are deduplicated by id, keeping the greatest vector.
    Rows with a null id are kept, with no links and a null component. Empty input returns no rows.
    """
    serialized_df, dtype = _serialize_vectors(vectors)
    grouped = serialized_df.where("dimension > 0").groupBy("vector", "dimension")
    distinct_df = materialize_as_parquet(
        grouped.agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
    )
    exact_matches = distinct_df.where("weight > 1").selectExpr(
        "id", "id root", "weight - 1 links"
    )
    near_matches = [
        _find_matches(
            distinct_df.where(F.col("dimension") == dimension),
            num_vectors,
            dtype,
            config,
        )
        for dimension, num_vectors in distinct_df.groupBy("dimension")
        .count()
        .where("count > 1")
        .collect()
    ]
    matches = materialize(union_by_name(exact_matches, *near_matches))

    representatives = (
        distinct_df.select(F.md5("vector").alias("digest"), "id")
        .join(matches.groupBy("id").agg(F.sum("links").alias("links")), "id")
        .join(connected_components(matches.select("id", "root")), "id", "left")
    )
    digests = serialized_df.select(
        "vec_id", F.expr("if(dimension > 0, md5(vector), NULL) AS digest")
    )
    return digests.join(prepare_lookup(representatives), "digest", "left").selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component, id, vec_id) AS component_id",
        "vec_id <=> coalesce(component, id, vec_id) AS kept",
    )


def measure_recall(
    vectors: DataFrame,
    result: DataFrame,
    is_query: Column,
    config: SearchConfig = SearchConfig(),
) -> float:
    """Return the fraction of the query vectors' true links in ``result``, or 1 if they have none.

    ``is_query`` is a predicate on ``vec_id``. The ground truth is computed by comparing those
    vectors with all others by brute force.
    """
    serialized_df, dtype = _serialize_vectors(vectors)
    valid_df = serialized_df.where("dimension > 0").withColumnRenamed(
        "dimension", "list"
    )

    def count_links(batch: pa.RecordBatch, tiles: list[slice]) -> Iterator[Columns]:
        for members, queries in _split_tiles(batch, tiles):
            member_vectors = _decode_unit_vectors(members["vector"], dtype)
            member_ids = members["vec_id"].to_numpy()
            for chunk in batch_slices(len(queries)):
                is_similar = (
                    _decode_unit_vectors(queries["vector"][chunk], dtype)
                    @ member_vectors.T
                    >= config.threshold
                )
                yield [
                    [
                        np.sum(
                            is_similar
                            & (
                                queries["vec_id"][chunk].to_numpy()[:, None]
                                != member_ids
                            )
                        )
                    ]
                ]

    tiled_df = _assign_tiles(valid_df, valid_df.where(is_query), config)
    true_links = map_tiles(tiled_df, ["list", "tile"], count_links, "links long").agg(
        F.sum("links")
    )
    true_links = true_links.first()[0]
    found_links = result.where(is_query).agg(F.sum("n_links")).first()[0]
    return found_links / true_links if true_links else 1.0


def _serialize_vectors(vectors: DataFrame) -> tuple[DataFrame, type]:
    """Return one serialized vector per id, and the dtype. Unlinkable rows get dimension 0."""
    is_float32 = (
        vectors.select("embedding").schema[0].dataType.elementType == FloatType()
    )
    dtype = np.float32 if is_float32 else np.float64

    def serialize_batch(embeddings: pa.Array) -> Columns:
        rows = Ragged.from_lists(embeddings)
        values = rows.values.astype(dtype)
        is_valid = (rows.sums(~np.isfinite(values)) == 0) & (rows.sums(values != 0) > 0)
        return Ragged(values, rows.offsets).to_bytes(), rows.lengths * is_valid

    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    df = deduplicate_by_id(df, "vec_id", "embedding")
    serialized_df = derive_columns(
        df, serialize_batch, "vector binary, dimension long", ["vec_id"], "embedding"
    )
    return (
        materialize_as_parquet(
            serialized_df.withColumn("dimension", F.expr("nvl2(vec_id, dimension, 0)"))
        ),
        dtype,
    )


def _decode_unit_vectors(vectors: pa.Array, dtype: type) -> np.ndarray:
    return l2_normalize(matrix_from_bytes(vectors, dtype))


def _find_matches(
    distinct_df: DataFrame, num_vectors: int, dtype: type, config: SearchConfig
) -> DataFrame:
    """Return ``MATCH_SCHEMA`` rows for ``num_vectors`` distinct vectors of the same dimension."""
    sample_key = hash_to_uniform(["id"], config.seed)
    sample_df = (
        distinct_df.where(sample_key * num_vectors < config.sample_size)
        .orderBy(sample_key)
        .limit(config.sample_size)
    )
    sample = _decode_unit_vectors(
        sample_df.select("vector").toArrow()["vector"].combine_chunks(), dtype
    )
    quantizer = Quantizer.fit(
        sample, num_vectors, config.threshold, config.recall, config.subspace
    )

    def index_vectors(vectors: pa.Array) -> Columns:
        unit_vectors = _decode_unit_vectors(vectors, dtype)
        home_lists = []
        probes = []
        probe_counts = []
        for chunk in batch_slices(len(unit_vectors)):
            assignments, probe_mask = quantizer.route(unit_vectors[chunk])
            home_lists.append(assignments)
            probes.append(np.nonzero(probe_mask)[1])
            probe_counts.append(probe_mask.sum(axis=1))
        home_lists, probes, probe_counts = map(
            np.concatenate, (home_lists, probes, probe_counts)
        )
        codes, errors = quantizer.encode(unit_vectors - quantizer.centres[home_lists])
        return (
            home_lists,
            matrix_to_bytes(codes),
            errors,
            Ragged(probes, lengths_to_offsets(probe_counts)).to_lists(),
        )

    def scan_tiles(batch: pa.RecordBatch, tiles: list[slice]) -> Iterator[Columns]:
        for members, queries in _split_tiles(batch, tiles):
            yield _scan_tile(members, queries, quantizer, dtype)

    schema = "home int, code binary, error float, probes array<int>"
    index_df = materialize_as_parquet(
        derive_columns(
            distinct_df, index_vectors, schema, ["id", "weight", "vector"], "vector"
        )
    )
    probes_df = index_df.select(
        "id", "weight", "vector", "home", F.explode("probes").alias("list")
    )
    tiled_df = _assign_tiles(
        index_df.withColumn("list", F.col("home")), probes_df, config
    )
    tile_matches = map_tiles(tiled_df, ["list", "tile"], scan_tiles, MATCH_SCHEMA)

    clique_members = index_df.where(F.col("home") >= len(quantizer.centroids))
    cliques = clique_members.groupBy("home").agg(
        F.min("id").alias("root"), F.expr("sum(weight) total")
    )
    clique_matches = clique_members.join(F.broadcast(cliques), "home")
    return union_by_name(
        tile_matches, clique_matches.selectExpr("id", "root", "total - weight AS links")
    )


def _assign_tiles(
    members: DataFrame, queries: DataFrame, config: SearchConfig
) -> DataFrame:
    """Assign rows to tiles so that each member-query pair of a list shares exactly one tile.

    The first column of both DataFrames is the id used for hash partitioning.
    """
    sides = {True: members, False: queries}
    combined_df = union_by_name(
        *(
            side.withColumn("is_member", F.lit(is_member))
            for is_member, side in sides.items()
        )
    )
    grid_sizes = combined_df.groupBy("list").agg(
        F.expr(f"ceil(count_if(is_member) / {config.tile_members}) AS height"),
        F.expr(f"ceil(count_if(NOT is_member) / {config.tile_queries}) AS width"),
    )
    row_tiles = "transform(sequence(0, width - 1), x -> pmod(draw, height) * width + x)"
    column_tiles = (
        "transform(sequence(0, height - 1), y -> y * width + pmod(draw, width))"
    )
    return (
        combined_df.join(
            prepare_lookup(grid_sizes.where("height > 0 AND width > 0")), "list"
        )
        .withColumn("draw", F.xxhash64(members.columns[0]))
        .selectExpr(
            *combined_df.columns,
            f"explode(if(is_member, {row_tiles}, {column_tiles})) AS tile",
        )
    )


def _split_tiles(
    batch: pa.RecordBatch, tiles: list[slice]
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield ``(members, queries)`` for each tile that contains both."""
    is_member = batch["is_member"].to_numpy(zero_copy_only=False)
    for tile in tiles:
        if is_member[tile].any() and not is_member[tile].all():
            yield batch[tile].filter(is_member[tile]), batch[tile].filter(
                ~is_member[tile]
            )


def _scan_tile(
    members: pa.RecordBatch, queries: pa.RecordBatch, quantizer: Quantizer, dtype: type
) -> Columns:
    """Return the matches in one tile as ``MATCH_SCHEMA`` columns.

    If two vectors probe each other's home list, the pair counts only in the larger id's list.
    """
    combined = pa.concat_batches([members, queries])
    num_members = len(members)
    ids = combined["id"].to_numpy()
    weights = combined["weight"].to_numpy()
    unit_vectors = _decode_unit_vectors(combined["vector"], dtype)
    centre = quantizer.centres[members["list"][0].as_py()]
    codes = matrix_from_bytes(members["code"], np.uint8)
    errors = members["error"].to_numpy()
    probes = Ragged.from_lists(members["probes"])
    reverse_probes = pd.Index(
        probes.values.astype(np.int64) * num_members + probes.owners()
    )
    home_lists = combined["home"].to_numpy().astype(np.int64)

    labels = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    for chunk in batch_slices(len(queries)):
        chunk_idx = np.arange(num_members, len(ids))[chunk]
        is_candidate = quantizer.shortlist(
            unit_vectors[chunk_idx] - centre, codes, errors
        )
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        is_similar = (
            unit_vectors[rows] @ unit_vectors[chunk_idx[columns]].T
            >= quantizer.threshold
        )
        row_idx, column_idx = np.nonzero(
            is_similar & is_candidate[np.ix_(rows, columns)]
        )
        member_idx = rows[row_idx]
        query_idx = chunk_idx[columns[column_idx]]
        is_one_way = (
            reverse_probes.get_indexer(home_lists[query_idx] * num_members + member_idx)
            < 0
        )
        should_count = is_one_way | (ids[query_idx] < ids[member_idx])
        member_idx = member_idx[should_count]
        query_idx = query_idx[should_count]
        np.add.at(link_counts, member_idx, weights[query_idx])
        np.add.at(link_counts, query_idx, weights[member_idx])
        labels = merge_labels(labels, member_idx, query_idx)
    return (
        ids[link_counts > 0],
        ids[labels][link_counts > 0],
        link_counts[link_counts > 0],
    )
