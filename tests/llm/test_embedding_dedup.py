from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fairrent.llm.embedding_dedup import (
    SearchConfig,
    measure_recall,
    find_near_duplicate_vectors,
)
from fairrent.llm.quantizer import Quantizer, l2_normalize
from fairrent.runtime import create_local_df, materialize
from tests.llm.corpus import reference_connected_components
from tests.support import column


def rotate_vectors(rng, vectors, cosine):
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def table(spark, vectors):
    columns = {"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def exact_adjacency_matrix(vectors):
    unit_vectors = l2_normalize(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


@pytest.fixture(scope="module")
def vectors():
    """Pairs on both sides of the threshold, duplicates, and two adjacent clusters with outliers."""
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(1200, 32)))
    cluster = np.repeat(base[:1], 600, axis=0)
    second_cluster = np.repeat(rotate_vectors(rng, base[:1], 0.91), 200, axis=0)
    parts = [
        base,
        rotate_vectors(rng, base[:400], 0.901),
        rotate_vectors(rng, base[400:600], 0.899),
    ]
    parts += [
        rotate_vectors(rng, cluster, 0.99),
        rotate_vectors(rng, cluster[:60], 0.92),
        cluster[:50],
        base[5:9],
    ]
    return rng.permutation(
        np.vstack([*parts, rotate_vectors(rng, second_cluster, 0.99)]).astype("f4") * 3
    )


def test_result_is_exact_when_all_lists_are_probed(spark, vectors, monkeypatch):
    monkeypatch.setattr(
        "fairrent.llm.quantizer._sufficient_probes", lambda _, c, *args: len(c)
    )
    config = SearchConfig(sample_size=2000, tile_members=200, tile_queries=900)
    result = (
        find_near_duplicate_vectors(table(spark, vectors), config)
        .orderBy("vec_id")
        .toArrow()
    )
    adjacency = exact_adjacency_matrix(vectors)
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert result["n_links"].to_pylist() == adjacency.sum(axis=1).tolist()
    assert result["component_id"].to_pylist() == list(components.values())
    assert result["kept"].to_pylist() == [
        vec_id == min_id for vec_id, min_id in components.items()
    ]


def test_calibrated_probes_find_pairs_at_threshold(spark, vectors):
    result = materialize(find_near_duplicate_vectors(table(spark, vectors)))
    degrees = np.array(column(result.orderBy("vec_id"), "n_links"))
    exact_degrees = exact_adjacency_matrix(vectors).sum(axis=1)
    assert (degrees <= exact_degrees).all() and degrees[
        exact_degrees == 1
    ].mean() > 0.96
    recall = measure_recall(table(spark, vectors), result, F.col("vec_id") % 20 == 0)
    assert recall == pytest.approx(degrees[::20].sum() / exact_degrees[::20].sum())


def test_quantizer_prunes_most_pairs_and_skips_search_within_dense_clusters(vectors):
    unit_vectors = l2_normalize(vectors)
    quantizer = Quantizer.fit(
        unit_vectors, len(unit_vectors), threshold=0.9, recall=0.99, subspace=8
    )
    list_ids, probe_mask = quantizer.route(unit_vectors)
    assert quantizer.probes < len(quantizer.centroids) / 3
    largest_list = np.bincount(list_ids).argmax()
    assert (
        np.sum(list_ids == largest_list) > 640
        and not probe_mask[list_ids == largest_list, largest_list].any()
    )

    member_mask = list_ids == 3
    residuals = unit_vectors - quantizer.centres[3]
    candidates = quantizer.shortlist(
        residuals, *quantizer.encode(residuals[member_mask])
    )
    assert (
        candidates[exact_adjacency_matrix(vectors)[member_mask]].all()
        and candidates.mean() < 0.05
    )


def test_handles_edge_case_vectors(spark):
    cases = [
        (1, [1.0, 0.0], (3, 1, True)),
        (1, [1.0, 0.0], (3, 1, True)),
        (2, [1e300, 1e299], (3, 1, False)),
        (3, [1e-300, -0.0], (3, 1, False)),
        (4, [0.0, 1.0], (3, 1, False)),
        (4, [1.0, 0.0], (3, 1, False)),
        (5, [1.0, 0.0, 0.0], (0, 5, True)),
        (6, [2.0], (1, 6, True)),
        (7, [3.0], (1, 6, False)),
        (None, [1.0, 0.0], (0, None, True)),
    ]
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 0.0]] * 2
    cases += [
        (n, vector, (0, n, True)) for n, vector in enumerate(invalid_vectors, start=10)
    ]
    schema = {
        "vec_id": "long",
        "embedding": "array<double>",
        "kept": "string",
        "vector": "string",
    }
    df = create_local_df(
        spark, [{"vec_id": n, "embedding": v} for n, v, _ in cases], schema
    )
    result = find_near_duplicate_vectors(df).collect()
    assert sorted(result, key=str) == sorted(set(result), key=str)
    assert {row[0]: row[1:] for row in result} == {
        n: expected for n, _, expected in cases
    }
    assert find_near_duplicate_vectors(df.limit(0)).isEmpty()
