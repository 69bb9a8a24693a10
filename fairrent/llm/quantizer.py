"""An inverted-file index with product-quantised residuals (Jégou et al., 2011), for unit vectors.

In addition to the regular inverted lists, the index may have *cliques*: balls around dense regions,
with a radius of half the threshold angle. By the triangle inequality, all vectors in a clique match
each other, so a large cluster of near-duplicates needs no pairwise comparisons.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

CODEWORDS = 256
CODEBOOK_SAMPLE = 40 * CODEWORDS
SAMPLE_PER_LIST = 16
TRIAL_VECTORS = 2_000
CLIQUE_SAMPLE = 100
ROW_BATCH_SIZE = 256
# Margin for float32 rounding error in distances, always applied so that no pair is missed.
TOLERANCE = 1e-3


@dataclass(frozen=True)
class Quantizer:
    """An IVF-PQ quantizer with list centroids, clique centres and one codebook per subspace."""

    threshold: float
    centroids: np.ndarray
    cliques: np.ndarray
    codebooks: list[np.ndarray]
    probes: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_vectors: int,
        threshold: float,
        recall: float,
        subspace: int,
    ) -> Self:
        """Train an index for ``num_vectors`` vectors from a randomly ordered sample of them."""
        cliques = _find_dense_regions(sample, math.cos(math.acos(threshold) / 2))
        train_vectors = sample[(sample @ cliques.T < threshold).all(axis=1)]
        train_vectors = (train_vectors if len(train_vectors) else sample).astype(
            np.float32
        )
        num_lists = max(
            1, min(math.isqrt(num_vectors), len(train_vectors) // SAMPLE_PER_LIST)
        )
        centroids = _k_means(train_vectors, num_lists)
        residuals = train_vectors[:CODEBOOK_SAMPLE]
        residuals = residuals - centroids[_find_nearest_centres(residuals, centroids)]
        parts = np.array_split(residuals, math.ceil(sample.shape[1] / subspace), axis=1)
        codebooks = [_k_means(part, CODEWORDS) for part in parts]
        probes = _sufficient_probes(
            train_vectors[:TRIAL_VECTORS], centroids, threshold, recall
        )
        return cls(threshold, centroids, cliques, codebooks, probes)

    @property
    def centres(self) -> np.ndarray:
        """The centres of all inverted lists, with the cliques last."""
        return np.vstack([self.centroids, self.cliques], dtype=np.float32)

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned list and a boolean mask of the lists it must probe.

        A vector probes every other clique that could contain a match. This finds all matches for
        clique members, so they do not probe any regular list themselves.
        """
        distances = _distances(vectors, self.centroids)
        list_ids = distances.argmin(axis=1)
        rows = np.arange(len(vectors))
        cutoff = np.partition(distances, self.probes - 1, axis=1)[:, [self.probes - 1]]
        angles = np.arccos(np.clip(vectors @ self.cliques.T, -1, 1))
        radius = math.acos(self.threshold) / 2
        probe_mask = np.hstack([distances <= cutoff, angles <= 3 * radius + TOLERANCE])
        if (clique_rows := rows[(angles <= radius - TOLERANCE).any(axis=1)]).size:
            list_ids[clique_rows] = len(self.centroids) + angles[clique_rows].argmin(
                axis=1
            )
            probe_mask[clique_rows, : len(self.centroids)] = False
            probe_mask[clique_rows, list_ids[clique_rows]] = False
        return list_ids, probe_mask

    def encode(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's PQ code (one byte per subspace) and quantisation error norm."""
        parts = zip(self._split(residuals), self.codebooks)
        codes = [_find_nearest_centres(part, codebook) for part, codebook in parts]
        decoded = np.hstack(
            [codebook[code] for code, codebook in zip(codes, self.codebooks)]
        )
        return np.column_stack(codes).astype(np.uint8), np.linalg.norm(
            residuals - decoded, axis=1
        )

    def shortlist(
        self, residuals: np.ndarray, codes: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        """Return a (member, query) mask of candidate pairs, using only distance table lookups.

        A member's true distance differs from its approximate distance by at most its quantisation
        error, so there are no false negatives.
        """
        distances = np.zeros((len(codes), len(residuals)), np.float32)
        for part, codebook, code in zip(
            self._split(residuals), self.codebooks, codes.T
        ):
            table = _distances(codebook, part) + np.square(codebook).sum(
                axis=1, keepdims=True
            )
            distances += table[code]
        max_distance = math.sqrt(2 - 2 * self.threshold) + errors
        return distances <= (np.square(max_distance) + TOLERANCE)[:, None]

    def _split(self, residuals: np.ndarray) -> list[np.ndarray]:
        return np.array_split(residuals.astype(np.float32), len(self.codebooks), axis=1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero vectors to unit length in float64, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def batch_slices(size: int) -> list[slice]:
    """Return slices that batch ``size`` rows to keep intermediate matrices small."""
    return [
        slice(start, start + ROW_BATCH_SIZE) for start in range(0, size, ROW_BATCH_SIZE)
    ]


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared point-to-centre distances, omitting each point's squared norm."""
    distances = points @ (-2 * centres.T)
    distances += np.square(centres).sum(axis=1)
    return distances


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    batches = batch_slices(len(points))
    return np.concatenate(
        [_distances(points[batch], centres).argmin(axis=1) for batch in batches]
    )


def _k_means(points: np.ndarray, num_clusters: int, iterations: int = 8) -> np.ndarray:
    centres = points[:num_clusters].copy()
    for _ in range(iterations):
        nearest = _find_nearest_centres(points, centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.column_stack(
            [np.bincount(nearest, column, len(centres)) for column in points.T]
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _find_dense_regions(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the centres of distinct balls with at least ``CLIQUE_SAMPLE`` sample points each."""
    points = sample.astype(np.float32)
    unassigned = np.ones(len(points), bool)
    centres = []
    for batch in batch_slices(min(len(points), TRIAL_VECTORS)):
        for neighbours in points[batch] @ points.T >= min_cosine:
            if np.count_nonzero(neighbours & unassigned) >= CLIQUE_SAMPLE:
                centres.append(
                    l2_normalize(
                        sample[neighbours & unassigned].mean(axis=0, keepdims=True)
                    )[0]
                )
                unassigned &= ~neighbours & (sample @ centres[-1] < min_cosine)
    return np.reshape(centres, (-1, sample.shape[1]))


def _sufficient_probes(
    points: np.ndarray, centroids: np.ndarray, threshold: float, recall: float
) -> int:
    """Estimate the minimum probe count that achieves ``recall`` for pairs exactly at the threshold.

    Each point is paired with a synthetic neighbour at that cosine similarity, in a direction
    sampled from the data distribution.
    """
    points = np.resize(points, (TRIAL_VECTORS, points.shape[1]))
    rng = np.random.default_rng(0)
    tangents = rng.permutation(points) - rng.permutation(points)
    tangents -= points * np.sum(tangents * points, axis=1, keepdims=True)
    tangents /= np.maximum(np.linalg.norm(tangents, axis=1, keepdims=True), TOLERANCE)
    neighbours = threshold * points + math.sqrt(1 - threshold**2) * tangents

    def count_probes(query_dists: np.ndarray, target_dists: np.ndarray) -> np.ndarray:
        cutoff = np.take_along_axis(
            query_dists, target_dists.argmin(axis=1, keepdims=True), axis=1
        )
        return np.count_nonzero(query_dists <= cutoff, axis=1)

    point_dists = _distances(points, centroids)
    neighbour_dists = _distances(neighbours, centroids)
    min_probes = np.minimum(
        count_probes(point_dists, neighbour_dists),
        count_probes(neighbour_dists, point_dists),
    )
    return int(np.quantile(min_probes, recall, method="higher"))
