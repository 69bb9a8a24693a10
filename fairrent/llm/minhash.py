"""Near-duplicate detection with b-bit MinHash (Li and König, 2010), verified on full shingle sets.

1. Deduplicate documents with identical shingle sets, using the minimum id as the representative.
2. Assign candidates to LSH buckets by banding the MinHash values.
3. Estimate similarity within buckets from popcounts over the packed low bits, corrected for chance
   collisions. Documents connected by plausible estimates form a candidate cluster.
4. Fetch texts only for candidate clusters, and link pairs whose exact Jaccard similarity meets the
   threshold.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairrent.llm.batches import Columns, derive_columns
from fairrent.llm.components import connected_components
from fairrent.llm.frames import prepare_lookup, deduplicate_by_id
from fairrent.llm.linking import link_within_groups
from fairrent.llm.ragged import (
    Ragged,
    matrix_from_bytes,
    matrix_to_bytes,
    lengths_to_offsets,
)
from fairrent.llm.words import GOLDEN_GAMMA, hash_strings, mix64, split_words
from fairrent.runtime import materialize_as_parquet

SKETCH_SCHEMA = "n_shingles long, digest binary, signature binary, buckets array<long>"
SHINGLE_BATCH_SIZE = 512
# Fixed per-document overhead, added to the shingle count when sizing blocks.
DOCUMENT_WEIGHT = 200


@dataclass(frozen=True)
class MinHash:
    """Similarity criteria and search parameters for near-duplicate detection.

    A pair exactly at ``threshold`` shares no bucket with a probability below ``miss_rate``, and is
    pruned only if its estimate is ``deviations`` standard errors too low. More similar pairs are
    missed even less often. The block sizes limit task memory and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 1e-5
    deviations: float = 5.0
    seed: int = 0
    block_signatures: int = 2_000
    block_shingles: int = 500_000

    def __post_init__(self):
        if self.permutations % 64 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Permutations come in multiples of 64, and thresholds lie in (0, 1]"
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that satisfies ``miss_rate``."""

        def miss_probability(rows: int) -> float:
            return (1 - self.threshold**rows) ** (self.permutations // rows)

        choices = range(1, self.permutations + 1)
        return max(
            (rows for rows in choices if miss_probability(rows) <= self.miss_rate),
            default=1,
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each text's distinct shingles."""
        words = split_words(texts, lower=True)
        vocab_hashes = hash_strings(words.vocabulary)
        for word_hashes in Ragged(
            vocab_hashes[words.codes.values], words.codes.offsets
        ):
            width = min(self.shingle_words, len(word_hashes))
            shingles = word_hashes[: len(word_hashes) - width + 1]
            for offset in range(1, width):
                shingles = (
                    shingles * GOLDEN_GAMMA
                    + word_hashes[offset : offset + len(shingles)]
                )
            shingles = np.sort(shingles)
            yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])

    def sketch(self, texts: pa.Array) -> Columns:
        """Compute the ``SKETCH_SCHEMA`` columns. Signatures are stored as consecutive bit planes."""
        rng = np.random.default_rng(self.seed)
        multipliers, increments = (
            rng.integers(1 << 32, size=(2, self.permutations), dtype=np.uint32) | 1
        )
        min_hashes = np.full((len(texts), self.permutations), 0xFFFFFFFF, np.uint32)
        sizes, digests = [], []
        for doc_min_hashes, shingles in zip(min_hashes, self.shingle_sets(texts)):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            hashes = (shingles >> 32).astype(np.uint32)[:, None]
            for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
                permuted = hashes[start : start + SHINGLE_BATCH_SIZE] * multipliers
                permuted += increments
                np.minimum(doc_min_hashes, permuted.min(axis=0), out=doc_min_hashes)

        # Mix the hashes because the low bits of a linear permutation are not independent.
        min_hashes = mix64(
            min_hashes + (np.arange(self.permutations, dtype=np.uint64) << 32)
        )
        bit_planes = [
            np.packbits(min_hashes >> bit & 1, axis=1) for bit in range(self.bits)
        ]
        rows = self.band_rows
        bands = self.permutations // self.band_rows
        bucket_keys = (
            min_hashes[:, : bands * rows].reshape(-1, rows).sum(axis=1).view(np.int64)
        )
        buckets = Ragged(bucket_keys, np.arange(len(texts) + 1) * bands).to_lists()
        return sizes, digests, matrix_to_bytes(np.hstack(bit_planes)), buckets

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Unpack signatures into 64-bit words, indexed by document and bit plane."""
        return matrix_from_bytes(signatures, np.uint64).reshape(
            len(signatures), self.bits, -1
        )

    def estimate(self, signature: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from unpacked signatures, correcting for chance collisions."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(candidates ^ signature, axis=1)
        ).sum(axis=1)
        return 1 - mismatches / (self.permutations * (1 - 0.5**self.bits))

    def plausible(
        self, signatures: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a matcher for pairs whose estimate meets the threshold within the error margin."""
        collision_correction = 1 - 0.5**self.bits
        mismatch_rate = (1 - self.threshold) * collision_correction
        std_error = (
            math.sqrt(mismatch_rate * (1 - mismatch_rate) / self.permutations)
            / collision_correction
        )
        min_estimate = self.threshold - self.deviations * std_error
        unpacked = self.unpack(signatures)
        return (
            lambda index, candidates: self.estimate(
                unpacked[index], unpacked[candidates]
            )
            >= min_estimate
        )

    def confirmed(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a matcher for pairs whose full shingle sets meet the threshold, in exact arithmetic."""
        shingle_sets = list(self.shingle_sets(texts))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        codes, unique_shingles = pd.factorize(np.concatenate(shingle_sets))
        shared = Ragged(codes, lengths_to_offsets(sizes)).where(
            np.bincount(codes)[codes] > 1
        )
        max_overlap = shared.lengths
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()
        )

        def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
            cutoffs = numerator * (sizes[index] + sizes[candidates])
            is_match = (denominator + numerator) * np.minimum(
                max_overlap[index], max_overlap[candidates]
            ) >= cutoffs
            if is_match.any():
                in_query = np.zeros(len(unique_shingles), bool)
                in_query[
                    shared.values[shared.offsets[index] : shared.offsets[index + 1]]
                ] = True
                candidate_sets = shared.take(candidates[is_match])
                is_match[is_match] = (denominator + numerator) * candidate_sets.sums(
                    in_query[candidate_sets.values]
                ) >= cutoffs[is_match]
            return is_match

        return is_similar


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each document's ``n_shingles``, ``component_id`` (minimum connected id) and ``kept``.

    A document's shingles are its distinct ASCII-lowercased n-grams of ``shingle_words`` words;
    a shorter text is a single shingle. The threshold is inclusive. Null texts and texts without
    words are never linked. Rows are deduplicated by id, keeping the text that sorts last. Rows
    with a null id are never linked and are kept with a null component. Empty input produces empty
    output.
    """
    return _assign_components(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text"), minhash
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one row, with all input columns, per document kept by ``find_near_duplicates``."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicate_ids = _assign_components(docs, minhash).where("NOT kept").select("doc_id")
    return docs.join(prepare_lookup(duplicate_ids), "doc_id", "anti")


def _assign_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    texts = docs.selectExpr("bigint(doc_id) AS id", "text AS payload")
    sketches = materialize_as_parquet(
        derive_columns(texts, minhash.sketch, SKETCH_SCHEMA, ["id"], "payload")
    )
    is_linkable = F.expr("n_shingles > 0 AND id IS NOT NULL")
    digest_groups = (
        sketches.where(is_linkable)
        .groupBy("digest")
        .agg(F.min("id"), F.count("*").alias("n"))
    )
    representative_ids = prepare_lookup(
        digest_groups.where("n > 1").drop("n").toDF("digest", "original")
    )
    sketches = sketches.join(representative_ids, "digest", "left").withColumn(
        "original",
        F.when(is_linkable, F.coalesce("original", "id")).otherwise(F.col("id")),
    )
    representatives = sketches.where(is_linkable & F.expr("id = original"))

    buckets = representatives.selectExpr(
        "explode(buckets) AS group", "id", "1 AS weight"
    )
    signatures = representatives.selectExpr("id", "signature AS payload")
    candidate_edges = link_within_groups(
        buckets, signatures, minhash.plausible, minhash.block_signatures
    )
    candidate_clusters = representatives.join(
        prepare_lookup(connected_components(candidate_edges)), "id", "left"
    ).selectExpr(
        "coalesce(component, id) AS group",
        "id",
        f"n_shingles + {DOCUMENT_WEIGHT} AS weight",
    )
    verified_edges = link_within_groups(
        candidate_clusters, texts, minhash.confirmed, minhash.block_shingles
    )

    components = prepare_lookup(
        connected_components(verified_edges).toDF("original", "component")
    )
    return sketches.join(components, "original", "left").selectExpr(
        "id AS doc_id",
        "n_shingles",
        "coalesce(component, original) AS component_id",
        "id <=> coalesce(component, original) AS kept",
    )
