"""Deterministic splits and samples that depend only on keys and seed, not on physical layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from fairrent.functions.hashing import hash_to_uniform
from fairrent.runtime import materialize

SEED = 42
HOLDOUT_SHARE = 0.2
BASELINE_ROWS = 1000


def held_out(
    keys: Sequence[str] = ("id",), fraction: float = HOLDOUT_SHARE, seed: int = SEED
) -> Column:
    """Return a non-null predicate that is true for a pseudo-random ``fraction`` of the keys."""
    return hash_to_uniform(keys, seed) < fraction


def draw_sample(
    df: DataFrame, keys: Sequence[str], size: int = BASELINE_ROWS, seed: int = SEED
) -> DataFrame:
    """Uniformly sample exactly ``size`` rows, or all if fewer. ``keys`` must be unique per row.

    The sample consists of the rows with the smallest hash values. A hash threshold is tried first
    as a prefilter, so the final merge does not receive ``size`` rows from every task.
    """
    hash_value = hash_to_uniform(keys, seed)
    row_count = df.count()

    def take_smallest(candidates: DataFrame) -> DataFrame:
        return materialize(candidates.orderBy(hash_value, *keys).limit(size))

    sample = take_smallest(df.where(hash_value * row_count < 2 * size + 100))
    return sample if sample.count() == min(size, row_count) else take_smallest(df)
