"""Deterministic hashes of column values, stable across retries and repartitioning."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(columns: Sequence[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash that treats null as a distinct value; plain ``xxhash64`` skips it."""
    return F.xxhash64(F.lit(seed), *columns, *(F.isnull(name) for name in columns))


def hash_to_uniform(columns: Sequence[str], seed: int) -> Column:
    """Map the column values and seed to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(fingerprint(columns, seed), 11) / float(2**53)
