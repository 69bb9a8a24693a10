"""DataFrame helpers shared by the corpus operators."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairrent.operators.rows import keep_last
from fairrent.runtime import broadcast_if_small, materialize

# A plan can hold several lookups at once, so each gets a fraction of the usual broadcast limit.
MAX_LOOKUP_ROWS = 300_000


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table: broadcast if small, else shuffled with skew handling."""
    return broadcast_if_small(df, MAX_LOOKUP_ROWS)


def deduplicate_by_id(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for each id. All rows with a null id are kept.

    Only the id column and the rows with duplicate ids are shuffled.
    """
    counts = df.where(F.isnotnull(key)).groupBy(key).count()
    duplicate_keys = materialize(counts.where("count > 1").select(key))
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = prepare_lookup(duplicate_keys)
    deduplicated_df = keep_last(
        df.join(duplicate_keys, key, "semi"), [key], [order_col]
    )
    return df.join(duplicate_keys, key, "anti").unionByName(deduplicated_df)


def build_frequency_filter(
    df: DataFrame, frequency_col: str, size: Column, budget: int
) -> Column:
    """Build a predicate that selects the most frequent rows whose total size fits in ``budget``.

    The cutoff comes from a log-scale histogram of a few hundred buckets, which avoids a global sort.
    """
    bucket = F.floor(4 * F.log2(frequency_col))
    histogram = df.groupBy(bucket).agg(F.sum(size)).collect()
    min_bucket = math.inf
    for bucket_id, bucket_size in sorted(histogram, reverse=True):
        budget -= bucket_size
        if budget < 0:
            break
        min_bucket = bucket_id
    return bucket >= min_bucket
