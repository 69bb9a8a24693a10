"""Persist the training set and load training data from the first available source."""

from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairrent.operators.rows import (
    drop_predictions,
    keep_last,
    null_non_finite,
    union_by_name,
)
from fairrent.runtime import broadcast_if_small
from fairrent.schema import MODEL_COLUMNS
from fairrent.sources import csv_loads, files
from fairrent.sources.stores import Version, VersionedStore

MAX_INCREMENTS = 14

# Version types: the base set including duplicates, a snapshot with one row per id, or one batch.
_BASE = "base"
_MERGED = "merged"
_INCREMENT = "increment"
# Deduplication order: for each id, keep the row that sorts last by these columns.
_PRECEDENCE = ("batch_date", "_run", "ingest_seq", "row_no", "_part")


class UpsertResult(NamedTuple):
    """Row counts for the batch, the resulting training set and the duplicates removed from either."""

    added_rows: int
    final_size: int
    duplicates_removed: int


class TrainingSet:
    """The base set plus all upserted batches, deduplicated to the latest row per listing id.

    The set is written daily and read weekly, so it uses merge-on-read: an upsert writes only its
    batch, as an increment. After ``max_increments`` increments, the next upsert compacts the set.
    """

    def __init__(
        self,
        base: DataFrame,
        folder: str,
        max_increments: int = MAX_INCREMENTS,
        gate: str | None = None,
    ):
        self._base = base
        self._max_increments = max_increments
        self._store = VersionedStore(base.sparkSession, folder, gate)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._store.current() is not None

    def read(self) -> DataFrame:
        """Read the current training set, falling back to the base set if nothing is stored."""
        return self._whole().drop("_run")

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert a batch by id, replacing older rows in full and dropping prediction columns.

        Rows are ordered by date and ingestion order, so batches can be replayed or be out of order.
        """
        self._store_batch(batch_df)

    def upsert_run(self, batch_df: DataFrame) -> UpsertResult:
        """Upsert a daily run's batch and return the row counts.

        Its rows also take precedence over stored rows of the same date, so a corrected rerun takes
        effect. Stored ids are scanned to compute the counts, but not shuffled.
        """
        parts = _parts(self._store)
        stored_df = union_by_name(*([part.read() for part in parts] or [self._base]))
        stored_keys, batch_keys = (
            df.select(F.struct("id").alias("key")) for df in (stored_df, batch_df)
        )
        key_counts = broadcast_if_small(batch_keys.groupBy("key").count())
        matched_keys = stored_keys.join(key_counts, "key", "left_semi")
        is_new = F.every(F.isnotnull("count")).alias("is_new")
        key_stats = (
            union_by_name(matched_keys, key_counts)
            .groupBy("key")
            .agg(F.sum("count").alias("copies"), is_new)
        )
        added_count, new_id_count = key_stats.selectExpr(
            "coalesce(sum(copies), 0)", "count_if(is_new)"
        ).first()

        metadata = parts[-1].notes if parts else {"holds": _BASE}
        previous_size = (
            metadata["rows"] if metadata["holds"] == _MERGED else metadata.get("size")
        )
        previous_size = (
            stored_keys.distinct().count() if previous_size is None else previous_size
        )
        base_duplicate_count = (
            stored_df.count() - previous_size if metadata["holds"] == _BASE else 0
        )
        run_number = F.lit(parts[-1].number if parts else 0)
        self._store_batch(
            batch_df.withColumn("_run", run_number), size=previous_size + new_id_count
        )
        return UpsertResult(
            added_count,
            previous_size + new_id_count,
            base_duplicate_count + added_count - new_id_count,
        )

    def compact(self) -> None:
        """Compact any increments into a single snapshot, so reads do not need to merge."""
        if len(self._store.parts()) > 1:
            self._store.publish(self._whole(), holds=_MERGED)

    def expire(self, cutoff_date: date, include_base_rows: bool) -> int:
        """Remove ids last seen before ``cutoff_date``, and optionally the rows from the base set.

        Returns the number of rows removed. Nothing is written if no rows have expired.
        """
        df = self._whole()
        last_seen = F.col("batch_date") if "batch_date" in df.columns else F.lit(None)
        is_expired = F.coalesce(last_seen < cutoff_date, F.lit(include_base_rows))
        expired_count = df.where(is_expired).count()
        if expired_count:
            self._store.publish(df.where(~is_expired), holds=_MERGED)
        return expired_count

    def reset(self) -> None:
        """Reset to the base set, including its duplicate ids and rows."""
        self._store.publish(self._base, holds=_BASE)

    def _whole(self) -> DataFrame:
        dfs = [part.read() for part in _parts(self._store)] or [self._base]
        return _merge_latest(dfs) if len(dfs) > 1 else dfs[0]

    def _store_batch(self, batch_df: DataFrame, **metadata: int) -> None:
        batch_df = null_non_finite(drop_predictions(batch_df))
        parts = _parts(self._store)
        if 0 < len(parts) <= self._max_increments:
            self._store.publish(
                keep_last(batch_df), parts[-1].parts, holds=_INCREMENT, **metadata
            )
        else:
            existing_dfs = [part.read() for part in parts] or [self._base]
            self._store.publish(
                _merge_latest([*existing_dfs, batch_df]), holds=_MERGED, **metadata
            )


def _parts(store: VersionedStore) -> list[Version]:
    """Return the latest full snapshot and its subsequent increments, oldest first."""
    return [store.committed(name) for name in store.parts()]


def _merge_latest(dfs: list[DataFrame]) -> DataFrame:
    """Return the latest row per id, breaking ties in favour of the later DataFrame."""
    combined_df = union_by_name(
        *(df.withColumn("_part", F.lit(index)) for index, df in enumerate(dfs))
    )
    order_cols = [name for name in _PRECEDENCE if name in combined_df.columns]
    return keep_last(combined_df, order=order_cols).drop("_part")


def load_first_available(
    spark: SparkSession, locations: Mapping[str, str]
) -> tuple[str, DataFrame]:
    """Return the label of the first location with training data, and its latest row per id.

    A location is a ``.parquet`` table, a ``.csv`` load or, otherwise, a ``TrainingSet`` directory.
    Later locations are not accessed.
    """
    for label, location in locations.items():
        df = _read_training_data(spark, location)
        if df is not None:
            return label, df
    raise FileNotFoundError(
        f"No training data at any of {', '.join(locations.values())}"
    )


def _read_training_data(spark: SparkSession, location: str) -> DataFrame | None:
    if not location.endswith((".parquet", ".csv")):
        parts = _parts(VersionedStore(spark, location))
        if not parts:
            return None
        dfs = [part.read() for part in parts]
        is_merged = parts[-1].notes["holds"] == _MERGED
        return _validate_training_data(
            dfs[0] if is_merged else _merge_latest(dfs), location
        ).drop("_run")
    if not files.exists(spark, location):
        return None
    is_csv = location.endswith(".csv")
    df = (
        csv_loads.read_load(spark, location) if is_csv else spark.read.parquet(location)
    )
    return keep_last(null_non_finite(_validate_training_data(df, location)))


def _validate_training_data(df: DataFrame, location: str) -> DataFrame:
    if missing_cols := [name for name in MODEL_COLUMNS if name not in df.columns]:
        raise ValueError(
            f"The training data at {location} lacks {', '.join(missing_cols)}"
        )
    return df
