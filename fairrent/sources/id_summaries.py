"""Persisted sketches of each batch's ids, used to estimate the size of the training set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairrent.operators.rows import keep_last, union_by_name
from fairrent.operators.sketches import summarize_ids
from fairrent.sources.stores import VersionedStore

SUMMARY_TYPES = {"batch_date": "date", "row_count": "bigint", "ids": "binary"}


class IdSummaries:
    """Stores one summary row of a few kilobytes per batch date. The base set has a null date."""

    def __init__(self, spark: SparkSession, folder: str):
        self._store = VersionedStore(spark, folder)

    def add(self, batches: DataFrame) -> None:
        """Summarize complete batches and upsert by date, without rescanning earlier batches."""
        combined = union_by_name(
            self.read(), summarize_ids(batches).withColumn("is_new", F.lit(True))
        )
        self._store.publish(
            keep_last(combined, ["batch_date"], ["is_new"]).drop("is_new")
        )

    def read(self) -> DataFrame:
        """Return all summaries in the schema expected by ``sketches.estimate_growth``."""
        return self._store.read(SUMMARY_TYPES)
