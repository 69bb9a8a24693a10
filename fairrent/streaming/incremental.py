"""Streaming version of the daily job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairrent.operators.distances import merge_counts, union_with_baseline
from fairrent.operators.history import batch_dates
from fairrent.operators.monitoring import (
    MONITORING_COUNT_TYPES,
    metrics_rows,
    monitor_from_counts,
    count_monitored_values,
)
from fairrent.operators.rows import union_by_name
from fairrent.runtime import (
    broadcast_if_small,
    create_local_df,
    materialize,
    run_concurrently,
)
from fairrent.schema import TABLE_TYPES
from fairrent.sources.stores import MicroBatchStore
from fairrent.sources.workspace import SCORED_TYPES
from fairrent.streaming.base import TableStream

_RANGE_TYPES = {
    "batch_date": "date",
    "instalment": "bigint",
    "first": "bigint",
    "last": "bigint",
}


class IncrementalRun(TableStream):
    """Scores and stores each incoming row once, and updates the metrics and training set.

    A late row is added to the value counts for its own batch date, and that date's metrics row is
    recomputed from them. Rows already seen in an earlier micro-batch are not stored again.
    Each micro-batch uses the model that is live when it starts.
    """

    name = "incremental_run"
    table = "listings"

    def update(self, batch_df: DataFrame, instalment: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._score_and_monitor(batch_df, instalment),
            lambda: self.workspace.training_set.upsert(batch_df),
        )

    def scored(self) -> DataFrame:
        """Read all rows scored so far, with their stations and predictions."""
        return self._scored().read()

    def read(self) -> DataFrame:
        """Read the training set, including the batch columns even if no batch has arrived yet."""
        empty_df = create_local_df(self.spark, [], TABLE_TYPES[self.table])
        return union_by_name(self.workspace.training_set.read(), empty_df)

    def _scored(self) -> MicroBatchStore:
        return self._by_instalment("scored", SCORED_TYPES, "batch_date")

    def _score_and_monitor(self, batch_df: DataFrame, instalment: int) -> None:
        workspace = self.workspace
        count_store = self._by_date("tallies", MONITORING_COUNT_TYPES)
        scorer, unseen_df = run_concurrently(
            self.spark,
            workspace.live_scorer,
            lambda: self._unseen(batch_df, instalment),
        )
        baseline_df, _ = run_concurrently(
            self.spark,
            lambda: materialize(scorer(workspace.baseline())),
            lambda: self._scored().put(instalment, scorer(unseen_df)),
        )
        combined_df = union_with_baseline(
            baseline_df, self._scored().read([instalment]), ["batch_date"]
        )
        value_counts = materialize(count_monitored_values(combined_df))
        batch_counts = value_counts.where("NOT is_baseline")
        if dates := batch_dates(batch_counts):
            count_store.replace(
                merge_counts(batch_counts, count_store.read(batch_date=dates)),
                gather=True,
            )
            total_counts = union_by_name(
                value_counts.where("is_baseline"), count_store.read(batch_date=dates)
            )
            workspace.metrics.upsert(metrics_rows(monitor_from_counts(total_counts)))

    def _unseen(self, batch_df: DataFrame, instalment: int) -> DataFrame:
        """Return the rows not seen in any earlier micro-batch.

        Each micro-batch records its ``ingest_seq`` range per date. Only micro-batches with
        overlapping ranges are read, so none are read when rows arrive in order.
        """
        range_store = self._by_date("ranges", _RANGE_TYPES)
        bounds = F.min("ingest_seq").alias("first"), F.max("ingest_seq").alias("last")
        batch_ranges = materialize(batch_df.groupBy("batch_date").agg(*bounds))
        stored_ranges = range_store.read(batch_date=batch_dates(batch_ranges))
        range_pairs = stored_ranges.join(
            batch_ranges.toDF("batch_date", "own_first", "own_last"), "batch_date"
        )
        overlaps = range_pairs.where("first <= own_last AND own_first <= last")
        batch_ids, dates = overlaps.agg(
            *map(F.collect_set, ["instalment", "batch_date"])
        ).first()
        new_ranges = batch_ranges.withColumn(
            "instalment", F.lit(instalment).cast("bigint")
        )
        range_store.replace(union_by_name(new_ranges, stored_ranges), gather=True)
        if not batch_ids:
            return batch_df
        existing_df = (
            self._scored().read(batch_ids).where(F.col("batch_date").isin(dates))
        )
        seen_keys = broadcast_if_small(existing_df.select("ingest_seq"))
        return batch_df.join(seen_keys, "ingest_seq", "left_anti")
