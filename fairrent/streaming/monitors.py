"""Streaming jobs that update monitoring metrics. None sets a watermark, so no late row is dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairrent.operators import alerts, drift, quality
from fairrent.operators.distances import merge_counts, union_with_baseline
from fairrent.operators.events import COUNTERS, daily_counters
from fairrent.operators.history import batch_dates
from fairrent.schema import LISTING_COLUMNS
from fairrent.sources.workspace import Workspace
from fairrent.streaming.base import FileStream, TableStream, deduplicate_stream


class QualityMonitor(FileStream):
    """Tracks row count, share of missing values, mean rent and alert flags per batch date."""

    name = "quality_monitor"
    table = "listings"
    output_mode = "complete"
    types = {
        "batch_date": "date",
        "total_rows": "bigint",
        "missing_share": "double",
        "avg_price": "double",
        "high_missing": "boolean",
        "low_volume": "boolean",
    }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        metrics_df = stream_df.groupBy("batch_date").agg(
            *quality.missing_value_aggregates(LISTING_COLUMNS),
            F.avg("price").alias("avg_price")
        )
        rules = {"high_missing": alerts.HIGH_MISSING, "low_volume": alerts.LOW_VOLUME}
        return metrics_df.withColumns(
            {name: alerts.violates_rule(rule) for name, rule in rules.items()}
        )

    def store(self, batch_df: DataFrame, instalment: int) -> None:
        single_partition_df = batch_df.repartition(1)
        self._versioned("figures").publish(single_partition_df)

    def read(self) -> DataFrame:
        return self._versioned("figures").read(self.types)


class JobCounters(FileStream):
    """Counts job starts, successes and failures per day, handling late and duplicate events."""

    name = "job_counters"
    table = "job_events"
    output_mode = "update"

    def __init__(self, workspace: Workspace, landing: str):
        super().__init__(workspace, landing)
        column_types = {
            "log_date": "date",
            "job_type": "string",
            **dict.fromkeys(COUNTERS, "bigint"),
        }
        self._increments = self._by_instalment("counters", column_types)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df.drop("attempt_id", "payload"), ["event_id"])

    def store(self, batch_df: DataFrame, instalment: int) -> None:
        self._increments.put(instalment, daily_counters(batch_df))

    def read(self) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in COUNTERS)
        return self._increments.read().groupBy("log_date", "job_type").agg(*totals)


class PriceDrift(TableStream):
    """Computes exact rent drift against the baseline for each batch date.

    State is only a count per date and rent, and a micro-batch reads and scores only its own dates.
    """

    name = "price_drift"
    table = "listings"
    types = {
        "batch_date": "date",
        "n_current": "bigint",
        "target_drift": "double",
        "drifted": "boolean",
    }
    count_types = {"batch_date": "date", "price": "double", "n": "bigint"}

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("batch_date", "price")

    def update(self, batch_df: DataFrame, instalment: int) -> None:
        count_store = self._by_date("counts", self.count_types)
        dates = batch_dates(batch_df)
        count_store.replace(
            merge_counts(
                batch_df.withColumn("n", F.lit(1)), count_store.read(batch_date=dates)
            )
        )

        baseline_df = self.workspace.baseline().withColumn("n", F.lit(1))
        combined_df = union_with_baseline(
            baseline_df, count_store.read(batch_date=dates), ["batch_date"]
        )
        scores = drift.wasserstein(combined_df, ["price"], ["batch_date"], weight="n")
        updated_scores = scores.withColumnRenamed("score", "target_drift").select(
            *self.types
        )
        self._by_date("scores", self.types).replace(updated_scores)

    def read(self) -> DataFrame:
        return self._by_date("scores", self.types).read()
