"""Job inputs and outputs: the input tables and the layout of the output directory."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fairrent.model.scoring import Scorer
from fairrent.operators.monitoring import PREDICTION_SUMMARY
from fairrent.operators.quality import PROFILE_TYPES
from fairrent.operators.sampling import draw_sample
from fairrent.operators.stations import StationIndex
from fairrent.runtime import create_local_df, run_concurrently
from fairrent.schema import TABLE_TYPES, UNDECLARED
from fairrent.sources import files
from fairrent.sources.csv_loads import CSV_OPTIONS
from fairrent.sources.feed import read_page_files
from fairrent.sources.id_summaries import IdSummaries
from fairrent.sources.job_log import JobLog
from fairrent.sources.metrics_table import MetricsTable
from fairrent.sources.registry import ModelRegistry
from fairrent.sources.stores import PartitionedStore, RecordStore, VersionedStore
from fairrent.sources.tables import TableReader
from fairrent.sources.training_set import TrainingSet

BATCH_TYPES = TABLE_TYPES["listings"] | {UNDECLARED: "string"}
# A stored null cannot distinguish an explicit null rent in the feed from an omitted field.
PRICE_OMITTED = "price_omitted"
RAW_BATCH_TYPES = BATCH_TYPES | {PRICE_OMITTED: "boolean"}
SCORED_TYPES = BATCH_TYPES | {
    "station": "string",
    "price_preds": "double",
    "price_diff": "double",
}
FAILED_PAGE_TYPES = TABLE_TYPES["listing_pages"] | {
    "outcome": "string",
    "stop_page": "int",
}
DRIFT_REPORT_TYPES = {
    "batch_date": "date",
    "data_points": "bigint",
    "num_drifted_columns": "bigint",
    "drifted_share": "double",
    "dataset_drift": "boolean",
    "share_missing_values": "double",
    "prediction_mae": "double",
    "prediction_rmse": "double",
    "prediction_summary": PREDICTION_SUMMARY,
    "columns": "array<struct<column_name:string, test_name:string, score:double, drifted:boolean>>",
}
MONITORING_REPORT_TYPES = {
    "batch_date": "date",
    "section": "string",
    "subject": "string",
    "segment": "string",
    "measure": "string",
    "value": "double",
}
_RUN_TYPES = {"run_id": "string", "recorded_at": "timestamp_ntz"}
ALERT_TYPES = _RUN_TYPES | {
    "subject": "string",
    "issue": "string",
    "value": "double",
    "threshold": "double",
    "event_id": "bigint",
    "error_text": "string",
    "context": "string",
}
FIT_TYPES = _RUN_TYPES | {
    "trees": "int",
    "learning_rate": "double",
    "max_depth": "int",
    "min_child_weight": "double",
    "min_split_gain": "double",
    "subsample": "double",
    "mse": "double",
    "rmse": "double",
}


class Workspace:
    """Provides the tables in ``input_folder`` and all stores under ``output_folder``.

    If ``pages_folder`` is set, feed pages are read from JSON files there instead of from a table.
    Creating a workspace performs no I/O; each store is created on its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        output_folder: str,
        pages_folder: str | None = None,
        gate: str | None = None,
    ):
        self.spark, self.gate = spark, gate
        self._pages_folder = pages_folder
        self.tables = TableReader(spark, input_folder)
        self.folder = folder = str(output_folder).rstrip("/")

        def create_date_store(
            name: str, column_types: dict[str, str], *format_args
        ) -> PartitionedStore:
            return PartitionedStore(
                self.versioned(name), "batch_date", column_types, *format_args
            )

        def create_run_store(
            name: str, column_types: dict[str, str], *format_args
        ) -> PartitionedStore:
            types_with_stamp = column_types | {"run_stamp": "string"}
            return PartitionedStore(
                self.versioned(name), "run_stamp", types_with_stamp, *format_args
            )

        csv_args = ("csv", CSV_OPTIONS)
        self.raw_batches = create_date_store("raw_batches", RAW_BATCH_TYPES)
        self.failed_pages = create_date_store("failed_pages", FAILED_PAGE_TYPES)
        self.drift_reports = create_date_store(
            "drift_reports", DRIFT_REPORT_TYPES, "json"
        )
        self.monitoring_reports = create_date_store(
            "monitoring_reports", MONITORING_REPORT_TYPES, "json"
        )
        self.predictions = create_run_store("predictions", SCORED_TYPES)
        self.exports = create_run_store("exports", SCORED_TYPES, *csv_args)
        self.deal_reports = create_run_store(
            "deal_reports", {"deal_rank": "bigint"} | SCORED_TYPES, *csv_args
        )
        self.summaries = create_run_store(
            "summaries", {"metric": "string", "value": "string"}, *csv_args
        )

        self.quality = RecordStore(
            spark, f"{folder}/quality", _RUN_TYPES | PROFILE_TYPES
        )
        self.alerts = RecordStore(spark, f"{folder}/alerts", ALERT_TYPES)
        self.trials = RecordStore(
            spark, f"{folder}/trials", {"trial_no": "int"} | FIT_TYPES
        )
        self.fits = RecordStore(spark, f"{folder}/fits", FIT_TYPES)

        self.training_loads = self.versioned("training_loads")
        self.backfilled_days = self.versioned("backfilled_days")
        self.id_summaries = IdSummaries(spark, f"{folder}/id_summaries")
        self.metrics = MetricsTable(spark, f"{folder}/metrics", gate)
        self.registry = ModelRegistry(spark, f"{folder}/registry", self.tables)
        self.job_log = JobLog(spark, f"{folder}/job_log", self.alerts)
        self.training_set_folder = f"{folder}/training_set"

    def versioned(self, name: str) -> VersionedStore:
        """Return the versioned store in the named subdirectory."""
        return VersionedStore(self.spark, f"{self.folder}/{name}", self.gate)

    @contextmanager
    def all_or_nothing(self) -> Iterator["Workspace"]:
        """Yield a transactional workspace whose writes commit atomically when the block exits.

        If the block fails, they stay invisible. Logs, alerts and other records bypass the transaction.
        """
        txn_marker = f"{self.folder}/commits/{uuid.uuid4().hex}"
        yield Workspace(
            self.spark, self.tables.folder, self.folder, self._pages_folder, txn_marker
        )
        files.write_text(self.spark, txn_marker, "")
        self.metrics.refresh()

    @cached_property
    def training_set(self) -> TrainingSet:
        """The accumulated training set, initialised from the ``training_base`` table."""
        return TrainingSet(
            self.tables["training_base"], self.training_set_folder, gate=self.gate
        )

    @cached_property
    def stations(self) -> StationIndex:
        """The index over the ``stations`` table."""
        return StationIndex(self.tables["stations"])

    def landed_pages(self) -> DataFrame:
        """Read the delivered feed pages, or return an empty DataFrame if there are none."""
        if self._pages_folder:
            if files.exists(self.spark, str(self._pages_folder)):
                return read_page_files(self.spark, str(self._pages_folder))
        elif self.tables.has("listing_pages"):
            return self.tables["listing_pages"]
        return create_local_df(self.spark, [], TABLE_TYPES["listing_pages"])

    def live_scorer(self) -> Scorer:
        """Return a scorer that assigns stations to listings and scores them with the live model."""
        return Scorer(
            *run_concurrently(
                self.spark, lambda: self.stations, self.registry.live_model
            )
        )

    def adopt_history(self) -> None:
        """On first use, seed the training set from the ``listings`` table if it exists."""
        if self.tables.has("listings") and not self.training_set.exists():
            self.training_set.upsert(self.tables["listings"])

    def baseline(self) -> DataFrame:
        """Return the drift baseline: the ``drift_baseline`` table if present, otherwise a sample."""
        if self.tables.has("drift_baseline"):
            return self.tables["drift_baseline"]
        return self.drawn_baseline()

    def drawn_baseline(self) -> DataFrame:
        """Return a sample of the base set with stations assigned, persisted on first use."""
        store = self.versioned("baseline")
        if store.current() is None:
            store.publish(
                self.stations.tag(draw_sample(self.tables["training_base"], ["row_no"]))
            )
        return store.current().read()
