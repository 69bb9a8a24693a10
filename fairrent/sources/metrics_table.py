"""The monitoring metrics table, with one row per run, and its archive."""

import hashlib
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairrent.functions.times import timestamp_ntz_literal, utc_now
from fairrent.operators.history import batch_dates
from fairrent.operators.rows import keep_last, null_non_finite, union_by_name
from fairrent.runtime import materialize
from fairrent.schema import METRIC_COLUMNS, TABLE_TYPES
from fairrent.sources.stores import PartitionedStore, VersionedStore

# Only rows imported from a legacy table have a metric_id.
METRICS_TYPES = {"run_id": "string", **TABLE_TYPES["run_metrics"]}
RETENTION = timedelta(days=30)
LIVE, ARCHIVE = "live", "archive"

_RUN_KEY = ["run_date", "run_id"]


class MetricsTable:
    """Monitoring metrics, partitioned by ``run_ts`` date and keyed by ``run_id`` within each date.

    A write reads and overwrites only the affected partitions. Live and archived rows are committed
    together, so an interrupted write cannot lose or duplicate a row.
    """

    def __init__(self, spark: SparkSession, folder: str, gate: str | None = None):
        self._spark = spark
        self._view = f"metrics_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
        column_types = METRICS_TYPES | {"run_date": "date", "store": "string"}
        versioned_store = VersionedStore(spark, folder, gate)
        self._store = PartitionedStore(
            versioned_store, "run_date", column_types, subkeys=["store"]
        )

    def read(self) -> DataFrame:
        """Return the live rows. The result is empty before the first append."""
        return self._store.read(store=[LIVE]).select(*METRICS_TYPES)

    def read_archive(self) -> DataFrame:
        """Return all archived rows."""
        return self._store.read(store=[ARCHIVE]).select(*METRICS_TYPES)

    def as_view(self) -> str:
        """Register a temp view of the live rows and return its name.

        The view reflects all writes made in this session.
        """
        self.read().createOrReplaceTempView(self._view)
        return self._view

    def refresh(self) -> None:
        """Refresh the view, if it exists, to pick up writes from this or any other application."""
        if self._store.versions.gate is None and self._spark.catalog.tableExists(
            self._view
        ):
            self.as_view()

    def append(self, df: DataFrame) -> None:
        """Insert runs that are not already in the table, creating the table if needed.

        Missing metric columns default to 0 and ``created_at`` defaults to now. A row without
        ``run_id`` or ``run_ts`` fails the whole append.
        """
        incoming, existing = self._given_and_stored(df)
        self._store.add(incoming.join(existing, _RUN_KEY, "left_anti"), gather=True)
        self.refresh()

    def import_rows(self, legacy_df: DataFrame) -> None:
        """Import a legacy table keyed by ``metric_id``, assigning the run ids 'old_<metric_id>'."""
        self.append(
            legacy_df.withColumn("run_id", F.expr("'old_' || string(metric_id)"))
        )

    def upsert(self, df: DataFrame) -> None:
        """Like ``append``, but also update matching live runs, preserving their ``created_at``."""
        incoming, existing = self._given_and_stored(df)
        is_live = F.col("store") == LIVE
        creation_times = existing.where(is_live).select(*_RUN_KEY, "created_at")
        updates = incoming.drop("created_at").join(creation_times, _RUN_KEY)
        unchanged = existing.where(is_live).join(
            incoming.select(*_RUN_KEY), _RUN_KEY, "left_anti"
        )
        inserts = incoming.join(existing.select(*_RUN_KEY), _RUN_KEY, "left_anti")
        self._store.replace(
            union_by_name(existing.where(~is_live), unchanged, updates, inserts),
            gather=True,
        )
        self.refresh()

    def archive(self, as_of: datetime, retention: timedelta = RETENTION) -> int:
        """Archive runs older than ``as_of - retention`` and return the number archived."""
        cutoff = as_of - retention
        live_dates = map(date.fromisoformat, self._store.keys(store=[LIVE]))
        existing = self._store.read(
            run_date=[day for day in live_dates if day <= cutoff.date()]
        )
        is_expired = F.col("run_ts") < timestamp_ntz_literal(cutoff)
        expired_count = existing.where(is_expired & (F.col("store") == LIVE)).count()
        if expired_count:
            store = F.when(is_expired, ARCHIVE).otherwise(F.col("store"))
            self._store.replace(existing.withColumn("store", store), gather=True)
            self.refresh()
        return expired_count

    def _given_and_stored(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the conformed incoming rows and the existing rows in the same date partitions."""
        partition_columns = {
            "run_date": F.col("run_ts").cast("date"),
            "store": F.lit(LIVE),
        }
        incoming = materialize(
            _conform_and_deduplicate(df).withColumns(partition_columns)
        )
        run_dates = (
            batch_dates(incoming.selectExpr("run_date AS batch_date"))
            if self._store.keys()
            else []
        )
        return incoming, self._store.read(run_date=run_dates)


def _conform_and_deduplicate(df: DataFrame) -> DataFrame:
    """Conform rows to the table schema and keep the latest row for each run id."""
    columns = {name: F.col(name) for name in df.columns}
    for name in ("run_id", "run_ts"):
        error_message = f"A metrics row needs a {name}"
        if name not in columns:
            raise ValueError(error_message)
        columns[name] = F.coalesce(name, F.raise_error(error_message))
    columns = (
        dict.fromkeys(METRICS_TYPES, F.lit(None))
        | dict.fromkeys(METRIC_COLUMNS, F.lit(0))
        | columns
    )
    columns["created_at"] = F.coalesce(
        columns["created_at"], timestamp_ntz_literal(utc_now())
    )
    typed = [
        columns[name].cast(dtype).alias(name) for name, dtype in METRICS_TYPES.items()
    ]
    return keep_last(
        null_non_finite(df.select(*typed)), ["run_id"], ["run_ts", *METRIC_COLUMNS]
    )
