"""Queries for the metrics table, dashboard, alerts and job log.

Queries with a lookback window take the reference time as an argument and never read the system
clock.
"""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairrent.functions.times import daily_run_id, daily_run_time
from fairrent.operators import alerts, dashboard, events
from fairrent.operators.distances import union_with_baseline
from fairrent.operators.monitoring import metrics_rows, monitor_batches
from fairrent.operators.rows import union_by_name
from fairrent.plans.daily import run_daily
from fairrent.queries.context import PER_DAY, create_scratch_workspace
from fairrent.runtime import materialize, run_concurrently
from fairrent.schema import METRIC_COLUMNS, quoted
from fairrent.sources.metrics_table import ARCHIVE, LIVE
from fairrent.sources.tables import TableReader

AS_OF = datetime(2025, 3, 1)
RANGE_START = AS_OF - dashboard.DEFAULT_RANGE
DASHBOARD_AS_OF = datetime(2025, 3, 8)
FAILING_RUN_AS_OF = datetime(2025, 3, 3, 12)

_RUN = ("metric_id", "run_ts")


def _read_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableReader(spark, data_dir)["run_metrics"]


def append_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import historical metrics, append each batch's row count and mean rent, and return the table.

    The append runs twice to simulate a retry.
    """
    workspace = create_scratch_workspace(spark, data_dir)
    batches = workspace.tables["listings"].groupBy(*PER_DAY)
    runs_df = batches.agg(
        daily_run_id().alias("run_id"),
        daily_run_time().alias("run_ts"),
        F.expr("count(*) AS data_points"),
        F.expr("coalesce(avg(price), 0) AS avg_actual_price"),
    )
    materialized_runs_df, _ = run_concurrently(
        spark,
        lambda: materialize(runs_df),
        lambda: workspace.metrics.import_rows(workspace.tables["run_metrics"]),
    )
    workspace.metrics.append(materialized_runs_df)
    workspace.metrics.append(materialized_runs_df)
    return workspace.metrics.read().select("run_id", "run_ts", *METRIC_COLUMNS)


def archive_old_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Archive runs older than 30 days and count the live and archived rows by month.

    The archive step runs twice to simulate a retry.
    """
    workspace = create_scratch_workspace(spark, data_dir)
    table = workspace.metrics
    table.import_rows(workspace.tables["run_metrics"])
    table.archive(as_of)
    table.archive(as_of)
    all_metrics_df = union_by_name(
        table.read().withColumn("store_name", F.lit(LIVE)),
        table.read_archive().withColumn("store_name", F.lit(ARCHIVE)),
    )
    return all_metrics_df.groupBy(
        "store_name", F.expr("trunc(date(run_ts), 'month') AS month_start")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(run_ts) AS first_ts"),
        F.expr("max(run_ts) AS last_ts"),
    )


def dashboard_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Return the data for the dashboard's six time-series panels in long format."""
    return dashboard.get_all_series(_read_run_metrics(spark, data_dir), start, end)


def drift_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Return the time series of prediction drift and target drift."""
    return dashboard.get_panel_series(
        _read_run_metrics(spark, data_dir), "drift", start, end
    )


def drifted_columns_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Return the time series of drifted column counts."""
    return dashboard.get_panel_series(
        _read_run_metrics(spark, data_dir), "drifted_columns", start, end
    )


def price_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Return the time series of mean predicted rent and mean asking rent."""
    return dashboard.get_panel_series(
        _read_run_metrics(spark, data_dir), "price", start, end
    )


def deals_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Return the time series of good deal counts."""
    return dashboard.get_panel_series(
        _read_run_metrics(spark, data_dir), "deals", start, end
    )


def error_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Return the time series of MAE and RMSE for the runs that computed them."""
    return dashboard.get_panel_series(
        _read_run_metrics(spark, data_dir), "error", start, end
    )


def volume_series(
    spark: SparkSession,
    data_dir: str,
    start: datetime = RANGE_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Return the time series of listing counts per run."""
    return dashboard.get_panel_series(
        _read_run_metrics(spark, data_dir), "volume", start, end
    )


def latest_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both gauge values for the latest run: missing-value share and prediction drift."""
    latest_df = dashboard.get_latest_runs(_read_run_metrics(spark, data_dir))
    return latest_df.select(*_RUN, "share_missing_values", "prediction_drift")


def latest_missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's missing-value share and the severity that sets its gauge colour."""
    return dashboard.get_gauge(
        _read_run_metrics(spark, data_dir), "share_missing_values"
    )


def latest_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run's prediction drift and the severity that sets its gauge colour."""
    return dashboard.get_gauge(_read_run_metrics(spark, data_dir), "prediction_drift")


def latest_deal_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pie chart breakdown of good deals and regular listings in the latest run."""
    return dashboard.get_deal_breakdown(_read_run_metrics(spark, data_dir))


def recent_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the runs from 30 days before ``as_of`` onward, latest first.

    The result is also registered as the temp view ``recent_metrics``, which is a snapshot because
    of the row numbering. The ``recent_metrics_live`` view reflects later changes to the table.
    """
    tables = TableReader(spark, data_dir)
    source_table = f"parquet.{quoted(tables.location('run_metrics'))}"
    dashboard.create_recent_view(spark, source_table, as_of, "recent_metrics_live")
    recent_df = dashboard.recent(tables["run_metrics"], as_of)
    recent_df.createOrReplaceTempView("recent_metrics")
    return recent_df


def live_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = DASHBOARD_AS_OF
) -> DataFrame:
    """Create the ``recent_runs`` view, upsert each batch's metrics, and return all panel data."""
    workspace = create_scratch_workspace(spark, data_dir)
    table = workspace.metrics
    combined_df = union_with_baseline(
        workspace.baseline(), workspace.tables["listings"], PER_DAY
    )
    monitoring_results, _ = run_concurrently(
        spark,
        lambda: monitor_batches(workspace.live_scorer()(combined_df)),
        lambda: table.import_rows(workspace.tables["run_metrics"]),
    )
    dashboard.create_recent_view(spark, table.as_view(), as_of)
    table.upsert(metrics_rows(monitoring_results))
    recent_df = spark.table(dashboard.RECENT_VIEW)
    return dashboard.build_dashboard(
        table.read(), recent_df, as_of - dashboard.DEFAULT_RANGE, as_of
    )


def latest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest runs with the total row count of the metrics table."""
    return dashboard.get_latest_runs_with_total(_read_run_metrics(spark, data_dir))


def performance_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each training or daily run that reported an RMSE above 500."""
    tables = TableReader(spark, data_dir)
    rmse_df = events.extract_rmse_values(tables["job_events"], tables["run_metrics"])
    id_columns = ["origin", "source_id", "alert_ts"]
    return alerts.generate_alerts(rmse_df, alerts.PERFORMANCE_RULES, id_columns)


def failure_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = FAILING_RUN_AS_OF
) -> DataFrame:
    """Record an alert for each logged failure and for a daily run that finds no listings."""
    workspace = create_scratch_workspace(spark, data_dir)
    workspace.job_log.file_failures(workspace.tables["job_events"])
    workspace.tables = TableReader(
        spark, data_dir, ignored=["listing_pages", "listings"]
    )
    with suppress(LookupError):
        run_daily(workspace, as_of=as_of)
    return workspace.alerts.read().selectExpr(
        "event_id",
        "subject AS job_type",
        "recorded_at AS alert_ts",
        "issue",
        "error_text",
    )


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for runs with many drifted columns or high prediction drift."""
    alerts_df = alerts.generate_alerts(
        _read_run_metrics(spark, data_dir), alerts.DRIFT_RULES, _RUN
    )
    return alerts_df.select("metric_id", "issue", "run_ts", "value", "threshold")


def severity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify five metrics of each run as ok, warning or critical."""
    severity_df = alerts.assign_severity(_read_run_metrics(spark, data_dir), _RUN)
    return severity_df.select("metric_id", "metric", "run_ts", "value", "severity")


def metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the job log into named metric points for a monitoring service."""
    return events.to_metric_points(TableReader(spark, data_dir)["job_events"])


def job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each job attempt, including the error for failed attempts."""
    return events.attempt_outcomes(TableReader(spark, data_dir)["job_events"])
