"""Shared writers for job outputs: predictions, monitoring metrics, quality profiles and alerts."""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from fairrent.functions.times import daily_run_stamp, run_stamp_of, utc_now
from fairrent.model.scoring import Scorer
from fairrent.operators import quality
from fairrent.operators.alerts import QUALITY_RULES, Rule, fired
from fairrent.operators.distances import union_with_baseline
from fairrent.operators.monitoring import metrics_rows, monitor_batches
from fairrent.runtime import materialize, run_concurrently
from fairrent.schema import ARRIVAL_ORDER, UNDECLARED
from fairrent.sources.job_log import JobAttempt
from fairrent.sources.stores import RecordStore
from fairrent.sources.workspace import DRIFT_REPORT_TYPES, Workspace


def with_run_stamp(df: DataFrame) -> DataFrame:
    """Add ``run_stamp``, the partition key for a day's predictions and reports."""
    return df.withColumn("run_stamp", daily_run_stamp())


def record_predictions(
    workspace: Workspace, scorer: Scorer, batches: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Score, write and read back the batches for ``days``; omit ``price`` if the input lacks it."""
    workspace.predictions.replace(with_run_stamp(scorer(batches)), gather=len(days) > 1)
    predictions = workspace.predictions.read(run_stamp=map(run_stamp_of, days))
    return predictions if "price" in batches.columns else predictions.drop("price")


def write_run_records(
    store: RecordStore,
    run_id: str,
    record_type: str,
    records: Sequence[Mapping[str, Any]],
) -> None:
    """Write a run's records of one type, overwriting them on a rerun."""
    run_metadata = {"run_id": run_id, "recorded_at": utc_now()}
    store.put(
        f"{run_id}-{record_type}", [run_metadata | dict(record) for record in records]
    )


def record_alerts(
    workspace: Workspace,
    run_id: str,
    subject: str,
    metrics_df: DataFrame,
    rules: Sequence[Rule],
) -> dict[str, Any]:
    """Evaluate the rules on a one-row DataFrame, write the alerts and return the row as a dict."""
    metrics = (
        metrics_df.withColumn("fired", fired(rules)).first().asDict(recursive=True)
    )
    alerts = [{"subject": subject, **alert} for alert in metrics.pop("fired")]
    write_run_records(workspace.alerts, run_id, subject, alerts)
    return metrics


def record_quality(
    workspace: Workspace,
    attempt: JobAttempt,
    run_id: str,
    data_type: str,
    df: DataFrame,
) -> None:
    """Profile a dataset, write the profile and its alerts, and log the key metrics."""
    profile_df = quality.profile_datasets(
        {data_type: df.drop(*ARRIVAL_ORDER, UNDECLARED)}
    )
    profile = record_alerts(workspace, run_id, data_type, profile_df, QUALITY_RULES)
    write_run_records(workspace.quality, run_id, data_type, [profile])
    attempt.log(
        "quality",
        missing_values_pct=profile["missing_share"],
        **{
            key: profile[key]
            for key in ("data_type", "total_rows", "duplicate_rows", "avg_price")
        },
    )


def record_monitoring(
    workspace: Workspace, baseline: DataFrame, scored_df: DataFrame
) -> DataFrame:
    """Write a metrics row and drift report per date, and return the ``monitor_batches`` result."""
    monitoring_df = materialize(
        monitor_batches(union_with_baseline(baseline, scored_df, ["batch_date"]))
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.metrics.upsert(metrics_rows(monitoring_df)),
        lambda: workspace.drift_reports.replace(
            monitoring_df.select(*DRIFT_REPORT_TYPES)
        ),
    )
    return monitoring_df
