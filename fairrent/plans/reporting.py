"""Reporting job: build the full monitoring report for previously scored days."""

from datetime import date

from pyspark.sql import functions as F

from fairrent.operators.diagnostics import monitoring_report
from fairrent.operators.distances import union_with_baseline
from fairrent.sources.workspace import Workspace

REPORTING_JOB = "monitoring_report"


def report_stored_days(
    workspace: Workspace, first_day: date = date.min, last_day: date = date.max
) -> None:
    """Write a report for each day in the range, overwriting any existing one.

    Drift detection requires the baseline and current data to be scored by the same model, so the
    days are rescored with the live model.
    """
    with workspace.job_log.attempt(REPORTING_JOB):
        in_range = F.col("batch_date").between(
            first_day.isoformat(), last_day.isoformat()
        )
        predictions = workspace.predictions.read().where(in_range)
        comparison_df = workspace.live_scorer()(
            union_with_baseline(workspace.baseline(), predictions, ["batch_date"])
        )
        workspace.monitoring_reports.replace(
            monitoring_report(comparison_df), gather=True
        )
