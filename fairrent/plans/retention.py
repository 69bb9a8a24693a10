"""Retention job: remove listings outside the retention window from the training set."""

from datetime import date

from pyspark.sql import functions as F

from fairrent.functions.times import subtract_months
from fairrent.sources.workspace import Workspace

RETENTION_JOB = "training_retention"
RETENTION_MONTHS = 12


def expire_training_rows(
    workspace: Workspace, as_of: date, months: int = RETENTION_MONTHS
) -> int:
    """Remove listings last seen more than ``months`` before ``as_of``; return the number removed.

    Base set rows have no date but predate all batches, so they expire once any batch is dated on
    or before the cutoff. The base table and the raw batches are not modified.
    """
    cutoff = subtract_months(as_of, months)
    with workspace.job_log.attempt(RETENTION_JOB) as attempt:
        workspace.adopt_history()
        rows_removed = workspace.training_set.expire(
            cutoff, _has_batch_on_or_before(workspace, cutoff)
        )
        attempt.results.update(bound=cutoff, rows_removed=rows_removed)
    return rows_removed


def _has_batch_on_or_before(workspace: Workspace, cutoff: date) -> bool:
    if any(
        date.fromisoformat(batch_date) <= cutoff
        for batch_date in workspace.raw_batches.keys()
    ):
        return True
    tables = workspace.tables
    date_filter = F.col("batch_date") <= cutoff
    return (
        tables.has("listings") and not tables["listings"].where(date_filter).isEmpty()
    )
