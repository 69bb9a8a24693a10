"""Daily job: ingest, tag, score, monitor and report a batch, and upsert it into the training set.

Every output is keyed by batch date, so rerunning a day overwrites it without creating duplicates.
Predictions, reports, metrics and the training set are updated in one atomic commit.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairrent.functions.json_text import has_member
from fairrent.model.scoring import RentModel
from fairrent.operators import deals
from fairrent.operators.alerts import MONITORING_RULES
from fairrent.operators.events import DAILY_JOB
from fairrent.operators.history import batch_dates, get_latest_date, filter_by_dates
from fairrent.operators.rows import align_to_schema
from fairrent.plans.recording import (
    record_alerts,
    record_monitoring,
    record_predictions,
    record_quality,
)
from fairrent.runtime import broadcast_if_small, materialize, run_concurrently
from fairrent.schema import METRIC_COLUMNS
from fairrent.sources import feed
from fairrent.sources.job_log import JobAttempt
from fairrent.sources.training_set import UpsertResult
from fairrent.sources.workspace import PRICE_OMITTED, Workspace

NO_DATA_MESSAGE = "No data available - both fresh pull and cached data failed"


@dataclass(frozen=True)
class Batch:
    """One day's listings, with the ``listings`` table schema. ``price`` may be absent."""

    day: date
    rows: DataFrame

    @property
    def run_id(self) -> str:
        return f"daily_{self.day}"


@dataclass(frozen=True)
class DailyResult:
    """A daily run's batch date, scored rows with ``deal_rank``, metrics, model and upsert stats."""

    day: date
    report: DataFrame
    measures: dict[str, Any]
    model: RentModel
    upsert: UpsertResult


def run_daily(
    workspace: Workspace,
    use_feed: bool = True,
    paging: feed.Paging = feed.Paging(),
    source: str = "manual",
    as_of: datetime | None = None,
) -> DailyResult:
    """Process the latest date in the landed pages, falling back to the latest stored batch.

    A batch without the price column is monitored on its predictions alone. ``source`` records the
    run's trigger in the job log, and ``as_of`` is the alert timestamp if the run fails.
    """

    def load_latest_batch() -> Batch:
        return (
            use_feed and _ingest_latest_batch(workspace, paging)
        ) or _read_latest_stored_batch(workspace)

    with workspace.job_log.attempt(DAILY_JOB, source, as_of) as attempt:
        return _process_batch(workspace, attempt, load_latest_batch)


def run_feed_days(
    workspace: Workspace, paging: feed.Paging = feed.Paging(), source: str = "manual"
) -> list[DailyResult]:
    """Run the daily job for every date on which the landed pages have listings, oldest first."""
    landed = workspace.landed_pages()
    validated_pages = feed.validate_pages(landed, paging)
    results = []
    for day in batch_dates(feed.filter_accepted_pages(validated_pages)):
        with workspace.job_log.attempt(DAILY_JOB, source) as attempt:
            ingest = partial(_ingest, workspace, landed, validated_pages, day)
            results.append(_process_batch(workspace, attempt, ingest))
    return results


def _process_batch(
    workspace: Workspace, attempt: JobAttempt, load_batch: Callable[[], Batch]
) -> DailyResult:
    spark = workspace.spark
    batch, scorer, _ = run_concurrently(
        spark, load_batch, workspace.live_scorer, workspace.adopt_history
    )
    attempt.results.update(batch_date=batch.day, model_version=scorer.model.version)
    with workspace.all_or_nothing() as staged:
        baseline, scored_df = run_concurrently(
            spark,
            lambda: materialize(scorer(workspace.baseline())),
            lambda: record_predictions(staged, scorer, batch.rows, [batch.day]),
        )
        listings = scored_df.select(*batch.rows.columns)
        report, metrics, upsert_result, *_ = run_concurrently(
            spark,
            lambda: _write_deal_report(staged, scored_df),
            lambda: _monitor(staged, attempt, batch, baseline, scored_df),
            lambda: staged.training_set.upsert_run(listings),
            lambda: staged.summaries.replace(
                deals.build_report_summary(scored_df, ["run_stamp"])
            ),
            lambda: record_quality(
                staged, attempt, batch.run_id, "predictions", listings
            ),
        )
    attempt.results.update(
        total_predictions=metrics["data_points"],
        avg_predicted_price=metrics["avg_predicted_price"],
        best_deals_count=metrics["good_deals_count"],
        **upsert_result._asdict(),
    )
    return DailyResult(batch.day, report, metrics, scorer.model, upsert_result)


def _ingest_latest_batch(workspace: Workspace, paging: feed.Paging) -> Batch | None:
    """Ingest and store the listings for the feed's latest date, if there are any."""
    landed = workspace.landed_pages()
    day = get_latest_date(landed)
    if day is None:
        return None
    return _ingest(
        workspace,
        landed,
        feed.validate_pages(_select_pages_for_latest_pulls(landed, day), paging),
        day,
    )


def _ingest(
    workspace: Workspace, landed: DataFrame, checked: DataFrame, day: date
) -> Batch | None:
    """Write one day's listings, if any, as a raw batch and quarantine its failed pulls."""
    pages, checked = filter_by_dates(landed, [day]), filter_by_dates(checked, [day])
    accepted_pages = feed.filter_accepted_pages(checked)

    def write_listings() -> Batch | None:
        if accepted_pages.isEmpty():
            return None
        entries = feed.explode_entries(pages, feed.with_listing_offsets(accepted_pages))
        ingest_seq = F.expr("listings_before + pos + 1 AS ingest_seq")
        price_omitted = (~has_member(F.col("entry"), "price")).alias(PRICE_OMITTED)
        workspace.raw_batches.replace(
            feed.entries_to_listings(entries, ingest_seq, "batch_date", price_omitted)
        )
        return _read_raw_batch(workspace, day)

    def write_failed_pages() -> None:
        workspace.failed_pages.replace(
            feed.failed_pages(pages, checked), covering=[day]
        )

    batch, _ = run_concurrently(workspace.spark, write_listings, write_failed_pages)
    return batch


def _select_pages_for_latest_pulls(landed: DataFrame, day: date) -> DataFrame:
    """Select the pages for the latest day and any earlier day that shares a ``pull_id`` with it."""
    pull_ids = broadcast_if_small(
        filter_by_dates(landed, [day]).select("pull_id").distinct()
    )
    return filter_by_dates(
        landed, batch_dates(landed.join(pull_ids, "pull_id", "left_semi"))
    )


def _read_raw_batch(workspace: Workspace, day: date) -> Batch:
    """Read a raw batch written by this job, dropping ``price`` if every listing omitted it."""
    df = workspace.raw_batches.read(batch_date=[day])
    missing_columns = (
        ["price"] if df.where(f"{PRICE_OMITTED} IS NOT TRUE").isEmpty() else []
    )
    return Batch(day, df.drop(PRICE_OMITTED, *missing_columns))


def _read_latest_stored_batch(workspace: Workspace) -> Batch:
    """Read the latest raw batch or ``listings`` table batch, preferring the raw batch on a tie."""
    tables = workspace.tables
    days = workspace.raw_batches.keys()[-1:]
    batches = [_read_raw_batch(workspace, date.fromisoformat(day)) for day in days]
    if tables.has("listings") and (day := get_latest_date(tables["listings"])):
        missing_columns = {"price"} - set(tables.stored_columns("listings"))
        batches.append(
            Batch(
                day, filter_by_dates(tables["listings"], [day]).drop(*missing_columns)
            )
        )
    if not batches:
        raise LookupError(NO_DATA_MESSAGE)
    return max(batches, key=lambda batch: batch.day)


def _write_deal_report(workspace: Workspace, scored_df: DataFrame) -> DataFrame:
    """Write the whole batch as a CSV report, best deal first, and return the report."""
    report = align_to_schema(
        deals.rank_by_value(scored_df), workspace.deal_reports.types
    )
    workspace.deal_reports.replace(
        report.sortWithinPartitions("run_stamp", "deal_rank")
    )
    return report


def _monitor(
    workspace: Workspace,
    attempt: JobAttempt,
    batch: Batch,
    baseline: DataFrame,
    scored_df: DataFrame,
) -> dict[str, Any]:
    metrics_df = record_monitoring(workspace, baseline, scored_df).select(
        *METRIC_COLUMNS
    )
    metrics = record_alerts(
        workspace, batch.run_id, "monitoring", metrics_df, MONITORING_RULES
    )
    log_fields = ("prediction_drift", "num_drifted_columns", "share_missing_values")
    attempt.log("drift", **{name: metrics[name] for name in log_fields})
    return metrics
