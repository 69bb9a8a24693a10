"""Backfill job: produce the daily job's stored outputs for a range of historical batches.

Each step processes multiple days in one Spark plan. Its outputs are committed atomically with
the list of completed days, so an interrupted step is reprocessed on the next run.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairrent.functions.times import daily_run_id
from fairrent.model.scoring import Scorer
from fairrent.operators.history import batch_dates, filter_by_dates, upsert_statistics
from fairrent.operators.rows import union_by_name
from fairrent.plans.recording import record_monitoring, record_predictions
from fairrent.runtime import materialize, run_concurrently
from fairrent.sources.workspace import Workspace

BACKFILL_JOB = "backfill"
DAYS_PER_STEP = 31
COMPLETED_DAY_TYPES = {
    "batch_date": "date",
    "best_deal_seq": "bigint",
    "training_rows": "bigint",
}


def run_backfill(
    workspace: Workspace,
    first_day: date = date.min,
    last_day: date = date.max,
    days_per_step: int = DAYS_PER_STEP,
) -> list[date]:
    """Process and return the pending days from ``first_day`` to ``last_day``, oldest first."""
    listings = workspace.tables["listings"]
    with workspace.job_log.attempt(BACKFILL_JOB) as attempt:
        completed_days = set(batch_dates(read_completed_days(workspace)))
        days_in_range = {
            day for day in batch_dates(listings) if first_day <= day <= last_day
        }
        pending_days = sorted(days_in_range - completed_days)
        attempt.results.update(days=len(pending_days))
        if not pending_days:
            return pending_days

        history_df = filter_by_dates(listings, completed_days | days_in_range)
        scorer = workspace.live_scorer()
        baseline, upsert_stats = run_concurrently(
            workspace.spark,
            lambda: materialize(scorer(workspace.baseline())),
            lambda: materialize(
                upsert_statistics(workspace.tables["training_base"], history_df)
            ),
        )
        for days in batched(pending_days, days_per_step):
            with workspace.all_or_nothing() as staged:
                _process_days(staged, scorer, baseline, upsert_stats, days)
    return pending_days


def _process_days(
    workspace: Workspace,
    scorer: Scorer,
    baseline: DataFrame,
    upsert_stats: DataFrame,
    days: Sequence[date],
) -> None:
    best_deals, _ = run_concurrently(
        workspace.spark,
        partial(_score_and_monitor, workspace, scorer, baseline, days),
        partial(
            workspace.training_set.upsert,
            filter_by_dates(workspace.tables["listings"], days),
        ),
    )
    results = best_deals.join(upsert_stats, "batch_date").selectExpr(
        "batch_date", "best_deal_seq", "final_size AS training_rows"
    )
    workspace.backfilled_days.publish(
        union_by_name(read_completed_days(workspace), results)
    )


def _score_and_monitor(
    workspace: Workspace, scorer: Scorer, baseline: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Write predictions and monitoring results for ``days``, and return each day's best deal."""
    batches = filter_by_dates(workspace.tables["listings"], days)
    scored_df = record_predictions(workspace, scorer, batches, days)
    best_expr = "min_by(ingest_seq, if(price_diff IS NULL, null, struct(price_diff, ingest_seq)))"
    best_deals, _ = run_concurrently(
        workspace.spark,
        lambda: materialize(
            scored_df.groupBy("batch_date").agg(F.expr(f"{best_expr} AS best_deal_seq"))
        ),
        lambda: record_monitoring(workspace, baseline, scored_df),
    )
    return best_deals


def read_completed_days(workspace: Workspace) -> DataFrame:
    """Read each completed day's best deal and the training set size after its upsert."""
    return workspace.backfilled_days.read(COMPLETED_DAY_TYPES)


def backfill_results(workspace: Workspace) -> DataFrame:
    """Return each completed day's stored results and its row count in the metrics table."""
    metric_columns = (
        "data_points",
        "good_deals_count",
        "prediction_mae",
        "target_drift",
    )
    all_metrics = union_by_name(
        workspace.metrics.read(), workspace.metrics.read_archive()
    )
    run_metrics = all_metrics.groupBy("run_id").agg(
        *(F.max(name).alias(name) for name in metric_columns),
        F.count("*").alias("metrics_rows"),
    )
    completed_df = read_completed_days(workspace).withColumn("run_id", daily_run_id())
    return completed_df.join(run_metrics, "run_id").select(
        "batch_date", *metric_columns, "best_deal_seq", "training_rows", "metrics_rows"
    )
