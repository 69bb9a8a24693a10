"""Metrics and outcomes from the job log. Events may be redelivered; each ``event_id`` counts once."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairrent.functions.json_text import (
    as_number,
    as_text,
    json_type,
    get_member,
    parse_object,
)
from fairrent.operators.rows import union_by_name, with_column_evaluated_once
from fairrent.runtime import create_local_df

DAILY_JOB = "daily_predictions"
TRAINING_JOB = "training"

# Maps each daily counter to the SQL predicate for the events it counts.
COUNTERS = {
    "messages": "true",
    "starts": "kind = 'start'",
    "successes": "kind = 'success'",
    "failures": "kind = 'failure'",
}


class MetricSpec(NamedTuple):
    """Defines ``metric`` as the payload field ``key`` times ``scale``, for events of ``kind``.

    If ``key`` is None, each matching event has a value of 1.
    """

    kind: str
    key: str | None
    metric: str
    only_job: str | None = None
    scale: int = 1


# The metric names expected by the monitoring service, and the source of each value.
METRIC_SPECS = (
    MetricSpec("start", None, "pipeline_start"),
    MetricSpec("success", None, "pipeline_success"),
    MetricSpec("failure", None, "pipeline_failure"),
    MetricSpec("success", "total_predictions", "daily_predictions_count", DAILY_JOB),
    MetricSpec("success", "best_deals_count", "good_deals_found", DAILY_JOB),
    MetricSpec("success", "avg_predicted_price", "avg_predicted_price", DAILY_JOB),
    MetricSpec("success", "best_rmse", "training_rmse", TRAINING_JOB),
    MetricSpec("success", "training_samples", "training_data_size", TRAINING_JOB),
    MetricSpec("quality", "missing_values_pct", "data_quality_missing_pct", scale=100),
    MetricSpec("quality", "total_rows", "data_quality_row_count"),
    MetricSpec("quality", "duplicate_rows", "data_quality_duplicates"),
    MetricSpec("quality", "avg_price", "avg_price"),
    MetricSpec("performance", "rmse", "model_rmse"),
    MetricSpec("performance", "training_samples", "training_samples"),
    MetricSpec("performance", "test_samples", "test_samples"),
    MetricSpec("drift", "prediction_drift", "prediction_drift_score"),
    MetricSpec("drift", "num_drifted_columns", "num_drifted_columns"),
    MetricSpec("drift", "share_missing_values", "missing_values_share"),
)
_METRIC_SPEC_TYPES = {
    "kind": "string",
    "key": "string",
    "metric": "string",
    "only_job": "string",
    "scale": "int",
}


def _with_parsed_payload(events: DataFrame) -> DataFrame:
    """Parse ``payload`` for ``_payload_field``; it becomes null unless it is a JSON object."""
    return with_column_evaluated_once(events, "payload", parse_object(F.col("payload")))


def _payload_field(key: Column | str) -> Column:
    return get_member(F.col("payload"), key)


def to_metric_points(
    events: DataFrame, specs: Sequence[MetricSpec] = METRIC_SPECS
) -> DataFrame:
    """Return one row per event and metric: (event_id, metric, logged_at, dimension, value)."""
    specs_df = create_local_df(
        events.sparkSession, (spec._asdict() for spec in specs), _METRIC_SPEC_TYPES
    )
    scaled_value = as_number(_payload_field(F.col("key"))) * F.col("scale")
    dimension = """CASE kind WHEN 'quality' THEN data_type WHEN 'performance' THEN 'training'
                             WHEN 'drift' THEN 'monitoring' ELSE job_type END AS dimension"""
    matched = (
        _with_parsed_payload(events.distinct())
        .withColumn("data_type", as_text(_payload_field("data_type")))
        .join(F.broadcast(specs_df), "kind")
        .where("only_job IS NULL OR only_job = job_type")
    )
    return (
        with_column_evaluated_once(
            matched, "value", F.when(F.isnull("key"), 1.0).otherwise(scaled_value)
        )
        .where("value IS NOT NULL")
        .selectExpr("event_id", "metric", "logged_at", dimension, "value")
    )


def extract_rmse_values(events: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the RMSE of each training event and daily run: (origin, source_id, alert_ts, rmse)."""
    performance_events = _with_parsed_payload(events.where("kind = 'performance'"))
    training_rmse = performance_events.withColumn(
        "rmse", as_number(_payload_field("rmse"))
    ).selectExpr(
        "'training' AS origin", "event_id AS source_id", "logged_at AS alert_ts", "rmse"
    )
    daily_rmse = metrics.selectExpr(
        "'daily' AS origin",
        "metric_id AS source_id",
        "run_ts AS alert_ts",
        "prediction_rmse AS rmse",
    )
    return union_by_name(training_rmse.distinct(), daily_rmse)


def attempt_outcomes(events: DataFrame) -> DataFrame:
    """Return each attempt's start time, end time, outcome and, if it failed, error message.

    Only min and max aggregates are used, so the events do not need to be deduplicated first.
    """
    end_event = "struct(logged_at, event_id, kind, if(kind = 'failure', payload, null) AS payload)"
    attempts = events.groupBy("attempt_id").agg(
        F.expr("min(struct(logged_at, event_id, job_type)).job_type AS job_type"),
        F.expr("min(if(kind = 'start', logged_at, null)) AS started_at"),
        F.expr(f"max(if(kind IN ('success', 'failure'), {end_event}, null)) AS ending"),
    )
    outcomes = attempts.selectExpr(
        "attempt_id",
        "job_type",
        "started_at",
        "ending.logged_at AS ended_at",
        "coalesce(ending.kind, 'unfinished') AS outcome",
        "ending.payload",
    )
    error_text = as_text(_payload_field("error"))
    return (
        _with_parsed_payload(outcomes)
        .withColumn("error_text", error_text)
        .drop("payload")
    )


def logged_failures(events: DataFrame) -> DataFrame:
    """Return deduplicated failure events, with ``error_text`` if the payload's error is a string."""
    failures = events.where("kind = 'failure'").distinct()
    error = F.when(
        json_type(_payload_field("error")) == "text", as_text(_payload_field("error"))
    )
    return (
        _with_parsed_payload(failures).withColumn("error_text", error).drop("payload")
    )


def daily_counters(distinct_events: DataFrame) -> DataFrame:
    """Compute ``COUNTERS`` per day and job type. The events must already be deduplicated."""
    counts = (
        F.expr(f"count_if({predicate}) AS {name}")
        for name, predicate in COUNTERS.items()
    )
    return distinct_events.groupBy(
        F.expr("date(logged_at) AS log_date"), "job_type"
    ).agg(*counts)
