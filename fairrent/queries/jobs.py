"""End-to-end batch jobs, each run in a new scratch workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairrent.functions import json_text
from fairrent.operators.deals import is_deal
from fairrent.operators.history import batch_dates
from fairrent.operators.ordering import with_row_number
from fairrent.operators.rows import align_to_schema, with_column_evaluated_once
from fairrent.plans import backfill, daily, training
from fairrent.plans.training import Effort
from fairrent.queries.context import literal_column, create_scratch_workspace
from fairrent.runtime import create_local_df
from fairrent.schema import METRIC_TYPES, UNDECLARED
from fairrent.sources.training_set import UpsertResult
from fairrent.sources.workspace import BATCH_TYPES

# Maps each run summary column to its source metric.
_SUMMARY = {
    "total_predictions": "data_points",
    "avg_predicted_price": "avg_predicted_price",
    "avg_actual_price": "avg_actual_price",
    "price_diff_std": "price_diff_std",
    "best_deals_count": "good_deals_count",
    "prediction_drift": "prediction_drift",
    "target_drift": "target_drift",
    "num_drifted_columns": "num_drifted_columns",
    "share_missing_values": "share_missing_values",
}


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the landed feed pages and return its ranked deal report."""
    report_df = daily.run_daily(create_scratch_workspace(spark, data_dir)).report
    output_columns = (
        "deal_rank",
        "batch_date",
        "id",
        "station",
        "price",
        "price_preds",
        "price_diff",
    )
    return report_df.select(*output_columns, is_deal().alias("is_deal"))


def daily_run_from_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the latest stored batch instead of the feed and return its summary."""
    workspace = create_scratch_workspace(spark, data_dir)
    result = daily.run_daily(workspace, use_feed=False)
    return workspace.training_set.read().select(
        literal_column("batch_date", result.day, "date"),
        *(
            literal_column(name, result.measures[metric], METRIC_TYPES[metric])
            for name, metric in _SUMMARY.items()
        ),
        F.count("*").alias("training_rows"),
    )


def daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the older half of the batches, resume for the rest, and return per-day results."""
    workspace = create_scratch_workspace(spark, data_dir)
    if days := batch_dates(workspace.tables["listings"]):
        backfill.run_backfill(workspace, last_day=days[(len(days) - 1) // 2])
    backfill.run_backfill(workspace)
    return backfill.backfill_results(workspace)


def feed_to_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for each feed date and return the training set with undeclared fields."""
    workspace = create_scratch_workspace(spark, data_dir)
    workspace.adopt_history()
    runs = daily.run_feed_days(workspace)
    upsert_schema = {"fed_on": "date", **dict.fromkeys(UpsertResult._fields, "bigint")}
    upsert_records = (dict(zip(upsert_schema, (run.day, *run.upsert))) for run in runs)
    upsert_stats_df = create_local_df(spark, upsert_records, upsert_schema)

    training_df = align_to_schema(workspace.training_set.read(), BATCH_TYPES)
    parsed_df = with_column_evaluated_once(
        training_df, "extras", json_text.parse_object(F.col(UNDECLARED))
    )
    extras = F.col("extras")
    non_null_extras = F.filter(
        json_text.get_members(extras), lambda entry: entry["value"].isNotNull()
    )
    is_from_feed = extras.isNotNull() & (F.col("batch_date") == F.col("fed_on"))
    return parsed_df.join(F.broadcast(upsert_stats_df), is_from_feed, "left").select(
        "id",
        "batch_date",
        "price",
        F.sort_array(non_null_extras["key"]).alias("extra_keys"),
        json_text.as_text(json_text.get_member(extras, "listedDate")).alias(
            "listed_date"
        ),
        json_text.as_number(json_text.get_member(extras, "daysOnMarket"), True).alias(
            "days_on_market"
        ),
        *UpsertResult._fields,
    )


def rollback_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, pin the previous successfully trained model, and rerun the job."""
    workspace = create_scratch_workspace(spark, data_dir)
    original_model = daily.run_daily(workspace, use_feed=False).model
    original_preds_df = workspace.predictions.read().selectExpr(
        "ingest_seq", "price_preds AS old_preds"
    )

    is_candidate = F.col("training_completed") & (
        F.col("model_version") < original_model.version
    )
    candidates_df = workspace.registry.versions().where(is_candidate)
    run_id = candidates_df.agg(F.max_by("run_id", "model_version")).first()[0]
    workspace.registry.pin(original_model.run_id if run_id is None else run_id)
    restored_model = daily.run_daily(workspace, use_feed=False).model

    drift = workspace.metrics.read().agg(F.max("prediction_drift")).scalar()
    return (
        workspace.predictions.read()
        .join(original_preds_df, "ingest_seq")
        .select(
            *("ingest_seq", "id", "price"),
            literal_column("old_version", original_model.version, "bigint"),
            "old_preds",
            literal_column("model_version", restored_model.version, "bigint"),
            literal_column("run_id", restored_model.run_id, "string"),
            *("price_preds", "price_diff"),
            is_deal().alias("is_deal"),
            drift.alias("prediction_drift"),
        )
    )


def _predict_examples(result: training.TrainingResult) -> DataFrame:
    predictions_df = result.fit.model.predict(result.examples)
    run_id = literal_column("run_id", result.run_id, "string")
    return predictions_df.select("id", "price", "is_test", "price_preds", run_id)


def training_run(
    spark: SparkSession, data_dir: str, effort: Effort = Effort()
) -> DataFrame:
    """Run the weekly training job and return its examples scored by the published model."""
    result = training.run_training(create_scratch_workspace(spark, data_dir), effort)
    return _predict_examples(result).select(
        "*",
        literal_column("trials", len(result.search.trials), "int"),
        literal_column("trees", len(result.fit.model.trees), "int"),
        literal_column("best_rmse", result.search.best.rmse, "double"),
        literal_column("holdout_rmse", result.fit.holdout_rmse, "double"),
    )


def standalone_training_run(
    spark: SparkSession, data_dir: str, effort: Effort = Effort()
) -> DataFrame:
    """Train on the CSV loads and the base training set, and return the scored examples."""
    result = training.run_standalone_training(
        create_scratch_workspace(spark, data_dir), effort
    )
    holdout_rmse = literal_column("holdout_rmse", result.fit.holdout_rmse, "double")
    return _predict_examples(result).select("*", holdout_rmse)


def train_then_score(
    spark: SparkSession, data_dir: str, effort: Effort = Effort()
) -> DataFrame:
    """Publish a new model, run the daily job with it, and return the batch in ingestion order."""
    result = training.run_training_then_daily(
        create_scratch_workspace(spark, data_dir), effort
    )
    scored_df = result.report.select(
        "ingest_seq",
        "id",
        "station",
        "price",
        literal_column("model_version", result.model.version, "bigint"),
        "price_preds",
        "price_diff",
        is_deal().alias("is_deal"),
    )
    numbered_df = with_row_number(scored_df, "seq_no", ["ingest_seq"])
    return numbered_df.select("seq_no", *scored_df.drop("ingest_seq").columns)
