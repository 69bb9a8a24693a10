"""Queries for training, tuning, publishing and evaluating rent models.

These queries train on all rows and use the weekly job's trial and tree counts unless a different
``Effort`` is passed.
"""

from pyspark.sql import DataFrame, SparkSession

from fairrent.model import evaluation
from fairrent.model.fitting import ModelTrainer
from fairrent.model.tuning import get_best_trials
from fairrent.operators import history
from fairrent.plans import training
from fairrent.plans.training import Effort
from fairrent.queries.context import literal_column, create_scratch_workspace
from fairrent.runtime import create_local_df, run_concurrently
from fairrent.schema import MODEL_COLUMNS
from fairrent.sources.registry import new_run_id
from fairrent.sources.tables import TableReader
from fairrent.sources.workspace import Workspace

# MLlib gradient boosting has no L1 or L2 regularization, so reg_alpha and reg_lambda stay null.
_TRIAL_TYPES = {
    "trial_no": "int",
    "example_rows": "bigint",
    "trees": "int",
    "learning_rate": "double",
    "max_depth": "int",
    "min_child_weight": "double",
    "reg_alpha": "double",
    "reg_lambda": "double",
    "mse": "double",
    "rmse": "double",
    "mean_rmse": "double",
    "is_best": "boolean",
}


def _build_examples(workspace: Workspace, batches_df: DataFrame) -> DataFrame:
    accumulated_df = history.accumulated(
        workspace.tables["training_base"], batches_df, MODEL_COLUMNS
    )
    return training.prepare_examples(workspace, accumulated_df)


def _fit_on_base(
    workspace: Workspace, run_id: str, effort: Effort
) -> training.FitResult:
    _, base_df = training.load_training_data(workspace, use_accumulated=False)
    examples_df = training.prepare_examples(workspace, base_df)
    return training.fit_and_evaluate(
        workspace, run_id, examples_df, trees=effort.final_trees
    )


def train_price_model(
    spark: SparkSession, data_dir: str, effort: Effort = Effort()
) -> DataFrame:
    """Fit a model on the base training set and score every daily listing with it."""
    workspace = create_scratch_workspace(spark, data_dir)
    fit_result = _fit_on_base(workspace, new_run_id(), effort)
    predictions_df = fit_result.model.predict(
        workspace.stations.tag(workspace.tables["listings"])
    )
    holdout_rmse = literal_column("holdout_rmse", fit_result.holdout_rmse, "double")
    return predictions_df.select("ingest_seq", "price", "price_preds", holdout_rmse)


def tune_price_model(
    spark: SparkSession, data_dir: str, effort: Effort = Effort()
) -> DataFrame:
    """Tune hyperparameters on the accumulated training set and return one row per trial."""
    workspace = create_scratch_workspace(spark, data_dir)
    examples_df = _build_examples(workspace, workspace.tables["listings"])
    search, example_count = run_concurrently(
        spark,
        lambda: training.tune(workspace, new_run_id(), examples_df, effort),
        examples_df.count,
    )
    common_fields = {
        "example_rows": example_count,
        "trees": effort.trial_trees,
        "mean_rmse": search.mean_rmse,
    }
    records = [
        t.as_record() | common_fields | {"is_best": t is search.best}
        for t in search.trials
    ]
    return create_local_df(spark, records, _TRIAL_TYPES)


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trial with the lowest RMSE from each logged hyperparameter search."""
    return get_best_trials(
        TableReader(spark, data_dir).raw("tuning_trials").drop("started_at")
    )


def publish_model(
    spark: SparkSession, data_dir: str, effort: Effort = Effort()
) -> DataFrame:
    """Publish a new model and score every listing with both the fitted and reloaded copies."""
    workspace = create_scratch_workspace(spark, data_dir)
    registry = workspace.registry
    run_id = new_run_id()
    fitted_model = _fit_on_base(workspace, run_id, effort).model
    registry.publish(fitted_model, run_id)
    loaded_model, version_count = run_concurrently(
        spark, registry.live_model, registry.versions().count
    )

    tagged_df = workspace.stations.tag(workspace.tables["listings"])
    return loaded_model.predict(
        fitted_model.predict(tagged_df, "fitted_preds"), "loaded_preds"
    ).select(
        "ingest_seq",
        literal_column("model_version", loaded_model.version, "bigint"),
        literal_column("run_id", loaded_model.run_id, "string"),
        literal_column("registry_rows", version_count, "bigint"),
        "fitted_preds",
        "loaded_preds",
    )


def validate_new_model(
    spark: SparkSession, data_dir: str, effort: Effort = Effort()
) -> DataFrame:
    """Compare a retrained model with the live model on the latest week, held out from both."""
    workspace = create_scratch_workspace(spark, data_dir)
    train_df, holdout_df = history.split_latest(workspace.tables["listings"], days=7)
    trainer = ModelTrainer(_build_examples(workspace, train_df))
    candidate_model, live_model = run_concurrently(
        spark,
        lambda: trainer.fit(trees=effort.final_trees),
        workspace.registry.live_model,
    )
    errors_df = evaluation.compare_candidate(
        workspace.stations.tag(holdout_df), candidate_model, live_model
    )
    return errors_df.select(literal_column("train_rows", trainer.size, "bigint"), "*")


def weekly_retrain_backtest(
    spark: SparkSession, data_dir: str, effort: Effort = Effort()
) -> DataFrame:
    """Retrain on the data accumulated as of each Sunday and evaluate on the following week."""
    workspace = create_scratch_workspace(spark, data_dir)
    base_df = workspace.tables["training_base"]
    listings_df = workspace.tables["listings"]
    return evaluation.backtest_weeks(
        base_df,
        listings_df,
        workspace.stations,
        effort.final_trees,
        effort.parallel_trials,
    )


def boosting_curve(
    spark: SparkSession, data_dir: str, effort: Effort = Effort()
) -> DataFrame:
    """Return training and holdout error per boosting iteration, to help choose the tree count."""
    workspace = create_scratch_workspace(spark, data_dir)
    examples_df = _build_examples(workspace, workspace.tables["listings"])
    splits = examples_df.where("NOT is_test"), examples_df.where("is_test")
    return evaluation.compute_learning_curve(*splits, effort.trial_trees)
