"""Training jobs: load, split, tune, fit and publish.

Test rows are excluded from both tuning and fitting, so the holdout error measures the published
model itself on unseen data.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from fairrent.model.fitting import (
    FINAL_TREES,
    ModelTrainer,
    Hyperparameters,
    build_feature_table,
    priced,
)
from fairrent.model.scoring import RentModel
from fairrent.model.tuning import (
    PARALLEL_TRIALS,
    TRIAL_TREES,
    TRIALS,
    SearchResult,
    search_parameters,
)
from fairrent.operators.alerts import PERFORMANCE_RULES
from fairrent.operators.deals import compute_prediction_errors
from fairrent.operators.events import TRAINING_JOB
from fairrent.operators.rows import union_distinct_rows
from fairrent.operators.sampling import SEED, held_out
from fairrent.plans.daily import DailyResult, run_daily
from fairrent.plans.recording import write_run_records, record_alerts, record_quality
from fairrent.runtime import materialize, run_concurrently, materialize_as_parquet
from fairrent.schema import LISTING_COLUMNS
from fairrent.sources import csv_loads, files
from fairrent.sources.feed import Paging
from fairrent.sources.job_log import JobAttempt
from fairrent.sources.registry import ModelRegistry, new_run_id
from fairrent.sources.training_set import load_first_available
from fairrent.sources.workspace import Workspace

RUN_ID_FILE = "run_id.txt"
ACCUMULATED = "accumulated"


@dataclass(frozen=True)
class Effort:
    """Trial and tree counts for a training run. Each parallel trial caches its own examples."""

    trials: int = TRIALS
    trial_trees: int = TRIAL_TREES
    final_trees: int = FINAL_TREES
    parallel_trials: int = PARALLEL_TRIALS


@dataclass(frozen=True)
class FitResult:
    """A fitted model with its training and test row counts and holdout RMSE."""

    model: RentModel
    training_rows: int
    test_rows: int
    holdout_rmse: float | None


@dataclass(frozen=True)
class TrainingResult:
    """The result of a training run, including its examples with their ``is_test`` flag."""

    run_id: str
    examples: DataFrame
    search: SearchResult
    fit: FitResult


def load_training_data(
    workspace: Workspace, remote_base: str | None = None, use_accumulated: bool = True
) -> tuple[str, DataFrame]:
    """Return the label of the first available training source and its latest row per id."""
    locations = {
        ACCUMULATED: workspace.training_set_folder if use_accumulated else None,
        "s3_base": remote_base,
        "local_base": workspace.tables.location("training_base"),
        "legacy": f"{workspace.tables.folder}/training_load.csv",
    }
    return load_first_available(
        workspace.spark, {label: path for label, path in locations.items() if path}
    )


def prepare_examples(
    workspace: Workspace, listings: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Materialize features for priced listings, with ``is_test`` and ``is_validation`` flags."""
    split_flags = {
        "is_test": held_out(keys),
        "is_validation": held_out(keys, seed=SEED + 1),
    }
    flagged_df = priced(listings).withColumns(split_flags)
    return materialize(
        build_feature_table(flagged_df, workspace.stations, "id", *split_flags)
    )


def tune(
    workspace: Workspace, run_id: str, examples: DataFrame, effort: Effort
) -> SearchResult:
    """Tune hyperparameters on the training split of prepared examples, and record every trial."""
    non_test_df = examples.where("NOT is_test")
    train_df = non_test_df.where("NOT is_validation")
    validation_df = non_test_df.where("is_validation")
    search = search_parameters(
        train_df,
        validation_df,
        effort.trials,
        effort.trial_trees,
        at_once=effort.parallel_trials,
    )
    records = [
        trial.as_record() | {"trees": effort.trial_trees} for trial in search.trials
    ]
    write_run_records(workspace.trials, run_id, "trials", records)
    return search


def fit_and_evaluate(
    workspace: Workspace,
    run_id: str,
    examples: DataFrame,
    parameters: Hyperparameters = Hyperparameters(),
    trees: int = FINAL_TREES,
) -> FitResult:
    """Fit on the training split of prepared examples, and record the error on the test split.

    A high error triggers an alert but does not fail the run.
    """
    trainer = ModelTrainer(examples.where("NOT is_test"))
    model = trainer.fit(parameters, trees)
    metrics_df = compute_prediction_errors(model.score(examples.where("is_test")))
    metrics = record_alerts(workspace, run_id, "model", metrics_df, PERFORMANCE_RULES)
    write_run_records(
        workspace.fits, run_id, "fit", [asdict(parameters) | metrics | {"trees": trees}]
    )
    return FitResult(model, trainer.size, metrics["rated_rows"], metrics["rmse"])


def _train(
    workspace: Workspace,
    attempt: JobAttempt,
    run_id: str,
    examples: DataFrame,
    effort: Effort,
) -> TrainingResult:
    search = tune(workspace, run_id, examples, effort)
    fit = fit_and_evaluate(
        workspace, run_id, examples, search.best.parameters, effort.final_trees
    )
    split_sizes = {"training_samples": fit.training_rows, "test_samples": fit.test_rows}
    attempt.log("performance", rmse=fit.holdout_rmse, **split_sizes)
    best_trial = {
        "best_rmse": search.best.rmse,
        "best_params": asdict(search.best.parameters),
    }
    attempt.results.update(run_id=run_id, **best_trial, **split_sizes)
    return TrainingResult(run_id, examples, search, fit)


def run_training(
    workspace: Workspace,
    effort: Effort = Effort(),
    remote_base: str | None = None,
    use_accumulated: bool = True,
    source: str = "manual",
) -> TrainingResult:
    """Run weekly training. Publishing comes last, so a failure leaves the live model unchanged."""
    run_id = new_run_id()
    with workspace.job_log.attempt(TRAINING_JOB, source) as attempt:
        if use_accumulated:
            workspace.adopt_history()
            workspace.training_set.compact()
        label, loaded_df = load_training_data(workspace, remote_base, use_accumulated)
        # The compacted set is a plain table; only the other sources still need deduplication.
        df = loaded_df if label == ACCUMULATED else materialize_as_parquet(loaded_df)
        result, _ = run_concurrently(
            workspace.spark,
            lambda: _train(
                workspace, attempt, run_id, prepare_examples(workspace, df), effort
            ),
            lambda: record_quality(
                workspace, attempt, run_id, f"training_data_{label}", df
            ),
        )
        workspace.registry.publish(result.fit.model, run_id)
    return result


def standalone_registry(workspace: Workspace) -> ModelRegistry:
    """Return the model registry for standalone runs, which is separate from the daily job's."""
    return ModelRegistry(workspace.spark, f"{workspace.folder}/standalone_registry")


def merge_base_and_csv_loads(
    workspace: Workspace, csv_files: str | None = None
) -> DataFrame:
    """Union and deduplicate the base set and ``csv_files`` (default: the ``csv_loads`` table)."""
    if csv_files:
        raw_df = csv_loads.read_files(workspace.spark, csv_files)
    else:
        raw_df = workspace.tables["csv_loads"]
    parsed_df = csv_loads.parse_loads(raw_df)
    return union_distinct_rows(
        [parsed_df, workspace.tables["training_base"]], LISTING_COLUMNS
    )


def run_standalone_training(
    workspace: Workspace,
    effort: Effort = Effort(),
    csv_files: str | None = None,
    source: str = "manual",
) -> TrainingResult:
    """Train on the base set and CSV loads and write the run id file; the live model is unchanged."""
    run_id = new_run_id()
    with workspace.job_log.attempt(TRAINING_JOB, source) as attempt:
        # A single id can account for a large share of the rows, so split by row instead of by id.
        examples = prepare_examples(
            workspace, merge_base_and_csv_loads(workspace, csv_files), LISTING_COLUMNS
        )
        result = _train(workspace, attempt, run_id, examples, effort)
        standalone_registry(workspace).publish(result.fit.model, run_id)
        files.write_text(workspace.spark, f"{workspace.folder}/{RUN_ID_FILE}", run_id)
    return result


def run_training_then_daily(
    workspace: Workspace,
    effort: Effort = Effort(),
    paging: Paging = Paging(),
    source: str = "manual",
) -> DailyResult:
    """Train and publish a new model, then run the daily job, which loads it from the registry."""
    run_training(workspace, effort, source=source)
    return run_daily(workspace, paging=paging, source=source)
