"""Hyperparameter search for the rent model and best-trial selection from logged searches."""

import math
import random
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairrent.model.fitting import ModelTrainer, Hyperparameters
from fairrent.operators.rows import null_non_finite
from fairrent.operators.sampling import SEED
from fairrent.runtime import materialize, run_concurrently

TRIALS = 50
TRIAL_TREES = 100
PARALLEL_TRIALS = 4


@dataclass(frozen=True)
class SearchSpace:
    """The (min, max) bounds of each hyperparameter. Row subsampling is disabled by default."""

    learning_rate: tuple[float, float] = (0.01, 0.3)
    max_depth: tuple[int, int] = (3, 9)
    min_child_weight: tuple[float, float] = (1.0, 10.0)
    min_split_gain: tuple[float, float] = (0.0, 1.0)
    subsample: tuple[float, float] = (1.0, 1.0)


@dataclass(frozen=True)
class Trial:
    """A hyperparameter candidate with its 1-based trial number and validation MSE."""

    number: int
    parameters: Hyperparameters
    mse: float

    @property
    def rmse(self) -> float:
        return math.sqrt(self.mse)

    def as_record(self) -> dict[str, Any]:
        """Return the trial as a flat dict keyed by column name."""
        metrics = {"mse": self.mse, "rmse": self.rmse}
        return {"trial_no": self.number, **asdict(self.parameters), **metrics}


@dataclass(frozen=True)
class SearchResult:
    """All trials, plus the validation RMSE of a baseline that always predicts the mean."""

    trials: list[Trial]
    mean_rmse: float

    @property
    def best(self) -> Trial:
        """The trial with the lowest RMSE. Ties go to the earliest trial."""
        return min(self.trials, key=lambda trial: trial.rmse)


def sample_candidates(
    count: int, seed: int = SEED, space: SearchSpace = SearchSpace()
) -> list[Hyperparameters]:
    """Sample ``count`` hyperparameter candidates uniformly from the search space."""
    rng = random.Random(seed)
    return [
        Hyperparameters(
            learning_rate=rng.uniform(*space.learning_rate),
            max_depth=rng.randint(*space.max_depth),
            min_child_weight=rng.uniform(*space.min_child_weight),
            min_split_gain=rng.uniform(*space.min_split_gain),
            subsample=rng.uniform(*space.subsample),
        )
        for _ in range(count)
    ]


def search_parameters(
    train_df: DataFrame,
    validation_df: DataFrame,
    num_trials: int = TRIALS,
    num_trees: int = TRIAL_TREES,
    seed: int = SEED,
    at_once: int = PARALLEL_TRIALS,
    space: SearchSpace = SearchSpace(),
) -> SearchResult:
    """Run a random search, fitting on ``train_df`` and evaluating on ``validation_df``.

    Trials are independent, so up to ``at_once`` run concurrently on the cluster.
    """
    trainer = ModelTrainer(train_df, seed)
    eval_df = materialize(trainer.vectors(validation_df))
    mean_rmse = eval_df.selectExpr("sqrt(avg(label * label))").first()[0]
    if mean_rmse is None:
        raise ValueError("There are too few listings with a price to tune on")

    def run_trial(number: int, parameters: Hyperparameters) -> Trial:
        predictions_df = trainer.boost(parameters, num_trees).transform(eval_df)
        return Trial(
            number,
            parameters,
            RegressionEvaluator(metricName="mse").evaluate(predictions_df),
        )

    candidates = enumerate(sample_candidates(num_trials, seed, space), start=1)
    tasks = [partial(run_trial, *candidate) for candidate in candidates]
    return SearchResult(
        run_concurrently(train_df.sparkSession, *tasks, at_once=at_once), mean_rmse
    )


def get_best_trials(trials_df: DataFrame) -> DataFrame:
    """Return the trial with the lowest ``rmse`` per ``search_id``, with total and failed counts.

    Trials with a null or non-finite RMSE count as failed. Ties go to the lowest ``trial_id``.
    Searches in which every trial failed are omitted.
    """
    trial_struct = F.struct(
        *(name for name in trials_df.columns if name != "search_id")
    )
    sort_key = F.when(F.isnotnull("rmse"), F.struct("rmse", "trial_id"))
    return (
        null_non_finite(trials_df)
        .groupBy("search_id")
        .agg(
            F.min_by(trial_struct, sort_key).alias("best"),
            F.count("*").alias("trial_count"),
            F.count_if(F.isnull("rmse")).alias("failed_count"),
        )
        .where("best IS NOT NULL")
        .select("search_id", "best.*", "trial_count", "failed_count")
    )
