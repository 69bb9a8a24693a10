"""Rent model evaluation: version comparisons, weekly backtests and learning curves."""

import math
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import partial
from itertools import batched, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairrent.functions.times import next_sunday
from fairrent.model.fitting import (
    FINAL_TREES,
    ModelTrainer,
    Hyperparameters,
    build_feature_table,
    priced,
)
from fairrent.model.scoring import RentModel
from fairrent.model.tuning import PARALLEL_TRIALS, TRIAL_TREES
from fairrent.operators import history
from fairrent.operators.deals import error_aggregates, is_deal
from fairrent.operators.rows import union_by_name
from fairrent.operators.stations import StationIndex
from fairrent.runtime import create_local_df, materialize, run_concurrently
from fairrent.schema import ARRIVAL_ORDER, MODEL_COLUMNS

MODELS_PER_SCAN = 8

BACKTEST_TYPES = {
    "training_date": "date",
    "train_rows": "bigint",
    "rated_rows": "bigint",
    "baseline_mae": "double",
    "mae": "double",
    "rmse": "double",
}
CURVE_TYPES = {
    "round_no": "int",
    "example_rows": "bigint",
    "train_rmse": "double",
    "holdout_rmse": "double",
    "is_best": "boolean",
}


def compare_versions(
    tagged_df: DataFrame, models: Iterable[RentModel], live: RentModel
) -> DataFrame:
    """Return each model's error metrics, deal count and deal disagreements with the live model.

    Each group of ``MODELS_PER_SCAN`` models shares one scan, and only aggregates are shuffled.
    """
    all_models = chain(
        [live], (model for model in models if model.version != live.version)
    )
    scored = live.score(priced(tagged_df))
    groups = batched(all_models, MODELS_PER_SCAN)
    return union_by_name(
        *(materialize(_compare_with_live(scored, group, live)) for group in groups)
    )


def _compare_with_live(
    scored: DataFrame, models: Sequence[RentModel], live: RentModel
) -> DataFrame:
    metrics = []
    for index, model in enumerate(models):
        residual_expr = "price_diff"
        if model is not live:
            scored = model.predict(scored, f"preds_{index}")
            residual_expr = f"price - preds_{index}"
        is_model_deal = is_deal(F.expr(residual_expr))
        metrics.append(
            F.struct(
                F.lit(model.version).cast("bigint").alias("model_version"),
                F.lit(model is live).alias("is_live"),
                F.count("*").alias("rated_rows"),
                *error_aggregates(residual_expr),
                F.count_if(is_model_deal).alias("deal_count"),
                F.count_if(is_model_deal != is_deal()).alias("flipped_deals"),
            )
        )
    return (
        scored.agg(F.array(*metrics).alias("records"))
        .select(F.inline("records"))
        .drop("mse")
    )


def compare_candidate(
    tagged_df: DataFrame, candidate: RentModel, live: RentModel
) -> DataFrame:
    """Return one row with both models' error metrics on the same listings.

    ``degraded`` is true if the candidate has a higher RMSE than the live model.
    """
    predictions = candidate.predict(
        live.predict(priced(tagged_df), "live_preds"), "new_preds"
    )
    errors = predictions.agg(
        F.count("*").alias("rated_rows"),
        *error_aggregates("price - live_preds", "live_"),
        *error_aggregates("price - new_preds", "new_"),
    )
    return errors.drop("live_mse", "new_mse").withColumn(
        "degraded", F.expr("new_rmse > live_rmse")
    )


def backtest_weeks(
    base: DataFrame,
    batches: DataFrame,
    stations: StationIndex,
    trees: int = FINAL_TREES,
    parallelism: int = PARALLEL_TRIALS,
) -> DataFrame:
    """Run a walk-forward backtest: train on data as of each Sunday, evaluate on the next week.

    The history is shuffled once for all Sundays. Up to ``parallelism`` weeks run concurrently.
    """
    spark = batches.sparkSession
    listings = union_by_name(base, batches).select(*MODEL_COLUMNS, *ARRIVAL_ORDER)
    examples = priced(history.weekly_versions(listings))
    week_starts = batches.select(F.date_sub(next_sunday(), 7).alias("batch_date"))
    versions, sundays = run_concurrently(
        spark,
        lambda: materialize(
            build_feature_table(examples, stations, "valid_from", "valid_until")
        ),
        lambda: history.batch_dates(week_starts),
    )

    def evaluate_week(sunday: date) -> dict:
        trainer = ModelTrainer(history.as_of_sunday(versions, sunday))
        test_df = priced(
            batches.where(F.col("batch_date").between(sunday, sunday + timedelta(6)))
        )
        record = {"training_date": sunday, "train_rows": trainer.size}
        if not trainer.size:
            return record | {"rated_rows": test_df.count()}
        scored = trainer.fit(trees=trees).score(stations.tag(test_df))
        errors = scored.agg(
            F.count("*").alias("rated_rows"),
            F.avg(F.abs(F.col("price") - trainer.mean_price)).alias("baseline_mae"),
            *error_aggregates(),
        )
        return record | errors.first().asDict()

    tasks = [partial(evaluate_week, sunday) for sunday in sundays]
    return create_local_df(
        spark, run_concurrently(spark, *tasks, at_once=parallelism), BACKTEST_TYPES
    )


def compute_learning_curve(
    train_df: DataFrame, holdout_df: DataFrame, trees: int = TRIAL_TREES
) -> DataFrame:
    """Compute train and holdout RMSE per boosting round of one fit. Round 0 predicts the mean."""
    spark = train_df.sparkSession
    trainer = ModelTrainer(train_df)
    gbt_model = trainer.boost(Hyperparameters(), trees)

    def evaluate_rounds(df: DataFrame) -> tuple[int, list[float]]:
        vectors = trainer.vectors(df)
        row_count, baseline_mse = vectors.selectExpr(
            "count(*)", "avg(label * label)"
        ).first()
        if not row_count:
            raise ValueError("There are too few listings with a price to hold some out")
        mse_by_round = [
            baseline_mse,
            *gbt_model.evaluateEachIteration(vectors, "squared"),
        ]
        return row_count, [math.sqrt(mse) for mse in mse_by_round]

    (train_count, train_rmse), (holdout_count, holdout_rmse) = run_concurrently(
        spark, partial(evaluate_rounds, train_df), partial(evaluate_rounds, holdout_df)
    )
    best_round = holdout_rmse.index(min(holdout_rmse))
    records = [
        {
            "round_no": round_no,
            "example_rows": train_count + holdout_count,
            "train_rmse": train_rmse[round_no],
            "holdout_rmse": holdout_rmse[round_no],
            "is_best": round_no == best_round,
        }
        for round_no in range(len(holdout_rmse))
    ]
    return create_local_df(spark, records, CURVE_TYPES)
