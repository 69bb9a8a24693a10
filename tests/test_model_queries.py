"""Tests for the model training queries, using holdout rows from sample and synthetic tables."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from fairrent.plans.training import Effort
from fairrent.queries.jobs_sql import DAILY_RUN
from fairrent.queries.shared_sql import SCORED
from fairrent.queries.training_data_sql import (
    ACCUMULATE,
    UNION_DISTINCT,
    WEEKLY_TRAINING_SETS,
)
from tests.made_up import make_learnable_tables, write_tables
from tests.support import QUERIES, records, run_sql, selected_tests

SMALL_EFFORT = Effort(trials=3, trial_trees=10, final_trees=10)


@pytest.fixture(scope="module", params=["sample", "made_up"])
def tables(request, small_tables, tmp_path_factory):
    if request.param == "sample":
        return small_tables
    return write_tables(tmp_path_factory.mktemp("learnable"), **make_learnable_tables())


@pytest.fixture(scope="module")
def started(request, spark, tables):
    """Submit the selected tests' queries to a thread pool. Tests must be named test_<query>."""
    query_names = {
        test.originalname.removeprefix("test_") for test in selected_tests(request)
    }

    def run_query(name):
        return pd.DataFrame(records(QUERIES[name](spark, tables, SMALL_EFFORT)))

    pool = ThreadPoolExecutor(max_workers=4)
    yield {f"test_{name}": pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, started):
    return started[request.node.originalname].result()


@pytest.fixture(scope="module")
def exact(tables):
    return lambda statement: pd.DataFrame(run_sql(tables, statement))


def root_mean_square(errors):
    return np.sqrt((errors**2).mean())


def assert_beats_mean_baseline(scored_df, mean_price):
    assert np.isfinite(scored_df["price_preds"]).all()
    mae = (scored_df["price"] - scored_df["price_preds"]).abs().mean()
    assert mae < 0.7 * (scored_df["price"] - mean_price).abs().mean()


def assert_valid_holdout(result, source_df):
    assert sorted(result["price"]) == sorted(source_df["price"].dropna())
    test_df = result[result["is_test"]]
    training_df = result[~result["is_test"]]
    assert 0.1 < len(test_df) / len(result) < 0.3
    assert_beats_mean_baseline(test_df, training_df["price"].mean())
    [reported_rmse] = result["holdout_rmse"].unique()
    assert reported_rmse == pytest.approx(
        root_mean_square(test_df["price"] - test_df["price_preds"])
    )


def test_training_run(result, exact):
    assert result["id"].is_unique
    assert_valid_holdout(result, exact(ACCUMULATE))


def test_standalone_training_run(result, exact):
    assert_valid_holdout(result, exact(UNION_DISTINCT))


def test_train_then_score(result, exact):
    assert sorted(result["seq_no"]) == list(range(1, len(exact(DAILY_RUN)) + 1))
    assert set(result["model_version"]) == {
        exact("FROM model_versions")["model_version"].max() + 1
    }
    assert (result["is_deal"] == (result["price"] - result["price_preds"] < -100)).all()
    assert_beats_mean_baseline(result, exact(ACCUMULATE)["price"].mean())


def test_train_price_model(result, exact):
    assert sorted(result["ingest_seq"]) == sorted(exact("FROM listings")["ingest_seq"])
    assert_beats_mean_baseline(result, exact("FROM training_base")["price"].mean())


def test_tune_price_model(result, exact):
    assert list(result["trial_no"]) == [1, 2, 3]
    assert set(result["example_rows"]) == {exact(ACCUMULATE)["price"].count()}
    [best] = result[result["is_best"]].itertuples()
    assert best.rmse == result["rmse"].min() < best.mean_rmse


def test_publish_model(result, exact):
    versions = exact("FROM model_versions")["model_version"]
    assert set(result["model_version"]) == {versions.max() + 1}
    assert set(result["registry_rows"]) == {len(versions) + 1}
    assert (result["fitted_preds"] == result["loaded_preds"]).all()
    assert result["loaded_preds"].nunique() > 1


def test_validate_new_model(result, exact):
    latest_week_filter = "batch_date >= (SELECT max(batch_date) - 6 FROM listings)"
    week_df = exact(f"FROM {SCORED} WHERE price IS NOT NULL AND {latest_week_filter}")
    [row] = result.itertuples()
    assert row.rated_rows == len(week_df)
    assert row.live_rmse == pytest.approx(root_mean_square(week_df["price_diff"]))
    assert row.new_mae < 0.7 * (week_df["price"] - week_df["price"].mean()).abs().mean()
    assert row.degraded == (row.new_rmse > row.live_rmse)


def test_weekly_retrain_backtest(result, exact):
    assert (result["mae"] < result["baseline_mae"]).all()
    assert result["rated_rows"].sum() == exact("FROM listings")["price"].count()
    weekly_df = result.merge(exact(WEEKLY_TRAINING_SETS))
    assert len(weekly_df) == len(result) - 1
    assert (weekly_df["train_rows"] == weekly_df["priced_rows"]).all()


def test_boosting_curve(result):
    assert list(result["round_no"]) == list(range(11))
    assert result["train_rmse"].is_monotonic_decreasing
    [best] = result[result["is_best"]].itertuples()
    assert best.round_no > 0 and best.holdout_rmse == result["holdout_rmse"].min()
