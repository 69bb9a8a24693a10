"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from tests.support import QUERIES, get_physical_plan, recorded_plans

pytestmark = pytest.mark.usefixtures("like_a_cluster")

SHUFFLE_PATTERN = re.compile(r"\bExchange ")


@pytest.fixture
def plan(spark, small_tables):
    return lambda name: get_physical_plan(QUERIES[name](spark, small_tables))


@pytest.mark.parametrize(
    "name",
    [
        "assign_station",
        "score_listings",
        "good_deals",
        "label_encode",
        "align_for_drift",
    ],
)
def test_row_wise_queries_avoid_shuffles_and_per_row_python_udfs(plan, name):
    plan_text = plan(name)
    assert not SHUFFLE_PATTERN.search(plan_text)
    assert not re.search("BatchEvalPython|NestedLoop|Cartesian", plan_text)


def test_prediction_filter_evaluates_model_once(plan):
    assert plan("custom_deals").count("walk_trees(") == 1


@pytest.mark.parametrize("name", ["daily_metrics", "write_drift_report"])
def test_monitoring_scans_and_scores_listings_once(spark, small_tables, name):
    with recorded_plans(spark) as plans:
        QUERIES[name](spark, small_tables).collect()
    assert "".join(plans).count("/listings.parquet]") == 1


def test_predictions_are_stored_and_exported_without_a_sort(spark, small_tables):
    with recorded_plans(spark) as plans:
        QUERIES["write_predictions"](spark, small_tables)
    write_plans = [plan_text for plan_text in plans if "WriteFiles" in plan_text]
    assert len(write_plans) == 2
    assert not any(re.search(r"\bSort\b", plan_text) for plan_text in write_plans)


def test_scoring_prunes_free_text_column(plan):
    assert "remarks" not in plan("scoring_summary")


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("search_area", "GreaterThanOrEqual(latitude,40.6"),
        ("volume_series", "GreaterThanOrEqual(run_ts,"),
    ],
)
def test_filters_are_pushed_down_to_scan(plan, name, pushed):
    assert pushed in plan(name).partition("PushedFilters")[2]


@pytest.mark.parametrize(
    ("name", "thinning"),
    [("dedup_keep_last", "partial_max_by"), ("top_deals", "10, Partial")],
)
def test_hot_keys_are_reduced_map_side_before_single_shuffle(plan, name, thinning):
    _, before_shuffle = SHUFFLE_PATTERN.split(plan(name))
    assert thinning in before_shuffle
