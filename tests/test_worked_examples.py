"""Tests against hand-computed results for threshold values, timestamp ties and range boundaries."""

from datetime import datetime, timedelta
from math import nan

import pytest

from tests.made_up import day, make_static_tables, listing, write_tables
from tests.support import QUERIES

END = datetime(2025, 3, 1)
TICK = timedelta(microseconds=1)
GRADED_METRICS = (
    "prediction_drift",
    "num_drifted_columns",
    "share_missing_values",
    "prediction_mae",
    "data_points",
)


def run(metric_id, run_ts, graded_values=(0.0, 0, 0.0, 0.0, 500), **metrics):
    return {
        "metric_id": metric_id,
        "run_ts": run_ts,
        **dict(zip(GRADED_METRICS, graded_values)),
        **metrics,
    }


def make_trial(trial_id, search_id, rmse):
    return {
        "trial_id": trial_id,
        "search_id": search_id,
        "started_at": END,
        "rmse": rmse,
    }


RUNS = [
    run(1, END - timedelta(30) - TICK),
    run(2, END - timedelta(30)),
    run(3, END - timedelta(7) - TICK, (nan, None, nan, None, None)),
    run(9, END - timedelta(7), (0.2, 2, 0.1, 150.0, 100), avg_actual_price=1800.0),
    run(5, END, (0.5, 5, 0.2, 250.0, 50), prediction_rmse=300.0),
    run(4, END, good_deals_count=2, target_drift=nan),
    run(7, END + TICK, (0.51, 6, 0.15, 251.0, 49), good_deals_count=9),
    run(6, END + TICK),
]
FAR_FROM_STATIONS = {"latitude": 0.0}
LISTINGS = [
    listing(1, 0, id="same"),
    listing(2, 0, id="cut", price=1.0),
    listing(3, 0, id="cut", price=1900.0),
    listing(4, 6, id="deal", price=1700.0),
    listing(5, 7, id="tie", price=1700.0),
    listing(6, 7, id="deal", price=1700.0, remarks="Only this changed."),
    listing(7, 21, id="let", price=100.0, status="Inactive"),
    listing(8, 21, id="far", price=1000.0, **FAR_FROM_STATIONS),
]


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    tables = write_tables(
        tmp_path_factory.mktemp("worked"),
        run_metrics=RUNS,
        tuning_trials=[
            make_trial(3, 1, 5.0),
            make_trial(2, 1, 5.0),
            make_trial(1, 1, nan),
            make_trial(4, 2, None),
        ],
        training_base=[listing(1, id="same"), listing(2, id="cut")],
        listings=LISTINGS,
        **make_static_tables(),
    )
    return (
        lambda name, *columns: QUERIES[name](spark, tables).select(*columns).collect()
    )


@pytest.mark.parametrize(
    ("panel", "measure", "points"),
    [
        ("drift_series", "prediction_drift", [(9, 0.2), (4, 0), (5, 0.5)]),
        ("drift_series", "target_drift", [(9, None), (4, None), (5, None)]),
        ("drifted_columns_series", "num_drifted_columns", [(9, 2), (4, 0), (5, 5)]),
        ("price_series", "avg_actual_price", [(9, 1800), (4, None), (5, None)]),
        ("deals_series", "good_deals_count", [(9, None), (4, 2), (5, None)]),
        ("error_series", "prediction_rmse", [(9, None), (5, 300)]),
        ("volume_series", "data_points", [(9, 100), (4, 500), (5, 50)]),
    ],
)
def test_panel_time_range_is_inclusive(answer, panel, measure, points):
    assert answer(panel, "metric_id", measure) == points


def test_points_are_numbered_per_series(answer):
    points = sorted(answer("dashboard_series", "series", "point_no", "metric_id"))
    assert len(points) == 7 * 3 + 2 * 2
    assert [point[1:] for point in points if point[0] == "data_points"] == [
        (1, 9),
        (2, 4),
        (3, 5),
    ]
    assert [point[1:] for point in points if point[0] == "prediction_mae"] == [
        (1, 9),
        (2, 5),
    ]


def test_latest_run_breaks_timestamp_ties_by_highest_metric_id(answer):
    assert answer("latest_missing_share", "value", "severity") == [(0.15, "warning")]
    assert answer("latest_prediction_drift", "value", "severity") == [
        (0.51, "critical")
    ]
    breakdown = answer("latest_deal_breakdown", "category", "value")
    assert breakdown == [("Good Deals", 9), ("Regular Listings", 40)]


def test_recent_metrics_lookback_is_exactly_thirty_days(answer):
    newest_first = list(enumerate([7, 6, 5, 4, 9, 3, 2, 1], start=1))
    assert sorted(answer("recent_metrics", "recency", "metric_id")) == newest_first[:-1]
    latest_runs = sorted(answer("latest_runs", "recency", "metric_id", "total_runs"))
    assert latest_runs == [(*row, 8) for row in newest_first]


def test_value_equal_to_threshold_does_not_breach_it(answer):
    rows = answer("severity_bands", "metric_id", "metric", "severity")
    severities = {row[:2]: row.severity for row in rows}
    assert [severities[9, name] for name in GRADED_METRICS] == ["ok"] * 5
    assert [severities[5, name] for name in GRADED_METRICS] == ["warning"] * 5
    assert [severities[7, name] for name in GRADED_METRICS] == [
        *["critical"] * 2,
        "warning",
        *["critical"] * 2,
    ]
    assert [severities[3, name] for name in GRADED_METRICS] == [None] * 5


def test_best_trial_picks_first_on_ties_and_excludes_failed_searches(answer):
    best_trials = answer(
        "best_trial", "search_id", "trial_id", "trial_count", "failed_count"
    )
    assert best_trials == [(1, 2, 3, 1)]


def test_change_log_tracks_only_base_columns(answer):
    changes = answer(
        "upsert_change_log", "ingest_seq", "change_type", "old_price", "new_price"
    )
    assert sorted(changes) == [
        (3, "update", 2000, 1900),
        (4, "insert", None, 1700),
        (5, "insert", None, 1700),
        (7, "insert", None, 100),
        (8, "insert", None, 1000),
    ]


def test_rent_trend_requires_consecutive_weeks(answer):
    columns = "station", "week_start", "listing_count", "median_price", "median_ratio"
    assert sorted(answer("station_rent_trends", *columns)) == [
        ("not close", day(21), 1, 1000, None),
        ("willow", day(0), 3, 1900, None),
        ("willow", day(7), 2, 1700, 17 / 19),
        ("willow", day(21), 1, 100, None),
    ]


def test_deal_requires_saving_above_100_and_best_deal_is_earliest_on_ties(answer):
    columns = "station", "listing_count", "deal_count", "avg_saving", "best_deal_id"
    assert sorted(answer("deals_by_station", *columns)) == [
        ("not close", 1, 1, 949.5, "far"),
        ("willow", 4, 2, 300, "tie"),
    ]
