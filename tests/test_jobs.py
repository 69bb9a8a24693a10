"""Tests for batch job outputs, idempotency and crash recovery."""

import csv
import json
from datetime import timedelta
from pathlib import Path

import pytest

from fairrent.cli import main
from fairrent.operators import dashboard, events
from fairrent.plans import backfill, training
from fairrent.plans.daily import run_daily
from fairrent.queries.jobs_sql import DAILY_BACKFILL
from fairrent.sources import files
from tests.made_up import (
    NOON,
    day,
    to_feed_record,
    listing,
    make_market_listings,
    model_version,
    make_page,
)
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    column,
    recorded_plans,
    records,
    run_sql,
)

TINY_EFFORT = training.Effort(trials=2, trial_trees=2, final_trees=3)
HISTORY = {
    "training_base": make_market_listings(60),
    "listings": make_market_listings(90, 40, days=range(4), seed=2),
}


def make_feed_listings(*prices):
    return [
        to_feed_record(listing(500 + n, price=price)) for n, price in enumerate(prices)
    ]


def read_stored_lines(store):
    [location] = store.locations()
    part_files = sorted(Path(location).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def collect_job_outcomes(workspace):
    attempts_df = events.attempt_outcomes(workspace.job_log.read())
    return attempts_df.orderBy("started_at").select("job_type", "outcome").collect()


def test_daily_job_writes_outputs_idempotently(open_workspace):
    pages = [
        make_page(1, 0, make_feed_listings(2000.0, None, 1700.0), on=9),
        make_page(2, 0, None, on=9),
    ]
    workspace = open_workspace(listing_pages=pages, **HISTORY)
    run_daily(workspace)
    result = run_daily(workspace)

    assert (result.day, result.measures["good_deals_count"]) == (day(9), 1)
    assert (
        workspace.raw_batches.read().count()
        == workspace.predictions.read().count()
        == 3
    )
    assert column(workspace.failed_pages.read(), "pull_id") == [2]
    assert workspace.training_set.read().count() == 133
    metrics_df = workspace.metrics.read().select(
        "run_id", "data_points", "prediction_mae"
    )
    assert metrics_df.collect() == [(f"daily_{day(9)}", 3, 150.0)]

    deal_report = csv.DictReader(read_stored_lines(workspace.deal_reports))
    assert [row["price_diff"] for row in deal_report] == ["-300.0", "0.0", ""]
    assert "Average Rent,$2000.00" in read_stored_lines(workspace.summaries)
    [drift_report] = map(json.loads, read_stored_lines(workspace.drift_reports))
    assert (len(drift_report["columns"]), drift_report["prediction_mae"]) == (10, 150.0)

    assert column(workspace.quality.read(), "missing_share") == [1 / 42]
    assert column(workspace.alerts.read(), "issue").count("Low data volume") == 1
    assert collect_job_outcomes(workspace) == [("daily_predictions", "success")] * 2
    points_df = events.to_metric_points(workspace.job_log.read()).select(
        "metric", "value"
    )
    assert {("good_deals_found", 1), ("data_quality_row_count", 3)} < set(
        points_df.collect()
    )


def test_empty_feed_falls_back_to_latest_stored_batch(open_workspace):
    workspace = open_workspace(listing_pages=[make_page(1, 0, [], on=9)], **HISTORY)
    assert run_daily(workspace).day == day(3)
    assert workspace.raw_batches.locations() == []

    run_daily(
        open_workspace(listing_pages=[make_page(2, 0, make_feed_listings(1.0), on=10)])
    )
    assert run_daily(open_workspace(listing_pages=[])).day == day(10)


def test_daily_job_raises_and_alerts_when_no_batch_exists(open_workspace):
    workspace = open_workspace(training_base=make_market_listings(5))
    with pytest.raises(LookupError, match="No data available"):
        run_daily(workspace, source="schedule", as_of=NOON)
    assert collect_job_outcomes(workspace) == [("daily_predictions", "failure")]
    [alert] = records(workspace.alerts.read())
    assert (alert["issue"], alert["recorded_at"]) == ("Pipeline Failure Alert", NOON)
    assert (
        "No data" in alert["error_text"]
        and json.loads(alert["context"])["source"] == "schedule"
    )


def test_smaller_corrected_batch_updates_outputs_and_keeps_undeclared_fields(
    open_workspace,
):
    original = [{"id": "x", "price": 1}, {"id": "b", "price": 9999}]
    undeclared_fields = {"daysOnMarket": 4, "listedDate": "2025-03-08"}
    corrected = [{"id": "b", "price": 1500, "history": {}, **undeclared_fields}]
    upsert_stats = []
    for entries in (original, corrected):
        workspace = open_workspace(
            listing_pages=[make_page(1, 0, entries, on=9)], **HISTORY
        )
        upsert_stats.append(run_daily(workspace).upsert)
    assert upsert_stats == [(2, 132, 0), (1, 132, 1)]
    for name in ("raw_batches", "predictions", "deal_reports", "training_set"):
        [row] = records(getattr(workspace, name).read().where("id = 'b'"))
        assert (row["price"], json.loads(row["undeclared"])) == (
            1500,
            undeclared_fields,
        )


def test_batch_without_prices_reports_prediction_summary(open_workspace):
    entries = [
        {k: v for k, v in record.items() if k != "price"}
        for record in make_feed_listings(1.0, 2.0)
    ]
    workspace = open_workspace(
        listing_pages=[make_page(1, 0, entries, on=9)], **HISTORY
    )
    # The second run falls back to the batch stored by the first run.
    for use_feed in (True, False):
        assert column(run_daily(workspace, use_feed).report, "price") == [None, None]
        [report] = map(json.loads, read_stored_lines(workspace.drift_reports))
        assert len(report["columns"]) == 9 and "prediction_mae" not in report
        assert (
            report["prediction_summary"]["p50"],
            report["share_missing_values"],
        ) == (2000, 0)
        metrics_df = workspace.metrics.read()
        assert metrics_df.select("target_drift", "prediction_rmse").collect() == [
            (0, 0)
        ]


def test_dashboard_reflects_daily_run_and_model_rollback(spark, open_workspace):
    workspace = open_workspace(
        listing_pages=[make_page(1, 0, make_feed_listings(2000.0), on=9)], **HISTORY
    )
    versions = [model_version(1, base_score=1000.0), model_version(2, pinned=True)]
    dashboard.create_recent_view(spark, workspace.metrics.as_view(), NOON, "followed")

    def run_and_collect_panels():
        run_daily(open_workspace(model_versions=versions))
        recent_df = spark.table("followed")
        end = NOON + timedelta(20)
        panels_df = dashboard.build_dashboard(
            workspace.metrics.read(), recent_df, NOON, end
        )
        return (
            panels_df.where("series = 'avg_predicted_price'")
            .select("panel", "value")
            .collect()
        )

    assert spark.table("followed").isEmpty()
    assert run_and_collect_panels() == [("price", 2000), ("recent", 2000)]
    workspace.registry.pin("run/1")
    assert run_and_collect_panels() == [("price", 1000), ("recent", 1000)]


def test_interrupted_backfill_hides_uncommitted_days_and_resumes(
    open_workspace, monkeypatch
):
    workspace = open_workspace(
        drift_baseline=make_market_listings(50, seed=3), **HISTORY
    )
    assert backfill.run_backfill(workspace, last_day=day(0)) == [day(0)]
    initial_locations = workspace.predictions.locations()

    def list_visible_files():
        names = ("predictions", "drift_reports", "metrics", "training_set")
        return [sorted(getattr(workspace, name).read().inputFiles()) for name in names]

    files_before = list_visible_files()
    snapshots = []
    write_text = files.write_text

    def snapshot_before_write(spark, location, text):
        """Record the files readers would see if this write crashed; raise on the final commit."""
        snapshots.append(list_visible_files())
        if "/commits/" in location:
            raise SimulatedCrash
        write_text(spark, location, text)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_text", snapshot_before_write)
        backfill.run_backfill(workspace)
    assert len(snapshots) > 6 and all(
        snapshot == files_before for snapshot in snapshots
    )
    assert set(column(workspace.predictions.read(), "batch_date")) == {day(0)}
    assert column(backfill.backfill_results(workspace), "batch_date") == [day(0)]

    assert backfill.run_backfill(workspace, days_per_step=2) == [day(1), day(2), day(3)]
    assert backfill.run_backfill(workspace) == []
    assert workspace.predictions.locations()[:1] == initial_locations
    assert workspace.predictions.read().count() == 90
    assert workspace.training_set.read().count() == 130
    expected = run_sql(workspace.tables.folder, DAILY_BACKFILL)
    assert_same_rows(records(backfill.backfill_results(workspace)), expected)


def test_high_rmse_model_triggers_alert_but_is_published(open_workspace):
    noisy_rows = [
        row | {"price": row["row_no"] * 7919.0 % 9000}
        for row in make_market_listings(150)
    ]
    workspace = open_workspace(training_base=noisy_rows)
    result = training.run_training(workspace, TINY_EFFORT)

    live = workspace.registry.live_model()
    assert (live.version, live.run_id, live.trees) == (
        4,
        result.run_id,
        result.fit.model.trees,
    )
    assert column(workspace.alerts.read(), "issue") == ["High RMSE detected"]
    assert column(workspace.quality.read(), "data_type") == ["training_data_local_base"]
    assert column(workspace.trials.read(), "rmse") == [
        trial.rmse for trial in result.search.trials
    ]
    assert column(workspace.fits.read(), "rmse") == [result.fit.holdout_rmse]


def test_holdout_rows_do_not_leak_into_tuning_or_fitting(open_workspace):
    rows = make_market_listings(150)
    first = training.run_training(open_workspace(training_base=rows), TINY_EFFORT)
    holdout_ids = set(column(first.examples.where("is_test"), "id"))
    outlier_values = {"price": 1e6, "property_type": "Barn"}
    modified_rows = [
        row | outlier_values if row["id"] in holdout_ids else row for row in rows
    ]
    second = training.run_training(
        open_workspace(training_base=modified_rows), TINY_EFFORT
    )
    assert (second.search, second.fit.model) == (first.search, first.fit.model)
    assert_same_rows(records(second.fit.model.codes), records(first.fit.model.codes))
    assert second.fit.holdout_rmse > 100 * first.fit.holdout_rmse


def test_training_reads_free_text_only_for_profiling(spark, open_workspace):
    workspace = open_workspace(**HISTORY)
    workspace.adopt_history()
    with recorded_plans(spark) as plans:
        training.run_training(workspace, training.Effort(1, 1, 1))
    [profile_plan] = [plan for plan in plans if "remarks" in plan]
    assert "duplicate_rows" in profile_plan


def test_failed_training_keeps_the_live_model_and_skips_scoring(open_workspace):
    workspace = open_workspace(training_base=[], listings=[listing(1, price=None)])
    with pytest.raises(ValueError, match="with a price"):
        training.run_training_then_daily(workspace, TINY_EFFORT)
    assert workspace.registry.live_model().version == 2
    assert collect_job_outcomes(workspace) == [("training", "failure")]
    assert column(workspace.alerts.read().dropna(subset="error_text"), "subject") == [
        "training"
    ]


def test_standalone_training_saves_run_id_without_changing_live_model(
    open_workspace, tmp_path
):
    (tmp_path / "extra.csv").write_text("price,id\n1500,x\n1500,x\n1600,x\n")
    workspace = open_workspace(training_base=make_market_listings(100))
    result = training.run_standalone_training(
        workspace, TINY_EFFORT, str(tmp_path / "extra.csv")
    )
    assert result.examples.count() == 102
    saved_run_id = (Path(workspace.folder) / training.RUN_ID_FILE).read_text()
    assert (
        saved_run_id
        == result.run_id
        == training.standalone_registry(workspace).live_model().run_id
    )
    assert workspace.registry.live_model().version == 2


def test_cli_runs_daily_job_from_page_files(open_workspace, tmp_path, capsys):
    workspace = open_workspace(training_base=make_market_listings(60))
    partition_dir = tmp_path / "pages" / f"batch_date={day(9)}" / "pull_id=1"
    partition_dir.mkdir(parents=True)
    (partition_dir / "0.json").write_text(
        json.dumps(make_feed_listings(1700.0, 2000.0))
    )

    def run_cli(*args):
        main([*args, "--input", workspace.tables.folder, "--output", workspace.folder])
        return capsys.readouterr().out

    daily_output = run_cli("daily", "--pages", str(tmp_path / "pages"))
    assert "home-500" in daily_output and "home-501" not in daily_output
    assert f"batch_date={day(9)}" in run_cli("report")
    assert "Low data volume" in run_cli("status")
    assert f"daily_{day(9)}" in run_cli("dashboard", "--end", str(day(10)))
    assert "version 1 is live" in run_cli("pin", "run/1") and "pinned_at" in run_cli(
        "models"
    )
    assert "Removed 62 listings" in run_cli("expire", "--as-of", "2030-01-01")
    assert "Archived 1 runs" in run_cli("archive", "--as-of", "2030-01-01")
    assert "60 rows" in run_cli("reset")


def test_model_queries_use_default_training_config_unless_cli_overrides(
    spark, monkeypatch
):
    configs = []

    def capture_config_and_crash(workspace, config):
        configs.append(config)
        raise SimulatedCrash

    monkeypatch.setattr(training, "run_training", capture_config_and_crash)
    command = [
        "query",
        "training_run",
        "--input",
        "unread",
        "--spark-log-level",
        "ERROR",
    ]
    for flags in ([], ["--trials", "3", "--trees", "10"]):
        with pytest.raises(SimulatedCrash):
            main(command + flags)
    assert configs == [training.Effort(50, 100, 1000), training.Effort(3, 100, 10)]
