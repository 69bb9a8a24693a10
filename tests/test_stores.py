from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fairrent.functions.times import subtract_months
from fairrent.operators.history import accumulated
from fairrent.plans.retention import expire_training_rows
from fairrent.plans.training import load_training_data
from fairrent.runtime import create_local_df
from fairrent.schema import LISTING_COLUMNS
from fairrent.sources import files
from fairrent.sources.metrics_table import MetricsTable
from fairrent.sources.stores import VersionedStore, find_superseded_dirs
from fairrent.sources.training_set import TrainingSet, load_first_available
from tests.made_up import NOON, day, make_event, make_table_df, listing
from tests.support import SimulatedCrash, assert_same_rows, column, records, stopping_at

BASE = [listing(1, id="a"), listing(2, id="a", price=1.0), listing(3, id="b")]
HEADER = "id,latitude,longitude,propertyType,bedrooms,bathrooms,yearBuilt,lotSize,price"


def runs(spark, *rows):
    column_types = {
        "run_id": "string",
        "run_ts": "timestamp_ntz",
        "target_drift": "double",
    }
    return create_local_df(
        spark, [dict(zip(column_types, row)) for row in rows], column_types
    )


def test_replace_overwrites_only_matching_date_partitions(spark, open_workspace):
    store = open_workspace().raw_batches
    assert store.read().isEmpty()
    store.replace(
        make_table_df(spark, "listings", [listing(1, 0), listing(2, 1), listing(3, 1)])
    )
    store.replace(make_table_df(spark, "listings", [listing(4, 1)]))
    with stopping_at(files, "publish_text"):
        store.replace(make_table_df(spark, "listings", [listing(5, 0), listing(6, 2)]))
    assert sorted(column(store.read(), "ingest_seq")) == [1, 4]
    assert column(store.read(batch_date=[day(1), day(2)]), "ingest_seq") == [4]
    assert [Path(path).name for path in store.locations()] == [
        f"batch_date={day(n)}" for n in (0, 1)
    ]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 0, 2)])
def test_upserts_are_idempotent_and_order_independent(spark, tmp_path, order):
    base_df = make_table_df(spark, "training_base", BASE)
    rows = [
        listing(9 - n, n % 3, id=key)
        for n, key in enumerate(["a", "a", None, "c", None, "c"])
    ]
    batches_df = make_table_df(spark, "listings", rows)
    training_set = TrainingSet(base_df, str(tmp_path), max_increments=2)
    for day_offset in order:
        batch_df = batches_df.where(F.col("batch_date") == day(day_offset))
        training_set.upsert(
            batch_df.withColumns({"price_preds": F.lit(1.0), "floor": F.lit(3)})
        )

    stored_df = training_set.read()
    assert "floor" in stored_df.columns and "price_preds" not in stored_df.columns
    assert_same_rows(
        records(stored_df.select(*LISTING_COLUMNS)),
        records(accumulated(base_df, batches_df)),
    )


def test_corrected_batch_overwrites_original(spark, tmp_path):
    training_set = TrainingSet(make_table_df(spark, "training_base", []), str(tmp_path))
    for price in (5.0, 4.0):
        training_set.upsert(make_table_df(spark, "listings", [listing(1, price=price)]))
    assert column(training_set.read(), "price") == [4.0]


def test_later_run_for_same_date_takes_precedence_regardless_of_ingest_seq(
    spark, tmp_path
):
    training_set = TrainingSet(
        make_table_df(spark, "training_base", BASE), str(tmp_path), max_increments=1
    )
    batches = [
        [listing(1, id=None), listing(2, id="b", price=9999.0), listing(3, id=None)],
        [listing(1, on=1, id="a", price=7.0)],
        [listing(1, id="b", price=1500.0), listing(2, id="a", price=8.0)],
    ]
    reports = [
        training_set.upsert_run(make_table_df(spark, "listings", batch))
        for batch in batches
    ]
    assert reports == [(3, 3, 3), (1, 3, 1), (2, 3, 2)]
    training_set.upsert(make_table_df(spark, "listings", batches[0]))
    prices = dict(training_set.read().select("id", "price").collect())
    assert prices == {"a": 7, "b": 1500, None: 2000}


def test_listings_expire_by_last_seen_date(open_workspace):
    batches = [listing(1, 0, id="a"), listing(2, 0, id="gone"), listing(3, 1, id="a")]
    workspace = open_workspace(training_base=BASE, listings=batches)

    def expire(cutoff):
        removed_count = expire_training_rows(workspace, cutoff.replace(year=2026))
        return removed_count, sorted(column(workspace.training_set.read(), "id"))

    assert expire(day(-1)) == (0, ["a", "b", "gone"])
    assert expire(day(0)) == (1, ["a", "gone"])
    with stopping_at(files, "publish_text"):
        expire(day(1))
    assert [expire(day(1)), expire(day(1))] == [(1, ["a"]), (0, ["a"])]
    assert subtract_months(date(2024, 3, 31), 13) == date(2023, 2, 28)


def test_current_version_is_resolved_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(files, "list_names")
    store = VersionedStore(spark, str(tmp_path))
    for version in range(1, 20):
        with store.new_version():
            assert store.parts() == [f"version={version - 1}"][: version - 1]
        assert store.current().number == version


def test_failed_writes_leave_training_set_unchanged(spark, tmp_path):
    base_df = make_table_df(spark, "training_base", BASE)
    training_set = TrainingSet(base_df, str(tmp_path))
    training_set.upsert(make_table_df(spark, "listings", [listing(1, id="c")]))
    with stopping_at(files, "publish_text"):
        training_set.upsert(make_table_df(spark, "listings", [listing(2, id="d")]))
    with stopping_at(files, "publish_text"):
        training_set.reset()
    assert sorted(column(training_set.read(), "id")) == ["a", "b", "c"]

    training_set.reset()
    assert_same_rows(records(training_set.read()), records(base_df))


def test_training_data_loads_from_first_available_source(
    spark, open_workspace, tmp_path
):
    workspace = open_workspace()
    remote_path = tmp_path / "remote.csv"

    def load_source_and_prices(**options):
        source, df = load_training_data(workspace, str(remote_path), **options)
        return source, dict(df.select("id", "price").collect())

    with pytest.raises(FileNotFoundError):
        load_source_and_prices()
    (tmp_path / "in" / "training_load.csv").write_text(
        f"{HEADER}\nx,,,,,,,,5\nx,,,,,,,,4\n"
    )
    assert load_source_and_prices() == ("legacy", {"x": 4.0})
    open_workspace(training_base=BASE)
    assert load_source_and_prices() == ("local_base", {"a": 1.0, "b": 2000.0})
    remote_path.write_text(f"{HEADER}\ny,,,,,,,,6\n")
    assert load_source_and_prices() == ("s3_base", {"y": 6.0})
    workspace.training_set.reset()
    assert load_source_and_prices() == ("accumulated", {"a": 1.0, "b": 2000.0})
    assert load_source_and_prices(use_accumulated=False)[0] == "s3_base"


def test_training_data_requires_model_columns(spark, tmp_path):
    (tmp_path / "thin.csv").write_text("id,price\na,1\n")
    with pytest.raises(ValueError, match="lacks latitude, longitude, property_type"):
        load_first_available(spark, {"thin": str(tmp_path / "thin.csv")})


def test_append_deduplicates_runs_and_upsert_updates_them(spark, tmp_path):
    table = MetricsTable(spark, str(tmp_path))
    table.append(runs(spark, ("a", NOON, None), ("a", NOON, None)))
    [first_record] = records(table.read())
    assert (first_record["target_drift"], first_record["data_points"]) == (None, 0)
    assert first_record["created_at"] > NOON

    table.append(runs(spark, ("a", NOON, 0.5), ("b", NOON, 0.1)))
    table.upsert(runs(spark, ("b", NOON, 0.2), ("c", NOON, 0.3)))
    assert column(table.read().orderBy("run_id"), "target_drift") == [None, 0.2, 0.3]
    assert first_record in records(table.read())


def test_metrics_write_is_atomic_and_rewrites_only_its_date_partition(spark, tmp_path):
    table = MetricsTable(spark, str(tmp_path))
    table.append(runs(spark, *((f"run{n}", NOON + timedelta(n)) for n in range(3))))
    files_before = set(table.read().inputFiles())
    with stopping_at(files, "publish_text"):
        table.append(runs(spark, ("lost", NOON)))
    assert set(table.read().inputFiles()) == files_before

    table.upsert(runs(spark, ("run0", NOON, 0.5)))
    changed_files = files_before ^ set(table.read().inputFiles())
    assert changed_files and all(
        f"run_date={NOON.date()}" in file for file in changed_files
    )


def test_null_run_ts_fails_entire_append(spark, tmp_path):
    table = MetricsTable(spark, str(tmp_path))
    table.append(runs(spark, ("a", NOON)))
    with pytest.raises(Exception, match="needs a run_ts"):
        table.append(runs(spark, ("b", NOON), ("c", None)))
    assert column(table.read(), "run_id") == ["a"]


def test_archive_does_not_lose_or_duplicate_rows(spark, tmp_path):
    table = MetricsTable(spark, str(tmp_path))
    ages = {
        "old": timedelta(30, microseconds=1),
        "edge": timedelta(30),
        "future": timedelta(-1),
    }
    runs_df = runs(spark, *((run_id, NOON - age) for run_id, age in ages.items()))

    def get_live_and_archived_ids():
        return [
            sorted(column(df, "run_id")) for df in (table.read(), table.read_archive())
        ]

    table.append(runs_df)
    with stopping_at(files, "publish_text"):
        table.archive(NOON)
    assert get_live_and_archived_ids() == [["edge", "future", "old"], []]
    assert [table.archive(NOON), table.archive(NOON)] == [1, 0]
    table.upsert(runs_df)
    assert get_live_and_archived_ids() == [["edge", "future"], ["old"]]
    table.archive(NOON + timedelta(99))
    assert get_live_and_archived_ids() == [[], ["edge", "future", "old"]]


def test_only_unreferenced_dirs_are_superseded(spark, open_workspace):
    workspace = open_workspace(training_base=BASE)
    for days in ([0, 1], [1], [1]):
        workspace.raw_batches.replace(
            make_table_df(spark, "listings", [listing(n, n) for n in days])
        )
    workspace.training_set.reset()
    workspace.training_set.reset()
    workspace.training_set.upsert(make_table_df(spark, "listings", [listing(1)]))
    workspace.metrics.append(runs(spark, ("old", NOON - timedelta(99)), ("new", NOON)))
    workspace.metrics.archive(NOON)
    workspace.metrics.upsert(runs(spark, ("new", NOON, 0.1)))

    superseded_dirs = find_superseded_dirs(spark, workspace.folder)
    assert {path.removeprefix(f"{workspace.folder}/") for path in superseded_dirs} == {
        f"raw_batches/version=1/batch_date={day(1)}",
        "raw_batches/version=2",
        "training_set/version=1",
        "metrics/version=1",
    }


def test_job_log_records_success_and_failure(open_workspace):
    log = open_workspace().job_log
    with log.attempt("training", "schedule") as attempt:
        attempt.results["best_rmse"] = 1.5
    with pytest.raises(SimulatedCrash), log.attempt("training"):
        raise SimulatedCrash("no disk")
    assert log.read().orderBy("logged_at").select("kind", "payload").collect() == [
        ("start", '{"source": "schedule"}'),
        ("success", '{"best_rmse": 1.5}'),
        ("start", '{"source": "manual"}'),
        ("failure", '{"error": "Stop: no disk"}'),
    ]


def test_each_logged_failure_creates_one_alert(spark, open_workspace):
    workspace = open_workspace()
    # Synthetic payloads, including one with truncated JSON.
    payloads = [
        '{"error": "a\\nb", "ctx": {"k": 1, "k": 2}}',
        '{"error": 5}',
        '{"error": "',
        None,
    ]
    failures = [
        make_event(n, "failure", payload, minute=1e-6)
        for n, payload in enumerate(payloads)
    ]
    for events in (failures[:2] * 2, [*failures, make_event(9, "Failure")]):
        workspace.job_log.file_failures(make_table_df(spark, "job_events", events))
    alerts_df = workspace.alerts.read().orderBy("event_id")
    assert column(alerts_df, "error_text") == ["a\nb", None, None, None]
    assert set(column(alerts_df, "recorded_at")) == {NOON + timedelta(microseconds=60)}
