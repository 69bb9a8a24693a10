"""Streaming tests for late, duplicate and out-of-order data, and for crashes before commit."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from fairrent.queries.drift_sql import DAILY_METRICS
from fairrent.queries.streams_sql import STREAM_PRICE_DRIFT, STREAM_QUALITY_MONITOR
from fairrent.runtime import run_concurrently
from fairrent.schema import METRIC_COLUMNS
from fairrent.sources.feed import Paging
from fairrent.sources.workspace import Workspace
from fairrent.streaming.deal_alerts import DealAlerts
from fairrent.streaming.incremental import IncrementalRun
from fairrent.streaming.monitors import JobCounters, PriceDrift, QualityMonitor
from fairrent.streaming.page_ingest import PageIngest
from tests.made_up import (
    make_event,
    make_table_df,
    listing,
    make_market_listings,
    make_page,
    write_table,
)
from tests.support import SimulatedCrash, assert_same_rows, column, records, run_sql

ON_TIME = make_market_listings(60, days=[0, 1])
LATE = make_market_listings(70, 60, days=[1, 2], seed=2)


@pytest.fixture
def workspace(open_workspace):
    return open_workspace(
        listings=ON_TIME + LATE,
        training_base=[],
        drift_baseline=make_market_listings(40),
    )


@pytest.fixture
def deliver(tmp_path, monkeypatch):
    """Return a helper that writes one file to the landing directory and runs the stream.

    With ``crash``, the stream first fails between its writes and its commit, then restarts.
    """

    def write_and_process(stream, rows, crash=False):
        file_index = len(list(tmp_path.glob("landing/*")))
        write_table(tmp_path / "landing" / f"{file_index}.parquet", stream.table, rows)
        if crash:
            original_store = stream.store

            def store_then_crash(*batch_args):
                original_store(*batch_args)
                raise SimulatedCrash("after the writes")

            with monkeypatch.context() as patch:
                patch.setattr(stream, "store", store_then_crash)
                with pytest.raises(StreamingQueryException, match="after the writes"):
                    stream.catch_up()
        stream.catch_up()

    return write_and_process


def test_pull_is_emitted_once_after_all_pages_arrive(workspace, deliver, tmp_path):
    stream = PageIngest(workspace, tmp_path / "landing", Paging(page_size=2))
    first, middle = (
        make_page(1, n, [{"id": f"{n}a"}, {"id": f"{n}b"}]) for n in (0, 1)
    )
    last = make_page(1, 2, [{"id": "2a"}], on=1)

    deliver(
        stream,
        [
            last,
            first,
            make_page(2, 0, [{"id": "other"}]),
            make_page(3, 1, [{"id": "never"}]),
        ],
    )
    assert column(stream.read(), "id") == ["other"]
    deliver(stream, [middle, last], crash=True)
    deliver(stream, [first, middle, last, make_page(1, 3, [{"id": "surplus"}])])
    assert sorted(column(stream.read(), "id")) == [
        "0a",
        "0b",
        "1a",
        "1b",
        "2a",
        "other",
    ]


def test_deal_alert_is_emitted_once_per_price(workspace, deliver, tmp_path):
    stream = DealAlerts(workspace, tmp_path / "landing")

    def make_listings(*seq_price_pairs):
        return [listing(seq, id=None, price=price) for seq, price in seq_price_pairs]

    deliver(stream, make_listings((5, 1800.0), (4, 1800.0), (6, 1900.0)))
    deliver(stream, make_listings((1, 1800.0), (7, 1700.0)), crash=True)
    assert sorted(column(stream.read(), "ingest_seq")) == [4, 7]


@pytest.mark.parametrize(
    ("kind", "statement"),
    [(QualityMonitor, STREAM_QUALITY_MONITOR), (PriceDrift, STREAM_PRICE_DRIFT)],
    ids=["quality", "drift"],
)
def test_monitors_include_late_arriving_rows(
    workspace, deliver, tmp_path, kind, statement
):
    stream = kind(workspace, tmp_path / "landing")
    deliver(stream, ON_TIME)
    assert stream.read().count() == 2
    deliver(stream, LATE, crash=True)
    assert_same_rows(
        records(stream.read()), run_sql(workspace.tables.folder, statement)
    )


def test_job_counters_deduplicate_events_regardless_of_lateness(
    workspace, deliver, tmp_path
):
    stream = JobCounters(workspace, tmp_path / "landing")
    deliver(stream, [make_event(1, "start"), make_event(2, "start", minute=500_000)])
    deliver(
        stream,
        [make_event(1, "start"), make_event(3, "failure"), make_event(3, "failure")],
        crash=True,
    )
    counters_df = (
        stream.read().orderBy("log_date").select("messages", "starts", "failures")
    )
    assert counters_df.collect() == [(2, 1, 1), (1, 1, 0)]


def test_incremental_run_matches_batch_results(workspace, deliver, tmp_path):
    stream = IncrementalRun(workspace, tmp_path / "landing")
    deliver(stream, LATE)
    deliver(stream, ON_TIME + LATE[:5], crash=True)
    deliver(stream, [])

    assert sorted(column(stream.scored(), "ingest_seq")) == list(range(130))
    assert stream.read().count() == 130
    metrics_df = workspace.metrics.read().select("run_ts", *METRIC_COLUMNS)
    assert_same_rows(
        records(metrics_df), run_sql(workspace.tables.folder, DAILY_METRICS)
    )


def test_rows_read_per_micro_batch_do_not_grow_with_history(
    spark, workspace, tmp_path, monkeypatch
):
    input_files = []

    def track_input_files(read_method):
        def wrapper(*args, **kwargs):
            df = read_method(*args, **kwargs)
            input_files.extend(Path(urlparse(file).path) for file in df.inputFiles())
            return df

        return wrapper

    for name in ("load", "parquet"):
        monkeypatch.setattr(
            DataFrameReader, name, track_input_files(getattr(DataFrameReader, name))
        )

    def make_batch_rows(table, n):
        """Return a new day or pull, plus a late row or the final page for the previous one."""
        if table == "listings":
            return [listing(2 * n, on=n + 1), listing(2 * n + 1, on=n, price=1.0)]
        return [
            make_page(n + 1, 0, [{"id": "a"}] * 500, on=n + 1),
            make_page(n, min(n, 1), [{}], on=n),
        ]

    def count_rows_read(cls):
        output_dir, counts = tmp_path / cls.name, []
        stream = cls(
            Workspace(spark, workspace.tables.folder, str(output_dir)), "unused"
        )
        for batch_id in range(10):
            start = len(input_files)
            stream.store(
                make_table_df(
                    spark, stream.table, make_batch_rows(stream.table, batch_id)
                ),
                batch_id,
            )
            stream_files = {
                file for file in input_files[start:] if file.is_relative_to(output_dir)
            }
            counts.append(sum(pq.read_metadata(file).num_rows for file in stream_files))
        return stream, counts

    stream_classes = (PageIngest, PriceDrift, IncrementalRun)
    results = run_concurrently(
        spark, *(lambda cls=cls: count_rows_read(cls) for cls in stream_classes)
    )
    for _, counts in results:
        assert counts[2] > 0 and counts[2:] == [counts[2]] * 8
    page_ingest = results[0][0]
    assert column(page_ingest.held_pages(), "pull_id") == [10]
    assert page_ingest.read().count() == 1 + 9 * 501
