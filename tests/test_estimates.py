"""Check that estimates, splits and samples stay within their stated error bounds."""

import math

import numpy as np
import pytest

from fairrent.operators.sampling import draw_sample, held_out
from fairrent.operators.sketches import estimate_growth
from fairrent.queries import drift, quality, training_data
from fairrent.queries.drift_sql import comparison_sql
from fairrent.queries.shared_sql import BASE_SET, BATCHES, with_station_sql
from fairrent.queries.training_data_sql import ACCUMULATE, ACCUMULATION_STATS
from fairrent.schema import NUMERIC_COLUMNS
from tests.made_up import (
    make_dirty_tables,
    make_table_df,
    listing,
    make_market_listings,
    write_tables,
)
from tests.support import assert_same_rows, column, records, run_sql


@pytest.fixture(scope="module", params=["sample", "dirty"])
def tables(request, medium_tables, tmp_path_factory):
    if request.param == "sample":
        return medium_tables
    return write_tables(tmp_path_factory.mktemp("dirty"), **make_dirty_tables())


def pair_with_exact(estimates_df, exact_rows, *keys):
    exact_by_key = {tuple(row[key] for key in keys): row for row in exact_rows}
    rows = records(estimates_df)
    assert len(rows) == len(exact_by_key) > 0
    return [(row, exact_by_key[tuple(row[key] for key in keys)]) for row in rows]


def test_quartile_rank_error_is_within_bound(spark, tables):
    statement = f"""SELECT batch_date, list(price) FILTER (price IS NOT NULL) AS prices
                    FROM {BATCHES} GROUP BY ROLLUP (batch_date)"""
    estimates_df = quality.approx_price_quantiles(spark, tables)
    for row, exact in pair_with_exact(
        estimates_df, run_sql(tables, statement), "batch_date"
    ):
        prices = np.array(exact["prices"] or [])
        assert row["price_count"] == len(prices)
        for name, quantile in {"p25": 0.25, "p50": 0.5, "p75": 0.75}.items():
            if len(prices):
                assert (prices < row[name]).sum() <= (quantile + 0.001) * len(
                    prices
                ) + 1
                assert (prices <= row[name]).sum() >= (quantile - 0.001) * len(
                    prices
                ) - 1
            else:
                assert row[name] is None


def test_distinct_counts_are_within_five_percent(spark, tables):
    statement = f"""SELECT batch_date, count(*) AS size, count(DISTINCT [id]) AS ids,
                           count(DISTINCT [latitude, longitude]) AS points
                    FROM {BATCHES} GROUP BY ROLLUP (batch_date)"""
    estimates_df = quality.approx_distinct_counts(spark, tables)
    for row, exact in pair_with_exact(
        estimates_df, run_sql(tables, statement), "batch_date"
    ):
        assert row["total_rows"] == exact["size"]
        assert row["approx_ids"] == pytest.approx(exact["ids"], rel=0.05)
        assert row["approx_locations"] == pytest.approx(exact["points"], rel=0.05)


def test_estimated_ks_is_within_error_bound(spark, tables):
    exact_rows = run_sql(
        tables, f"FROM {comparison_sql(BASE_SET, BATCHES, NUMERIC_COLUMNS)}"
    )
    estimates_df = drift.approx_drift_ks(spark, tables)
    for row, exact in pair_with_exact(
        estimates_df, exact_rows, "batch_date", "column_name"
    ):
        assert (row["n_baseline"], row["n_current"]) == (
            exact["n_baseline"],
            exact["n_current"],
        )
        assert row["statistic"] == pytest.approx(exact["ks"], abs=0.005)


def test_estimated_growth_is_within_five_percent(spark, tables):
    statement = f"""SELECT *, (SELECT count(*) FROM training_base)
                              + sum(added_rows) OVER (ORDER BY batch_date) AS seen
                    FROM ({ACCUMULATION_STATS})"""
    estimates_df = training_data.approx_training_growth(spark, tables)
    for row, exact in pair_with_exact(
        estimates_df, run_sql(tables, statement), "batch_date"
    ):
        assert row["rows_seen"] == exact["seen"]
        assert row["approx_size"] == pytest.approx(exact["final_size"], rel=0.05)


def test_reprocessing_a_day_overwrites_its_summary(spark, open_workspace):
    summaries = open_workspace().id_summaries
    for rows in (
        make_market_listings(5),
        make_market_listings(9, days=[1]),
        make_market_listings(7, days=[1]),
    ):
        summaries.add(make_table_df(spark, "listings", rows))
    growth_df = estimate_growth(summaries.read()).orderBy("batch_date")
    assert growth_df.select("rows_seen", "approx_size").collect() == [(5, 5), (12, 7)]


def test_split_holds_out_twenty_percent_of_ids(spark, tables):
    split_df = training_data.train_test_split(spark, tables)
    flags = [
        row["is_test"]
        for row, _ in pair_with_exact(split_df, run_sql(tables, ACCUMULATE), "id")
    ]
    assert np.mean(flags) == pytest.approx(0.2, abs=2 / math.sqrt(len(flags)))


def test_split_and_sample_are_independent_of_row_order_and_partitioning(spark):
    rows = make_market_listings(300)
    input_dfs = make_table_df(spark, "listings", rows), make_table_df(
        spark, "listings", rows[::-1]
    ).repartition(7)
    for select_rows in (
        lambda df: df.where(held_out()),
        lambda df: draw_sample(df, ["ingest_seq"], 20),
    ):
        first, second = (
            sorted(column(select_rows(input_df), "id")) for input_df in input_dfs
        )
        assert first == second != []


def test_baseline_sample_is_representative_and_preserves_rows(spark, tables):
    base_rows = {
        row["row_no"]: row
        for row in run_sql(tables, f"FROM {with_station_sql(BASE_SET)}")
    }
    sample = records(training_data.baseline_sample(spark, tables))
    assert len({row["row_no"] for row in sample}) == len(sample) == 1000
    assert_same_rows(sample, [base_rows[row["row_no"]] for row in sample])
    for name in ("row_no", "price"):
        sampled, population = (
            np.sort([r[name] or 0 for r in rows])
            for rows in (sample, base_rows.values())
        )
        cdfs = [
            np.searchsorted(values, population, "right") / len(values)
            for values in (sampled, population)
        ]
        assert np.abs(cdfs[0] - cdfs[1]).max() < 0.08


def test_small_training_base_is_sampled_in_full_and_only_once(open_workspace):
    assert (
        open_workspace(training_base=make_market_listings(30)).baseline().count() == 30
    )
    assert open_workspace(training_base=[listing(1)]).baseline().count() == 30
