"""Check the full monitoring report against the same metrics computed in pandas."""

import numpy as np
import pandas as pd
import pytest

from fairrent.queries.drift import full_monitoring_report
from fairrent.queries.drift_sql import WRITE_DRIFT_REPORT
from fairrent.queries.quality_sql import DATASET_MISSING_VALUES
from fairrent.queries.shared_sql import SCORED
from tests.made_up import day, make_dirty_tables, listing, write_tables
from tests.support import records, run_sql

DAY = day(7)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    dirty_tables = make_dirty_tables()
    barn_listings = [
        listing(9100 + n, 7, property_type="Barn", price=3500.0) for n in range(12)
    ]
    dirty_tables["listings"] += barn_listings
    return write_tables(tmp_path_factory.mktemp("dirty"), **dirty_tables)


@pytest.fixture(scope="module")
def report(spark, tables):
    return pd.DataFrame(records(full_monitoring_report(spark, tables)))


@pytest.fixture(scope="module")
def rated(tables):
    statement = f"FROM {SCORED} WHERE batch_date = '{DAY}' AND price IS NOT NULL"
    return pd.DataFrame(run_sql(tables, statement))


def figures(report, index_col, **filters):
    criteria = pd.Series({"batch_date": DAY, **filters})
    return (
        report[(report[criteria.index] == criteria).all(axis=1)]
        .set_index(index_col)["value"]
        .to_dict()
    )


def test_report_covers_every_day_without_duplicates(report):
    assert report["batch_date"].nunique() == 8
    assert not report.drop(columns="value").duplicated().any()


@pytest.mark.parametrize(
    ("section", "measure", "statement"),
    [
        ("drift", "score", WRITE_DRIFT_REPORT),
        ("missing_values", "current_share", DATASET_MISSING_VALUES),
    ],
    ids=["drift", "missing_values"],
)
def test_column_sections_match_sql(report, tables, section, measure, statement):
    rows = run_sql(tables, f"FROM ({statement}) WHERE batch_date = '{DAY}'")
    expected = {row["column_name"]: row[measure] for row in rows}
    assert figures(
        report, "subject", section=section, measure=measure
    ) == pytest.approx(expected)


def test_regression_quality(report, rated):
    errors = rated["price_diff"]
    expected = {
        "mean_error": errors.mean(),
        "error_std": errors.std(),
        "p05": errors.quantile(0.05),
        "mae": errors.abs().mean(),
        "mape": 100 * (errors / rated["price"])[rated["price"] != 0].abs().mean(),
        "r_squared": 1 - (errors**2).mean() / rated["price"].var(ddof=0),
    }
    actual = figures(report, "measure", section="regression_quality")
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_error_distribution(report, rated):
    bins = (rated["price_diff"] // 100 * 100).astype(int).astype(str)
    actual = figures(report, "segment", section="error_distribution")
    assert actual == bins.value_counts().to_dict()


def test_error_bias(report, rated):
    errors = rated["price_diff"]
    tail_masks = [errors <= errors.quantile(0.05), errors >= errors.quantile(0.95)]
    groups = np.select(tail_masks, ["overpredicted", "underpredicted"], "majority")
    actual = figures(
        report, "segment", section="error_bias", subject="lot_size", measure="mean"
    )
    assert actual == pytest.approx(rated.groupby(groups)["lot_size"].mean().to_dict())


def test_underperforming_segments(report, rated):
    abs_errors = rated["price_diff"].abs()
    segments = (
        (abs_errors / abs_errors.mean())
        .groupby(rated["property_type"])
        .agg(["count", "mean"])
    )
    expected = segments.query("count >= 10 and mean > 1.25")["mean"].to_dict()
    assert "Barn" in expected
    actual = figures(report, "segment", subject="property_type", measure="mae_ratio")
    assert actual == pytest.approx(expected)
