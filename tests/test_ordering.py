"""Test range-partitioned row numbers, totals and quantiles against plain Python on skewed data."""

import random
import statistics

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fairrent.operators.ordering import RangePartitions, Total, with_row_number
from fairrent.operators.summaries import describe
from fairrent.runtime import create_local_df
from tests.support import column, records

pytestmark = pytest.mark.usefixtures("like_a_cluster")

TYPES = {"serial": "int", "team": "string", "side": "int", "score": "double"}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        {
            "serial": serial,
            "team": rng.choice(["big"] * 6 + ["small", None]),
            "side": rng.randrange(2),
            "score": rng.choice([5.0, float(rng.randrange(40))]),
        }
        for serial in range(400)
    ]


def test_row_numbers_are_consecutive_from_one_per_group(spark, rows):
    order_by = [F.desc("score"), "serial"]
    numbered_rows = records(
        with_row_number(
            create_local_df(spark, rows, TYPES), "place", order_by, ["team"]
        )
    )
    for team in ("big", "small", None):
        team_rows = [row for row in numbered_rows if row["team"] == team]
        team_rows.sort(key=lambda row: (-row["score"], row["serial"]))
        assert [row["place"] for row in team_rows] == list(range(1, len(team_rows) + 1))
    assert len(numbered_rows) == len(rows)


def test_skewed_group_is_split_across_partitions(spark, rows):
    numbered_df = with_row_number(
        create_local_df(spark, rows, TYPES), "place", ["serial"], ["team"]
    )
    partition_sizes = column(
        numbered_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < len(rows) / 3


def test_running_totals_accumulate_across_partitions(spark, rows):
    partitions = RangePartitions(
        create_local_df(spark, rows, TYPES), ["score"], ["team"]
    )
    totals = {"whole": Total("serial"), "own": Total("serial", ["side"])}
    result = records(partitions.running_totals(totals))
    assert len(result) == len(rows)
    for row in result:
        for name, keys in {"whole": ["team"], "own": ["team", "side"]}.items():
            group = [
                (r["score"], r["serial"])
                for r in rows
                if all(r[k] == row[k] for k in keys)
            ]
            assert row[f"{name}_tied"] == sum(
                n for score, n in group if score == row["score"]
            )
            assert row[f"{name}_upto"] == sum(
                n for score, n in group if score <= row["score"]
            )
            assert row[f"{name}_total"] == sum(n for _, n in group)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.integers(-9, 9).map(lambda n: 1e6 + n / 4), min_size=2, max_size=40))
def test_describe_matches_numpy(spark, values):
    input_rows = [{"score": value} for value in [*values, None, float("nan")]]
    [stats] = records(describe(create_local_df(spark, input_rows, TYPES), "score"))
    assert stats == pytest.approx(
        {
            "value_count": len(values),
            "missing_count": 2,
            "mean_value": np.mean(values),
            "std_value": np.std(values, ddof=1),
            "min_value": min(values),
            **{
                f"p{percent}": np.percentile(values, percent)
                for percent in (25, 50, 75)
            },
            "max_value": max(values),
            "distinct_count": len(set(values)),
            "mode_value": min(statistics.multimode(values)),
        },
        rel=1e-12,
    )


@pytest.mark.parametrize("values", [[], [None], [7.0]])
def test_describe_handles_fewer_than_two_values(spark, values):
    input_rows = [{"score": value} for value in values]
    [stats] = records(describe(create_local_df(spark, input_rows, TYPES), "score"))
    assert stats["value_count"] == values.count(7.0)
    assert stats["std_value"] is None
    assert stats["p50"] == stats["mode_value"] == (values or [None])[0]
