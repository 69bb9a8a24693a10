from functools import partial
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairrent.operators import distances, drift, ordering
from fairrent.operators.distances import compare_distributions, union_with_baseline
from fairrent.runtime import broadcast_if_small, create_local_df
from tests.support import records


def make_comparison_df(spark, baseline, *groups, kind="double"):
    schema = {"part": "int", "x": kind}
    current_rows = [
        {"part": part, "x": x} for part, group in enumerate(groups) for x in group
    ]
    baseline_df = create_local_df(spark, [{"x": x} for x in baseline], schema)
    return union_with_baseline(
        baseline_df, create_local_df(spark, current_rows, schema), ["part"]
    )


def test_numeric_drift_statistics(spark):
    comparison_df = make_comparison_df(spark, range(1, 7), range(4, 10))
    ks = drift.kolmogorov_smirnov(comparison_df, ["x"]).first()
    expected_p_value = 2 * (np.exp(-1.5) - np.exp(-6) + np.exp(-13.5) - np.exp(-24))
    assert (ks.statistic, ks.p_value) == pytest.approx(
        (0.5, expected_p_value), abs=1e-12
    )
    wasserstein = drift.wasserstein(comparison_df, ["x"]).first()
    assert (wasserstein.distance, wasserstein.score) == pytest.approx(
        (3, 1.756620), abs=1e-6
    )


def test_categorical_drift_statistics(spark):
    baseline = "a" * 50 + "b" * 30 + "c" * 20
    current = "a" * 30 + "b" * 30 + "c" * 40
    comparison_df = make_comparison_df(spark, baseline, current, kind="string")
    chi_square = drift.chi_square(comparison_df, ["x"]).first()
    assert (chi_square.statistic, chi_square.p_value) == pytest.approx(
        (28, 8.315287e-7)
    )
    assert chi_square.drifted
    assert drift.jensen_shannon(comparison_df, ["x"]).first().score == pytest.approx(
        0.172115, abs=1e-6
    )


def test_proportion_drift_statistics(spark):
    comparison_df = make_comparison_df(
        spark, "a" * 50 + "b" * 50, "a" * 70 + "b" * 30, kind="string"
    )
    predicates = {"is_a": F.col("x") == "a", "always": F.lit(True)}
    shifted, constant = (
        drift.two_proportion_z(comparison_df, predicates)
        .orderBy(F.desc("trait"))
        .collect()
    )
    assert (shifted.z_score, shifted.p_value) == pytest.approx(
        (2.886751, 0.003892), abs=1e-6
    )
    assert (constant.z_score, constant.p_value) == (0, 1)


def test_statistics_match_brute_force_on_edge_case_distributions(spark, like_a_cluster):
    rng = np.random.default_rng(11)
    baseline = np.concatenate([np.zeros(150), rng.normal(5, 2, 300).round(1), [1e4]])
    groups = [
        baseline,
        np.repeat(baseline, 3),
        rng.normal(5, 2, 200),
        rng.choice(baseline, 7),
        [0.0],
        [-50.0, -40.0],
        [2e4, 3e4],
        [-50.0, 3e4],
    ]
    stats_df = compare_distributions(
        make_comparison_df(spark, baseline, *groups), ["x"], ["part"], with_area=True
    )

    for row, group in zip(records(stats_df.orderBy("part")), groups, strict=True):
        grid = np.unique(np.concatenate([baseline, group]))
        cdfs = [
            np.searchsorted(np.sort(s), grid, "right") / len(s)
            for s in (baseline, group)
        ]
        cdf_diffs = np.abs(cdfs[0] - cdfs[1])
        assert row["ks"] == pytest.approx(cdf_diffs.max(), abs=1e-12)
        assert row["area"] == pytest.approx(cdf_diffs[:-1] @ np.diff(grid), abs=1e-9)
        assert row["categories"] == len(grid)
        assert row["baseline_std"] == pytest.approx(baseline.std())


def compare_with_large_baseline(spark, baseline, groups):
    """Check the areas between CDFs without broadcasting the baseline.

    Return the rows that were joined with the baseline.
    """
    with (
        mock.patch.object(
            distances, "broadcast_if_small", partial(broadcast_if_small, max_rows=0)
        ),
        mock.patch.object(
            distances, "_with_areas", wraps=distances._with_areas
        ) as with_areas_spy,
    ):
        stats_df = compare_distributions(
            make_comparison_df(spark, baseline, *groups),
            ["x"],
            ["part"],
            with_area=True,
        )
    for row, group in zip(records(stats_df.orderBy("part")), groups, strict=True):
        grid = np.unique(np.concatenate([baseline, group]))
        cdfs = [
            np.searchsorted(np.sort(s), grid, "right") / len(s)
            for s in (baseline, group)
        ]
        expected_area = np.abs(cdfs[0] - cdfs[1])[:-1] @ np.diff(grid)
        assert row["area"] == pytest.approx(expected_area, abs=1e-9)
    return with_areas_spy.call_args.args[0]


def test_only_cdf_crossings_are_joined_with_baseline(spark, like_a_cluster):
    rng = np.random.default_rng(5)
    baseline = rng.normal(40, 1, 1500)
    groups = [rng.normal(mean, std, 2000) for mean, std in [(40, 1), (41, 1), (40, 3)]]
    join_input_df = compare_with_large_baseline(spark, baseline, groups)
    assert join_input_df.count() < sum(map(len, groups)) / 10


def test_partition_count_scales_with_value_count_regardless_of_compression(
    spark, monkeypatch
):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 100, raising=False)
    baseline = np.arange(600.0)
    groups = [baseline, baseline[::2] + 0.5, baseline + 50, [-5.0, 700.0], [300.0]]
    join_input_df = compare_with_large_baseline(spark, baseline, groups)
    assert (
        join_input_df.rdd.getNumPartitions()
        >= (len(baseline) + sum(map(len, groups))) / 100
    )


@pytest.mark.parametrize(
    ("baseline_rows", "tests"),
    [
        (1000, ["z", "z", "chi_square", "chi_square", "ks"]),
        (1001, ["jensen_shannon"] * 4 + ["wasserstein"]),
    ],
)
def test_auto_method_depends_on_baseline_size_and_cardinality(
    spark, baseline_rows, tests
):
    comparison_df = make_comparison_df(
        spark, [0] * baseline_rows, *map(range, (1, 2, 3, 5, 6))
    )
    scores = records(
        drift.score_columns(comparison_df, ["x"], ["part"], method="auto").orderBy(
            "part"
        )
    )
    assert [row["test_name"] for row in scores] == tests
    assert [row["drifted"] for row in scores] == [False, True, True, True, True]


def test_empty_baseline_yields_null_scores(spark):
    comparison_df = make_comparison_df(spark, [], range(9), range(2))
    assert {
        row["score"]
        for row in records(drift.score_columns(comparison_df, ["x"], ["part"]))
    } == {None}


def test_rejects_unknown_method(spark):
    with pytest.raises(ValueError, match="psi"):
        drift.score_columns(make_comparison_df(spark, [1], [1]), ["x"], method="psi")


def test_fills_missing_values_by_type(spark):
    df = spark.sql(
        "SELECT double('nan') AS a, string(null) AS b, '' AS c, map('k', 1) AS d"
    )
    assert tuple(drift.fill_missing_values(df, df.columns).first()) == (
        0.0,
        "0",
        "",
        '{"k":1}',
    )
