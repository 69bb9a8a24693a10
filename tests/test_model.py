import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fairrent.model import evaluation, trees, tuning
from fairrent.model.fitting import ModelTrainer, Hyperparameters
from fairrent.model.scoring import RentModel
from fairrent.model.trees import Split
from fairrent.operators.encoding import build_label_codes
from fairrent.operators.stations import StationIndex
from fairrent.runtime import materialize
from fairrent.schema import FEATURES
from fairrent.sources import files
from tests.made_up import (
    STATIONS,
    day,
    make_dirty_listings,
    make_table_df,
    listing,
    make_market_listings,
    model_version,
)
from tests.support import column, records, stopping_at

CATEGORIES = {
    "property_type": ["Loft", "Condo", "", None],
    "station": ["aspen", "not close", "willow"],
}


def make_station_tagged_df(spark, rows):
    station_index = StationIndex(make_table_df(spark, "stations", STATIONS))
    return materialize(
        station_index.tag(make_table_df(spark, "listings", rows)).coalesce(2)
    )


def random_tree(rng, depth):
    if depth == 0 or rng.random() < 0.15:
        return rng.uniform(-100, 100)
    threshold = rng.choice([0.0, 1.0, 2.0, 40.83, -74.4, 900.0, math.inf, -math.inf])
    children = random_tree(rng, depth - 1), random_tree(rng, depth - 1)
    return Split(rng.choice(FEATURES), threshold, rng.random() < 0.5, *children)


def traverse_tree(tree, row):
    while isinstance(tree, Split):
        value = row[tree.feature]
        if labels := CATEGORIES.get(tree.feature):
            value = labels.index(value) if value is not None and value in labels else 0
        is_missing = value is None or not math.isfinite(value)
        goes_left = tree.missing_left if is_missing else value < tree.threshold
        tree = tree.left if goes_left else tree.right
    return tree


@pytest.mark.parametrize("size", [0, 12, 1000])
def test_registered_model_matches_python_tree_traversal(spark, open_workspace, size):
    rng = random.Random(2)
    registry = open_workspace().registry
    ensemble = [random_tree(rng, 5) for _ in range(size)]
    registry.publish(
        RentModel(1500.0, build_label_codes(spark, CATEGORIES), ensemble), "walked"
    )
    rows = records(
        registry.model_of("walked").predict(
            make_station_tagged_df(spark, make_dirty_listings(rng, 200))
        )
    )
    expected = [
        1500 + sum(traverse_tree(tree, row) for tree in ensemble) for row in rows
    ]
    assert [row["price_preds"] for row in rows] == pytest.approx(
        expected, rel=1e-12, abs=1e-9
    )
    assert len(rows) == 200


def test_fits_and_publishes_model_with_high_cardinality_feature(spark, open_workspace):
    training_df = materialize(
        make_station_tagged_df(spark, [listing(1)])
        .withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(249_999))))
        .withColumn("property_type", F.format_string("type %06d", "n"))
        .selectExpr(*FEATURES, "if(n < 125000, 1000D, 3000D) AS price")
        .repartition(4)
    )
    registry = open_workspace().registry
    registry.publish(
        ModelTrainer(training_df).fit(Hyperparameters(max_depth=1), trees=1), "many"
    )
    live = registry.live_model()
    assert live.codes.count() == 250_001
    assert live.score(training_df).agg(F.avg(F.abs("price_diff"))).first()[0] < 50


def test_tree_serialization_round_trip():
    tree = random_tree(random.Random(4), 7)
    assert (
        trees.from_nodes({node["node_no"]: node for node in trees.to_nodes(tree)})
        == tree
    )


def test_converted_model_matches_mllib_predictions(spark):
    trainer = ModelTrainer(make_station_tagged_df(spark, make_market_listings(400)))
    params = Hyperparameters(max_depth=4)
    boundary_rows = [listing(n, bedrooms=n + 0.5, year_built=1965.0) for n in range(4)]
    test_df = make_station_tagged_df(
        spark, make_dirty_listings(random.Random(6), 150) + boundary_rows
    )
    mllib_df = trainer.boost(params, 4).transform(trainer.vectors(test_df))
    converted_df = trainer.fit(params, 4).predict(test_df)
    expected = np.add(column(mllib_df, "prediction"), trainer.mean_price)
    assert column(converted_df, "price_preds") == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("like", [1950.0, 2015.0])
def test_split_learns_default_direction_for_missing_values(spark, like):
    years = [1950.0, 2015.0, None] * 10
    rows = [
        listing(n, year_built=year, price=year or like) for n, year in enumerate(years)
    ]
    training_df = make_station_tagged_df(spark, rows)
    model = ModelTrainer(training_df).fit(Hyperparameters(max_depth=1), trees=1)
    assert column(model.score(training_df), "price_diff") == pytest.approx(
        [0] * 30, abs=1e-9
    )


def test_fit_raises_on_empty_training_set(spark):
    with pytest.raises(ValueError, match="no listing with a price"):
        ModelTrainer(make_station_tagged_df(spark, [])).fit(trees=1)


def test_candidates_are_distinct_and_cover_the_search_space():
    candidates = tuning.sample_candidates(tuning.TRIALS)
    assert candidates == tuning.sample_candidates(tuning.TRIALS)
    assert len(set(candidates)) == 50
    assert {candidate.max_depth for candidate in candidates} == set(range(3, 10))
    assert all(
        0.01 <= c.learning_rate <= 0.3 and 1 <= c.min_child_weight <= 10
        for c in candidates
    )
    assert max(candidate.max_depth for candidate in tuning.sample_candidates(3)) > 5


def test_subsampling_is_disabled_unless_configured():
    assert {candidate.subsample for candidate in tuning.sample_candidates(50)} == {1.0}
    search_space = tuning.SearchSpace(subsample=(0.7, 0.9))
    assert all(
        0.7 <= c.subsample <= 0.9
        for c in tuning.sample_candidates(50, space=search_space)
    )


@pytest.mark.parametrize(
    ("pins", "live"), [((True, True, False), 2), ((False,) * 3, 3)]
)
def test_live_model_is_highest_pinned_version_or_falls_back_to_latest(
    open_workspace, pins, live
):
    versions = [
        model_version(version, pinned) for version, pinned in enumerate(pins, start=1)
    ]
    assert open_workspace(model_versions=versions).registry.live_model().version == live


def test_live_model_raises_on_empty_registry(open_workspace):
    with pytest.raises(LookupError):
        open_workspace(model_versions=[]).registry.live_model()


def test_pin_is_updated_only_after_successful_publish(spark, open_workspace):
    registry = open_workspace().registry
    ensemble = [random_tree(random.Random(n), 4) for n in range(3)]
    model = RentModel(1500.0, build_label_codes(spark, CATEGORIES), ensemble)
    with stopping_at(files, "publish_text"):
        registry.publish(model, "broken")
    assert registry.live_model().version == 2

    assert registry.publish(model, "sound") == registry.live_model()
    pins_df = registry.versions().select("model_version", "pinned")
    assert dict(pins_df.collect()) == {1: False, 2: False, 3: False, 4: True}
    assert sorted(len(model.trees) for model in registry.all_models()) == [0, 3, 3, 3]


def test_pin_selects_highest_version_of_run_and_keeps_pin_history(open_workspace):
    versions = [
        model_version(1),
        model_version(2, True),
        model_version(3) | {"run_id": "run/1"},
    ]
    registry = open_workspace(model_versions=versions).registry
    with pytest.raises(LookupError, match="no such run"):
        registry.pin("no such run")
    assert registry.live_model().version == 2

    assert registry.pin("run/1") == registry.live_model().version == 3
    assert registry.pin("run/2") == 2
    assert column(registry.versions().orderBy("model_version"), "pinned") == [
        False,
        True,
        False,
    ]
    assert column(registry.pins().orderBy("pinned_at"), "model_version") == [2, 3, 2]


def test_compares_many_model_versions_across_multiple_scans(spark):
    codes_df = build_label_codes(spark, CATEGORIES)
    models = [
        RentModel(2000.0 + 20 * version, codes_df, [], version) for version in range(11)
    ]
    comparison_df = evaluation.compare_versions(
        make_station_tagged_df(spark, [listing(1)]), models, models[3]
    )
    metrics_df = comparison_df.orderBy("model_version").select(
        "is_live", "mae", "flipped_deals"
    )
    assert metrics_df.collect() == [
        (version == 3, 20 * version, version > 5) for version in range(11)
    ]


def test_backtest_has_no_lookahead_bias(spark):
    prices_by_day = {0: 1000.0, 6: 3000.0, 13: None}
    rows = [
        listing(offset, offset, id="flat", price=price)
        for offset, price in prices_by_day.items()
    ]
    station_index = StationIndex(make_table_df(spark, "stations", STATIONS))
    base_df = make_table_df(spark, "training_base", [])
    batches_df = make_table_df(spark, "listings", rows)
    assert evaluation.backtest_weeks(
        base_df, batches_df, station_index, trees=1
    ).collect() == [
        (day(-1), 0, 1, None, None, None),
        (day(6), 1, 1, 2000.0, 2000.0, 2000.0),
        (day(13), 1, 0, None, None, None),
    ]
