"""Example-based tests for deduplication, encoding, deals, data quality and alerts."""

import pytest

from fairrent.operators import alerts, deals, encoding, history, quality
from fairrent.operators.rows import keep_last
from fairrent.runtime import create_local_df
from tests.made_up import day, make_table_df, listing
from tests.support import assert_same_rows, column, records


def make_price_diff_df(spark, price_diffs):
    rows = [
        {"ingest_seq": seq, "price_diff": diff} for seq, diff in enumerate(price_diffs)
    ]
    return create_local_df(
        spark, rows, {"ingest_seq": "bigint", "price_diff": "double"}
    )


def test_keep_last_keeps_entire_latest_row_and_drops_late_arrivals(spark):
    rows = [
        listing(1, 0, id="a"),
        listing(2, 1, id="a", price=None),
        listing(3, 0, id="a"),
    ]
    rows += [listing(4, id=None), listing(5, id=None), listing(6, id="")]
    latest_df = keep_last(make_table_df(spark, "listings", rows))
    latest_by_id = {
        row["id"]: (row["ingest_seq"], row["price"]) for row in records(latest_df)
    }
    assert latest_by_id == {"a": (2, None), None: (5, 2000.0), "": (6, 2000.0)}
    assert_same_rows(records(keep_last(latest_df)), records(latest_df))


def test_keep_last_requires_ordering_columns(spark):
    with pytest.raises(ValueError, match="which is last"):
        keep_last(spark.range(2))


def test_upsert_statistics_and_growth(spark):
    base_df = make_table_df(
        spark, "training_base", [listing(1, id="a"), listing(2, id="b")]
    )
    batch_df = make_table_df(
        spark, "listings", [listing(seq, id=key) for seq, key in enumerate("bcc")]
    )
    assert tuple(history.upsert_statistics(base_df, batch_df).first()) == (
        day(0),
        3,
        2,
        3,
    )
    assert tuple(
        history.growth(base_df, history.accumulated(base_df, batch_df)).first()
    ) == (2, 3, 1, 50.0)
    assert history.growth(base_df.limit(0), batch_df).first().growth_percentage is None


def test_get_latest_batch_raises_on_empty_input(spark):
    with pytest.raises(LookupError):
        history.get_latest_batch(make_table_df(spark, "listings", []))


def test_unseen_labels_are_encoded_as_zero(spark):
    def make_listings_df(*property_types):
        return make_table_df(
            spark,
            "listings",
            [listing(n, property_type=t) for n, t in enumerate(property_types)],
        )

    codes_df = encoding.fit_label_codes(
        make_listings_df("Condo", "Apartment", "Townhouse", None)
    )
    encoded_df = encoding.encode_labels(
        make_listings_df("Condo", "Apartment", "Townhouse", "Land", None), codes_df
    )
    assert column(encoded_df.orderBy("ingest_seq"), "property_type_code") == [
        1,
        0,
        2,
        0,
        0,
    ]


def test_deal_threshold_is_exclusive(spark):
    scored_df = make_price_diff_df(spark, [-150.0, -100.0, 100.0, 200.0, None])
    assert column(scored_df.where(deals.is_deal()), "ingest_seq") == [0]
    mispriced_df = deals.filter_mispriced(scored_df).select("ingest_seq", "direction")
    assert dict(mispriced_df.collect()) == {0: "under", 3: "over"}


def test_top_mispriced_is_consistent_for_small_and_large_limits(spark, like_a_cluster):
    scored_df = make_price_diff_df(
        spark, [float(seq * 37 % 11) for seq in range(40)] + [None]
    )
    ranked_df = deals.get_top_mispriced(scored_df, count=5000)
    assert ranked_df.count() == 80
    assert_same_rows(
        records(deals.get_top_mispriced(scored_df)),
        records(ranked_df.where("deal_rank <= 10")),
    )


def test_profile_handles_differing_schemas_and_empty_datasets(spark):
    rows = [
        listing(n, price=2500.0 + 100 * n, latitude=40 + n / 100) for n in range(20)
    ]
    full_df = make_table_df(spark, "listings", rows)
    datasets = {
        "full": full_df,
        "cities": full_df.select("city"),
        "empty": full_df.limit(0),
    }
    profiles = {
        row.pop("data_type"): row for row in records(quality.profile_datasets(datasets))
    }
    assert list(profiles["full"].values()) == pytest.approx(
        [20, 0, 0, 3450, 3450, 591.607978, 2500, 4400, 20, 0.19, 0]
    )
    assert (profiles["cities"]["duplicate_rows"], profiles["cities"]["avg_price"]) == (
        19,
        None,
    )
    assert (profiles["empty"]["total_rows"], profiles["empty"]["missing_share"]) == (
        0,
        None,
    )


def test_alerts_fire_only_when_thresholds_are_breached(spark):
    rules = [*alerts.QUALITY_RULES, *alerts.PERFORMANCE_RULES, *alerts.DRIFT_RULES]
    schema = {"case": "string"} | {rule.measure: "double" for rule in rules}
    cases = [
        ("on", 0.2, 50, 500, 3, 0.5),
        ("past", 0.21, 49, 501, 4, 0.6),
        ("nan", float("nan")),
    ]
    metrics_df = create_local_df(
        spark, [dict(zip(schema, case)) for case in cases], schema
    )
    alerts_df = alerts.generate_alerts(metrics_df, rules, ["case"]).select(
        "case", "issue"
    )
    assert alerts_df.collect() == [("past", rule.issue) for rule in rules]
