import json
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fairrent.functions import json_text, tails, times
from fairrent.functions.hashing import fingerprint
from fairrent.functions.numbers import finite, money, parse_number
from fairrent.runtime import create_local_df
from tests.made_up import EDGE_CASE_TEXTS, day
from tests.support import column


def apply(spark, expression, values, data_type="double"):
    df = create_local_df(spark, [{"x": value} for value in values], {"x": data_type})
    return column(df.select(expression(F.col("x")).alias("y")), "y")


def test_finite_replaces_nan_and_infinity_with_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None, -1e308]
    assert apply(spark, finite, values) == [1.5, None, None, None, None, -1e308]


def test_parse_number_accepts_only_finite_decimal_strings(spark):
    valid = {"2": 2.0, "-.5": -0.5, "007": 7.0, "1.0E7": 1e7}
    invalid = ["NaN", "Infinity", "1e999", "2d", "0x10", "$2,450", "2\n", "", None]
    parsed = apply(spark, parse_number, [*valid, *invalid], "string")
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_money_rounds_half_to_even(spark):
    amounts = map(Decimal, ["2500.125", "2500.375", "12450.5", "0"])
    formatted = apply(spark, money, amounts, "decimal(24, 10)")
    assert formatted == ["$2500.12", "$2500.38", "$12450.50", "$0.00"]


def test_parse_object_requires_a_single_valid_json_object(spark):
    # The malformed JSON below is synthetic test data.
    valid = [
        ' {"a": 1} ',
        '{"a": 2, "b": [{"c": {"d": 1, "d": 2}}], "a": 1, "_seal": {}}',
    ]
    invalid = [
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        '[{"a": 1}]',
        "{'a': 1}",
        '{"a": 01}',
        "",
        None,
    ]
    invalid += [
        '{"a": 1},null] junk',
        '{"a": 1}],[{"_seal": "guess"}]] junk',
        '{"a": 1}],[',
    ]

    def extract_number(text):
        return json_text.as_number(
            json_text.get_member(json_text.parse_object(text), "a")
        )

    assert apply(spark, extract_number, valid + invalid, "string") == [
        1,
        1,
        *[None] * len(invalid),
    ]


def test_json_numbers_are_distinguished_from_other_types(spark):
    texts = ["1e3", "2.50", '"7"', '"1e3"', "true", "[1]", "null", "1e999"]

    def parse_with(convert):
        def extract_value(text):
            return convert(json_text.get_member(json_text.parse_object(text), "a"))

        return apply(
            spark, extract_value, [f'{{"a": {text}}}' for text in texts], "string"
        )

    assert parse_with(json_text.as_number) == [1000.0, 2.5, *[None] * 6]
    assert parse_with(lambda value: json_text.as_number(value, True)) == [
        1000.0,
        2.5,
        7.0,
        *[None] * 5,
    ]
    assert parse_with(json_text.as_text) == [
        "1e3",
        "2.50",
        "7",
        "1e3",
        "true",
        "[1]",
        None,
        "1e999",
    ]
    expected_types = [
        "number",
        "number",
        "text",
        "text",
        "boolean",
        "nested",
        "null",
        "number",
    ]
    assert parse_with(json_text.json_type) == expected_types


def test_json_object_round_trip_preserves_all_values(spark):
    values = [
        *EDGE_CASE_TEXTS,
        "",
        "'",
        "5'",
        "[x]",
        10**22 + 1,
        -1.5e-9,
        None,
        False,
        [],
        {},
    ]
    objects = [
        {},
        {str(value): value for value in values},
        {"in": [{"'": values}], "7": "7"},
    ]

    def round_trip(text):
        return json_text.to_json_object(
            json_text.get_members(json_text.parse_object(text))
        )

    serialized = apply(spark, round_trip, map(json.dumps, objects), "string")
    assert list(map(json.loads, serialized)) == objects


def test_string_array_literal_preserves_special_characters_and_nulls(spark):
    texts = [*EDGE_CASE_TEXTS, "it's", None]
    assert (
        spark.range(1).select(json_text.string_array_literal(texts)).first()[0] == texts
    )


def test_fingerprint_distinguishes_null_positions(spark):
    df = create_local_df(
        spark, [{"a": 1.0}, {"b": 1.0}, {}], {"a": "double", "b": "double"}
    )
    assert df.select(fingerprint(["a", "b"])).distinct().count() == 3


def test_spark_and_python_run_stamps_match(spark):
    df = create_local_df(spark, [{"batch_date": day(0)}], {"batch_date": "date"})
    [stamp] = df.select(times.daily_run_stamp()).first()
    assert stamp == times.run_stamp_of(day(0)) == "20250303_1200"


def test_normal_tails_match_erfc(spark):
    z_scores = [step / 20 for step in range(-40, 180)]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    assert apply(spark, tails.normal_tails, z_scores) == pytest.approx(
        expected, rel=1e-11, abs=0
    )


def test_kolmogorov_tail_matches_series_expansion(spark):
    points = [step / 40 for step in range(1, 140)]
    expected = [
        2
        * math.fsum(
            (-1) ** (k - 1) * math.exp(-2 * (k * x) ** 2) for k in range(1, 2000)
        )
        for x in points
    ]
    actual = apply(spark, tails.kolmogorov_tail, [0.0, *points])
    assert actual == pytest.approx([1.0, *expected], rel=1e-11, abs=0)


@pytest.mark.parametrize(
    ("degrees", "critical"),
    [(1, 3.841459), (2, 5.991465), (5, 11.070498), (100, 124.342113)],
)
def test_chi_square_tail_at_five_percent_critical_values(spark, degrees, critical):
    actual = apply(
        spark, lambda x: tails.chi_square_tail(x, F.lit(degrees)), [0.0, critical, 1e9]
    )
    assert actual == pytest.approx([1.0, 0.05, 0.0], rel=1e-6)


def test_chi_square_tail_does_not_underflow_with_many_categories(spark):
    median = 5001 * (1 - 2 / (9 * 5001)) ** 3
    actual = apply(spark, lambda x: tails.chi_square_tail(x, F.lit(5001)), [median])
    assert actual == pytest.approx([0.5], abs=1e-6)
