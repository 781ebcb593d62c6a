"""Tests for row-level SQL expressions against plain Python references."""

import csv
import io
from datetime import date, datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.functions import arrays, dates, numeric, parsing, text
from shelfcast.functions.sql import exprs, literal
from shelfcast.functions.text import TextRule
from shelfcast.sources.tables import create_small_dataframe

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def evaluate_expression(spark, expression, schema, values):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return (
        create_small_dataframe(spark, rows, schema)
        .selectExpr(f"{expression} AS result")
        .toArrow()["result"]
        .to_pylist()
    )


@few_examples
@given(st.lists(st.text(), max_size=20))
def test_string_literals_round_trip(spark, texts):
    texts = [
        *texts,
        "${env:HOME}",
        "it's",
        "\\u0041",
        "\\",
        ":name ?",
        "{x}",
        "--",
        "\\%",
    ]
    assert spark.range(1).selectExpr(literal(texts)).first()[0] == texts


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**9), 10**9), st.integers(1, 10**6)), max_size=50
    )
)
def test_ratios_round_half_even_exactly(spark, pairs):
    pairs = [
        *pairs,
        (15, 100_000),
        (25, 100_000),
        (-15, 100_000),
        (123_455, 100_000),
        (1, 32),
        (3, 32),
    ]
    expected = [float(round(Fraction(*pair), 4)) for pair in pairs]
    assert (
        evaluate_expression(
            spark, numeric.rounded_ratio("a", "b"), "a bigint, b bigint", pairs
        )
        == expected
    )


@few_examples
@given(
    st.lists(
        st.lists(st.decimals(-9999, 9999, places=7), min_size=1, max_size=6),
        max_size=40,
    )
)
def test_decimal_mean_is_exact(spark, groups):
    ties = [["0.00015"], ["0.00025"], ["-0.00035"], ["0.0001", "-0.0004"]]
    ties += [["0.00004", "0.00006"], ["99999999.9999", "0"]]
    groups = [[Fraction(number) for number in group] for group in [*groups, *ties]]
    df = create_small_dataframe(
        spark,
        [(i, float(x)) for i, group in enumerate(groups) for x in group],
        "i int, x double",
    )
    partial_sums_df = df.groupBy("i", *exprs("hash(x) % 2")).agg(
        *exprs(f"{numeric.decimal_sums('x')} AS sums")
    )
    actual = (
        partial_sums_df.groupBy("i").agg(*exprs(numeric.decimal_mean("sums"))).collect()
    )
    assert dict(actual) == {
        i: float(round(sum(group) / len(group), 4)) for i, group in enumerate(groups)
    }


def test_clean_text_is_single_pass_and_handles_unicode_whitespace(spark):
    cases = {
        "A and and B": "a and b",
        "and a": "and a",
        "a,and,b": "a b",
        "\ta  É\n": "a é",
        "a\tand b": "a and b",
    }
    assert evaluate_expression(spark, text.clean_text("t"), "t string", cases) == list(
        cases.values()
    )


def test_is_lower_case_matches_python(spark):
    texts = ["", "12", "?", "abc 1", "aB", "é", "É", "ß", "ǅa", "ª", "日本", "日本a"]
    assert evaluate_expression(spark, text.is_lower_case("t"), "t string", texts) == [
        t.islower() for t in texts
    ]


def test_rules_apply_in_order_with_literal_replacements(spark):
    rules = [
        TextRule(3, "fixup", "b.c", "dot"),
        TextRule(1, "variation", "aa", "b"),
        TextRule(2, "regex", r"^b\s*x", "$1\\"),
        TextRule(4, "regex", "", "never"),
    ]
    texts = ["aaa", "aa x!", "aa.c", "bxc", "bzc"]
    assert evaluate_expression(
        spark, text.apply_text_rules("t", rules), "t string", texts
    ) == ["ba", "$1\\!", "dot", "$1\\c", "bzc"]
    assert evaluate_expression(
        spark, text.applied_rule_ords("t", rules), "t string", texts
    ) == [[1], [1, 2], [1, 3], [2], []]


@pytest.mark.parametrize("kind", ["spelling", "regex"])
def test_long_rule_list_does_not_increase_plan_depth(spark, kind):
    rules = [TextRule(n, kind, f"<{n}>", f"<{n + 1}>") for n in range(1500)]
    assert evaluate_expression(
        spark, text.apply_text_rules("t", rules), "t string", ["<0>"]
    ) == ["<1500>"]


def test_strips_phrases_in_order_and_preserves_spaces(spark):
    cases = {
        "set of 12 hearts": "  s",
        "heset ofart": "",
        "set christmasof": "set of",
        "٣ ½": " ½",
    }
    assert evaluate_expression(
        spark, text.strip_phrases_and_digits("t"), "t string", cases
    ) == list(cases.values())


def test_countdown_resets_day_after_break_starts(spark):
    days = [
        date(2023, 12, 23),
        date(2023, 12, 24),
        date(2023, 12, 25),
        date(2022, 12, 25),
        date(2024, 11, 9),
    ]
    assert evaluate_expression(spark, dates.days_to_break("d"), "d date", days) == [
        1,
        0,
        365,
        364,
        45,
    ]
    assert evaluate_expression(
        spark, dates.countdown_fraction(dates.days_to_break("d")), "d date", days
    ) == [1 / 90, 0, 1, 1, 0.5]


def test_micros_conversion_ignores_session_time_zone_dst_gap(spark):
    times = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    micros = [
        (time - datetime(1970, 1, 1)) // timedelta(microseconds=1) for time in times
    ]
    assert (
        evaluate_expression(spark, dates.to_micros("t"), "t timestamp_ntz", times)
        == micros
    )
    assert (
        evaluate_expression(spark, dates.from_micros("m"), "m bigint", micros) == times
    )


@pytest.mark.parametrize("level", [0.1, 0.5, 0.9])
def test_array_quantiles_interpolate_like_numpy(spark, level):
    samples = [[3], [0, 10], [0, 0, 1, 5, 9], list(range(90))]
    actual = evaluate_expression(
        spark, arrays.sorted_quantile("a", level), "a array<bigint>", [[], *samples]
    )
    assert actual == pytest.approx(
        [None, *(np.quantile(sample, level) for sample in samples)]
    )


@pytest.mark.parametrize(
    ("sql_type", "fitting", "unfitting"),
    [
        ("int", {"-7": -7, "007": 7}, ["+7", "12.5", "2147483648", "7\n", "٧"]),
        (
            "float",
            {"+.5": 0.5, "1e2": 100.0, "5.": 5.0},
            ["NaN", "inf", "2,45", "1e39", "1f", "."],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-3", "2024", "0000-01-01"],
        ),
    ],
)
def test_parse_as_accepts_only_strictly_valid_values(
    spark, sql_type, fitting, unfitting
):
    actual = evaluate_expression(
        spark, parsing.parse_as("c", sql_type), "c string", [*fitting, *unfitting]
    )
    assert actual == [*fitting.values(), *[None] * len(unfitting)]
