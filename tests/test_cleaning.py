"""Test cleaning rule edge cases and the cleaning job's output tables."""

from math import inf, nan

import pytest

from shelfcast.functions.text import TextRule
from shelfcast.operators.cleaning import (
    CleaningRules,
    clean_lines,
    clean_sales,
    label_lines,
)
from shelfcast.plans.cleaning import products_table, run_cleaning
from shelfcast.queries.inputs import load_cleaning_rules, load_lines
from shelfcast.sources.rules import Exclusions
from shelfcast.sources.store import Table
from tests.comparison import rows_of
from tests.made_up import make_invoice_line, create_invoice_lines_df

KEEP_ALL_RULES = CleaningRules(min_sale_days=0, min_age_days=0)


def test_rejected_by_reports_first_matching_rule(spark):
    cases = [
        (make_invoice_line(description=None, quantity=-1), "no_description"),
        (make_invoice_line("SHIP", description="postage"), "lower_case"),
        (make_invoice_line("SHIP", description="RECOUNT"), "listed_code"),
        (make_invoice_line("ship"), None),
        (make_invoice_line(description="Mug recounted", quantity=-1), "keyword"),
        (make_invoice_line(quantity=-1, price=0.0, description="?"), "free_negative"),
        (make_invoice_line(quantity=-1, price=nan, description="?"), "question_mark"),
        (make_invoice_line(quantity=-(2**31), price=None), "extreme_quantity"),
        (make_invoice_line("PROMO", quantity=0), "not_positive"),
        (make_invoice_line("PROMO", quantity=501), "anomaly_code"),
        (make_invoice_line(quantity=501), "special_order"),
        (make_invoice_line(quantity=500, price=0.0), None),
    ]
    rules = CleaningRules(
        Exclusions(codes=("SHIP",), anomalies=("PROMO",), keywords=("Recount",))
    )
    labelled_df = label_lines(
        create_invoice_lines_df(spark, [row for row, _ in cases]), rules
    )
    assert [row.rejected_by for row in labelled_df.collect()] == [
        rule for _, rule in cases
    ]


def test_mean_price_uses_exact_decimal_arithmetic_on_finite_prices(spark):
    prices_by_day = [
        [0.0001, 0.0002],
        [0.0002, 0.0003],
        [1.1, nan, inf, None],
        [nan],
        [1e300, 1e300],
        [-0.00015],
    ]
    rows = [
        make_invoice_line(on=day, price=price)
        for day, prices in enumerate(prices_by_day)
        for price in prices
    ]
    mean_prices = rows_of(
        clean_sales(create_invoice_lines_df(spark, rows), KEEP_ALL_RULES),
        "invoice_date",
        "price",
    )
    assert [price for _, price in mean_prices] == [
        0.0002,
        0.0002,
        1.1,
        None,
        1e300,
        -0.0002,
    ]


def test_rounded_share_tie_resolves_to_first_description(spark):
    rows = [
        make_invoice_line(description=text, quantity=500) for text in ("AAA", "BBB")
    ] * 30 + [make_invoice_line(description="BBB")]
    assert rows_of(
        clean_sales(create_invoice_lines_df(spark, rows), KEEP_ALL_RULES),
        "clean",
        "quantity",
    ) == [("aaa", 30_001)]


def test_rare_product_does_not_affect_new_product_cutoff(spark):
    sale_days = {"OLD": [0, 10], "NEW": [1, 10], "RARE": [99]}
    rows = [
        make_invoice_line(code, day) for code, days in sale_days.items() for day in days
    ]
    cleaned_df = clean_sales(
        create_invoice_lines_df(spark, rows),
        CleaningRules(min_sale_days=2, min_age_days=10),
    )
    assert rows_of(cleaned_df, "stock_code") == [("OLD",), ("OLD",)]


@pytest.mark.parametrize("max_lookup_bytes", [0, 2**20])
def test_clean_lines_returns_same_result_with_and_without_broadcast_lookup(
    spark, max_lookup_bytes
):
    lines_df = create_invoice_lines_df(
        spark,
        [
            make_invoice_line(description=text)
            for text in ("T/POT", "T/POT", " mug ", "", None)
        ],
    )
    rules = CleaningRules(text_rules=[TextRule(1, "variation", "t/pot", "teapot")])
    cleaned_df = clean_lines(lines_df, rules, max_lookup_bytes)
    assert rows_of(cleaned_df, "clean", "rejected_by") == [
        (None, "no_description"),
        ("", None),
        ("mug", "lower_case"),
        *[("teapot", None)] * 2,
    ]


def test_cleaning_job_writes_tables_and_reports(spark, odd_dir, out_dir):
    lines_df = load_lines(spark, odd_dir)
    daily_df = run_cleaning(lines_df, load_cleaning_rules(spark, odd_dir), out_dir)
    funnel = Table(spark, f"{out_dir}/funnel").read().orderBy("step").collect()
    histogram_df = Table(spark, f"{out_dir}/sales_histogram").read()

    assert rows_of(products_table(spark, out_dir).read()) == sorted(
        set(rows_of(daily_df, "stock_code", "clean"))
    )
    assert (
        sum(row.rejected for row in funnel) + funnel[-1].remaining == lines_df.count()
    )
    assert rows_of(histogram_df, "count(*)", "sum(line_count)") == [
        (105, daily_df.count())
    ]
