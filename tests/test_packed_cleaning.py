"""Tests that after its first shuffle, cleaning shuffles product-level rows rather than daily rows."""

from shelfcast.operators import cleaning
from tests.comparison import rows_of
from tests.made_up import day, make_invoice_line, create_invoice_lines_df
from tests.shuffles import measure_shuffle_rows


def test_descriptions_are_joined_before_days_are_exploded(spark):
    sale_days = {
        "OLD": range(200),
        "NEW": range(50, 200),
        "EDGE": range(49, 69),
        "RARE": range(0, 380, 20),
    }
    lines_df = create_invoice_lines_df(
        spark,
        [make_invoice_line(code, n) for code in sale_days for n in sale_days[code]],
    )
    rules = cleaning.CleaningRules()
    aggregated_df = cleaning.aggregate_lines_by_day(lines_df, rules)
    actual = []
    columns = ("stock_code", "invoice_date", "clean")
    assert (
        measure_shuffle_rows(
            spark,
            lambda: actual.extend(
                rows_of(cleaning.clean_sales(lines_df, rules, aggregated_df), *columns)
            ),
        )
        < 50
    )
    assert actual == [
        (code, day(n), "mug") for code in ("EDGE", "OLD") for n in sale_days[code]
    ]
