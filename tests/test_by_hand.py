"""Test query boundary conditions against manually computed results."""

from datetime import datetime, time

import pytest

from shelfcast.queries import baselines, evaluation, products, series, text
from tests.comparison import rows_of
from tests.made_up import day, write_tables


def make_sale(
    code, day_index, quantity=1, price=1.0, invoice="1", hour=12, description="MUG"
):
    """Build an invoice line on ``day_index``. Day 0 is 1 September 2023, so days 30 to 121 are that year's peak season."""
    invoice_ts = datetime.combine(day(day_index), time(hour))
    return (
        invoice,
        code,
        description,
        quantity,
        invoice_ts,
        price,
        None,
        "Home",
        invoice_ts,
    )


def make_forecast(code, horizon, p50, p75, p90):
    return "run", code, day(0), horizon, 0.0, 0.0, p50, p75, p90


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, lines, **tables):
        return query(spark, write_tables(tmp_path, {"invoice_lines": lines, **tables}))

    return run_query


def test_series_starts_at_day_zero_if_first_sale_is_within_14_days(run):
    lines = [
        make_sale("A", 0),
        make_sale("B", 14, 3, 2.0),
        make_sale("b", 14, 4, 4.0),
        make_sale("C", 15, price=None),
        make_sale("A", 16),
    ]
    dense_df = run(series.dense_daily_series, lines)
    assert rows_of(dense_df.groupBy("stock_code").min("time_idx")) == [
        ("A", 0),
        ("B", 0),
        ("C", 15),
    ]
    assert rows_of(
        dense_df.filter("stock_code <> 'A' AND time_idx BETWEEN 13 AND 15").drop(
            "invoice_date"
        )
    ) == [
        ("B", 13, 0, 3.0, "later"),
        ("B", 14, 7, 3.0, "own"),
        ("B", 15, 0, 3.0, "earlier"),
        ("C", 15, 1, None, "none"),
    ]


def test_eligibility_filters_on_20_sale_days_before_checking_150_day_age(run):
    sale_days = {
        "OLD": [*range(50, 69), 200],
        "YOUNG": range(51, 71),
        "RARE": [*range(18), 300],
    }
    result_df = run(
        products.product_eligibility,
        [make_sale(code, n) for code, days in sale_days.items() for n in days],
    )
    assert rows_of(result_df, "stock_code", "status") == [
        ("OLD", "kept"),
        ("RARE", "rare"),
        ("YOUNG", "new"),
    ]


def test_product_inactive_over_180_days_is_discontinued_unless_seasonal(run):
    lines = [
        make_sale("NOW", 400),
        make_sale("EDGE", 220),
        make_sale("GONE", 219),
        make_sale("SEASON ONLY", 40),
    ]
    lines += [make_sale("ONE OFF DAY", 0, 1), make_sale("ONE OFF DAY", 40, 400)]
    # Off-season sales of 1, 2 and 3 units have mean 2 and standard deviation 1, so the threshold is just above 4.
    for code, units in (("AT BAR", 4), ("ABOVE", 5)):
        lines += [
            make_sale(code, 1, 1),
            make_sale(code, 2, 2),
            make_sale(code, 3, 3),
            make_sale(code, 40, units),
        ]
    assert rows_of(
        run(products.product_lifecycle, lines),
        "stock_code",
        "status",
        "discontinued_from",
    ) == [
        ("ABOVE", "seasonal", None),
        ("AT BAR", "discontinued", day(41)),
        ("EDGE", "recent", None),
        ("GONE", "discontinued", day(220)),
        ("NOW", "recent", None),
        ("ONE OFF DAY", "discontinued", day(41)),
        ("SEASON ONLY", "seasonal", None),
    ]


def test_frame_order_price_fill_backfills_by_date_and_stock_code(run):
    lines = [
        make_sale("A", 1, price=1.0),
        make_sale("B", 0, price=2.0),
        make_sale("C", 1, price=None),
    ]
    assert rows_of(run(series.frame_order_price_fill, lines)) == [
        ("A", day(0), 2.0, "B", day(0)),
        ("C", day(0), 1.0, "A", day(1)),
        ("C", day(1), None, None, None),
    ]


def test_window_forecast_interpolates_quantiles_over_last_90_days(run):
    lines = [
        make_sale("A", 0, 500),
        *(make_sale("A", 20 + units, units) for units in range(1, 90)),
        make_sale("YOUNG", 21),
    ]
    (row,) = rows_of(
        run(baselines.window_quantile_forecast, lines).filter("horizon = 30")
    )
    assert row[:3] == ("A", 30, day(139)) and row[3:] == pytest.approx(
        [8.9, 22.25, 44.5, 66.75, 80.1]
    )


def test_p90_coverage_includes_demand_equal_to_p90(run):
    lines = [make_sale("A", 1, 5), make_sale("A", 2, 6), make_sale("A", 4, 9)]
    result_df = run(
        evaluation.forecast_p90_coverage,
        lines,
        forecast_log=[make_forecast("A", n, 1, 2, 5) for n in range(1, 6)],
    )
    assert rows_of(result_df) == [("run", day(0), 4, 2, 0.5, 2.5, 2.5, False)]


def test_first_top_up_over_budget_gets_remaining_budget(run):
    # The top-ups cost 200, 1,500 and 100. B gets the remaining 700 of the 900 budget, which buys two units.
    lines = [
        make_sale("A", 0, price=9.0),
        make_sale("B", 0, price=9.0),
        make_sale("C", 0, price=0.1),
    ]
    forecasts = [
        make_forecast("A", 1, 1, 2, 3),
        make_forecast("B", 1, 0.5, 2, 6),
        make_forecast("C", 1, 0, 2, 10),
    ]
    catalog = [
        (code, 0, 0, 0, 0, cost) for code, cost in (("A", 100), ("B", 300), ("C", 10))
    ]
    result_df = run(
        evaluation.stock_plan_under_budget,
        lines,
        forecast_log=forecasts,
        product_catalog=catalog,
    )
    assert rows_of(result_df, "stock_code", "planned_units") == [
        ("A", 3),
        ("B", 3),
        ("C", 0),
    ]


def test_order_fill_allocates_stock_in_arrival_order(run):
    lines = [
        make_sale("A", 1, 1, invoice="9", hour=8),
        make_sale("a", 1, 2, invoice="9", hour=20),
        make_sale("B", 1, 1, invoice="9"),
    ]
    lines += [
        make_sale("A", 1, 4, invoice="10"),
        make_sale("A", 1, 1, invoice="2"),
        make_sale("UNPLANNED", 1, 7),
    ]
    forecasts = [
        make_forecast("A", 1, 2.1, 7, 9),
        make_forecast("B", 1, -1, 0.5, 1),
        make_forecast("B", 2, 9, 9, 9),
    ]
    assert rows_of(
        run(evaluation.order_fill_replay, lines, forecast_log=forecasts).drop(
            "run_name", "cutoff_date"
        )
    ) == [
        (50, 4, 1, 3, 0, 9, 3, 0.0, False),
        (75, 4, 3, 3, 2, 9, 8, 0.0, False),
        (90, 4, 4, 3, 3, 9, 9, 1.0, True),
    ]


def test_demand_shift_compares_90_days_before_and_after_last_sale(run):
    lines = [
        make_sale("GONE", 10, 1),
        make_sale("GONE", 11, 2),
        make_sale("GONE", 100, 4),
        make_sale("PEER", 281),
    ]
    lines += [
        make_sale("PEER", day_index, 2**power)
        for power, day_index in enumerate((10, 11, 100, 101, 190, 191))
    ]
    catalog = [(code, 1, 2, 3, 4, 100) for code in ("GONE", "PEER")]
    result_df = run(products.replacement_demand_shift, lines, product_catalog=catalog)
    assert rows_of(result_df) == [("GONE", day(100), 1, 6, 6, 24, 4.0)]


def test_misspelling_requires_edit_distance_one_and_10x_frequency_ratio(run):
    descriptions = ["LANTERN lantern"] * 5 + ["LANTURN, LANTREN", "LANTERNS\tLANTERNS"]
    lines = [
        make_sale("ab"[i % 2], 0, description=description)
        for i, description in enumerate(descriptions)
    ]
    assert rows_of(run(text.misspelling_candidates, lines)) == [
        ("lanturn", 1, "lantern", 10)
    ]
    expected_counts = [
        ("LANTERN", 5, 2),
        ("LANTERNS", 2, 1),
        ("LANTREN", 1, 1),
        ("LANTURN,", 1, 1),
        ("lantern", 5, 2),
    ]
    assert rows_of(run(text.word_frequencies, lines)) == expected_counts
