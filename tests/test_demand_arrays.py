"""Test that sales are aggregated into one daily demand array per product and shuffled in weekly buckets."""

import pytest

from shelfcast.operators.demand import DateSpan
from shelfcast.operators.series import build_demand_arrays
from shelfcast.sources.tables import create_small_dataframe
from tests.comparison import rows_of
from tests.made_up import day
from tests.shuffles import measure_shuffle_rows

SALES_SCHEMA = "stock_code string, invoice_date date, quantity int"


def test_each_shuffle_writes_one_row_per_product_and_week(spark):
    span = DateSpan(day(0), day(69))
    sales_df = spark.range(420, numPartitions=2).selectExpr(
        "IF(id < 210, 'JUG', 'MUG') AS stock_code",
        f"{span.date_at('int(id % 70)')} AS invoice_date",
        "int(id % 70 + 1) AS quantity",
    )
    demand_df = build_demand_arrays(sales_df, span)
    rows = []
    assert (
        measure_shuffle_rows(spark, lambda: rows.extend(rows_of(demand_df)))
        == 2 * 2 * 10
    )
    assert rows == [(code, 0, [*range(3, 211, 3)]) for code in ("JUG", "MUG")]


@pytest.mark.parametrize(
    ("last_days", "first_wanted"), [(None, 0), (100, 0), (9, 14), (6, 17), (1, 22)]
)
def test_demand_arrays_handle_nulls_duplicates_and_sales_before_span(
    spark, last_days, first_wanted
):
    lines = [
        *((None, day(n), 2) for n in (6, 7, 7, 22)),
        *(("LATE", None, 5), ("LATE", day(20), 1)),
        *(("BLANK", day(16), None), ("BLANK", day(21), 4)),
        *(("EARLY", day(-9), 3), ("EARLY", day(19), 3)),
        ("UNDATED", None, 7),
    ]
    expected_by_code = {
        None: (0, {6: 2, 7: 4, 22: 2}),
        "BLANK": (16, {21: 4}),
        "EARLY": (0, {19: 3}),
        "LATE": (20, {20: 1}),
        "UNDATED": (0, {}),
    }
    sales_df = create_small_dataframe(spark, lines, SALES_SCHEMA)
    span = DateSpan(day(0), day(22))
    assert rows_of(build_demand_arrays(sales_df, span, last_days)) == [
        (
            code,
            max(start, first_wanted),
            [units.get(n, 0) for n in range(max(start, first_wanted), 23)],
        )
        for code, (start, units) in expected_by_code.items()
    ]
    assert build_demand_arrays(sales_df.limit(0), span, last_days).collect() == []
