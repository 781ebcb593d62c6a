"""Tests that daily sales aggregation scales its partition count with sale days to bound partition size."""

from shelfcast.operators import cleaning
from tests.made_up import make_invoice_line, create_invoice_lines_df


def test_partition_count_scales_with_sale_days(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "SALE_DAYS_PER_TASK", 20, raising=False)
    lines_df = create_invoice_lines_df(
        spark,
        [
            make_invoice_line(f"{letter}{n % 25}", n // 25)
            for n in range(100)
            for letter in "Pp"
        ],
    )
    daily_df = cleaning.valid_daily_sales(
        cleaning.aggregate_lines_by_day(lines_df, cleaning.CleaningRules())
    )
    assert daily_df.rdd.getNumPartitions() == 10
    assert [row.quantity for row in daily_df.collect()] == [2] * 100
