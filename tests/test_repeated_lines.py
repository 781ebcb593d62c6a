"""Tests that duplicate detection shuffles the invoice lines only once."""

from shelfcast.operators.profiling import find_duplicate_lines
from tests.comparison import rows_of
from tests.made_up import make_invoice_line, create_invoice_lines_df
from tests.shuffles import measure_shuffle_rows


def test_invoice_line_counts_are_aggregated_before_shuffle(spark):
    rows = [make_invoice_line(f"P{n % 4}", invoice=str(n // 4)) for n in range(400)]
    lines_df = create_invoice_lines_df(spark, rows + rows[:5] + rows[:1])
    actual = []
    columns = "invoice", "extra_copies", "whole_invoice"
    assert (
        measure_shuffle_rows(
            spark,
            lambda: actual.extend(rows_of(find_duplicate_lines(lines_df), *columns)),
        )
        < 550
    )
    assert actual == [("0", 1, True)] * 3 + [("0", 2, True), ("1", 1, False)]
