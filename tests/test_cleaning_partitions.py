"""Test that cleaning does not buffer invoice lines in memory in scan tasks."""

from shelfcast.operators import cleaning
from tests.comparison import rows_of
from tests.made_up import make_invoice_line, create_invoice_lines_df


def test_daily_aggregation_runs_only_after_shuffle(spark, monkeypatch, capsys):
    monkeypatch.setattr(cleaning, "checkpoint", lambda df: df)
    aggregated_df = cleaning.aggregate_lines_by_day(
        create_invoice_lines_df(
            spark, [make_invoice_line("A", n % 200) for n in range(400)]
        ),
        cleaning.CleaningRules(),
    )
    aggregated_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and plan.rindex("Aggregate") < plan.rindex(
        "Exchange"
    )
    assert rows_of(aggregated_df, "line_count", "size(days)") == [(400, 200)]
