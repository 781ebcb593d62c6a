"""Tests that duplicate detection scales its partition count with the input to bound partition size."""

from shelfcast.operators import partitions
from shelfcast.operators.profiling import count_line_copies
from tests.made_up import make_invoice_line, create_invoice_lines_df


def test_lines_are_aggregated_only_after_single_shuffle_into_bounded_partitions(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(partitions, "LINES_PER_TASK", 20)
    counts_df = count_line_copies(
        create_invoice_lines_df(
            spark, [make_invoice_line("A", n % 100) for n in range(200)]
        )
    )
    counts_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index(
        "Exchange"
    )
    assert counts_df.rdd.getNumPartitions() == 10
    assert [row.copies for row in counts_df.collect()] == [2] * 100
