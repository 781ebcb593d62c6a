"""Tests that scans feeding a shuffle scale their partition count with the input to bound partition size."""

import pyarrow.parquet as pq
import pytest

from shelfcast.operators import cleaning, partitions, profiling
from tests.comparison import rows_of
from tests.made_up import make_invoice_line, create_invoice_lines_df

LINES = [make_invoice_line(f"P{n % 4}", n // 4) for n in range(2000)] + [
    make_invoice_line("P0", 0),
    make_invoice_line("P0", 0),
    make_invoice_line("P1", 9),
]


@pytest.fixture
def stored_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitions, "SCANNED_LINES_PER_TASK", 100, raising=False)
    path = str(tmp_path / "lines.parquet")
    pq.write_table(
        create_invoice_lines_df(spark, LINES).toArrow(), path, row_group_size=25
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    return session.read.parquet(path)


@pytest.fixture
def guarded_lines(stored_lines):
    """Return invoice lines that raise an error if a single task reads more than 250 prices."""
    partition_offset_expr = f"monotonically_increasing_id() % {2**33}"
    price_expr = f"IF({partition_offset_expr} < 250, price, raise_error('too many lines in one task')) AS price"
    return stored_lines.selectExpr("* EXCEPT (price)", price_expr)


def test_find_duplicate_lines_bounds_scan_partition_size(guarded_lines):
    assert rows_of(
        profiling.find_duplicate_lines(guarded_lines), "stock_code", "extra_copies"
    ) == [("P0", 2), ("P1", 1)]


def test_suspect_lines_bounds_scan_partition_size(guarded_lines):
    assert rows_of(
        profiling.suspect_lines(guarded_lines, []), "stock_code", "copies"
    ) == [("P0", 3), ("P1", 2)]


def test_aggregate_lines_by_day_bounds_scan_partition_size(guarded_lines):
    aggregated_df = cleaning.aggregate_lines_by_day(
        guarded_lines, cleaning.CleaningRules()
    )
    assert rows_of(aggregated_df, "stock_code", "line_count") == [
        ("P0", 502),
        ("P1", 501),
        ("P2", 500),
        ("P3", 500),
    ]


@pytest.mark.parametrize(
    ("chosen", "meanwhile"), [(None, "21"), ("3", "21"), ("50", "50")]
)
def test_bounded_scan_never_lowers_conf_and_restores_it_on_failure(
    stored_lines, chosen, meanwhile
):
    conf = stored_lines.sparkSession.conf
    if chosen:
        conf.set(partitions.SCAN_TASKS_SETTING, chosen)
    with pytest.raises(OSError, match="executor lost"), partitions.bounded_scan(
        stored_lines
    ):
        assert conf.get(partitions.SCAN_TASKS_SETTING) == meanwhile
        raise OSError("executor lost")
    assert conf.get(partitions.SCAN_TASKS_SETTING, None) == chosen
