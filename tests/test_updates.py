"""Tests that incremental and streaming updates match a full rebuild regardless of batching, replays or crashes."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.plans.incremental import (
    CurrentForecast,
    DailySales,
    DenseSeries,
    ProductList,
)
from shelfcast.queries import updates
from shelfcast.queries.inputs import load_cleaning_rules, load_sales
from shelfcast.sources.store import Table
from shelfcast.sources.tables import read_table, create_small_dataframe
from shelfcast.streaming.breaches import BreachStream
from shelfcast.streaming.clean_lines import CleanLineStream
from shelfcast.streaming.daily_sales import DailySalesStream
from shelfcast.streaming.product_status import ProductStatusStream
from shelfcast.streaming.runner import read_line_stream
from tests.comparison import assert_matches_sql, assert_same_rows, rows_of
from tests.made_up import day, generate_edge_case_tables, write_rows


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def inject_crash_after_write(monkeypatch, crash_batch_id):
    """Raise ``SimulatedCrash`` once, right after the first table commits batch ``crash_batch_id``."""
    original_apply = Table.apply

    def apply_and_crash(table, batch_id, df):
        original_apply(table, batch_id, df)
        if batch_id == crash_batch_id:
            monkeypatch.setattr(Table, "apply", original_apply)
            raise SimulatedCrash

    monkeypatch.setattr(Table, "apply", apply_and_crash)


@pytest.mark.parametrize(
    ("kind", "view"),
    [
        (DailySales, lambda table: table.read().drop("was_stored", "delivery")),
        (DenseSeries, lambda table: table.read()),
        (
            ProductList,
            lambda table: table.read_changes("").select("stock_code", "clean"),
        ),
    ],
    ids=["daily sales", "dense series", "product list"],
)
def test_out_of_order_batches_match_full_rebuild(
    spark, odd_dir, out_dir, monkeypatch, kind, view
):
    sales_df = load_sales(spark, odd_dir)
    batches = {
        "middle": sales_df.filter(
            "received_ts >= '2024-02-01' AND received_ts < '2024-10-01'"
        ),
        "late": sales_df.filter("received_ts >= '2024-10-01'"),
        "none": sales_df.limit(0),
        "early": sales_df.filter("received_ts < '2024-02-01'"),
    }
    merged = kind(spark, f"{out_dir}/merged")
    rebuilt = kind(spark, f"{out_dir}/rebuilt")
    rebuilt.merge("all", sales_df)
    merged.merge("middle", batches["middle"])
    inject_crash_after_write(monkeypatch, "late")
    with pytest.raises(SimulatedCrash):
        merged.merge("late", batches["late"])
    for batch_id, batch_df in batches.items():
        merged.merge(batch_id, batch_df)
    assert_same_rows(view(merged).toArrow(), view(rebuilt).toArrow())


@pytest.mark.parametrize("kind", [DailySales, DenseSeries])
def test_merge_does_not_read_or_rewrite_unaffected_partitions(spark, out_dir, kind):
    def create_sales_df(*day_offsets):
        rows = [(day(offset), "A", 1, 2.0) for offset in day_offsets]
        df = create_small_dataframe(
            spark,
            rows,
            "invoice_date date, stock_code string, quantity int, price double",
        )
        return df.selectExpr("*", "CAST(invoice_date AS TIMESTAMP_NTZ) AS received_ts")

    merged = kind(spark, out_dir)
    merged.merge("history", create_sales_df(0, 1, 2))
    (oldest_file,) = Path(merged.table.path).glob(f"*={day(0)}/*.parquet")
    original_bytes = oldest_file.read_bytes()
    corrupt_bytes = b"made up for the test: any read of this file fails"
    oldest_file.write_bytes(corrupt_bytes)
    num_batches = 40 if kind is DailySales else 3
    for offset in range(3, 3 + num_batches):
        merged.merge(f"day-{offset}", create_sales_df(offset))
    merged.merge("late", create_sales_df(1))

    assert oldest_file.read_bytes() == corrupt_bytes
    oldest_file.write_bytes(original_bytes)
    assert rows_of(merged.table.delivered("late"), "invoice_date", "quantity") == [
        (day(1), 2)
    ]
    assert rows_of(merged.read(), "count(*)", "sum(quantity)") == [
        (3 + num_batches, 4 + num_batches)
    ]


def test_forecast_upsert_is_idempotent_and_order_independent(spark, odd_dir, out_dir):
    log_df = read_table(spark, odd_dir, "forecast_log")
    table = CurrentForecast(spark, out_dir)
    oldest, middle, newest = (
        cutoff.isoformat()
        for (cutoff,) in rows_of(log_df.select("cutoff_date").distinct())
    )
    for cutoff in (newest, oldest, newest, middle):
        table.merge(cutoff, log_df.filter(f"cutoff_date = '{cutoff}'"))
    assert_matches_sql(table.read(), updates.UPSERT_CURRENT_FORECAST_SQL, odd_dir)
    valid_df = log_df.filter("abs(p10 + p25 + p50 + p75 + p90) < 1e9")
    assert table.quarantine.read().count() == log_df.count() - valid_df.count()


@pytest.mark.parametrize(
    "name", ["clean lines", "daily sales", "product status", "breaches"]
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, odd_dir, out_dir, tmp_path, monkeypatch, name
):
    rules = load_cleaning_rules(spark, odd_dir)
    log_df = read_table(spark, odd_dir, "forecast_log")
    job, sql = {
        "clean lines": (
            CleanLineStream(spark, rules, out_dir),
            updates.STREAM_CLEAN_LINES_SQL,
        ),
        "daily sales": (
            DailySalesStream(spark, out_dir),
            updates.STREAM_DAILY_SALES_SQL,
        ),
        "product status": (
            ProductStatusStream(spark, out_dir),
            updates.STREAM_PRODUCT_STATUS_SQL,
        ),
        "breaches": (BreachStream(log_df, out_dir), updates.STREAM_P90_BREACHES_SQL),
    }[name]
    lines = generate_edge_case_tables()["invoice_lines"]
    input_dir = tmp_path / "inbox"

    def process_available_files():
        job.start(
            read_line_stream(spark, str(input_dir), max_files_per_batch=1)
        ).awaitTermination()

    for part in (0, 1):
        write_rows(input_dir / f"{part}.parquet", "invoice_lines", lines[part::3])
    inject_crash_after_write(monkeypatch, "batch-1")
    with pytest.raises(StreamingQueryException):
        process_available_files()
    write_rows(input_dir / "2.parquet", "invoice_lines", lines[2::3])
    process_available_files()

    assert_matches_sql(job.read(), sql, odd_dir)
    if name == "clean lines":
        assert job.read().count() + job.quarantine.read().filter(
            "rejected_by IS NOT NULL"
        ).count() == len(lines)
