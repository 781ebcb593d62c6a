"""Ingestion jobs: parse text exports and enforce their declared schemas."""

from datetime import date

from pyspark.sql import DataFrame

from shelfcast.operators.cleaning import CleaningRules
from shelfcast.operators.frame_checks import FrameSchema, typed_frame
from shelfcast.plans.cleaning import run_cleaning
from shelfcast.plans.parallel import run_concurrently
from shelfcast.sources.sheets import parse_records, union_without_overlap
from shelfcast.sources.store import Table
from shelfcast.sources.tables import LINE_COLUMNS, create_small_dataframe


def ingest_sheets(
    records: DataFrame, overlap: tuple[date, date], out_dir: str
) -> DataFrame:
    """Combine two yearly sheets of CSV records into one typed table, and return it.

    Writes valid records to ``lines`` and invalid ones, with a rejection reason, to ``quarantine``. The
    ``overlap`` date range appears in both sheets and is dropped from sheet 1.
    """
    spark = records.sparkSession
    parsed = parse_records(records)
    valid = parsed.filter("reason IS NULL")
    lines = union_without_overlap(
        valid.filter("sheet = 1"), valid.filter("sheet <> 1"), overlap
    )
    rejected = parsed.filter("reason IS NOT NULL").select(
        "row_id", "sheet", "csv_line", "reason"
    )
    stored_lines, _ = run_concurrently(
        spark,
        lambda: Table(spark, f"{out_dir}/lines").replace(
            lines.select("row_id", *LINE_COLUMNS)
        ),
        lambda: Table(spark, f"{out_dir}/quarantine").replace(rejected),
    )
    return stored_lines


def clean_sheets(
    records: DataFrame, overlap: tuple[date, date], rules: CleaningRules, out_dir: str
) -> DataFrame:
    """Run ``ingest_sheets``, run the cleaning job on its output, and return the daily sales.

    In addition to the outputs of both jobs, writes ``ingest_report`` with the number of records kept,
    quarantined and dropped as overlap.
    """
    spark = records.sparkSession
    lines = ingest_sheets(records, overlap, out_dir)
    quarantine = Table(spark, f"{out_dir}/quarantine").read()
    daily, num_records, num_kept, num_invalid = run_concurrently(
        spark,
        lambda: run_cleaning(lines, rules, out_dir),
        records.count,
        lines.count,
        quarantine.count,
    )
    report = [
        ("kept", num_kept),
        ("quarantined", num_invalid),
        ("overlap", num_records - num_kept - num_invalid),
    ]
    Table(spark, f"{out_dir}/ingest_report").replace(
        create_small_dataframe(spark, report, "outcome string, records bigint")
    )
    return daily


def enforce_modelling_schema(
    raw_df: DataFrame, schema: FrameSchema, out_dir: str
) -> DataFrame:
    """Cast string columns to their declared types, and return the result with a ``bad_cells`` count per row.

    Writes ``typed_frame`` and the ``unreadable_cells`` report, which counts parse failures per column.
    """
    spark = raw_df.sparkSession
    typed_df = Table(spark, f"{out_dir}/typed_frame").replace(
        typed_frame(raw_df, schema)
    )
    error_counts = typed_df.selectExpr(
        *(f"count_if(unreadable.{name}) AS {name}" for name in raw_df.columns)
    )
    Table(spark, f"{out_dir}/unreadable_cells").replace(
        error_counts.unpivot([], None, "column_name", "cells")
    )
    bad_cells_expr = " + ".join(f"int(unreadable.{name})" for name in raw_df.columns)
    return typed_df.selectExpr(*raw_df.columns, f"{bad_cells_expr} AS bad_cells")
