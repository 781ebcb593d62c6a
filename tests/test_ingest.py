"""Tests for export ingestion and modelling schema enforcement."""

import json
from datetime import date

import pytest
from shelfcast.plans.ingest import ingest_sheets, enforce_modelling_schema
from shelfcast.queries.ingest import BRANCH_SCHEMA
from shelfcast.sources.store import Table
from shelfcast.sources.tables import SCHEMAS, create_small_dataframe
from tests.comparison import rows_of


def test_ingest_quarantines_malformed_records_and_drops_overlap(spark, out_dir):
    # The malformed records are synthetic.
    records = [
        (1, "1,A,MUG,2,2023-11-30 23:59:59,1.5,,Home"),
        (1, "2,A,MUG,2,2023-12-09 23:59:59,1.5,,Home"),
        (2, "2,A,MUG,2,2023-12-09 23:59:59,1.5,,Home"),
        (1, "3,A,MUG,two,2023-12-02 10:00:00,1.5,,Home"),
        (2, '4,A,"MUG,2,2024-01-02 10:00:00,1.5,,Home'),
        (2, ",A,MUG,2,2024-01-02 10:00:00,nan,,Home"),
        (2, None),
    ]
    sheets_df = create_small_dataframe(
        spark,
        [(row_id, *record) for row_id, record in enumerate(records)],
        SCHEMAS["sheet_rows"],
    )
    for _ in range(2):
        assert rows_of(
            ingest_sheets(sheets_df, (date(2023, 12, 1), date(2023, 12, 9)), out_dir),
            "row_id",
        ) == [(0,), (2,)]
    assert Table(spark, f"{out_dir}/lines").read().count() == 2
    assert rows_of(
        Table(spark, f"{out_dir}/quarantine").read(), "row_id", "reason"
    ) == [
        (3, "unreadable_quantity"),
        (4, "not_eight_fields"),
        (5, "no_invoice"),
        (6, "empty_record"),
    ]


def test_parse_failures_are_reported_per_column(spark, out_dir):
    raw_df = create_small_dataframe(
        spark,
        [(" 7 ", "x"), ("7.5", "inf"), ("", None)],
        "time_idx string, price string",
    )
    typed_df = enforce_modelling_schema(raw_df, BRANCH_SCHEMA, out_dir)
    assert rows_of(typed_df) == [(None, None, 0), (None, None, 2), (7, None, 1)]
    assert rows_of(Table(spark, f"{out_dir}/unreadable_cells").read()) == [
        ("price", 2),
        ("time_idx", 1),
    ]
