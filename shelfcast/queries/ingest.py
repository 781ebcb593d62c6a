"""Queries that parse text exports into their declared schemas and validate them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.frame_checks import (
    FrameSchema,
    rule_violations,
    series_gaps,
    typed_frame,
)
from shelfcast.plans.ingest import clean_sheets, ingest_sheets, enforce_modelling_schema
from shelfcast.queries.cleaning import CLEAN_DAILY_SALES_SQL
from shelfcast.queries.inputs import load_cleaning_rules
from shelfcast.sources.tables import read_table, table_path
from shelfcast.sources.workspace import new_work_folder

# Inclusive date range that appears in both of the trade counter's yearly sheets.
SHEET_OVERLAP = (date(2023, 12, 1), date(2023, 12, 9))

BRANCH_SCHEMA = FrameSchema(
    types={
        "stock_code": "string",
        "invoice_date": "date",
        "time_idx": "int",
        "quantity": "float",
        "price": "float",
        "is_open": "string",
        "category_level_1": "string",
    },
    not_negative=("time_idx", "quantity", "price"),
    flags=("is_open",),
    static=("category_level_1",),
)


def _load_raw_branch_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the file with its own schema so that missing or undeclared columns can be detected."""
    return spark.read.parquet(table_path(data_dir, "branch_series"))


def ingest_sheet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two overlapping yearly sheets into one typed table and quarantine invalid records."""
    return ingest_sheets(
        read_table(spark, data_dir, "sheet_rows"),
        SHEET_OVERLAP,
        new_work_folder(spark, "sheets"),
    )


INGEST_SHEET_EXPORT_SQL = r"""
WITH pieces AS (
    SELECT row_id, sheet, regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS raw
    FROM sheet_rows WHERE regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^,"]*),){8}')
),
fields AS (SELECT *, [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '') FOR x IN raw] AS f FROM pieces)
SELECT row_id, f[1] AS invoice, f[2] AS stock_code, f[3] AS description, try_cast(f[4] AS INT) AS quantity,
       try_strptime(f[5], '%Y-%m-%d %H:%M:%S') AS invoice_ts, try_cast(f[6] AS DOUBLE) AS price,
       f[7] AS customer_id, f[8] AS country
FROM fields
WHERE invoice IS NOT NULL AND stock_code IS NOT NULL
  AND quantity IS NOT NULL AND regexp_full_match(f[4], '-?\d+')
  AND strftime(invoice_ts, '%Y-%m-%d %H:%M:%S') = f[5]
  AND (f[6] IS NULL OR regexp_full_match(f[6], '-?(\d+\.?\d*|\.\d+)'))
  AND NOT (sheet = 1 AND invoice_ts::DATE BETWEEN '2023-12-01' AND '2023-12-09')
"""


def sheets_to_daily_sales(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Convert the exported yearly sheets to cleaned daily sales in one job, via a typed staging table."""
    records = read_table(spark, data_dir, "sheet_rows")
    rules = load_cleaning_rules(spark, data_dir)
    return clean_sheets(
        records, SHEET_OVERLAP, rules, work_dir or new_work_folder(spark, "sheets")
    )


SHEETS_TO_DAILY_SALES_SQL = f"WITH invoice_lines AS MATERIALIZED ({INGEST_SHEET_EXPORT_SQL}) FROM ({CLEAN_DAILY_SALES_SQL})"


def _number_sql(column: str) -> str:
    is_numeric = (
        rf"regexp_full_match({column}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"CASE WHEN {is_numeric} AND isfinite(try_cast({column} AS FLOAT)) THEN try_cast({column} AS FLOAT) END"


_TYPED_CELLS_CTE = rf"""
cells AS (SELECT nullif(trim(COLUMNS(*), ' '), '') AS "\0" FROM branch_series),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(invoice_date, '\d{{4}}-\d\d-\d\d') THEN try_cast(invoice_date AS DATE) END AS d,
           CASE WHEN regexp_full_match(time_idx, '-?\d+') THEN try_cast(time_idx AS INT) END AS t,
           {_number_sql("quantity")} AS q, {_number_sql("price")} AS p
    FROM cells
)"""


def load_typed_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast a branch's modelling file to its declared schema; unparseable values become null and are counted."""
    return enforce_modelling_schema(
        _load_raw_branch_series(spark, data_dir),
        BRANCH_SCHEMA,
        new_work_folder(spark, "typed"),
    )


LOAD_TYPED_FRAME_SQL = f"""
WITH {_TYPED_CELLS_CTE}
SELECT stock_code, d AS invoice_date, t AS time_idx, q AS quantity, p AS price, is_open, category_level_1,
       (typed.invoice_date IS NOT NULL AND d IS NULL)::INT + (typed.time_idx IS NOT NULL AND t IS NULL)::INT
       + (typed.quantity IS NOT NULL AND q IS NULL)::INT + (typed.price IS NOT NULL AND p IS NULL)::INT AS bad_cells
FROM typed
"""


def series_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each branch series has exactly one row per time step through the file's last step."""
    return series_gaps(
        typed_frame(_load_raw_branch_series(spark, data_dir), BRANCH_SCHEMA)
    )


SERIES_GAP_CHECK_SQL = f"""
WITH {_TYPED_CELLS_CTE},
counted AS (
    SELECT stock_code, t, max(t) OVER () AS file_end,
           t::BIGINT - lag(t) OVER (PARTITION BY stock_code ORDER BY t) - 1 AS gap
    FROM typed WHERE stock_code IS NOT NULL AND t IS NOT NULL
)
SELECT stock_code, min(t) AS first_idx, max(t) AS last_idx, count(*) AS row_count,
       count(*) - count(DISTINCT t) AS extra_rows, sum(greatest(gap, 0))::BIGINT AS missing_steps,
       max(greatest(gap, 0)) AS longest_gap, max(file_end)::BIGINT - max(t) AS missing_tail,
       extra_rows + missing_steps + missing_tail = 0 AS is_valid
FROM counted GROUP BY stock_code
"""


def frame_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count type, range and static-column violations per column of a branch's modelling file."""
    return rule_violations(_load_raw_branch_series(spark, data_dir), BRANCH_SCHEMA)


FRAME_RULE_VIOLATIONS_SQL = f"""
WITH {_TYPED_CELLS_CTE},
usual AS (SELECT stock_code, mode(category_level_1) AS category FROM typed GROUP BY stock_code),
judged AS (
    SELECT unnest([
        struct_pack(name := 'stock_code', cell := stock_code, unread := false, outside := false, strays := false),
        ('invoice_date', invoice_date, d IS NULL, false, false),
        ('time_idx', time_idx, t IS NULL, t < 0, false),
        ('quantity', quantity, q IS NULL, q < 0, false),
        ('price', price, p IS NULL, p < 0, false),
        ('is_open', is_open, false, is_open NOT IN ('0', '1'), false),
        ('category_level_1', category_level_1, false, false, category_level_1 <> category)
    ], recursive := true)
    FROM typed LEFT JOIN usual USING (stock_code)
)
SELECT name AS column_name, count(*) - count(cell) AS missing_cells, count(cell) FILTER (unread) AS unreadable_cells,
       count(cell) FILTER (outside) AS out_of_range_cells, count(cell) FILTER (strays) AS not_static_cells
FROM judged GROUP BY name
"""
