"""The input tables and their declared schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Columns of an order line in a point-of-sale or spreadsheet export.
LINE_TYPES = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_ts": "timestamp_ntz",
    "price": "double",
    "customer_id": "string",
    "country": "string",
}
LINE_COLUMNS = tuple(LINE_TYPES)
LINE_SCHEMA = ", ".join(f"{name} {sql_type}" for name, sql_type in LINE_TYPES.items())
VECTOR_SCHEMA = "stock_code string, embedding array<float>"
LEVEL_COLUMNS = ("level_1", "level_2", "level_3", "level_4")

SCHEMAS = {
    "invoice_lines": f"{LINE_SCHEMA}, received_ts timestamp_ntz",
    "sheet_rows": "row_id bigint, sheet int, csv_line string",
    "text_vectors": VECTOR_SCHEMA,
    "category_vectors": VECTOR_SCHEMA,
    "product_catalog": "stock_code string, level_1 int, level_2 int, level_3 int, level_4 int, cost_cents int",
    "forecast_log": (
        "run_name string, stock_code string, cutoff_date date, horizon int,"
        " p10 double, p25 double, p50 double, p75 double, p90 double"
    ),
    "text_rules": "ord bigint, kind string, rule_pattern string, replacement string",
    "exclusion_rules": "kind string, term string",
    "category_keywords": "ord bigint, kind string, category string, keyword string",
    "holiday_ranges": "holiday string, start_date date, end_date date",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver. Raise instead of truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid a Python worker task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
