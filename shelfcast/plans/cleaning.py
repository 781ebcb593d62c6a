"""Cleaning job: build the daily sales and product tables from raw order lines."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.sql import exprs
from shelfcast.operators.cleaning import (
    CleaningRules,
    clean_sales,
    rejection_funnel,
    aggregate_lines_by_day,
)
from shelfcast.operators.distributions import time_density, time_histogram
from shelfcast.plans.parallel import run_concurrently
from shelfcast.sources.store import Table

DAILY_SALES_SCHEMA = (
    "invoice_date date, stock_code string, clean string, quantity bigint, price double"
)
PRODUCTS_SCHEMA = "stock_code string, clean string"


def daily_sales_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/daily_sales", DAILY_SALES_SCHEMA)


def products_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/products", PRODUCTS_SCHEMA)


def run_cleaning(lines: DataFrame, rules: CleaningRules, out_dir: str) -> DataFrame:
    """Write the ``daily_sales`` and ``products`` tables and return the daily sales.

    Also writes two reports: ``funnel`` counts the lines rejected by each rule, and
    ``sales_histogram`` shows whether the cleaned sales still follow the distribution of the raw data.
    """
    spark = lines.sparkSession
    daily_aggregates = aggregate_lines_by_day(lines, rules)
    daily, _ = run_concurrently(
        spark,
        lambda: daily_sales_table(spark, out_dir).replace(
            clean_sales(lines, rules, daily_aggregates)
        ),
        lambda: Table(spark, f"{out_dir}/funnel").replace(
            rejection_funnel(daily_aggregates)
        ),
    )
    run_concurrently(
        spark,
        lambda: products_table(spark, out_dir).replace(product_list(daily)),
        lambda: Table(spark, f"{out_dir}/sales_histogram").replace(
            sales_histogram(daily)
        ),
    )
    return daily


def product_list(daily: DataFrame) -> DataFrame:
    """Return the distinct products in the cleaned daily sales, with their canonical descriptions."""
    return daily.select("stock_code", "clean").distinct()


def sales_histogram(daily: DataFrame) -> DataFrame:
    """Count the cleaned daily sales rows in equal-width time bins."""
    return time_histogram(_count_by_time("clean", daily, "invoice_date"))


def compute_sales_densities(daily: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate the density over time of the cleaned daily sales rows and the raw order lines on the same grid."""
    counts = _count_by_time("clean", daily, "invoice_date").union(
        _count_by_time("raw", lines, "invoice_ts")
    )
    density_exprs = [
        f"sum(IF(series = '{name}', density, 0)) AS {name}_density"
        for name in ("clean", "raw")
    ]
    return (
        time_density(counts, grid_series="clean")
        .groupBy("point", "point_ts")
        .agg(*exprs(*density_exprs))
    )


def _count_by_time(label: str, df: DataFrame, time_col: str) -> DataFrame:
    counts = df.groupBy(time_col).count()
    return counts.selectExpr(
        f"'{label}' AS series",
        f"CAST({time_col} AS TIMESTAMP_NTZ) AS time",
        "count AS weight",
    )
