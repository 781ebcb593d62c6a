"""Queries that incrementally update stored tables from batches and streams."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.sql import literal
from shelfcast.plans.incremental import (
    CurrentForecast,
    DailySales,
    DenseSeries,
    ProductList,
)
from shelfcast.queries.inputs import (
    VALID_LINES_CTE,
    SALES_CTE,
    VOTES_CTE,
    each_quantile_sql,
    load_cleaning_rules,
    load_sales,
)
from shelfcast.sources.tables import read_table, table_path
from shelfcast.sources.workspace import new_work_folder
from shelfcast.streaming.breaches import BreachStream
from shelfcast.streaming.clean_lines import CleanLineStream
from shelfcast.streaming.daily_sales import DailySalesStream
from shelfcast.streaming.product_status import ProductStatusStream
from shelfcast.streaming.runner import read_line_stream

# Arrival-time cutoffs between the initial load and the incremental batch.
LAST_MONTH_RECEIVED = datetime(2024, 11, 10)
SECOND_YEAR_RECEIVED = datetime(2023, 12, 1)
_STORED, _DELIVERED = "stored", "delivered"


def _merge_in_two_batches(
    table: DailySales | DenseSeries | ProductList,
    sales: DataFrame,
    received_from: datetime,
) -> None:
    table.merge(_STORED, sales.filter(f"received_ts < {literal(received_from)}"))
    table.merge(_DELIVERED, sales.filter(f"received_ts >= {literal(received_from)}"))


def upsert_daily_sales(
    spark: SparkSession, data_dir: str, received_from: datetime = LAST_MONTH_RECEIVED
) -> DataFrame:
    """Upsert new and late-arriving lines into daily sales without a full rebuild and return the merged table."""
    table = DailySales(spark, new_work_folder(spark, "daily-sales"))
    _merge_in_two_batches(table, load_sales(spark, data_dir), received_from)
    merged = table.read_changes(_DELIVERED)
    return merged.select(
        "invoice_date", "stock_code", "quantity", "line_count", "price", "change"
    )


UPSERT_DAILY_SALES_SQL = f"""
WITH {SALES_CTE}
SELECT invoice_date, stock_code, sum(quantity)::BIGINT AS quantity, count(*) AS line_count, avg(price) AS price,
       CASE WHEN max(received_ts) < '2024-11-10' THEN 'kept' WHEN min(received_ts) >= '2024-11-10' THEN 'inserted'
            ELSE 'updated' END AS change
FROM sales GROUP BY ALL
"""


def extend_dense_series(
    spark: SparkSession, data_dir: str, received_from: datetime = LAST_MONTH_RECEIVED
) -> DataFrame:
    """Update the stored dense series and return the changed rows: new days, new products and corrected days."""
    table = DenseSeries(spark, new_work_folder(spark, "dense-series"))
    _merge_in_two_batches(table, load_sales(spark, data_dir), received_from)
    return table.changed_by(_DELIVERED)


EXTEND_DENSE_SERIES_SQL = f"""
WITH {SALES_CTE},
totals AS (
    SELECT state, stock_code, invoice_date, sum(quantity)::BIGINT AS quantity, avg(price) AS price,
           count(price) AS prices,
           max(invoice_date) OVER (PARTITION BY state) AS last_day
    FROM (SELECT 'new' AS state, * FROM sales UNION ALL SELECT 'old', * FROM sales WHERE received_ts < '2024-11-10')
    GROUP BY state, stock_code, invoice_date
),
spine AS (
    SELECT state, stock_code,
           unnest(generate_series(min(invoice_date), max(last_day), INTERVAL 1 DAY))::DATE AS invoice_date
    FROM totals GROUP BY state, stock_code
),
dated AS (
    SELECT state, stock_code, invoice_date, coalesce(quantity, 0) AS quantity,
           max(if(prices > 0, invoice_date, NULL)) OVER (PARTITION BY state, stock_code ORDER BY invoice_date)
               AS price_date
    FROM spine LEFT JOIN totals USING (state, stock_code, invoice_date)
),
series AS (
    FROM dated LEFT JOIN (SELECT state, stock_code, invoice_date AS price_date, price, prices FROM totals)
    USING (state, stock_code, price_date)
)
SELECT stock_code, invoice_date, n.quantity, n.price, n.price_date, if(o.state IS NULL, 'inserted', 'updated') AS change
FROM (FROM series WHERE state = 'new') n LEFT JOIN (FROM series WHERE state = 'old') o USING (stock_code, invoice_date)
WHERE (n.quantity, n.price_date, n.prices) IS DISTINCT FROM (o.quantity, o.price_date, o.prices)
"""


def upsert_product_list(
    spark: SparkSession, data_dir: str, received_from: datetime = SECOND_YEAR_RECEIVED
) -> DataFrame:
    """Upsert a second batch of lines into the product list and flag descriptions that need re-embedding."""
    table = ProductList(spark, new_work_folder(spark, "product-list"))
    _merge_in_two_batches(table, load_sales(spark, data_dir), received_from)
    return table.read_changes(_DELIVERED)


UPSERT_PRODUCT_LIST_SQL = f"""
WITH {VOTES_CTE},
counted AS (
    SELECT stock_code, clean AS candidate, sum(quantity) AS units,
           sum(quantity) FILTER (received_ts < '2023-12-01') AS early
    FROM texts GROUP BY ALL
)
SELECT stock_code, first(candidate ORDER BY units DESC, candidate) AS clean,
       first(candidate ORDER BY early DESC, candidate) FILTER (early > 0) AS previous_clean,
       CASE WHEN previous_clean IS NULL THEN 'inserted' WHEN previous_clean = clean THEN 'kept' ELSE 'updated' END
           AS change
FROM counted GROUP BY stock_code
"""


def upsert_current_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert logged forecasts, keeping the one with the latest cutoff per run, product and day."""
    table = CurrentForecast(spark, new_work_folder(spark, "current-forecast"))
    table.merge_log(read_table(spark, data_dir, "forecast_log"))
    return table.read()


UPSERT_CURRENT_FORECAST_SQL = f"""
SELECT run_name, stock_code, cutoff_date + horizon AS forecast_date, cutoff_date, p10, p25, p50, p75, p90,
       (count(*) OVER w)::INT AS versions, lag(p90) OVER (w ORDER BY cutoff_date) AS previous_p90
FROM (SELECT DISTINCT * FROM forecast_log WHERE {each_quantile_sql("isfinite({p})", " AND ")})
WINDOW w AS (PARTITION BY run_name, stock_code, cutoff_date + horizon)
QUALIFY cutoff_date = max(cutoff_date) OVER w
"""


def _run_available_now(
    job: CleanLineStream | DailySalesStream | ProductStatusStream | BreachStream,
    spark: SparkSession,
    data_dir: str,
) -> DataFrame:
    job.start(
        read_line_stream(spark, table_path(data_dir, "invoice_lines"))
    ).awaitTermination()
    return job.read()


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a stream of order lines, standardising descriptions of valid product lines and quarantining the rest."""
    job = CleanLineStream(
        spark,
        load_cleaning_rules(spark, data_dir),
        new_work_folder(spark, "clean-stream"),
    )
    return _run_available_now(job, spark, data_dir)


STREAM_CLEAN_LINES_SQL = f"""
WITH RECURSIVE {VALID_LINES_CTE}
SELECT invoice, stock_code, clean, quantity, invoice_ts, if(isnan(price), NULL, price) AS price FROM kept
"""


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of order lines into daily sales per product, including late-arriving lines."""
    return _run_available_now(
        DailySalesStream(spark, new_work_folder(spark, "daily-stream")), spark, data_dir
    )


STREAM_DAILY_SALES_SQL = f"""
WITH {SALES_CTE}
SELECT invoice_date, stock_code, sum(quantity)::BIGINT AS quantity, count(*) AS line_count, avg(price) AS price,
       count(*) FILTER (received_ts::DATE > invoice_date) AS late_lines
FROM sales GROUP BY ALL
"""


def stream_product_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track product status from a stream: which products have enough history to forecast and which are dormant."""
    return _run_available_now(
        ProductStatusStream(spark, new_work_folder(spark, "status-stream")),
        spark,
        data_dir,
    )


STREAM_PRODUCT_STATUS_SQL = f"""
WITH {SALES_CTE}
SELECT stock_code, min(invoice_date) AS first_sale, max(invoice_date) AS last_sale,
       count(DISTINCT invoice_date) AS sale_days, list_sort(list(DISTINCT invoice_date))[20] AS twentieth_day,
       first(price ORDER BY invoice_ts DESC, price DESC) FILTER (price IS NOT NULL) AS last_price,
       CASE WHEN last_sale < e - 180 THEN 'dormant' WHEN sale_days < 20 THEN 'rare'
            WHEN first_sale > e - 150 THEN 'new' ELSE 'ready' END AS status
FROM sales, span GROUP BY stock_code, e
"""


def stream_p90_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit streaming alerts when a product's daily sales exceed its stored P90 forecast."""
    job = BreachStream(
        read_table(spark, data_dir, "forecast_log"),
        new_work_folder(spark, "alert-stream"),
    )
    return _run_available_now(job, spark, data_dir)


STREAM_P90_BREACHES_SQL = f"""
WITH {SALES_CTE},
in_force AS (
    SELECT run_name, stock_code, cutoff_date + horizon AS invoice_date, max(cutoff_date) AS cutoff_date,
           arg_max(p90, cutoff_date) AS p90
    FROM forecast_log WHERE isfinite(p90) GROUP BY ALL
)
SELECT in_force.*, quantity, quantity - p90 AS shortfall
FROM in_force JOIN daily USING (stock_code, invoice_date) WHERE quantity > p90
"""
