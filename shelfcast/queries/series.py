"""Queries on dense daily series, prices and the calendar."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import HORIZON_DAYS
from shelfcast.operators import calendar, prices
from shelfcast.operators.series import expand_runs
from shelfcast.queries.inputs import (
    DENSE_CTE,
    SALES_CTE,
    days_to_break_sql,
    holiday_sql,
    load_catalog,
    load_holidays,
    load_runs,
    load_sales,
)

# Requires a `dense` CTE.
FILLED_PRICES_CTE = """
filled AS (
    SELECT *, last_value(own_price IGNORE NULLS) OVER (PARTITION BY stock_code ORDER BY invoice_date) AS carried,
           last_value(own_price IGNORE NULLS) OVER (PARTITION BY stock_code ORDER BY invoice_date DESC) AS upcoming,
           coalesce(carried, upcoming) AS price
    FROM dense
)"""


def dense_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dense daily series with per-product start dates, zero-filled demand and forward- and back-filled prices."""
    return prices.priced_series(*load_runs(spark, data_dir))


DENSE_DAILY_SERIES_SQL = f"""
WITH {DENSE_CTE}, {FILLED_PRICES_CTE}
SELECT stock_code, invoice_date, time_idx, quantity, price,
       CASE WHEN own_price IS NOT NULL THEN 'own' WHEN carried IS NOT NULL THEN 'earlier'
            WHEN upcoming IS NOT NULL THEN 'later' ELSE 'none' END AS price_source
FROM filled
"""


def frame_order_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-fill each series' leading null prices in global table order, which mostly uses another product's price."""
    return prices.fill_in_table_order(*load_runs(spark, data_dir))


FRAME_ORDER_PRICE_FILL_SQL = f"""
WITH {DENSE_CTE}, {FILLED_PRICES_CTE},
sourced AS (
    SELECT *, last_value(if(carried IS NULL, NULL, struct_pack(carried, stock_code, invoice_date)) IGNORE NULLS)
                  OVER (ORDER BY invoice_date DESC, stock_code DESC) AS donor
    FROM filled
)
SELECT stock_code, invoice_date, donor.carried AS price, donor.stock_code AS source_code,
       donor.invoice_date AS source_date
FROM sourced WHERE carried IS NULL
"""


def price_scaled_before_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each product's price, fitting on the training range only to avoid test data leakage."""
    runs, span = load_runs(spark, data_dir)
    scaled_runs = prices.with_scaled_price(
        prices.with_filled_price(runs), span.last_idx - HORIZON_DAYS
    )
    return expand_runs(scaled_runs, span).select(
        "stock_code", "invoice_date", "price", "price_scaled"
    )


PRICE_SCALED_BEFORE_TEST_SQL = f"""
WITH {DENSE_CTE}, {FILLED_PRICES_CTE},
fitted AS (
    SELECT stock_code, avg(price) AS m, stddev_samp(price) AS d
    FROM filled WHERE invoice_date <= e - 30 GROUP BY ALL
)
SELECT stock_code, invoice_date, price, if(d > 0.00001, (price - m) / d, 0) AS price_scaled
FROM filled LEFT JOIN fitted USING (stock_code)
"""


def closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with no sales, to identify the weekly closing day and holiday breaks."""
    return calendar.days_without_sales(
        load_sales(spark, data_dir), load_holidays(spark, data_dir)
    )


CLOSED_DAYS_SQL = f"""
WITH {SALES_CTE},
open_days AS (SELECT DISTINCT invoice_date FROM sales),
closed(d) AS (SELECT unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE FROM span EXCEPT FROM open_days),
runs AS (
    SELECT d, (SELECT max(invoice_date) + 1 FROM open_days WHERE invoice_date < d) AS run_start,
           (SELECT min(invoice_date) FROM open_days WHERE invoice_date > d) AS reopening
    FROM closed
)
SELECT d AS closed_date, dayname(d) AS day_of_week, {holiday_sql("d")} AS is_holiday, run_start,
       (reopening - run_start)::INT AS run_days
FROM runs
"""


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the known calendar features for the full history and the 30-day forecast horizon."""
    return calendar.shop_calendar(
        load_sales(spark, data_dir), load_holidays(spark, data_dir), HORIZON_DAYS
    )


FORECAST_CALENDAR_SQL = f"""
WITH {SALES_CTE}, days AS (SELECT s, e, unnest(generate_series(s, e + 30, INTERVAL 1 DAY))::DATE AS d FROM span)
SELECT d AS calendar_date, (d - s)::INT AS time_idx, dayname(d) AS day_of_week, monthname(d) AS month,
       if(d <= e, (d IN (SELECT invoice_date FROM sales))::INT, NULL) AS is_open, {holiday_sql("d")} AS is_holiday,
       {days_to_break_sql("d")} AS days_to_christmas_break,
       least(days_to_christmas_break, 90) / 90 AS christmas_break_countdown_90
FROM days
"""


def category_calendar_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's demand lift by weekday, month, holiday and weeks until the Christmas break."""
    runs, span = load_runs(spark, data_dir)
    runs_with_category = runs.join(
        load_catalog(spark, data_dir), "stock_code", "left"
    ).fillna(-1, ["level_1"])
    return calendar.calendar_lift(
        expand_runs(runs_with_category, span), "level_1", load_holidays(spark, data_dir)
    )


CATEGORY_CALENDAR_DEMAND_SQL = f"""
WITH {DENSE_CTE},
filed AS (
    SELECT coalesce(level_1, -1) AS department, invoice_date AS d, quantity, {holiday_sql("invoice_date")} AS holiday,
           avg(quantity) OVER (PARTITION BY department) AS usual
    FROM dense LEFT JOIN product_catalog USING (stock_code)
),
features AS (
    SELECT *, unnest(['day_of_week', 'month', 'is_holiday', 'weeks_to_break']) AS feature,
           unnest([dayname(d), monthname(d), holiday::TEXT, (least({days_to_break_sql("d")}, 90) // 7)::TEXT])
               AS feature_value
    FROM filed
)
SELECT department AS level_1, feature, feature_value, count(*) AS product_days, sum(quantity)::BIGINT AS units,
       avg(quantity) AS mean_units, avg(quantity) / max(usual) AS lift
FROM features GROUP BY ALL
"""
