"""Queries that validate and score stored forecasts and use them for stock planning."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import scoring
from shelfcast.operators.order_fill import replay_orders
from shelfcast.operators.stock_plan import build_stock_plan
from shelfcast.queries.inputs import (
    PINBALL_SQL,
    SALES_CTE,
    STEPS_CTE,
    each_quantile_sql,
    load_catalog,
    load_sales,
    load_steps,
)
from shelfcast.sources.tables import read_table

_FORECAST_GROUP_KEY = ["run_name", "cutoff_date"]


def forecast_log_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forecast log defects: duplicates, missing horizons, and missing, negative or crossing quantiles."""
    return scoring.count_log_defects(read_table(spark, data_dir, "forecast_log"))


FORECAST_LOG_CHECK_SQL = f"""
WITH distinct_rows AS (SELECT *, count(*) AS copies FROM forecast_log GROUP BY ALL),
judged AS (
    SELECT *, coalesce({each_quantile_sql("isfinite({p})", " AND ")}, false) AS usable, [p10, p25, p50, p75, p90] AS qs,
           count(*) FILTER (horizon BETWEEN 1 AND 30) OVER (PARTITION BY run_name, cutoff_date, stock_code) AS horizons
    FROM distinct_rows
)
SELECT run_name, cutoff_date, sum(copies)::BIGINT AS row_count, row_count - count(*) AS extra_copies,
       count(DISTINCT stock_code) AS products, count(DISTINCT stock_code) FILTER (horizons < 30) AS incomplete_products,
       count(*) FILTER (NOT usable) AS unusable_rows, count(*) FILTER (usable AND list_min(qs) < 0) AS negative_rows,
       count(*) FILTER (usable AND list_sort(qs) <> qs) AS crossing_rows
FROM judged GROUP BY run_name, cutoff_date
"""


def forecast_pinball_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pinball loss and calibration of each quantile in the stored forecasts."""
    return scoring.compute_calibration(load_steps(spark, data_dir), _FORECAST_GROUP_KEY)


FORECAST_PINBALL_LOSS_SQL = f"""
WITH {STEPS_CTE},
levels AS (SELECT *, unnest([10, 25, 50, 75, 90]) AS percentile, unnest([p10, p25, p50, p75, p90]) AS f FROM steps)
SELECT run_name, cutoff_date, percentile, count(*) AS points,
       avg(greatest(percentile * (actual - f), (percentile - 100) * (actual - f))) / 100 AS pinball_loss,
       avg((actual <= f)::INT) AS share_covered
FROM levels GROUP BY ALL
"""


def forecast_errors_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias, MAE, RMSE and sMAPE of the median forecast by run and horizon."""
    steps = load_steps(spark, data_dir)
    return scoring.summarize(
        steps, ["run_name", "horizon"], "points", "bias", "mae", "rmse", "smape"
    )


FORECAST_ERRORS_BY_HORIZON_SQL = f"""
WITH {STEPS_CTE}
SELECT run_name, horizon, count(*) AS points, avg(actual - p50) AS bias, avg(abs(actual - p50)) AS mae,
       sqrt(avg((actual - p50) ** 2)) AS rmse,
       avg(if(actual = 0 AND p50 = 0, 0, 2 * abs(actual - p50) / (actual + abs(p50)))) AS smape
FROM steps GROUP BY ALL
"""


def forecast_p90_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether P90 covers demand on at least 90% of product-days and report shortfall sizes."""
    return scoring.build_scorecard(
        load_steps(spark, data_dir), _FORECAST_GROUP_KEY
    ).selectExpr(
        "* EXCEPT (actual_total, pinball_loss, mae, rmse)",
        "10 * short_points <= points AS meets_goal",
    )


FORECAST_P90_COVERAGE_SQL = f"""
WITH {STEPS_CTE}
SELECT run_name, cutoff_date, count(*) AS points, count(*) FILTER (actual > p90) AS short_points,
       1 - short_points / points AS coverage, avg(actual - p90) FILTER (actual > p90) AS mean_shortfall,
       median(actual - p90) FILTER (actual > p90) AS median_shortfall, 10 * short_points <= points AS meets_goal
FROM steps GROUP BY run_name, cutoff_date
"""


def rank_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stored runs by pinball loss, using only product-days common to all runs for a fair comparison."""
    run_count = (
        read_table(spark, data_dir, "forecast_log")
        .select("run_name")
        .distinct()
        .count()
    )
    return scoring.rank_runs(load_steps(spark, data_dir), run_count)


RANK_FORECAST_RUNS_SQL = f"""
WITH {STEPS_CTE},
shared AS (
    FROM steps
    QUALIFY count(*) OVER (PARTITION BY stock_code, cutoff_date, horizon)
        = (SELECT count(DISTINCT run_name) FROM forecast_log)
)
SELECT run_name, count(*) AS points, {PINBALL_SQL} AS pinball_loss, avg(abs(actual - p50)) AS mae,
       sqrt(avg((actual - p50) ** 2)) AS rmse, avg((actual <= p90)::INT) AS coverage,
       (rank() OVER (ORDER BY round(pinball_loss, 9)))::INT AS loss_rank
FROM shared GROUP BY run_name
"""


def coverage_by_category_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize P90 coverage, shortfall and excess stock by run, department and forecast week."""
    labelled_steps = load_steps(spark, data_dir).join(
        load_catalog(spark, data_dir), "stock_code", "left"
    )
    group_exprs = [
        "run_name",
        "coalesce(level_1, -1) AS level_1",
        "int(ceil(horizon / 7)) AS horizon_week",
    ]
    return scoring.summarize(
        labelled_steps,
        group_exprs,
        "points",
        "actual_units",
        "coverage",
        "short_units",
        "excess_units",
    )


COVERAGE_BY_CATEGORY_WEEK_SQL = f"""
WITH {STEPS_CTE}
SELECT run_name, coalesce(level_1, -1) AS level_1, ceil(horizon / 7)::INT AS horizon_week, count(*) AS points,
       sum(actual)::BIGINT AS actual_units, avg((actual <= p90)::INT) AS coverage,
       sum(greatest(actual - p90, 0)) AS short_units, sum(greatest(p90 - actual, 0)) AS excess_units
FROM steps LEFT JOIN product_catalog USING (stock_code) GROUP BY ALL
"""


def worst_shortfall_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 products with the largest total P90 shortfall for each run and cutoff date."""
    return scoring.find_top_shortfalls(load_steps(spark, data_dir))


WORST_SHORTFALL_PRODUCTS_SQL = f"""
WITH {STEPS_CTE},
short AS (
    SELECT run_name, cutoff_date, stock_code, count(*) AS short_days, sum(actual - p90) AS short_units,
           first(day ORDER BY round(actual - p90, 6) DESC, day) AS worst_date
    FROM steps WHERE actual > p90 GROUP BY ALL
)
SELECT run_name, cutoff_date,
       (row_number() OVER (PARTITION BY run_name, cutoff_date ORDER BY round(short_units, 6) DESC, stock_code))::INT
           AS shortfall_rank,
       stock_code, short_days, short_units, worst_date
FROM short QUALIFY shortfall_rank <= 20
"""


def approx_shortfall_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of demand in excess of P90, for sizing safety stock."""
    return scoring.estimate_shortfall_percentiles(load_steps(spark, data_dir))


def stock_plan_under_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan stock between the P50 and P90 forecasts, allocating a limited budget to the highest margins first."""
    forecast_log = read_table(spark, data_dir, "forecast_log")
    return build_stock_plan(
        forecast_log, load_catalog(spark, data_dir), load_sales(spark, data_dir)
    )


STOCK_PLAN_UNDER_BUDGET_SQL = f"""
WITH {SALES_CTE},
needs AS (
    SELECT run_name, cutoff_date, stock_code, cost_cents, greatest(ceil(round(sum(p50), 6)), 0)::BIGINT AS low_units,
           greatest(ceil(round(sum(p90), 6))::BIGINT, low_units) AS high_units,
           (high_units - low_units) * cost_cents AS top_up
    FROM (SELECT DISTINCT * FROM forecast_log) JOIN product_catalog USING (stock_code)
    WHERE isfinite(p50) AND isfinite(p90) AND cost_cents > 0 GROUP BY run_name, cutoff_date, stock_code, cost_cents
),
priced AS (
    SELECT *, coalesce((
        SELECT round(100 * price) FROM sales WHERE stock_code = needs.stock_code AND price > 0
            AND invoice_date <= cutoff_date
        ORDER BY invoice_ts DESC, price DESC LIMIT 1), 0) AS cents
    FROM needs
),
queue AS (
    SELECT *,
           sum(top_up) OVER w // 2 - sum(top_up) OVER (w ORDER BY cents / cost_cents DESC, stock_code) + top_up AS purse
    FROM priced WINDOW w AS (PARTITION BY run_name, cutoff_date)
)
SELECT run_name, cutoff_date, stock_code, low_units, high_units,
       (low_units + greatest(least(purse, top_up), 0) // cost_cents)::BIGINT AS planned_units,
       planned_units * cost_cents AS planned_cents
FROM queue
"""


def order_fill_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay orders against daily stock at P50, P75 and P90 to check for a 90% fill rate and measure excess."""
    return replay_orders(
        read_table(spark, data_dir, "forecast_log"), load_sales(spark, data_dir)
    )


ORDER_FILL_REPLAY_SQL = f"""
WITH {STEPS_CTE},
stocks AS (
    SELECT run_name, cutoff_date, stock_code, day AS invoice_date, unnest([50, 75, 90]) AS percentile,
           greatest(ceil(unnest([p50, p75, p90])), 0) AS stock
    FROM steps
),
placed AS (
    SELECT stock_code, invoice_date, invoice, sum(quantity) AS units, min(invoice_ts) AS ts FROM sales GROUP BY ALL
),
served AS (
    SELECT *, least(units, greatest(stock + units - sum(units) OVER queue, 0)) AS taken
    FROM stocks JOIN placed USING (stock_code, invoice_date)
    WINDOW queue AS (PARTITION BY run_name, cutoff_date, percentile, stock_code, invoice_date ORDER BY ts, invoice)
)
SELECT run_name, cutoff_date, percentile, count(invoice) AS orders, count(*) FILTER (taken = units) AS filled_orders,
       count(DISTINCT invoice) AS invoices,
       invoices - count(DISTINCT invoice) FILTER (taken < units) AS filled_invoices,
       coalesce(sum(units), 0)::BIGINT AS demand_units, coalesce(sum(taken), 0)::BIGINT AS served_units,
       held - served_units AS idle_units, 10 * filled_orders >= 9 * count(invoice) AS meets_goal
FROM (SELECT run_name, cutoff_date, percentile, sum(stock) AS held FROM stocks GROUP BY ALL)
LEFT JOIN served USING (run_name, cutoff_date, percentile) GROUP BY run_name, cutoff_date, percentile, held
"""
