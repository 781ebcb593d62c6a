"""Queries that compute baseline forecasts from historical demand and backtest them."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import HISTORY_DAYS, HORIZON_DAYS
from shelfcast.functions.sql import exprs
from shelfcast.operators import baselines, samples
from shelfcast.operators.calendar import shop_calendar
from shelfcast.operators.demand import sale_span
from shelfcast.operators.scoring import METRICS, build_scorecard
from shelfcast.operators.series import build_demand_arrays
from shelfcast.queries.inputs import (
    DENSE_CTE,
    PINBALL_SQL,
    SALES_CTE,
    each_quantile_sql,
    holiday_sql,
    load_catalog,
    load_daily,
    load_holidays,
    load_sales,
    load_series,
)
from shelfcast.sources.workspace import checkpoint

# Prevents floating-point error in interpolated forecasts from turning exactly met demand into a shortfall.
_TOLERANCE = 1e-6
_QUANTILES_SQL = each_quantile_sql("quantile_cont(quantity, {q}) AS {p}")


def window_quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next 30 days for each product from the demand quantiles of its last 90 days."""
    return baselines.window_forecast(*load_series(spark, data_dir, HISTORY_DAYS))


WINDOW_QUANTILE_FORECAST_SQL = f"""
WITH {DENSE_CTE}
SELECT stock_code, unnest(range(1, 31))::INT AS horizon, e + horizon AS forecast_date, {_QUANTILES_SQL}
FROM dense WHERE days >= 90 AND invoice_date >= e - 89 GROUP BY stock_code, e
"""


def calendar_quantile_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last 30 days by day type, falling back from product to department to global quantiles."""
    sales = load_sales(spark, data_dir)
    sale_dates = checkpoint(sales.select("invoice_date").distinct())
    span = sale_span(sale_dates)
    calendar = shop_calendar(sale_dates, load_holidays(spark, data_dir))
    series = build_demand_arrays(sales, span, HISTORY_DAYS + HORIZON_DAYS)
    return baselines.day_type_forecast(
        series, load_catalog(spark, data_dir), calendar, span.last_idx - HORIZON_DAYS
    )


CALENDAR_QUANTILE_FORECAST_SQL = f"""
WITH {DENSE_CTE},
typed AS (
    SELECT *, CASE WHEN invoice_date NOT IN (SELECT invoice_date FROM daily) THEN 'closed'
                   WHEN {holiday_sql("invoice_date")} = 1 THEN 'holiday' ELSE dayname(invoice_date) END AS day_type
    FROM dense LEFT JOIN product_catalog USING (stock_code) WHERE invoice_date >= e - 119 AND days > 30
),
history AS (FROM typed WHERE invoice_date <= e - 30),
own AS (
    SELECT stock_code, day_type, 'product' AS basis, {_QUANTILES_SQL}
    FROM history GROUP BY ALL HAVING count(*) >= 8
),
kin AS (SELECT level_1, day_type, 'category' AS basis, {_QUANTILES_SQL} FROM history GROUP BY ALL HAVING count(*) >= 8),
shop AS (SELECT day_type, 'global' AS basis, {_QUANTILES_SQL} FROM history GROUP BY ALL)
SELECT stock_code, (invoice_date - (e - 30))::INT AS horizon, invoice_date AS forecast_date, day_type,
       coalesce(own.basis, kin.basis, shop.basis, 'none') AS basis,
       {each_quantile_sql("coalesce(own.{p}, kin.{p}, shop.{p}, 0) AS {p}")}
FROM typed LEFT JOIN own USING (stock_code, day_type) LEFT JOIN kin USING (level_1, day_type)
LEFT JOIN shop USING (day_type)
WHERE invoice_date > e - 30
"""


def pooled_normalized_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast all products from normalised demand pooled by weekday, then convert back to units."""
    return baselines.pooled_forecast(*load_series(spark, data_dir, HISTORY_DAYS))


POOLED_NORMALIZED_FORECAST_SQL = f"""
WITH {DENSE_CTE},
recent AS (SELECT *, ln(1 + quantity) AS x FROM dense WHERE days >= 90 AND invoice_date >= e - 89),
scales AS (SELECT stock_code, e, avg(x) AS center, stddev_samp(x) AS scale FROM recent GROUP BY ALL),
pools AS (
    SELECT dayname(invoice_date) AS weekday, {each_quantile_sql("quantile_cont((x - center) / scale, {q}) AS {p}")}
    FROM recent JOIN scales USING (stock_code) WHERE scale >= 0.000001 GROUP BY ALL
),
ahead AS (SELECT *, unnest(range(1, 31))::INT AS horizon, e + horizon AS forecast_date FROM scales),
units AS (
    SELECT stock_code, horizon, forecast_date,
           {each_quantile_sql("exp(if(scale < 0.000001, 0, {p}) * scale + center) - 1 AS {p}")}
    FROM ahead LEFT JOIN pools ON weekday = dayname(forecast_date)
)
SELECT * REPLACE ({each_quantile_sql("if({p} < 0.000001, 0, {p}) AS {p}")}) FROM units
"""


def short_history_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 30-day demand quantiles for new and slow-moving products from peers in the same department."""
    daily, span = load_daily(spark, data_dir)
    return baselines.peer_forecast(daily, load_catalog(spark, data_dir), span)


SHORT_HISTORY_FORECAST_SQL = f"""
WITH {SALES_CTE},
products AS (
    SELECT stock_code, level_1, sum(if(invoice_date >= e - 29, quantity, 0))::BIGINT AS recent_units,
           count(*) < 20 OR min(invoice_date) > e - 150 AS short
    FROM daily LEFT JOIN product_catalog USING (stock_code), span
    GROUP BY stock_code, level_1, e HAVING max(invoice_date) >= e - 180
),
established AS (FROM products WHERE NOT short),
needy AS (
    SELECT *, if(level_1 IN (SELECT level_1 FROM established), 'category', 'global') AS basis FROM products WHERE short
)
SELECT needy.stock_code, needy.recent_units, basis, count(peer.stock_code) AS peers,
       quantile_cont(peer.recent_units, 0.5) AS p50, quantile_cont(peer.recent_units, 0.9) AS p90
FROM needy LEFT JOIN established peer ON basis = 'global' OR peer.level_1 = needy.level_1 GROUP BY ALL
"""


def _backtest_sql(origin_offsets: str, quantile_expr: str) -> str:
    """Return CTEs that backtest the window forecast from origins ``origin_offsets`` days before the last sale date."""
    return f"""{DENSE_CTE},
origins AS (SELECT unnest({origin_offsets})::INT AS back, e - back AS origin_date FROM span),
forecasts AS (
    SELECT stock_code, back, origin_date, {each_quantile_sql(quantile_expr + " AS {p}")}
    FROM dense JOIN origins ON invoice_date BETWEEN origin_date - 89 AND origin_date GROUP BY ALL HAVING count(*) = 90
),
steps AS (
    SELECT forecasts.*, quantity AS actual, if(actual - p90 > 0.000001, actual - p90, NULL) AS shortfall
    FROM forecasts JOIN dense USING (stock_code) WHERE invoice_date - origin_date BETWEEN 1 AND 30
)"""


def backtest_window_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the window forecast on the log scale, convert it back to units and score it on the last two months."""
    series, span = load_series(spark, data_dir, HISTORY_DAYS + 2 * HORIZON_DAYS)
    windows = samples.cut_windows(
        samples.at_origins(series, samples.held_out_origins(span.last_idx))
    )
    steps = baselines.backtest_steps(windows, "log1p")
    return build_scorecard(steps, ["dataset"], _TOLERANCE).drop(
        "actual_total", "short_points"
    )


BACKTEST_WINDOW_FORECAST_SQL = f"""
WITH {_backtest_sql("[30, 60]", "exp(quantile_cont(ln(1 + quantity), {q})) - 1")}
SELECT if(back = 30, 'test', 'validation') AS dataset, count(*) AS points, {PINBALL_SQL} AS pinball_loss,
       avg(abs(actual - p50)) AS mae, sqrt(avg((actual - p50) ** 2)) AS rmse, avg((shortfall IS NULL)::INT) AS coverage,
       avg(shortfall) AS mean_shortfall, median(shortfall) AS median_shortfall
FROM steps GROUP BY ALL
"""


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a 30-day rolling-origin backtest over the full history to show seasonal effects on loss and coverage."""
    series, span = load_series(spark, data_dir)
    origins = samples.at_every_origin(
        series, span.last_idx - HORIZON_DAYS, stride=HORIZON_DAYS
    )
    steps = baselines.backtest_steps(samples.cut_windows(origins))
    return steps.groupBy(*exprs(f"{span.date_at('origin_idx')} AS origin_date")).agg(
        *exprs(
            f"count(*) DIV {HORIZON_DAYS} AS products",
            *(
                f"{METRICS[name]} AS {name}"
                for name in ("actual_units", "pinball_loss", "mae")
            ),
            f"count_if(actual - p90 <= {_TOLERANCE}) / count(*) AS coverage",
        )
    )


ROLLING_BACKTEST_SQL = f"""
WITH {_backtest_sql("range(30, e - s, 30)", "quantile_cont(quantity, {q})")}
SELECT origin_date, count(DISTINCT stock_code) AS products, sum(actual)::BIGINT AS actual_units,
       {PINBALL_SQL} AS pinball_loss, avg(abs(actual - p50)) AS mae, avg((shortfall IS NULL)::INT) AS coverage
FROM steps GROUP BY ALL
"""


def forecast_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every combination of history length, day grouping and quantile on the validation month."""
    series, span = load_series(spark, data_dir, HISTORY_DAYS + 2 * HORIZON_DAYS)
    return baselines.grid_search(series, span.last_idx - 2 * HORIZON_DAYS)


FORECAST_GRID_SEARCH_SQL = f"""
WITH {DENSE_CTE},
grouped AS (
    SELECT *, unnest(['none', 'weekday']) AS day_grouping, unnest(['any', dayname(invoice_date)]) AS day_group
    FROM dense WHERE days >= 150
),
forecasts AS (
    SELECT stock_code, history_days, day_grouping, day_group, unnest([10, 25, 50, 75, 90]) AS percentile,
           unnest(quantile_cont(quantity, [0.1, 0.25, 0.5, 0.75, 0.9])) AS forecast
    FROM grouped JOIN unnest([30, 60, 90]) t(history_days) ON e - invoice_date BETWEEN 60 AND 59 + history_days
    GROUP BY stock_code, history_days, day_grouping, day_group
),
losses AS (
    SELECT history_days, day_grouping, percentile,
           avg(greatest(percentile * (quantity - forecast), (percentile - 100) * (quantity - forecast))) / 100
               AS val_loss
    FROM forecasts JOIN grouped USING (stock_code, day_grouping, day_group)
    WHERE e - invoice_date BETWEEN 30 AND 59 GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY percentile ORDER BY round(val_loss, 9), history_days, day_grouping) = 1
           AS is_best
FROM losses
"""
