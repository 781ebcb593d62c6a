"""Queries that prepare demand series for training: splits, windows, encoding, scaling and lag features."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import HISTORY_DAYS, HORIZON_DAYS
from shelfcast.operators import samples, scaling
from shelfcast.operators.category_codes import assign_codes, series_value_counts
from shelfcast.operators.demand import daily_demand, first_and_last_sales, sale_span
from shelfcast.operators.model_frame import category_names
from shelfcast.operators.series import (
    build_cumulative_arrays,
    build_sale_runs,
    compute_series_starts,
)
from shelfcast.plans.features import run_split
from shelfcast.queries.inputs import (
    DENSE_CTE,
    load_catalog,
    load_daily,
    load_runs,
    load_sales,
    load_series,
)
from shelfcast.sources.workspace import new_work_folder

_SAMPLES_CTE = f"""{DENSE_CTE},
samples AS (
    SELECT stock_code, time_idx AS origin_idx,
           list(quantity) OVER (w ROWS 89 PRECEDING) AS history,
           list(quantity) OVER (w ROWS BETWEEN 1 FOLLOWING AND 30 FOLLOWING) AS target
    FROM dense WINDOW w AS (PARTITION BY stock_code ORDER BY time_idx)
    QUALIFY len(history) = 90 AND invoice_date <= e - 60
)"""


def disjoint_series_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write non-overlapping training, validation and test splits as three tables and return a summary."""
    return run_split(*load_daily(spark, data_dir), new_work_folder(spark, "split"))


DISJOINT_SERIES_SPLIT_SQL = f"""
WITH {DENSE_CTE}
SELECT stock_code,
       CASE WHEN invoice_date <= e - 60 THEN 'train' WHEN invoice_date <= e - 30 THEN 'validation' ELSE 'test' END
           AS dataset,
       min(time_idx) AS first_idx, max(time_idx) AS last_idx, count(*) AS day_count,
       count(*) FILTER (quantity > 0) AS sale_days, sum(quantity)::BIGINT AS units
FROM dense GROUP BY ALL
"""


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all training windows of 90 history days and 30 target days, holding out the last 30 days."""
    series, span = load_series(spark, data_dir)
    return samples.cut_windows(
        samples.at_every_origin(series, span.last_idx - 2 * HORIZON_DAYS)
    )


TRAINING_WINDOWS_SQL = f"WITH {_SAMPLES_CTE} SELECT * FROM samples"


def training_sample_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all training samples with consecutive IDs and metadata, without materialising their values."""
    sales = load_sales(spark, data_dir)
    sale_bounds = first_and_last_sales(sales)
    span = sale_span(sale_bounds)
    cumulative = build_cumulative_arrays(build_sale_runs(daily_demand(sales), span))
    return samples.sample_index(
        cumulative,
        compute_series_starts(sale_bounds, span),
        span.last_idx - 2 * HORIZON_DAYS,
    )


TRAINING_SAMPLE_INDEX_SQL = f"""
WITH {_SAMPLES_CTE}
SELECT row_number() OVER (ORDER BY stock_code, origin_idx) - 1 AS sample_id, stock_code, origin_idx,
       origin_idx - 89 AS start_idx, origin_idx + 30 AS end_idx,
       list_sum(history)::BIGINT AS history_units, list_sum(target)::BIGINT AS target_units
FROM samples
"""


def prediction_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each product's validation and test windows to one row per step, with relative time and history length."""
    series, span = load_series(spark, data_dir, HISTORY_DAYS + 2 * HORIZON_DAYS)
    return samples.window_steps(
        samples.at_origins(series, samples.held_out_origins(span.last_idx))
    )


PREDICTION_WINDOWS_SQL = f"""
WITH {DENSE_CTE}
SELECT stock_code, dataset, time_idx, if(invoice_date <= e - back, 'history', 'target') AS segment, quantity,
       (invoice_date - (e - back)) / 90 AS relative_time, 90 AS history_length
FROM dense JOIN (VALUES ('validation', 60), ('test', 30)) t(dataset, back)
  ON days >= back + 90 AND invoice_date - (e - back) BETWEEN -89 AND 30
"""


def categorical_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode categorical feature values as consecutive integers, fitted on the training range."""
    sale_bounds = first_and_last_sales(load_sales(spark, data_dir))
    span = sale_span(sale_bounds)
    products = compute_series_starts(sale_bounds, span).join(
        category_names(load_catalog(spark, data_dir)), "stock_code", "left"
    )
    features = [
        "stock_code",
        "category_level_1",
        "category_level_2",
        "category_level_3",
    ]
    return assign_codes(
        series_value_counts(products, features, span, span.last_idx - HORIZON_DAYS)
    )


CATEGORICAL_CODES_SQL = f"""
WITH {DENSE_CTE},
cells AS (
    SELECT invoice_date <= e - 30 AS trains,
           unnest(['stock_code', 'day_of_week', 'month', 'category_level_1', 'category_level_2', 'category_level_3'])
               AS feature,
           unnest([stock_code, dayname(invoice_date), monthname(invoice_date),
                   'Cat1_' || level_1, 'Cat2_' || level_2, 'Cat3_' || level_3]) AS cell
    FROM dense LEFT JOIN product_catalog USING (stock_code)
),
counted AS (
    SELECT feature, coalesce(cell, 'unknown') AS feature_value, count(*) FILTER (trains) AS train_rows,
           count(*) FILTER (NOT trains) AS later_rows
    FROM cells GROUP BY ALL
)
SELECT feature, feature_value,
       dense_rank() OVER (PARTITION BY feature ORDER BY if(train_rows > 0, feature_value, NULL) NULLS LAST) - 1 AS code,
       train_rows, later_rows
FROM counted
"""


def target_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each product's target centre and scale for all three scaling methods, with and without the log transform."""
    series, span = load_series(spark, data_dir)
    return scaling.all_scales(series, span.last_idx - HORIZON_DAYS)


TARGET_SCALES_SQL = f"""
WITH {DENSE_CTE},
transformed AS (
    SELECT stock_code, unnest(['none', 'log1p']) AS transformation, unnest([quantity, ln(1 + quantity)]) AS x
    FROM dense WHERE invoice_date <= e - 30
),
fitted AS (
    SELECT stock_code, unnest(['robust', 'standard', 'minmax']) AS method, transformation, count(*) AS fit_days,
           unnest([median(x), avg(x), min(x)]) AS center,
           unnest([quantile_cont(x, 0.75) - quantile_cont(x, 0.25), stddev_samp(x), max(x) - min(x)]) AS spread
    FROM transformed GROUP BY stock_code, transformation
)
SELECT * EXCLUDE (spread), if(spread >= 0.000001, spread, 1) AS scale, coalesce(spread < 0.000001, true) AS is_flat
FROM fitted
"""


def normalized_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily demand after a log transform and robust scaling, with its centre and scale."""
    series, span = load_series(spark, data_dir)
    return scaling.normalized_days(series, span.last_idx - HORIZON_DAYS)


# Requires a `dense` CTE.
ROBUST_SCALES_CTE = """
scales AS (
    SELECT stock_code, q[2] AS center, if(q[3] - q[1] < 0.000001, 1, q[3] - q[1]) AS scale
    FROM (SELECT stock_code, quantile_cont(ln(1 + quantity), [0.25, 0.5, 0.75]) AS q
          FROM dense WHERE invoice_date <= e - 30 GROUP BY ALL)
)"""

NORMALIZED_DEMAND_SQL = f"""
WITH {DENSE_CTE}, {ROBUST_SCALES_CTE}
SELECT stock_code, time_idx, quantity, coalesce(center, 0) AS center, coalesce(scale, 1) AS scale,
       (ln(1 + quantity) - coalesce(center, 0)) / coalesce(scale, 1) AS normalized
FROM dense LEFT JOIN scales USING (stock_code)
"""


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag and rolling features per product and day from the preceding 90 days, for a tabular forecaster."""
    runs, _ = load_runs(spark, data_dir)
    return samples.lag_features(build_cumulative_arrays(runs))


HISTORY_FEATURES_SQL = f"""
WITH {DENSE_CTE}
SELECT stock_code, time_idx, quantity,
       (count(*) OVER (w ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING))::INT AS history_length,
       lag(quantity, 1) OVER w AS lag_1, lag(quantity, 7) OVER w AS lag_7, lag(quantity, 28) OVER w AS lag_28,
       avg(quantity) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_7,
       avg(quantity) OVER (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS mean_28,
       avg(quantity) OVER (w ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS mean_90,
       max(quantity) OVER (w ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING) AS max_90,
       time_idx - max(if(quantity > 0, time_idx, NULL)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS days_since_sale
FROM dense WINDOW w AS (PARTITION BY stock_code ORDER BY time_idx)
"""
