"""Queries that profile raw order lines."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import distributions, profiling
from shelfcast.operators.demand import daily_demand
from shelfcast.operators.descriptions import text_votes
from shelfcast.queries.inputs import (
    LOWER_CASE_SQL,
    VOTES_CTE,
    round_half_even_sql,
    load_exclusions,
    load_lines,
    load_sales,
)

_LINE_VALUES_CTE = """
line_values AS (
    SELECT * EXCLUDE (received_ts) REPLACE (if(isnan(price), NULL, price) AS price) FROM invoice_lines
)"""
_QUANTITIES_CTE = (
    "sizes AS (SELECT quantity FROM invoice_lines WHERE quantity BETWEEN 1 AND 20000)"
)


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order lines and flag those whose entire invoice is duplicated."""
    return profiling.find_duplicate_lines(load_lines(spark, data_dir))


DUPLICATE_LINES_SQL = f"""
WITH {_LINE_VALUES_CTE}, copies AS (SELECT *, count(*) - 1 AS extra_copies FROM line_values GROUP BY ALL)
SELECT *, contains(invoice, 'C') AS is_return,
       invoice NOT IN (SELECT invoice FROM copies WHERE extra_copies = 0) AS whole_invoice
FROM copies WHERE extra_copies > 0
"""


def suspect_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select distinct lines for manual review: returns, duplicates, incomplete lines and anomalous product sales."""
    return profiling.suspect_lines(
        load_lines(spark, data_dir), load_exclusions(spark, data_dir).anomalies
    )


SUSPECT_LINES_SQL = f"""
WITH {_LINE_VALUES_CTE}, grouped AS (SELECT *, count(*) AS copies FROM line_values GROUP BY ALL)
SELECT *, contains(invoice, 'C') AS is_return,
       description IS NULL OR price IS NULL OR customer_id IS NULL OR country IS NULL AS is_incomplete,
       quantity > 0 AND stock_code IN (SELECT term FROM exclusion_rules WHERE kind = 'anomaly') AS is_anomaly
FROM grouped WHERE copies > 1 OR is_return OR is_incomplete OR is_anomaly
"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column, across all lines and across incomplete lines."""
    return profiling.count_missing_values(load_lines(spark, data_dir))


NULL_PROFILE_SQL = f"""
WITH {_LINE_VALUES_CTE},
flags AS (SELECT (COLUMNS(*) IS NULL)::INT AS "\\0" FROM line_values),
gapped AS (SELECT *, list_sum([*COLUMNS(*)]) AS gaps FROM flags),
cells AS (UNPIVOT gapped ON COLUMNS(* EXCLUDE gaps) INTO NAME column_name VALUE missing)
SELECT column_name, count(*) FILTER (missing = 0) AS present_rows, count(*) FILTER (missing = 1) AS missing_rows,
       avg(missing) AS missing_share, count(*) FILTER (missing = 0 AND gaps > 0) AS present_in_incomplete,
       count(*) FILTER (missing = 1 AND gaps = 1) AS only_missing
FROM cells GROUP BY column_name
"""


def stock_correction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile stock correction indicators by description type: zero price, no customer and single-line invoice."""
    return profiling.profile_correction_indicators(load_lines(spark, data_dir))


STOCK_CORRECTION_PROFILE_SQL = f"""
SELECT CASE WHEN description IS NULL THEN 'missing' WHEN {LOWER_CASE_SQL} THEN 'lower_case'
            WHEN description = '?' THEN 'question_mark' ELSE 'other' END AS description_kind,
       customer_id IS NOT NULL AS has_customer, coalesce(price = 0, false) AS is_free,
       contains(invoice, 'C') AS is_return, invoice_size = 1 AS is_alone, count(*) AS line_count,
       sum(greatest(quantity, 0))::BIGINT AS units_in, sum(greatest(-(quantity::BIGINT), 0))::BIGINT AS units_out
FROM (SELECT *, count(*) OVER (PARTITION BY invoice) AS invoice_size FROM invoice_lines) GROUP BY ALL
"""


def line_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 105-bin time histograms of all lines, returns, duplicates, incomplete lines and anomalous product sales."""
    anomalies = load_exclusions(spark, data_dir).anomalies
    return distributions.time_histogram(
        profiling.suspect_line_times(load_lines(spark, data_dir), anomalies)
    )


# Requires a `members` CTE with one row per series and timestamp.
TIME_BINS_SQL = """
timed AS (
    SELECT series, epoch_us(ts)::HUGEINT AS t, min(t) OVER w AS lo, max(t) OVER w AS hi
    FROM members WINDOW w AS (PARTITION BY series)
),
counts AS (
    SELECT series, if(hi = lo, 0, least(105 * (t - lo) // (hi - lo), 104)) AS bin, count(*) AS n
    FROM timed GROUP BY ALL
),
bins AS (SELECT series, lo, hi, unnest(range(105))::INT AS bin FROM timed GROUP BY series, lo, hi)
SELECT series, bin, make_timestamp((lo + bin * (hi - lo) // 105)::BIGINT) AS bin_start, coalesce(n, 0) AS line_count
FROM bins LEFT JOIN counts USING (series, bin)
"""

LINE_TIME_HISTOGRAM_SQL = f"""
WITH {_LINE_VALUES_CTE},
members(series, ts) AS (
    SELECT 'all', invoice_ts FROM line_values
    UNION ALL SELECT 'returns', invoice_ts FROM line_values WHERE contains(invoice, 'C')
    UNION ALL SELECT 'duplicates', invoice_ts FROM (FROM line_values EXCEPT ALL SELECT DISTINCT * FROM line_values)
    UNION ALL SELECT 'incomplete', invoice_ts FROM line_values
        WHERE description IS NULL OR price IS NULL OR customer_id IS NULL OR country IS NULL
    UNION ALL SELECT 'anomaly', invoice_ts FROM line_values
        WHERE quantity > 0 AND stock_code IN (SELECT term FROM exclusion_rules WHERE kind = 'anomaly')
), {TIME_BINS_SQL}"""


def line_time_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate smoothed densities over time for all lines and for returns, to compare their distributions."""
    return distributions.time_density(
        profiling.sale_and_return_times(load_lines(spark, data_dir))
    )


def suspect_line_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate densities over time for all five series of ``line_time_histogram``."""
    anomalies = load_exclusions(spark, data_dir).anomalies
    return distributions.time_density(
        profiling.suspect_line_times(load_lines(spark, data_dir), anomalies)
    )


def quantity_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for order line quantities."""
    return distributions.box_plot(
        distributions.quantity_counts(load_lines(spark, data_dir))
    )


QUANTITY_BOXPLOT_SQL = f"""
WITH {_QUANTITIES_CTE},
box AS (
    SELECT quantile_cont(quantity, 0.25) AS a, quantile_cont(quantity, 0.5) AS b, quantile_cont(quantity, 0.75) AS c,
           a - 1.5 * (c - a) AS low, c + 1.5 * (c - a) AS high
    FROM sizes
)
SELECT count(*) AS line_count, max(a) AS q1, max(b) AS median, max(c) AS q3,
       min(quantity) FILTER (quantity >= low) AS low_whisker, max(quantity) FILTER (quantity <= high) AS high_whisker,
       count(*) FILTER (quantity < low) AS low_outliers, count(*) FILTER (quantity > high) AS high_outliers,
       max(quantity) AS max_quantity
FROM sizes, box
"""


def quantity_cap_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of lines that each candidate quantity cap would exclude as special orders."""
    return distributions.shares_over_caps(
        distributions.quantity_counts(load_lines(spark, data_dir))
    )


QUANTITY_CAP_SHARES_SQL = f"""
WITH {_QUANTITIES_CTE},
caps AS (
    SELECT threshold, count(quantity) AS lines_over, coalesce(sum(quantity), 0)::BIGINT AS units_over
    FROM unnest([100, 500, 1000, 2000, 2500, 5000]) t(threshold) LEFT JOIN sizes ON quantity > threshold GROUP BY ALL
)
SELECT caps.*, {round_half_even_sql("100 * lines_over", "n")} AS percent_over
FROM caps, (SELECT nullif(count(*), 0) AS n FROM sizes)
"""


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly upper quantiles of order quantity, to monitor whether the special-order cap still fits."""
    return distributions.monthly_quantity_quantiles(load_lines(spark, data_dir))


def promotion_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely one-off promotions: free bulk lines invoiced with a small paid line, with sales clustered in time."""
    return profiling.find_promotion_products(load_lines(spark, data_dir))


PROMOTION_ANOMALIES_SQL = """
WITH sold AS (
    SELECT upper(stock_code) AS stock_code, invoice, quantity, price, date_trunc('month', invoice_ts)::DATE AS m
    FROM invoice_lines WHERE quantity > 0
),
pairs AS (
    SELECT stock_code, invoice FROM sold WHERE price = 0 AND quantity > 100
    INTERSECT SELECT stock_code, invoice FROM sold WHERE quantity <= 2 AND isfinite(price) AND price > 0
),
paired AS (SELECT stock_code, count(*) AS paired_invoices FROM pairs GROUP BY ALL),
starts AS (SELECT DISTINCT stock_code, paired_invoices, m AS peak_start FROM sold JOIN paired USING (stock_code))
SELECT stock_code, paired_invoices, count(*) AS line_count, peak_start,
       count(*) FILTER (date_diff('month', peak_start, m) BETWEEN 0 AND 2) / count(*) AS peak_share
FROM starts JOIN sold USING (stock_code) GROUP BY stock_code, paired_invoices, peak_start
QUALIFY row_number() OVER (PARTITION BY stock_code ORDER BY peak_share DESC, peak_start) = 1
"""


def country_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile country skew and the customer ID null rate, which explain why neither is a model feature."""
    return profiling.country_profile(load_lines(spark, data_dir))


COUNTRY_CUSTOMER_PROFILE_SQL = """
SELECT country, count(*) AS line_count, count(*) / (SELECT count(*) FROM invoice_lines) AS line_share,
       count(DISTINCT invoice) AS invoices, count(DISTINCT customer_id) AS customers,
       avg((customer_id IS NULL)::INT) AS guest_share
FROM invoice_lines GROUP BY country
"""


def product_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sale days and top description share per product, the statistics behind two cleaning rules."""
    sales = load_sales(spark, data_dir)
    return profiling.product_statistics(daily_demand(sales), text_votes(sales))


PRODUCT_SUMMARY_STATISTICS_SQL = f"""
WITH {VOTES_CTE},
measured(measure, v) AS (
    SELECT 'sale_days', count(*)::DOUBLE FROM daily GROUP BY stock_code
    UNION ALL SELECT 'top_text_share', {round_half_even_sql("max(units)", "sum(units)")}
        FROM votes GROUP BY stock_code HAVING count(*) > 1
    UNION ALL SELECT unnest(['sale_days', 'top_text_share']), NULL
)
SELECT measure, count(v) AS products, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM measured GROUP BY measure
"""


def approx_product_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoice, customer and description counts per product for a quick initial profile."""
    return profiling.estimate_product_distinct_counts(load_sales(spark, data_dir))
