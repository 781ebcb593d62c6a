"""Queries that run and audit the cleaning job."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.cleaning import (
    CleaningRules,
    clean_sales,
    rejection_funnel,
    label_lines,
    aggregate_lines,
)
from shelfcast.plans.cleaning import (
    product_list,
    run_cleaning,
    compute_sales_densities,
    sales_histogram,
)
from shelfcast.queries.inputs import (
    VALID_LINES_CTE,
    LOWER_CASE_SQL,
    round_half_even_sql,
    load_cleaning_rules,
    load_exclusions,
    load_lines,
)
from shelfcast.queries.profiling import TIME_BINS_SQL
from shelfcast.sources.workspace import new_work_folder

# Must be used in a WITH RECURSIVE clause.
CLEAN_SALES_CTE = f"""{VALID_LINES_CTE},
kept_days AS (
    SELECT invoice_ts::DATE AS invoice_date, stock_code, sum(quantity)::BIGINT AS quantity,
           sum(if(isfinite(price), round(price * 1e8), NULL)::HUGEINT) AS price_sum,
           nullif(count(*) FILTER (isfinite(price)), 0) * 100000000 AS price_divisor
    FROM kept GROUP BY ALL
),
frequent AS (FROM kept_days QUALIFY count(*) OVER (PARTITION BY stock_code) >= 20),
established AS (
    FROM frequent QUALIFY max(invoice_date) OVER () - min(invoice_date) OVER (PARTITION BY stock_code) >= 150
),
text_units AS (
    SELECT stock_code, clean, sum(quantity) AS units, sum(units) OVER (PARTITION BY stock_code) AS total
    FROM kept GROUP BY stock_code, clean
),
winners AS (
    SELECT stock_code, first(clean ORDER BY {round_half_even_sql("units", "total")} DESC, clean) AS clean
    FROM text_units GROUP BY stock_code
),
daily AS (
    SELECT invoice_date, stock_code, clean, quantity, {round_half_even_sql("price_sum", "price_divisor")} AS price
    FROM established JOIN winners USING (stock_code)
)"""

_FIRST_FAILED_RULE_CTE = f"""
charged AS (
    SELECT *, CASE
        WHEN description IS NULL THEN 1
        WHEN {LOWER_CASE_SQL} THEN 2
        WHEN stock_code IN (SELECT term FROM exclusion_rules WHERE kind = 'code') THEN 3
        WHEN EXISTS (FROM exclusion_rules WHERE kind = 'keyword' AND contains(lower(description), lower(term))) THEN 4
        WHEN price = 0 AND quantity < 0 THEN 5
        WHEN description = '?' THEN 6
        WHEN quantity NOT BETWEEN -20000 AND 20000 THEN 7
        WHEN quantity <= 0 THEN 8
        WHEN stock_code IN (SELECT term FROM exclusion_rules WHERE kind = 'anomaly') THEN 9
        WHEN quantity > 500 THEN 10
        ELSE 11 END AS fails_at
    FROM invoice_lines
),
rule_names AS (
    SELECT unnest(range(1, 11))::INT AS step,
           unnest(['no_description', 'lower_case', 'listed_code', 'keyword', 'free_negative', 'question_mark',
                   'extreme_quantity', 'not_positive', 'anomaly_code', 'special_order']) AS rule_name
)"""


def _load_line_rules(spark: SparkSession, data_dir: str) -> CleaningRules:
    return CleaningRules(load_exclusions(spark, data_dir))


def load_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned daily sales without writing the cleaning job's tables and reports."""
    return clean_sales(
        load_lines(spark, data_dir), load_cleaning_rules(spark, data_dir)
    )


def clean_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job: return one row per product and day, with one canonical description per product."""
    rules = load_cleaning_rules(spark, data_dir)
    return run_cleaning(
        load_lines(spark, data_dir), rules, new_work_folder(spark, "cleaning")
    )


CLEAN_DAILY_SALES_SQL = f"WITH RECURSIVE {CLEAN_SALES_CTE} SELECT * FROM daily"


def clean_product_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that remain after cleaning, with their canonical descriptions."""
    return product_list(load_clean_sales(spark, data_dir))


CLEAN_PRODUCT_LIST_SQL = (
    f"WITH RECURSIVE {CLEAN_SALES_CTE} SELECT DISTINCT stock_code, clean FROM daily"
)


def clean_sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned daily sales in 105 time bins to check that cleaning preserves the raw distribution."""
    return sales_histogram(load_clean_sales(spark, data_dir))


CLEAN_SALES_HISTOGRAM_SQL = f"""
WITH RECURSIVE {CLEAN_SALES_CTE},
members AS (SELECT 'clean' AS series, invoice_date::TIMESTAMP AS ts FROM daily), {TIME_BINS_SQL}"""


def clean_sales_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density over time of cleaned daily sales and raw lines, to compare their distributions."""
    return compute_sales_densities(
        load_clean_sales(spark, data_dir), load_lines(spark, data_dir)
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected line with the first cleaning rule it fails, for auditing the rules."""
    return label_lines(
        load_lines(spark, data_dir), _load_line_rules(spark, data_dir)
    ).filter("rejected_by IS NOT NULL")


REJECTED_LINES_SQL = f"""
WITH {_FIRST_FAILED_RULE_CTE}
SELECT charged.* EXCLUDE (fails_at), rule_name AS rejected_by FROM charged JOIN rule_names ON step = fails_at
"""


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines rejected by each cleaning rule, in the order the rules are applied."""
    return rejection_funnel(
        aggregate_lines(load_lines(spark, data_dir), _load_line_rules(spark, data_dir))
    )


CLEANING_FUNNEL_SQL = f"""
WITH {_FIRST_FAILED_RULE_CTE}
SELECT *, (SELECT count(*) FROM charged WHERE fails_at = step) AS rejected,
       (SELECT count(*) FROM charged WHERE fails_at > step) AS remaining
FROM rule_names
"""
