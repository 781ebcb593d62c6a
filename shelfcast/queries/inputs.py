"""Shared input loaders for queries and their equivalent SQL fragments."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.text import TextRule
from shelfcast.operators.cleaning import CleaningRules
from shelfcast.operators.demand import DateSpan, daily_demand, sale_span, extract_sales
from shelfcast.operators.pca import usable_vectors
from shelfcast.operators.scoring import join_actuals
from shelfcast.operators.series import build_demand_arrays, build_sale_runs
from shelfcast.sources.rules import (
    Exclusions,
    exclusions_from_table,
    text_rules_from_table,
)
from shelfcast.sources.tables import read_table


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


def load_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_ranges")


def load_exclusions(spark: SparkSession, data_dir: str) -> Exclusions:
    return exclusions_from_table(read_table(spark, data_dir, "exclusion_rules"))


def load_text_rules(spark: SparkSession, data_dir: str) -> list[TextRule]:
    return text_rules_from_table(read_table(spark, data_dir, "text_rules"))


def load_cleaning_rules(spark: SparkSession, data_dir: str) -> CleaningRules:
    return CleaningRules(
        load_exclusions(spark, data_dir), load_text_rules(spark, data_dir)
    )


def load_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_sales(load_lines(spark, data_dir))


def load_daily(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DateSpan]:
    sales = load_sales(spark, data_dir)
    return daily_demand(sales), sale_span(sales)


def load_runs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DateSpan]:
    daily, span = load_daily(spark, data_dir)
    return build_sale_runs(daily, span), span


def load_series(
    spark: SparkSession, data_dir: str, last_days: int | None = None
) -> tuple[DataFrame, DateSpan]:
    sales = load_sales(spark, data_dir)
    span = sale_span(sales)
    return build_demand_arrays(sales, span, last_days), span


def load_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_actuals(
        read_table(spark, data_dir, "forecast_log"), load_sales(spark, data_dir)
    )


def load_vectors(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Load the valid embedding vectors for ``kind``, either 'text' or 'category'."""
    return usable_vectors(read_table(spark, data_dir, f"{kind}_vectors"))


def normalize_whitespace_sql(text: str) -> str:
    return rf"trim(regexp_replace({text}, '[\t-\r\x{{85}}\p{{Z}}]+', ' ', 'g'), ' ')"


def normalize_text_sql(text: str) -> str:
    return normalize_whitespace_sql(
        f"replace(replace(lower({text}), ',', ' '), ' and ', ' ')"
    )


def round_half_even_sql(numerator: str, denominator: str) -> str:
    """Build SQL for the ratio of two integers, rounded half-even to four decimal places."""
    twice_scaled = f"(20000 * abs({numerator})::HUGEINT)"
    divisor = f"({denominator})::HUGEINT"
    half_up = f"(({twice_scaled} + {divisor}) // (2 * {divisor}))"
    odd_tie = f"(({twice_scaled} + {divisor}) % (2 * {divisor}) = 0 AND {half_up} % 2 = 1)::INT"
    return f"((sign({numerator}) * ({half_up} - {odd_tie}))::DOUBLE / 10000)"


def each_quantile_sql(template: str, separator: str = ", ") -> str:
    """Render the template for each forecast quantile (column ``{p}``, level ``{q}``) and join the results."""
    return separator.join(
        template.format(p=f"p{n}", q=n / 100) for n in (10, 25, 50, 75, 90)
    )


LOWER_CASE_SQL = r"(regexp_matches(description, '\p{Ll}') AND NOT regexp_matches(description, '[\p{Lu}\p{Lt}]'))"
PINBALL_SQL = f"avg(({each_quantile_sql('greatest({q} * (actual - {p}), ({q} - 1) * (actual - {p}))', ' + ')}) / 5)"

SALES_CTE = """
sales AS (
    SELECT * REPLACE (upper(stock_code) AS stock_code, CASE WHEN isfinite(price) THEN price END AS price),
           invoice_ts::DATE AS invoice_date
    FROM invoice_lines WHERE quantity BETWEEN 1 AND 500
),
span AS (SELECT min(invoice_date) AS s, max(invoice_date) AS e FROM sales),
daily AS (
    SELECT stock_code, invoice_date, sum(quantity)::BIGINT AS quantity, avg(price) AS price FROM sales GROUP BY ALL
)"""

DENSE_CTE = f"""{SALES_CTE},
spine AS (
    SELECT stock_code, s, e,
           unnest(generate_series(if(min(invoice_date) <= s + 14, s, min(invoice_date)), e, INTERVAL 1 DAY))::DATE
               AS invoice_date
    FROM daily, span GROUP BY stock_code, s, e
),
dense AS (
    SELECT stock_code, invoice_date, s, e, (invoice_date - s)::INT AS time_idx, coalesce(quantity, 0) AS quantity,
           price AS own_price, count(*) OVER (PARTITION BY stock_code) AS days
    FROM spine LEFT JOIN daily USING (stock_code, invoice_date)
)"""

VOTES_CTE = f"""{SALES_CTE},
texts AS (SELECT *, {normalize_whitespace_sql("lower(description)")} AS clean FROM sales WHERE description IS NOT NULL),
votes AS (SELECT stock_code, clean, sum(quantity)::BIGINT AS units FROM texts GROUP BY ALL)"""

STEPS_CTE = f"""{SALES_CTE},
steps AS (
    SELECT f.*, cutoff_date + horizon AS day, coalesce(quantity, 0) AS actual
    FROM (SELECT DISTINCT * FROM forecast_log) f
    LEFT JOIN daily d ON d.stock_code = f.stock_code AND d.invoice_date = cutoff_date + horizon
    WHERE {each_quantile_sql("isfinite({p})", " AND ")} AND cutoff_date + horizon <= (SELECT e FROM span)
)"""

# Must be used in a WITH RECURSIVE clause.
REWRITE_CTE = rf"""
rules AS (SELECT *, row_number() OVER (ORDER BY ord) AS step FROM text_rules),
descriptions AS (
    SELECT description, count(*) AS line_count, {normalize_text_sql("description")} AS tidied
    FROM invoice_lines WHERE description IS NOT NULL GROUP BY description
),
rewriting(description, step, earlier, rewritten) AS (
    SELECT description, 0::BIGINT, tidied, tidied FROM descriptions
    UNION ALL
    SELECT description, rules.step, rewritten, CASE
        WHEN rule_pattern = '' THEN rewritten
        WHEN kind = 'regex' THEN regexp_replace(rewritten, rule_pattern, replace(replacement, '\', '\\'), 'g')
        ELSE replace(rewritten, rule_pattern, replacement) END
    FROM rewriting JOIN rules ON rules.step = rewriting.step + 1
),
standard AS (
    SELECT description, {normalize_text_sql("rewritten")} AS clean FROM rewriting WHERE step = (SELECT count(*) FROM rules)
)"""

VALID_LINES_CTE = f"""{REWRITE_CTE},
kept AS (
    SELECT l.* REPLACE (upper(stock_code) AS stock_code), clean
    FROM invoice_lines l JOIN standard USING (description)
    WHERE quantity BETWEEN 1 AND 500 AND description <> '?' AND NOT {LOWER_CASE_SQL}
      AND l.stock_code NOT IN (SELECT term FROM exclusion_rules WHERE kind IN ('code', 'anomaly'))
      AND NOT EXISTS (FROM exclusion_rules WHERE kind = 'keyword' AND contains(lower(description), lower(term)))
)"""


def holiday_sql(date_expr: str) -> str:
    return f"EXISTS (FROM holiday_ranges WHERE {date_expr} BETWEEN start_date AND end_date)::INT"


def days_to_break_sql(date_expr: str) -> str:
    return f"(make_date(year({date_expr} + 7), 12, 24) - {date_expr})::INT"


# Requires tables or CTEs named daily and span.
LIFECYCLE_CTE = """
season_figures AS (
    SELECT stock_code, e, max(invoice_date) AS last_sale, sum(quantity) AS units,
           coalesce(avg(quantity) FILTER (month(invoice_date) >= 10), 0) AS season_mean,
           count(*) FILTER (month(invoice_date) < 10) AS off_days,
           coalesce(avg(quantity) FILTER (month(invoice_date) < 10), 0) AS off_mean,
           if(off_days = 0, 0, stddev_samp(quantity) FILTER (month(invoice_date) < 10)) AS off_std,
           bool_or(month(invoice_date) >= 10 AND year(invoice_date) = year(e) - 1) AS sold_last_season
    FROM daily, span GROUP BY stock_code, e
),
lifecycle AS (
    SELECT *, coalesce(sold_last_season AND season_mean > off_mean + 2 * (off_std + 0.00001), false) AS is_seasonal,
           last_sale < e - 180 AND NOT is_seasonal AS discontinued
    FROM season_figures
)"""
