"""Queries for product lifecycles and replacements."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import replacements
from shelfcast.operators.demand import daily_demand, sale_span
from shelfcast.operators.lifecycle import (
    assortment_by_month,
    flag_dormant_products,
    classify_eligibility,
    classify_lifecycle,
    detect_seasonality,
)
from shelfcast.operators.neighbours import find_nearest_neighbours
from shelfcast.plans.cleaning import product_list
from shelfcast.queries.cleaning import CLEAN_SALES_CTE, load_clean_sales
from shelfcast.queries.inputs import (
    LIFECYCLE_CTE,
    SALES_CTE,
    load_catalog,
    load_daily,
    load_sales,
    load_vectors,
)

_LEVELS_JOIN_SQL = "USING (level_1, level_2, level_3, level_4)"
_LABELLED_PRODUCTS_CTE = f"""{SALES_CTE}, {LIFECYCLE_CTE},
filed AS (SELECT *, last_sale < e - 180 AS dormant FROM lifecycle LEFT JOIN product_catalog USING (stock_code))"""


def product_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product by its sales history as eligible for forecasting, too rarely sold or too new."""
    return classify_eligibility(daily_demand(load_sales(spark, data_dir)))


PRODUCT_ELIGIBILITY_SQL = f"""
WITH {SALES_CTE},
products AS (
    SELECT stock_code, min(invoice_date) AS first_sale, max(invoice_date) AS last_sale, count(*) AS sale_days,
           sum(quantity)::BIGINT AS units
    FROM daily GROUP BY ALL
)
SELECT *, CASE WHEN sale_days < 20 THEN 'rare'
               WHEN (SELECT max(last_sale) FROM products WHERE sale_days >= 20) - first_sale < 150 THEN 'new'
               ELSE 'kept' END AS status
FROM products
"""


def seasonal_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag products whose mean daily sales are much higher from October to December than in other months."""
    return detect_seasonality(*load_daily(spark, data_dir)).select(
        "stock_code",
        "season_mean",
        "off_days",
        "off_mean",
        "off_std",
        "sold_last_season",
        "is_seasonal",
    )


SEASONAL_PRODUCTS_SQL = f"""
WITH {SALES_CTE}, {LIFECYCLE_CTE}
SELECT stock_code, season_mean, off_days, off_mean, off_std, sold_last_season, is_seasonal FROM lifecycle
"""


def product_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as recently sold, out of season or discontinued, with any discontinuation date."""
    return classify_lifecycle(*load_daily(spark, data_dir)).select(
        "stock_code", "last_sale", "idle_days", "status", "discontinued_from"
    )


PRODUCT_LIFECYCLE_SQL = f"""
WITH {SALES_CTE}, {LIFECYCLE_CTE}
SELECT stock_code, last_sale, (e - last_sale)::INT AS idle_days,
       CASE WHEN idle_days <= 180 THEN 'recent' WHEN is_seasonal THEN 'seasonal' ELSE 'discontinued' END AS status,
       if(discontinued, last_sale + 1, NULL) AS discontinued_from
FROM lifecycle
"""


def monthly_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly point-in-time counts of launched, active, dormant and forecastable products."""
    return assortment_by_month(*load_daily(spark, data_dir))


MONTHLY_ASSORTMENT_SQL = f"""
WITH {SALES_CTE},
months AS (
    SELECT m, least(last_day(m), e) AS as_of
    FROM (SELECT e, unnest(generate_series(date_trunc('month', s), e, INTERVAL 1 MONTH))::DATE AS m FROM span)
),
gaps AS (
    SELECT *, invoice_date - lag(invoice_date) OVER (PARTITION BY stock_code ORDER BY invoice_date) AS gap
    FROM daily
),
known AS (
    SELECT m, as_of, stock_code, min(invoice_date) AS earliest, max(invoice_date) AS latest, count(*) AS sale_days,
           bool_or(invoice_date >= m AND gap > 180) AS came_back
    FROM months JOIN gaps ON invoice_date <= as_of GROUP BY ALL
)
SELECT as_of, count(*) FILTER (earliest >= m) AS launched, count(*) FILTER (as_of - latest <= 180) AS active,
       count(*) FILTER (as_of - latest > 180) AS dormant, count(*) FILTER (came_back) AS revived,
       count(*) FILTER (sale_days >= 20 AND as_of - earliest >= 150) AS forecastable
FROM known GROUP BY as_of
"""


def sample_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten discontinued products and match current ones on all four category labels, for manual review."""
    return replacements.sample_replacement_pairs(
        classify_lifecycle(*load_daily(spark, data_dir)), load_catalog(spark, data_dir)
    )


SAMPLE_REPLACEMENTS_SQL = f"""
WITH {_LABELLED_PRODUCTS_CTE}
SELECT gone.stock_code AS discontinued_code, offered.stock_code AS replacement_code
FROM (FROM filed WHERE discontinued ORDER BY md5('42' || stock_code) LIMIT 10) gone
LEFT JOIN (FROM filed WHERE NOT discontinued) offered {_LEVELS_JOIN_SQL}
"""


def described_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample pairs as in ``sample_replacements`` from the cleaned products, with both canonical descriptions."""
    daily = load_clean_sales(spark, data_dir)
    pairs = replacements.sample_replacement_pairs(
        classify_lifecycle(daily, sale_span(daily)), load_catalog(spark, data_dir)
    )
    return replacements.with_descriptions(pairs, product_list(daily))


DESCRIBED_REPLACEMENTS_SQL = f"""
WITH RECURSIVE {CLEAN_SALES_CTE}, span AS (SELECT max(invoice_date) AS e FROM daily), {LIFECYCLE_CTE},
filed AS (FROM lifecycle JOIN winners USING (stock_code) LEFT JOIN product_catalog USING (stock_code))
SELECT gone.stock_code AS discontinued_code, gone.clean AS discontinued_text,
       offered.stock_code AS replacement_code, offered.clean AS replacement_text
FROM (FROM filed WHERE discontinued ORDER BY md5('42' || stock_code) LIMIT 10) gone
LEFT JOIN (FROM filed WHERE NOT discontinued) offered {_LEVELS_JOIN_SQL}
"""


def replacement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each discontinued product, count current ones with the same four labels and find the best seller."""
    return replacements.summarize_replacements(
        classify_lifecycle(*load_daily(spark, data_dir)), load_catalog(spark, data_dir)
    )


REPLACEMENT_COUNTS_SQL = f"""
WITH {_LABELLED_PRODUCTS_CTE}
SELECT gone.stock_code, gone.last_sale, count(offered.stock_code) AS replacements,
       first(offered.stock_code ORDER BY offered.units DESC, offered.stock_code) AS best_replacement
FROM (FROM filed WHERE discontinued) gone LEFT JOIN (FROM filed WHERE NOT discontinued) offered {_LEVELS_JOIN_SQL}
GROUP BY ALL
"""


def nearest_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each dormant product, find the three most similar active products in its department and theme."""
    labelled_products = flag_dormant_products(load_sales(spark, data_dir)).join(
        load_catalog(spark, data_dir), "stock_code"
    )
    products = load_vectors(spark, data_dir, "text").join(
        labelled_products, "stock_code"
    )
    matches = find_nearest_neighbours(
        products, ["level_1", "level_2"], is_seeker="is_dormant"
    )
    return matches.withColumnRenamed("match_code", "replacement_code")


NEAREST_REPLACEMENTS_SQL = f"""
WITH {_LABELLED_PRODUCTS_CTE},
embedded AS (
    SELECT filed.*, embedding::DOUBLE[] AS v FROM filed JOIN text_vectors USING (stock_code)
    WHERE len(embedding) = 384 AND len([x FOR x IN embedding IF isfinite(x)]) = 384
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
scored AS (
    SELECT gone.stock_code, offered.stock_code AS replacement_code,
           list_cosine_similarity(gone.v, offered.v) AS similarity
    FROM embedded gone JOIN embedded offered USING (level_1, level_2) WHERE gone.dormant AND NOT offered.dormant
)
SELECT stock_code,
       (row_number() OVER (PARTITION BY stock_code ORDER BY round(similarity, 9) DESC, replacement_code))::INT
           AS match_rank,
       replacement_code, similarity
FROM scored QUALIFY match_rank <= 3
"""


def replacement_demand_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shift in demand to similar products after a product stops selling."""
    return replacements.compute_demand_shift(
        daily_demand(load_sales(spark, data_dir)), load_catalog(spark, data_dir)
    )


REPLACEMENT_DEMAND_SHIFT_SQL = f"""
WITH {_LABELLED_PRODUCTS_CTE}
SELECT gone.stock_code, gone.last_sale, count(DISTINCT peer.stock_code) AS peers,
       (SELECT sum(quantity)::BIGINT FROM daily own
        WHERE own.stock_code = gone.stock_code AND own.invoice_date >= gone.last_sale - 89) AS own_before,
       sum(if(invoice_date - gone.last_sale BETWEEN -89 AND 0, quantity, 0))::BIGINT AS peers_before,
       sum(if(invoice_date - gone.last_sale BETWEEN 1 AND 90, quantity, 0))::BIGINT AS peers_after,
       peers_after / nullif(peers_before, 0) AS shift_ratio
FROM filed gone JOIN filed peer {_LEVELS_JOIN_SQL} JOIN daily ON daily.stock_code = peer.stock_code
WHERE gone.dormant AND NOT peer.dormant GROUP BY gone.stock_code, gone.last_sale
"""
