"""Product lifecycle classification: new, rare, seasonal, dormant or discontinued."""

from pyspark.sql import DataFrame

from shelfcast.defaults import (
    DORMANT_AFTER_DAYS,
    MIN_AGE_DAYS,
    MIN_SALE_DAYS,
    SEASON_FIRST_MONTH,
)
from shelfcast.functions.sql import exprs, literal
from shelfcast.operators.demand import DateSpan
from shelfcast.sources.workspace import checkpoint

# A seasonal product's in-season mean exceeds its off-season mean by this many standard deviations.
# The tolerance breaks exact ties.
SEASON_STDDEV_THRESHOLD = 2
SEASON_TOLERANCE = 1e-5

_HISTORY_AGGREGATES = (
    "min(invoice_date) AS first_sale",
    "max(invoice_date) AS last_sale",
    "count(*) AS sale_days",
    "sum(quantity) AS units",
)


def classify_eligibility(
    daily: DataFrame,
    min_sale_days: int = MIN_SALE_DAYS,
    min_age_days: int = MIN_AGE_DAYS,
) -> DataFrame:
    """Summarise each product's sales history and set ``status`` to 'rare', 'new' or 'kept'.

    Product age is measured as of the last sale of any non-rare product.
    """
    products = checkpoint(daily.groupBy("stock_code").agg(*exprs(*_HISTORY_AGGREGATES)))
    last_day = (
        products.filter(f"sale_days >= {min_sale_days}")
        .selectExpr("max(last_sale)")
        .scalar()
    )
    return products.withColumn("last_day", last_day).selectExpr(
        "* EXCEPT (last_day)",
        f"""CASE
            WHEN sale_days < {min_sale_days} THEN 'rare'
            WHEN datediff(last_day, first_sale) < {min_age_days} THEN 'new'
            ELSE 'kept'
        END AS status""",
    )


def detect_seasonality(
    daily: DataFrame, span: DateSpan, first_month: int = SEASON_FIRST_MONTH
) -> DataFrame:
    """Summarise each product's history and in- and off-season units per sale day, and add ``is_seasonal``.

    A seasonal product must have in-season sales in the year before the span's final year. A product with
    a single off-season sale day has an undefined standard deviation and is never seasonal.
    """
    in_season = f"month(invoice_date) >= {first_month}"
    off_season_filter = f"FILTER (WHERE NOT {in_season})"
    threshold = f"off_mean + {SEASON_STDDEV_THRESHOLD} * (off_std + {SEASON_TOLERANCE})"
    return (
        daily.groupBy("stock_code")
        .agg(
            *exprs(
                *_HISTORY_AGGREGATES,
                f"coalesce(avg(quantity) FILTER (WHERE {in_season}), 0) AS season_mean",
                f"count(*) {off_season_filter} AS off_days",
                f"coalesce(avg(quantity) {off_season_filter}, 0) AS off_mean",
                f"IF(count(*) {off_season_filter} = 0, 0, stddev_samp(quantity) {off_season_filter}) AS off_std",
                f"bool_or({in_season} AND year(invoice_date) = {span.end.year - 1}) AS sold_last_season",
            )
        )
        .selectExpr(
            "*",
            f"coalesce(sold_last_season AND season_mean > {threshold}, false) AS is_seasonal",
        )
    )


def classify_lifecycle(
    daily: DataFrame, span: DateSpan, dormant_after: int = DORMANT_AFTER_DAYS
) -> DataFrame:
    """Extend ``detect_seasonality`` with a ``status``: 'recent' or, if dormant, 'seasonal' or 'discontinued'."""
    return (
        detect_seasonality(daily, span)
        .selectExpr("*", f"datediff({literal(span.end)}, last_sale) AS idle_days")
        .selectExpr(
            "*",
            f"""CASE
                WHEN idle_days <= {dormant_after} THEN 'recent'
                WHEN is_seasonal THEN 'seasonal'
                ELSE 'discontinued'
            END AS status""",
        )
        .selectExpr(
            "*",
            "IF(status = 'discontinued', date_add(last_sale, 1), NULL) AS discontinued_from",
        )
    )


def flag_dormant_products(
    sales: DataFrame, dormant_after: int = DORMANT_AFTER_DAYS
) -> DataFrame:
    """Return each product's ``last_sale`` and an ``is_dormant`` flag as of the latest sale date overall."""
    products = checkpoint(
        sales.groupBy("stock_code").agg(*exprs("max(invoice_date) AS last_sale"))
    )
    (last_day,) = products.selectExpr("max(last_sale)").first()
    is_dormant = (
        f"datediff({literal(last_day)}, last_sale) > {dormant_after}"
        if last_day
        else "false"
    )
    return products.selectExpr("*", f"{is_dormant} AS is_dormant")


def assortment_by_month(
    daily: DataFrame,
    span: DateSpan,
    dormant_after: int = DORMANT_AFTER_DAYS,
    min_sale_days: int = MIN_SALE_DAYS,
    min_age_days: int = MIN_AGE_DAYS,
) -> DataFrame:
    """Count launched, active, dormant, revived and forecastable products at each month end.

    Sale days are reduced to a few state-change events per product, which avoids a cross join of
    products and months.
    """
    product_window = "OVER (PARTITION BY stock_code ORDER BY invoice_date)"
    sale_days = daily.selectExpr(
        "invoice_date AS day",
        f"row_number() {product_window} AS nth",
        f"first(invoice_date) {product_window} AS first_sale",
        f"datediff(invoice_date, lag(invoice_date) {product_window}) AS gap_before",
        f"datediff(lead(invoice_date) {product_window}, invoice_date) AS gap_after",
    )
    events = sale_days.selectExpr(f"""stack(4,
            'launched', IF(nth = 1, day, NULL),
            'lapsed', IF(gap_after <= {dormant_after}, NULL, date_add(day, {dormant_after + 1})),
            'revived', IF(gap_before > {dormant_after}, day, NULL),
            'matured', IF(nth = {min_sale_days}, greatest(day, date_add(first_sale, {min_age_days})), NULL)
        ) AS (event, day)""").filter(f"day <= {literal(span.end)}")
    month_count = (
        12 * (span.end.year - span.start.year) + span.end.month - span.start.month + 1
    )
    month_spine = daily.sparkSession.range(month_count, numPartitions=1).selectExpr(
        "'none' AS event", f"add_months({literal(span.start)}, int(id)) AS day"
    )
    cumulative_window = "OVER (ORDER BY as_of)"
    return (
        events.unionByName(month_spine)
        .groupBy(*exprs(f"least(last_day(day), {literal(span.end)}) AS as_of"))
        .agg(
            *exprs(
                *(
                    f"count_if(event = '{e}') AS {e}"
                    for e in ("launched", "lapsed", "revived", "matured")
                )
            )
        )
        .selectExpr(
            "as_of",
            "launched",
            f"sum(launched + revived - lapsed) {cumulative_window} AS active",
            f"sum(lapsed - revived) {cumulative_window} AS dormant",
            "revived",
            f"sum(matured) {cumulative_window} AS forecastable",
        )
        .filter("active + dormant > 0")
    )
