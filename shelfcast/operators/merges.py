"""Compute the upserts for an incoming batch. Stored rows include the state needed by the next merge."""

from datetime import date

from pyspark.sql import DataFrame

from shelfcast.functions.sql import exprs, literal
from shelfcast.operators.scoring import FORECAST_DATE_EXPR, QUANTILE_LEVELS

DAY_KEY = ["invoice_date", "stock_code"]
FORECAST_KEY = ["run_name", "stock_code", "forecast_date"]
_DAILY_SUM_COLUMNS = (
    "quantity",
    "line_count",
    "price_sum",
    "price_count",
    "late_lines",
)


def daily_totals(sales: DataFrame) -> DataFrame:
    """Compute additive totals per day and product. The mean price is ``price_sum / price_count``."""
    return sales.groupBy(*DAY_KEY).agg(
        *exprs(
            "sum(quantity) AS quantity",
            "count(*) AS line_count",
            "coalesce(sum(price), 0) AS price_sum",
            "count(price) AS price_count",
            "count_if(CAST(received_ts AS DATE) > invoice_date) AS late_lines",
        )
    )


def compute_daily_total_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the merged ``daily_totals`` for the incoming keys. ``was_stored`` distinguishes updates from inserts."""
    existing = stored.selectExpr(
        *DAY_KEY, f"struct({', '.join(_DAILY_SUM_COLUMNS)}) AS stored"
    )
    return incoming.join(existing, DAY_KEY, "left").selectExpr(
        *DAY_KEY,
        *(
            f"{name} + coalesce(stored.{name}, 0) AS {name}"
            for name in _DAILY_SUM_COLUMNS
        ),
        "stored IS NOT NULL AS was_stored",
    )


def compute_series_upserts(
    stored_tail: DataFrame, incoming: DataFrame, end_date: date
) -> DataFrame:
    """Return the gap-filled series rows that the incoming ``daily_totals`` insert or update, through ``end_date``.

    Each stored row includes its effective price, so ``stored_tail`` only needs the stored rows from
    the earliest incoming date onward. It must include at least the last stored day.
    """
    # Structs compare by date, then by price count, so the running maximum is the effective price.
    price_struct = "struct(price_date, price_count, price_sum)"
    existing = stored_tail.selectExpr(
        *DAY_KEY,
        "quantity AS old_quantity",
        f"IF(price_date IS NULL, NULL, {price_struct}) AS old_price",
    )
    same_day_price = "IF(old_price.price_date = invoice_date, old_price, NULL)"
    merged_price = f"""struct(
        invoice_date AS price_date,
        price_count + coalesce({same_day_price}.price_count, 0) AS price_count,
        price_sum + coalesce({same_day_price}.price_sum, 0) AS price_sum
    )"""
    product_window = "PARTITION BY stock_code ORDER BY invoice_date"
    return (
        existing.join(incoming, DAY_KEY, "full")
        .selectExpr(
            "stock_code",
            "invoice_date AS day",
            "old_quantity",
            "old_price",
            "coalesce(old_quantity, 0) + coalesce(quantity, 0) AS units",
            f"max(IF(price_count > 0, {merged_price}, old_price)) OVER ({product_window} ROWS UNBOUNDED PRECEDING) AS price",
            f"coalesce(date_sub(lead(invoice_date) OVER ({product_window}), 1), {literal(end_date)}) AS until",
        )
        .selectExpr("*", "explode(sequence(0, datediff(until, day))) AS later")
        .selectExpr(
            "stock_code",
            "date_add(day, later) AS invoice_date",
            "IF(later = 0, units, 0) AS quantity",
            "price.*",
            """CASE
                WHEN later > 0 OR old_quantity IS NULL THEN 'inserted'
                WHEN units <> old_quantity OR NOT price <=> old_price THEN 'updated'
            END AS change""",
        )
        .filter("change IS NOT NULL")
    )


def compute_vote_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the updated ``units`` total for each incoming product and description pair."""
    existing = stored.selectExpr("stock_code", "clean", "units AS stored_units")
    return incoming.join(existing, ["stock_code", "clean"], "left").selectExpr(
        "stock_code", "clean", "units + coalesce(stored_units, 0) AS units"
    )


def compute_description_upserts(stored: DataFrame, canonical: DataFrame) -> DataFrame:
    """Return products whose canonical description is new or changed, with the stored one as ``previous_clean``."""
    return (
        canonical.join(
            stored.selectExpr("stock_code", "clean AS previous_clean"),
            "stock_code",
            "left",
        )
        .filter("NOT clean <=> previous_clean")
        .select("stock_code", "clean", "previous_clean")
    )


def compute_forecast_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest forecast for each key in ``incoming``, which holds the valid log rows of one cutoff.

    ``issued`` lists the cutoff and P90 of every version, newest first, and its length is bounded by the horizon.
    Tracking it makes the result independent of batch arrival order.
    """
    forecast_struct = f"struct(cutoff_date, {', '.join(QUANTILE_LEVELS)})"
    existing = stored.selectExpr(
        *FORECAST_KEY, f"{forecast_struct} AS stored", "issued"
    )
    incoming_version = "array(struct(cutoff_date, p90))"
    return (
        incoming.selectExpr("*", f"{FORECAST_DATE_EXPR} AS forecast_date")
        .dropDuplicates(FORECAST_KEY)
        .join(existing, FORECAST_KEY, "left")
        .selectExpr(
            *FORECAST_KEY,
            f"IF(stored.cutoff_date > cutoff_date, stored, {forecast_struct}) AS newest",
            f"sort_array(array_union({incoming_version}, coalesce(issued, {incoming_version})), false) AS issued",
        )
        .selectExpr(*FORECAST_KEY, "newest.*", "issued")
    )
