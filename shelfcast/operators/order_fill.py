"""Simulate order fulfilment by replaying customer orders against stock levels set from forecast quantiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.sql import exprs, literal
from shelfcast.operators.demand import sale_span
from shelfcast.operators.ordering import with_running_total
from shelfcast.operators.scoring import join_actuals
from shelfcast.sources.workspace import checkpoint

STOCK_PERCENTILES = (50, 75, 90)
_PLAN_KEY = ["run_name", "cutoff_date", "percentile"]
_PRODUCT_DAY_KEY = ["stock_code", "invoice_date"]


def replay_orders(
    forecast_log: DataFrame,
    sales: DataFrame,
    percentiles: Sequence[int] = STOCK_PERCENTILES,
    target_fill_percent: int = 90,
) -> DataFrame:
    """Compute filled orders, filled invoices and unused stock per run, cutoff and percentile.

    Each product's daily opening stock is the forecast quantile rounded up, with no carry-over. Stock is allocated
    in order of arrival, so an order is filled if and only if the day's cumulative demand, including that order,
    does not exceed the stock. Cumulative demand is shared by all forecasts, and high-volume days are summed
    across multiple tasks.
    """
    stock_level_args = ", ".join(
        f"{percentile}, greatest({_ceil_expr(f'p{percentile}')}, 0D)"
        for percentile in percentiles
    )
    stock_levels = checkpoint(join_actuals(forecast_log, sales)).selectExpr(
        "run_name",
        "cutoff_date",
        *_PRODUCT_DAY_KEY,
        "actual",
        f"stack({len(percentiles)}, {stock_level_args}) AS (percentile, stock)",
    )
    date_range = sale_span(stock_levels)
    orders = checkpoint(
        sales.filter(
            f"invoice_date BETWEEN {literal(date_range.start)} AND {literal(date_range.end)}"
        )
        .groupBy(*_PRODUCT_DAY_KEY, "invoice")
        .agg(*exprs("sum(quantity) AS units", "min(invoice_ts) AS placed"))
    )
    fill_counts = (
        with_running_total(orders, "units", ["placed", "invoice"], by=_PRODUCT_DAY_KEY)
        .join(stock_levels, _PRODUCT_DAY_KEY)
        .groupBy(*_PLAN_KEY, "invoice")
        .agg(
            *exprs(
                "count(*) AS placed",
                "count_if(total_before + units <= stock) AS filled",
            )
        )
        .groupBy(*_PLAN_KEY)
        .agg(
            *exprs(
                "sum(placed) AS orders",
                "sum(filled) AS filled_orders",
                "count(*) AS invoices",
                "count_if(filled = placed) AS filled_invoices",
            )
        )
    )
    unit_totals = stock_levels.groupBy(*_PLAN_KEY).agg(
        *exprs(
            "sum(actual) AS demand_units",
            "sum(bigint(least(actual, stock))) AS served_units",
            "sum(greatest(stock - actual, 0)) AS idle_units",
        )
    )
    meets_goal_expr = (
        f"100 * filled_orders >= {target_fill_percent} * orders AS meets_goal"
    )
    return (
        fill_counts.join(unit_totals, _PLAN_KEY, "right")
        .fillna(0)
        .selectExpr("*", meets_goal_expr)
    )


def _ceil_expr(value_expr: str) -> str:
    """Build a SQL ceiling expression that returns a double, so large forecasts cannot overflow."""
    return f"rint({value_expr}) + int(rint({value_expr}) < {value_expr})"
