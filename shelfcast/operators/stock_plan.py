"""Convert quantile forecasts into budget-constrained stock orders."""

from pyspark.sql import DataFrame

from shelfcast.functions.numeric import is_finite
from shelfcast.functions.sql import exprs
from shelfcast.operators.ordering import with_running_total
from shelfcast.operators.scoring import LOG_KEY

_PLAN_KEY = ["run_name", "cutoff_date"]


def build_stock_plan(
    forecasts: DataFrame, catalog: DataFrame, sales: DataFrame, budget_percent: int = 50
) -> DataFrame:
    """Stock every product for its P50 demand, then top up to P90 in descending order of price-to-cost ratio.

    The budget for each run and cutoff is ``budget_percent`` of the cost of all top-ups. The greedy allocation
    uses a running total: each product draws on the budget remaining after all higher-priority products.
    """
    demand = (
        forecasts.filter(f"{is_finite('p50')} AND {is_finite('p90')}")
        .dropDuplicates(list(LOG_KEY))
        .groupBy(*_PLAN_KEY, "stock_code")
        .agg(
            *exprs(
                "greatest(ceil(round(sum(p50), 6)), 0) AS low_units",
                "ceil(round(sum(p90), 6)) AS wanted",
            )
        )
    )
    priced = (
        _with_price_at_cutoff(demand, sales)
        .join(
            catalog.filter("cost_cents > 0").select("stock_code", "cost_cents"),
            "stock_code",
        )
        .selectExpr(
            "*",
            "greatest(wanted, low_units) AS high_units",
            "0 - coalesce(round(price * 100), 0) / cost_cents AS priority",
        )
    )
    ranked = with_running_total(
        priced,
        "(high_units - low_units) * cost_cents",
        ["priority", "stock_code"],
        _PLAN_KEY,
    )
    remaining_budget = (
        f"greatest(group_total * {budget_percent} DIV 100 - total_before, 0)"
    )
    planned_units = f"least(high_units, low_units + {remaining_budget} DIV cost_cents)"
    return ranked.selectExpr(
        *_PLAN_KEY,
        "stock_code",
        "low_units",
        "high_units",
        f"{planned_units} AS planned_units",
        f"{planned_units} * cost_cents AS planned_cents",
    )


def _with_price_at_cutoff(demand: DataFrame, sales: DataFrame) -> DataFrame:
    """Add each product's latest closing price on or before the cutoff date (an as-of join)."""
    closing_prices = (
        sales.filter("price > 0")
        .groupBy("stock_code", *exprs("invoice_date AS cutoff_date"))
        .agg(*exprs("max(struct(invoice_ts, price)) AS closing"))
    )
    latest_closing_expr = (
        "max(closing) OVER (PARTITION BY stock_code ORDER BY cutoff_date)"
    )
    return (
        demand.unionByName(closing_prices, allowMissingColumns=True)
        .selectExpr("* EXCEPT (closing)", f"({latest_closing_expr}).price AS price")
        .filter("run_name IS NOT NULL")
    )
