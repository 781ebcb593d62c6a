"""Evaluate quantile forecasts. Each scored row is one product-day with ``p10`` to ``p90`` and its ``actual`` units."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from shelfcast.defaults import HORIZON_DAYS, PERCENTILES
from shelfcast.functions.numeric import is_finite, pinball_loss
from shelfcast.functions.sql import exprs, literal
from shelfcast.operators.demand import sale_span
from shelfcast.operators.ordering import exact_quantile_expr, with_running_total

QUANTILE_LEVELS = {f"p{percentile}": percentile / 100 for percentile in PERCENTILES}
LOG_KEY = ("run_name", "stock_code", "cutoff_date", "horizon")
FORECAST_DATE_EXPR = "date_add(cutoff_date, horizon)"
IS_VALID_EXPR = "(" + " AND ".join(map(is_finite, QUANTILE_LEVELS)) + ")"


def pinball_loss_expr(levels: Mapping[str, float] = QUANTILE_LEVELS) -> str:
    """Build a SQL expression for a row's pinball loss, averaged over its quantile columns."""
    return f"({' + '.join(pinball_loss('actual', name, literal(q)) for name, q in levels.items())}) / {len(levels)}"


METRICS = {
    "points": "count(*)",
    "actual_units": "sum(actual)",
    "pinball_loss": f"avg({pinball_loss_expr()})",
    "bias": "avg(actual - p50)",
    "mae": "avg(abs(actual - p50))",
    "rmse": "sqrt(avg((actual - p50) * (actual - p50)))",
    "smape": "avg(coalesce(try_divide(2 * abs(actual - p50), abs(actual) + abs(p50)), 0))",
    "coverage": "count_if(actual <= p90) / count(*)",
    "short_units": "sum(greatest(actual - p90, 0))",
    "excess_units": "sum(greatest(p90 - actual, 0))",
}


def join_actuals(forecast_log: DataFrame, sales: DataFrame) -> DataFrame:
    """Join ``actual`` units to the valid, deduplicated forecasts dated on or before the latest sales date."""
    forecasts = forecast_log.filter(IS_VALID_EXPR).selectExpr(
        "*", f"{FORECAST_DATE_EXPR} AS invoice_date"
    )
    start_date = sale_span(
        forecast_log.selectExpr(f"{FORECAST_DATE_EXPR} AS invoice_date")
    ).start
    recent_sales = sales.filter(f"invoice_date >= {literal(start_date)}")
    actuals = recent_sales.groupBy("stock_code", "invoice_date").agg(
        *exprs("sum(quantity) AS sold")
    )
    return (
        forecasts.filter(f"invoice_date <= {literal(sale_span(recent_sales).end)}")
        .dropDuplicates(["stock_code", "invoice_date", "run_name", "cutoff_date"])
        .join(actuals, ["stock_code", "invoice_date"], "left")
        .selectExpr("* EXCEPT (sold)", "coalesce(sold, 0) AS actual")
    )


def summarize(forecasts: DataFrame, by: Sequence[str], *metrics: str) -> DataFrame:
    """Compute the named ``METRICS`` per group. ``by`` accepts column names or SQL expressions."""
    return forecasts.groupBy(*exprs(*by)).agg(
        *exprs(*(f"{METRICS[name]} AS {name}" for name in metrics))
    )


def build_scorecard(
    forecasts: DataFrame,
    by: Sequence[str] = (),
    tolerance: float = 0.0,
    levels: Mapping[str, float] = QUANTILE_LEVELS,
) -> DataFrame:
    """Compute pinball loss, MAE, RMSE, P90 coverage, and mean and exact median shortfall in one pass over the input.

    A row counts as a shortfall if ``actual`` exceeds ``p90`` by more than ``tolerance``.
    """
    shortfall_expr = (
        f"IF(actual - p90 > {literal(tolerance)}, actual - p90, NULL) AS shortfall"
    )
    partial_sums = forecasts.groupBy(*by, *exprs(shortfall_expr)).agg(
        *exprs(
            "count(*) AS steps",
            "sum(actual) AS units",
            f"sum({pinball_loss_expr(levels)}) AS loss",
            "sum(abs(actual - p50)) AS error",
            "sum((actual - p50) * (actual - p50)) AS squared_error",
        )
    )
    shortfall_count_expr = "IF(shortfall IS NULL, 0, steps)"
    return (
        with_running_total(partial_sums, shortfall_count_expr, ["shortfall"], by)
        .groupBy(*by)
        .agg(
            *exprs(
                "coalesce(sum(steps), 0) AS points",
                "coalesce(sum(units), 0) AS actual_total",
                "sum(loss) / sum(steps) AS pinball_loss",
                "sum(error) / sum(steps) AS mae",
                "sqrt(sum(squared_error) / sum(steps)) AS rmse",
                f"coalesce(sum({shortfall_count_expr}), 0) AS short_points",
                f"sum(steps - {shortfall_count_expr}) / sum(steps) AS coverage",
                f"try_divide(sum(shortfall * steps), sum({shortfall_count_expr})) AS mean_shortfall",
                f"{exact_quantile_expr('shortfall', 0.5)} AS median_shortfall",
            )
        )
    )


def compute_calibration(forecasts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute pinball loss and coverage (the share of actuals at or below the forecast) per group and percentile."""
    calibration_exprs = [f"""struct(
            {percentile} AS percentile,
            count(*) AS points,
            avg({pinball_loss("actual", f"p{percentile}", literal(percentile / 100))}) AS pinball_loss,
            count_if(actual <= p{percentile}) / count(*) AS share_covered
        )""" for percentile in PERCENTILES]
    return (
        forecasts.groupBy(*by)
        .agg(*exprs(f"array({', '.join(calibration_exprs)}) AS levels"))
        .selectExpr(*by, "inline_outer(levels)")
    )


def rank_runs(forecasts: DataFrame, run_count: int) -> DataFrame:
    """Rank runs by pinball loss, using only the product-days forecast by all ``run_count`` runs."""
    common_forecasts = forecasts.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY stock_code, invoice_date, cutoff_date) AS runs",
    ).filter(f"runs = {run_count}")
    return summarize(
        common_forecasts,
        ["run_name"],
        "points",
        "pinball_loss",
        "mae",
        "rmse",
        "coverage",
    ).selectExpr("*", "rank() OVER (ORDER BY round(pinball_loss, 9)) AS loss_rank")


def find_top_shortfalls(forecasts: DataFrame, top: int = 20) -> DataFrame:
    """Return the ``top`` products by total shortfall (units above P90) for each run and cutoff."""
    window_spec = "PARTITION BY run_name, cutoff_date ORDER BY round(short_units, 6) DESC, stock_code"
    return (
        forecasts.filter("actual > p90")
        .groupBy("run_name", "cutoff_date", "stock_code")
        .agg(
            *exprs(
                "count(*) AS short_days",
                "sum(actual - p90) AS short_units",
                "min(struct(-round(actual - p90, 6), invoice_date)).invoice_date AS worst_date",
            )
        )
        .selectExpr(
            "run_name",
            "cutoff_date",
            f"row_number() OVER ({window_spec}) AS shortfall_rank",
            "* EXCEPT (run_name, cutoff_date)",
        )
        .filter(f"shortfall_rank <= {top}")
    )


def estimate_shortfall_percentiles(
    forecasts: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of shortfall (units above P90) per run, with a rank error of at most 1 / ``accuracy``."""
    levels_expr = literal([percentile / 100 for percentile in percentiles])
    return (
        forecasts.filter("actual > p90")
        .groupBy("run_name")
        .agg(
            *exprs(
                "count(*) AS short_points",
                f"percentile_approx(actual - p90, {levels_expr}, {accuracy}) AS tail",
            )
        )
        .selectExpr(
            "run_name", "short_points", "posexplode_outer(tail) AS (i, shortfall)"
        )
        .selectExpr(
            "run_name",
            f"{literal(percentiles)}[i] AS percentile",
            "short_points",
            "shortfall",
        )
    )


def count_log_defects(
    forecast_log: DataFrame, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Count data quality issues in the forecast log per run and cutoff.

    Covers duplicate rows, products with missing horizons, and rows with invalid, negative or crossing quantiles.
    """
    crossing_expr = " OR ".join(
        f"{low} > {high}" for low, high in pairwise(QUANTILE_LEVELS)
    )
    defect_conditions = {
        "unusable_rows": f"NOT {IS_VALID_EXPR}",
        "negative_rows": f"{IS_VALID_EXPR} AND least({', '.join(QUANTILE_LEVELS)}) < 0",
        "crossing_rows": f"{IS_VALID_EXPR} AND ({crossing_expr})",
    }
    per_forecast = forecast_log.groupBy(*LOG_KEY).agg(
        *exprs(
            "count(*) AS copies",
            *(
                f"bool_or({condition}) AS {name}"
                for name, condition in defect_conditions.items()
            ),
        )
    )
    per_product = per_forecast.groupBy("run_name", "cutoff_date", "stock_code").agg(
        *exprs(
            "sum(copies) AS row_count",
            "sum(copies - 1) AS extra_copies",
            f"count_if(horizon BETWEEN 1 AND {horizon}) AS horizons",
            *(f"count_if({name}) AS {name}" for name in defect_conditions),
        )
    )
    return per_product.groupBy("run_name", "cutoff_date").agg(
        *exprs(
            "sum(row_count) AS row_count",
            "sum(extra_copies) AS extra_copies",
            "count(*) AS products",
            f"count_if(horizons < {horizon}) AS incomplete_products",
            *(f"sum({name}) AS {name}" for name in defect_conditions),
        )
    )
