"""Baseline quantile forecasts computed from historical demand. They need no training and benchmark the models.

Spark's exact ``percentile`` keeps one counter per distinct value. It is only applied to integer units,
where n distinct values require at least n(n-1)/2 units sold, so the buffer stays small for any group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import defaults
from shelfcast.defaults import HISTORY_DAYS, HORIZON_DAYS, PERCENTILES
from shelfcast.functions.arrays import sorted_quantile
from shelfcast.functions.numeric import pinball_loss
from shelfcast.functions.sql import exprs, literal
from shelfcast.operators.demand import DateSpan
from shelfcast.operators.ordering import exact_quantile_expr, with_running_total
from shelfcast.operators.scaling import (
    TRANSFORMATIONS,
    denormalize,
    inverse_of,
    normalize,
    with_scale,
)
from shelfcast.operators.scoring import QUANTILE_LEVELS
from shelfcast.operators.series import slice_days_expr
from shelfcast.operators.skew import skew_join_summary
from shelfcast.sources.workspace import checkpoint

# Step, in days, between consecutive dates of the same group for each day grouping.
DAY_GROUPINGS = {"none": 1, "weekday": 7}
_ROUNDING_TOLERANCE = 1e-6


def window_forecast(
    series: DataFrame,
    span: DateSpan,
    history_days: int = HISTORY_DAYS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast each day of the horizon using the quantiles of the product's last ``history_days`` days."""
    windows = _slice_last_days(series, span, history_days).selectExpr(
        "stock_code", "demand AS history"
    )
    return _explode_horizon(with_history_quantiles(windows), span, horizon).select(
        "stock_code", "horizon", "forecast_date", *QUANTILE_LEVELS
    )


def with_history_quantiles(
    windows: DataFrame, transformation: str = "none"
) -> DataFrame:
    """Replace the ``history`` array with its quantiles, interpolated on the transformed scale."""
    forward = TRANSFORMATIONS[transformation]
    inverse = inverse_of(transformation)
    return windows.selectExpr(
        "* EXCEPT (history)", "sort_array(history) AS ranked"
    ).selectExpr(
        "* EXCEPT (ranked)",
        *(
            f"{inverse}({sorted_quantile('ranked', level, forward)}) AS {name}"
            for name, level in QUANTILE_LEVELS.items()
        ),
    )


def backtest_steps(windows: DataFrame, transformation: str = "none") -> DataFrame:
    """Return one row per window and target day, with the window forecast and the ``actual`` demand."""
    return with_history_quantiles(windows, transformation).selectExpr(
        "* EXCEPT (target)", "explode_outer(target) AS actual"
    )


def pooled_forecast(
    series: DataFrame,
    span: DateSpan,
    history_days: int = HISTORY_DAYS,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast from per-weekday distributions of standardised log demand, pooled across all products."""
    scaled = checkpoint(
        with_scale(
            _slice_last_days(series, span, history_days),
            span.last_idx,
            "standard",
            "log1p",
        )
    )
    counts = (
        scaled.filter("NOT is_flat")
        .selectExpr("*", "posexplode(demand) AS (i, units)")
        .groupBy(
            *exprs(
                f"weekday({span.date_at('start_idx + i')}) AS weekday",
                f"{normalize('units')} AS z",
            )
        )
        .count()
    )
    weekday_quantiles = (
        with_running_total(counts, "count", ["z"], by=["weekday"])
        .groupBy("weekday")
        .agg(
            *exprs(
                *(
                    f"{exact_quantile_expr('z', level)} AS {name}"
                    for name, level in QUANTILE_LEVELS.items()
                )
            )
        )
    )
    forecast_exprs = {
        name: denormalize(f"IF(is_flat, 0, {name})") for name in QUANTILE_LEVELS
    }
    return (
        _explode_horizon(scaled, span, horizon)
        .selectExpr("*", "weekday(forecast_date) AS weekday")
        .join(F.broadcast(weekday_quantiles), "weekday", "left")
        .selectExpr(
            "stock_code",
            "horizon",
            "forecast_date",
            *(
                f"IF({value} < {_ROUNDING_TOLERANCE}, 0, {value}) AS {name}"
                for name, value in forecast_exprs.items()
            ),
        )
    )


def day_type_forecast(
    series: DataFrame,
    labels: DataFrame,
    calendar: DataFrame,
    origin: int,
    min_days: int = 8,
) -> DataFrame:
    """Forecast each day of a series after ``origin`` from historical days of the same type.

    The day type is closed, holiday, or the day of the week. A product with fewer than ``min_days`` days
    of that type falls back to the quantiles of its department (``level_1``), then to the global quantiles.
    """
    day_types = calendar.selectExpr(
        "time_idx",
        "calendar_date",
        "CASE WHEN is_open = 0 THEN 'closed' WHEN is_holiday = 1 THEN 'holiday' ELSE day_of_week END AS day_type",
    )
    horizon_struct = (
        f"struct(time_idx - {origin} AS horizon, calendar_date AS forecast_date)"
    )
    product_history = checkpoint(
        series.filter(f"start_idx <= {origin}")
        .join(labels.select("stock_code", "level_1"), "stock_code", "left")
        .selectExpr(
            "stock_code",
            "level_1",
            "start_idx",
            "posexplode_outer(demand) AS (i, units)",
        )
        .selectExpr("*", "start_idx + i AS time_idx")
        .join(F.broadcast(day_types), "time_idx")
        .groupBy("stock_code", "level_1", "day_type")
        .agg(
            *exprs(
                f"sort_array(collect_list(IF(time_idx <= {origin}, units, NULL))) AS seen",
                f"collect_list(IF(time_idx > {origin}, {horizon_struct}, NULL)) AS ahead",
            )
        )
    )
    observations = product_history.selectExpr(
        "level_1", "day_type", "explode(seen) AS units"
    )
    counts = observations.groupBy("level_1", "day_type", "units").count()
    quantiles_expr = (
        f"percentile(units, {literal(list(QUANTILE_LEVELS.values()))}, count)"
    )
    department_quantiles = counts.groupBy("level_1", "day_type").agg(
        *exprs(
            f"IF(sum(count) >= {min_days}, {quantiles_expr}, NULL) AS of_department",
            "sum(count) AS group_rows",
        )
    )
    global_quantiles = counts.groupBy("day_type").agg(
        *exprs(f"{quantiles_expr} AS of_shop")
    )
    has_enough_history = f"size(seen) >= {min_days}"
    return (
        skew_join_summary(
            product_history,
            department_quantiles,
            ["level_1", "day_type"],
            spread_by=["stock_code"],
        )
        .join(F.broadcast(global_quantiles), "day_type", "left")
        .selectExpr(
            "stock_code",
            "inline(ahead)",
            "day_type",
            f"""CASE
                WHEN {has_enough_history} THEN 'product'
                WHEN of_department IS NOT NULL THEN 'category'
                WHEN of_shop IS NOT NULL THEN 'global'
                ELSE 'none'
            END AS basis""",
            *(
                f"IF({has_enough_history}, {sorted_quantile('seen', level)}, coalesce(of_department[{i}], of_shop[{i}], 0))"
                f" AS {name}"
                for i, (name, level) in enumerate(QUANTILE_LEVELS.items())
            ),
        )
    )


def peer_forecast(
    daily: DataFrame,
    labels: DataFrame,
    span: DateSpan,
    horizon: int = HORIZON_DAYS,
    min_sale_days: int = defaults.MIN_SALE_DAYS,
    min_age_days: int = defaults.MIN_AGE_DAYS,
    dormant_after: int = defaults.DORMANT_AFTER_DAYS,
) -> DataFrame:
    """Forecast rare and new products from quantiles of established peers' sales in the last ``horizon`` days."""
    age_expr = f"datediff({literal(span.end)}, invoice_date)"
    products = checkpoint(
        daily.groupBy("stock_code")
        .agg(
            *exprs(
                f"sum(IF({age_expr} < {horizon}, quantity, 0)) AS recent_units",
                f"count(*) < {min_sale_days} OR max({age_expr}) < {min_age_days} AS is_short",
                f"min({age_expr}) AS idle_days",
            )
        )
        .filter(f"idle_days <= {dormant_after}")
        .join(labels.select("stock_code", "level_1"), "stock_code", "left")
    )
    peer_filter = "FILTER (WHERE NOT is_short)"
    stats_expr = f"struct(count(*) {peer_filter} AS peers, percentile(recent_units, array(0.5, 0.9)) {peer_filter} AS units)"
    department_stats = products.groupBy("level_1").agg(
        *exprs(f"{stats_expr} AS of_department", "count(*) AS group_rows")
    )
    return (
        skew_join_summary(
            products.filter("is_short"),
            department_stats,
            ["level_1"],
            spread_by=["stock_code"],
        )
        .withColumn("of_shop", products.selectExpr(stats_expr).scalar())
        .selectExpr("*", "IF(of_department.peers > 0, of_department, of_shop) AS pool")
        .selectExpr(
            "stock_code",
            "recent_units",
            "IF(of_department.peers > 0, 'category', 'global') AS basis",
            "pool.peers AS peers",
            "pool.units[0] AS p50",
            "pool.units[1] AS p90",
        )
    )


def grid_search(
    series: DataFrame,
    origin: int,
    history_lengths: Sequence[int] = (30, 60, 90),
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute the window forecast's pinball loss after ``origin`` per history length, day grouping and percentile.

    All combinations are scored in one pass, on the products that are old enough for the longest history.
    """
    grouping_args = ", ".join(
        f"'{name}', {step}" for name, step in DAY_GROUPINGS.items()
    )

    def strided_slice_expr(first: str, last: str, step: str) -> str:
        return f"transform(sequence({first}, {last}, {step}), ahead -> demand[{origin} + ahead - start_idx])"

    windows = (
        series.filter(f"start_idx <= {origin - max(history_lengths) + 1}")
        .selectExpr("*", f"explode({literal(history_lengths)}) AS history_days")
        .selectExpr(
            "*", f"stack({len(DAY_GROUPINGS)}, {grouping_args}) AS (day_grouping, step)"
        )
        .selectExpr("*", f"explode(sequence(1, least(step, {horizon}))) AS phase")
        .filter("step - phase < history_days")
        .selectExpr(
            "history_days",
            "day_grouping",
            f"{strided_slice_expr('phase - step', '1 - history_days', '-step')} AS history",
            f"{strided_slice_expr('phase', str(horizon), 'step')} AS target",
        )
    )
    losses = [
        f"avg({pinball_loss('actual', name, literal(level))}) AS {name}"
        for name, level in QUANTILE_LEVELS.items()
    ]
    percentile_args = ", ".join(
        f"{percentile}, p{percentile}" for percentile in PERCENTILES
    )
    rank_window = "PARTITION BY percentile ORDER BY round(val_loss, 9), history_days, day_grouping"
    return (
        backtest_steps(windows)
        .groupBy("history_days", "day_grouping")
        .agg(*exprs(*losses))
        .selectExpr(
            "history_days",
            "day_grouping",
            f"stack({len(PERCENTILES)}, {percentile_args}) AS (percentile, val_loss)",
        )
        .selectExpr("*", f"row_number() OVER ({rank_window}) = 1 AS is_best")
    )


def _slice_last_days(series: DataFrame, span: DateSpan, num_days: int) -> DataFrame:
    first_idx = span.last_idx - num_days + 1
    return series.filter(f"start_idx <= {first_idx}").selectExpr(
        "stock_code",
        f"{slice_days_expr(first_idx, num_days)} AS demand",
        f"{first_idx} AS start_idx",
    )


def _explode_horizon(products: DataFrame, span: DateSpan, horizon: int) -> DataFrame:
    return products.selectExpr(
        "*", f"explode(sequence(1, {horizon})) AS horizon"
    ).selectExpr("*", f"date_add({literal(span.end)}, horizon) AS forecast_date")
