"""Shop calendar and date features. Calendar tables have one row per day, so they are safe to sort and broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import COUNTDOWN_DAYS
from shelfcast.functions.dates import (
    countdown_fraction,
    day_name,
    days_to_break,
    month_name,
)
from shelfcast.functions.sql import exprs


def with_holiday_flag(df: DataFrame, date_col: str, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday``: 1 if ``date_col`` falls between any holiday's ``start_date`` and ``end_date``, else 0."""
    holiday_dates = (
        holidays.filter("start_date <= end_date")
        .selectExpr(
            f"explode(sequence(start_date, end_date)) AS {date_col}", "1 AS listed"
        )
        .distinct()
    )
    return df.join(F.broadcast(holiday_dates), date_col, "left").selectExpr(
        "* EXCEPT (listed)", "coalesce(listed, 0) AS is_holiday"
    )


def shop_calendar(
    sales: DataFrame, holidays: DataFrame, days_ahead: int = 0
) -> DataFrame:
    """Build calendar features for every date from the first sale to ``days_ahead`` days after the last.

    The shop is considered open on days with a sale; ``is_open`` is null for future dates.
    """
    end_date_expr = (
        f"coalesce(date_sub(next_sale_day, 1), date_add(sale_day, {days_ahead}))"
    )
    days = _sale_days(sales).selectExpr(
        "*", f"explode(sequence(sale_day, {end_date_expr})) AS calendar_date"
    )
    indexed_days = days.selectExpr(
        "calendar_date",
        "datediff(calendar_date, first_sale_day) AS time_idx",
        "CASE WHEN calendar_date = sale_day THEN 1 WHEN next_sale_day IS NOT NULL THEN 0 END AS is_open",
    )
    return _with_date_features(indexed_days, holidays)


def expected_calendar(
    past_days: DataFrame, holidays: DataFrame, days_ahead: int
) -> DataFrame:
    """Extend a calendar (``calendar_date``, ``time_idx``, ``is_open``) by ``days_ahead`` days and add date features.

    A future date is considered open if at least half of the past days with the same weekday and holiday flag were.
    """
    extra_days_expr = f"IF(time_idx = max(time_idx) OVER (), {days_ahead}, 0)"
    days = (
        past_days.selectExpr("*", f"{extra_days_expr} AS more_days")
        .selectExpr("*", "explode(sequence(0, more_days)) AS ahead")
        .selectExpr(
            "date_add(calendar_date, ahead) AS calendar_date",
            "time_idx + ahead AS time_idx",
            "IF(ahead = 0, is_open, NULL) AS is_open",
        )
    )
    open_rate = "avg(is_open) OVER (PARTITION BY day_of_week, is_holiday)"
    weekday_open_rate = "avg(is_open) OVER (PARTITION BY day_of_week)"
    is_open_expr = (
        f"coalesce(is_open, int(coalesce({open_rate}, {weekday_open_rate}, 1) >= 0.5))"
    )
    return _with_date_features(days, holidays).withColumn(
        "is_open", F.expr(is_open_expr)
    )


def days_without_sales(sales: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return every date in a gap between sale days, with the start and length of that gap."""
    closed_days = (
        _sale_days(sales)
        .selectExpr(
            "date_add(sale_day, 1) AS run_start",
            "datediff(next_sale_day, sale_day) - 1 AS run_days",
        )
        .filter("run_days > 0")
        .selectExpr(
            "*",
            "explode(sequence(run_start, date_add(run_start, run_days - 1))) AS closed_date",
        )
    )
    return with_holiday_flag(closed_days, "closed_date", holidays).selectExpr(
        "closed_date",
        f"{day_name('closed_date')} AS day_of_week",
        "is_holiday",
        "run_start",
        "run_days",
    )


def calendar_lift(
    product_days: DataFrame, group_col: str, holidays: DataFrame
) -> DataFrame:
    """Compute mean demand per ``group_col`` and calendar feature value, and its ``lift`` over the group mean."""
    daily_totals = product_days.groupBy(group_col, "invoice_date").agg(
        *exprs("count(*) AS product_days", "sum(quantity) AS units")
    )
    unpivot_expr = f"""stack(4,
        'day_of_week', {day_name("invoice_date")},
        'month', {month_name("invoice_date")},
        'is_holiday', string(is_holiday),
        'weeks_to_break', string(least({days_to_break("invoice_date")}, {COUNTDOWN_DAYS}) DIV 7)
    ) AS (feature, feature_value)"""
    group_window = f"OVER (PARTITION BY {group_col}, feature)"
    return (
        with_holiday_flag(daily_totals, "invoice_date", holidays)
        .selectExpr("*", unpivot_expr)
        .groupBy(group_col, "feature", "feature_value")
        .agg(*exprs("sum(product_days) AS product_days", "sum(units) AS units"))
        .selectExpr(
            "*",
            "units / product_days AS mean_units",
            f"try_divide(units / product_days, sum(units) {group_window} / sum(product_days) {group_window}) AS lift",
        )
    )


def _with_date_features(days: DataFrame, holidays: DataFrame) -> DataFrame:
    return with_holiday_flag(days, "calendar_date", holidays).selectExpr(
        "calendar_date",
        "time_idx",
        f"{day_name('calendar_date')} AS day_of_week",
        f"{month_name('calendar_date')} AS month",
        "is_open",
        "is_holiday",
        f"{days_to_break('calendar_date')} AS days_to_christmas_break",
        f"{countdown_fraction(days_to_break('calendar_date'))} AS christmas_break_countdown_90",
    )


def _sale_days(sales: DataFrame) -> DataFrame:
    return (
        sales.selectExpr("invoice_date AS sale_day")
        .distinct()
        .selectExpr(
            "sale_day",
            "first(sale_day) OVER (ORDER BY sale_day) AS first_sale_day",
            "lead(sale_day) OVER (ORDER BY sale_day) AS next_sale_day",
        )
    )
