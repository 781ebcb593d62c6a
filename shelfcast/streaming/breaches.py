"""Alerts for days on which a product sells more than its P90 forecast."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.numeric import is_finite
from shelfcast.functions.sql import exprs, is_in, literal
from shelfcast.operators.demand import sale_span, extract_sales
from shelfcast.operators.scoring import FORECAST_DATE_EXPR
from shelfcast.sources.store import Table, partition_by_day
from shelfcast.sources.workspace import checkpoint
from shelfcast.streaming.runner import start_upserts

_ALERT_KEY = ["run_name", "stock_code", "invoice_date"]


class BreachStream:
    """Maintains one alert per run, product and day by comparing sales with a static forecast log.

    Running totals are kept only for the log's date range. They never decrease, so further sales can
    update an alert but never retract it.
    """

    SCHEMA = (
        "run_name string, stock_code string, invoice_date date, cutoff_date date,"
        " p90 double, quantity bigint, shortfall double"
    )

    def __init__(self, log_df: DataFrame, out_dir: str):
        self.forecasts = log_df.filter(is_finite("p90")).selectExpr(
            "*", f"{FORECAST_DATE_EXPR} AS invoice_date"
        )
        self.out_dir = out_dir
        self.alerts = Table(
            log_df.sparkSession,
            f"{out_dir}/p90_alerts",
            self.SCHEMA,
            _ALERT_KEY,
            partition_by_day("invoice_date"),
        )

    def start(
        self, lines_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        forecast_dates_df = checkpoint(
            self.forecasts.select("cutoff_date", "invoice_date").distinct()
        )
        date_range = sale_span(forecast_dates_df)
        totals_df = (
            extract_sales(lines_df)
            .filter(
                f"invoice_date BETWEEN {literal(date_range.start)} AND {literal(date_range.end)}"
            )
            .groupBy("stock_code", "invoice_date")
            .agg(*exprs("sum(quantity) AS quantity"))
        )
        return start_upserts(
            totals_df,
            self.alerts,
            self.out_dir,
            trigger_interval,
            prepare=partial(self._breaches, forecast_dates_df),
        )

    def read(self) -> DataFrame:
        return self.alerts.read_or_empty()

    def _breaches(
        self, forecast_dates_df: DataFrame, totals_df: DataFrame
    ) -> DataFrame:
        """Return the updated totals that exceed the P90 of the forecast with the latest cutoff.

        Only cutoffs with forecasts for the batch's dates are read from the log.
        """
        affected_dates_df = forecast_dates_df.join(
            totals_df.select("invoice_date").distinct(), "invoice_date"
        )
        cutoffs, dates = affected_dates_df.selectExpr(
            "collect_set(cutoff_date)", "collect_set(invoice_date)"
        ).first()
        forecasts_df = self.forecasts.filter(is_in("cutoff_date", cutoffs)).filter(
            is_in("invoice_date", dates)
        )
        return (
            totals_df.join(forecasts_df, ["stock_code", "invoice_date"])
            .groupBy(*_ALERT_KEY)
            .agg(
                *exprs(
                    "max(cutoff_date) AS cutoff_date",
                    "max_by(p90, cutoff_date) AS p90",
                    "max(quantity) AS quantity",
                )
            )
            .filter("quantity > p90")
            .selectExpr("*", "quantity - p90 AS shortfall")
        )
