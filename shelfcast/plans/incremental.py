"""Tables that are updated incrementally, one delivery (a named input batch) at a time.

Tables are partitioned by day or by product bucket. Merges never read historical order lines, and only read and
rewrite the partitions that the delivery can affect. Merges are idempotent: a delivery that was already applied
is skipped, so the caller can safely retry after a failure.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.sql import literal
from shelfcast.operators import merges
from shelfcast.operators.descriptions import text_votes, top_descriptions_by_units
from shelfcast.operators.scoring import (
    FORECAST_DATE_EXPR,
    IS_VALID_EXPR,
    QUANTILE_LEVELS,
)
from shelfcast.plans.parallel import run_concurrently
from shelfcast.sources.store import (
    PRODUCT_BUCKETS,
    Table,
    partition_by_day,
    partition_by_product_bucket,
)
from shelfcast.sources.tables import SCHEMAS
from shelfcast.sources.workspace import checkpoint

_MEAN_PRICE_EXPR = "try_divide(price_sum, price_count) AS price"


class DailySales:
    """Sales totals per day and product. Late-arriving lines always count towards their invoice date."""

    SCHEMA = (
        "invoice_date date, stock_code string, quantity bigint, line_count bigint, price_sum double,"
        " price_count bigint, late_lines bigint, was_stored boolean, delivery string"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(
            spark,
            f"{folder}/daily_totals",
            self.SCHEMA,
            merges.DAY_KEY,
            partition_by_day("invoice_date"),
        )

    def merge(self, delivery_id: str, sales: DataFrame) -> None:
        if self.table.has_delivery(delivery_id):
            return
        totals = checkpoint(merges.daily_totals(sales))
        existing = self.table.read_partitions(self.table.partitions_of(totals))
        upserts = merges.compute_daily_total_upserts(existing, totals).selectExpr(
            "*", f"{literal(delivery_id)} AS delivery"
        )
        self.table.apply(delivery_id, upserts)

    def read(self) -> DataFrame:
        """Return the current totals with their mean ``price`` and the ``delivery`` that last modified each row."""
        return self.table.read_or_empty().selectExpr(
            "* EXCEPT (price_sum, price_count)", _MEAN_PRICE_EXPR
        )

    def read_changes(self, last_delivery_id: str) -> DataFrame:
        """Return the current totals with their change type in the last delivery: 'kept', 'inserted' or 'updated'."""
        change_type = "IF(was_stored, 'updated', 'inserted')"
        return self.read().selectExpr(
            "*",
            f"IF(delivery = {literal(last_delivery_id)}, {change_type}, 'kept') AS change",
        )


class DenseSeries:
    """One row per product and day, from its first sale to the latest sale date, with forward-filled prices."""

    SCHEMA = (
        "stock_code string, invoice_date date, quantity bigint,"
        " price_date date, price_count bigint, price_sum double, change string"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.table = Table(
            spark,
            f"{folder}/dense_series",
            self.SCHEMA,
            merges.DAY_KEY,
            partition_by_day("invoice_date"),
        )

    def merge(self, delivery_id: str, sales: DataFrame) -> None:
        if self.table.has_delivery(delivery_id):
            return
        totals = checkpoint(merges.daily_totals(sales))
        existing_days = self.table.partitions()
        days = self.table.partitions_of(totals) + existing_days[-1:]
        existing = self.table.read_partitions(
            [day for day in existing_days if day >= min(days)]
        )
        upserts = (
            merges.compute_series_upserts(
                existing, totals, date.fromisoformat(max(days))
            )
            if days
            else existing
        )
        self.table.apply(delivery_id, upserts)

    def read(self) -> DataFrame:
        return self._present(self.table.read_or_empty()).drop("change")

    def changed_by(self, delivery_id: str) -> DataFrame:
        """Return the rows that a delivery inserted or updated, with their values after that merge."""
        return self._present(self.table.delivered(delivery_id))

    @staticmethod
    def _present(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "stock_code",
            "invoice_date",
            "quantity",
            _MEAN_PRICE_EXPR,
            "price_date",
            "change",
        )


class ProductList:
    """Each product's best-selling description (``winners``) and the units sold per description (``votes``)."""

    VOTES_SCHEMA = "stock_code string, clean string, units bigint"
    WINNERS_SCHEMA = (
        "stock_code string, clean string, previous_clean string, delivery string"
    )

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = PRODUCT_BUCKETS
    ):
        partitioning = partition_by_product_bucket(buckets)
        self.votes = Table(
            spark,
            f"{folder}/text_votes",
            self.VOTES_SCHEMA,
            ["stock_code", "clean"],
            partitioning,
        )
        self.winners = Table(
            spark,
            f"{folder}/product_list",
            self.WINNERS_SCHEMA,
            ["stock_code"],
            partitioning,
        )

    def merge(self, delivery_id: str, sales: DataFrame) -> None:
        """Upsert into both tables. Votes are written first, so a retry recovers from a failure between the writes."""
        if self.winners.has_delivery(delivery_id):
            return
        new_votes = checkpoint(text_votes(sales))
        buckets = self.votes.partitions_of(new_votes)
        self.votes.apply(
            delivery_id,
            merges.compute_vote_upserts(self.votes.read_partitions(buckets), new_votes),
        )
        affected = self.votes.read_partitions(buckets).join(
            new_votes, "stock_code", "left_semi"
        )
        upserts = merges.compute_description_upserts(
            self.winners.read_partitions(buckets), top_descriptions_by_units(affected)
        )
        self.winners.apply(
            delivery_id, upserts.selectExpr("*", f"{literal(delivery_id)} AS delivery")
        )

    def read_changes(self, last_delivery_id: str) -> DataFrame:
        """Return each description before and after the last delivery. Rows not marked 'kept' need a new embedding."""
        is_changed = f"delivery = {literal(last_delivery_id)}"
        return self.winners.read_or_empty().selectExpr(
            "stock_code",
            "clean",
            f"IF({is_changed}, previous_clean, clean) AS previous_clean",
            f"IF({is_changed}, IF(previous_clean IS NULL, 'inserted', 'updated'), 'kept') AS change",
        )


class CurrentForecast:
    """The latest valid forecast per run, product and day. Invalid rows are written to ``quarantine``."""

    SCHEMA = (
        "run_name string, stock_code string, forecast_date date, cutoff_date date, "
        + "".join(f"{name} double, " for name in QUANTILE_LEVELS)
        + "issued array<struct<cutoff_date: date, p90: double>>"
    )

    def __init__(self, spark: SparkSession, folder: str):
        partitioning = partition_by_day("forecast_date")
        self.table = Table(
            spark,
            f"{folder}/current_forecast",
            self.SCHEMA,
            merges.FORECAST_KEY,
            partitioning,
        )
        self.quarantine = Table(spark, f"{folder}/quarantine", SCHEMAS["forecast_log"])

    def merge(self, delivery_id: str, forecasts: DataFrame) -> None:
        """Merge forecast log rows that share one cutoff date."""
        run_concurrently(
            forecasts.sparkSession,
            lambda: self._merge_usable(delivery_id, forecasts.filter(IS_VALID_EXPR)),
            lambda: self.quarantine.apply(
                delivery_id, forecasts.filter(f"NOT {IS_VALID_EXPR}")
            ),
        )

    def merge_log(self, forecast_log: DataFrame) -> None:
        """Merge a forecast log as one delivery per cutoff, using the cutoff date as the delivery ID."""
        (cutoffs,) = forecast_log.selectExpr(
            "sort_array(collect_set(cutoff_date))"
        ).first()
        for cutoff in cutoffs:
            self.merge(
                cutoff.isoformat(),
                forecast_log.filter(f"cutoff_date = {literal(cutoff)}"),
            )

    def read(self) -> DataFrame:
        return self.table.read_or_empty().selectExpr(
            "* EXCEPT (issued)",
            "size(issued) AS versions",
            "get(issued, 1).p90 AS previous_p90",
        )

    def _merge_usable(self, delivery_id: str, forecasts: DataFrame) -> None:
        days = self.table.partitions_of(
            forecasts.selectExpr(f"{FORECAST_DATE_EXPR} AS forecast_date")
        )
        existing = self.table.read_partitions(days)
        self.table.apply(
            delivery_id, merges.compute_forecast_upserts(existing, forecasts)
        )
