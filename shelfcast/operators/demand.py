"""Aggregate order lines into daily demand per product."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from shelfcast.defaults import MAX_ORDER_QUANTITY
from shelfcast.functions.numeric import finite_or_null
from shelfcast.functions.sql import exprs, literal
from shelfcast.sources.workspace import checkpoint


@dataclass(frozen=True)
class DateSpan:
    """Inclusive date range from the first to the last sale. ``time_idx`` is the zero-based day offset."""

    start: date
    end: date

    @property
    def last_idx(self) -> int:
        return (self.end - self.start).days

    def index_of(self, date_expr: str) -> str:
        """Convert a SQL date expression to a time index expression."""
        return f"datediff({date_expr}, {literal(self.start)})"

    def date_at(self, time_idx: str) -> str:
        """Convert a SQL time index expression to a date expression."""
        return f"date_add({literal(self.start)}, {time_idx})"


def sale_span(df: DataFrame) -> DateSpan:
    """Collect the range of ``invoice_date``. Empty input has no series, so it gets a placeholder date."""
    start, end = df.selectExpr("min(invoice_date)", "max(invoice_date)").first()
    placeholder_date = date(1970, 1, 1)
    return DateSpan(start or placeholder_date, end or placeholder_date)


def extract_sales(
    lines: DataFrame, max_quantity: int = MAX_ORDER_QUANTITY
) -> DataFrame:
    """Return the lines fulfilled from stock, with an upper-case code, a finite or null price, and an invoice date."""
    return lines.filter(f"quantity BETWEEN 1 AND {max_quantity}").selectExpr(
        "* EXCEPT (stock_code, price)",
        "upper(stock_code) AS stock_code",
        f"{finite_or_null('price')} AS price",
        "CAST(invoice_ts AS DATE) AS invoice_date",
    )


def first_and_last_sales(sales: DataFrame) -> DataFrame:
    """Return each product's first and last sale date, so one scan yields both the span and the series start dates."""
    date_bounds = sales.groupBy("stock_code").agg(
        *exprs("array(min(invoice_date), max(invoice_date)) AS ends")
    )
    return checkpoint(
        date_bounds.selectExpr("stock_code", "explode(ends) AS invoice_date")
    )


def daily_demand(sales: DataFrame) -> DataFrame:
    """Compute total units and the unweighted mean price per product and sale day."""
    return sales.groupBy("stock_code", "invoice_date").agg(
        *exprs("sum(quantity) AS quantity", "avg(price) AS price")
    )
