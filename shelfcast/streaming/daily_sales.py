"""Streaming job that incrementally updates daily sales totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.demand import extract_sales
from shelfcast.plans.incremental import DailySales
from shelfcast.streaming.runner import start_foreach_batch


class DailySalesStream:
    """Merges each micro-batch into the stored daily totals.

    A streaming aggregation without a watermark would keep every (product, date) key in its state
    store forever. Instead, the table holds the state, and each batch reads only the affected dates.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.out_dir = out_dir
        self.daily = DailySales(spark, out_dir)

    def start(
        self, lines_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        sales_df = extract_sales(lines_df).select(
            "invoice_date", "stock_code", "quantity", "price", "received_ts"
        )
        return start_foreach_batch(
            sales_df, self.daily.merge, self.out_dir, trigger_interval
        )

    def read(self) -> DataFrame:
        return self.daily.read().select(
            "invoice_date",
            "stock_code",
            "quantity",
            "line_count",
            "price",
            "late_lines",
        )
