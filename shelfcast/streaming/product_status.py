"""Streaming job that tracks which products are eligible for forecasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.defaults import DORMANT_AFTER_DAYS, MIN_AGE_DAYS, MIN_SALE_DAYS
from shelfcast.functions.sql import exprs
from shelfcast.operators.demand import extract_sales
from shelfcast.sources.store import PRODUCT_BUCKETS, Table, partition_by_product_bucket
from shelfcast.streaming.runner import start_upserts


class ProductStatusStream:
    """Keeps each product's sale dates and latest price in the state store, and upserts a summary to a table.

    State per product is bounded by the number of calendar days. Status also depends on the latest sale across
    all products, so it is computed at read time; a product can become dormant without its row being updated.
    """

    SCHEMA = "stock_code string, first_sale date, last_sale date, sale_days bigint, twentieth_day date, last_price double"

    def __init__(
        self, spark: SparkSession, out_dir: str, buckets: int = PRODUCT_BUCKETS
    ):
        self.out_dir = out_dir
        partitioning = partition_by_product_bucket(buckets)
        self.products = Table(
            spark,
            f"{out_dir}/product_history",
            self.SCHEMA,
            ["stock_code"],
            partitioning,
        )

    def start(
        self, lines_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        state_df = (
            extract_sales(lines_df)
            .groupBy("stock_code")
            .agg(
                *exprs(
                    "sort_array(collect_set(invoice_date)) AS days",
                    "max(IF(price IS NULL, NULL, struct(invoice_ts, price))) AS latest",
                )
            )
        )
        summary_df = state_df.selectExpr(
            "stock_code",
            "days[0] AS first_sale",
            "element_at(days, -1) AS last_sale",
            "bigint(size(days)) AS sale_days",
            "get(days, 19) AS twentieth_day",
            "latest.price AS last_price",
        )
        return start_upserts(summary_df, self.products, self.out_dir, trigger_interval)

    def read(
        self,
        min_sale_days: int = MIN_SALE_DAYS,
        min_age_days: int = MIN_AGE_DAYS,
        dormant_after_days: int = DORMANT_AFTER_DAYS,
    ) -> DataFrame:
        """Return each product's summary and ``status``: 'dormant', 'rare', 'new' or 'ready'."""
        products_df = self.products.read_or_empty()
        return products_df.withColumn(
            "last_day", products_df.selectExpr("max(last_sale)").scalar()
        ).selectExpr(
            "* EXCEPT (last_day)",
            f"""CASE
                WHEN datediff(last_day, last_sale) > {dormant_after_days} THEN 'dormant'
                WHEN sale_days < {min_sale_days} THEN 'rare'
                WHEN datediff(last_day, first_sale) < {min_age_days} THEN 'new'
                ELSE 'ready'
            END AS status""",
        )
