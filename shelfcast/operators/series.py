"""Build dense daily time series per product.

Most product-days have no sales, so only sale days are shuffled and sorted. Each represents a run: the sale
day and the zero-demand days up to the next sale. Runs are expanded to dense rows or arrays in the last step.
"""

from pyspark.sql import DataFrame

from shelfcast.defaults import START_GRACE_DAYS
from shelfcast.functions.sql import exprs
from shelfcast.operators.demand import DateSpan
from shelfcast.operators.partitions import choose_partition_count

# Approximate number of product-days that a task can sort without spilling to disk.
SORTED_DAYS_PER_TASK = 2_000_000

SERIES_WINDOW = "PARTITION BY stock_code ORDER BY sale_idx"
CUMULATIVE_WINDOW = f"{SERIES_WINDOW} ROWS UNBOUNDED PRECEDING"
FULL_SERIES_WINDOW = (
    f"{SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)


def repartition_by_product(df: DataFrame) -> DataFrame:
    """Repartition by product before a step that explodes the rows.

    Adaptive query execution (AQE) would coalesce the partitions because the input is small, so the
    session's shuffle partition count is passed explicitly when it is set.
    """
    num_partitions = df.sparkSession.conf.get("spark.sql.shuffle.partitions", None)
    return (
        df.repartition(int(num_partitions), "stock_code")
        if num_partitions
        else df.repartition("stock_code")
    )


def repartition_by_date(runs: DataFrame, span: DateSpan) -> DataFrame:
    """Repartition runs so that the expanded partitions are ordered by date and product.

    Runs are split at date block boundaries, with one block per partition. With more partitions than days,
    each block is one day and is split further by product. The partition count scales with the product-days.
    """
    (product_days,) = runs.selectExpr("coalesce(sum(to_idx - from_idx + 1), 0)").first()
    num_partitions = choose_partition_count(
        runs.sparkSession, product_days, SORTED_DAYS_PER_TASK
    )
    block_days = -(-(span.last_idx + 1) // num_partitions)
    blocks_expr = (
        f"sequence(int(from_idx DIV {block_days}), int(to_idx DIV {block_days}))"
    )
    split_runs = runs.selectExpr("*", f"explode({blocks_expr}) AS block").selectExpr(
        "* EXCEPT (from_idx, to_idx)",
        f"greatest(from_idx, block * {block_days}) AS from_idx",
        f"least(to_idx, block * {block_days} + {block_days - 1}) AS to_idx",
    )
    if block_days > 1:
        return split_runs.repartitionById(
            span.last_idx // block_days + 1, "block"
        ).drop("block")
    return split_runs.repartitionByRange(num_partitions, "block", "stock_code").drop(
        "block"
    )


def join_products(df: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """Join a table with one row per product to the product-partitioned ``df`` without reshuffling ``df``.

    Uses a sort-merge join hint because Spark can't estimate the size of an expanded series and might broadcast it.
    """
    return df.join(products.hint("merge"), "stock_code", how)


def compute_series_starts(
    sales: DataFrame, span: DateSpan, grace_days: int = START_GRACE_DAYS
) -> DataFrame:
    """Return each product's ``start_idx``: its first sale day, or 0 if that is within the grace period."""
    first_sale_expr = span.index_of("min(invoice_date)")
    return sales.groupBy("stock_code").agg(
        *exprs(f"{_start_idx_expr(first_sale_expr, grace_days)} AS start_idx")
    )


def build_sale_runs(
    daily: DataFrame, span: DateSpan, grace_days: int = START_GRACE_DAYS
) -> DataFrame:
    """Add each sale day's ``sale_idx`` and the inclusive range of its run, ``from_idx`` to ``to_idx``."""
    is_first_sale = f"lag(sale_idx) OVER ({SERIES_WINDOW}) IS NULL"
    indexed = daily.selectExpr(
        "* EXCEPT (invoice_date)", f"{span.index_of('invoice_date')} AS sale_idx"
    )
    return repartition_by_product(indexed).selectExpr(
        "*",
        f"IF({is_first_sale}, {_start_idx_expr('sale_idx', grace_days)}, sale_idx) AS from_idx",
        f"lead(sale_idx, 1, {span.last_idx + 1}) OVER ({SERIES_WINDOW}) - 1 AS to_idx",
    )


def expand_runs(runs: DataFrame, span: DateSpan) -> DataFrame:
    """Explode runs to one row per product and day, with ``time_idx``, ``invoice_date`` and zero-filled ``quantity``."""
    return runs.selectExpr(
        "*", "explode(sequence(from_idx, to_idx)) AS time_idx"
    ).selectExpr(
        "* EXCEPT (quantity, from_idx, to_idx)",
        f"{span.date_at('time_idx')} AS invoice_date",
        "IF(time_idx = sale_idx, quantity, 0) AS quantity",
    )


def build_demand_arrays(
    sales: DataFrame,
    span: DateSpan,
    lookback_days: int | None = None,
    grace_days: int = START_GRACE_DAYS,
) -> DataFrame:
    """Return one row per product with a ``demand`` array of daily units from ``start_idx`` to the end of the span.

    ``lookback_days`` limits the array to the most recent days. Older sales then only indicate that the
    product existed, and are aggregated to one row before the shuffle.

    Sales are pivoted to one row per product and week, with a column per day, to avoid shuffling a stock code per day.
    """
    min_idx = 0 if lookback_days is None else max(0, span.last_idx + 1 - lookback_days)
    sale_idx = span.index_of("invoice_date")
    idx = f"IF({sale_idx} < {min_idx}, {min_idx - 1}, {sale_idx})"
    weekly = (
        sales.selectExpr(
            "stock_code",
            "quantity",
            f"int(floor({idx} / 7)) AS week",
            f"pmod({idx}, 7) AS day",
        )
        .groupBy("stock_code", "week")
        .agg(
            *exprs(
                *(
                    f"sum(coalesce(quantity, 0)) FILTER (WHERE day = {day}) AS day_{day}"
                    for day in range(7)
                )
            )
        )
    )
    daily = (
        repartition_by_product(weekly)
        .selectExpr(
            "stock_code",
            "week",
            f"posexplode(array({', '.join(weekly.columns[2:])})) AS (day, units)",
        )
        # Keep sales with a null date, since they still indicate that the product exists.
        .filter("units IS NOT NULL OR week IS NULL")
        .selectExpr(
            "stock_code", "7 * week + day AS idx", "coalesce(units, 0) AS units"
        )
    )
    sparse_series = daily.groupBy("stock_code").agg(
        *exprs(
            f"greatest({_start_idx_expr('min(idx)', grace_days)}, {min_idx}) AS start_idx",
            f"sort_array(collect_list(IF(idx >= {min_idx}, struct(idx, units), NULL))) AS sold",
        )
    )
    gap_zeros = (
        "array_repeat(0L, sale.idx - coalesce(get(sold, i - 1).idx + 1, start_idx))"
    )
    tail_zeros = f"array_repeat(0L, {span.last_idx} - coalesce(try_element_at(sold, -1).idx, start_idx - 1))"
    return sparse_series.selectExpr(
        "stock_code",
        "start_idx",
        f"concat(flatten(transform(sold, (sale, i) -> concat({gap_zeros}, array(sale.units)))), {tail_zeros}) AS demand",
    )


def slice_days_expr(
    first_idx: str | int, length: str | int, array_expr: str = "demand"
) -> str:
    """Return a SQL expression that slices ``length`` days from a series array, starting at time index ``first_idx``."""
    return f"slice({array_expr}, {first_idx} - start_idx + 1, {length})"


def build_cumulative_arrays(runs: DataFrame) -> DataFrame:
    """Return one row per product with arrays of the cumulative demand and the last sale before each day.

    Position ``i`` is day ``start_idx + i``, up to the day after the last. ``units_before`` is the exclusive prefix
    sum of demand, so any rolling sum is one subtraction; ``sale_before`` is the most recent prior sale day.
    """
    product_runs = (
        runs.selectExpr("*", f"sum(quantity) OVER ({CUMULATIVE_WINDOW}) AS units")
        .groupBy("stock_code")
        .agg(
            *exprs(
                "min(from_idx) AS start_idx",
                "sort_array(collect_list(struct(sale_idx, to_idx - sale_idx + 1 AS days, units))) AS runs",
            )
        )
    )

    def forward_fill_expr(field: str, initial_value: str) -> str:
        padding = f"array_repeat({initial_value}, runs[0].sale_idx - start_idx + 1)"
        return f"concat({padding}, flatten(transform(runs, run -> array_repeat(run.{field}, run.days))))"

    return product_runs.selectExpr(
        "stock_code",
        "start_idx",
        f"{forward_fill_expr('units', '0L')} AS units_before",
        f"{forward_fill_expr('sale_idx', 'int(NULL)')} AS sale_before",
    )


def _start_idx_expr(first_sale_expr: str, grace_days: int) -> str:
    return f"IF({first_sale_expr} <= {grace_days}, 0, {first_sale_expr})"
