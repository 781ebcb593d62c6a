"""Running totals and exact quantiles over groups of any size.

A plain window function would sort each group in a single task. Instead, rows are range-partitioned by sort key,
each partition is summed independently, and the partition subtotals provide the offsets for later partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.functions.sql import exprs
from shelfcast.sources.workspace import checkpoint

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def with_range_ids(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Range-partition the rows roughly evenly and add a ``range_id`` that increases with ``order_cols``.

    Partition boundaries are sampled, so the result is checkpointed to keep the IDs consistent across
    downstream reads and task retries.
    """
    return checkpoint(
        df.repartitionByRange(*order_cols).selectExpr(
            "*", "spark_partition_id() AS range_id"
        )
    )


def with_running_total(
    df: DataFrame, value_expr: str, order_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``total_before``, the sum of ``value_expr`` over a group's preceding rows, and ``group_total``.

    ``order_cols`` are sorted ascending and should uniquely identify a row within its group.
    """
    partitioned = with_range_ids(df, [*by, *order_cols]).selectExpr(
        "* EXCEPT (range_id)", f"struct({', '.join([*by, 'range_id'])}) AS stretch"
    )
    partition_clause = (
        f"PARTITION BY {', '.join(f'stretch.{name}' for name in by)}" if by else ""
    )
    offsets = (
        partitioned.groupBy("stretch")
        .agg(*exprs(f"sum({value_expr}) AS amount"))
        .selectExpr(
            "stretch",
            f"coalesce(sum(amount) OVER ({partition_clause} ORDER BY stretch.range_id {_PRECEDING_ROWS_FRAME}), 0) AS carried",
            f"sum(amount) OVER ({partition_clause}) AS group_total",
        )
    )
    local_total_expr = f"sum({value_expr}) OVER (PARTITION BY stretch ORDER BY {', '.join(order_cols)} {_PRECEDING_ROWS_FRAME})"
    return partitioned.join(offsets, "stretch").selectExpr(
        "* EXCEPT (stretch, carried)",
        f"carried + coalesce({local_total_expr}, 0) AS total_before",
    )


def exact_quantile_expr(value_expr: str, level: float) -> str:
    """Build a SQL aggregate expression for an exact, linearly interpolated quantile.

    Evaluate it on a table of distinct values after applying ``with_running_total`` to their counts.
    """
    position_expr = f"{level}D * (group_total - 1)"
    lower_expr = (
        f"max({value_expr}) FILTER (WHERE total_before <= floor({position_expr}))"
    )
    upper_expr = (
        f"max({value_expr}) FILTER (WHERE total_before <= ceil({position_expr}))"
    )
    return f"({lower_expr} + max({position_expr} - floor({position_expr})) * ({upper_expr} - {lower_expr}))"
