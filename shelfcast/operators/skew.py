"""Join per-group aggregates back to their rows when the group keys are skewed.

A window function or a plain join would send all rows of a hot key to one task. AQE skew join handling doesn't
help either: it can't split a join that directly follows an aggregation on the same key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row count above which a group's key is treated as a hot key.
HOT_GROUP_ROWS = 1_000_000
# Maximum number of hot keys to broadcast, largest first. Any key beyond the limit has under 1/100,000 of all rows.
MAX_HOT_KEYS = 100_000


def skew_join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join a ``summary`` that has one row per group, with the group's row count in ``group_rows``.

    The few hot keys are matched by a broadcast join. Their rows are then salted with a hash of the
    ``spread_by`` columns so that they don't skew the shuffle join that matches the remaining keys.
    """
    keys = list(keys)
    struct_expr = f"struct({', '.join(name for name in summary.columns if name not in (*keys, 'group_rows'))})"
    hot_keys = (
        summary.filter(f"group_rows > {HOT_GROUP_ROWS}")
        .orderBy(F.desc("group_rows"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    hot_summary = hot_keys.selectExpr(*keys, f"{struct_expr} AS if_hot")
    # This salt is always 0. It can't be a literal because Catalyst would remove it from the join keys.
    salted_summary = summary.selectExpr(
        *keys, f"{struct_expr} AS otherwise", "bigint(group_rows < 0) AS salt"
    )
    return (
        df.join(F.broadcast(hot_summary), keys, "left")
        .selectExpr(
            "*", f"IF(if_hot IS NULL, 0, xxhash64({', '.join(spread_by)})) AS salt"
        )
        .join(salted_summary, [*keys, "salt"], "left")
        .selectExpr(*df.columns, "coalesce(if_hot, otherwise) AS summary")
        .select(*df.columns, "summary.*")
    )
