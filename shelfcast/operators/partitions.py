"""Scale scan and shuffle partition counts with the row count to keep per-task memory bounded."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

# Target number of order lines per aggregation task.
LINES_PER_TASK = 400_000
# Target number of order lines per scan task feeding a shuffle.
SCANNED_LINES_PER_TASK = 1_000_000

SCAN_TASKS_SETTING = "spark.sql.files.minPartitionNum"


def choose_partition_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the session's shuffle partition count, increased if partitions would exceed ``rows_per_task``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_task)
    )


def repartition_lines(lines: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition order lines before a high-cardinality aggregation with nearly one group per line.

    Otherwise, Spark's map-side partial aggregation would hold all of a scan task's lines while combining very few.
    Run the aggregation inside ``bounded_scan`` to limit the size of the map tasks as well.
    """
    return lines.repartition(
        choose_partition_count(lines.sparkSession, lines.count(), LINES_PER_TASK), *keys
    )


@contextmanager
def bounded_scan(lines: DataFrame) -> Iterator[None]:
    """Scale file scan parallelism to the row count of ``lines`` for actions run in this context.

    When a shuffle has many partitions, each map task buffers all its output in memory, where rows are much larger
    than in Parquet. File splitting depends on a session setting, which is raised temporarily if needed.
    Row groups are never split.
    """
    spark = lines.sparkSession
    original_setting = spark.conf.get(SCAN_TASKS_SETTING, None)
    default_parallelism = (
        spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
        or spark.sparkContext.defaultParallelism
    )
    required_partitions = -(-lines.count() // SCANNED_LINES_PER_TASK)
    if required_partitions <= int(original_setting or default_parallelism):
        yield
        return
    spark.conf.set(SCAN_TASKS_SETTING, required_partitions)
    try:
        yield
    finally:
        if original_setting is None:
            spark.conf.unset(SCAN_TASKS_SETTING)
        else:
            spark.conf.set(SCAN_TASKS_SETTING, original_setting)
