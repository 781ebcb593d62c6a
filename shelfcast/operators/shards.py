"""Distributed linear algebra over a DataFrame: each task reduces its rows to a vector, and Spark sums the vectors."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, IntegerType, StructType

Batches = Iterator[pa.RecordBatch]
Kernel = Callable[[Batches], np.ndarray]

# Approximate number of partial sums combined per task or on the driver. More require extra tree aggregation stages.
FAN_IN = 32
# Batch size for operations that widen their rows.
SLICE_ROWS = 512
_PARTIAL_SUM = StructType().add("task", IntegerType()).add("numbers", BinaryType())


class Shards:
    """Runs data-parallel aggregations over a DataFrame, with one shard per partition."""

    def __init__(self, rows: DataFrame, fan_in: int = FAN_IN):
        self.rows = rows
        self.count = rows.rdd.getNumPartitions()
        self._fan_in = fan_in

    def sum(self, kernel: Kernel) -> np.ndarray:
        """Sum ``kernel`` over all shards. It must return a fixed-size 1-D vector, all zeros for empty input."""
        total = tree_sum(
            self.rows.mapInArrow(_wrap_kernel(kernel), _PARTIAL_SUM),
            self.count,
            self._fan_in,
        )
        return kernel(iter(())) if total is None else total


def sum_within_partitions(partial_sums: DataFrame) -> DataFrame:
    """Reduce partial sums to one (``task``, ``numbers``) row per non-empty partition, without a shuffle."""
    return partial_sums.mapInArrow(_wrap_kernel(_sum_partials), _PARTIAL_SUM)


def tree_sum(
    partial_sums: DataFrame, num_partials: int, fan_in: int = FAN_IN
) -> np.ndarray | None:
    """Tree-aggregate about ``num_partials`` rows of ``task`` and ``numbers`` (a serialised vector); None if empty."""
    while num_partials > fan_in:
        num_partials = -(-num_partials // fan_in)
        partial_sums = sum_within_partitions(
            partial_sums.repartition(num_partials, "task")
        )
    vectors = [np.frombuffer(row.numbers) for row in sorted(partial_sums.collect())]
    return np.sum(vectors, axis=0) if vectors else None


@contextmanager
def cached_shards(rows: DataFrame) -> Iterator[Shards]:
    """Yield persisted shards for repeated passes. Lineage is kept, so a lost executor's partitions are recomputed."""
    rows.persist()
    try:
        yield Shards(rows)
    finally:
        rows.unpersist()


def slice_batches(batches: Batches) -> Batches:
    """Split batches into small slices so that a task's memory usage doesn't depend on Spark's batch size."""
    return (
        batch.slice(offset, SLICE_ROWS)
        for batch in batches
        for offset in range(0, len(batch), SLICE_ROWS)
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a float64 matrix."""
    values = (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_struct(columns: Mapping[str, np.ndarray | pa.Array]) -> pa.Array:
    """Combine named columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _wrap_kernel(kernel: Kernel) -> Callable[[Batches], Batches]:
    def reduce_partition(batches: Batches) -> Batches:
        partial_sum = np.asarray(kernel(batches), dtype=np.float64)
        # An empty partition of partial sums reduces to a scalar 0, so emit no row for it.
        if partial_sum.ndim:
            partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.record_batch(
                {"task": partition_id, "numbers": [partial_sum.tobytes()]}
            )

    return reduce_partition


def _sum_partials(batches: Batches) -> np.ndarray:
    return sum(
        np.frombuffer(vector_bytes.as_py())
        for batch in batches
        for vector_bytes in batch["numbers"]
    )
