"""Tests that partial sums are combined within each partition before being shuffled or collected."""

import numpy as np

from shelfcast.operators.shards import sum_within_partitions, tree_sum
from shelfcast.sources.tables import create_small_dataframe


def test_emits_one_partial_sum_per_partition(spark):
    rows = [(shard, np.full(3, float(shard)).tobytes()) for shard in range(40)]
    partial_sums_df = sum_within_partitions(
        create_small_dataframe(spark, rows, "task int, numbers binary").repartition(2)
    )
    assert (
        partial_sums_df.count() == 2
        and tree_sum(partial_sums_df, 2).tolist() == [780] * 3
    )
