"""Distributed connected components using randomised graph contraction.

In each iteration, every task computes the components of its partition of the edges. Each node is then
assigned the lowest-ranked root (``leader``) that any task found for it, and edge endpoints are replaced by their
roots. Nodes are ranked by a new hash in each iteration, so even a long chain shrinks by a constant factor.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.words import mix64
from shelfcast.sources.workspace import checkpoint

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in ``edges`` (``node``, ``other``) to its ``component``, identified by a member node."""
    edges = checkpoint(edges.select("node", "other"))
    roots_by_iteration = []
    for iteration in count():
        num_partitions = max(-(-edges.count() // edges_per_task), 1)
        roots = checkpoint(_assign_local_roots(edges, num_partitions, iteration))
        roots_by_iteration.append(roots)
        if num_partitions == 1:
            break
        edges = checkpoint(_contract_edges(edges, roots))

    components = roots_by_iteration.pop().toDF("node", "component")
    for roots in reversed(roots_by_iteration):
        joined = roots.join(components.toDF("leader", "component"), "leader", "left")
        components = checkpoint(
            joined.select("node", F.coalesce("component", "leader").alias("component"))
        )
    return components


def _assign_local_roots(
    edges: DataFrame, num_partitions: int, iteration: int
) -> DataFrame:
    return (
        edges.withColumn(
            "share", F.pmod(F.xxhash64("node", "other"), F.lit(num_partitions))
        )
        .groupBy("share")
        .applyInArrow(
            lambda partition: _find_local_roots(iteration, partition),
            "node long, leader long, rank long",
        )
        .groupBy("node")
        .agg(F.min_by("leader", "rank").alias("leader"))
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    edges_with_roots = edges.join(roots.toDF("node", "first"), "node").join(
        roots.toDF("other", "second"), "other"
    )
    endpoints = F.least("first", "second").alias("node"), F.greatest(
        "first", "second"
    ).alias("other")
    return edges_with_roots.filter("first != second").select(*endpoints).distinct()


def _find_local_roots(iteration: int, edges: pa.Table) -> pa.Table:
    """Map each node to the lowest-ranked node of its connected component within this partition."""
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["other"].to_numpy()])
    endpoint_ranks = mix64(
        mix64(endpoints.view(np.uint64)) + np.uint64(iteration)
    ).view(np.int64)
    ranks, first_indices, node_indices = np.unique(
        endpoint_ranks, return_index=True, return_inverse=True
    )
    left, right = node_indices.reshape(2, -1)
    parents = np.arange(len(ranks))
    while (left != right).any():
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        left, right = parents[left], parents[right]
    nodes = endpoints[first_indices]
    return pa.table({"node": nodes, "leader": nodes[parents], "rank": ranks[parents]})
