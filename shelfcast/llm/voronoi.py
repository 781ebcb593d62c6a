"""Exact top-k inner product search, implemented as a Voronoi kNN join.

The join follows Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce"
(VLDB 2012). Inner products are converted to distances by lifting all vectors onto a unit sphere with one extra
dimension, where a query's nearest neighbors are the data vectors with the highest score.

1. Assign queries and data to the cell of their nearest pivot, and compute summary statistics per cell.
2. Use the statistics to bound the distance from a cell's pivot to the results of its queries.
3. Pack query cells into groups of bounded size, splitting skewed cells. Replicate a data vector only
   to groups with a cell whose bound includes it.
4. Split each group's data into slices of bounded size, compute a local top-k for each tile (a group's
   queries and one slice), and merge the results.

Clustered vectors are replicated to few groups. Uniformly distributed vectors allow no pruning; the join
then costs as much as a block nested loop join.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import prepare_join_side
from shelfcast.llm.ragged import from_lists, parent_indices, concat_ranges
from shelfcast.operators.shards import Batches
from shelfcast.sources.workspace import checkpoint

NUM_PIVOTS = 256
QUERIES_PER_GROUP = 2048
SLICE_ROWS = 8192
_ROW_BATCH_SIZE = 1024
# Upper bound on the rounding error of distances on the unit sphere, even near 0.
_DISTANCE_TOLERANCE = 1e-6
_QUERY_KEY = ["query_id", "variant"]
_MATCH_SCHEMA = "query_id long, variant long, vec_id long, score long"


class _Sphere(NamedTuple):
    """The common vector dimensionality and the maximum norm of the data vectors."""

    dimensions: int
    radius: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        values, offsets = from_lists(vectors)
        matrix = np.zeros((len(vectors), self.dimensions), np.int64)
        matrix[
            parent_indices(offsets),
            concat_ranges(np.zeros(len(vectors), np.int64), np.diff(offsets)),
        ] = values
        return matrix

    def lift(self, vectors: pa.Array | pa.ChunkedArray, is_query: bool) -> np.ndarray:
        """Normalize queries; scale data by a common factor and use the extra dimension to reach unit norm."""
        matrix = self.matrix(vectors).astype(np.float64)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        if is_query:
            return np.hstack([matrix / np.maximum(norms, 1), np.zeros_like(norms)])
        return np.hstack(
            [
                matrix / self.radius,
                np.sqrt(np.maximum(1 - (norms / self.radius) ** 2, 0)),
            ]
        )


class _GroupPlan(NamedTuple):
    """Each cell's search radius around its pivot, and the range of groups its queries are assigned to."""

    reach: np.ndarray
    first: np.ndarray
    count: np.ndarray


def quantize(vector: str | Column, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), or null if it is null, non-finite or too large for a long."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    pivots: int = NUM_PIVOTS,
    group_queries: int = QUERIES_PER_GROUP,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    Both inputs have ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches
    its own id, ties go to the smaller id, and all candidates are returned if there are fewer than ``k``. Rows are
    dropped if the id, the vector or a component is null, or if the squared norm is 2^62 or more, since a
    score could overflow. Shorter vectors are zero-padded. Duplicate data rows are separate candidates;
    queries are deduplicated. The last three arguments affect only the query plan, not the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    sphere, assigned_queries, replicas = _replicate_to_groups(
        queries, data, k, pivots, group_queries
    )
    slice_counts = prepare_join_side(
        replicas.groupBy("group").agg(F.ceil(F.count("*") / slice_rows).alias("slices"))
    )
    explode_slices = "explode(sequence(0L, slices - 1)) AS turn"
    assigned_queries = assigned_queries.join(slice_counts, "group").selectExpr(
        "group AS asking",
        explode_slices,
        "vec_id AS query_id",
        "variant",
        "vector AS query",
    )
    replicas = replicas.join(slice_counts, "group").selectExpr(
        "group", "pmod(salt, slices) AS slice", "vec_id", "vector"
    )
    rank_window = Window.partitionBy(*_QUERY_KEY).orderBy(F.desc("score"), "vec_id")
    return (
        assigned_queries.groupBy("asking", "turn")
        .cogroup(replicas.groupBy("group", "slice"))
        .applyInArrow(
            lambda left, right: _top_k_in_tile(sphere, k, left, right), _MATCH_SCHEMA
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def replication_stats(
    queries: DataFrame, data: DataFrame, k: int, pivots: int, group_queries: int
) -> DataFrame:
    """Count ``queries`` and data ``copies`` per group, to evaluate pruning for a given number of pivots."""
    _, assigned_queries, replicas = _replicate_to_groups(
        queries, data, k, pivots, group_queries
    )
    query_counts = assigned_queries.groupBy("group").agg(F.count("*").alias("queries"))
    return query_counts.join(
        replicas.groupBy("group").agg(F.count("*").alias("copies")), "group"
    )


def _replicate_to_groups(
    queries: DataFrame, data: DataFrame, k: int, n_pivots: int, group_queries: int
) -> tuple[_Sphere, DataFrame, DataFrame]:
    """Assign each query a ``group`` and replicate each data row to every group that needs it."""
    queries = _filter_valid_vectors(queries).distinct()
    data = _filter_valid_vectors(data)
    vector_stats = queries.selectExpr("size(vector) AS n", "0D AS squared").union(
        data.selectExpr("size(vector)", "squared")
    )
    dimensions, max_squared_norm = vector_stats.agg(
        F.max("n"), F.max("squared")
    ).first()
    sphere = _Sphere(dimensions or 1, max(max_squared_norm or 0, 1) ** 0.5)
    sample = (
        data.orderBy(F.xxhash64("vec_id"), "vector")
        .limit(n_pivots)
        .select("vector")
        .toArrow()["vector"]
    )
    pivots = (
        np.unique(sphere.lift(sample, False), axis=0)
        if len(sample)
        else np.zeros((1, sphere.dimensions + 1))
    )

    queries = checkpoint(_assign_cells(queries, sphere, pivots, True))
    # Duplicate rows get different salts. The checkpoint keeps them stable across consumers and task retries.
    salt = F.xxhash64(F.monotonically_increasing_id())
    data = checkpoint(
        _assign_cells(data, sphere, pivots, False).withColumn("salt", salt)
    )
    plan = _plan_query_groups(queries, data, pivots, k, group_queries)

    first_group, group_count = (
        F.lit(cell_values)[F.col("cell")] for cell_values in (plan.first, plan.count)
    )
    assigned_queries = queries.withColumn(
        "variant", F.xxhash64("vec_id", "vector")
    ).withColumn("group", first_group + F.pmod("variant", group_count))

    def replicate(batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            in_range = (
                _distances(sphere.lift(batch["vector"], False), pivots) <= plan.reach
            )
            rows, cells = np.nonzero(in_range)
            _, unique_indices = np.unique(
                rows << 32 | plan.first[cells], return_index=True
            )
            rows = rows[unique_indices]
            cells = cells[unique_indices]
            for split in range(plan.count[cells].max(initial=0)):
                rows = rows[plan.count[cells] > split]
                cells = cells[plan.count[cells] > split]
                for start in range(0, len(rows), SLICE_ROWS):
                    chunk = slice(start, start + SLICE_ROWS)
                    yield batch.take(rows[chunk]).append_column(
                        "group", pa.array(plan.first[cells[chunk]] + split)
                    )

    schema = "vec_id long, vector array<long>, salt long, group long"
    return (
        sphere,
        assigned_queries,
        data.select("vec_id", "vector", "salt").mapInArrow(replicate, schema),
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = (
        "aggregate(vector, 0D, (total, x) -> total + double(x) * x) AS squared"
    )
    typed = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        "CAST(vector AS array<long>) AS vector",
        squared_norm,
    )
    return typed.filter(F.col("vec_id").isNotNull() & (F.col("squared") < 2.0**62))


def _split_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield batch[start : start + _ROW_BATCH_SIZE]


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _assign_cells(
    df: DataFrame, sphere: _Sphere, pivots: np.ndarray, is_query: bool
) -> DataFrame:
    def assign(batches: Batches) -> Batches:
        for batch in _split_batches(batches):
            distances = _distances(sphere.lift(batch["vector"], is_query), pivots)
            cells = pa.array(distances.argmin(axis=1), pa.int32())
            min_distances = pa.array(distances.min(axis=1))
            yield batch.append_column("cell", cells).append_column(
                "distance", min_distances
            )

    schema = "vec_id long, vector array<long>, cell int, distance double"
    return df.select("vec_id", "vector").mapInArrow(assign, schema)


def _plan_query_groups(
    queries: DataFrame, data: DataFrame, pivots: np.ndarray, k: int, group_queries: int
) -> _GroupPlan:
    """Compute search radii and pack the query cells into groups. Collects at most ``k + 2`` rows per pivot.

    If ``k + 1`` distinct ids lie within ``d`` of a pivot whose queries lie within ``radius``, then each
    query has ``k`` candidates within ``radius + d``, and so its results lie within ``2 * radius + d`` of the pivot.
    """
    distance_window = Window.partitionBy("cell").orderBy("distance", "vec_id")
    nearest = (
        data.select(
            "cell",
            "distance",
            "vec_id",
            F.row_number().over(distance_window).alias("place"),
        )
        .filter(F.col("place") <= k + 1)
        .toArrow()
    )
    nearest = nearest.take(
        np.unique(nearest["vec_id"].to_numpy(), return_index=True)[1]
    )
    pivot_distances = _distances(pivots, pivots)
    upper_bounds = np.sort(
        pivot_distances[:, nearest["cell"].to_numpy()] + nearest["distance"].to_numpy(),
        axis=1,
    )
    knn_bounds = (
        upper_bounds[:, k] if len(nearest) > k else np.full(len(pivots), np.inf)
    )

    search_radii = np.full(len(pivots), -1.0)
    cell_sizes = np.zeros(len(pivots), np.int64)
    for cell, radius, size in (
        queries.groupBy("cell").agg(F.max("distance"), F.count("*")).collect()
    ):
        search_radii[cell], cell_sizes[cell] = (
            2 * radius + knn_bounds[cell] + _DISTANCE_TOLERANCE,
            size,
        )

    first_group = np.zeros_like(cell_sizes)
    group_count = np.maximum(-(-cell_sizes // group_queries), 1)
    is_unassigned, n_groups = cell_sizes > 0, 0
    while is_unassigned.any():
        seed = np.argmax(cell_sizes * is_unassigned)
        neighbors = [
            cell
            for cell in np.argsort(pivot_distances[seed], kind="stable")
            if is_unassigned[cell] and cell != seed
        ]
        members = np.array([seed, *neighbors])
        members = members[
            : max(
                np.searchsorted(np.cumsum(cell_sizes[members]), group_queries, "right"),
                1,
            )
        ]
        first_group[members], is_unassigned[members] = n_groups, False
        n_groups += group_count[seed]
    return _GroupPlan(search_radii, first_group, group_count)


def _top_k_in_tile(
    sphere: _Sphere, k: int, queries: pa.Table, data: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` matches in this tile. Sorting by id makes argmax break ties by smallest id."""
    results = [np.zeros((4, 0), np.int64)]
    if len(queries) and len(data):
        data = data.sort_by("vec_id")
        ids, query_ids, variants = (
            column.to_numpy()
            for column in (data["vec_id"], *queries.select(_QUERY_KEY))
        )
        query_matrix = sphere.matrix(queries["query"])
        data_matrix = sphere.matrix(data["vector"]).T
        # Matrix multiplication is faster in float64, and exact as long as all sums stay below 2^53.
        if np.linalg.norm(query_matrix, axis=1).max() * sphere.radius < 2.0**52:
            query_matrix = query_matrix.astype(np.float64)
            data_matrix = data_matrix.astype(np.float64)
        masked_score = np.iinfo(np.int64).min
        for rows in np.array_split(
            np.arange(len(query_matrix)), -(-len(query_matrix) // 128)
        ):
            scores = query_matrix[rows] @ data_matrix
            scores[query_ids[rows, None] == ids] = masked_score
            for _ in range(min(k, len(ids))):
                best = np.arange(len(rows)), scores.argmax(axis=1)
                matches = np.stack(
                    [
                        query_ids[rows],
                        variants[rows],
                        ids[best[1]],
                        scores[best].astype(np.int64),
                    ]
                )
                results.append(matches[:, matches[3] != masked_score])
                scores[best] = masked_score
    return pa.table(
        list(np.hstack(results)), ["query_id", "variant", "vec_id", "score"]
    )
