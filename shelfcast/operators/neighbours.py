"""Exact k-nearest-neighbour search by cosine similarity within groups of any size.

Each group's query-by-candidate similarity matrix is split into a grid of bounded-size tiles. A task computes one
tile by matrix multiplication and emits only the top-k matches per query, so pairs are never materialised as rows
and a large group is distributed across many tasks.

For wide grids, products are clustered by direction and the clusters are assigned to buckets (the ``bundle``
column), one per grid column. Each query searches its own bucket first, then probes only buckets with a cluster
whose centroid and angular radius show that it could beat the current k-th match. Even if no cluster is pruned,
a query probes no more buckets than the grid has columns.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.sql import exprs
from shelfcast.operators.kmeans import Shape, fit_kmeans
from shelfcast.operators.shards import from_matrix, to_matrix, to_struct
from shelfcast.operators.skew import skew_join_summary
from shelfcast.sources.workspace import checkpoint

TILE_SIDE = 4096
# Similarities are rounded to this many decimals for ranking. Ties are broken by ascending stock code.
TIE_DECIMALS = 9
_QUERY_BATCH_SIZE = 512
_MAX_CLUSTERS = 500
_MAX_BROADCAST_GROUPS = 100_000
# Cluster pruning shuffles each query about this many times, so grids up to this width use brute-force search.
_MAX_PLAIN_WIDTH = 4
# Centroids affect pruning efficiency but not the results, so k-means does not need to converge.
_CLUSTERING_ITERATIONS = 5
# Must exceed both the floating-point error of an angle and the tolerance for tied similarities.
_PRUNING_TOLERANCE = 1e-6
_MATCH_SCHEMA = (
    "stock_code string, match_code string, similarity double, rounded double"
)


def find_nearest_neighbours(
    products: DataFrame,
    group_cols: Sequence[str],
    is_seeker: str,
    top: int = 3,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return the ``top`` most similar candidates in the same group for each query product.

    ``is_seeker`` is a SQL predicate that is true for queries and false for candidates. Products with a zero
    ``embedding`` or a null in ``group_cols`` are excluded.
    """
    local_matches, probe_input = _plan_searches(
        products, list(group_cols), is_seeker, top, tile_side
    )
    return _best(
        (
            local_matches
            if probe_input is None
            else local_matches.union(
                _tiled_matches(probe_input, list(group_cols), top, tile_side)
            )
        ),
        top,
    )


def measure_scan_fraction(
    products: DataFrame,
    group_cols: Sequence[str],
    is_seeker: str,
    top: int = 3,
    tile_side: int = TILE_SIDE,
) -> float:
    """Measure pruning efficiency as the average fraction of other buckets that a query must probe."""
    _, probe_input = _plan_searches(
        products, list(group_cols), is_seeker, top, tile_side
    )
    if probe_input is None:
        return 1.0
    n_probes, n_buckets = probe_input.selectExpr(
        "count_if(is_seeker)", "count(DISTINCT bundle)"
    ).first()
    return n_probes / max((n_buckets - 1) * products.filter(is_seeker).count(), 1)


def _plan_searches(
    products: DataFrame, group_cols: list[str], is_seeker: str, top: int, tile_side: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the matches in each query's own bucket and the input for probing other buckets (None if unneeded)."""
    products = checkpoint(
        products.filter("array_max(embedding) > 0 OR array_min(embedding) < 0")
        .dropna(subset=group_cols)
        .selectExpr(*group_cols, "stock_code", "embedding", f"{is_seeker} AS is_seeker")
    )
    (max_candidates,) = (
        products.filter("NOT is_seeker")
        .groupBy(*group_cols)
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()
    )
    if max_candidates <= _MAX_PLAIN_WIDTH * tile_side:
        return (
            _tiled_matches(
                products.selectExpr("*", "0 AS bundle"), group_cols, top, tile_side
            ),
            None,
        )

    width_expr = f"int(ceil(count_if(NOT is_seeker) / {tile_side}))"
    with_bucket_counts = _with_group_sizes(
        products,
        group_cols,
        f"IF({width_expr} > {_MAX_PLAIN_WIDTH}, {width_expr}, 1) AS bundles",
    )
    centroids = _fit_centroids(
        products, min(-(-4 * max_candidates // tile_side), _MAX_CLUSTERS)
    )
    clustered, radii = _assign_clusters(with_bucket_counts, centroids)
    bucketed = clustered.selectExpr("* EXCEPT (cluster)", "cluster % bundles AS bundle")
    local_matches = checkpoint(_tiled_matches(bucketed, group_cols, top, tile_side))

    @F.arrow_udf("array<int>")
    def find_clusters_to_probe(embeddings: pa.Array, thresholds: pa.Array) -> pa.Array:
        upper_bounds = np.cos(
            np.maximum(_angles_to_centroids(embeddings, centroids) - radii, 0)
        )
        row_indices, cluster_ids = np.nonzero(
            upper_bounds >= thresholds.to_numpy()[:, None] - _PRUNING_TOLERANCE
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(row_indices, np.arange(len(thresholds) + 1)),
            cluster_ids.astype(np.int32),
        )

    kth_similarities = (
        _best(local_matches, top)
        .filter(f"match_rank = {top}")
        .selectExpr("stock_code", "similarity AS bar")
    )
    multi_bucket_products = bucketed.filter("bundles > 1")
    probe_buckets_expr = "array_remove(array_distinct(transform(clusters, cluster -> cluster % bundles)), bundle)"
    probes = (
        multi_bucket_products.filter("is_seeker")
        .join(kth_similarities, "stock_code", "left")
        .withColumn(
            "clusters",
            find_clusters_to_probe("embedding", F.coalesce("bar", F.lit(-1.0))),
        )
        .selectExpr(*products.columns, f"explode({probe_buckets_expr}) AS bundle")
    )
    return local_matches, checkpoint(
        probes.unionByName(
            multi_bucket_products.filter("NOT is_seeker").drop("bundles")
        )
    )


def _fit_centroids(products: DataFrame, count: int) -> np.ndarray:
    """Run k-means on the normalised embeddings and return up to ``count`` unit-length centroids."""

    @F.arrow_udf("array<double>")
    def normalize_embeddings(embeddings: pa.Array) -> pa.Array:
        return from_matrix(_l2_normalize(embeddings))

    shape = Shape(len(products.first().embedding), count)
    points = products.withColumn("point", normalize_embeddings("embedding"))
    centroids = fit_kmeans(points, [shape], max_iterations=_CLUSTERING_ITERATIONS)[
        shape
    ].means
    # A zero centroid cannot be normalised, so give it an arbitrary direction.
    centroids[~centroids.any(axis=1), 0] = 1
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True)


def _assign_clusters(
    products: DataFrame, centroids: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Return the products with a ``cluster`` column, and each cluster's angular radius over its candidates."""

    @F.arrow_udf("cluster int, angle double")
    def find_nearest_centroid(embeddings: pa.Array) -> pa.Array:
        angles = _angles_to_centroids(embeddings, centroids)
        return to_struct(
            {
                "cluster": angles.argmin(axis=1).astype(np.int32),
                "angle": angles.min(axis=1),
            }
        )

    clustered = checkpoint(
        products.withColumn("place", find_nearest_centroid("embedding")).select(
            *products.columns, "place.*"
        )
    )
    radii = np.zeros(len(centroids))
    for cluster, radius in (
        clustered.filter("NOT is_seeker").groupBy("cluster").max("angle").collect()
    ):
        radii[cluster] = radius
    return clustered.drop("angle"), radii


def _tiled_matches(
    products: DataFrame, group_cols: list[str], top: int, tile_side: int
) -> DataFrame:
    """Return each query's ``top`` matches per tile within its group and bucket (``bundle``)."""
    group_cols = [*group_cols, "bundle"]
    with_grid_sizes = _with_group_sizes(
        products,
        group_cols,
        f"ceil(count_if(is_seeker) / {tile_side}) AS height",
        f"ceil(count_if(NOT is_seeker) / {tile_side}) AS width",
    )
    # Replicate each query across one row of its group's tile grid, and each candidate across one column.
    tiles = (
        with_grid_sizes.filter("height > 0 AND width > 0")
        .selectExpr(
            "*",
            "pmod(xxhash64(stock_code), IF(is_seeker, height, width)) AS own",
            "explode(sequence(0, IF(is_seeker, width, height) - 1)) AS other",
        )
        .selectExpr(
            *products.columns,
            "IF(is_seeker, own * width + other, other * width + own) AS tile",
        )
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["is_seeker"])
        candidates = tile.filter(pc.invert(tile["is_seeker"])).sort_by("stock_code")
        matrices = (
            _l2_normalize(table["embedding"].combine_chunks())
            for table in (queries, candidates)
        )
        query_indices, candidate_indices, similarities = _top_k_matches(*matrices, top)
        return pa.table(
            {
                "stock_code": queries["stock_code"].take(query_indices),
                "match_code": candidates["stock_code"].take(candidate_indices),
                "similarity": similarities,
                "rounded": similarities.round(TIE_DECIMALS),
            }
        )

    return tiles.groupBy(*group_cols, "tile").applyInArrow(search_tile, _MATCH_SCHEMA)


def _with_group_sizes(
    products: DataFrame, group_cols: list[str], *agg_exprs: str
) -> DataFrame:
    """Join per-group aggregates to the products, broadcasting them when small to avoid shuffling embeddings."""
    group_sizes = checkpoint(
        products.groupBy(*group_cols).agg(*exprs("count(*) AS group_rows", *agg_exprs))
    )
    if group_sizes.count() <= _MAX_BROADCAST_GROUPS:
        group_sizes = F.broadcast(group_sizes)
    return skew_join_summary(
        products, group_sizes, group_cols, spread_by=["stock_code"]
    )


def _best(matches: DataFrame, top: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY stock_code ORDER BY rounded DESC, match_code)"
    )
    ranked = matches.selectExpr(
        "stock_code", f"{rank_expr} AS match_rank", "match_code", "similarity"
    )
    return ranked.filter(f"match_rank <= {top}")


def _l2_normalize(embeddings: pa.Array) -> np.ndarray:
    matrix = to_matrix(embeddings)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _angles_to_centroids(embeddings: pa.Array, centroids: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_l2_normalize(embeddings) @ centroids.T, -1, 1))


def _top_k_matches(
    queries: np.ndarray, candidates: np.ndarray, top: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, candidate indices and cosine similarities of each query's ``top`` matches.

    Ties are broken by the lowest candidate index.
    """
    top_indices = np.zeros((len(queries), min(top, len(candidates))), np.int64)
    top_similarities = np.zeros(top_indices.shape)
    for start in range(0, len(queries) if len(candidates) else 0, _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        similarities = queries[batch] @ candidates.T
        scores = similarities.round(TIE_DECIMALS)
        row_indices = np.arange(len(similarities))
        for rank in range(top_indices.shape[1]):
            best_indices = scores.argmax(axis=1)
            top_indices[batch, rank], top_similarities[batch, rank] = (
                best_indices,
                similarities[row_indices, best_indices],
            )
            scores[row_indices, best_indices] = -np.inf
    return (
        np.repeat(np.arange(len(queries)), top_indices.shape[1]),
        top_indices.ravel(),
        top_similarities.ravel(),
    )
