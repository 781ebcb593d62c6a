"""Project products into three dimensions, keeping similar products close together.

Exact t-SNE (van der Maaten and Hinton, 2008) compares all pairs of points, which does not scale. Products are
therefore partitioned into regions with k-means, and regions are assigned to grid cells by the leading coordinates
of their centroids. Executors subdivide each region recursively until every cell is small enough for exact t-SNE.
The number of cells, and therefore the resolution, grows with the number of products.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.defaults import SEED
from shelfcast.operators.kmeans import (
    Shape,
    fit_kmeans,
    local_kmeans,
    nearest,
    squared_distances,
    with_labels,
)
from shelfcast.operators.ordering import with_running_total
from shelfcast.operators.shards import to_matrix
from shelfcast.sources.workspace import checkpoint

CELL_PRODUCTS = 400
# Larger regions are split along the first coordinate into chunks (the ``slab`` column) that each fit in one task.
REGION_PRODUCTS = 50_000
_MAX_REGIONS = 512
_PERPLEXITY = 30
_TSNE_ITERATIONS = 300
# Fraction of a grid cell's width that its points occupy, so they are closer to each other than to any other cell's.
_FILL_RATIO = 0.35


def project_products_3d(
    points: DataFrame,
    n_components: int,
    seed: int = SEED,
    region_products: int = REGION_PRODUCTS,
) -> DataFrame:
    """Replace ``point`` with ``x``, ``y`` and ``z`` coordinates computed from its first ``n_components`` dimensions."""
    points = checkpoint(points)
    passthrough_fields = [field for field in points.schema if field.name != "point"]
    shape = Shape(
        n_components, min(ceil(points.count() / (2 * CELL_PRODUCTS)), _MAX_REGIONS)
    )
    if shape.k > 1:
        clustering = fit_kmeans(points, [shape], seed)[shape]
        regions = with_labels(points, {"region": clustering})
        centroids = clustering.means
        region_sizes = clustering.sizes
    else:
        regions = points.selectExpr("*", "0 AS region")
        centroids = np.zeros((1, 1))
        region_sizes = np.ones(1, int)
    if region_sizes.max() > region_products:
        ranked = with_running_total(
            regions.selectExpr("*", "point[0] AS x"),
            "1",
            ["x", "stock_code"],
            ["region"],
        )
        regions = ranked.selectExpr(
            *regions.columns, f"total_before DIV {region_products} AS slab"
        )
    else:
        regions = regions.selectExpr("*", "0L AS slab")
    chunk_counts = -(-region_sizes // region_products)
    grid_cells = _assign_grid_cells(np.repeat(centroids, chunk_counts, axis=0))
    region_offsets = np.cumsum(chunk_counts) - chunk_counts

    def project_chunk(chunk: pa.Table) -> pa.Table:
        matrix = to_matrix(chunk["point"].combine_chunks())[:, :n_components]
        # Round before deduplicating so that identical products get exactly the same coordinates.
        unique_points, inverse_indices = np.unique(
            matrix.round(9), axis=0, return_inverse=True
        )
        cell_origin = grid_cells[
            region_offsets[chunk["region"][0].as_py()] + chunk["slab"][0].as_py()
        ]
        x, y, z = (cell_origin + _FILL_RATIO * _compute_layout(unique_points, seed))[
            inverse_indices
        ].T
        return pa.table(
            {field.name: chunk[field.name] for field in passthrough_fields}
            | {"x": x, "y": y, "z": z}
        )

    passthrough_ddl = "".join(
        f"{field.name} {field.dataType.simpleString()}, "
        for field in passthrough_fields
    )
    repartitioned = regions.repartition(len(grid_cells), "region", "slab")
    return repartitioned.groupBy("region", "slab").applyInArrow(
        project_chunk, f"{passthrough_ddl}x double, y double, z double"
    )


def _assign_grid_cells(centroids: np.ndarray) -> np.ndarray:
    """Assign each centroid to a cell of a cubic grid by sorting and splitting along each axis in turn."""
    cells_per_axis = ceil(len(centroids) ** (1 / 3) - 1e-9)
    grid_cells = np.zeros((len(centroids), 3))
    group_ids = np.zeros(len(centroids), int)
    for axis in range(3):
        order = np.lexsort((centroids[:, axis % centroids.shape[1]], group_ids))
        group_ids[order] = np.arange(len(centroids)) // cells_per_axis ** (2 - axis)
        grid_cells[:, axis] = group_ids % cells_per_axis
    return grid_cells


def _compute_layout(points: np.ndarray, seed: int) -> np.ndarray:
    """Embed distinct points in the unit cube, recursively clustering inputs too large for exact t-SNE."""
    if len(points) <= CELL_PRODUCTS:
        layout = _exact_tsne(points, seed)
    else:
        centred = points - points.mean(axis=0)
        n_cells = min(ceil(2 * len(points) / CELL_PRODUCTS), 27)
        labels = nearest(
            centred, local_kmeans(centred, np.ones(len(points)), n_cells, seed)
        )
        member_indices = [
            np.flatnonzero(labels == label) for label in np.unique(labels)
        ]
        layout = np.zeros((len(points), 3))
        grid_cells = _assign_grid_cells(
            np.array([points[indices].mean(axis=0) for indices in member_indices])
        )
        for row_indices, cell_origin in zip(member_indices, grid_cells, strict=True):
            layout[row_indices] = cell_origin + _FILL_RATIO * _compute_layout(
                points[row_indices], seed
            )
    layout -= layout.min(axis=0)
    return layout / (layout.max() or 1)


def _affinities(points: np.ndarray) -> np.ndarray:
    """Compute symmetric neighbour probabilities, binary-searching each kernel's precision to match the perplexity."""
    distances = squared_distances(points, points)
    distances /= distances.max() or 1
    np.fill_diagonal(distances, 1e6)
    distances = (distances - distances.min(axis=1, keepdims=True)).astype(np.float32)
    low = np.full((len(points), 1), -5, np.float32)
    high = np.full((len(points), 1), 25, np.float32)
    for _ in range(12):
        log_precision = (low + high) / 2
        probs = np.exp(-np.minimum(distances * np.exp(log_precision), 40))
        probs /= probs.sum(axis=1, keepdims=True)
        exceeds_perplexity = -(probs * np.log(probs)).sum(
            axis=1, keepdims=True
        ) > np.log(min(_PERPLEXITY, len(points) / 3))
        low = np.where(exceeds_perplexity, log_precision, low)
        high = np.where(exceeds_perplexity, high, log_precision)
    return (probs + probs.T) / (2 * len(points))


def _exact_tsne(points: np.ndarray, seed: int) -> np.ndarray:
    layout = (
        np.random.default_rng(seed)
        .normal(scale=0.01, size=(len(points), 3))
        .astype(np.float32)
    )
    if len(points) < 2:
        return layout
    target_affinities = _affinities(points - points.mean(axis=0))
    velocity = np.zeros_like(layout)
    for iteration in range(_TSNE_ITERATIONS):
        t_kernel = 1 / (1 + squared_distances(layout, layout))
        np.fill_diagonal(t_kernel, 0)
        exaggeration = 4 if iteration < _TSNE_ITERATIONS // 4 else 1
        gradient_weights = (
            exaggeration * target_affinities - t_kernel / t_kernel.sum()
        ) * t_kernel
        gradient = (
            gradient_weights.sum(axis=1, keepdims=True) * layout
            - gradient_weights @ layout
        )
        velocity = 0.8 * velocity - len(points) / (2 * exaggeration) * gradient
        layout = layout + velocity
    return layout
