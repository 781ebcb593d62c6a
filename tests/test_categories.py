"""Test embeddings, PCA, clustering and the 3D product map against brute-force NumPy implementations."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from shelfcast.operators.product_map import project_products_3d
from shelfcast.operators.shards import from_matrix
from shelfcast.queries import categories
from shelfcast.queries.cleaning import CLEAN_PRODUCT_LIST_SQL
from shelfcast.sources.store import Table
from tests.comparison import connect, rows_of

parametrize_datasets = pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])


def load_valid_vectors(data_dir, vector_set):
    """Return sorted stock codes and their embeddings, keeping only finite 384-dimensional vectors."""
    with connect(data_dir) as conn:
        rows = sorted(
            conn.sql(f"FROM {vector_set}_vectors WHERE len(embedding) = 384").fetchall()
        )
    rows = [row for row in rows if np.isfinite(np.array(row[1], float)).all()]
    return [code for code, _ in rows], np.array([vector for _, vector in rows])


def compute_svd_scores(vectors):
    centred = vectors - vectors.mean(axis=0)
    axes = np.linalg.svd(centred)[2]
    return (
        centred
        @ np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes]).T
    )


def compute_squared_distances(points, centres):
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def neighbours(points, k, every=1):
    """Return the ``k`` nearest neighbour indices, excluding self, for points sampled with stride ``every``."""
    query_indices = np.arange(0, len(points), every)
    sq_distances = compute_squared_distances(points[query_indices], points).round(14)
    sq_distances[np.arange(len(query_indices)), query_indices] = np.inf
    return np.argsort(sq_distances, axis=1, kind="stable")[:, :k]


def compute_neighbour_recall(points, coordinates, every=1):
    """Return the mean fraction of a point's 5 nearest neighbours that are among its 20 nearest after projection."""
    return np.mean(
        [
            *map(
                np.isin,
                neighbours(points, 5, every),
                neighbours(coordinates, 20, every),
            )
        ]
    )


def create_points_df(spark, points):
    codes = [f"{i:06d}" for i in range(len(points))]
    return spark.createDataFrame(
        pa.table({"stock_code": codes, "point": from_matrix(points)})
    ).repartition(4)


def compute_centroids(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def compute_between_cluster_ss(points, labels):
    return np.unique(labels, return_counts=True)[1] @ (
        compute_centroids(points, labels) ** 2
    ).sum(axis=1)


def compute_best_between_cluster_ss(points, k):
    rng, scores = np.random.default_rng(0), []
    for _ in range(3):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            sq_distances = compute_squared_distances(points, centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(points, p=sq_distances / sq_distances.sum())]
            )
        for _ in range(15):
            labels = compute_squared_distances(points, centroids).argmin(axis=1)
            centroids = compute_centroids(points, labels)
        scores.append(compute_between_cluster_ss(points, labels))
    return max(scores)


def test_descriptions_with_shared_words_have_higher_cosine_similarity(spark, small_dir):
    result_df = categories.embed_descriptions(spark, small_dir).toPandas()
    vectors = np.stack(result_df.text_vector)
    np.testing.assert_allclose(
        np.linalg.norm(np.vstack([vectors, *result_df.category_vector]), axis=1),
        1,
        atol=1e-5,
    )
    similarities = {0: [], 1: [], 2: []}
    for (i, first), (j, second) in combinations(enumerate(result_df.clean), 2):
        if first != second:
            similarities[min(len(set(first.split()) & set(second.split())), 2)].append(
                vectors[i] @ vectors[j]
            )
    assert (
        vectors.shape[1] == 384
        and np.mean(similarities[2]) > np.mean(similarities[0]) + 0.2
    )


@parametrize_datasets
def test_pca_matches_numpy_svd(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    codes, vectors = load_valid_vectors(data_dir, "category")
    scores = compute_svd_scores(vectors)
    variance_ratios = scores.var(axis=0) / scores.var(axis=0).sum()

    variance_df = categories.pca_explained_variance(spark, data_dir).where(
        "vector_set = 'category'"
    )
    variance_df = variance_df.sort("component").toPandas()
    np.testing.assert_allclose(
        variance_df.variance_ratio, variance_ratios.round(4), atol=1e-12
    )
    np.testing.assert_allclose(
        variance_df.cumulative_percent, 100 * variance_ratios.round(4).cumsum()
    )

    component_counts_df = categories.components_for_variance(spark, data_dir).where(
        "vector_set = 'category'"
    )
    cumulative_pct = 100 * variance_ratios.cumsum()
    assert rows_of(
        component_counts_df, "target_percent", "components", "reached_percent"
    ) == [
        (
            pct,
            (cumulative_pct < pct).sum() + 1,
            pytest.approx(cumulative_pct[cumulative_pct >= pct][0]),
        )
        for pct in (25, 50, 75, 85)
    ]

    projected_df = (
        categories.pca_projection(spark, data_dir)
        .toPandas()
        .pivot(index="stock_code", columns="component")
    )
    np.testing.assert_allclose(projected_df.loc[codes], scores[:, :10], atol=1e-9)


@parametrize_datasets
def test_kmeans_fixed_start_matches_lloyds_algorithm(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    codes, vectors = load_valid_vectors(data_dir, "category")
    centroids = vectors[[j * len(vectors) // 10 for j in range(10)]]
    for _ in range(20):
        labels = compute_squared_distances(vectors, centroids).argmin(axis=1)
        centroids[np.unique(labels)] = compute_centroids(vectors, labels)
    result_df = (
        categories.kmeans_fixed_start(spark, data_dir)
        .toPandas()
        .set_index("stock_code")
        .loc[codes]
    )
    np.testing.assert_array_equal(result_df.cluster, labels)
    np.testing.assert_allclose(
        result_df.squared_distance,
        ((vectors - centroids[labels]) ** 2).sum(axis=1),
        atol=1e-12,
    )


def test_fine_grained_labels_are_null_without_valid_text_vector(spark, odd_dir):
    codes_with_text_vector = set(load_valid_vectors(odd_dir, "text")[0])
    rows = rows_of(
        categories.cluster_product_categories(spark, odd_dir),
        "stock_code",
        "label_107_60 IS NOT NULL",
    )
    assert rows == [
        (code, code in codes_with_text_vector)
        for code in load_valid_vectors(odd_dir, "category")[0]
    ]


def test_identical_descriptions_get_same_labels(spark, tiny_dir):
    result_df = (
        categories.categories_from_descriptions(spark, tiny_dir)
        .drop("stock_code")
        .distinct()
        .toPandas()
    )
    assert (
        result_df.clean.is_unique
        and result_df.notna().all(axis=None)
        and result_df.label_10_10.nunique() == 10
    )


@parametrize_datasets
def test_3d_projection_preserves_nearest_neighbours(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    codes, vectors = load_valid_vectors(data_dir, "category")
    coordinates = (
        categories.product_map_3d(spark, data_dir)
        .toPandas()
        .set_index("stock_code")
        .loc[codes]
        .to_numpy()
    )

    nearest_deciles = neighbours(compute_svd_scores(vectors)[:, :10], len(codes) // 10)
    overlaps = [
        np.isin(top_5, decile).mean()
        for top_5, decile in zip(
            neighbours(coordinates, 5), nearest_deciles, strict=True
        )
    ]
    assert np.mean(overlaps) >= 0.8 and (coordinates.std(axis=0) > 0).all()


def test_3d_projection_preserves_nearest_neighbours_for_20000_products(spark):
    rng = np.random.default_rng(0)
    centroids = 30 * rng.normal(size=(12, 10))[
        rng.integers(12, size=250)
    ] + 4 * rng.normal(size=(250, 10))
    points = centroids[rng.integers(250, size=20_000)] + rng.normal(size=(20_000, 10))
    projected_df = (
        project_products_3d(create_points_df(spark, points), 10, region_products=1200)
        .toPandas()
        .sort_values("stock_code")
    )
    assert (
        compute_neighbour_recall(
            points, projected_df[["x", "y", "z"]].to_numpy(), every=100
        )
        >= 0.85
    )
