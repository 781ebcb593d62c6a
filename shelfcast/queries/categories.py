"""Queries for product embeddings and the categories derived from them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.defaults import SEED
from shelfcast.operators import categories, kmeans, pca
from shelfcast.operators.embedding import Encoder
from shelfcast.operators.product_map import project_products_3d
from shelfcast.plans.categories import (
    TOP_LEVEL,
    cluster_stored_vectors,
    export_vectors,
    run_category_review,
    run_cluster_sweep,
    run_clustering,
    run_embedding,
)
from shelfcast.plans.cleaning import products_table
from shelfcast.plans.parallel import run_concurrently
from shelfcast.queries.cleaning import clean_product_list
from shelfcast.queries.inputs import load_catalog, load_vectors
from shelfcast.sources.tables import LEVEL_COLUMNS, read_table
from shelfcast.sources.vector_csv import read_vector_csv
from shelfcast.sources.workspace import new_work_folder

_VALID_EMBEDDING_SQL = (
    "len(embedding) = 384 AND len([x FOR x IN embedding IF isfinite(x)]) = 384"
)
_DISTANCES_CTE = f"""
filed AS (
    SELECT stock_code, level_1, embedding::DOUBLE[] AS v
    FROM category_vectors LEFT JOIN product_catalog USING (stock_code) WHERE {_VALID_EMBEDDING_SQL}
),
coordinates AS (
    SELECT level_1, i, avg(x) AS x
    FROM (SELECT level_1, generate_subscripts(v, 1) AS i, unnest(v) AS x FROM filed WHERE level_1 IS NOT NULL)
    GROUP BY ALL
),
centroids AS (SELECT level_1 AS department, list(x ORDER BY i) AS centre FROM coordinates GROUP BY ALL),
distances AS (
    SELECT stock_code, level_1, department, list_distance(v, centre) AS distance,
           row_number() OVER (PARTITION BY stock_code ORDER BY distance, department) AS place
    FROM filed, centroids
)"""


def embed_descriptions(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Run the embedding job: encode each product description with and without dominant phrases."""
    work_dir = new_work_folder(spark, "embedding")
    products_table(spark, work_dir).replace(clean_product_list(spark, data_dir))
    return run_embedding(spark, work_dir, work_dir, encoder)


def cluster_product_categories(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Run the category job: reduce product vectors with PCA and cluster them at four levels."""
    return run_clustering(
        read_table(spark, data_dir, "category_vectors"),
        read_table(spark, data_dir, "text_vectors"),
        new_work_folder(spark, "categories"),
        seed,
    )


def categories_from_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed and cluster the cleaned products, returning each description with its four category labels."""
    work_dir = new_work_folder(spark, "categories")
    products = products_table(spark, work_dir).replace(
        clean_product_list(spark, data_dir)
    )
    run_embedding(spark, work_dir, work_dir)
    return products.join(cluster_stored_vectors(spark, work_dir), "stock_code")


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare component and cluster counts by compactness and balance to tune the category levels."""
    return run_cluster_sweep(
        read_table(spark, data_dir, "text_vectors"), new_work_folder(spark, "sweep")
    )


def _explained_variance_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    kinds = ("text", "category")
    fit_tasks = [
        partial(pca.fit_components, load_vectors(spark, data_dir, kind))
        for kind in kinds
    ]
    return pca.variance_shares(
        spark, dict(zip(kinds, run_concurrently(spark, *fit_tasks), strict=True))
    )


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance of each principal component of the product vectors, for a scree plot."""
    return pca.scree_table(_explained_variance_ratios(spark, data_dir))


def components_for_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the principal components needed to explain 25, 50, 75 and 85 percent of the variance."""
    return pca.components_needed(_explained_variance_ratios(spark, data_dir))


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each product's category vector onto the top ten principal components."""
    vectors = load_vectors(spark, data_dir, "category")
    return pca.component_scores(
        vectors, pca.fit_components(vectors), TOP_LEVEL.components
    )


def product_map_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all products to 3D, keeping similar ones close, for visual inspection of the categories."""
    vectors = load_vectors(spark, data_dir, "category")
    return project_products_3d(
        pca.fit_components(vectors).project(vectors, TOP_LEVEL.components),
        TOP_LEVEL.components,
    )


def category_review_map(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return each cleaned product's map coordinates, description and cluster at every category level."""
    work_dir = new_work_folder(spark, "review")
    products = products_table(spark, work_dir).replace(
        clean_product_list(spark, data_dir)
    )
    category_vectors, text_vectors = (
        read_table(spark, data_dir, f"{kind}_vectors") for kind in ("category", "text")
    )
    return run_category_review(products, category_vectors, text_vectors, work_dir, seed)


def kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster category vectors with fixed initial centroids, so labels match across runs and Spark clusters."""
    points = load_vectors(spark, data_dir, "category").withColumnRenamed(
        "embedding", "point"
    )
    return kmeans.with_distance_to_mean(
        points, kmeans.fit_from_fixed_start(points)
    ).drop("point")


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize product group sizes for each catalog level and for all levels combined."""
    return categories.group_balance(load_catalog(spark, data_dir), LEVEL_COLUMNS)


LABEL_BALANCE_SQL = """
WITH memberships AS (
    SELECT unnest(['level_1', 'level_2', 'level_3', 'level_4', 'combined']) AS label,
           unnest([level_1::TEXT, level_2::TEXT, level_3::TEXT, level_4::TEXT,
                   level_1 || ' ' || level_2 || ' ' || level_3 || ' ' || level_4]) AS name
    FROM product_catalog
),
sizes AS (SELECT label, name, count(*) AS n, nullif(count(name), 0) AS members FROM memberships GROUP BY ALL)
SELECT label, count(name) AS group_count, min(members) AS min_size, max(members) AS max_size, avg(members) AS mean_size,
       sum(if(name IS NULL, n, 0))::BIGINT AS unlabelled
FROM sizes GROUP BY label
"""


def _load_vectors_with_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.with_departments(
        load_vectors(spark, data_dir, "category"), load_catalog(spark, data_dir)
    )


def category_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each department's cohesion in embedding space: distance to centroid and nearest-centroid purity."""
    return categories.cohesion(_load_vectors_with_departments(spark, data_dir))


CATEGORY_COHESION_SQL = f"""
WITH {_DISTANCES_CTE}
SELECT level_1, count(*) AS products, avg(distance) AS mean_distance, max(distance) AS max_distance,
       avg((place = 1)::INT) AS purity,
       (SELECT department FROM distances stray WHERE stray.level_1 = own.level_1 AND place = 1 AND department <> level_1
        GROUP BY department ORDER BY count(*) DESC, department LIMIT 1) AS confused_with
FROM distances own WHERE department = level_1 GROUP BY level_1
"""


def assign_unfiled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products without a department to the nearest department centroid, without reclustering."""
    return categories.nearest_departments(
        _load_vectors_with_departments(spark, data_dir)
    )


ASSIGN_UNFILED_PRODUCTS_SQL = f"""
WITH {_DISTANCES_CTE}
SELECT stock_code, max(department) FILTER (place = 1) AS level_1, min(distance) AS distance,
       max(department) FILTER (place = 2) AS runner_up, max(distance) FILTER (place = 2) AS runner_up_distance
FROM distances WHERE distances.level_1 IS NULL GROUP BY stock_code
"""


def vector_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export product vectors to wide CSV, one column per dimension, and read them back losslessly."""
    export_dir = export_vectors(
        read_table(spark, data_dir, "text_vectors"), new_work_folder(spark, "export")
    )
    return read_vector_csv(spark, export_dir)


VECTOR_CSV_ROUND_TRIP_SQL = (
    f"SELECT stock_code, embedding FROM text_vectors WHERE {_VALID_EMBEDDING_SQL}"
)
