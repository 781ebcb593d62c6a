import duckdb
import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.voronoi import quantize, replication_stats, top_inner_products
from shelfcast.sources.tables import create_small_dataframe
from tests.llm.corpus import to_multiset, add_conflicting_columns


def vectors(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(
            spark, rows, "vec_id long, vector array<long>"
        ).repartition(3)
    )


def brute_force_knn(query_rows, data, k):
    for query_id, query in {(query_id, tuple(query)) for query_id, query in query_rows}:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def generate_clustered_vectors(n_rows):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(30, 12))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    points = centroids[rng.integers(30, size=n_rows)] + rng.normal(0, 3, (n_rows, 12))
    return list(enumerate(points.astype(int).tolist()))


def test_clustered_vector_search_is_exact_with_low_replication(spark):
    data = generate_clustered_vectors(3000)
    queries_df = vectors(spark, data[::10])
    vectors_df = vectors(spark, data)
    actual_df = top_inner_products(
        queries_df, vectors_df, 5, pivots=200, group_queries=12, slice_rows=100
    )
    assert to_multiset(actual_df) == to_multiset(brute_force_knn(data[::10], data, 5))
    groups = replication_stats(
        queries_df, vectors_df, 5, pivots=200, group_queries=12
    ).collect()
    assert sum(group.copies for group in groups) < 0.2 * len(groups) * len(data)


@pytest.mark.parametrize(
    "plan", [{}, {"pivots": 7, "group_queries": 5, "slice_rows": 30}]
)
def test_handles_ties_skew_and_edge_case_rows(spark, plan):
    rng = np.random.default_rng(1)
    data = list(enumerate(rng.integers(-3, 4, (120, 4)).tolist())) + [
        (n, [3, 3, 0, 0]) for n in range(120, 200)
    ]
    data += [
        (200, [0, 0, 0, 0]),
        (204, []),
        (208, [9]),
        (209, [4, 4, 4, 4, 4]),
        (209, [4, 4, 4, 4, 4]),
        data[0],
    ]
    data += [(212, [2**30, 1, 0, 0]), (213, [2**30, 2, 0, 0]), (214, [2**30, 3, 0, 0])]
    invalid_rows = [
        (None, [5, 5, 5, 5]),
        (300, None),
        (304, [7, None, 7, 7]),
        (308, [2**40, 0, 0, 0]),
    ]
    vectors_df = vectors(spark, data + invalid_rows)
    actual_df = top_inner_products(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, 5, **plan
    )
    assert to_multiset(actual_df) == to_multiset(
        brute_force_knn([row for row in data if row[0] % 4 == 0], data, 5)
    )


def test_fewer_candidates_than_k_and_empty_tables(spark):
    small_df = vectors(spark, [(0, [1, 2]), (1, [-3, 1])])
    empty_df = vectors(spark, [])
    assert to_multiset(top_inner_products(small_df, small_df, 5)) == to_multiset(
        [(0, 1, 1, -1), (1, 1, 0, -1)]
    )
    assert (
        top_inner_products(small_df, empty_df, 5).collect()
        == top_inner_products(empty_df, small_df, 5).collect()
        == []
    )


def test_quantize_floors_values_and_nulls_non_finite_or_overflowing_ones(spark):
    df = create_small_dataframe(
        spark,
        [([0.5, -0.001, float("nan"), float("-inf"), None, 1e30],)],
        "v array<float>",
    )
    assert df.select(quantize("v", 256)).first()[0] == [128, -1, None, None, None, None]


def test_query_matches_reference_sql(spark, tiny_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{tiny_dir}/embeddings.parquet").create_view("embeddings")
    assert to_multiset(queries.nearest_vectors(spark, tiny_dir)) == to_multiset(
        connection.sql(queries.NEAREST_VECTORS_SQL).fetchall()
    )
