"""Tests that neighbour search costs little more than tiled brute force when clusters cannot be pruned."""

import numpy as np
import pytest

from shelfcast.operators import neighbours
from shelfcast.sources.tables import create_small_dataframe
from tests.comparison import rows_of

SCHEMA = "stock_code string, g int, seeks boolean, embedding array<float>"


def generate_vector_rows(
    group: int | None, num_queries: int, num_candidates: int
) -> list[tuple]:
    vectors = (
        np.random.default_rng(num_candidates)
        .normal(size=(num_queries + num_candidates, 32))
        .astype(np.float32)
    )
    return [
        (f"{group}-{i:03}", group, i < num_queries, vector)
        for i, vector in enumerate(vectors.tolist())
    ]


def brute_force_matches(rows: list[tuple]) -> list[tuple]:
    normalized_rows = [
        (*row[:3], np.divide(row[3], np.linalg.norm(row[3]))) for row in rows
    ]
    scores = {}
    for code, group, _, query_vector in (row for row in normalized_rows if row[2]):
        candidates = (row for row in normalized_rows if row[1:3] == (group, False))
        scores.setdefault(code, []).extend(
            (-round(query_vector @ candidate[3], 9), candidate[0])
            for candidate in candidates
        )
    return [
        (code, rank, match)
        for code in sorted(scores)
        for rank, (_, match) in enumerate(sorted(scores[code])[:3], 1)
    ]


def find_matches(spark, rows: list[tuple], tile_side: int) -> list[tuple]:
    matches_df = neighbours.find_nearest_neighbours(
        create_small_dataframe(spark, rows, SCHEMA), ["g"], "seeks", tile_side=tile_side
    )
    return rows_of(matches_df, "stock_code", "match_rank", "match_code")


def test_small_group_skips_clustering(spark, monkeypatch):
    monkeypatch.setattr(
        neighbours,
        "fit_kmeans",
        lambda *_, **__: pytest.fail("the products were clustered"),
    )
    rows = generate_vector_rows(0, 20, 60)
    assert find_matches(spark, rows, tile_side=20) == brute_force_matches(rows)


def test_query_replication_is_bounded_by_group_grid_width(spark):
    products_df = create_small_dataframe(
        spark,
        generate_vector_rows(0, 30, 120) + generate_vector_rows(1, 30, 15),
        SCHEMA,
    )
    _, far_searches_df = neighbours._plan_searches(
        products_df, ["g"], "seeks", top=3, tile_side=20
    )
    replica_counts = dict(
        far_searches_df.filter("is_seeker").groupBy("g").count().collect()
    )
    assert replica_counts.keys() == {0} and replica_counts[0] <= 30 * (120 // 20 - 1)


@pytest.mark.parametrize(("most_groups", "is_shuffled"), [(2, False), (1, True)])
def test_group_size_join_shuffles_only_above_broadcast_limit(
    spark, monkeypatch, capsys, most_groups, is_shuffled
):
    monkeypatch.setattr(neighbours, "_MAX_BROADCAST_GROUPS", most_groups)
    session = spark.newSession()
    rows = generate_vector_rows(0, 5, 30) + generate_vector_rows(1, 5, 8)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    matches_df = neighbours.find_nearest_neighbours(
        create_small_dataframe(session, rows, SCHEMA), ["g"], "seeks", tile_side=20
    )
    matches_df.explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == is_shuffled
    assert rows_of(
        matches_df, "stock_code", "match_rank", "match_code"
    ) == brute_force_matches(rows)


@pytest.mark.parametrize("tile_side", [10, 20])
def test_search_keeps_duplicates_and_ignores_invalid_products(spark, tile_side):
    valid_rows = (
        generate_vector_rows(0, 10, 55)
        + generate_vector_rows(1, 3, 2)
        + generate_vector_rows(2, 2, 0)
        + generate_vector_rows(3, 0, 4)
    )
    valid_rows += valid_rows[::9]
    invalid_rows = [
        *generate_vector_rows(None, 2, 5),
        ("ZERO", 0, True, [0.0] * 32),
        ("NULL", 0, False, None),
    ]
    assert find_matches(
        spark, valid_rows + invalid_rows, tile_side
    ) == brute_force_matches(valid_rows)
    assert find_matches(spark, invalid_rows, tile_side) == []
