"""Tests that results are independent of partitioning and task retries."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark import TaskContext

from shelfcast.functions.sql import exprs
from shelfcast.operators import skew
from shelfcast.operators.neighbours import (
    measure_scan_fraction,
    find_nearest_neighbours,
)
from shelfcast.operators.ordering import (
    exact_quantile_expr,
    with_range_ids,
    with_running_total,
)
from shelfcast.operators.shards import Shards
from shelfcast.queries import (
    baselines,
    evaluation,
    products,
    profiling,
    samples,
    series,
    text,
)
from shelfcast.sources.tables import create_small_dataframe
from tests.comparison import assert_matches_sql, rows_of


@pytest.fixture(autouse=True)
def like_a_large_job(spark, monkeypatch):
    """Simulate a large job with multiple shuffle partitions, no auto-broadcast and a low hot-key threshold."""
    overrides = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 2)
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            series.frame_order_price_fill,
            series.FRAME_ORDER_PRICE_FILL_SQL,
            id="price fill",
        ),
        pytest.param(
            samples.training_sample_index,
            samples.TRAINING_SAMPLE_INDEX_SQL,
            id="sample ids",
        ),
        pytest.param(
            samples.categorical_codes, samples.CATEGORICAL_CODES_SQL, id="codes"
        ),
        pytest.param(
            baselines.pooled_normalized_forecast,
            baselines.POOLED_NORMALIZED_FORECAST_SQL,
            id="pools",
        ),
        pytest.param(
            evaluation.forecast_p90_coverage,
            evaluation.FORECAST_P90_COVERAGE_SQL,
            id="median",
        ),
        pytest.param(
            evaluation.stock_plan_under_budget,
            evaluation.STOCK_PLAN_UNDER_BUDGET_SQL,
            id="budget",
        ),
        pytest.param(text.description_vote, text.DESCRIPTION_VOTE_SQL, id="vote"),
        pytest.param(
            text.misspelling_candidates, text.MISSPELLING_CANDIDATES_SQL, id="spelling"
        ),
        pytest.param(
            profiling.duplicate_lines, profiling.DUPLICATE_LINES_SQL, id="copies"
        ),
        pytest.param(
            products.replacement_counts,
            products.REPLACEMENT_COUNTS_SQL,
            id="replacements",
        ),
    ],
)
def test_queries_match_reference_sql_when_groups_span_partitions(
    spark, odd_dir, query, sql
):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


def test_running_total_is_correct_for_range_partitioned_hot_key(spark):
    df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 10 > 1 THEN 'hot' WHEN id % 10 = 1 THEN 'cold' END AS g"
    )
    assert (
        with_range_ids(df, ["g", "id"])
        .where("g = 'hot'")
        .select("range_id")
        .distinct()
        .count()
        >= 5
    )
    totals_df = with_running_total(df, "id", ["id"], by=["g"])
    for group in ("'hot'", "NULL"):
        ids, prefix_sums, group_totals = zip(
            *rows_of(
                totals_df.where(f"g <=> {group}"), "id", "total_before", "group_total"
            )
        )
        assert [*prefix_sums, group_totals[0]] == list(accumulate(ids, initial=0))


def test_skew_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(3000).selectExpr("id", "IF(id < 1500, -1, id) AS g")
    summary_df = df.groupBy("g").agg(
        *exprs("count(*) AS group_rows", "max(id) AS last")
    )
    joined_df = skew.skew_join_summary(
        df, summary_df, ["g"], spread_by=["id"]
    ).selectExpr("*", "spark_partition_id() AS task")
    actual = joined_df.toPandas()
    assert (actual["last"] == actual.id.clip(lower=1499)).all() and len(actual) == 3000
    assert actual.task.value_counts().max() < 600


def test_ranked_quantiles_are_exact(spark):
    values = np.random.default_rng(0).normal(size=1000).round(1)
    counts_df = (
        create_small_dataframe(
            spark, [(value + 0.0,) for value in values.tolist()], "v double"
        )
        .groupBy("v")
        .count()
    )
    levels = [0.0, 0.1, 0.5, 0.997, 1.0]
    actual = (
        with_running_total(counts_df, "count", ["v"])
        .agg(*exprs(*(exact_quantile_expr("v", q) for q in levels)))
        .first()
    )
    assert list(actual) == pytest.approx(np.quantile(values, levels))


def test_neighbours_are_independent_of_tile_size(spark):
    vectors = np.random.default_rng(0).normal(size=(90, 8)).astype(np.float32)
    vectors[::3] = vectors[0]
    rows = [
        (f"P{i:02}", int(i > 80), i % 4 == 0, vector)
        for i, vector in enumerate(vectors.tolist())
    ]
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    expected = []
    for i, (code, group, is_query, _) in enumerate(rows):
        candidates = [
            (-round(unit_vectors[i] @ unit_vectors[j], 9), row[0])
            for j, row in enumerate(rows)
            if row[1:3] == (group, False)
        ]
        expected += [
            (code, rank, match)
            for rank, (_, match) in enumerate(sorted(candidates)[:3], start=1)
            if is_query
        ]
    df = create_small_dataframe(
        spark, rows, "stock_code string, g int, seeks boolean, embedding array<float>"
    )
    for tile_side in (2, 1000):
        matches_df = find_nearest_neighbours(df, ["g"], "seeks", tile_side=tile_side)
        assert rows_of(matches_df, "stock_code", "match_rank", "match_code") == expected


def test_neighbours_are_exact_when_most_clusters_are_pruned(spark):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(25, 16))[rng.integers(25, size=900)]
        + rng.normal(0, 0.1, (900, 16))
    ).astype(np.float32)
    rows = [
        (f"P{i:03}", 0, i < 100, vector) for i, vector in enumerate(vectors.tolist())
    ]
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    expected_indices = (
        100 + np.argsort(-unit_vectors[:100] @ unit_vectors[100:].T, axis=1)[:, :3]
    )
    df = create_small_dataframe(
        spark, rows, "stock_code string, g int, seeks boolean, embedding array<float>"
    )
    actual = rows_of(
        find_nearest_neighbours(df, ["g"], "seeks", tile_side=128),
        "stock_code",
        "match_rank",
        "match_code",
    )
    assert [match for _, _, match in actual] == [
        f"P{j:03}" for j in expected_indices.ravel()
    ]
    assert measure_scan_fraction(df, ["g"], "seeks", tile_side=128) < 0.1


def test_multi_stage_shard_sum_counts_retried_task_once(spark):
    def flaky_sum(batches):
        total = sum(batch["id"].to_numpy().sum() for batch in batches)
        if (TaskContext.get().partitionId(), TaskContext.get().attemptNumber()) == (
            3,
            0,
        ):
            raise OSError("executor lost")
        return np.array([total, 1.0])

    assert Shards(spark.range(1000, numPartitions=11), fan_in=2).sum(
        flaky_sum
    ).tolist() == [499_500, 11]


@pytest.mark.parametrize(
    "query",
    [
        products.monthly_assortment,
        products.nearest_replacements,
        products.replacement_demand_shift,
        text.misspelling_candidates,
        profiling.line_time_density,
        baselines.forecast_grid_search,
    ],
)
def test_pairwise_queries_avoid_cartesian_and_nested_loop_joins(
    spark, tiny_dir, capsys, query
):
    query(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoop", "BatchEvalPython")
    )


@pytest.mark.parametrize(
    "query",
    [series.dense_daily_series, samples.history_features, samples.training_windows],
)
def test_dense_queries_prune_columns_and_explode_after_last_shuffle(
    spark, tiny_dir, capsys, query
):
    query(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Generate") < plan.index("Exchange")
    assert plan.count("Exchange") == 2
    assert "GreaterThanOrEqual(quantity,1)" in plan and "description" not in plan
