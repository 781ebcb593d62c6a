"""Test empty input handling in queries that collect bounds, fit models or maintain state."""

import pytest

from shelfcast.queries import (
    baselines,
    categories,
    cleaning,
    evaluation,
    ingest,
    products,
    profiling,
    series,
    text,
    updates,
)
from tests.comparison import rows_of


@pytest.mark.parametrize(
    "query",
    [
        baselines.rolling_backtest,
        categories.assign_unfiled_products,
        categories.category_review_map,
        categories.kmeans_fixed_start,
        categories.pca_explained_variance,
        categories.product_map_3d,
        cleaning.clean_sales_density,
        evaluation.order_fill_replay,
        products.monthly_assortment,
        products.nearest_replacements,
        series.forecast_calendar,
        text.dominant_phrases,
        updates.extend_dense_series,
        updates.stream_p90_breaches,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_reports_return_fixed_rows_for_empty_input(spark, empty_dir):
    assert (
        rows_of(
            profiling.null_profile(spark, empty_dir), "missing_rows", "missing_share"
        )
        == [(0, None)] * 8
    )
    assert rows_of(profiling.quantity_boxplot(spark, empty_dir)) == [
        (0, None, None, None, None, None, 0, 0, None)
    ]
    assert (
        rows_of(
            profiling.quantity_cap_shares(spark, empty_dir),
            "lines_over",
            "percent_over",
        )
        == [(0, None)] * 6
    )
    assert (
        rows_of(categories.label_balance(spark, empty_dir), "group_count", "mean_size")
        == [(0, None)] * 5
    )
    assert (
        rows_of(ingest.frame_rule_violations(spark, empty_dir), "not_static_cells")
        == [(0,)] * 7
    )
