"""Test that approximate results match exact results within their stated error bounds."""

import numpy as np
import pytest
from shelfcast.operators.profiling import (
    estimate_product_distinct_counts,
    sale_and_return_times,
)
from shelfcast.queries import cleaning, evaluation, profiling
from shelfcast.queries.inputs import SALES_CTE, STEPS_CTE
from tests.comparison import fetch

parametrize_datasets = pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])


def to_epoch_days(times) -> np.ndarray:
    return np.asarray(times, "datetime64[us]").astype(np.int64) / 86_400e6


def assert_matches_exact_density(curve_df, times, spanned=None):
    times, spanned, grid = (
        to_epoch_days(times),
        to_epoch_days(times if spanned is None else spanned),
        to_epoch_days(curve_df.point_ts),
    )
    bandwidth = times.std(ddof=1) * len(times) ** -0.2
    expected = np.exp(-0.5 * ((grid[:, None] - times) / bandwidth) ** 2).mean(
        axis=1
    ) / (bandwidth * np.sqrt(2 * np.pi))
    np.testing.assert_allclose(
        np.sort(grid), np.linspace(spanned.min(), spanned.max(), 200), rtol=0, atol=1e-9
    )
    np.testing.assert_allclose(
        curve_df.density, expected, rtol=0, atol=0.001 * expected.max()
    )


def assert_rank_within_tolerance(values, estimate, level, slack):
    min_rank = (values < estimate).sum() + 1
    max_rank = (values <= estimate).sum()
    margin = slack * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - margin <= level * len(values) <= max_rank + margin
    )


@parametrize_datasets
@pytest.mark.parametrize(
    "query", [profiling.line_time_density, profiling.suspect_line_density]
)
def test_density_curves_match_exact_kde(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    curves_df = query(spark, data_dir).toPandas()
    lines_df = fetch("FROM invoice_lines", data_dir)
    assert_matches_exact_density(
        curves_df[curves_df.series == "all"], lines_df.invoice_ts
    )
    assert_matches_exact_density(
        curves_df[curves_df.series == "returns"],
        lines_df.invoice_ts[lines_df.invoice.str.contains("C")],
    )


@parametrize_datasets
def test_clean_and_raw_densities_share_grid_over_clean_date_range(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    curves_df = cleaning.clean_sales_density(spark, data_dir).toPandas()
    clean_dates = fetch(cleaning.CLEAN_DAILY_SALES_SQL, data_dir).invoice_date
    lines_df = fetch("FROM invoice_lines", data_dir)
    assert_matches_exact_density(
        curves_df.assign(density=curves_df.clean_density), clean_dates
    )
    assert_matches_exact_density(
        curves_df.assign(density=curves_df.raw_density),
        lines_df.invoice_ts,
        spanned=clean_dates,
    )


@parametrize_datasets
def test_monthly_quantity_quantiles_match_target_rank(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lines_df = fetch("FROM invoice_lines WHERE quantity BETWEEN 1 AND 20000", data_dir)
    quantities_by_month = dict(
        list(lines_df.quantity.groupby(lines_df.invoice_ts.dt.strftime("%Y-%m-01")))
    )
    rows = profiling.approx_quantity_quantiles(spark, data_dir).collect()
    assert len(rows) == 6 * len(quantities_by_month)
    for row in rows:
        assert row.line_count == len(quantities_by_month[row.month_start.isoformat()])
        assert_rank_within_tolerance(
            quantities_by_month[row.month_start.isoformat()],
            row.quantity,
            row.per_mille / 1000,
            slack=0,
        )


@parametrize_datasets
def test_shortfall_percentiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    shortfalls_df = fetch(
        f"WITH {STEPS_CTE} SELECT run_name, actual - p90 AS units FROM steps WHERE actual > p90",
        data_dir,
    )
    rows = evaluation.approx_shortfall_quantiles(spark, data_dir).collect()
    assert len(rows) == 5 * shortfalls_df.run_name.nunique()
    for row in rows:
        units = shortfalls_df.units[shortfalls_df.run_name == row.run_name]
        assert row.short_points == len(units)
        assert_rank_within_tolerance(
            units, row.shortfall, row.percentile / 100, slack=0.001
        )


@parametrize_datasets
def test_approx_distinct_counts_are_close_to_exact_counts(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    count_exprs = "count(*), count(DISTINCT invoice), count(DISTINCT customer_id), count(DISTINCT description)"
    expected_df = fetch(
        f"WITH {SALES_CTE} SELECT {count_exprs} FROM sales GROUP BY stock_code ORDER BY stock_code",
        data_dir,
    )
    result_df = (
        profiling.approx_product_reach(spark, data_dir)
        .orderBy("stock_code")
        .drop("stock_code")
        .toPandas()
    )
    np.testing.assert_allclose(result_df.to_numpy(), expected_df.to_numpy(), rtol=0.05)


def test_approx_distinct_counts_for_hot_key_include_empty_strings_but_not_nulls(spark):
    sales_df = spark.range(200_000).selectExpr(
        "'HOT' AS stock_code",
        "string(id) AS invoice",
        "string(NULL) AS customer_id",
        "'' AS description",
    )
    (row,) = estimate_product_distinct_counts(sales_df).collect()
    assert (row.invoices, row.customers, row.descriptions) == (
        pytest.approx(200_000, rel=0.05),
        0,
        1,
    )
