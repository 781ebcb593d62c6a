"""Tests for model fitting: quantile regression loss and convergence."""

from dataclasses import replace
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from shelfcast.models.linear_quantiles import fit_quantile_regression
from shelfcast.sources.store import Table
from shelfcast.sources.tables import create_small_dataframe
from tests.comparison import rows_of
from tests.quantiles import pinball_loss


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def test_quantile_regression_minimizes_pinball_loss(spark):
    rng = np.random.default_rng(0)
    means = rng.integers(0, 40, size=25)
    targets = rng.poisson(1 + means[:, None], size=(25, 4)) * (
        rng.random((25, 4)) < 0.8
    )
    rows = list(zip(means[:, None].tolist(), targets.tolist()))
    windows_df = create_small_dataframe(
        spark, rows, "history array<int>, target array<int>"
    )
    x, y = np.repeat(means, 4), targets.ravel()
    # At least one optimal line passes through two data points, so checking all pairs finds the minimum loss.
    candidate_fits = [
        y[i] + (y[j] - y[i]) / (x[j] - x[i]) * (x - x[i])
        for i, j in combinations(range(100), 2)
        if x[i] != x[j]
    ]
    for row in fit_quantile_regression(windows_df, spans=[1]).collect():
        level = np.array([row.percentile / 100])
        assert row.examples == 100
        assert row.loss == pytest.approx(
            pinball_loss(y, (row.intercept + row.w1 * x)[:, None], level)
        )
        assert row.loss <= 1.005 * min(
            pinball_loss(y, fitted[:, None], level) for fitted in candidate_fits
        )
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_quantile_regression(windows_df, spans=[1], max_passes=1)
