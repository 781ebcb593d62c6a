"""Linear quantile regression of daily demand on a product's trailing means.

Spark ML has no quantile loss, so this uses the majorise-minimise method (Hunter and Lange, 2000), a form of
iteratively reweighted least squares. Each pass aggregates the small normal equations for all percentiles
and several step sizes at once, so it also performs the line search that speeds up convergence.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import inf

import numpy as np
from pyspark.sql import DataFrame

from shelfcast.defaults import PERCENTILES
from shelfcast.functions.arrays import mean
from shelfcast.operators.shards import Batches, cached_shards, to_matrix
from shelfcast.sources.tables import create_small_dataframe
from shelfcast.sources.workspace import checkpoint

_STEP_SIZES = np.array([1.0, 2.0, 5.0])
# Absolute tolerance, in demand units: a loss change this small is not progress, even if the loss is near zero.
_NEGLIGIBLE_LOSS = 2e-5
_WINDOW_BATCH_SIZE = 2048


@dataclass
class _SolverState:
    """Solver state for one quantile: the candidate coefficients for the next pass, and the best so far.

    Absolute residuals are floored at ``smoothing``, whose ratio to the loss halves with every pass.
    """

    level: float
    candidates: np.ndarray
    smoothing: float = 1.0
    best: np.ndarray | None = None
    best_loss: float = inf
    last_loss: float = inf
    passes: int = 0
    quiet_passes: int = 0

    def advance(self, mean_stats: np.ndarray, tolerance: float) -> None:
        """Select the candidate with the lowest loss and generate the next candidates along its Newton step."""
        best_index = mean_stats[:, 0].argmin()
        coefficients = self.candidates[best_index]
        n_features = self.candidates.shape[1]
        (loss,), descent, hessian = np.split(
            mean_stats[best_index], [1, 1 + n_features]
        )
        if loss < self.best_loss:
            self.best, self.best_loss = coefficients, float(loss)
        within_tolerance = (
            abs(self.last_loss - loss) <= tolerance * loss + _NEGLIGIBLE_LOSS
        )
        self.quiet_passes = self.quiet_passes + 1 if within_tolerance else 0
        self.passes += 1
        self.last_loss, self.smoothing = loss, max(loss / 2**self.passes, 1e-6)
        step = (
            np.linalg.pinv(hessian.reshape(n_features, n_features), hermitian=True)
            @ descent
        )
        self.candidates = coefficients + np.outer(_STEP_SIZES, step)


def fit_quantile_regression(
    windows: DataFrame,
    spans: Sequence[int] = (7, 28, 90),
    percentiles: Sequence[int] = PERCENTILES,
    tolerance: float = 5e-4,
    max_passes: int = 100,
) -> DataFrame:
    """Fit an intercept and weights per percentile, minimising the pinball loss over all target days.

    The features are the means of each window's last ``spans`` history days. A percentile converges when
    the relative change in its loss is at most ``tolerance`` for two consecutive passes. Raises
    ``ArithmeticError`` if that takes more than ``max_passes``.
    """
    mean_exprs = ", ".join(mean(f"slice(history, -{days}, {days})") for days in spans)
    states = {
        percentile: _SolverState(percentile / 100, np.zeros((1, len(spans) + 1)))
        for percentile in percentiles
    }
    active = list(states.values())
    with cached_shards(
        checkpoint(windows.selectExpr(f"array(1D, {mean_exprs}) AS features", "target"))
    ) as shards:
        while active:
            totals = shards.sum(partial(_normal_equations, active))
            n_examples, sums = int(totals[0]), totals[1:].reshape(
                len(active), len(active[0].candidates), -1
            )
            for state, state_sums in zip(active, sums, strict=True):
                state.advance(state_sums / max(n_examples, 1), tolerance)
            active = [state for state in active if state.quiet_passes < 2]
            if active and active[0].passes >= max_passes:
                levels = [state.level for state in active]
                raise ArithmeticError(
                    f"quantiles {levels} have not converged after {max_passes} passes"
                )
    rows = [
        (percentile, n_examples, *state.best.tolist(), state.best_loss)
        for percentile, state in states.items()
    ]
    weight_fields = ", ".join(f"w{days} double" for days in spans)
    schema = f"percentile int, examples bigint, intercept double, {weight_fields}, loss double"
    return create_small_dataframe(
        windows.sparkSession, rows if n_examples else [], schema
    )


def _normal_equations(searches: Sequence[_SolverState], batches: Batches) -> np.ndarray:
    """Return the example count, followed by ``_candidate_sums`` for every solver state and candidate."""
    n_candidates, n_features = searches[0].candidates.shape
    n_examples = 0
    sums = np.zeros(
        (len(searches), n_candidates, 1 + n_features + n_features * n_features)
    )
    for batch in batches:
        for start in range(0, len(batch), _WINDOW_BATCH_SIZE):
            chunk = batch.slice(start, _WINDOW_BATCH_SIZE)
            features, targets = to_matrix(chunk["features"]), to_matrix(chunk["target"])
            n_examples += targets.size
            for i, state in enumerate(searches):
                sums[i] += [
                    _candidate_sums(state, candidate, features, targets)
                    for candidate in state.candidates
                ]
    return np.append(n_examples, sums)


def _candidate_sums(
    state: _SolverState,
    coefficients: np.ndarray,
    features: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Return the total loss, and the descent direction and Hessian of its quadratic majoriser."""
    residuals = targets - (features @ coefficients)[:, None]
    abs_residuals = np.abs(residuals)
    asymmetry = 2 * state.level - 1
    weights = 1 / np.maximum(abs_residuals, state.smoothing)
    descent = features.T @ (
        np.einsum("wd,wd->w", weights, residuals) + asymmetry * targets.shape[1]
    )
    hessian = features.T @ (features * weights.sum(axis=1, keepdims=True))
    return np.concatenate(
        [
            [(abs_residuals.sum() + asymmetry * residuals.sum()) / 2],
            descent,
            hessian.ravel(),
        ]
    )
