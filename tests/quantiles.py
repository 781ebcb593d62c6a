"""Shared metrics and assertions for quantile forecasts."""

import numpy as np
import pandas as pd

QUANTILE_COLUMNS = ["p10", "p25", "p50", "p75", "p90"]
QUANTILE_LEVELS = np.array([0.1, 0.25, 0.5, 0.75, 0.9])


def pinball_loss(actual, forecast, levels=QUANTILE_LEVELS) -> float:
    error = np.asarray(actual, float)[..., None] - np.asarray(forecast)
    return np.maximum(levels * error, (levels - 1) * error).mean()


def assert_valid_quantiles(forecasts: pd.DataFrame) -> None:
    values = forecasts[QUANTILE_COLUMNS].to_numpy()
    assert (
        np.isfinite(values).all()
        and (values >= 0).all()
        and (np.diff(values) >= 0).all()
    )


def assert_calibrated(forecasts: pd.DataFrame) -> None:
    for column, level in zip(QUANTILE_COLUMNS, QUANTILE_LEVELS, strict=True):
        assert (forecasts.actual < forecasts[column]).mean() - 0.005 <= level
        assert level <= (forecasts.actual <= forecasts[column]).mean() + 0.005
