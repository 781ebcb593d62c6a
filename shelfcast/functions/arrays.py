"""Array statistics for time series stored as one row per product."""


def sorted_quantile(
    values: str, quantile: str | float, transform: str = "double"
) -> str:
    """Return the linearly interpolated quantile of a sorted array, or null if it is empty.

    ``transform`` names a monotonically increasing SQL function applied to the values before interpolation.
    """
    position = f"(double({quantile}) * (size({values}) - 1))"
    low = f"{transform}(get({values}, int(floor({position}))))"
    high = f"{transform}(get({values}, int(ceil({position}))))"
    return f"({low} + ({position} - floor({position})) * ({high} - {low}))"


def total(values: str, zero: str = "0L") -> str:
    """Sum an array. The result has the type of ``zero``."""
    return f"aggregate({values}, {zero}, (so_far, item) -> so_far + item)"


def mean(values: str) -> str:
    """Return the mean of an array, or null if it is empty."""
    return f"try_divide({total(values, '0D')}, size({values}))"


def sample_stddev(values: str, center: str) -> str:
    """Return the sample standard deviation of an array with mean ``center``, or null for fewer than two values."""
    sum_squares = f"aggregate({values}, 0D, (so_far, item) -> so_far + (item - {center}) * (item - {center}))"
    return f"IF(size({values}) > 1, sqrt({sum_squares} / (size({values}) - 1)), NULL)"


def is_valid_vector(vector: str, size: int) -> str:
    """Check whether the array consists of exactly ``size`` finite numbers."""
    # array_contains returns null, not false, when the array has a null element.
    return (
        f"coalesce(size({vector}) = {size} AND array_max({vector}) < float('inf')"
        f" AND NOT array_contains({vector}, float('-inf')), false)"
    )
