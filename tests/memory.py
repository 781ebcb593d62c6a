"""Helper for measuring the peak memory usage of numeric code."""

import tracemalloc


def measure_peak_memory_mb(func) -> float:
    """Return the peak memory allocated by ``func()`` in MB, including NumPy arrays."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()
