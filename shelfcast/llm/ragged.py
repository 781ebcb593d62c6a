"""Ragged arrays in NumPy: variable-length lists stored as a flat values array and boundary offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive lists to boundary offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def take_lists(
    values: np.ndarray, offsets: np.ndarray, selection: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the lengths of the selected lists."""
    starts = offsets[selection]
    lengths = offsets[1:][selection] - starts
    return values[concat_ranges(starts, lengths)], lengths


def list_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list along the first axis. Empty lists sum to 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs of equal values."""
    if not len(sorted_values):
        return np.zeros(1, np.int64)
    return np.concatenate(
        [
            [0],
            np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1,
            [len(sorted_values)],
        ]
    )


def bounded_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges with a total size of at most ``limit``. An oversized item gets its own range."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield start, end
        start = end


def to_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, which must not contain nulls."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list's raw bytes into an Arrow binary array, which Spark transfers without per-element overhead."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data_buffer]
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow binary or string array, which must not contain nulls."""
    blobs = blobs.cast(pa.large_binary())
    blobs = blobs.combine_chunks() if isinstance(blobs, pa.ChunkedArray) else blobs
    if not len(blobs):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = blobs.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
