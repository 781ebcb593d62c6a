"""64-bit SimHash fingerprints of sliding windows, and exact search by Hamming distance."""

from collections.abc import Iterator

import numpy as np

from shelfcast.llm.ragged import bounded_ranges, lengths_to_offsets, concat_ranges

MAX_WINDOW = 255
_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_CANDIDATE_BATCH_SIZE = 1 << 20


class BitPrefixSums:
    """Per-bit prefix sums over a sequence of feature hashes, giving any window's bit counts in constant time.

    Each 64-bit sum packs eight counters. Overflows cancel on subtraction for windows of at most 255 features.
    """

    def __init__(self, hashes: np.ndarray):
        bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        self._sums = np.zeros((len(hashes) + 1, 8), np.uint64)
        np.cumsum(bits, axis=0, out=self._sums[1:])

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the SimHash (bitwise majority) of each sliding window of ``window_size`` features."""
        counts = (self._sums[window_size:] - self._sums[:-window_size]).view(np.uint8)
        return np.packbits(counts > window_size // 2).view(np.uint64)


class HammingIndex:
    """Multi-index hashing, based on Norouzi, Punjani and Fleet (CVPR 2012).

    Fingerprints within ``radius`` bits differ by at most ``radius // 4`` bits in at least one of their four blocks.
    Each block's table indexes a fingerprint under every value within that distance, so no match is missed.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        for block in _split_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            sizes = np.bincount(keys, minlength=_BLOCK_VALUES).astype(np.int32)
            self._tables.append(
                (sizes > 0, sizes, lengths_to_offsets(sizes).astype(np.int32), entries)
            )
        self._fingerprints = fingerprints

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the Hamming radius."""
        pairs = np.unique(
            np.concatenate([np.zeros(0, np.int64), *self._close_pairs(queries)])
        )
        return pairs >> 32, pairs & 0xFFFFFFFF

    def _close_pairs(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        for block, (is_occupied, sizes, starts, entries) in zip(
            _split_blocks(queries), self._tables, strict=True
        ):
            hit_idx = np.flatnonzero(is_occupied.take(block))
            keys = block[hit_idx]
            counts = sizes.take(keys)
            for start, end in bounded_ranges(counts, _CANDIDATE_BATCH_SIZE):
                query_idx = np.repeat(hit_idx[start:end], counts[start:end])
                candidate_idx = entries.take(
                    concat_ranges(starts.take(keys[start:end]), counts[start:end])
                )
                is_match = (
                    np.bitwise_count(
                        queries.take(query_idx) ^ self._fingerprints.take(candidate_idx)
                    )
                    <= self._radius
                )
                yield query_idx[is_match] << 32 | candidate_idx[is_match]


def _split_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
