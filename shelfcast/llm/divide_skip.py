"""T-occurrence search in one shard of an inverted index.

Implements DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate
String Searches" (ICDE 2008), with two optimizations for near-duplicates. Shingles with identical posting
lists share one weighted list, and the heap advances by pages of slots, so numpy can vectorize the counting.
"""

import heapq
import math
from bisect import bisect_left
from typing import NamedTuple, Self

import numpy as np

from shelfcast.llm.ragged import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    take_lists,
)
from shelfcast.llm.words import mix64

PAGE_SLOTS = 128
# The paper's coefficient for splitting posting lists into long and short ones.
_MU = 0.0085
_PROBE_BATCH_SIZE = 1 << 20


class InvertedLists(NamedTuple):
    """Inverted index over a shard's shingle sets, each identified by its slot number.

    ``shingles`` is sorted, and ``list_of[i]`` is the posting list id of ``shingles[i]``. Posting list ``j``
    is ``slots[limits[j]:limits[j + 1]]``, in ascending order.
    """

    shingles: np.ndarray
    list_of: np.ndarray
    slots: np.ndarray
    limits: np.ndarray

    @classmethod
    def of_sets(cls, shingles: np.ndarray, offsets: np.ndarray) -> Self:
        order = np.argsort(shingles, kind="stable")
        sorted_shingles = shingles[order]
        slots = parent_indices(offsets)[order]
        runs = run_offsets(sorted_shingles)
        signatures = list_sums(mix64(slots.view(np.uint64) + np.uint64(1)), runs)
        _, unique_indices, list_of = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        postings, lengths = take_lists(slots, runs, unique_indices)
        return cls(
            sorted_shingles[runs[:-1]], list_of, postings, lengths_to_offsets(lengths)
        )

    def lists_with(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a query's posting list ids and their weights (the number of query shingles per list)."""
        positions = np.minimum(
            np.searchsorted(self.shingles, shingles), len(self.shingles) - 1
        )
        return np.unique(
            self.list_of[positions[self.shingles[positions] == shingles]],
            return_counts=True,
        )

    def lists_by_slot(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the ``lists_with`` result for each set in the shard."""
        order = np.argsort(self.slots, kind="stable")
        weights = np.bincount(self.list_of)
        by_slot = np.split(
            parent_indices(self.limits)[order], run_offsets(self.slots[order])[1:-1]
        )
        return [(list_ids, weights[list_ids]) for list_ids in by_slot]


class DivideSkip:
    """Finds the slots whose weighted occurrence count in a query's posting lists meets a threshold."""

    def __init__(self, index: InvertedLists):
        self._slots = index.slots
        self._plain_slots = index.slots.tolist()
        self._limits = index.limits
        self._lengths = np.diff(index.limits)
        # Pack list id and slot into one sorted key so a single binary search can probe many lists.
        self._keys = parent_indices(index.limits) << 32 | index.slots

    def search(
        self, list_ids: np.ndarray, weights: np.ndarray, threshold: int, slot_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots below ``slot_limit`` with a weighted overlap of at least ``threshold``, and the overlaps."""
        if weights.sum() < threshold:
            return list_ids[:0], weights[:0]
        longest_first = np.argsort(-self._lengths[list_ids], kind="stable")
        list_ids = list_ids[longest_first]
        weights = weights[longest_first]
        max_long_weight = min(
            threshold / (_MU * math.log2(self._lengths[list_ids[0]]) + 1), threshold - 1
        )
        n_long = np.searchsorted(np.cumsum(weights), max_long_weight, "right")

        short_threshold = threshold - int(weights[:n_long].sum())
        slots, overlaps = self._merge_skip(
            list_ids[n_long:], weights[n_long:], short_threshold, slot_limit
        )
        if len(slots):
            batch_size = max(_PROBE_BATCH_SIZE // len(slots), 1)
            for start in range(0, n_long, batch_size):
                batch = slice(start, min(start + batch_size, n_long))
                overlaps += weights[batch] @ self._probe(list_ids[batch], slots)
        return slots[overlaps >= threshold], overlaps[overlaps >= threshold]

    def _probe(self, list_ids: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """Return a boolean matrix indicating whether each posting list contains each slot."""
        probe_keys = list_ids[:, None] << 32 | slots
        return (
            self._keys.take(np.searchsorted(self._keys, probe_keys), mode="clip")
            == probe_keys
        )

    def _merge_skip(
        self, list_ids: np.ndarray, weights: np.ndarray, threshold: int, slot_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge posting lists with a heap, skipping pages where their total weight can't reach ``threshold``."""
        slots = self._plain_slots
        cursors = zip(
            self._limits[list_ids].tolist(),
            self._limits[list_ids + 1].tolist(),
            weights.tolist(),
            strict=True,
        )
        heap = [
            (slots[pos] // PAGE_SLOTS, pos, end, weight)
            for pos, end, weight in cursors
            if slots[pos] < slot_limit
        ]
        heapq.heapify(heap)
        segments, segment_weights = [], []
        while heap:
            page, popped, popped_weight = heap[0][0], [], 0
            while heap and (
                heap[0][0] == page or popped_weight + heap[0][3] < threshold
            ):
                popped.append(heapq.heappop(heap))
                popped_weight += popped[-1][3]
            meets_threshold = popped_weight >= threshold
            if not (meets_threshold or heap):
                break
            next_slot = PAGE_SLOTS * (page + 1 if meets_threshold else heap[0][0])
            for _, pos, end, weight in popped:
                next_pos = bisect_left(slots, next_slot, pos, end)
                if meets_threshold:
                    segments.append(self._slots[pos:next_pos])
                    segment_weights.append(weight)
                if next_pos < end and slots[next_pos] < slot_limit:
                    heapq.heappush(
                        heap, (slots[next_pos] // PAGE_SLOTS, next_pos, end, weight)
                    )
        if not segments:
            return list_ids[:0], weights[:0]
        counts = np.bincount(
            np.concatenate(segments),
            np.repeat(segment_weights, [len(segment) for segment in segments]),
        )[:slot_limit]
        matched_slots = np.flatnonzero(counts >= threshold)
        return matched_slots, counts[matched_slots].astype(np.int64)
