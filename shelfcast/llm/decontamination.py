"""Benchmark decontamination: detect exact and approximate matches of benchmark items in documents.

Items are bucketed by length into window sizes about 25% apart. For each size, a sliding window over the document
is fingerprinted with a SimHash of its word bigrams, and a multi-index lookup finds all item windows within a
Hamming radius. An item quoted verbatim has a window at distance 0, so it is always found. Each candidate is then
verified by comparing an item-length passage with the item, using the weighted Jaccard similarity of their
shingles. Shingles that occur in many items are down-weighted, so question boilerplate alone is weak evidence.
If no such passage passes verification, only the matched window is compared with the item's window. This detects
a quote of most of an item, unless it contains only boilerplate and omits the item's distinctive content.

Document text is not shuffled. The benchmark is sent to the tasks in bounded-size blocks, with one scan per block.
The cost per word grows with the items per block, and steeply with the radius: 7 costs an eighth as much as 11.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import row_key, sanitize_text, anti_join_by_key
from shelfcast.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_lists,
)
from shelfcast.llm.simhash import MAX_WINDOW, BitPrefixSums, HammingIndex
from shelfcast.llm.words import split_alphanumeric, text_slices
from shelfcast.operators.ordering import with_running_total
from shelfcast.sources.workspace import checkpoint

# Approximate number of shingles per benchmark block. The indexes use about 500 bytes per shingle.
BLOCK_SHINGLES = 200_000
_SLICE_BYTES = 1 << 19
_WINDOW_BATCH_SIZE = 1 << 14
_LEAK_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
        "similarity": pa.float64(),
    }
)
_LEAKS_SCHEMA = (
    "array<struct<item_id: long, first_word: long, n_words: long, similarity: double>>"
)


@dataclass(frozen=True)
class LeakCriteria:
    """Criteria for matching a passage to a benchmark item. Items under ``min_words`` are skipped as too generic."""

    shingle_words: int = 2
    radius: int = 11
    min_similarity: float = 0.75
    min_words: int = 8

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.min_words
            and 0 <= self.radius < 16
            and 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                "need 1 <= shingle_words <= min_words, a radius under 16 and a similarity in (0, 1]"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    test: LeakCriteria = LeakCriteria(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Find ``leaks`` of ``benchmark`` (``item_id``, ``text``) in each row of ``docs`` (``doc_id``, ``text``).

    Each leak has ``item_id``, ``similarity``, and the ``first_word`` and ``n_words`` of the best-matching passage,
    with ties broken by earliest position. For a partial match, these fields describe the best-matching window.
    Matching ignores case, punctuation and whitespace. Null and empty texts have no leaks, texts and items are
    never truncated, and each duplicate row gets a result. Items with a null id or text are dropped, and duplicate
    items count once. Null document ids are kept, and other columns are ignored.
    """
    keys = docs.select(row_key("doc_id", "text").alias("key"))
    empty_leaks = keys.limit(0).withColumn("leaks", F.array().cast(_LEAKS_SCHEMA))
    leaks_by_block = (
        _find_block_leaks(docs, block)
        for block in _iter_item_blocks(benchmark, test, block_shingles)
    )
    all_leaks = reduce(DataFrame.union, leaks_by_block, empty_leaks)
    leaks_by_doc = checkpoint(
        all_leaks.groupBy("key").agg(
            F.sort_array(F.flatten(F.collect_list("leaks"))).alias("leaks")
        )
    )
    return keys.join(leaks_by_doc, "key", "left").selectExpr(
        "key.id AS doc_id", "coalesce(leaks, array()) AS leaks"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    test: LeakCriteria = LeakCriteria(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Drop the documents in which ``find_leaks`` detects a leak, preserving all columns.

    A single-block benchmark is applied as a filter on the scan, so no text is shuffled however many documents are
    dropped. A task holds one block at a time, so matches from later blocks are removed with an anti join by key.
    """
    blocks = _iter_item_blocks(benchmark, test, block_shingles)
    if (first_block := next(blocks, None)) is None:
        return docs
    filtered_docs = docs.filter(
        F.size(first_block.leaks_column(sanitize_text("text"))) == 0
    )
    leaks_by_block = [_find_block_leaks(docs, block) for block in blocks]
    return (
        anti_join_by_key(
            filtered_docs,
            row_key("doc_id", "text"),
            reduce(DataFrame.union, leaks_by_block),
        )
        if leaks_by_block
        else filtered_docs
    )


def _iter_item_blocks(
    benchmark: DataFrame, test: LeakCriteria, block_shingles: int
) -> Iterator["ItemBlock"]:
    """Yield the benchmark items, collecting one block at a time to the driver."""
    items = _build_weighted_items(benchmark, test, block_shingles)
    for (block_id,) in items.select("block").distinct().collect():
        yield ItemBlock(items.filter(F.col("block") == block_id).toArrow(), test)


def _find_block_leaks(docs: DataFrame, block: "ItemBlock") -> DataFrame:
    """Return the ``leaks`` of a block's items by document ``key``, omitting documents with no leaks."""
    key = row_key("doc_id", "text").alias("key")
    leak = F.explode(block.leaks_column(sanitize_text("text"))).alias("leak")
    return checkpoint(
        docs.select(key, leak).groupBy("key").agg(F.collect_set("leak").alias("leaks"))
    )


def _build_weighted_items(
    benchmark: DataFrame, test: LeakCriteria, block_shingles: int
) -> DataFrame:
    """Return each item's ordered ``shingles``, their benchmark-wide IDF-style ``weights``, and its ``block``."""

    @F.arrow_udf("array<long>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        words = split_alphanumeric(texts)
        hashes, offsets = words.shingles(test.shingle_words)
        lengths = np.diff(offsets) * (np.diff(words.offsets) >= test.min_words)
        return to_lists(
            hashes[concat_ranges(offsets[:-1], lengths)].view(np.int64),
            lengths_to_offsets(lengths),
        )

    valid_items = benchmark.select(F.col("item_id").cast("long"), "text").dropna()
    items = checkpoint(
        valid_items.select(
            "item_id", extract_shingles(sanitize_text("text")).alias("shingles")
        ).distinct()
    )
    items = with_running_total(
        items.filter("size(shingles) > 0"), "size(shingles)", ["item_id", "shingles"]
    )
    occurrences = items.selectExpr(
        "item_id", "total_before", "posexplode(shingles) AS (place, shingle)"
    )
    item_counts = checkpoint(
        occurrences.groupBy("shingle").agg(
            F.count_distinct("total_before").alias("holders")
        )
    )
    return checkpoint(
        occurrences.join(item_counts, "shingle")
        .groupBy("item_id", "total_before")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "shingle", "holders"))).alias(
                "parts"
            )
        )
        .selectExpr(
            "item_id",
            "parts.shingle AS shingles",
            "transform(parts.holders, n -> 1 / (1 + ln(n))) AS weights",
            f"total_before DIV {block_shingles} AS block",
        )
    )


class ItemBlock:
    """A searchable block of benchmark items. The indexes are built lazily in each task."""

    def __init__(self, items: pa.Table, test: LeakCriteria):
        self._test = test
        self._ids = items["item_id"].to_pylist()
        shingles, self._offsets = from_lists(items["shingles"])
        self._shingles = shingles.view(np.uint64)
        self._weights, _ = from_lists(items["weights"])

    def leaks_column(self, text: Column) -> Column:
        @F.arrow_udf(_LEAKS_SCHEMA)
        def benchmark_leaks(texts: pa.Array) -> pa.Array:
            leaks_by_text = [
                leaks
                for batch in text_slices(texts, _SLICE_BYTES)
                for leaks in self.leaks(batch)
            ]
            return pa.array(leaks_by_text, pa.list_(_LEAK_TYPE))

        # Spark may inline a deterministic UDF into a filter, which would scan each text twice.
        return benchmark_leaks.asNondeterministic()(text)

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the best verified passage per text and item, falling back to the best verified window."""
        shingles, offsets = split_alphanumeric(texts).shingles(self._test.shingle_words)
        matches = defaultdict(list)
        for text_idx, item_idx, *match in self._candidates(shingles, offsets):
            matches[text_idx, item_idx].append(match)
        leaks_by_text = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), windows in sorted(matches.items()):
            text_shingles = shingles[offsets[text_idx] : offsets[text_idx + 1]]
            item_length = int(self._offsets[item_idx + 1] - self._offsets[item_idx])
            passages = {
                (text_start - item_start, 0, item_length)
                for text_start, item_start, _ in windows
            }
            if leak := self._best(item_idx, text_shingles, passages) or self._best(
                item_idx, text_shingles, windows
            ):
                leaks_by_text[text_idx].append(leak)
        return leaks_by_text

    def _candidates(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item index, text start, item start, size) for window pairs within the Hamming radius."""
        for batch_start in range(0, len(shingles), _WINDOW_BATCH_SIZE):
            prefix_sums = BitPrefixSums(
                shingles[
                    batch_start : batch_start + _WINDOW_BATCH_SIZE + MAX_WINDOW - 1
                ]
            )
            for size, (index, item_indices, item_starts) in self._indexes.items():
                windows, entries = index.search(
                    prefix_sums.fingerprints(size)[:_WINDOW_BATCH_SIZE]
                )
                text_indices = (
                    np.searchsorted(offsets, batch_start + windows, "right") - 1
                )
                candidates = np.column_stack(
                    [
                        text_indices,
                        item_indices[entries],
                        batch_start + windows - offsets[text_indices],
                        item_starts[entries],
                    ]
                )
                yield from (
                    (*pair, size)
                    for pair in candidates[
                        batch_start + windows + size <= offsets[text_indices + 1]
                    ].tolist()
                )

    def _best(
        self, item_idx: int, text_shingles: np.ndarray, matches: Iterable[Sequence[int]]
    ) -> tuple | None:
        """Return the leak for the most similar verified match, or None. A match is (text start, item start, size)."""
        best_leak, best_similarity = None, 0
        for text_start, item_start, size in sorted(matches):
            first_word = max(text_start, 0)
            match_slice = slice(
                self._offsets[item_idx] + item_start,
                self._offsets[item_idx] + item_start + size,
            )
            passage = text_shingles[first_word : text_start + size]
            similarity = self._similarity(match_slice, passage)
            is_better = (
                similarity >= self._test.min_similarity and similarity > best_similarity
            )
            if is_better and self._stands_for_item(item_idx, match_slice, passage):
                best_leak = (
                    self._ids[item_idx],
                    first_word,
                    len(passage) + self._test.shingle_words - 1,
                    similarity,
                )
                if (best_similarity := similarity) == 1:
                    break
        return best_leak

    def _stands_for_item(
        self, item_idx: int, match_slice: slice, passage: np.ndarray
    ) -> bool:
        """Check that the match spans the whole item, or its shingles are on average about as rare as the rest."""
        item_slice = slice(self._offsets[item_idx], self._offsets[item_idx + 1])
        if match_slice == item_slice:
            return True
        weights = self._weights[item_slice]
        is_quoted = np.isin(self._shingles[item_slice], passage)
        return (
            is_quoted.all()
            or weights[is_quoted].mean()
            >= self._test.min_similarity * weights[~is_quoted].mean()
        )

    def _similarity(self, match_slice: slice, passage: np.ndarray) -> float:
        """Return the weighted Jaccard similarity of two shingle multisets. Passage-only shingles have weight 1."""
        weights = dict(
            zip(
                self._shingles[match_slice].tolist(),
                self._weights[match_slice].tolist(),
                strict=True,
            )
        )
        item_counts = Counter(self._shingles[match_slice].tolist())
        passage_counts = Counter(passage.tolist())
        intersection_weight, union_weight = (
            math.fsum(
                count * weights.get(shingle, 1.0) for shingle, count in counts.items()
            )
            for counts in (item_counts & passage_counts, item_counts | passage_counts)
        )
        return intersection_weight / union_weight

    @cached_property
    def _indexes(self) -> dict[int, tuple[HammingIndex, np.ndarray, np.ndarray]]:
        """Map each window size to a Hamming index of that bucket's windows, plus each window's item index and start."""
        bucket_sizes = [1]
        while bucket_sizes[-1] < MAX_WINDOW:
            bucket_sizes.append(min(bucket_sizes[-1] * 5 // 4 + 1, MAX_WINDOW))
        lengths = np.diff(self._offsets)
        window_sizes = np.array(bucket_sizes)[
            np.searchsorted(bucket_sizes, lengths, "right") - 1
        ]
        prefix_sums = BitPrefixSums(self._shingles)
        indexes = {}
        for size in np.unique(window_sizes).tolist():
            bucket_items = np.flatnonzero(window_sizes == size)
            starts = concat_ranges(
                self._offsets[bucket_items], lengths[bucket_items] - size + 1
            )
            item_indices = parent_indices(self._offsets)[starts]
            index = HammingIndex(
                prefix_sums.fingerprints(size)[starts], self._test.radius
            )
            indexes[size] = index, item_indices, starts - self._offsets[item_indices]
        return indexes
