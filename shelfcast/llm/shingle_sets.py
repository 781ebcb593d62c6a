"""Word shingle sets for documents, and a cheap prefix filter that finds match candidates with no false negatives."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.ragged import (
    from_blobs,
    list_sums,
    lengths_to_offsets,
    run_offsets,
    concat_ranges,
    to_blobs,
)
from shelfcast.llm.words import batch_slices, mix64, split_on_whitespace
from shelfcast.operators.shards import Batches

POSTINGS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 256
_POSTING_SLICE_BYTES = 1 << 22
# Sentinel tag for a posting that represents multiple sets.
_MULTIPLE_SETS = 0


@dataclass(frozen=True)
class Similarity:
    """Match criterion: a Jaccard similarity of at least ``percent`` over ``shingle_words``-word shingles."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and the similarity is a percentage above 0"
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and their offsets."""
        hashes, offsets = split_on_whitespace(texts).shingles(self.shingle_words)
        hashes = hashes.view(np.int64)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        return hashes[is_new[:-1]], lengths_to_offsets(list_sums(is_new[:-1], offsets))

    def least_overlap(self, size):
        """Return the minimum number of shingles a set of this size shares with any matching set."""
        return -(-self.percent * size // 100)

    def links(self, overlap, size, other_size):
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def front_size(self, size: np.ndarray) -> np.ndarray:
        """Return a sorted set's prefix length: the number of hashes a match may lack, plus 10% of the set size."""
        return np.minimum(size - self.least_overlap(size) + -(-size // 10), size)

    def least_front_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between the prefixes of a set and any matching set.

        The smallest shared hashes fall in both prefixes, up to 10% of the smaller set's size.
        """
        return -(-self.least_overlap(size) // 10)


def compute_set_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute the set size, minimum hash and 128-bit fingerprint (``tag``, ``check``) of each (``key``, ``text``)."""

    def compute_signatures(batches: Batches) -> Batches:
        for batch in batch_slices(batches):
            hashes, offsets = similarity.sets(batch["text"])
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "tag": list_sums(hashes, offsets),
                    "check": list_sums(
                        mix64(hashes.view(np.uint64)).view(np.int64), offsets
                    ),
                    "n_shingles": np.diff(offsets),
                    "min_hash": np.append(hashes, 0)[offsets[:-1]],
                    "front_overlap": similarity.least_front_overlap(np.diff(offsets)),
                }
            )

    key_type = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(
        compute_signatures,
        f"key {key_type}, tag long, check long, n_shingles long, min_hash long, front_overlap long",
    )


def filter_candidate_sets(
    docs: DataFrame, signatures: DataFrame, similarity: Similarity
) -> DataFrame:
    """Filter distinct set ``signatures`` to those whose prefix shares enough hashes with other sets' prefixes.

    No set with a match is dropped. About a third of the shingles are shuffled, at roughly eight bytes each. The
    added ``anchor`` column identifies one of a set's shared hashes. Near-duplicates usually have the same anchor,
    and unlike the minimum hash, it cannot come from an edit unique to one document.
    """
    n_shingles = signatures.agg(F.sum("n_shingles")).first()[0] or 0
    n_postings = int(similarity.front_size(np.int64(n_shingles)))
    buckets = max(MIN_BUCKETS, -(-n_postings // POSTINGS_PER_BUCKET))
    shared_counts = (
        docs.select("text")
        .mapInArrow(
            partial(_emit_prefix_postings, similarity, buckets),
            "bucket long, marks binary, tags binary, known binary",
        )
        .groupBy("bucket")
        .applyInArrow(_count_shared_hashes, "tag long, shared long, anchor long")
        .groupBy("tag")
        .agg(F.sum("shared").alias("shared"), F.min("anchor").alias("anchor"))
    )
    return (
        signatures.join(shared_counts, "tag")
        .filter("shared >= front_overlap")
        .drop("shared")
    )


def _emit_prefix_postings(
    similarity: Similarity, buckets: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield prefix hash postings, packed by bucket. Within a bucket, 32-bit short hashes (``marks``) suffice.

    A hash shared by several sets in a slice is emitted only once, so boilerplate does not skew the buckets.
    Each set reports its count of such hashes as ``known``, in one posting keyed by their minimum short hash.
    """
    for batch in batch_slices(batches, _POSTING_SLICE_BYTES):
        hashes, offsets = similarity.sets(batch["text"])
        tags, distinct_idx = np.unique(list_sums(hashes, offsets), return_index=True)
        prefix_sizes = similarity.front_size(np.diff(offsets)[distinct_idx])
        prefixes = hashes[concat_ranges(offsets[distinct_idx], prefix_sizes)]
        hashes, first_idx, inverse, set_counts = np.unique(
            prefixes, return_index=True, return_inverse=True, return_counts=True
        )
        local_overlap = list_sums(
            set_counts[inverse] > 1, lengths_to_offsets(prefix_sizes)
        )
        posting_tags = np.where(
            set_counts > 1, _MULTIPLE_SETS, np.repeat(tags, prefix_sizes)[first_idx]
        )

        posting_hashes = mix64(
            np.concatenate([hashes, tags[local_overlap > 0]]).view(np.uint64)
        )
        short_hashes = posting_hashes.astype(np.uint32)
        short_hashes[len(hashes) :] = np.minimum.reduceat(
            short_hashes[inverse[set_counts[inverse] > 1]],
            lengths_to_offsets(local_overlap[local_overlap > 0])[:-1],
        )
        posting_tags = np.concatenate([posting_tags, tags[local_overlap > 0]])
        local_overlap = np.concatenate(
            [np.zeros_like(hashes), local_overlap[local_overlap > 0]]
        )
        bucket_ids = (posting_hashes >> np.uint64(32)).view(np.int64) % buckets
        order = np.argsort(bucket_ids << 32 | posting_tags & 0xFFFFFFFF)
        bucket_offsets = run_offsets(bucket_ids[order])
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[bucket_offsets[:-1]]],
                "marks": to_blobs(short_hashes[order], bucket_offsets),
                "tags": to_blobs(posting_tags[order], bucket_offsets),
                "known": to_blobs(
                    local_overlap[order].astype(np.uint32), bucket_offsets
                ),
            }
        )


def _count_shared_hashes(postings: pa.Table) -> pa.Table:
    """Return an upper bound on how many of each set's hashes in this bucket also occur in another set.

    Short hash collisions and duplicates of a set across slices can only increase the count.
    """
    short_hashes, _ = from_blobs(postings["marks"], np.uint32)
    order = np.argsort(short_hashes)
    tags = from_blobs(postings["tags"], np.int64)[0][order]
    local_overlap = from_blobs(postings["known"], np.uint32)[0][order]
    hash_offsets = run_offsets(short_hashes[order])
    is_shared = np.minimum.reduceat(tags, hash_offsets[:-1]) != np.maximum.reduceat(
        tags, hash_offsets[:-1]
    )
    overlap = np.maximum(
        local_overlap, np.repeat(is_shared, np.diff(hash_offsets))
    ).astype(np.int64)
    matches = pa.table(
        {"tag": tags, "mark": short_hashes[order].astype(np.int64), "shared": overlap}
    ).filter(overlap > 0)
    totals = matches.group_by("tag", use_threads=False).aggregate(
        [("shared", "sum"), ("mark", "min")]
    )
    return totals.rename_columns({"shared_sum": "shared", "mark_min": "anchor"})
