"""Count the tokens in a corpus without materializing token IDs.

Subword pieces are counted once per distinct pre-token in the corpus. These counts are joined to each
document's pre-token frequencies, and the products are summed. The join is split in two: the most frequent
pre-tokens use a map-side join against a bounded lookup table, which removes all hot keys and most rows,
while the rare ones go through a shuffle join.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import collect_most_frequent, stored, sanitize_text
from shelfcast.llm.pretokens import Vocabulary
from shelfcast.llm.ragged import list_sums, parent_indices
from shelfcast.llm.words import batch_slices
from shelfcast.operators.shards import Batches

# Limits for the lookup table shipped with each task: number of pre-tokens, and bytes per pre-token.
FREQUENT_PRE_TOKENS = 500_000
_FREQUENT_BYTES = 48
_ROWS_BEFORE_SHUFFLE = 1_000_000


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_lookup_size: int = FREQUENT_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer_file`` is a ``tokenizers`` JSON file. Counts match that library's, excluding BOS and EOS tokens.
    Null or empty text counts as 0, and text is never truncated. Duplicate rows and null IDs are preserved, and
    other columns are ignored. ``max_lookup_size`` affects only the query plan, not the result.
    """
    vocabulary = Vocabulary.from_file(tokenizer_file)
    docs = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    pre_token_stats = stored(piece_counts(docs, vocabulary), "piece-counts")
    short_pre_tokens = pre_token_stats.where(
        F.octet_length("pre_token") <= _FREQUENT_BYTES
    )
    lookup = _PieceCountLookup(
        collect_most_frequent(short_pre_tokens, "frequency", max_lookup_size)
    )

    def compute_frequencies(batches: Batches) -> Batches:
        for batch in batch_slices(batches):
            yield _document_frequencies(batch, vocabulary, lookup)

    schema = "doc_id long, n_bytes long, n_tokens long, rare array<struct<pre_token: string, uses: long>>"
    # Materialize the rows to stabilize the generated IDs, which distinguish duplicate rows.
    with_row_ids = docs.mapInArrow(compute_frequencies, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )
    doc_counts = stored(with_row_ids, "pre-token-frequencies")
    rare_counts = (
        doc_counts.select("row", F.inline("rare"))
        .join(pre_token_stats.hint("shuffle_hash"), "pre_token")
        .groupBy("row")
        .agg(F.sum(F.col("uses") * F.col("pieces")).alias("rare_tokens"))
    )
    return doc_counts.join(rare_counts, "row", "left").selectExpr(
        "doc_id", "n_bytes", "n_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


def piece_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``pre_token`` with its corpus ``frequency`` and number of subword ``pieces``."""

    def count_pre_tokens(batches: Batches) -> Batches:
        partial_counts = []
        for batch in batch_slices(batches):
            pre_tokens = vocabulary.pre_tokens(batch["text"])
            partial_counts.append(
                pa.table(
                    {
                        "pre_token": pre_tokens.distinct,
                        "frequency": np.bincount(pre_tokens.codes),
                    }
                )
            )
            if sum(map(len, partial_counts)) >= _ROWS_BEFORE_SHUFFLE:
                yield from _sum_frequencies(partial_counts)
                partial_counts = []
        if partial_counts:
            yield from _sum_frequencies(partial_counts)

    def add_piece_counts(batches: Batches) -> Batches:
        for batch in batches:
            yield batch.append_column(
                "pieces", pa.array(vocabulary.count_pieces(batch["pre_token"]))
            )

    return (
        docs.select(sanitize_text("text").alias("text"))
        .mapInArrow(count_pre_tokens, "pre_token string, frequency long")
        .groupBy("pre_token")
        .agg(F.sum("frequency").alias("frequency"))
        .mapInArrow(add_piece_counts, "pre_token string, frequency long, pieces long")
    )


class _PieceCountLookup:
    """Lookup table of piece counts for frequent pre-tokens. Its hash index is built once per task."""

    def __init__(self, counts: pa.Table):
        self._pre_tokens = counts["pre_token"].combine_chunks()
        self._pieces = np.append(counts["pieces"].to_numpy(), -1).astype(np.int16)

    def of(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return each pre-token's piece count, or -1 if it is not in the table."""
        return self._pieces[
            self._index.get_indexer(pre_tokens.to_numpy(zero_copy_only=False))
        ].astype(np.int64)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._pre_tokens.to_numpy(zero_copy_only=False), dtype=object)


def _sum_frequencies(partial_counts: list[pa.Table]) -> Iterator[pa.RecordBatch]:
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("pre_token", use_threads=False)
        .aggregate([("frequency", "sum")])
    )
    yield from totals.rename_columns({"frequency_sum": "frequency"}).to_batches()


def _document_frequencies(
    batch: pa.RecordBatch, vocabulary: Vocabulary, lookup: _PieceCountLookup
) -> pa.RecordBatch:
    """Return each document's token count from frequent pre-tokens, and its rare pre-tokens with their frequencies."""
    pre_tokens = vocabulary.pre_tokens(batch["text"])
    pairs, counts = np.unique(
        parent_indices(pre_tokens.offsets) << 32 | pre_tokens.codes, return_counts=True
    )
    codes = pairs & 0xFFFFFFFF
    doc_offsets = np.searchsorted(pairs, np.arange(len(batch) + 1) << 32)
    n_pieces = lookup.of(pre_tokens.distinct)[codes]
    rare_idx = np.flatnonzero(n_pieces < 0)
    rare_counts = pa.StructArray.from_arrays(
        [pre_tokens.distinct.take(codes[rare_idx]), counts[rare_idx]],
        ["pre_token", "uses"],
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "n_tokens": list_sums(counts * np.maximum(n_pieces, 0), doc_offsets),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, doc_offsets).astype(np.int32), rare_counts
            ),
        }
    )
