"""Pack documents into training sequences that all have the same source mixture.

Each source is a queue of document tokens, and deficit round-robin decides how many tokens each queue
contributes to each context window. Planning uses only token counts: a running total gives each document's
queue offset, and each task processes a range of rounds, starting from the deficits of earlier rounds. Token
ids are computed once and attached to the plan in a single join. The result is independent of partitioning.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import stored, sanitize_text
from shelfcast.llm.pretokens import Vocabulary
from shelfcast.llm.ragged import (
    bounded_ranges,
    from_blobs,
    lengths_to_offsets,
    run_offsets,
    concat_ranges,
    to_blobs,
)
from shelfcast.llm.round_robin import RoundRobin
from shelfcast.llm.words import SLICE_BYTES, batch_slices
from shelfcast.operators.ordering import with_running_total
from shelfcast.operators.shards import Batches, to_struct
from shelfcast.sources.tables import create_small_dataframe

CONTEXT_LENGTH = 2048
# Weighted sources get dedicated queues first, then the largest sources. The rest share the last queue proportionally.
MAX_QUEUES = 512
ROUNDS_PER_TASK = 1024
_CUTS_SCHEMA = "row long, cuts array<struct<start: int, position: long>>"
_PIECE_SCHEMA = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


def pack_mixture(
    docs: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    window: int = CONTEXT_LENGTH,
    weights: Mapping[str | None, float] | None = None,
    rounds_per_task: int = ROUNDS_PER_TASK,
) -> DataFrame:
    """Split ``docs`` (``doc_id``, ``text``, ``source``) into pieces and assign each piece to a sequence.

    Each document is tokenized and terminated with ``eos_id``, so null or empty text yields only that token, and
    long text spans multiple sequences. Every token belongs to exactly one piece, and every sequence but the last
    is full. A piece has a ``start`` and ``length`` within its document of ``doc_tokens`` tokens, a target
    ``sequence_id`` and ``offset``, and its ``ids`` encoded as little-endian uint32.

    ``weights`` sets each source's target proportion and defaults to its share of all tokens. When a source is
    exhausted, its share is redistributed; unweighted sources are packed last. Null is treated as a regular source.
    Queue order is randomized by a hash of id, text and source. Duplicate rows are packed separately, null ids
    are preserved, and other columns are ignored.
    """
    if window < 1 or not all(
        0 <= weight < np.inf for weight in (weights or {}).values()
    ):
        raise ValueError(
            "the window needs a token or more, and weights are finite and not negative"
        )
    vocabulary = Vocabulary.from_file(tokenizer_file)
    id_dtype = np.min_scalar_type(max(vocabulary.id_count() - 1, eos_id))
    # Materialize the rows so that the generated row ids, which distinguish duplicates, stay stable.
    with_row_ids = _tokenize(docs, vocabulary, eos_id, id_dtype).withColumn(
        "row", F.monotonically_increasing_id()
    )
    tokenized = stored(with_row_ids, "token-ids")

    queued, schedule = _assign_queues(tokenized.drop("ids"), window, weights)
    split_points = (
        _explode_round_ranges(queued, schedule, rounds_per_task)
        .groupBy("stretch")
        .applyInArrow(
            lambda group: _pack_round_range(group, schedule, rounds_per_task, window),
            _CUTS_SCHEMA,
        )
        .groupBy("row")
        .agg(F.flatten(F.sort_array(F.collect_list("cuts"))).alias("cuts"))
    )

    def split_into_pieces(batches: Batches) -> Batches:
        for batch in batches:
            for start, end in bounded_ranges(
                batch["doc_tokens"].to_numpy(), SLICE_BYTES
            ):
                yield _pieces(batch[start:end], id_dtype, window)

    planned = tokenized.drop("draw").join(split_points.hint("shuffle_hash"), "row")
    return planned.drop("row").mapInArrow(split_into_pieces, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``piece_offsets`` for attention masking, and padded ``ids``.

    Each sequence is padded to ``window`` tokens unless its length is already a power of two.
    """
    pad_length_expr = f"IF(bit_count(n_tokens) = 1, 0, {window} - n_tokens)"
    pad_hex = pad_id.to_bytes(4, "little").hex()
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "parts.offset AS piece_offsets",
            f"concat(reduce(parts.ids, X'', (a, b) -> concat(a, b)), unhex(repeat('{pad_hex}', int({pad_length_expr})))) AS ids",
        )
    )


def _tokenize(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, id_dtype: np.dtype
) -> DataFrame:
    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batch_slices(batches):
            ids, offsets = vocabulary.ids(batch["text"])
            ids_with_eos = np.insert(ids.astype(id_dtype), offsets[1:], eos_id)
            lengths = np.diff(offsets) + 1
            with_counts = batch.drop_columns("text").append_column(
                "doc_tokens", pa.array(lengths)
            )
            yield with_counts.append_column(
                "ids", to_blobs(ids_with_eos, lengths_to_offsets(lengths))
            )

    return docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(F.col("source").cast("string")).alias("source"),
        F.xxhash64("doc_id", "text", "source").alias("draw"),
        sanitize_text("text").alias("text"),
    ).mapInArrow(
        tokenize_batches,
        "doc_id long, source string, draw long, doc_tokens long, ids binary",
    )


def _assign_queues(
    docs: DataFrame, window: int, weights: Mapping[str | None, float] | None
) -> tuple[DataFrame, RoundRobin]:
    """Return each document's ``queue`` and token offset (``queue_start``), along with the round-robin schedule."""
    if weights and len(weights) >= MAX_QUEUES:
        raise ValueError(f"fewer than {MAX_QUEUES} sources can have a weight")
    spark = docs.sparkSession
    weight_rows = [
        (source, float(weight)) for source, weight in (weights or {}).items()
    ]
    sources = (
        docs.groupBy("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .join(
            F.broadcast(
                create_small_dataframe(spark, weight_rows, "name string, weight double")
            ),
            F.expr("source <=> name"),
            "left",
        )
        .orderBy(F.col("weight").isNull(), F.desc("tokens"), "source")
        .limit(MAX_QUEUES - 1)
        .collect()
    )
    token_counts = [source.tokens for source in sources]
    queue_totals = np.array(
        [
            *token_counts,
            (docs.agg(F.sum("doc_tokens")).first()[0] or 0) - sum(token_counts),
        ],
        np.int64,
    )
    queue_weights = np.array([*(source.weight or 0.0 for source in sources), 0.0])

    queue_lookup = create_small_dataframe(
        spark,
        [(row.source, i) for i, row in enumerate(sources)],
        "name string, own_queue long",
    )
    queued = docs.join(
        F.broadcast(queue_lookup), F.expr("source <=> name"), "left"
    ).selectExpr(
        "row",
        "source",
        "doc_tokens",
        "draw",
        f"coalesce(own_queue, {len(sources)}) AS queue",
    )
    sort_cols = ["draw", "row"]
    in_shared_queue = F.col("queue") == len(sources)
    if queue_totals[-1]:
        dedicated = queued.filter(~in_shared_queue).withColumn("progress", F.lit(0.0))
        queued = dedicated.unionByName(_with_progress(queued.filter(in_shared_queue)))
        sort_cols = ["progress", *sort_cols]
    with_offsets = with_running_total(
        queued.drop("source"), "doc_tokens", sort_cols, by=["queue"]
    )
    schedule = RoundRobin(queue_totals, queue_weights, window)
    return (
        with_offsets.selectExpr(
            "row", "queue", "total_before AS queue_start", "doc_tokens"
        ),
        schedule,
    )


def _with_progress(docs: DataFrame) -> DataFrame:
    """Add ``progress``, the fraction of the source's tokens that precede an offset within the document.

    The offset is jittered per source. A fixed one would put all single-document sources at the same position.
    """
    jitter_expr = "(xxhash64(source) / pow(2, 64) + 0.5) * doc_tokens"
    return with_running_total(
        docs, "doc_tokens", ["draw", "row"], by=["source"]
    ).selectExpr(
        *docs.columns, f"(total_before + {jitter_expr}) / group_total AS progress"
    )


def _explode_round_ranges(
    queued: DataFrame, schedule: RoundRobin, rounds_per_task: int
) -> DataFrame:
    """Explode each document into one row per range of rounds (``stretch``) in which it may be scheduled."""

    def add_range_ids(batches: Batches) -> Batches:
        for batch in batches:
            queues, starts, lengths = (
                batch[name].to_numpy()
                for name in ("queue", "queue_start", "doc_tokens")
            )
            first, last = (
                schedule.round_of(queues, offsets) // rounds_per_task
                for offsets in (starts, starts + lengths - 1)
            )
            exploded = batch.drop_columns("doc_tokens").take(
                np.repeat(np.arange(len(batch)), last - first + 1)
            )
            yield exploded.append_column(
                "stretch", pa.array(concat_ranges(first, last - first + 1))
            )

    return queued.mapInArrow(
        add_range_ids, "row long, queue long, queue_start long, stretch long"
    )


def _pack_round_range(
    docs: pa.Table, schedule: RoundRobin, rounds_per_task: int, window: int
) -> pa.Table:
    """Compute split points for one range of rounds. A piece starts at every grant, window or document boundary."""
    first_round = docs["stretch"][0].as_py() * rounds_per_task
    grants = schedule.grants(first_round, first_round + rounds_per_task)
    if not len(grants.length):
        return pa.table({})
    # Treat the queues as concatenated so that every token has a single global index.
    queue_offsets = lengths_to_offsets(schedule.totals)
    grant_starts = queue_offsets[grants.queue] + grants.queue_start
    docs = docs.sort_by([("queue", "ascending"), ("queue_start", "ascending")])
    doc_starts = (
        queue_offsets[docs["queue"].to_numpy()] + docs["queue_start"].to_numpy()
    )

    window_boundaries = np.arange(
        -(-grants.position[0] // window) * window,
        grants.position[-1] + grants.length[-1],
        window,
    )
    boundary_grants = np.searchsorted(grants.position, window_boundaries, "right") - 1
    window_starts = (
        grant_starts[boundary_grants]
        + window_boundaries
        - grants.position[boundary_grants]
    )
    starts = np.unique(np.concatenate([grant_starts, window_starts, doc_starts]))

    grant_order = np.argsort(grant_starts)
    grant_indices = grant_order[
        np.searchsorted(grant_starts[grant_order], starts, "right") - 1
    ]
    offset_in_grant = starts - grant_starts[grant_indices]
    is_scheduled = (offset_in_grant >= 0) & (
        offset_in_grant < grants.length[grant_indices]
    )
    starts = starts[is_scheduled]
    positions = (grants.position[grant_indices] + offset_in_grant)[is_scheduled]
    doc_indices = np.searchsorted(doc_starts, starts, "right") - 1
    list_offsets = run_offsets(doc_indices)
    split_points = to_struct(
        {
            "start": (starts - doc_starts[doc_indices]).astype(np.int32),
            "position": positions,
        }
    )
    splits_by_doc = pa.ListArray.from_arrays(
        list_offsets.astype(np.int32), split_points
    )
    return pa.table(
        {"row": docs["row"].take(doc_indices[list_offsets[:-1]]), "cuts": splits_by_doc}
    )


def _pieces(docs: pa.RecordBatch, id_dtype: np.dtype, window: int) -> pa.RecordBatch:
    """Split documents at the sorted split points in ``cuts``. Each piece ends where the next one starts."""
    ids, doc_offsets = from_blobs(docs["ids"], id_dtype)
    doc_indices = np.repeat(
        np.arange(len(docs)), docs["cuts"].value_lengths().to_numpy()
    )
    starts, positions = (
        column.to_numpy().astype(np.int64)
        for column in docs["cuts"].flatten().flatten()
    )
    piece_offsets = np.append(doc_offsets[doc_indices] + starts, len(ids))
    return pa.record_batch(
        {
            **{
                name: docs[name].take(doc_indices)
                for name in ("doc_id", "source", "doc_tokens")
            },
            "start": starts,
            "length": np.diff(piece_offsets),
            "sequence_id": positions // window,
            "offset": positions % window,
            "ids": to_blobs(ids.astype("<u4"), piece_offsets),
        }
    )
