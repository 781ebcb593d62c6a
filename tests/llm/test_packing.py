import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import packing, queries
from shelfcast.llm.packing import assemble_sequences, pack_mixture
from shelfcast.llm.pretokens import tokenizer_path
from shelfcast.llm.round_robin import CREDIT_PER_TOKEN, RoundRobin, allocate_quanta
from tests.llm.corpus import to_multiset, documents, generate_text

TOTAL_AND_WEIGHT = st.tuples(st.integers(0, 300), st.sampled_from([0, 1e-9, 0.3, 1, 7]))


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(queries.TOKENIZER)


def sequential_round_robin(totals, weights, window):
    """Run deficit round robin sequentially, yielding (queue, queue offset, length, round) for each grant."""
    sent = np.zeros_like(totals)
    deficits = [0] * len(totals)
    round_index = 0
    while (sent < totals).any():
        for queue, quantum in enumerate(
            allocate_quanta(weights, totals, sent < totals, window)
        ):
            deficits[queue] += quantum
            if length := min(
                deficits[queue] // CREDIT_PER_TOKEN, totals[queue] - sent[queue]
            ):
                yield queue, sent[queue], length, round_index
                deficits[queue] -= length * CREDIT_PER_TOKEN
                sent[queue] += length
        round_index += 1


def assert_gapless_and_full(pieces, window):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, window) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= window - piece.offset
        position += piece.length


@settings(deadline=None)
@given(st.lists(TOTAL_AND_WEIGHT, min_size=1, max_size=6), st.data())
def test_batched_grants_match_sequential_round_robin(queues, data):
    totals, weights = (np.array(column) for column in zip(*queues, strict=True))
    window = data.draw(st.integers(1, 40))
    rounds_per_batch = data.draw(st.integers(1, 9))
    schedule, actual = RoundRobin(totals, weights, window), []
    for start_round in range(0, schedule.rounds, rounds_per_batch):
        grants = schedule.grants(start_round, start_round + rounds_per_batch)
        assert grants.position[:1].tolist() in ([], [sum(grant[2] for grant in actual)])
        rounds = schedule.round_of(grants.queue, grants.queue_start + grants.length - 1)
        actual += zip(
            grants.queue, grants.queue_start, grants.length, rounds, strict=True
        )
    assert actual == list(sequential_round_robin(totals, weights, window))


def test_packing_is_lossless_and_independent_of_partitioning(spark, path):
    rows = [
        (n, generate_text(n, 5 + n % 60), "en", "abc"[n % 3] if n % 7 else None)
        for n in range(80)
    ]
    rows += [
        (80, None),
        (81, ""),
        (82, generate_text(82, 8000)),
        (None, "no id"),
        (83, "twice"),
        (83, "twice"),
    ]
    pieces = pack_mixture(
        documents(spark, rows), path, 1, window=64, rounds_per_task=5
    ).collect()
    assert_gapless_and_full(pieces, 64)
    tokenizer = Tokenizer.from_file(path)
    tokenized_docs = [
        (row[0], [*tokenizer.encode(row[1] or "").ids, 1]) for row in rows
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + i, token)
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece.ids, "<u4"))
    ) == Counter(
        (doc_id, len(ids), i, token)
        for doc_id, ids in tokenized_docs
        for i, token in enumerate(ids)
    )
    assert to_multiset(
        pack_mixture(documents(spark, rows[::-1], partitions=1), path, 1, window=64)
    ) == to_multiset(pieces)


def test_windows_match_target_mixture_until_a_source_is_exhausted(spark, path):
    rows = [
        (
            n,
            generate_text(n, 100),
            "en",
            ("web", "web", "books", "code", "spare")[n % 5],
        )
        for n in range(100)
    ]
    weights = {"web": 0.5, "books": 0.33, "code": 0.17}
    pieces = pack_mixture(
        documents(spark, rows), path, 1, 128, weights, rounds_per_task=3
    ).collect()
    assert_gapless_and_full(pieces, 128)
    mixtures = defaultdict(Counter)
    for piece in pieces:
        mixtures[piece.sequence_id][piece.source] += piece.length
    last_with_books = max(
        sequence_id for sequence_id, mixture in mixtures.items() if mixture["books"]
    )
    for source, weight in weights.items():
        token_counts = [
            mixtures[sequence_id][source] for sequence_id in range(last_with_books - 1)
        ]
        assert np.abs(np.array(token_counts) - 128 * weight).max() <= 3
        assert abs(sum(token_counts) - 128 * weight * len(token_counts)) <= 3
    assert (
        sum(
            bool(mixture["spare"]) and mixture.total() > mixture["spare"]
            for mixture in mixtures.values()
        )
        <= 1
    )


def test_handles_shared_queue_and_empty_rounds(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "MAX_QUEUES", 8)
    rows = [(n, "one two three", "en", f"source{n}") for n in range(9)]
    pieces = pack_mixture(
        documents(spark, rows), path, 1, window=2, rounds_per_task=1
    ).collect()
    assert_gapless_and_full(pieces, 2)
    assert sum(piece.length for piece in pieces) == 36


def test_shared_queue_interleaves_sources_proportionally(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "MAX_QUEUES", 2)
    sizes = {"large": 300, None: 40} | {f"small{n}": 20 + 4 * n for n in range(12)}
    sources = [*Counter(sizes).elements(), *(f"single{n}" for n in range(200))]
    rows = [(n, "one two three", "en", source) for n, source in enumerate(sources)]
    pieces = pack_mixture(documents(spark, rows), path, 1, window=16).collect()
    assert_gapless_and_full(pieces, 16)
    for fraction in (0.25, 0.5, 0.75, 1):
        docs_per_source = Counter()
        for piece in pieces:
            if 16 * piece.sequence_id + piece.offset < fraction * 4 * len(rows):
                docs_per_source[piece.source] += piece.length / piece.doc_tokens
        assert (
            max(
                abs(docs_per_source[source] - fraction * size)
                for source, size in sizes.items()
            )
            <= 2
        )
        assert sum(docs_per_source[f"single{n}"] for n in range(200)) == pytest.approx(
            fraction * 200, abs=20
        )
    assert to_multiset(
        pack_mixture(documents(spark, rows[::-1], partitions=1), path, 1, window=16)
    ) == to_multiset(pieces)


@pytest.mark.parametrize(
    "n_words, last", [(10, [320, 320, 1, 9, 9, 9, 9, 9]), (11, [320, 320, 320, 1])]
)
def test_sequences_are_padded_unless_length_is_a_power_of_two(
    spark, path, n_words, last
):
    pieces_df = pack_mixture(documents(spark, ["a " * n_words]), path, 1, window=8)
    sequences = sorted(assemble_sequences(pieces_df, pad_id=9, window=8).collect())
    assert [np.frombuffer(sequence.ids, "<u4").tolist() for sequence in sequences] == [
        [320] * 8,
        last,
    ]


def test_empty_table_returns_no_pieces(spark, path):
    assert pack_mixture(documents(spark, []), path, 1).collect() == []


def test_query_checksums_match_reference_token_ids(spark, tiny_dir, path):
    tokenizer = Tokenizer.from_file(path)
    docs = queries.read_corpus_table(spark, tiny_dir, "documents").collect()
    token_ids = {
        row.doc_id: np.array([*tokenizer.encode(row.text).ids, 1], "<u4")
        for row in docs
    }
    pieces = queries.packed_pieces(spark, tiny_dir).collect()
    assert_gapless_and_full(pieces, 2048)
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    assert all(
        piece.ids_crc32
        == zlib.crc32(token_ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
