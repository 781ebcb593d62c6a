import numpy as np
import pytest

from shelfcast.llm.decontamination import drop_contaminated, find_leaks
from shelfcast.llm.simhash import BitPrefixSums, HammingIndex
from shelfcast.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    to_multiset,
    documents,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)


def benchmark(spark, items):
    rows = [
        item if isinstance(item, tuple) else (item_id, item)
        for item_id, item in enumerate(items)
    ]
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, "item_id long, text string")
    )


def leaks(leaks_df):
    return to_multiset(
        (row.doc_id, *map(tuple, row.leaks)) for row in leaks_df.collect()
    )


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    noise = np.packbits(rng.random((4000, 64)) < rng.random((4000, 1)) / 4).view(
        np.uint64
    )
    queries = rng.choice(fingerprints, 4000) ^ noise
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(HammingIndex(fingerprints, radius).search(queries), expected)


@pytest.mark.parametrize("size", [1, 8, 255])
def test_window_fingerprints_match_bitwise_majority(size):
    hashes = np.concatenate(
        [
            np.random.default_rng(0).integers(0, 2**64, 900, np.uint64),
            np.full(300, 2**64 - 1),
        ]
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64), size, 0
    )
    assert np.array_equal(
        BitPrefixSums(hashes).fingerprints(size),
        np.packbits(windows.mean(axis=2) > 0.5).view(np.uint64),
    )


@pytest.mark.parametrize("block_shingles", [10**6, 1500])
def test_finds_quoted_items_of_varying_length_at_correct_offsets(spark, block_shingles):
    sizes = [*range(8, 70), 256, 700]
    items = [generate_text(size, size) for size in sizes]
    quotes = [item.upper().replace(" ", ",\n") for item in items]
    texts = [
        f"{generate_text(-n - 1, n % 3 * 50)} {quote} {generate_text(-n, n % 2)}"
        for n, quote in enumerate(quotes)
    ]
    leaks_df = find_leaks(
        documents(spark, texts), benchmark(spark, items), block_shingles=block_shingles
    )
    assert leaks(leaks_df) == to_multiset(
        (n, (n, n % 3 * 50, size, 1.0)) for n, size in enumerate(sizes)
    )


def test_finds_edited_items_without_false_positives(spark):
    items = [generate_text(n, 30 + n % 30) for n in range(100)]
    quotes = [
        replace_random_words(item, n, 1 + n % 30 // 15) for n, item in enumerate(items)
    ]
    texts = [
        f"{generate_text(-n - 1, 40)} {quote} {generate_text(n + 500, 40)}"
        for n, quote in enumerate(quotes)
    ]
    texts += [
        f"{generate_text(n + 900, 200)} {' '.join(item.split()[:12])}"
        for n, item in enumerate(items)
    ]
    matches = (
        find_leaks(documents(spark, texts), benchmark(spark, items))
        .selectExpr("doc_id", "inline(leaks)")
        .collect()
    )
    assert all(
        row.doc_id == row.item_id and 0.75 <= row.similarity < 1 for row in matches
    )
    assert len(matches) >= 95


def test_finds_and_drops_documents_quoting_most_of_an_item(spark):
    excerpt_specs = [
        (59, 0, 48),
        (59, 11, 48),
        (37, 4, 30),
        (700, 200, 256),
        (59, 7, 45),
    ]
    items = [generate_text(n, size) for n, (size, _, _) in enumerate(excerpt_specs)]
    quotes = [
        " ".join(item.split()[start:][:size])
        for item, (_, start, size) in zip(items, excerpt_specs, strict=True)
    ]
    docs_df = documents(
        spark,
        [
            f"{generate_text(-n - 1, 40)} {quote} {generate_text(n + 500, 40)}"
            for n, quote in enumerate(quotes)
        ],
    )
    matches = sorted(
        find_leaks(docs_df, benchmark(spark, items))
        .selectExpr("doc_id", "inline(leaks)")
        .collect()
    )
    assert matches[:4] == [
        (n, n, 40, size, 1.0) for n, (_, _, size) in enumerate(excerpt_specs[:4])
    ]
    assert [(row.doc_id, row.item_id, row.similarity) for row in matches[4:]] == [
        (4, 4, 44 / 50)
    ]
    assert drop_contaminated(docs_df, benchmark(spark, items)).count() == 0


def test_ignores_boilerplate_shared_by_many_items(spark):
    instruction = generate_text(0, 60)
    items = [f"{instruction} {generate_text(n, 6)}" for n in range(1, 60)]
    leaks_df = find_leaks(
        documents(spark, [f"{instruction} {generate_text(99, 6)}", items[7]]),
        benchmark(spark, items),
    )
    assert leaks(leaks_df) == to_multiset([(0,), (1, (7, 0, 66, 1.0))])


@pytest.mark.parametrize("block_shingles, needs_join", [(10**6, False), (40, True)])
def test_drops_matches_across_blocks_and_skips_join_for_single_block(
    spark, block_shingles, needs_join
):
    items = [generate_text(n, 21) for n in range(6)]
    docs_df = documents(
        spark,
        [f"{generate_text(n + 100, 30)} {item}" for n, item in enumerate(items)]
        + [generate_text(200, 60), None],
    )
    clean_df = drop_contaminated(
        docs_df, benchmark(spark, items), block_shingles=block_shingles
    )
    plan = clean_df._jdf.queryExecution().optimizedPlan().toString()
    assert ("Join" in plan) == needs_join and plan.count("ArrowEvalPython") == 1
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [6, 7]


def test_handles_edge_case_rows(spark):
    item = generate_text(1, 20)
    items_df = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (2, None),
            (3, ""),
            (4, "too short"),
            (None, generate_text(2, 20)),
        ],
    )
    rows = [
        None,
        "",
        "too short",
        generate_text(2, 20),
        f"{generate_text(3, 16_380 * 6)} {item}",
        f"{item} {item}",
    ]
    docs_df = documents(spark, [*rows, (5, rows[5]), (None, item)])
    leak_at_start = (1, 0, 20, 1.0)
    expected = [
        (0,),
        (1,),
        (2,),
        (3,),
        (4, (1, 16_380 * 6, 20, 1.0)),
        (5, leak_at_start),
        (5, leak_at_start),
        (None, leak_at_start),
    ]
    assert leaks(find_leaks(docs_df, items_df)) == to_multiset(expected)
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [0, 1, 2, 3]
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 8
    assert find_leaks(documents(spark, []), items_df).collect() == []
