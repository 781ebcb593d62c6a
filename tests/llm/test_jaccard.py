import random
import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import frames, queries
from shelfcast.llm.components import connected_components
from shelfcast.llm.divide_skip import DivideSkip, InvertedLists
from shelfcast.llm.jaccard import drop_near_duplicates, jaccard_groups
from shelfcast.llm.ragged import lengths_to_offsets
from shelfcast.llm.shingle_sets import Similarity
from shelfcast.sources.tables import create_small_dataframe
from tests.llm.corpus import to_multiset, documents, replace_random_words, generate_text


def brute_force_clusters(rows, shingle_size=5, threshold_pct=75):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    neighbors = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if i != j
            and left
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        }
        for i, left in enumerate(shingle_sets)
    ]
    for row_index, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {row_index}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[i] for i in frontier)) - visited
        member_ids = [rows[i][0] for i in visited if rows[i][0] is not None]
        yield doc_id, len(shingle_sets[row_index]), min(member_ids, default=None), len(
            neighbors[row_index]
        )


def make_edge_case_rows():
    base_text = generate_text(1, 200)
    long_text = generate_text(2, 60_000)
    chain_words = generate_text(3, 400).split()
    short_text = "a b c d e f g h i j k l"
    texts = [
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO",
        "two one",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
        "a a a a",
    ]
    texts += [
        short_text,
        short_text[:-4],
        short_text[:-6],
        long_text,
        replace_random_words(long_text, 1, 900),
        long_text[:1000] + generate_text(4, 5000),
    ]
    texts += [replace_random_words(base_text, seed, seed % 7) for seed in range(70)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        f"{generate_text(5, 70)} {generate_text(seed, 10 + seed % 9)}"
        for seed in range(100, 130)
    ]
    random.Random(0).shuffle(texts)
    duplicate_row = (900, generate_text(6, 30))
    return [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (900, generate_text(7, 30)),
        (None, base_text),
        (None, generate_text(8, 30)),
    ]


@pytest.mark.parametrize("shard_sets, broadcast_rows", [(512, 1000), (6, -1)])
def test_groups_match_brute_force_across_query_plans(
    spark, monkeypatch, shard_sets, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    rows = make_edge_case_rows()
    assert to_multiset(
        jaccard_groups(documents(spark, rows), shard_sets=shard_sets)
    ) == to_multiset(brute_force_clusters(rows))


def test_finds_all_similar_pairs_among_small_dense_sets(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 25))))
        for n in range(400)
    ]
    groups_df = jaccard_groups(documents(spark, rows), Similarity(1, 60), shard_sets=40)
    assert to_multiset(groups_df) == to_multiset(brute_force_clusters(rows, 1, 60))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    base_text = generate_text(1, 200)
    other_text = generate_text(2, 50)
    rows = [
        (5, base_text),
        (3, replace_random_words(base_text, 1, 2)),
        (None, base_text),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, ""),
        (10, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 7, 8, 9, 10]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_groups(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, tiny_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{tiny_dir}/documents.parquet").create_view("documents")
    assert to_multiset(queries.near_duplicate_groups(spark, tiny_dir)) == to_multiset(
        conn.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    )


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 10**6), st.integers(1, 12), st.integers(0, 700))
def test_divide_skip_finds_exactly_the_sets_meeting_min_overlap(
    seed, min_overlap, set_id_limit
):
    rng = np.random.default_rng(seed)
    sets = [
        np.unique(rng.zipf(1.3, rng.integers(1, 20)) % 50 + set_id // 100 * 10)
        for set_id in range(600)
    ]
    index = InvertedLists.of_sets(
        np.concatenate(sets), lengths_to_offsets([len(tokens) for tokens in sets])
    )
    query = np.union1d(sets[rng.integers(600)], rng.integers(0, 120, 8))
    overlaps = {
        set_id: len(set(tokens) & set(query))
        for set_id, tokens in enumerate(sets[:set_id_limit])
    }
    matches = dict(
        zip(
            *DivideSkip(index).search(
                *index.lists_with(query), min_overlap, set_id_limit
            ),
            strict=True,
        )
    )
    assert matches == {
        set_id: overlap
        for set_id, overlap in overlaps.items()
        if overlap >= min_overlap
    }


def test_connected_components_handles_chain_and_star_too_large_for_one_task(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1300)]
        + [(2000, 2001), (2001, 2000)]
    )
    members = {}
    for node, component in connected_components(
        create_small_dataframe(spark, edges, "node long, other long"), 40
    ).collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        list(range(301)),
        list(range(1000, 1300)),
        [2000, 2001],
    ]
