"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets and prune the sets that can't have a match.
2. Partition the rest into index shards of bounded size, ordered by a min-hash of their shared shingles,
   so most near-duplicates are co-located in one shard and a very large cluster spans adjacent shards.
3. Route each set to its own shard and to the earlier shards that contain one of its rarest shingles
   (prefix filtering). At the default threshold a match lacks at most a quarter of the set's shingles,
   so it must intersect any subset larger than that.
4. Run each query as a T-occurrence search with DivideSkip. Tasks emit link counts and a spanning forest
   instead of the matching pairs, and the forests are merged into connected components.

Shingles are compared by 64-bit hashes. Counting the links among n distinct near-duplicates takes n^2 / 2
comparisons, which are distributed across tasks; exact duplicates cost nothing extra.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components
from shelfcast.llm.divide_skip import DivideSkip, InvertedLists
from shelfcast.llm.frames import (
    prepare_join_side,
    row_key,
    sanitize_text,
    unique_column_name,
    anti_join_by_key,
)
from shelfcast.llm.ragged import (
    from_lists,
    lengths_to_offsets,
    run_offsets,
    take_lists,
    to_lists,
)
from shelfcast.llm.shingle_sets import (
    Similarity,
    compute_set_signatures,
    filter_candidate_sets,
)
from shelfcast.llm.words import text_slices
from shelfcast.operators.ordering import with_running_total
from shelfcast.sources.workspace import checkpoint

NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=5, percent=75)
SHARD_SETS = 512
# Minimum shard capacity used by a set, so one limit bounds both the sets and the shingles per shard.
_SET_CAPACITY = 1024
_FINGERPRINT_COLUMNS = ["tag", "check"]
_SHARD_ARRAYS = ("nodes", "sizes", "copies", *InvertedLists._fields)
_SHARD_SCHEMA = "shard long, " + ", ".join(
    f"{name} array<long>" for name in _SHARD_ARRAYS
)
_SEARCH_RESULT_SCHEMA = "node long, partners long, joined array<long>"


def jaccard_groups(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE_SIMILARITY,
    shard_sets: int = SHARD_SETS,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs`` (``doc_id``, ``text``).

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size forms
    a single shingle. A null text, or one without words, has no shingles and matches nothing. ``component_id``
    is the smallest ``doc_id`` in the connected component; null ids are matched but ignored when choosing it.
    ``n_links`` is the number of other rows that a row matches. Duplicate rows match each other, and
    each gets a result. Texts are never truncated, and other columns are ignored.
    """
    groups = _find_duplicate_groups(docs, similarity, shard_sets)
    return groups.selectExpr(
        "key.id AS doc_id", "n_shingles", "keeper.id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = NEAR_DUPLICATE_SIMILARITY
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    If that row is duplicated, one copy is kept. Rows without words match nothing, so they are all kept.
    """
    key = row_key("doc_id", "text")
    key_name = unique_column_name(docs.columns)
    matched = checkpoint(
        _find_duplicate_groups(docs, similarity, SHARD_SETS)
        .filter("n_links > 0")
        .groupBy("key", "keeper")
        .count()
    )
    deduplicated = anti_join_by_key(
        docs, key, matched.filter("key != keeper OR count > 1")
    )
    duplicate_keys = matched.filter("key = keeper AND count > 1").select(
        F.col("key").alias(key_name)
    )
    if duplicate_keys.isEmpty():
        return deduplicated
    return deduplicated.union(
        docs.join(prepare_join_side(duplicate_keys), key == F.col(key_name))
        .dropDuplicates([key_name])
        .drop(key_name)
    )


def _find_duplicate_groups(
    docs: DataFrame, similarity: Similarity, shard_sets: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``n_links``, and the smallest key in its component as ``keeper``."""
    docs = docs.select(
        row_key("doc_id", "text").alias("key"), sanitize_text("text").alias("text")
    )
    signatures = checkpoint(compute_set_signatures(docs, similarity))
    distinct_sets = checkpoint(
        signatures.filter("n_shingles > 0")
        .groupBy(*_FINGERPRINT_COLUMNS, "n_shingles", "min_hash", "front_overlap")
        .agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    )
    shard_capacity = shard_sets * _SET_CAPACITY
    nodes = _assign_shards(
        filter_candidate_sets(docs, distinct_sets, similarity), shard_capacity
    )
    shards = checkpoint(
        docs.join(
            prepare_join_side(nodes.select("key", "shard", "node", "copies")), "key"
        )
        .drop("key")
        .dropDuplicates(["shard", "node", "copies"])
        .groupBy("shard")
        .applyInArrow(
            lambda shard_docs: _build_shard(similarity, shard_docs), _SHARD_SCHEMA
        )
    )
    matches = checkpoint(
        _search_shards(
            shards, _route_to_shards(shards, similarity), similarity, shard_capacity
        )
    )

    members = connected_components(
        matches.select("node", F.explode("joined").alias("other"))
    ).join(nodes, "node")
    match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    members = checkpoint(members.join(match_counts, "node"))
    canonical_keys = prepare_join_side(
        members.groupBy("component").agg(F.min("key").alias("keeper"))
    )
    matched_sets = members.join(canonical_keys, "component").select(
        *_FINGERPRINT_COLUMNS, "keeper", "partners"
    )
    set_results = distinct_sets.join(
        matched_sets, _FINGERPRINT_COLUMNS, "left"
    ).selectExpr(
        *_FINGERPRINT_COLUMNS,
        "coalesce(keeper, key) AS keeper",
        "copies - 1 + coalesce(partners, 0) AS n_links",
    )
    return signatures.join(
        checkpoint(set_results.filter("n_links > 0")), _FINGERPRINT_COLUMNS, "left"
    ).selectExpr(
        "key",
        "n_shingles",
        "coalesce(keeper, key) AS keeper",
        "coalesce(n_links, 0) AS n_links",
    )


def _assign_shards(sets: DataFrame, shard_capacity: int) -> DataFrame:
    """Assign each set a ``node`` id, which is its offset in the index, and the ``shard`` containing that offset."""
    sort_columns = ["anchor", "min_hash", *_FINGERPRINT_COLUMNS]
    with_offsets = with_running_total(
        checkpoint(sets), f"greatest(n_shingles, {_SET_CAPACITY})", sort_columns
    )
    assignment_exprs = (
        "total_before AS node",
        f"total_before DIV {shard_capacity} AS shard",
    )
    return checkpoint(
        with_offsets.selectExpr(
            *_FINGERPRINT_COLUMNS, "key", "copies", *assignment_exprs
        )
    )


def _route_to_shards(shards: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one query row for each set and each earlier ``shard`` that may contain a match for it.

    Shingles that occur in the same shards share a ``route``. Each window partition has at most one row per shard.
    """
    shingle_window = Window.partitionBy("shingle")
    shared_shingles = checkpoint(
        shards.select("shard", F.explode("shingles").alias("shingle"))
        .select(
            "*",
            F.count("*").over(shingle_window).alias("n_shards"),
            F.min("shard").over(shingle_window).alias("first_shard"),
            F.bit_xor(F.xxhash64("shard")).over(shingle_window).alias("route"),
        )
        .filter("n_shards > 1")
    )
    earlier_shingles = shared_shingles.filter("first_shard < shard").selectExpr(
        "shard AS home", "shingle", "n_shards", "route"
    )
    candidates = checkpoint(
        shards.groupBy("shard")
        .cogroup(earlier_shingles.groupBy("home"))
        .applyInArrow(
            lambda row, shingles: _find_cross_shard_candidates(
                similarity, row, shingles
            ),
            "home long, node long, size long, copies long, shingles array<long>, routes array<long>",
        )
    )
    route_shards = checkpoint(shared_shingles.select("route", "shard").distinct())
    target_shards = (
        candidates.select("home", "node", F.explode("routes").alias("route"))
        .groupBy("home", "route")
        .agg(F.collect_list("node").alias("nodes"))
        .join(route_shards, "route")
        .filter("shard < home")
        .select("home", "shard", F.sort_array("nodes").alias("nodes"))
        .groupBy("home", "shard")
        .agg(F.array_distinct(F.flatten(F.collect_set("nodes"))).alias("nodes"))
        .select("shard", F.explode("nodes").alias("node"))
    )
    return target_shards.join(candidates.drop("home", "routes"), "node")


def _search_shards(
    shards: DataFrame, queries: DataFrame, similarity: Similarity, shard_capacity: int
) -> DataFrame:
    """Run all searches. To handle skew, hot shards are replicated and their queries are salted across replicas."""
    queries = checkpoint(queries)
    query_load = F.sum(F.greatest(F.size("shingles"), F.lit(_SET_CAPACITY)))
    replica_counts = prepare_join_side(
        queries.groupBy("shard").agg(F.ceil(query_load / shard_capacity).alias("parts"))
    )
    replicas = shards.join(replica_counts, "shard", "left").selectExpr(
        "*", "explode(sequence(0L, coalesce(parts, 1) - 1)) AS part"
    )
    salted_queries = queries.join(replica_counts, "shard").selectExpr(
        "shard AS host",
        "pmod(xxhash64(node), parts) AS turn",
        "node",
        "size",
        "copies",
        "shingles AS query",
    )
    return (
        replicas.groupBy("shard", "part")
        .cogroup(salted_queries.groupBy("host", "turn"))
        .applyInArrow(
            lambda row, remote_queries: _search_shard(similarity, row, remote_queries),
            _SEARCH_RESULT_SCHEMA,
        )
    )


class _Shard:
    """A deserialized index row: the node id, set size and copy count for each slot, plus the inverted index."""

    def __init__(self, row: pa.Table):
        self.number = row["shard"][0].as_py()
        self.nodes, self.sizes, self.copies, *index_arrays = (
            from_lists(row[name])[0] for name in _SHARD_ARRAYS
        )
        self.index = InvertedLists(*index_arrays)


def _build_shard(similarity: Similarity, docs: pa.Table) -> pa.Table:
    docs = docs.sort_by("node")
    sets = [
        similarity.sets(texts) for texts in text_slices(docs["text"].combine_chunks())
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in sets])
    index = InvertedLists.of_sets(
        np.concatenate([shingles for shingles, _ in sets]), lengths_to_offsets(sizes)
    )
    named_arrays = zip(
        _SHARD_ARRAYS,
        (docs["node"].to_numpy(), sizes, docs["copies"].to_numpy(), *index),
        strict=True,
    )
    columns = {
        name: to_lists(array, np.array([0, len(array)])) for name, array in named_arrays
    }
    return pa.table({"shard": docs["shard"][:1], **columns})


def _find_cross_shard_candidates(
    similarity: Similarity, row: pa.Table, earlier_shingles: pa.Table
) -> pa.Table:
    """Return the sets that share enough shingles with earlier shards to have a possible match there.

    Each result includes the shared shingles and the routes of the rarest ones.
    """
    shard = _Shard(row)
    rarest_first = earlier_shingles.sort_by(
        [("n_shards", "ascending"), ("route", "ascending")]
    )
    shingles = rarest_first["shingle"].to_numpy()
    routes = rarest_first["route"].to_numpy()
    list_ids = shard.index.list_of[np.searchsorted(shard.index.shingles, shingles)]
    slots, lengths = take_lists(shard.index.slots, shard.index.limits, list_ids)
    order = np.argsort(slots, kind="stable")
    shingle_idx = np.repeat(np.arange(len(list_ids)), lengths)[order]
    runs = run_offsets(slots[order])
    slots = slots[order[runs[:-1]]]
    max_missing = np.diff(runs) - similarity.least_overlap(shard.sizes[slots])
    candidates = np.flatnonzero(max_missing >= 0)
    list_type = pa.list_(pa.int64())
    return pa.table(
        {
            "home": np.full(len(candidates), shard.number),
            "node": shard.nodes[slots[candidates]],
            "size": shard.sizes[slots[candidates]],
            "copies": shard.copies[slots[candidates]],
            "shingles": pa.array(
                [
                    np.sort(shingles[shingle_idx[runs[i] : runs[i + 1]]])
                    for i in candidates
                ],
                list_type,
            ),
            "routes": pa.array(
                [
                    np.unique(routes[shingle_idx[runs[i] :][: max_missing[i] + 1]])
                    for i in candidates
                ],
                list_type,
            ),
        }
    )


def _iter_queries(
    shard: _Shard, include_local: bool, remote_queries: pa.Table
) -> Iterator[tuple]:
    """Yield (node, size, copies, slot limit, list ids, weights) per query. Local sets only search earlier slots."""
    if include_local:
        for slot, weighted_lists in enumerate(shard.index.lists_by_slot()):
            yield shard.nodes[slot], shard.sizes[slot], shard.copies[
                slot
            ], slot, *weighted_lists
    if remote_queries.num_rows:
        shingles, offsets = from_lists(remote_queries["query"])
        columns = (
            remote_queries[name].to_numpy() for name in ("node", "size", "copies")
        )
        for *metadata, query in zip(
            *columns, np.split(shingles, offsets[1:-1]), strict=True
        ):
            yield *metadata, len(shard.nodes), *shard.index.lists_with(query)


def _search_shard(
    similarity: Similarity, row: pa.Table, remote_queries: pa.Table
) -> pa.Table:
    """Search one shard and return match counts and spanning forest edges for the matched nodes.

    ``partners`` counts the matching rows, and ``joined`` holds one node from each tree the node was merged with.
    """
    shard = _Shard(row)
    searcher = DivideSkip(shard.index)
    roots = shard.nodes.copy()
    incoming_counts = np.zeros_like(shard.nodes)
    results = []
    for node, size, copies, slot_limit, list_ids, weights in _iter_queries(
        shard, row["part"][0].as_py() == 0, remote_queries
    ):
        slots, overlaps = searcher.search(
            list_ids, weights, int(similarity.least_overlap(size)), slot_limit
        )
        slots = slots[similarity.links(overlaps, size, shard.sizes[slots])]
        if len(slots):
            incoming_counts[slots] += copies
            matched_roots = np.unique(roots[slots])
            roots[np.isin(roots, matched_roots) | (roots == node)] = matched_roots[0]
            results.append(
                {
                    "node": node,
                    "partners": shard.copies[slots].sum(),
                    "joined": matched_roots,
                }
            )
    for slot in np.flatnonzero(incoming_counts):
        results.append(
            {"node": shard.nodes[slot], "partners": incoming_counts[slot], "joined": []}
        )
    schema = pa.schema(
        {"node": pa.int64(), "partners": pa.int64(), "joined": pa.list_(pa.int64())}
    )
    return pa.Table.from_pylist(results, schema)
