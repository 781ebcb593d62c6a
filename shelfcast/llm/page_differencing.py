"""Extract the main text of web pages by diffing each page against its nearest neighbour on the same site.

Pages are sorted by path within each host and paired with the adjacent page that shares the longest path
prefix. Their text lines are aligned by longest common subsequence (LCS), and matching lines are removed as
the site template. Markup heuristics then correct the two cases that diffing gets wrong: ads, menus and
comments that vary between pages, and paragraphs that two articles happen to share.
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Sequence
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import row_key, sanitize_text
from shelfcast.llm.markup import Line, parse_page_lines
from shelfcast.llm.urls import extract_host, extract_path
from shelfcast.operators.ordering import with_range_ids
from shelfcast.sources.workspace import checkpoint

# Two pages that both share more than this fraction of their content are near-duplicates and can't reveal the template.
DUPLICATE_PAGE_THRESHOLD = 0.8


class PageOutline(NamedTuple):
    """A page summary used for diffing: its line hashes and the length of its content text."""

    lines: Sequence[int]
    size: int


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from each page's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_shared_lines``.

    Lines are joined with a single space. Null or empty HTML yields empty text, and pages are parsed in full.
    A page with no host, or the only page on its host, has no neighbour and is filtered by markup alone. Ties
    between neighbours go to the earlier page. Duplicate rows are treated as one page, but each gets a result.
    Null ids are preserved, and other columns are ignored.
    """

    @F.arrow_udf("struct<lines: array<int>, size: long>")
    def build_outlines(html_batch: pa.Array) -> pa.Array:
        parsed_pages = (parse_page_lines(page_html.as_py()) for page_html in html_batch)
        outlines = [
            (_hash_lines(lines), _content_sizes(lines).sum()) for lines in parsed_pages
        ]
        return pa.array(
            outlines, pa.struct({"lines": pa.list_(pa.int32()), "size": pa.int64()})
        )

    @F.arrow_udf("binary")
    def compress_html(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.compress(page_html.as_buffer(), 3) for page_html in html_batch],
            pa.binary(),
        )

    @F.arrow_udf("struct<text: string, n_shared_lines: long>")
    def diff_pages(
        compressed_batch: pa.Array, paths: pa.Array, neighbours: pa.Array
    ) -> pa.Array:
        results = []
        for compressed_html, path, candidates in zip(
            compressed_batch, paths.to_pylist(), neighbours, strict=True
        ):
            lines = parse_page_lines(
                zlib.decompress(compressed_html.as_buffer()).decode()
            )
            nearest_first = sorted(
                candidates.as_py() or (),
                key=lambda page: -len(commonprefix([path, page["path"]])),
            )
            is_shared = find_template_lines(
                lines, (PageOutline(**page["outline"]) for page in nearest_first)
            )
            results.append((select_main_text(lines, is_shared), int(is_shared.sum())))
        return pa.array(
            results, pa.struct({"text": pa.string(), "n_shared_lines": pa.int64()})
        )

    pages = pages.select(
        row_key("page_id", "url", "html").alias("key"),
        "url",
        sanitize_text("html").alias("html"),
    )
    path = extract_path(sanitize_text("url"))
    outlines = pages.select(
        "key",
        extract_host("url").alias("host"),
        path.alias("path"),
        build_outlines("html").alias("outline"),
    )
    return (
        pages.select("key", "url", compress_html("html").alias("packed"))
        .join(_find_neighbour_pages(outlines.filter("host != ''")), "key", "left")
        .select(
            F.col("key.id").alias("page_id"),
            "url",
            diff_pages("packed", path, "neighbours").alias("found"),
        )
        .select("page_id", "url", "found.*")
    )


def find_template_lines(
    lines: Sequence[Line], neighbours: Iterable[PageOutline]
) -> np.ndarray:
    """Return a mask of the lines that align with the first neighbour that is not a near-duplicate of the page."""
    hashes = _hash_lines(lines)
    sizes = _content_sizes(lines)
    for neighbour in neighbours:
        is_shared = common_subsequence(hashes, np.array(neighbour.lines, np.int32))
        if sizes[is_shared].sum() <= DUPLICATE_PAGE_THRESHOLD * max(
            sizes.sum(), neighbour.size
        ) or _has_own_heading(lines, is_shared):
            return is_shared
    return np.zeros(len(lines), bool)


def select_main_text(lines: Sequence[Line], is_shared: np.ndarray) -> str:
    """Join the lines that remain after diffing, corrected by markup heuristics.

    Lines marked as boilerplate are dropped even if not shared, as is anything outside ``<main>`` or ``<article>``
    when present. Shared lines and link lines are kept if they are prose within the article or main content block.
    """
    candidates = [
        (line, shared)
        for line, shared in zip(lines, is_shared, strict=True)
        if not line.element.is_furniture
    ]
    candidates = [
        (line, shared) for line, shared in candidates if line.element.in_main
    ] or candidates
    candidates = [
        (line, shared) for line, shared in candidates if line.element.in_article
    ] or candidates
    chars_by_container = Counter()
    for line, shared in candidates:
        if not (shared or line.is_link):
            chars_by_container[line.element.container] += len(line.text)
    main_container = max(chars_by_container, key=chars_by_container.get, default=0)

    def should_keep(line: Line, shared: bool) -> bool:
        in_main_content = (
            line.element.in_article or 0 < main_container == line.element.container
        )
        return not (shared or line.is_link) or line.is_prose and in_main_content

    return " ".join(
        line.text for line, shared in candidates if should_keep(line, shared)
    )


def common_subsequence(items: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return a mask of the ``items`` in an LCS with ``other``, using Hirschberg's linear-space algorithm."""
    common = set(items.tolist()) & set(other.tolist())
    indices = np.flatnonzero([item in common for item in items.tolist()])
    in_lcs = np.zeros(len(items), bool)
    stack = (
        [(indices, other[[item in common for item in other.tolist()]])]
        if common
        else []
    )
    while stack:
        indices, right = stack.pop()
        prefix_len = _common_prefix_length(items[indices], right)
        suffix_len = _common_prefix_length(
            items[indices[prefix_len:]][::-1], right[prefix_len:][::-1]
        )
        in_lcs[indices[:prefix_len]] = in_lcs[indices[len(indices) - suffix_len :]] = (
            True
        )
        indices = indices[prefix_len : len(indices) - suffix_len]
        right = right[prefix_len : len(right) - suffix_len]
        if len(indices) == 1:
            in_lcs[indices] = items[indices[0]] in right
        elif len(indices) and len(right):
            upper, lower = np.array_split(indices, 2)
            split = np.argmax(
                _lcs_lengths(items[upper], right)
                + _lcs_lengths(items[lower][::-1], right[::-1])[::-1]
            )
            stack += [(upper, right[:split]), (lower, right[split:])]
    return in_lcs


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for item in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right == item))
        )
    return lengths


def _hash_lines(lines: Sequence[Line]) -> np.ndarray:
    return np.array([zlib.crc32(line.text.encode()) for line in lines], np.uint32).view(
        np.int32
    )


def _may_be_content(line: Line) -> bool:
    return not (line.is_link or line.element.is_furniture)


def _content_sizes(lines: Sequence[Line]) -> np.ndarray:
    return np.array(
        [len(line.text) * _may_be_content(line) for line in lines], np.int64
    )


def _has_own_heading(lines: Sequence[Line], is_shared: np.ndarray) -> bool:
    """Check for an unshared heading, which distinguishes a short article in a large template from a duplicate."""
    unshared_lines = (
        line for line, shared in zip(lines, is_shared, strict=True) if not shared
    )
    return any(
        line.element.block in ("h1", "h2") and _may_be_content(line)
        for line in unshared_lines
    )


def _find_neighbour_pages(outlines: DataFrame) -> DataFrame:
    """For each ``key``, return the ``path`` and ``outline`` of the previous and next pages on the same host.

    Pages are range-partitioned so that a very large host is spread over many tasks. To find neighbours across
    boundaries, each range's first page is replicated to the previous range and its last page to the next.
    """
    sort_cols = ["host", "path", "key"]
    partitioned = with_range_ids(checkpoint(outlines.distinct()), sort_cols)
    page = F.struct(*sort_cols, "outline")
    range_window = Window.orderBy("range_id")
    boundary_pages = (
        partitioned.groupBy("range_id")
        .agg(F.min(page).alias("first"), F.max(page).alias("last"))
        .withColumns(
            {
                "before": F.lag("range_id").over(range_window),
                "after": F.lead("range_id").over(range_window),
            }
        )
        .selectExpr("stack(2, before, first, after, last) AS (range_id, page)")
        .filter("range_id IS NOT NULL")
        .selectExpr("page.*", "range_id", "true AS is_lent")
    )
    host_window = Window.partitionBy("range_id", "host").orderBy("path", "key")
    outline = F.struct("path", "outline")
    neighbours = F.array_compact(
        F.array(F.lag(outline).over(host_window), F.lead(outline).over(host_window))
    )
    return checkpoint(
        partitioned.withColumn("is_lent", F.lit(False))
        .unionByName(boundary_pages)
        .select("key", "is_lent", neighbours.alias("neighbours"))
        .filter("NOT is_lent")
        .drop("is_lent")
    )
