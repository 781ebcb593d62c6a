"""All pages built by these tests, including the malformed ones, are synthetic."""

import html
import re
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.markup import parse_page_lines
from shelfcast.llm.page_differencing import common_subsequence, extract_main_text
from shelfcast.sources.tables import create_small_dataframe
from tests.llm.corpus import to_multiset, generate_text, add_conflicting_columns


def extract_text_rows(spark, rows):
    pages_df = add_conflicting_columns(
        create_small_dataframe(
            spark, rows, "page_id long, url string, html string"
        ).repartition(3)
    )
    return to_multiset(extract_main_text(pages_df).select("page_id", "text"))


def make_non_semantic_page(section: str, *paragraphs: str) -> str:
    """Build a page with no semantic markup to distinguish boilerplate from content."""
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return f"<div>Welcome to {section}</div><div>{body}</div><div><p>All about {section}</p>Call us</div>"


def test_removes_template_shared_with_nearest_url_across_partitions(spark):
    sections = ["news"] * 40 + ["shop"] * 2 + ["wiki"] * 18
    rows = [
        (
            n,
            f"http://a.example/{section}/{n}",
            make_non_semantic_page(section, generate_text(n, 30)),
        )
        for n, section in enumerate(sections)
    ]
    rows.append(
        (60, "http://b.example/news/1", make_non_semantic_page("news", "alone"))
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = extract_text_rows(spark, rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert actual == to_multiset(
        [
            *((n, generate_text(n, 30)) for n in range(60)),
            (60, "Welcome to news alone All about news Call us"),
        ]
    )


def test_preserves_text_of_duplicate_pages_and_shared_paragraphs(spark):
    article = generate_text(1, 80)
    other_article = generate_text(2, 80)
    quote = generate_text(3, 10)
    pages = [
        make_non_semantic_page("news", other_article, quote),
        *[make_non_semantic_page("news", article, quote)] * 2,
    ]
    pages.append(make_non_semantic_page("news", "short"))
    actual = extract_text_rows(
        spark, [(n, f"http://a.example/{n}", page) for n, page in enumerate(pages)]
    )
    assert actual == to_multiset(
        enumerate(
            [
                f"{other_article} {quote}",
                f"{article} {quote}",
                f"{article} {quote}",
                "short",
            ]
        )
    )


def test_removes_tagged_boilerplate_even_when_it_differs_between_pages(spark):
    def make_page(n):
        return f"""<!DOCTYPE html><html><head><title>T{n}</title><script>x="</p>{n}"</script></head>
        <body class="has-sidebar"><header><h1>Site {n}</h1></header><nav><a href=/>Home {n}</a></nav>
        <div class="cookie-notice">Cookies {n}</div><!-- <p>{n} -->
        <article><header><h1>Title {n}</h1>By nobody {n}</header>
        <p title="a>b">Fish &amp;\n chi<b>ps</b>&#33;<br>1 < {n}
        <div class=ad>Buy {n}</div><div>Print this page</div><ul><li>one<li><a href=x>two</a></ul>
        <section id="readerComments"><article><p>First {n}!</article></section></article>
        <aside>More {n}</aside><form><input>Join {n}</form><div>Stray {n}</div><footer>© {n}"""

    actual = extract_text_rows(
        spark, [(n, f"https://a.example/{n}", make_page(n)) for n in (2, 3)]
    )
    assert actual == to_multiset(
        (n, f"Title {n} Fish & chips! 1 < {n} one two") for n in (2, 3)
    )


def test_extracts_main_element_inside_boilerplate_wrapper(spark):
    page = """<form><div class="content-sidebar-wrap">Stray<main><article class="tag-social">
    <div class="entry-header"><h1>Title</h1>Monday</div>Body</article></main></div></form>"""
    assert extract_text_rows(spark, [(0, None, page)]) == to_multiset(
        [(0, "Title Body")]
    )


def test_query_returns_full_article_for_each_page(spark, small_dir):
    def extract_article(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1].replace(
            "<b>", ""
        )
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = queries.read_corpus_table(spark, small_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert to_multiset(
        queries.page_texts(spark, small_dir).drop("n_shared_lines")
    ) == to_multiset(expected)


def test_handles_edge_case_rows(spark):
    lines = [generate_text(n, 3) for n in range(20_000)]
    rows = [
        (0, None, None),
        (1, "http://a.example/", ""),
        (2, None, "no url"),
        (3, "nonsense", "no url"),
    ]
    rows += [
        (None, "http://b.example", "<p>twice"),
        (None, "http://b.example", "<p>twice"),
    ]
    rows += [(4, "http://a.example/book", "<div>" + "<div>".join(lines))]
    expected = [
        (0, ""),
        (1, ""),
        (2, "no url"),
        (3, "no url"),
        (None, "twice"),
        (None, "twice"),
        (4, " ".join(lines)),
    ]
    assert extract_text_rows(spark, rows) == to_multiset(expected)
    assert not extract_text_rows(spark, [])


@pytest.mark.parametrize(
    "broken", ["<a x='", "<", "</b>", "<b>", "<!--", "<script>", '<p a="b" ']
)
def test_parses_malformed_markup_in_linear_time(broken):
    assert parse_page_lines("<p>kept</p>" + broken * 100_000)[0].text == "kept"


def test_decodes_numeric_character_references_of_any_length():
    assert (
        parse_page_lines(f"&#{'0' * 5000}65;&#{'9' * 5000};&#xD800;")[0].text
        == "A\ufffd\ufffd"
    )


@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=14)
)
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    common = np.array(left)[common_subsequence(np.array(left), np.array(right))]
    right_iter = iter(right)
    assert len(common) == lcs_length(0, 0) and all(
        item in right_iter for item in common
    )
