"""All URLs and pages in these tests are synthetic."""

import pytest

from shelfcast.llm import frames, queries
from shelfcast.llm.frames import collect_labelled_sample
from shelfcast.llm.language import (
    document_evidence,
    fit_language_model,
    identify_languages,
    filter_by_language,
    page_evidence,
)
from shelfcast.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    SYLLABLES,
    to_multiset,
    documents,
    generate_text,
    add_conflicting_columns,
)

# A word that is about equally common in all three training languages.
NEUTRAL_WORD = "xyxy"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (f"{NEUTRAL_WORD} {generate_text(n, 300, language)}".encode()[:1500], language)
        for language in SYLLABLES
        for n in range(20)
    ]
    rows = [
        (n, text.decode(errors="ignore"), language)
        for n, (text, language) in enumerate(texts)
    ]
    return fit_language_model(
        documents(spark, [*rows, (100, None, "en"), (101, "no label", None)])
    )


def test_page_metadata_determines_language_only_for_ambiguous_text(spark, model):
    def make_page(text, declared_lang=None):
        return f"<html{f' lang={declared_lang}' if declared_lang else ''}><nav>{generate_text(0, 99)}</nav><p>{text}"

    labelled_urls = [("http://en.big.com/", "en")] * 12 + [
        ("http://de.big.com/", "de")
    ] * 6
    labelled_urls += [("http://a.small.org/", "fr")] * 8
    cases = [
        (None, make_page(NEUTRAL_WORD, "'fr-CA'"), "fr"),
        ("http://alone.de/", make_page(NEUTRAL_WORD), "de"),
        ("http://de.big.com/", make_page(NEUTRAL_WORD), "de"),
        ("http://new.small.org:8080/", make_page(NEUTRAL_WORD, "xx"), "fr"),
        (None, make_page(NEUTRAL_WORD), "en"),
        ("http://de.big.com/", make_page(generate_text(1, 60, "fr"), "de"), "fr"),
        ("http://de.big.com/", None, "und"),
    ]
    cases += [
        (url, make_page(generate_text(n, 40, language)), language)
        for n, (url, language) in enumerate(labelled_urls)
    ]
    rows = [(n, *case[:2]) for n, case in enumerate(cases)]
    pages_df = create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    )
    actual = sorted(
        identify_languages(
            page_evidence(add_conflicting_columns(pages_df)), model
        ).collect()
    )
    assert [row.language for row in actual] == [case[2] for case in cases]
    assert all(1 / 4 < row.probability < 0.99 for row in actual[:5])


@pytest.mark.parametrize("broadcast_rows", [1000, -1])
def test_identifies_and_filters_edge_case_documents(
    spark, model, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    german_row = (5, generate_text(5, 20, "de"), "fr", None)
    rows = [
        None,
        "",
        "12 + 3f4a ?",
        "это совсем другой язык",
        f"{generate_text(1, 2000)} {generate_text(2, 150_000, 'fr')}",
    ]
    docs_df = documents(
        spark, [*rows, german_row, german_row, (None, generate_text(6, 20))]
    )
    expected = [*enumerate(["und"] * 4 + ["fr", "de"]), (5, "de"), (None, "en")]
    assert to_multiset(
        identify_languages(document_evidence(docs_df), model).select("id", "language")
    ) == to_multiset(expected)
    filtered_df = filter_by_language(docs_df, model, ["de", "en"])
    assert filtered_df.columns == docs_df.columns and to_multiset(
        filtered_df.select("doc_id")
    ) == to_multiset([(5,), (5,), (None,)])


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = fit_language_model(
        documents(spark, [(0, "same text", "nl"), (1, "same text", "af")])
    )
    assert (
        identify_languages(document_evidence(documents(spark, ["same"])), tied_model)
        .first()
        .language
        == "af"
    )


def test_empty_tables(spark, model):
    assert filter_by_language(documents(spark, []), model).collect() == []
    untrained_model = fit_language_model(documents(spark, []))
    assert (
        identify_languages(
            document_evidence(documents(spark, ["text"])), untrained_model
        )
        .first()
        .language
        == "und"
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    rows = [(n, f"{n:010d}", "en" if n % 50 else "de") for n in range(2000)]

    def collect_sample(docs_df, max_bytes):
        return collect_labelled_sample(
            docs_df, docs_df.selectExpr("doc_id", "lang AS label"), 100, max_bytes
        )

    sample = collect_sample(documents(spark, rows), 10**6)
    assert to_multiset(zip(sample["label"].to_pylist())) == {("en",): 50, ("de",): 40}
    assert sample == collect_sample(documents(spark, rows[::-1], partitions=1), 10**6)
    assert len(collect_sample(documents(spark, rows), 200)) == 20


def test_held_out_accuracy(spark, small_dir):
    docs_df = queries.read_corpus_table(spark, small_dir, "documents")
    held_out_df = docs_df.filter(queries.is_held_out())
    predictions_df = identify_languages(
        document_evidence(held_out_df),
        fit_language_model(docs_df.filter(~queries.is_held_out())),
    )
    assert (
        predictions_df.join(held_out_df, predictions_df.id == held_out_df.doc_id)
        .selectExpr("avg(int(language = lang))")
        .first()[0]
        > 0.97
    )
