"""All URLs in these tests are synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import url_filter
from shelfcast.llm.queries import URL_RULES
from shelfcast.llm.url_filter import (
    MAX_CONTEXT,
    MarkovModel,
    Rule,
    fit_url_model,
    classify_urls,
)
from shelfcast.sources.tables import create_small_dataframe
from tests.llm.corpus import to_multiset, generate_text, add_conflicting_columns


def pages(spark, urls):
    return add_conflicting_columns(
        create_small_dataframe(
            spark, list(enumerate(urls)), "page_id long, url string"
        ).repartition(2)
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.NET/en/A?x=/#y": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://m.example.com/de/#a://b": (
            "m.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://É.org/fr/"
        + "x\n" * 200_000: ("É.org", "/fr/" + "x\n" * 200_000, "org/fr/", "allow"),
        "http://example.net?/en/": ("example.net", "", None),
        "http://example.net:80/": ("example.net:80", "/", None),
        "http://internet/": ("internet", "/", None),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = sorted(classify_urls(pages(spark, expected), URL_RULES).collect())
    for row, expected_values in zip(actual, expected.values(), strict=True):
        assert row[1 : len(expected_values) + 1] == expected_values
    assert all(
        row.verdict in ("allow", "block") and 0 <= row.block_probability <= 1
        for row in actual
    )


def test_handles_rule_ties_duplicates_and_missing_training_examples(spark):
    rules = [Rule("allow", "a.org", "/"), Rule("block", "org", "/xy")]
    rows = [(1, "http://a.org/xy"), (1, "http://a.org/xy"), (None, "http://b.com/")]
    actual_df = classify_urls(
        create_small_dataframe(spark, rows, "page_id long, url string"), rules
    )
    assert to_multiset(
        actual_df.select("page_id", "verdict", "log_ratio")
    ) == to_multiset([(1, "block", 0)] * 2 + [(None, "allow", 0)])
    assert classify_urls(pages(spark, []), []).collect() == []


@pytest.mark.parametrize("max_grams", [10**6, 1500])
def test_held_out_accuracy_and_probability_calibration(spark, max_grams):
    def make_url(n):
        return "https://{}.example/{}".format(
            *generate_text(n, 2, "de" if n % 2 else "en").split()
        )

    # Add label noise: one example in nine is mislabelled.
    examples = [(make_url(n), bool(n % 2) != (n % 9 == 0)) for n in range(4000)] + [
        (None, True),
        ("x", None),
    ]
    model = fit_url_model(
        create_small_dataframe(spark, examples, "url string, rejected boolean"),
        max_grams,
    )
    assert len(model.accepted.grams) + len(model.rejected.grams) <= max_grams
    predictions = classify_urls(
        pages(spark, map(make_url, range(4000, 5000))), [], model
    ).collect()
    assert (
        np.mean([(row.verdict == "block") == row.page_id % 2 for row in predictions])
        > 0.9
    )
    assert (
        0.7
        < np.mean([row.block_probability for row in predictions if row.page_id % 2])
        < 0.95
    )


@pytest.mark.parametrize("max_grams", [0, 1500])
def test_max_grams_does_not_affect_scores_or_verdicts(spark, max_grams):
    def make_url(n):
        return "https://{}.example/{}".format(
            *generate_text(n, 2, "en" if n % 10 else "de").split()
        )

    examples_df = create_small_dataframe(
        spark,
        [(make_url(n), n % 10 == 0) for n in range(600)],
        "url string, rejected boolean",
    )
    pages_df = pages(
        spark,
        [
            *map(make_url, range(500, 700)),
            make_url(3) * 300,
            "http://不明.example/",
            "",
            None,
        ],
    )
    full_model = fit_url_model(examples_df)
    split_model = fit_url_model(examples_df, max_grams)
    assert (
        len(split_model.accepted.grams) + len(split_model.rejected.grams)
        <= max_grams
        < len(full_model.accepted.grams)
    )
    assert to_multiset(
        classify_urls(pages_df.union(pages_df), [], split_model)
    ) == to_multiset(classify_urls(pages_df.union(pages_df), [], full_model))


def test_probabilities_follow_witten_bell_smoothing():
    training_urls = ["abab.org/a", "abba.net", "b"]
    url = "abc.org/ab"

    def encode_and_pad(text):
        return b"\xfe" * MAX_CONTEXT + text.encode() + b"\xff"

    counts = Counter(
        (text[i - order : i], text[i])
        for text in map(encode_and_pad, training_urls)
        for i in range(MAX_CONTEXT, len(text))
        for order in range(MAX_CONTEXT + 1)
    )

    def compute_probability(context, byte):
        lower_order_prob = (
            compute_probability(context[1:], byte) if context else 1 / 256
        )
        next_byte_counts = [
            count for (prefix, _), count in counts.items() if prefix == context
        ]
        return (
            (counts[context, byte] + len(next_byte_counts) * lower_order_prob)
            / (sum(next_byte_counts) + len(next_byte_counts))
            if next_byte_counts
            else lower_order_prob
        )

    ngrams, ngram_counts = np.unique(
        np.concatenate(url_filter._extract_ngrams(pa.array(training_urls))[0]),
        return_counts=True,
    )
    model = MarkovModel.from_counts(pa.table({"gram": ngrams, "count": ngram_counts}))
    text = encode_and_pad(url)
    expected = [
        math.log(compute_probability(text[i - MAX_CONTEXT : i], text[i]))
        for i in range(MAX_CONTEXT, len(text))
    ]
    assert model.log_probabilities(
        url_filter._extract_ngrams(pa.array([url]))[0]
    ) == pytest.approx(expected)
