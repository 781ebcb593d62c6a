import re

import pytest

from shelfcast.llm import queries
from shelfcast.llm.licenses import LicenseTemplate, license_spans, scan_licenses
from tests.llm.corpus import to_multiset, documents, generate_text

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MIT_GRANT_TEXT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    " documentation files"
)


def compute_expected_base_columns(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_base_phrase_positions_match_brute_force(spark):
    texts = [
        None,
        "",
        "?!",
        "cc by",
        "CC BY-NC",
        "cc by nc cc by nc cc_by_nc",
        "under the under the MIT license",
    ]
    texts += [
        "under the mit licenseé",
        "under the MİT license",
        "under the mit x the mit license",
        "cc\u00a0by nc",
    ]
    texts += [
        f"Apache\nLicense,\x00Version 2.0 {generate_text(1, 100_000)} under the MIT License",
        "cc by nc " * 3000,
    ]
    rows = [
        *enumerate(texts),
        (4, "CC BY-NC"),
        (4, "other words"),
        (None, "a cc by nc"),
    ]
    actual = scan_licenses(documents(spark, rows)).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        compute_expected_base_columns(*row) for row in rows
    )
    assert all(
        row.labels == row.base_labels and row.score == bool(row.labels)
        for row in actual
    )


def test_adjacent_diagonals_merge_into_one_verified_span(spark):
    with_insertion = MIT_GRANT_TEXT.replace("any person", "any natural or legal person")
    with_deletion = MIT_GRANT_TEXT.replace("obtaining ", "")
    reordered = " ".join(MIT_GRANT_TEXT.split()[10:] + MIT_GRANT_TEXT.split()[:10])
    spans = license_spans(
        documents(spark, [f"one two {with_insertion} three", with_deletion, reordered])
    ).collect()
    assert sorted(
        (row.doc_id, row.label, row.first_word, len(row.words), row.similarity)
        for row in spans
    ) == [
        (0, "mit", 2, 23, pytest.approx(20 / 23)),
        (1, "mit", 0, 19, pytest.approx(19 / 20)),
    ]


def test_distinguishes_similar_licenses(spark):
    notice = "GNU General Public License as published by the Free Software Foundation, either version {}"
    texts = [
        "the GNU General Public License, version 3.",
        notice.format(2),
        notice.format(7),
    ]
    texts.append("CC BY-SA; all rights reserved")
    labels = {
        row.doc_id: row.labels
        for row in scan_licenses(documents(spark, texts)).collect()
    }
    assert labels == {0: "gpl-3", 1: "gpl-2", 2: "", 3: "all-rights-reserved,cc-by-sa"}


def test_plan_has_no_python_udfs_or_cross_joins(spark, capsys):
    license_spans(documents(spark, ["cc by nc"])).explain()
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_handles_empty_table_and_rejects_short_template(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("mit", "MIT license")])


def test_query_matches_brute_force(spark, small_dir):
    docs = (
        queries.read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.license_labels(spark, small_dir).collect()
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        compute_expected_base_columns(*row) for row in docs
    )
