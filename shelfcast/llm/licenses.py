"""Detect licence notices by n-gram diagonal voting, using only built-in Spark functions.

Each word trigram in a document is hashed and joined to its occurrences in the templates. A hit at
document word ``i`` and template word ``j`` votes for diagonal ``i - j``, the word offset at which the
template would start. A diagonal that matches every trigram of a template is an exact match. Insertions
and deletions spread the votes over nearby diagonals, which are merged into one span. Each span is then
verified by its word-level edit distance to the template.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import row_key, sanitize_text
from shelfcast.llm.urls import ascii_lower
from shelfcast.sources.tables import create_small_dataframe
from shelfcast.sources.workspace import checkpoint

GRAM_WORDS = 3
# Maximum gap between diagonals merged into one span, and the number of lookahead words stored with each hit.
MAX_DRIFT = 4
MIN_SIMILARITY = 0.8
# Templates are broadcast, and each word is encoded as one of only 55,295 characters, so their size is capped.
MAX_TEMPLATE_CHARS = 100_000
MAX_CATALOGUE_CHARS = 5_000_000
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"


class LicenseTemplate(NamedTuple):
    """Text that identifies a licence. Exact matches of ``is_base`` templates are also counted separately."""

    label: str
    wording: str
    is_base: bool = False


# Common licence names and excerpts from their published texts.
TEMPLATES = (
    LicenseTemplate("mit", "under the MIT license", is_base=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", is_base=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", is_base=True),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files",
    ),
    LicenseTemplate("apache-2", "www.apache.org/licenses/LICENSE-2.0"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate(
        "gpl-2",
        "GNU General Public License as published by the Free Software Foundation; either version 2",
    ),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate(
        "gpl-3",
        "GNU General Public License as published by the Free Software Foundation, either version 3",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("mpl-2", "Mozilla Public License, v. 2.0"),
    LicenseTemplate("mpl-2", "Mozilla Public License Version 2.0"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)


def license_spans(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Find template matches in ``docs`` (``doc_id``, ``text``): label, ``first_word``, ``words`` and similarity.

    Word offsets are zero-based. Similarity is 1 minus the edit distance divided by the longer word count.
    A span must contain every number in its template and is dropped if the same words have a better match,
    so neither GPL v3 nor the LGPL is misreported as GPL v2. Duplicate rows are reported once.
    """
    spans = _verified_spans(docs, templates, min_similarity)
    return spans.selectExpr(
        "key.id AS doc_id", "label", "first_word", "words", "similarity"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Summarize the licence spans for each row of ``docs`` (``doc_id``, ``text``).

    Words are runs of a-z, digits and non-ASCII characters after ASCII lowercasing. ``n_base``,
    ``first_word``, ``last_word`` and ``base_labels`` describe exact matches of base templates, including
    overlapping ones. ``labels`` and the best ``score`` cover all verified spans, including ties.
    Null or empty text yields no words, no labels and a score of 0. Texts are scanned in full, duplicate rows
    each get a result, null ids are preserved, and other columns are ignored.
    """
    base_match_start = F.when(F.col("is_base") & F.col("is_exact"), F.col("first_word"))
    summaries = (
        _verified_spans(docs, templates, min_similarity)
        .groupBy("key")
        .agg(
            F.count(base_match_start).alias("n_base"),
            F.min(base_match_start).cast("long").alias("first_word"),
            F.max(base_match_start).cast("long").alias("last_word"),
            F.sort_array(
                F.collect_set(F.when(base_match_start.isNotNull(), F.col("label")))
            ).alias("base_labels"),
            F.sort_array(F.collect_set("label")).alias("labels"),
            F.max("similarity").alias("score"),
        )
    )
    word_counts = docs.select(
        row_key("doc_id", "text").alias("key"),
        F.size(_split_words("text")).cast("long").alias("n_words"),
    )
    return word_counts.join(checkpoint(summaries), "key", "left").selectExpr(
        "key.id AS doc_id",
        "n_words",
        "coalesce(n_base, 0) AS n_base",
        "first_word",
        "last_word",
        "concat_ws(',', base_labels) AS base_labels",
        "concat_ws(',', labels) AS labels",
        "coalesce(score, 0D) AS score",
    )


def _split_words(text_col: str) -> Column:
    return F.array_remove(
        F.split(ascii_lower(sanitize_text(text_col)), f"[{_SEPARATORS}]+"), ""
    )


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per n-gram, with its start ``position`` and its hash as ``gram``."""
    starts_expr = f"sequence(0, greatest(size(words) - {GRAM_WORDS}, 0))"
    hash_args = ", ".join(
        f"get(words, position + {offset})" for offset in range(GRAM_WORDS)
    )
    return df.selectExpr("*", f"explode({starts_expr}) AS position").selectExpr(
        "*", f"xxhash64({hash_args}) AS gram"
    )


def _build_catalogue(
    docs: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    lengths = [len(template.wording) for template in templates]
    if (
        max(lengths, default=0) > MAX_TEMPLATE_CHARS
        or sum(lengths) > MAX_CATALOGUE_CHARS
    ):
        raise ValueError(
            f"a template may have {MAX_TEMPLATE_CHARS} characters, and all {MAX_CATALOGUE_CHARS}"
        )
    for template in templates:
        if len(re.findall(f"[^{_SEPARATORS}]+", template.wording.lower())) < GRAM_WORDS:
            raise ValueError(
                f"a template needs {GRAM_WORDS} words or more: {template.wording!r}"
            )
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = create_small_dataframe(
        docs.sparkSession,
        rows,
        "template int, label string, wording string, is_base boolean",
    )
    return templates_df.select(
        "template", "label", "is_base", _split_words("wording").alias("words")
    )


def _find_diagonal_hits(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Collect n-gram ``hits`` by document, template and diagonal. Only hits are shuffled, never full texts."""
    template_ngrams = _explode_ngrams(catalogue).selectExpr(
        "gram",
        "template",
        "position AS template_position",
        f"slice(words, position + 1, {GRAM_WORDS}) AS gram_words",
        f"size(words) - {GRAM_WORDS - 1} AS n_grams",
    )
    return (
        _explode_ngrams(
            docs.select(
                row_key("doc_id", "text").alias("key"),
                _split_words("text").alias("words"),
            )
        )
        .join(F.broadcast(template_ngrams), "gram")
        .selectExpr(
            "key",
            "template",
            "n_grams",
            "position - template_position AS diagonal",
            f"IF(slice(words, position + 1, {GRAM_WORDS}) = gram_words,"
            f" struct(position, slice(words, position + 1, {GRAM_WORDS + MAX_DRIFT}) AS ahead), NULL) AS hit",
        )
        .groupBy("key", "template", "n_grams", "diagonal")
        .agg(F.collect_set("hit").alias("hits"))
        .filter("size(hits) > 0")
        .selectExpr(
            "key", "template", "diagonal", "hits", "size(hits) = n_grams AS is_exact"
        )
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge nearby diagonals into spans. An exact match always forms its own span."""
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    is_near = F.col("diagonal") - F.lag("diagonal").over(diagonal_window) <= MAX_DRIFT
    continues_span = (
        is_near & ~F.col("is_exact") & ~F.lag("is_exact").over(diagonal_window)
    )
    return (
        diagonals.withColumn("opens", F.when(continues_span, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(diagonal_window))
        .groupBy("key", "template", "span", "is_exact")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("hits")))).alias(
                "hits"
            )
        )
    )


def _verified_spans(
    docs: DataFrame, templates: Sequence[LicenseTemplate], min_similarity: float
) -> DataFrame:
    catalogue = _build_catalogue(docs, templates)
    # Each hit supplies the words up to the next hit. Words past its lookahead can't match, so pad with empty strings.
    step_expr = f"coalesce(get(hits, i + 1).position - hit.position, {GRAM_WORDS})"
    words_expr = f"flatten(transform(hits, (hit, i) -> slice(concat(hit.ahead, array_repeat('', {step_expr})), 1, {step_expr})))"
    distance_expr = f"levenshtein({_encode_words_as_chars('words')}, {_encode_words_as_chars('wanted')})"
    spans = (
        _merge_diagonals(_find_diagonal_hits(docs, catalogue))
        .join(F.broadcast(catalogue.withColumnRenamed("words", "wanted")), "template")
        .selectExpr(
            "* EXCEPT (hits)",
            "hits[0].position AS first_word",
            f"{words_expr} AS words",
        )
        .selectExpr(
            "*",
            f"1 - {distance_expr} / greatest(size(words), size(wanted)) AS similarity",
        )
        .filter(F.col("similarity") >= min_similarity)
        .filter(
            "NOT exists(array_except(wanted, words), missing -> missing RLIKE '^[0-9]+$')"
        )
    )
    overlap_window = (
        Window.partitionBy("key")
        .orderBy("first_word")
        .rangeBetween(1 - GRAM_WORDS, GRAM_WORDS - 1)
    )
    return spans.withColumn("best", F.max("similarity").over(overlap_window)).filter(
        "similarity = best"
    )


def _encode_words_as_chars(words_col: str) -> str:
    """Build SQL encoding each word as one character (its first template position) for word-level edit distance."""
    code_point_expr = "lpad(hex(array_position(wanted, word)), 4, '0')"
    return f"decode(unhex(array_join(transform({words_col}, word -> {code_point_expr}), '')), 'UTF-16BE')"
