"""Language identification that combines text, markup and host evidence using Bayes' rule.

unnormalized posterior = host prior * P(text | language) * P(declared language | language)

The host prior uses hierarchical smoothing: host counts are smoothed with the domain prior, domain counts
with the suffix prior, and suffix counts with the corpus distribution, weighted towards the language of the
suffix's country. The counts are grouped sums of per-row probabilities from text and markup, and always exclude
the row being scored (leave-one-out). The likelihood dominates for long texts, while short ones rely on the prior.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.sql import evaluate_once
from shelfcast.llm.frames import (
    BROADCAST_ROWS,
    prepare_join_side,
    collect_labelled_sample,
    row_key,
    sanitize_text,
    anti_join_by_key,
)
from shelfcast.llm.markup import parse_page_lines
from shelfcast.llm.ragged import list_sums, lengths_to_offsets, concat_ranges
from shelfcast.llm.urls import extract_domain, extract_host, extract_suffix
from shelfcast.llm.words import BLANK, split_alphanumeric, text_slices
from shelfcast.operators.shards import from_matrix, to_struct
from shelfcast.sources.workspace import checkpoint

UNDETERMINED = "und"
MAX_TRAINING_ROWS = 4_000
MAX_TRAINING_BYTES = 16_000_000
# Probability that a page's declared language is correct.
MARKUP_RELIABILITY = 0.9
# Prior odds multiplier for the language associated with a country-code suffix.
COUNTRY_ODDS = 10.0
# Weight of the parent level's prior at each level of the hierarchy, as a pseudo-count of texts.
PRIOR_STRENGTH = 5.0
# Domain suffixes of countries with one dominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr", "mc"),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

_TRIGRAM_BITS = 16
_SLICE_BYTES = 1 << 19
_HOST_LEVELS = ("suffix", "domain", "host")
_HTML_LANG_PATTERN = (
    r"""(?i)<html\s(?:[^>]*?[\s:])?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of hashed byte trigrams by language. The last language is the ``und`` fallback."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log-likelihood per language and its trigram count.

        Each byte appears in three trigrams, so the sums are divided by 3 to count it once.
        """
        trigrams, offsets = _hash_trigrams(texts)
        sums = [
            list_sums(log_probs.take(trigrams), offsets)
            for log_probs in self.log_probabilities
        ]
        return np.column_stack(sums).astype(np.float64) / 3, np.diff(offsets)


def fit_language_model(
    docs: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> LanguageModel:
    """Fit a model on a sample of ``docs`` (``doc_id``, ``text``, ``lang``) capped at ``max_rows`` and ``max_bytes``.

    Each language is interpolated with a background distribution at 10% to allow for names and quotations.
    ``und`` uses only the background, an equal mix of the mean of all languages and a uniform distribution, so
    it scores highest when most of a text's trigrams are unseen. Without labelled rows, every text is ``und``.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label")).filter(
        ~F.col("label").isin("", UNDETERMINED)
    )
    sample = collect_labelled_sample(docs, labels, max_rows, max_bytes)
    languages = sorted(set(sample["label"].to_pylist()))
    counts = np.zeros((len(languages), 1 << _TRIGRAM_BITS))
    for language_counts, language in zip(counts, languages, strict=True):
        for texts in text_slices(
            sample["text"].filter(pc.equal(sample["label"], language)).combine_chunks()
        ):
            language_counts += np.bincount(
                _hash_trigrams(texts)[0], minlength=len(language_counts)
            )
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background = (
        frequencies.sum(axis=0) / max(len(languages), 1) + 1 / counts.shape[1]
    ) / 2
    probabilities = np.vstack([0.9 * frequencies + 0.1 * background, background])
    return LanguageModel(
        (*languages, UNDETERMINED), np.log(probabilities).astype(np.float32)
    )


def document_evidence(docs: DataFrame) -> DataFrame:
    """Extract evidence from plain documents (``doc_id``, ``text``, ``source``), using the source as the host."""
    return docs.select(
        row_key("doc_id", "text", "source").alias("key"),
        sanitize_text("text").alias("text"),
        F.lit("").alias("declared"),
        F.lower(sanitize_text("source")).alias("host"),
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """Extract evidence from web pages (``page_id``, ``url``, ``html``), skipping elements marked as menus or ads."""

    @F.arrow_udf("string")
    def extract_visible_text(html_batch: pa.Array) -> pa.Array:
        parsed_pages = (parse_page_lines(html.as_py()) for html in html_batch)
        texts = [
            " ".join(line.text for line in lines if not line.element.is_furniture)
            for lines in parsed_pages
        ]
        return pa.array(texts, pa.string())

    return pages.select(
        row_key("page_id", "url", "html").alias("key"),
        extract_visible_text(sanitize_text("html")).alias("text"),
        F.lower(F.regexp_extract(sanitize_text("html"), _HTML_LANG_PATTERN, 1)).alias(
            "declared"
        ),
        extract_host("url").alias("host"),
    )


def identify_languages(evidence: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the ``id``, most likely ``language``, its ``probability`` and ``text_language`` for each evidence row.

    A null or empty text, or one without letters, is ``und`` with probability 1. A missing host or
    declaration, or a declared language unknown to the model, is ignored. Ties go to the language that sorts
    first. Texts are never truncated, duplicate rows are each counted and scored, and null ids are kept.
    """
    return _compute_posteriors(evidence, model).selectExpr("key.id", "* EXCEPT (key)")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Keep documents likely to be in one of ``languages`` (default: any known language), preserving all columns."""
    allowed_languages = list(model.languages[:-1] if languages is None else languages)
    is_accepted = F.col("language").isin(allowed_languages) & (
        F.col("probability") >= min_probability
    )
    rejected_keys = (
        _compute_posteriors(document_evidence(docs), model)
        .filter(~is_accepted)
        .select("key")
        .distinct()
    )
    return anti_join_by_key(docs, row_key("doc_id", "text", "source"), rejected_keys)


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed byte trigram around each letter, and per-text offsets. Words with digits are skipped."""
    words = split_alphanumeric(texts)
    is_letter = words.data != BLANK
    digit_words = np.unique(
        np.searchsorted(
            words.starts, np.flatnonzero(words.data - ord("0") < 10), "right"
        )
        - 1
    )
    is_letter[concat_ranges(words.starts[digit_words], words.lengths[digit_words])] = (
        False
    )
    lengths = words.lengths.copy()
    lengths[digit_words] = 0
    return words.trigrams(_TRIGRAM_BITS)[is_letter[1:-2]], lengths_to_offsets(
        list_sums(lengths, words.offsets)
    )


def _score_row_evidence(evidence: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each row's probabilities from text and markup alone (``own``), and hash its suffix, domain and host."""
    languages = np.array(model.languages)
    declared_log_odds = np.log(
        MARKUP_RELIABILITY / (1 - MARKUP_RELIABILITY) * max(len(languages) - 1, 1)
    )

    @F.arrow_udf("struct<own: array<double>, text_language: string>")
    def score_texts(texts: pa.Array, declared: pa.Array) -> pa.Array:
        batch_results = [
            model.log_likelihoods(batch) for batch in text_slices(texts, _SLICE_BYTES)
        ]
        log_likelihoods, n_trigrams = (
            np.concatenate(column) for column in zip(*batch_results, strict=True)
        )
        log_likelihoods[n_trigrams == 0, :-1] = -np.inf
        logits = log_likelihoods + declared_log_odds * (
            declared.to_numpy(zero_copy_only=False)[:, None] == languages
        )
        scores = np.exp(logits - logits.max(axis=1, keepdims=True))
        text_languages = pa.array(languages[log_likelihoods.argmax(axis=1)])
        return to_struct(
            {
                "own": from_matrix(scores / scores.sum(axis=1, keepdims=True)),
                "text_language": text_languages,
            }
        )

    suffix = extract_suffix("host")
    level_columns = {
        "suffix": suffix,
        "domain": extract_domain("host"),
        "host": F.col("host"),
    }
    country_cases = [
        F.when(suffix.isin(*COUNTRY_SUFFIXES.get(lang, ())), i)
        for i, lang in enumerate(model.languages)
    ]
    return evidence.select(
        "key",
        score_texts("text", "declared").alias("weighed"),
        F.coalesce(*country_cases).alias("country"),
        *(
            F.when(column != "", F.xxhash64(column)).alias(level)
            for level, column in level_columns.items()
        ),
    ).selectExpr("* EXCEPT (weighed)", "weighed.*")


def _compute_posteriors(evidence: DataFrame, model: LanguageModel) -> DataFrame:
    row_scores = checkpoint(_score_row_evidence(evidence, model))
    soft_counts = F.array(
        *(
            F.coalesce(F.sum(F.col("own")[i]), F.lit(0.0))
            for i in range(len(model.languages))
        )
    )
    corpus_counts = F.lit(np.array(row_scores.agg(soft_counts).first()[0]))
    scored = row_scores
    for level in _HOST_LEVELS:
        counts = (
            row_scores.filter(F.col(level).isNotNull())
            .groupBy(level)
            .agg(soft_counts.alias(f"in_{level}"))
        )
        scored = scored.join(
            prepare_join_side(counts, BROADCAST_ROWS * 4 // len(model.languages)),
            level,
            "left",
        )

    # Each level excludes its child level's counts to avoid double counting.
    level_counts = {"host": F.coalesce("in_host", "own")}
    level_counts["domain"] = F.coalesce("in_domain", level_counts["host"])
    level_counts["suffix"] = F.coalesce("in_suffix", level_counts["domain"])
    other_suffix_counts = _subtract_counts(corpus_counts, level_counts["suffix"])
    base_prior = F.transform(
        other_suffix_counts,
        lambda n, i: (n + 1) * F.when(i == F.col("country"), COUNTRY_ODDS).otherwise(1),
    )
    scored = _with_normalized_shares(scored, base_prior)
    for level, child_counts in zip(
        _HOST_LEVELS,
        (level_counts["domain"], level_counts["host"], F.col("own")),
        strict=True,
    ):
        smoothed = F.zip_with(
            _subtract_counts(level_counts[level], child_counts),
            "shares",
            lambda n, prior: n + PRIOR_STRENGTH * prior,
        )
        scored = _with_normalized_shares(scored, smoothed)
    scored = _with_normalized_shares(
        scored,
        F.zip_with("shares", "own", lambda prior, likelihood: prior * likelihood),
    )
    best_position = F.array_position("shares", F.array_max("shares")).cast("int")
    return scored.select(
        "key",
        F.element_at(F.lit(list(model.languages)), best_position).alias("language"),
        F.array_max("shares").alias("probability"),
        "text_language",
    )


def _subtract_counts(counts: Column, excluded_counts: Column) -> Column:
    return F.zip_with(
        counts,
        excluded_counts,
        lambda total, excluded: F.greatest(total - excluded, F.lit(0.0)),
    )


def _with_normalized_shares(df: DataFrame, weights: Column) -> DataFrame:
    """Set ``shares`` to the weights, normalized to sum to 1.

    The total is evaluated once so that predicate pushdown doesn't inline the expressions of every level.
    """
    total = F.expr(evaluate_once("reduce(shares, 0D, (a, b) -> a + b)"))
    weighted = df.withColumn("shares", weights).withColumn("total", total)
    return weighted.withColumn(
        "shares", F.expr("transform(shares, weight -> weight / total)")
    )
