"""Classify URLs by rules, falling back to the likelihood ratio of two character language models.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs. A URL's score is its
log-likelihood ratio per byte, which a logistic regression, fitted on held-out examples, converts into
the probability of the rejected class. Spark computes the n-gram counts over all examples.

The models are not pruned. N-grams of the most frequent contexts are shipped in the task closure, and bytes
with any other context are scored through shuffle joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import (
    prepare_join_side,
    collect_most_frequent,
    stored,
    sanitize_text,
)
from shelfcast.llm.ragged import (
    from_blobs,
    list_sums,
    lengths_to_offsets,
    run_offsets,
    concat_ranges,
    to_lists,
)
from shelfcast.llm.urls import extract_host, extract_path
from shelfcast.llm.words import batch_slices, text_slices
from shelfcast.operators.shards import Batches
from shelfcast.sources.workspace import checkpoint

MAX_CONTEXT = 5
# Maximum number of n-grams shipped in the task closure, across both models, at 24 bytes each.
MAX_NGRAMS = 1_000_000
_START, _END = 0xFE, 0xFF
_SLICE_BYTES = 1 << 18
_CALIBRATION_FOLDS = 5
_BINS_PER_NAT = 100
# Per-byte scores are quantized to this resolution so that a URL's total is independent of summation order.
_STEPS_PER_NAT = 2.0**32


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str


class MarkovModel(NamedTuple):
    """A byte-level Markov model with interpolated Witten-Bell smoothing.

    An n-gram is encoded as an integer: a leading 1, then its bytes. ``shares`` holds the discounted
    probabilities of the sorted ``grams``, and ``escapes`` holds the backoff weights of the sorted ``contexts``.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray

    @classmethod
    def from_counts(cls, ngram_counts: pa.Table) -> Self:
        """Build a model from ``gram`` and ``count``. Each included context must come with all of its n-grams."""
        ngram_counts = ngram_counts.sort_by("gram")
        ngrams = ngram_counts["gram"].to_numpy()
        counts = ngram_counts["count"].to_numpy()
        offsets = run_offsets(ngrams >> 8)
        n_successors = np.diff(offsets)
        totals = list_sums(counts, offsets) + n_successors
        return cls(
            ngrams,
            counts / np.repeat(totals, n_successors),
            ngrams[offsets[:-1]] >> 8,
            n_successors / totals,
        )

    def probabilities(self, ngrams_by_order: Sequence[np.ndarray]) -> np.ndarray:
        """Return each byte's probability, given the n-grams ending at it from lowest to highest order."""
        probabilities = 1 / 256
        for ngrams in ngrams_by_order:
            backoff_weights = _look_up(self.contexts, self.escapes, ngrams >> 8, 1.0)
            probabilities = (
                _look_up(self.grams, self.shares, ngrams, 0.0)
                + backoff_weights * probabilities
            )
        return probabilities

    def log_probabilities(self, ngrams_by_order: Sequence[np.ndarray]) -> np.ndarray:
        return np.log(self.probabilities(ngrams_by_order))

    def has_context_of(self, ngrams: np.ndarray) -> np.ndarray:
        return _look_up(self.contexts, self.escapes, ngrams >> 8, 0.0) > 0


@dataclass(frozen=True)
class UrlModel:
    """Two language models and the calibration parameters for their log-likelihood ratio.

    ``accepted`` and ``rejected`` hold the frequent contexts. ``rare`` holds the remaining contexts, if any,
    with columns ``rejected``, ``context``, ``gram``, ``share`` and ``escape``.
    """

    accepted: MarkovModel
    rejected: MarkovModel
    rare: DataFrame | None = None
    has_both_kinds: bool = True
    slope: float = 1.0
    intercept: float = 0.0

    def with_log_ratio(self, df: DataFrame) -> DataFrame:
        """Add ``log_ratio``, the rejected-to-accepted log-likelihood ratio of ``url`` in nats per byte.

        The value is 0 if either model had no training examples.
        """
        if not self.has_both_kinds:
            return df.withColumn("log_ratio", F.lit(0.0))
        frequent_model = replace(self, rare=None)
        is_complete = self.rare is None

        @F.arrow_udf("struct<nats: double, n_bytes: long, rare: array<long>>")
        def score_urls(urls: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    frequent_model._scores(chunk, is_complete)
                    for chunk in text_slices(urls, _SLICE_BYTES)
                ]
            )

        scored = df.select(
            F.struct("*").alias("given"),
            score_urls(_normalize_url("url")).alias("score"),
        )
        if is_complete:
            return scored.selectExpr(
                "given.*", "score.nats / score.n_bytes AS log_ratio"
            )
        # Materialize so that the generated row ids, which distinguish duplicate rows, stay stable.
        scored = stored(
            scored.select(
                "given", "score.*", F.monotonically_increasing_id().alias("row")
            ),
            "url-scores",
        )
        rare_ngrams = scored.select("row", F.explode("rare").alias("longest"))
        rare_scores = (
            rare_ngrams.join(
                prepare_join_side(
                    self._rare_scores(rare_ngrams.select("longest").distinct())
                ),
                "longest",
            )
            .groupBy("row")
            .agg(F.sum("nats").alias("rare_nats"))
        )
        return scored.join(rare_scores, "row", "left").selectExpr(
            "given.*", "(nats + coalesce(rare_nats, 0)) / n_bytes AS log_ratio"
        )

    def probability(self, log_ratio: Column) -> Column:
        """Return the probability that a URL is in the rejected class, assuming equal class priors."""
        return (1 + F.tanh((self.slope * log_ratio + self.intercept) / 2)) / 2

    def _scores(self, urls: pa.Array, is_complete: bool) -> pa.Array:
        """Return each URL's score over bytes with frequent contexts, and the longest n-grams of its other bytes."""
        ngrams, offsets = _extract_ngrams(urls)
        nats = _quantize_nats(
            self.rejected.log_probabilities(ngrams)
            - self.accepted.log_probabilities(ngrams)
        )
        rare_indices = (
            np.zeros(0, np.int64)
            if is_complete
            else np.flatnonzero(~self._is_frequent(ngrams[-1]))
        )
        nats[rare_indices] = 0
        rare_ngrams = to_lists(
            ngrams[-1][rare_indices], np.searchsorted(rare_indices, offsets)
        )
        return pa.StructArray.from_arrays(
            [list_sums(nats, offsets), np.diff(offsets), rare_ngrams],
            ["nats", "n_bytes", "rare"],
        )

    def _rare_scores(self, rare_ngrams: DataFrame) -> DataFrame:
        """Compute the ``nats`` score for the last byte of each ``longest`` n-gram.

        A context is never more frequent than its suffixes, so tasks interpolate the low orders in memory,
        and interpolation then continues over the joined rare contexts.
        """
        frequent_model = replace(self, rare=None)

        def interpolate_low_orders(batches: Batches) -> Batches:
            for batch in batches:
                longest = batch["longest"].to_numpy()
                ngrams = [
                    longest % (1 << 8 * order) | 1 << 8 * order
                    for order in range(1, MAX_CONTEXT + 2)
                ]
                is_rare = ~np.column_stack(
                    [
                        frequent_model._is_frequent(order_ngrams)
                        for order_ngrams in ngrams
                    ]
                )
                yield pa.record_batch(
                    {
                        "longest": longest,
                        "accepted": frequent_model.accepted.probabilities(ngrams),
                        "rejected": frequent_model.rejected.probabilities(ngrams),
                        "grams": to_lists(
                            np.column_stack(ngrams)[is_rare],
                            lengths_to_offsets(is_rare.sum(axis=1)),
                        ),
                    }
                )

        def pivot_by_label(key_col: str, value_col: str) -> DataFrame:
            return self.rare.groupBy(key_col).agg(
                F.expr(
                    f"max({value_col}) FILTER (WHERE NOT rejected) AS accepted_{value_col}"
                ),
                F.expr(
                    f"max({value_col}) FILTER (WHERE rejected) AS rejected_{value_col}"
                ),
            )

        def interpolate(label: str) -> Column:
            step = f"coalesce(step.{label}_share, 0) + coalesce(step.{label}_escape, 1) * shorter"
            return F.expr(f"reduce(steps, {label}, (shorter, step) -> {step})")

        # The JVM's logarithm may differ from numpy's in the last bit.
        @F.arrow_udf("double")
        def score_bytes(accepted: pa.Array, rejected: pa.Array) -> pa.Array:
            return pa.array(
                _quantize_nats(
                    np.log(rejected.to_numpy()) - np.log(accepted.to_numpy())
                )
            )

        step = F.struct(
            "gram",
            "accepted_share",
            "accepted_escape",
            "rejected_share",
            "rejected_escape",
        )
        return (
            rare_ngrams.mapInArrow(
                interpolate_low_orders,
                "longest long, accepted double, rejected double, grams array<long>",
            )
            .selectExpr("longest", "accepted", "rejected", "explode(grams) AS gram")
            .join(pivot_by_label("gram", "share"), "gram", "left")
            .withColumn("context", F.shiftright("gram", 8))
            .join(
                prepare_join_side(pivot_by_label("context", "escape")),
                "context",
                "left",
            )
            .groupBy("longest", "accepted", "rejected")
            .agg(F.sort_array(F.collect_list(step)).alias("steps"))
            .select(
                "longest",
                score_bytes(interpolate("accepted"), interpolate("rejected")).alias(
                    "nats"
                ),
            )
        )

    def _is_frequent(self, ngrams: np.ndarray) -> np.ndarray:
        return self.accepted.has_context_of(ngrams) | self.rejected.has_context_of(
            ngrams
        )


def fit_url_model(examples: DataFrame, max_ngrams: int = MAX_NGRAMS) -> UrlModel:
    """Fit a model on ``url`` and the boolean label ``rejected``, dropping rows where either is null.

    A hash-based split holds out a fifth of the URLs for calibration. If the holdout set is missing
    a class, the ratio stays uncalibrated. ``max_ngrams`` affects only the query plan.
    """
    examples = examples.select("url", "rejected").dropna()
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0
    counts = (
        examples.filter(~is_holdout)
        .select("rejected", _normalize_url("url").alias("text"))
        .mapInArrow(_count_ngrams, "rejected boolean, gram long, count long")
        .groupBy("rejected", "gram")
        .agg(F.sum("count").alias("count"))
    )
    model = _uncalibrated_model(checkpoint(counts), max_ngrams)

    bins = F.round(F.col("log_ratio") * _BINS_PER_NAT).alias("bin")
    histogram = (
        model.with_log_ratio(examples.filter(is_holdout))
        .groupBy(bins, "rejected")
        .count()
        .collect()
    )
    if len({row.rejected for row in histogram}) < 2:
        return model
    ratio_bins, labels, bin_counts = np.array(sorted(histogram), np.float64).T
    slope, intercept = _platt_scaling(
        ratio_bins / _BINS_PER_NAT, labels == 1, bin_counts
    )
    return replace(model, slope=slope, intercept=intercept)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Return the host, path, rule, verdict and model scores for each row of ``pages`` (``page_id``, ``url``).

    The longest matching rule applies, and ``block`` takes precedence on ties. An unmatched URL is blocked
    if its ``block_probability`` exceeds ``block_threshold``. If no ``model`` is given, one is fitted on the URLs
    labelled by the rules. A null URL, or one without a host, matches no rule and is allowed by
    default. URLs are not truncated for scoring, duplicate rows are preserved, and other columns are ignored.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is 'allow' or 'block'")
    with_rules = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    ).withColumn("fit", _longest_matching_rule(rules, F.col("host"), F.col("path")))
    model = model or fit_url_model(
        with_rules.selectExpr("url", "fit.verdict = 'block' AS rejected")
    )
    probability = model.probability(F.col("log_ratio"))
    model_verdict = F.when(
        (probability > block_threshold) & (F.col("host") != ""), "block"
    ).otherwise("allow")
    return model.with_log_ratio(with_rules).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", model_verdict).alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )


def _uncalibrated_model(counts: DataFrame, max_ngrams: int) -> UrlModel:
    """Split counts into in-memory models and a join table, keeping each context's n-grams together for smoothing."""
    model_sizes = [size for _, size in counts.groupBy("rejected").count().collect()]
    if sum(model_sizes) <= max_ngrams:
        frequent, rare = counts.toArrow(), None
    else:
        context_window = Window.partitionBy("context")
        label_window = Window.partitionBy("context", "rejected")
        n_successors = F.count("*").over(label_window)
        total = F.sum("count").over(label_window) + n_successors
        smoothed = counts.withColumn("context", F.shiftright("gram", 8)).withColumns(
            {
                "uses": F.sum("count").over(context_window),
                "share": F.col("count") / total,
                "escape": n_successors / total,
            }
        )
        smoothed = stored(smoothed, "url-grams")
        frequent = collect_most_frequent(
            smoothed.select("rejected", "gram", "count", "uses"), "uses", max_ngrams
        )
        rare = (
            smoothed.filter(F.col("uses") < pc.min(frequent["uses"]).as_py())
            if len(frequent)
            else smoothed
        )
    models = (
        MarkovModel.from_counts(frequent.filter(pc.field("rejected") == label))
        for label in (False, True)
    )
    return UrlModel(*models, rare, has_both_kinds=len(model_sizes) == 2)


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _normalize_url(url: str | Column) -> Column:
    """Lowercase a URL and strip its scheme."""
    return F.lower(
        F.regexp_replace(sanitize_text(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    )


def _extract_ngrams(urls: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams of each order ending at every byte and end-of-URL marker, and the per-URL offsets."""
    data, offsets = from_blobs(urls, np.uint8)
    lengths = np.diff(offsets)
    starts = offsets[:-1] + (MAX_CONTEXT + 1) * np.arange(len(urls)) + MAX_CONTEXT
    padded = np.full(len(data) + (MAX_CONTEXT + 1) * len(urls), _START, np.int64)
    padded[concat_ranges(starts, lengths)] = data
    padded[starts + lengths] = _END
    positions = concat_ranges(starts, lengths + 1)
    packed = 0
    ngrams = []
    for lag in range(MAX_CONTEXT + 1):
        packed = packed | padded[positions - lag] << 8 * lag
        ngrams.append(packed | 1 << 8 * (lag + 1))
    return ngrams, lengths_to_offsets(lengths + 1)


def _count_ngrams(batches: Batches) -> Batches:
    for batch in batch_slices(batches, _SLICE_BYTES):
        for label in (False, True):
            ngrams_by_order, _ = _extract_ngrams(
                batch["text"].filter(pc.equal(batch["rejected"], label))
            )
            ngrams, counts = np.unique(
                np.concatenate(ngrams_by_order), return_counts=True
            )
            yield pa.record_batch(
                {
                    "rejected": np.full(len(ngrams), label),
                    "gram": ngrams,
                    "count": counts,
                }
            )


def _look_up(
    keys: np.ndarray, values: np.ndarray, lookup_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(lookup_keys), default)
    indices = np.minimum(np.searchsorted(keys, lookup_keys), len(keys) - 1)
    return np.where(keys[indices] == lookup_keys, values[indices], default)


def _quantize_nats(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats * _STEPS_PER_NAT) / _STEPS_PER_NAT


def _platt_scaling(
    log_ratios: np.ndarray, is_rejected: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the slope and intercept of a logistic regression with balanced class weights.

    A small ridge penalty keeps them finite when the classes are perfectly separable.
    """
    weights = counts / np.where(
        is_rejected, counts[is_rejected].sum(), counts[~is_rejected].sum()
    )
    design = np.column_stack([log_ratios, np.ones_like(log_ratios)])
    coefficients = np.zeros(2)
    ridge = 1e-4
    for _ in range(100):
        predicted = (1 + np.tanh(design @ coefficients / 2)) / 2
        gradient = (
            design.T @ (weights * (predicted - is_rejected)) + ridge * coefficients
        )
        hessian = (
            design.T * (weights * predicted * (1 - predicted))
        ) @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.abs(step).max() / 2, 1)
    return float(coefficients[0]), float(coefficients[1])
