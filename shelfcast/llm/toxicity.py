"""Toxicity scoring with a bidirectional GRU and attention pooling.

Each word's input is the sum of a word embedding, if it is in the training vocabulary, and a character trigram
embedding, which generalizes to unseen spellings. Texts are split into overlapping windows and take the maximum
window score, so toxic content is not diluted in long documents. Labels are only available for whole texts, so
training also uses each text's highest-scoring window.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import gru
from shelfcast.llm.frames import collect_labelled_sample, sanitize_text
from shelfcast.llm.ragged import (
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    take_lists,
)
from shelfcast.llm.words import split_alphanumeric, text_slices

MAX_TRAINING_ROWS = 4_000
MAX_TRAINING_BYTES = 12_000_000
WINDOW_WORDS, WINDOW_STRIDE = 32, 24

_EMBEDDING, _HIDDEN = 8, 8
_TRIGRAM_BITS = 16
_WINDOW_BATCH_SIZE = 512
# A word must occur in at least this many training texts to get its own embedding.
_MIN_DOCUMENT_FREQUENCY = 3
_TRAINING_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_WORD_DROPOUT = 0.1
_EMBEDDING_TABLES = ("words", "trigrams")
_EMBEDDING_LR_MULTIPLIER = 5
_SHRINKAGE = 0.3
# Label noise model: the probability of a toxic label on texts that look clean and toxic, respectively.
# The loss accounts for this noise so that the model is not forced to fit every label.
_MARKED_IF_CLEAN, _MARKED_IF_TOXIC = 0.3, 0.98


class _EncodedTexts(NamedTuple):
    """Dictionary-encoded texts: word ``codes``, plus the ``hashes`` and character ``trigrams`` of distinct words."""

    codes: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    trigrams: np.ndarray
    trigram_offsets: np.ndarray

    def windows(
        self, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, lengths and per-text offsets of these texts' windows. Every text has at least one."""
        n_words = np.diff(self.offsets)[text_indices]
        n_windows = 1 + np.maximum(-(-(n_words - WINDOW_WORDS) // WINDOW_STRIDE), 0)
        relative_starts = WINDOW_STRIDE * concat_ranges(
            np.zeros_like(n_windows), n_windows
        )
        lengths = np.minimum(
            np.repeat(n_words, n_windows) - relative_starts, WINDOW_WORDS
        )
        return (
            np.repeat(self.offsets[text_indices], n_windows) + relative_starts,
            lengths,
            lengths_to_offsets(n_windows),
        )

    def grid(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the word code at each time step of each window, padded with -1."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        return self.codes[np.where(steps < lengths, starts + steps, -1)]


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted vocabulary hashes and network weights. Out-of-vocabulary words share the last word embedding."""

    vocabulary: np.ndarray
    weights: gru.Weights

    def score(self, text: str | Column) -> Column:
        """Return a column of toxicity scores between 0 and 1."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate([self.scores(chunk) for chunk in text_slices(texts)])
            )

        return toxicity(sanitize_text(text))

    def scores(self, texts: pa.Array) -> np.ndarray:
        encoded = _encode(texts)
        vectors = self.embed(
            self.rows_of(encoded.hashes),
            encoded.trigrams,
            np.diff(encoded.trigram_offsets),
        )
        starts, lengths, window_offsets = encoded.windows(np.arange(len(texts)))
        max_logits = np.maximum.reduceat(
            self.logits(vectors, encoded.grid(starts, lengths)), window_offsets[:-1]
        )
        return np.where(
            np.diff(encoded.offsets) > 0,
            gru.sigmoid(max_logits.astype(np.float64)),
            0.0,
        )

    def rows_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's row in the embedding table, or -1 if it is out of vocabulary."""
        return pd.Index(self.vocabulary).get_indexer(hashes)

    def embed(
        self, word_rows: np.ndarray, trigrams: np.ndarray, n_trigrams: np.ndarray
    ) -> np.ndarray:
        """Return each word's input vector, with a zero padding vector as the last row."""
        trigram_sums = list_sums(
            self.weights["trigrams"].take(trigrams, axis=0),
            lengths_to_offsets(n_trigrams),
        )
        vectors = self.weights["words"][word_rows] + trigram_sums * _trigram_scale(
            n_trigrams
        )
        return np.vstack([vectors, np.zeros((1, _EMBEDDING), np.float32)])

    def logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = (
            windows[:, start : start + _WINDOW_BATCH_SIZE]
            for start in range(0, windows.shape[1], _WINDOW_BATCH_SIZE)
        )
        return np.concatenate([self.trace(vectors, batch).logits for batch in batches])

    def trace(self, vectors: np.ndarray, windows: np.ndarray) -> gru.ForwardCache:
        return gru.forward(
            self.weights, vectors.take(windows, axis=0).swapaxes(1, 2), windows >= 0
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    steps: int = 150,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    The sample is capped at ``max_rows`` whole texts and ``max_bytes``, split evenly between the classes. Null,
    conflicting and invalid labels are dropped. If either class has no examples, the model scores every text 0.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).where("label IN (0, 1)")
    sample = collect_labelled_sample(docs, valid_labels, max_rows, max_bytes)
    return train(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), steps, seed
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for each row of ``docs``. The score depends only on the text.

    Every window is scored, regardless of text length. Text that is null, empty or has no words scores 0.
    Duplicate rows and null IDs are preserved, and other columns are ignored.
    """
    return docs.select("doc_id", model.score("text").alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the documents that score below ``threshold``, preserving all columns."""
    return docs.where(model.score("text") < threshold)


def train(texts: pa.Array, labels: np.ndarray, steps: int, seed: int) -> ToxicityModel:
    """Train the network with Adam on class-balanced batches."""
    rng = np.random.default_rng(seed)
    encoded = _encode(texts)
    doc_word_codes = (
        np.unique_values(parent_indices(encoded.offsets) << 32 | encoded.codes[:-1])
        & 0xFFFFFFFF
    )
    vocabulary = np.sort(
        encoded.hashes[
            np.bincount(doc_word_codes, minlength=len(encoded.hashes))
            >= _MIN_DOCUMENT_FREQUENCY
        ]
    )
    weights = gru.init_weights(_EMBEDDING, _HIDDEN, rng)
    weights["words"] = np.zeros((len(vocabulary) + 1, _EMBEDDING), np.float32)
    weights["trigrams"] = np.zeros((1 << _TRIGRAM_BITS, _EMBEDDING), np.float32)
    model = ToxicityModel(vocabulary, weights)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        weights["output_bias"][:] = -np.inf
        return model

    word_rows = model.rows_of(encoded.hashes)
    _init_embeddings_from_counts(weights, encoded, word_rows, labels)
    optimizer = _Adam(weights)
    for step in range(steps):
        batch = np.concatenate(
            [
                rng.choice(indices, _TRAINING_BATCH_SIZE // 2)
                for indices in class_indices
            ]
        )
        gradients = _compute_gradients(
            model, encoded, word_rows, batch, labels[batch], rng
        )
        optimizer.step(gradients, _LEARNING_RATE * min(1, 2 * (1 - step / steps)))
    return model


class _Adam:
    """Adam with one second-moment estimate per embedding table, so rare words get smaller updates than predictive ones.

    Embeddings are also soft-thresholded (L1 shrinkage), which keeps most of them at exactly 0.
    """

    def __init__(self, weights: gru.Weights):
        self._weights = weights
        self._means = dict.fromkeys(weights, 0.0)
        self._squares = dict.fromkeys(weights, 0.0)
        self._steps = 0

    def step(self, gradients: gru.Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            grad_sq = (
                (gradient**2).max() / _EMBEDDING_LR_MULTIPLIER**2
                if name in _EMBEDDING_TABLES
                else gradient**2
            )
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (grad_sq - self._squares[name])
            scale = np.sqrt(self._squares[name] / (1 - 0.99**self._steps)) + 1e-8
            params = self._weights[name]
            params -= learning_rate / (1 - 0.9**self._steps) / scale * self._means[name]
            if name in _EMBEDDING_TABLES:
                params -= np.clip(
                    params, -learning_rate * _SHRINKAGE, learning_rate * _SHRINKAGE
                )


def _init_embeddings_from_counts(
    weights: gru.Weights,
    encoded: _EncodedTexts,
    word_rows: np.ndarray,
    labels: np.ndarray,
) -> None:
    """Initialize each embedding from a lower confidence bound on its log-odds of occurring in a toxic text.

    This warm start lets the network find a text's most predictive window immediately, with far fewer examples.
    """
    counts = {name: np.zeros((2, len(weights[name]))) for name in _EMBEDDING_TABLES}
    for text_idx, label in enumerate(labels):
        word_codes = pd.unique(
            encoded.codes[encoded.offsets[text_idx] : encoded.offsets[text_idx + 1]]
        )
        counts["words"][label, word_rows[word_codes]] += 1
        counts["trigrams"][
            label, take_lists(encoded.trigrams, encoded.trigram_offsets, word_codes)[0]
        ] += 1
    for name, (n_clean, n_toxic) in counts.items():
        log_odds = np.log(
            (n_toxic + 0.5)
            / (n_clean + 0.5)
            * (n_clean.sum() + 1)
            / (n_toxic.sum() + 1)
        )
        std_error = np.sqrt(1 / (n_toxic + 0.5) + 1 / (n_clean + 0.5))
        weights[name][:, 0] = np.maximum(log_odds - 2 * std_error, 0) * (
            n_toxic >= _MIN_DOCUMENT_FREQUENCY
        )
    weights["words"][-1] = 0
    weights["input"][:, 2 * _HIDDEN :, 0] = weights["output"].reshape(2, -1)
    weights["output_bias"][:] = -1


def _encode(texts: pa.Array) -> _EncodedTexts:
    words = split_alphanumeric(texts)
    codes, hashes = pd.factorize(words.hashes())
    occurrence_idx = np.zeros(len(hashes), np.int64)
    occurrence_idx[codes] = np.arange(len(codes))
    lengths = words.lengths[occurrence_idx]
    trigrams = words.trigrams(
        _TRIGRAM_BITS, concat_ranges(words.starts[occurrence_idx], lengths)
    )
    return _EncodedTexts(
        np.append(codes, -1),
        words.offsets,
        hashes,
        trigrams,
        lengths_to_offsets(lengths),
    )


def _trigram_scale(n_trigrams: np.ndarray) -> np.ndarray:
    return (n_trigrams[:, None] ** -0.5).astype(np.float32)


def _compute_gradients(
    model: ToxicityModel,
    encoded: _EncodedTexts,
    word_rows: np.ndarray,
    batch: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> gru.Weights:
    """Compute log loss gradients on each text's highest-scoring window. Word dropout helps train the trigrams."""
    starts, lengths, window_offsets = encoded.windows(batch)
    windows = encoded.grid(starts, lengths)
    windows[windows >= 0], word_codes = pd.factorize(windows[windows >= 0])
    masked_rows = np.where(
        rng.random(len(word_codes)) < _WORD_DROPOUT, -1, word_rows[word_codes]
    )
    trigrams, n_trigrams = take_lists(
        encoded.trigrams, encoded.trigram_offsets, word_codes
    )
    vectors = model.embed(masked_rows, trigrams, n_trigrams)

    top_windows = windows[
        :,
        np.lexsort((-model.logits(vectors, windows), parent_indices(window_offsets)))[
            window_offsets[:-1]
        ],
    ]
    cache = model.trace(vectors, top_windows)
    p_toxic = gru.sigmoid(cache.logits)
    p_label = _MARKED_IF_CLEAN + (_MARKED_IF_TOXIC - _MARKED_IF_CLEAN) * p_toxic
    d_logits = (
        (p_label - labels)
        / (p_label * (1 - p_label))
        * p_toxic
        * (1 - p_toxic)
        / len(labels)
    ).astype(np.float32)
    gradients, d_inputs = gru.backward(model.weights, cache, d_logits)

    active_codes = top_windows[top_windows >= 0]
    d_vectors = d_inputs.swapaxes(1, 2)[top_windows >= 0]
    trigrams, n_trigrams = take_lists(
        trigrams, lengths_to_offsets(n_trigrams), active_codes
    )
    gradients["words"], gradients["trigrams"] = (
        np.zeros_like(model.weights[name]) for name in _EMBEDDING_TABLES
    )
    np.add.at(gradients["words"], masked_rows[active_codes], d_vectors)
    gradients["words"][-1] = 0
    np.add.at(
        gradients["trigrams"],
        trigrams,
        np.repeat(d_vectors * _trigram_scale(n_trigrams), n_trigrams, axis=0),
    )
    return gradients
