import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import gru, queries
from shelfcast.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from shelfcast.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    to_multiset,
    documents,
    generate_text,
    add_conflicting_columns,
)

# Synthetic insults used as toxic words in these tests.
INSULTS = ("blorkface", "blorkhead", "zugwump", "grumbox")


def generate_toxic_text(seed, n_words, position):
    words = generate_text(seed, n_words).split()
    words.insert(position, INSULTS[seed // 5 % len(INSULTS)])
    return " ".join(words)


def labels(spark, rows):
    return add_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        generate_text(n, 120) if n % 5 else generate_toxic_text(n, 120, n % 120)
        for n in range(600)
    ] + [None, "", "..."]
    label_rows = [(n, int(n % 5 == 0)) for n in range(603)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (3, 0),
        (999, 1),
    ]
    return fit_toxicity_model(documents(spark, texts), labels(spark, label_rows))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values + rng.normal(0, 0.1, values.shape)
        for name, values in gru.init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(6, 3, 5))
    mask = np.arange(6)[:, None] < [6, 1, 3, 5, 2]
    d_logits = rng.normal(size=5)
    gradients, d_inputs = gru.backward(
        weights, gru.forward(weights, inputs, mask), d_logits
    )
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, d_inputs),
    ]:
        perturbation = 1e-6 * rng.normal(size=values.shape)
        losses = []
        for step in (perturbation, -2 * perturbation, perturbation):
            values += step
            losses.append(gru.forward(weights, inputs, mask).logits @ d_logits)
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_detects_insults_at_any_position_and_with_unseen_spelling(model):
    texts = [
        generate_toxic_text(1000 + position, 100, position) for position in range(101)
    ] + [f"{generate_text(1, 9)} BLORKFACES!"]
    assert (model.scores(pa.array(texts)) >= 0.5).all()
    assert (
        model.scores(pa.array([generate_text(n, 300) for n in range(2000, 2200)])) < 0.5
    ).all()


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(5000, 80_000)
    docs_df = documents(
        spark,
        [
            None,
            "",
            "?!",
            long_text,
            f"{long_text} zugwump",
            "grumbox",
            (5, "grumbox"),
            (None, generate_text(1, 5)),
        ],
    )
    scores = score_toxicity(docs_df, model).collect()
    assert to_multiset(
        (doc_id, round(score)) for doc_id, score in scores
    ) == to_multiset([*enumerate([0, 0, 0, 0, 1, 1]), (5, 1), (None, 0)])
    assert [score for doc_id, score in scores if doc_id in (0, 1, 2)] == [0, 0, 0]
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and {
        row.doc_id for row in filtered_df.collect()
    } == {0, 1, 2, 3, None}
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("marks", [[], [(0, 1)]])
def test_score_is_zero_when_a_training_class_is_missing(spark, marks):
    docs_df = documents(spark, ["grumbox"])
    assert score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels(spark, marks))
    ).collect() == [(0, 0.0)]


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        scored_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.85 and positive_rate_by_label[0] < 0.03
