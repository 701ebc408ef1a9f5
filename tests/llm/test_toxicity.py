"""Tests for the recurrent neural network toxicity scorer."""

import random

import numpy as np
import pyarrow as pa
import pytest

from effortbook.llm import toxicity
from effortbook.llm.recurrent import ForwardPass, init_weights
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_df,
    make_edge_case_documents,
    generate_text,
)

# Synthetic insults that share a stem.
INSULTS = [f"grobnak{suffix}" for suffix in ("", "s", "ish", "er", "ing", "y")]


def insert_insults(rng: random.Random, text: str) -> str:
    words = text.split()
    for _ in range(2):
        words.insert(rng.randrange(len(words) + 1), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(6)
    texts = [generate_text(rng, rng.randint(5, 200)) for _ in range(600)]
    rows = [
        (n, text if n % 4 else insert_insults(rng, text), int(n % 4 == 0))
        for n, text in enumerate(texts)
    ]
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(labelled):
    fast_config = toxicity.TrainingConfig(passes=2, steps=100)
    return toxicity.fit_toxicity(
        labelled, labelled.filter("doc_id < 400"), training=fast_config
    )


def test_logits_match_unbatched_reference_gru():
    rng = np.random.default_rng(1)
    hidden_size = 3
    lengths = [5, 2, 1]
    weights = init_weights(4, hidden_size, rng)
    weights["gate_bias"] += rng.normal(size=weights["gate_bias"].shape)
    inputs = rng.normal(size=(5, len(lengths), 4))

    def iter_hidden_states(direction: int, embeddings: np.ndarray):
        state = np.zeros(hidden_size)
        for embedding in embeddings:
            bias = weights["gate_bias"][direction, :, 0]
            input_proj = np.split(weights["input"][direction] @ embedding + bias, 3)
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            update, reset = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (1, 2)
            )
            state = update * state + (1 - update) * np.tanh(
                input_proj[0] + reset * hidden_proj[0]
            )
            yield state

    def reference_logit(embeddings: np.ndarray, length: int) -> float:
        states = np.hstack(
            [
                list(iter_hidden_states(0, embeddings)),
                list(iter_hidden_states(1, embeddings[::-1]))[::-1],
            ]
        )[:length]
        attention = [
            np.exp(weights["query"] @ np.tanh(weights["key"] @ state))
            for state in states
        ]
        return weights["output"] @ np.average(states, axis=0, weights=attention)

    expected = [
        reference_logit(inputs[:, window], length)
        for window, length in enumerate(lengths)
    ]
    assert ForwardPass(
        weights, inputs, np.arange(5)[:, None] < lengths
    ).logits == pytest.approx(expected)


def test_classifies_held_out_texts(labelled, model):
    scored_df = toxicity.with_toxicity_score(labelled.filter("doc_id >= 400"), model)
    assert scored_df.filter("int(score >= 0.5) != toxic").count() <= 2


def test_detects_unseen_insult_variants_anywhere_in_long_text(model):
    words = generate_text(random.Random(7), 20_000).split()
    passage = ["Grobnakked,", "GROBNAKLY!"]
    texts = [
        " ".join(words[:position] + passage + words[position:])
        for position in (0, 31, 9_999, 20_000)
    ]
    (scores,) = model.score(pa.array([" ".join(words), *texts]))
    assert scores[0] < 0.5 < scores[1:].min()


@pytest.mark.parametrize("length", [1, 31, 32, 33, 56, 57, 500])
def test_windows_overlap_and_cover_every_word(length):
    windows = toxicity.TextWindows(pa.array(["", " ".join(map(str, range(length)))]))
    window_words = [
        windows.text(window).split() for window in range(windows.offsets[-1])
    ]
    assert {int(word) for words in window_words for word in words} == set(range(length))
    assert all(
        len(set(a) & set(b)) >= 8 for a, b in zip(window_words, window_words[1:])
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(8)
    weights = {
        name: rng.normal(size=w.shape) for name, w in init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(6, 5, 3))
    logit_grads = rng.normal(size=5)
    mask = np.arange(6)[:, None] < np.array([6, 6, 4, 2, 1])
    weight_grads, input_grads = ForwardPass(
        weights, inputs, mask, learning=True
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[n], weight_grads[n]) for n in weights),
    ]:
        perturbation = 1e-7 * rng.normal(size=values.shape)
        base_logits = ForwardPass(weights, inputs, mask).logits
        values += perturbation
        delta = (ForwardPass(weights, inputs, mask).logits - base_logits) @ logit_grads
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_scores_all_edge_case_rows_and_gives_blank_text_zero(spark, model):
    docs = make_edge_case_documents(spark)
    scores = collect_sorted_rows(
        toxicity.with_toxicity_score(docs, model), "doc_id", "score"
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert scores[1:4] == [(1, 0.0), (2, 0.0), (3, 0.0)]
    assert collect_sorted_rows(
        toxicity.drop_toxic(docs, model, threshold=1.1)
    ) == collect_sorted_rows(docs)
    assert toxicity.with_toxicity_score(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("label", ["NULL", "0", "1"])
def test_scores_are_zero_when_training_labels_lack_a_class(spark, label):
    docs = make_edge_case_documents(spark)
    scored_df = toxicity.with_toxicity_score(
        docs, toxicity.fit_toxicity(docs, docs, label)
    )
    assert set(collect_sorted_rows(scored_df, "score")) == {(0.0,)}
