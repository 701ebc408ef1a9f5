"""Tests for data mixing based on soft domain membership."""

import random

import numpy as np
import pyarrow as pa
import pytest

from effortbook.llm import mixing
from effortbook.llm.arrays import matrix_to_list_array
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_df,
    make_edge_case_documents,
    generate_text,
)

DOMAINS = ["east", "north", "south"]
WEIGHTS = {"east": 1, "north": 2, "south": 1}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    languages = ["north"] * 7 + ["south"] * 2 + ["east"]
    rows = [
        (n, generate_text(rng, 40, languages[n % 10]), languages[n % 10])
        for n in range(2000)
    ]
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), truth=pa.string())


@pytest.fixture(scope="module")
def model(docs):
    return mixing.fit_domains(docs, docs.filter("doc_id < 300"), "truth", steps=15)


def make_soft_memberships(spark):
    rng = np.random.default_rng(3)
    token_counts = rng.integers(1, 500, 300)
    posteriors = rng.dirichlet([0.1, 0.6, 0.2], 300)
    columns = {
        "doc_id": np.arange(300),
        "n_tokens": token_counts,
        "posteriors": matrix_to_list_array(posteriors),
    }
    return (
        spark.createDataFrame(pa.table(columns)).coalesce(1),
        token_counts,
        posteriors,
    )


def test_classifies_held_out_documents_and_gives_mixed_text_soft_posteriors(
    docs, model
):
    assert model.domains == DOMAINS
    assert mixing.with_domains(docs, model).filter("domain != truth").count() == 0
    mixed_text = f"{generate_text(random.Random(0), 300, 'east')} {generate_text(random.Random(0), 300, 'south')}"
    east, north, south = model.predict(pa.array([mixed_text]))[2][0].as_py()
    assert min(east, south) > 0.15 > north


def test_expected_token_totals_meet_targets(spark):
    memberships_df, token_counts, posteriors = make_soft_memberships(spark)
    mixture = mixing.fit_mixture(
        memberships_df, DOMAINS, WEIGHTS, token_budget=50_000, max_rate=4
    )
    _, rates, copies = np.array(
        collect_sorted_rows(
            mixing.with_sampling_rates(memberships_df, mixture),
            "doc_id",
            "rate",
            "copies",
        )
    ).T
    assert (token_counts * rates) @ posteriors == pytest.approx(
        [12_500, 25_000, 12_500], abs=50
    )
    assert rates.min() >= 0 and 1 < rates.max() <= 4 and (abs(copies - rates) < 1).all()


def test_infeasible_targets_yield_least_squares_rates_and_log_warning(spark, caplog):
    memberships_df, token_counts, posteriors = make_soft_memberships(spark)
    mixture = mixing.fit_mixture(
        memberships_df, DOMAINS, {"east": 1}, 20_000, max_passes=12
    )
    available_tokens = token_counts @ posteriors
    rates = np.zeros(len(token_counts))
    for _ in range(5000):
        error = (token_counts * rates) @ posteriors - mixture.targets
        rates = np.clip(rates - posteriors @ (error / available_tokens), 0, 1)
    actual_loss = ((mixture.totals - mixture.targets) ** 2 / available_tokens).sum()
    assert actual_loss == pytest.approx((error**2 / available_tokens).sum(), rel=0.01)
    assert "misses its targets" in caplog.text


def test_rates_match_per_document_replay_of_gradient_steps(spark, caplog):
    memberships_df, token_counts, posteriors = make_soft_memberships(spark)
    mixture = mixing.fit_mixture(memberships_df, DOMAINS, WEIGHTS, token_budget=20_000)
    expected = []
    for doc_posteriors in posteriors.tolist():
        rate = prev_rate = mixture.first_rate
        for residuals, momentum in mixture.steps:
            gradient = sum(
                posterior * residual
                for posterior, residual in zip(doc_posteriors, residuals)
            )
            rate, prev_rate = (
                min(1, max(0, rate + momentum * (rate - prev_rate) - gradient)),
                rate,
            )
        expected.append(rate)
    _, rates = zip(
        *collect_sorted_rows(
            mixing.with_sampling_rates(memberships_df, mixture), "doc_id", "rate"
        )
    )
    assert rates == pytest.approx(expected)
    assert (token_counts * expected) @ posteriors == pytest.approx(mixture.totals)
    assert "misses" not in caplog.text


def test_tied_posteriors_resolve_to_first_domain(model):
    tied_model = mixing.DomainModel(
        DOMAINS, 0 * model.weights, np.array([0.0, 1.0, 1.0])
    )
    assert tied_model.predict(pa.array(["any text"]))[1].to_pylist() == ["north"]


def test_corpus_already_at_target_proportions_is_unchanged(spark):
    memberships_df, token_counts, posteriors = make_soft_memberships(spark)
    mixture = mixing.fit_mixture(
        memberships_df, DOMAINS, dict(zip(DOMAINS, token_counts @ posteriors))
    )
    assert collect_sorted_rows(
        mixing.with_sampling_rates(memberships_df, mixture), "copies"
    ) == [(1,)] * len(token_counts)


def test_default_budget_is_reduced_to_largest_feasible_value(spark):
    # Sampling the first document at rate 1 and the second at 1/8 gives 112.5 tokens per domain.
    posteriors = matrix_to_list_array(np.array([[1.0, 0.0], [0.1, 0.9]]))
    memberships_df = spark.createDataFrame(
        pa.table({"n_tokens": [100, 1000], "posteriors": posteriors})
    )
    mixture = mixing.fit_mixture(
        memberships_df.coalesce(1), DOMAINS[:2], {"east": 1, "north": 1}
    )
    assert mixture.totals == pytest.approx([112.5, 112.5], rel=0.005)
    assert mixture.totals == pytest.approx(mixture.targets, rel=0.002)


def test_resampled_corpus_has_target_proportions_and_no_duplicates(docs, model):
    mixture = mixing.fit_mixture(
        mixing.with_domains(docs, model), DOMAINS, WEIGHTS | {"west": 9}
    )
    resampled = collect_sorted_rows(
        mixing.resample_documents(docs, model, mixture), "doc_id", "truth"
    )
    assert len(set(resampled)) == len(resampled) > 600
    proportions = [
        np.mean([label == domain for _, label in resampled]) for domain in DOMAINS
    ]
    assert proportions == pytest.approx([0.25, 0.5, 0.25], abs=0.04)
    assert resampled == collect_sorted_rows(
        mixing.resample_documents(docs.repartition(3), model, mixture),
        "doc_id",
        "truth",
    )


def test_edge_case_rows_get_sampling_rates_and_preserve_schema(spark, model):
    edge_case_df = make_edge_case_documents(spark)
    memberships_df = mixing.with_domains(edge_case_df, model)
    mixture = mixing.fit_mixture(
        memberships_df, DOMAINS, WEIGHTS, max_rate=3, max_passes=2
    )
    rows = collect_sorted_rows(
        mixing.with_sampling_rates(memberships_df, mixture),
        "doc_id",
        "n_tokens",
        "copies",
    )
    assert len(rows) == len(EDGE_CASE_ROWS) and [
        n_tokens for _, n_tokens, _ in rows[1:4]
    ] == [0, 0, 0]
    resampled_df = mixing.resample_documents(edge_case_df, model, mixture)
    assert resampled_df.schema == edge_case_df.schema and resampled_df.count() == sum(
        copies for *_, copies in rows
    )


def test_resampling_is_noop_without_domains_or_rows(spark, model):
    empty_df = documents(spark, [])
    edge_case_df = make_edge_case_documents(spark)
    empty_mixture = mixing.fit_mixture(
        mixing.with_domains(empty_df, model), DOMAINS, WEIGHTS
    )
    assert mixing.resample_documents(empty_df, model, empty_mixture).count() == 0
    unlabeled_model = mixing.fit_domains(edge_case_df, edge_case_df, "NULL")
    mixture = mixing.fit_mixture(
        mixing.with_domains(edge_case_df, unlabeled_model), [], WEIGHTS
    )
    assert collect_sorted_rows(
        mixing.resample_documents(edge_case_df, unlabeled_model, mixture)
    ) == collect_sorted_rows(edge_case_df)
