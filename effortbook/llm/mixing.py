"""Resample a corpus to target domain weights using soft domain assignments.

A classifier assigns each document a posterior over the domains, so a document of `n` tokens sampled
at rate `r` adds `n * r * posterior` to the expected domain totals. Projected gradient descent finds
the sampling rates that minimize the squared error between those totals and the targets.

Each step subtracts from a document's rate the dot product of its posteriors with a small vector
shared by all documents, then clips the result. The list of those vectors therefore determines every
rate: each fitting pass is a single aggregation with no writes, and applying it needs no join.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.llm.arrays import flat, matrix_to_list_array
from effortbook.llm.columns import unique_column_name
from effortbook.llm.linear import BUCKETS, FeatureMatrix, mean_weights, minimize
from effortbook.llm.samples import SampleLimits, collect_labelled_sample
from effortbook.llm.words import split_words
from effortbook.llm.workers import with_computed_columns

logger = logging.getLogger(__name__)

# The fit has converged when the relative change in error falls below this threshold.
_CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class DomainModel:
    """Softmax regression on hashed features, with one `weights` column and one bias per domain."""

    domains: list[str]
    weights: np.ndarray
    biases: np.ndarray

    def predict(self, texts: pa.StringArray) -> tuple:
        """Return the word count, most likely domain and posteriors for each text."""
        words = split_words(texts)
        if not self.domains:
            return (
                words.counts,
                [None] * len(texts),
                matrix_to_list_array(np.zeros((len(texts), 0))),
            )
        posteriors = np.exp(
            _log_softmax(mean_weights(words, self.weights) + self.biases)
        )
        predicted_domains = pa.array(self.domains).take(posteriors.argmax(axis=1))
        return words.counts, predicted_domains, matrix_to_list_array(posteriors)


@dataclass(frozen=True)
class Mixture:
    """Per-document sampling rates, stored as gradient steps starting from `first_rate`.

    `targets` and `totals` are the target and expected token counts per domain. They differ when
    the targets are infeasible within the rate limits.
    """

    first_rate: float
    max_rate: float
    steps: tuple[tuple[np.ndarray, float], ...]
    targets: np.ndarray
    totals: np.ndarray

    @property
    def miss(self) -> float:
        """The maximum absolute error between a domain total and its target, in tokens."""
        return abs(self.totals - self.targets).max(initial=0)

    def rates(self, posteriors: pa.ListArray) -> tuple[np.ndarray]:
        """Compute each document's rate by replaying every step's momentum, gradient and clip."""
        probs = flat(posteriors).reshape(len(posteriors), len(self.targets))
        rates = prev_rates = np.full(len(probs), self.first_rate)
        for scaled_error, momentum in self.steps:
            unclipped = rates + momentum * (rates - prev_rates) - probs @ scaled_error
            rates, prev_rates = np.clip(unclipped, 0, self.max_rate), rates
        return (rates,)


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    domain_expr: str = "domain",
    sample_limits: SampleLimits = SampleLimits(rows=2_000, text_bytes=8_000_000),
    penalty: float = 1e-5,
    steps: int = 40,
) -> DomainModel:
    """Train a classifier to predict `domain_expr` from `labels`, joined to `docs` on `doc_id`.

    The training sample stays within `sample_limits` and is class-balanced as far as the rare
    domains have enough documents. Null domains are excluded.
    """
    texts, sample_labels = collect_labelled_sample(
        docs, labels, f"CAST({domain_expr} AS string)", sample_limits, balanced=True
    )
    domains = sorted(set(sample_labels))
    params = np.zeros(len(domains) * (BUCKETS + 1))
    if len(domains) > 1:
        one_hot = np.array(sample_labels)[:, None] == np.array(domains)
        params = minimize(
            partial(softmax_loss, FeatureMatrix(texts), one_hot, penalty), params, steps
        )
    param_matrix = params.reshape(len(domains), BUCKETS + 1)
    return DomainModel(
        domains, param_matrix[:, :BUCKETS].T.copy(), param_matrix[:, BUCKETS].copy()
    )


def with_domains(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Add `n_tokens` (word count), the most likely `domain`, and `posteriors` in model order.

    Null or blank text has zero tokens, and its posteriors depend only on the biases. Ties resolve
    to the first domain by name. Existing columns with these names are replaced; others are kept.
    """
    output_schema = "n_tokens bigint, domain string, posteriors array<double>"
    return with_computed_columns(docs, model.predict, output_schema)


def fit_mixture(
    memberships: DataFrame,
    domains: list[str],
    weights: Mapping[str, float],
    token_budget: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-3,
    max_passes: int = 40,
) -> Mixture:
    """Fit sampling rates in [0, `max_rate`] that split `token_budget` across domains by `weights`.

    `memberships` holds `n_tokens` and `posteriors` for every document. It is scanned once per
    pass, so it should be materialized. A domain without a weight has a target of 0, and the weight
    of a domain without tokens is redistributed to the others. If no weighted domain has tokens, as
    in an empty table, all rates stay at 1, capped by `max_rate`. Fitting to a budget stops when
    every total is within `tolerance` of its target, relative to the budget, or after `max_passes`.
    If the fit ends off target, a warning logs the targets and totals.

    The default budget is the corpus size, capped by what the scarcest domain can support. Some of
    that domain's tokens are in documents from other domains and are downsampled with them, so the
    fit may miss its targets. Only then is the budget reduced to match what that domain reached,
    and only while the error in the proportions falls faster than the budget.
    """
    if max_rate <= 0 or any(weight < 0 for weight in weights.values()):
        raise ValueError("max_rate must be positive, and no weight may be negative.")
    zeros = np.zeros(len(domains))
    available_tokens = _compute_expected_tokens(
        memberships, Mixture(1.0, max_rate, (), zeros, zeros)
    )
    proportions = np.array([weights.get(domain, 0.0) for domain in domains]) * (
        available_tokens > 0
    )
    if not proportions.any():
        rate = min(1.0, max_rate)
        return Mixture(rate, max_rate, (), zeros, available_tokens * rate)
    proportions = proportions / proportions.sum()
    has_weight = proportions > 0
    default_budget = min(
        available_tokens.sum(),
        max_rate * (available_tokens[has_weight] / proportions[has_weight]).min(),
    )
    budget = default_budget if token_budget is None else token_budget

    initial_rate = min(budget / available_tokens.sum(), max_rate)
    mixture = Mixture(
        initial_rate,
        max_rate,
        (),
        proportions * budget,
        available_tokens * initial_rate,
    )
    optimize = partial(
        _optimize_mixture, memberships, available_tokens, tolerance, max_passes
    )
    mixture = optimize(mixture, _CONVERGENCE_TOLERANCE if token_budget is None else 0)
    while token_budget is None and mixture.miss > tolerance * budget:
        reduced_budget = (mixture.totals[has_weight] / proportions[has_weight]).min()
        candidate = optimize(
            replace(mixture, targets=proportions * reduced_budget),
            _CONVERGENCE_TOLERANCE,
        )
        if (
            candidate.miss
            >= (1 - _CONVERGENCE_TOLERANCE)
            * mixture.miss
            * (reduced_budget / budget) ** 2
        ):
            break
        mixture, budget = candidate, reduced_budget
    if mixture.miss > tolerance * budget:
        logger.warning(
            "The mixture misses its targets: %s should have %s tokens and will have %s.",
            domains,
            mixture.targets.round(),
            mixture.totals.round(),
        )
    return mixture


def with_sampling_rates(
    memberships: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add each row's sampling `rate` and `copies`, the rate after unbiased stochastic rounding.

    The random draw depends only on `doc_id` and `seed`, so task retries are deterministic. Rows
    with the same id share a draw, as do rows with a null id.
    """
    rates_df = with_computed_columns(
        memberships, mixture.rates, "rate double", source="posteriors"
    )
    return rates_df.withColumn("copies", expr(_copies("rate", seed)))


def resample_documents(
    docs: DataFrame, model: DomainModel, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Return each row of `docs` unchanged, repeated `copies` times (see `with_sampling_rates`)."""
    temp_col = unique_column_name(docs)
    rates_df = with_computed_columns(
        docs, partial(_predict_sampling_rates, model, mixture), f"{temp_col} double"
    )
    explode_expr = expr(f"explode(array_repeat(0, {_copies(temp_col, seed)}))")
    return rates_df.withColumn(temp_col, explode_expr).drop(temp_col)


def softmax_loss(
    features: FeatureMatrix, truth: np.ndarray, penalty: float, point: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return L2-regularized cross-entropy and its gradient at `point` (per-domain weights, bias)."""
    param_matrix = point.reshape(truth.shape[1], BUCKETS + 1)
    weights = param_matrix[:, :BUCKETS]
    biases = param_matrix[:, BUCKETS]
    log_probs = _log_softmax(
        np.column_stack([features.times(row) for row in weights]) + biases
    )
    logit_grads = (np.exp(log_probs) - truth).T / len(truth)
    weight_grads = (
        np.stack([features.transposed_times(row) for row in logit_grads])
        + penalty * weights
    )
    loss = -log_probs[truth].mean() + penalty / 2 * (weights**2).sum()
    return loss, np.column_stack([weight_grads, logit_grads.sum(axis=1)]).ravel()


def _optimize_mixture(
    memberships: DataFrame,
    supply: np.ndarray,
    tolerance: float,
    max_passes: int,
    mixture: Mixture,
    at_rest: float = 0.0,
) -> Mixture:
    """Add gradient steps until the targets are met or the relative loss change is below `at_rest`."""
    # Dividing each domain's error by its available tokens ensures a unit step never overshoots.
    scale = 1 / np.where(supply > 0, supply, np.inf)
    error = prev_error = mixture.totals - mixture.targets
    steps_since_restart = 0
    for iteration in range(max_passes):
        loss = scale @ error**2
        prev_loss = scale @ prev_error**2
        has_converged = iteration > 0 and abs(loss - prev_loss) < at_rest * prev_loss
        if has_converged or mixture.miss <= tolerance * mixture.targets.sum():
            break
        # Nesterov momentum, restarted whenever the squared error fails to decrease.
        steps_since_restart = steps_since_restart + 1 if loss < prev_loss else 0
        momentum = max(steps_since_restart - 1, 0) / (steps_since_restart + 2)
        scaled_error = scale * (error + momentum * (error - prev_error))
        mixture = replace(mixture, steps=(*mixture.steps, (scaled_error, momentum)))
        mixture = replace(
            mixture, totals=_compute_expected_tokens(memberships, mixture)
        )
        error, prev_error = mixture.totals - mixture.targets, error
    return mixture


def _compute_expected_tokens(memberships: DataFrame, mixture: Mixture) -> np.ndarray:
    if not len(mixture.targets):
        return np.zeros(0)
    rates_df = with_computed_columns(
        memberships, mixture.rates, "rate double", source="posteriors"
    )
    total_exprs = (
        f"coalesce(sum(n_tokens * rate * posteriors[{domain_index}]), 0)"
        for domain_index in range(len(mixture.targets))
    )
    return np.array(rates_df.selectExpr(*total_exprs).first())


def _predict_sampling_rates(
    model: DomainModel, mixture: Mixture, texts: pa.StringArray
) -> tuple:
    return mixture.rates(model.predict(texts)[-1])


def _copies(rate_col: str, seed: int) -> str:
    uniform_expr = f"shiftrightunsigned(xxhash64(doc_id, {seed}), 32) / {2**32}"
    return f"CAST(floor({rate_col} + {uniform_expr}) AS int)"


def _log_softmax(scores: np.ndarray) -> np.ndarray:
    return scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)
