"""Document quality grading with ordinal regression.

The model is a cumulative logit model (McCullagh, "Regression Models for Ordinal Data", 1980): all
grades share one weight per hashed feature, and the probability of a given grade or higher is the
sigmoid of the text's score minus that grade's threshold. Thresholds are parameterized as a first
value plus positive gaps, so they stay ordered and the cumulative probabilities never cross.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from effortbook.llm.columns import unique_column_name
from effortbook.llm.linear import BUCKETS, FeatureMatrix, mean_weights, minimize
from effortbook.llm.samples import SampleLimits, collect_labelled_sample
from effortbook.llm.words import split_words
from effortbook.llm.workers import with_computed_columns


@dataclass(frozen=True)
class GradeModel:
    """Ordinal model with ascending `grades`, their `thresholds` and a weight per feature bucket."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.StringArray, least_grade: float) -> tuple:
        """Return each text's expected grade and its probability of `least_grade` or higher."""
        if not len(self.grades):
            return [None] * len(texts), np.ones(len(texts))
        words = split_words(texts)
        scores = mean_weights(words, self.weights[:, None])
        tail_probs = _sigmoid(scores - np.r_[-np.inf, self.thresholds, np.inf])
        tail_probs[words.counts == 0, 1:] = 0
        return (
            -np.diff(tail_probs) @ self.grades,
            tail_probs[:, self.grades.searchsorted(least_grade)],
        )

    def tail(self, texts: pa.StringArray, least_grade: float) -> tuple:
        """Return only the tail probabilities from `predict`."""
        return self.predict(texts, least_grade)[1:]


def fit_grades(
    docs: DataFrame,
    ratings: DataFrame,
    grade_expr: str = "grade",
    sample_limits: SampleLimits = SampleLimits(),
    penalty: float = 1e-5,
    steps: int = 100,
) -> GradeModel:
    """Fit a model of the numeric `grade_expr` on `ratings`, joined to `docs` on `doc_id`.

    Uses maximum likelihood with an L2 `penalty` on a sample bounded by `sample_limits`. Null
    grades are dropped. If only one grade occurs, the model predicts it for every text.
    """
    texts, labels = collect_labelled_sample(
        docs, ratings, f"CAST({grade_expr} AS double)", sample_limits
    )
    grades, levels = np.unique(np.array(labels, float), return_inverse=True)
    if len(grades) < 2:
        return GradeModel(grades, np.zeros(0), np.zeros(BUCKETS))
    cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    thresholds = np.log(cdf / (1 - cdf))
    initial_params = np.r_[
        np.zeros(BUCKETS), thresholds[0], np.log(np.diff(thresholds))
    ]
    params = minimize(
        partial(ordinal_loss, FeatureMatrix(texts), levels, penalty),
        initial_params,
        steps,
    )
    return GradeModel(grades, _unpack_thresholds(params), params[:BUCKETS])


def with_grades(docs: DataFrame, model: GradeModel, least_grade: float) -> DataFrame:
    """Add `expected_grade` and `tail_probability`, the probability of `least_grade` or higher.

    Each row is scored on its full `text` without a shuffle; duplicate rows are preserved. Null,
    empty or blank text gets the lowest grade. A model fitted on no ratings rejects nothing: the
    grade is null and the probability is 1. Existing columns with the output names are replaced
    and all others are preserved.
    """
    predict = partial(model.predict, least_grade=least_grade)
    return with_computed_columns(
        docs, predict, "expected_grade double, tail_probability double"
    )


def filter_by_grade(
    docs: DataFrame, model: GradeModel, least_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, where P(grade >= `least_grade`) is at least `min_probability`."""
    prob_col = unique_column_name(docs)
    graded_df = with_computed_columns(
        docs, partial(model.tail, least_grade=least_grade), f"{prob_col} double"
    )
    return graded_df.filter(graded_df[prob_col] >= min_probability).drop(prob_col)


def ordinal_loss(
    features: FeatureMatrix, levels: np.ndarray, penalty: float, point: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the L2-regularized mean negative log-likelihood and its gradient.

    `point` is the parameter vector: the weights, the first threshold, and the log gaps between
    consecutive thresholds.
    """
    weights = point[:BUCKETS]
    cutpoints = np.r_[-np.inf, _unpack_thresholds(point), np.inf]
    scores = features.times(weights)
    lower = cutpoints[levels] - scores
    upper = cutpoints[levels + 1] - scores
    # Factor the probability between two cutpoints as a product to avoid cancellation in the tails.
    gap_factor = -np.expm1(lower - upper)
    loss = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap_factor)
    grad_lower = (_sigmoid(lower) + (1 - gap_factor) / gap_factor) / len(levels)
    grad_upper = (-_sigmoid(-upper) - (1 - gap_factor) / gap_factor) / len(levels)
    grad_cutpoints = np.bincount(levels, grad_lower, len(cutpoints)) + np.bincount(
        levels + 1, grad_upper, len(cutpoints)
    )
    grad_gaps = (
        np.cumsum(grad_cutpoints[-2:0:-1])[::-1]
        * np.r_[1, np.exp(point[BUCKETS + 1 :])]
    )
    grad_weights = (
        features.transposed_times(-grad_lower - grad_upper) + penalty * weights
    )
    return loss.mean() + penalty / 2 * weights @ weights, np.r_[grad_weights, grad_gaps]


def _unpack_thresholds(point: np.ndarray) -> np.ndarray:
    return np.cumsum(np.r_[point[BUCKETS], np.exp(point[BUCKETS + 1 :])])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
