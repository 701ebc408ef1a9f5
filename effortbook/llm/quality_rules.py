"""Rule-based document filtering on length, repetition and predicted quality.

The text signals and model probability are computed in one pass over Arrow batches, without a
shuffle. The probability is calibrated, so a threshold has the same meaning for every corpus.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from effortbook.functions.sql import identifier
from effortbook.llm.columns import unique_column_name
from effortbook.llm.ngram_model import NgramModel, fit_ngram_model
from effortbook.llm.samples import SampleLimits, collect_labelled_sample
from effortbook.llm.text_signals import SIGNALS, compute_text_signals
from effortbook.llm.workers import with_computed_columns

_RULE_RESULT_SCHEMA = ", ".join(f"{signal} bigint" for signal in SIGNALS) + (
    ", base_failed boolean, kept boolean, probability double"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Minimum word count, maximum repetition and minimum quality probability for a document."""

    min_words: int = 50
    max_repeated_percent: int = 50
    min_probability: float = 0.5


def fit_rule_model(
    docs: DataFrame,
    labels: DataFrame,
    label_expr: str = "quality",
    sample_limits: SampleLimits = SampleLimits(),
) -> NgramModel:
    """Fit a classifier for `label_expr`, an expression on `labels` (1 = good, 0 = bad).

    The training sample is bounded by `sample_limits`; duplicates do not count toward the limits.
    Null ids and other label values are dropped, and the maximum is used if an id has several
    labels. With too few examples or empty tables, the model predicts a constant probability.
    """
    labels_df = labels.selectExpr("doc_id", f"CAST({label_expr} AS double) AS label")
    return fit_ngram_model(
        *collect_labelled_sample(
            docs, labels_df.filter("label IN (0, 1)"), "label", sample_limits
        )
    )


def with_rule_results(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the text `SIGNALS`, `base_failed`, `kept` and `probability` columns to `docs`.

    `base_failed` flags too few words or too much repetition. A document is kept if it is not
    flagged and its probability meets the threshold. All thresholds are inclusive.

    Texts are never truncated. Null text is treated as empty, so all its signals are 0 and it fails.
    Rows are evaluated independently, so null ids and duplicate rows are preserved, and empty input
    returns no rows. Existing columns with the output names are replaced; all others are preserved.
    """
    return with_computed_columns(
        docs, partial(_evaluate_rules, model, thresholds), _RULE_RESULT_SCHEMA
    )


def filter_by_rules(
    docs: DataFrame,
    model: NgramModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows of `docs` that `with_rule_results` marks as kept, with columns unchanged."""
    pass_col = unique_column_name(docs)
    evaluated_df = with_computed_columns(
        docs, partial(_compute_pass_mask, model, thresholds), f"{pass_col} boolean"
    )
    return evaluated_df.filter(identifier(pass_col)).drop(pass_col)


def _evaluate_rules(
    model: NgramModel, limits: QualityThresholds, texts: pa.StringArray
) -> list[np.ndarray]:
    n_words, *_, n_repeated = signals = compute_text_signals(texts)
    failed = (n_words < limits.min_words) | (
        100 * n_repeated > limits.max_repeated_percent * n_words
    )
    probabilities = model.probabilities(texts)
    return [
        *signals,
        failed,
        ~failed & (probabilities >= limits.min_probability),
        probabilities,
    ]


def _compute_pass_mask(
    model: NgramModel, limits: QualityThresholds, texts: pa.StringArray
) -> list[np.ndarray]:
    *_, pass_mask, _ = _evaluate_rules(model, limits, texts)
    return [pass_mask]
