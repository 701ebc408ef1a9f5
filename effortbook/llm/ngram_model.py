"""Logistic regression on hashed word and character n-grams, with calibrated probabilities.

Features are the relative frequencies of hash buckets, normalized separately for each n-gram order,
so scores do not grow with text length and no vocabulary needs to be built.

The sample is split into cross-validation folds. Each fold is scored with weights trained on the
others, and a sigmoid is fitted to those out-of-fold scores (Platt, "Probabilistic Outputs for
Support Vector Machines", 1999). The final model averages the fold weights and applies that sigmoid.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from effortbook.llm.arrays import (
    to_byte_buffers,
    iter_chunks,
    counts_to_offsets,
    owners,
    run_start_mask,
    sums,
)
from effortbook.llm.linear import minimize
from effortbook.llm.words import split_words
from effortbook.llm.workers import SLICE_BYTES

WORD_ORDERS = range(1, 3)
CHARACTER_ORDERS = range(1, 4)
NUM_FOLDS = 3

_BUCKET_BITS = 16
BUCKETS = 1 << _BUCKET_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PENALTY, _STEPS = 0.03, 30


@dataclass(frozen=True)
class NgramModel:
    """Linear model with one weight per hash bucket and a bias, producing calibrated log-odds."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.StringArray) -> np.ndarray:
        """Return the probability of label 1 for each text. Empty text is scored by the bias alone."""
        log_odds = np.full(len(texts), self.bias)
        for buckets, offsets in iter_ngram_buckets(texts):
            log_odds += sums(self.weights.take(buckets), offsets) / np.maximum(
                np.diff(offsets), 1
            )
        return _sigmoid(log_odds)


def fit_ngram_model(texts: pa.StringArray, labels: Sequence[int]) -> NgramModel:
    """Train a calibrated classifier on texts labelled 0 or 1.

    Calibration needs at least one example of each label per fold. Otherwise the model predicts
    the smoothed prior of label 1 for every text, which is 0.5 when there are no examples.
    """
    labels = np.asarray(labels, float)
    positives = labels.sum()
    negatives = (1 - labels).sum()
    if min(positives, negatives) < NUM_FOLDS:
        return NgramModel(
            np.zeros(BUCKETS), float(np.log((positives + 1) / (negatives + 1)))
        )

    label_order = np.argsort(labels, kind="stable")
    fold_indices = [label_order[fold::NUM_FOLDS] for fold in range(NUM_FOLDS)]
    folds = [_Fold(texts.take(indices), labels[indices]) for indices in fold_indices]
    fold_params = [
        _fit([other for other in folds if other is not fold]) for fold in folds
    ]
    scale, shift = _calibrate(
        np.concatenate(
            [fold.log_odds(params) for fold, params in zip(folds, fold_params)]
        ),
        np.concatenate([fold.labels for fold in folds]),
    )
    calibrated = scale * np.mean(fold_params, axis=0)
    return NgramModel(calibrated[:-1], float(calibrated[-1] + shift))


def iter_ngram_buckets(
    texts: pa.StringArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (buckets, text offsets) per order for the n-grams ending at each word or character.

    N-grams are truncated at the start of a text and never span two texts. All bigrams of a
    repeated word share one bucket, so repetition is detected even for unseen words.
    """
    words = split_words(texts)
    unigrams, (bigram_buckets, _) = _iter_rolling_hashes(
        words.hashes.astype(np.uint32), words.offsets, WORD_ORDERS
    )
    bigram_buckets[
        ~(run_start_mask(words.hashes) | run_start_mask(owners(words.offsets)))
    ] = 0
    yield from (unigrams, (bigram_buckets, words.offsets))
    utf32_bytes = to_byte_buffers(texts)[0].tobytes().decode().encode("utf-32-le")
    offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy())
    yield from _iter_rolling_hashes(
        np.frombuffer(utf32_bytes, "<u4"), offsets, CHARACTER_ORDERS
    )


def _iter_rolling_hashes(
    symbols: np.ndarray, offsets: np.ndarray, orders: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    prev_hashes = np.zeros(len(symbols) + 1, np.uint32)
    for order in orders:
        hashes = (
            prev_hashes[:-1] + symbols + np.uint32(order << 24)
        ) * _HASH_MULTIPLIER
        yield hashes >> (32 - _BUCKET_BITS), offsets
        prev_hashes[1:] = hashes
        prev_hashes[offsets] = 0


class _Fold:
    """Labelled texts stored as sparse rows, chunked to keep intermediate arrays small.

    `params` holds the weights followed by the bias.
    """

    def __init__(self, texts: pa.StringArray, labels: np.ndarray):
        self.labels = labels
        self._slices = [
            _build_sparse_rows(chunk) for chunk in iter_chunks(texts, SLICE_BYTES)
        ]

    def log_odds(self, params: np.ndarray) -> np.ndarray:
        chunk_scores = [
            sums(params.take(buckets) * freqs, offsets)
            for buckets, freqs, offsets in self._slices
        ]
        return np.concatenate(chunk_scores) + params[-1]

    def loss(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grads = _log_loss(self.log_odds(params), self.labels)
        gradient = np.append(np.zeros(BUCKETS), logit_grads.sum())
        for buckets, freqs, offsets in self._slices:
            chunk_grads, logit_grads = np.split(logit_grads, [len(offsets) - 1])
            gradient[:-1] += np.bincount(
                buckets, np.repeat(chunk_grads, np.diff(offsets)) * freqs, BUCKETS
            )
        return loss, gradient


def _build_sparse_rows(
    texts: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return features in CSR layout: bucket indices, relative frequencies and row offsets."""
    flat_indices, freqs = [], []
    for buckets, offsets in iter_ngram_buckets(texts):
        nonzero_indices, counts = np.unique(
            owners(offsets) * BUCKETS + buckets, return_counts=True
        )
        flat_indices.append(nonzero_indices)
        freqs.append(counts / np.diff(offsets)[nonzero_indices // BUCKETS])
    rows, buckets = np.divmod(np.concatenate(flat_indices), BUCKETS)
    order = np.argsort(rows, kind="stable")
    row_offsets = counts_to_offsets(np.bincount(rows, minlength=len(texts)))
    return (
        buckets[order].astype(np.int32),
        np.concatenate(freqs, dtype=np.float32)[order],
        row_offsets,
    )


def _fit(folds: Sequence[_Fold]) -> np.ndarray:
    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        losses, gradients = zip(*(fold.loss(params) for fold in folds))
        return (
            sum(losses) + _PENALTY * params @ params / 2,
            sum(gradients) + _PENALTY * params,
        )

    return minimize(objective, np.zeros(BUCKETS + 1), _STEPS)


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scale and shift from scores to log-odds. Label smoothing keeps both finite."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design_matrix = np.stack([scores, np.ones_like(scores)])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grads = _log_loss(params @ design_matrix, targets)
        return loss, design_matrix @ logit_grads

    return minimize(objective, np.array([1.0, 0.0]), _STEPS)


def _log_loss(log_odds: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the summed cross-entropy and its gradient with respect to the log-odds."""
    loss = np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
    return float(loss), _sigmoid(log_odds) - targets


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
