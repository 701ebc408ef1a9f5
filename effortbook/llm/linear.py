"""Linear models over hashed text features, and an L-BFGS optimizer to fit them.

Each word produces five features: the word itself, its three-byte prefix, its three-byte suffix, its
shape and length, and its shape combined with whether it repeats the previous word. Features are
averaged over a text's words, so scores do not grow with length. Hashing avoids building a vocabulary.
"""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from effortbook.llm.arrays import iter_chunks, counts_to_offsets, owners, sums
from effortbook.llm.words import Words, split_words
from effortbook.llm.workers import SLICE_BYTES

_BUCKET_BITS = 16
BUCKETS = 1 << _BUCKET_BITS

_MAX_SHAPE_LENGTH = 16
_LBFGS_HISTORY_SIZE = 6


def mean_weights(words: Words, weights: np.ndarray) -> np.ndarray:
    """Multiply each text's mean features by `weights` (one row per bucket); 0 if it has no words."""
    word_scores = sum(weights.take(buckets, axis=0) for buckets in _buckets(words))
    return sums(word_scores, words.offsets) / np.maximum(words.counts, 1)[:, None]


class FeatureMatrix:
    """Sparse feature matrix for a sample of texts, with one row per text."""

    def __init__(self, texts: pa.StringArray):
        sizes, buckets, values = [], [], []
        for chunk in iter_chunks(texts, SLICE_BYTES):
            words = split_words(chunk)
            flat_indices = owners(words.offsets) * BUCKETS + np.stack(_buckets(words))
            flat_indices, counts = np.unique(flat_indices, return_counts=True)
            sizes.append(np.bincount(flat_indices // BUCKETS, minlength=len(chunk)))
            buckets.append((flat_indices % BUCKETS).astype(np.int32))
            values.append(
                (counts / words.counts[flat_indices // BUCKETS]).astype(np.float32)
            )
        self._sizes, self._buckets, self._values = map(
            np.concatenate, (sizes, buckets, values)
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by per-bucket weights, returning one score per text."""
        return sums(
            weights[self._buckets] * self._values, counts_to_offsets(self._sizes)
        )

    def transposed_times(self, gradients: np.ndarray) -> np.ndarray:
        """Multiply the transpose by per-text gradients, returning one gradient per bucket."""
        return np.bincount(
            self._buckets, np.repeat(gradients, self._sizes) * self._values, BUCKETS
        )


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Run L-BFGS and return the final point. `objective` returns a value and its gradient."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_LBFGS_HISTORY_SIZE
    )
    for _ in range(steps):
        step = -_lbfgs_direction(gradient, history)
        while (expected_decrease := -float(gradient @ step)) > 1e-12:
            # An oversized step can overflow to infinity; the line search halves it like any other.
            with np.errstate(all="ignore"):
                new_value, new_gradient = objective(point + step)
            if new_value <= value - 1e-4 * expected_decrease:
                break
            step /= 2
        else:
            break
        gradient_delta = new_gradient - gradient
        if (curvature := float(step @ gradient_delta)) > 0:
            history.append((step, gradient_delta, curvature))
        point = point + step
        value = new_value
        gradient = new_gradient
    return point


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the two-loop recursion."""
    direction, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        direction *= curvature / (gradient_delta @ gradient_delta)
    for step, gradient_delta, curvature in history:
        direction += (alphas.pop() - gradient_delta @ direction / curvature) * step
    return direction


def _char_shape(character: str) -> str:
    if not character.isascii() or character.islower():
        return "a"
    return "A" if character.isupper() else "0" if character.isdigit() else character


_BYTE_SHAPES = np.array(
    [0, *(ord(_char_shape(chr(byte))) for byte in range(255))], np.uint32
)


def _buckets(words: Words) -> list[np.ndarray]:
    """Return the hash bucket of every word, as one array per feature type."""
    data = words.data
    starts = words.starts
    ends = words.ends

    def pack_three_bytes(positions: np.ndarray, step: int) -> np.ndarray:
        second = data.take(positions + step, mode="wrap").astype(np.uint32)
        third = data.take(positions + 2 * step, mode="wrap").astype(np.uint32) * (
            second != 0
        )
        return data[positions] | second << 8 | third << 16

    prefix = pack_three_bytes(starts, 1)
    suffix = pack_three_bytes(ends - 1, -1)
    shape = _BYTE_SHAPES[prefix & 255] | _BYTE_SHAPES[suffix & 255] << 8
    length = np.minimum(ends - starts, _MAX_SHAPE_LENGTH).astype(np.uint32)
    is_repeat = (words.hashes == np.roll(words.hashes, 1)).astype(np.uint32)
    is_repeat[words.offsets[:-1][words.counts > 0]] = 0
    word_hash = words.hashes.astype(np.uint32)
    features = (
        word_hash,
        prefix,
        suffix,
        shape | length << 16,
        shape | is_repeat << 16,
    )
    return [
        ((feature + (feature_type << 24)) * np.uint32(0x9E3779B1))
        >> (32 - _BUCKET_BITS)
        for feature_type, feature in enumerate(features)
    ]
