"""Memoize expensive computations per distinct word instead of repeating them per occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Each lookup scans the whole cache, so callers pass chunks of this size to amortize the cost.
CACHED_SLICE_BYTES = 1 << 23


class WordCache:
    """An LFU cache of `compute` results for about `capacity` bytes of words, in flat Arrow arrays.

    Keys are compared in full, so caching affects only performance, never results.
    """

    def __init__(
        self, compute: Callable[[pa.StringArray], pa.Array], capacity: int = 24_000_000
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._values = compute(self._words)
        self._uses = np.zeros(0, np.int32)

    def lookup(self, words: pa.StringArray) -> pa.Array:
        """Return the value for each word, computing it on a cache miss."""
        encoded = words.dictionary_encode()
        dictionary_indices = pc.index_in(self._words, encoded.dictionary)
        slots = np.full(len(encoded.dictionary), -1)
        slots[dictionary_indices.drop_null()] = pc.indices_nonzero(
            dictionary_indices.is_valid()
        )

        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        self._values = pa.concat_arrays([self._values, self._compute(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        self._uses = np.append(self._uses, np.zeros(len(misses), np.int32))
        self._uses[slots] += 1

        values = self._values.take(slots).take(encoded.indices)
        if self._words.nbytes > self._capacity:
            self._forget_rare_half()
        # Arrow's memory pool would otherwise retain the buffers of every replaced cache array.
        pa.default_memory_pool().release_unused()
        return values

    def _forget_rare_half(self) -> None:
        by_frequency = np.argsort(-self._uses, kind="stable")
        sizes = pc.binary_length(self._words).to_numpy()[by_frequency] + 4
        retained_slots = np.sort(by_frequency[np.cumsum(sizes) <= self._capacity // 2])
        self._words, self._values = self._words.take(retained_slots), self._values.take(
            retained_slots
        )
        self._uses = self._uses[retained_slots] // 2
