"""Vectorized word splitting and hashing, without allocating a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from effortbook.llm.arrays import (
    to_byte_buffers,
    counts_to_offsets,
    concat_ranges,
    splitmix64,
)

WHITE_SPACE = string.whitespace
SPACE_AND_PUNCTUATION = string.whitespace + string.punctuation

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """Word boundaries and hashes for a batch of texts.

    Word `i` is `data[starts[i]:ends[i]]`, and the words of text `t` start at `offsets[t]`.
    `data` stores each UTF-8 byte plus one, with 0 for separators, and ends with a separator.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def split_words(texts: pa.StringArray, separators: str = WHITE_SPACE) -> Words:
    """Split texts on the given ASCII separators and compute a 64-bit hash of each word."""
    raw_bytes, text_starts = to_byte_buffers(
        pc.binary_join_element_wise(texts, "", separators[0])
    )
    translation_table = bytes(
        0 if chr(byte) in separators else (byte + 1) % 256 for byte in range(256)
    )
    data = np.frombuffer(raw_bytes.tobytes().translate(translation_table), np.uint8)
    boundaries = np.flatnonzero(np.diff(data != 0, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        data,
        starts,
        ends,
        np.searchsorted(starts, text_starts),
        _hash_words(data, starts),
    )


def hash_ngrams(
    texts: pa.StringArray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of lowercased word n-grams (at least one per text) and their offsets."""
    words = split_words(pc.utf8_lower(texts))
    starts = words.offsets[:-1] + ngram_size * np.arange(len(texts))
    padded = np.zeros(len(words.hashes) + ngram_size * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, words.counts)] = words.hashes
    rolling_hashes = np.zeros(len(padded) - ngram_size, np.uint64)
    for position in range(ngram_size):
        rolling_hashes = (
            rolling_hashes * np.uint64(_HASH_BASE)
            + padded[position : position + len(rolling_hashes)]
        )
    counts = np.maximum(words.counts - ngram_size + 1, 1)
    return splitmix64(rolling_hashes[concat_ranges(starts, counts)]), counts_to_offsets(
        counts
    )


def compute_minhash_signatures(
    ngram_hashes: np.ndarray, offsets: np.ndarray, count: int
) -> np.ndarray:
    """Compute MinHash signatures, with a row for each of `count` permutations and a column per text."""
    # Multiplying by an odd number permutes the odd 32-bit integers.
    values = ngram_hashes.astype(np.uint32) | 1
    multipliers = (
        splitmix64(np.arange(1, count + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    return np.stack(
        [
            np.minimum.reduceat(values * multiplier, offsets[:-1])
            for multiplier in multipliers
        ]
    )


def _hash_words(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each word's bytes, rescaled to be independent of its position."""
    powers = np.full(len(data), _HASH_BASE, np.uint64)
    np.cumprod(powers, out=powers)
    scale_factors = powers[len(data) - 1 - starts] * np.uint64(
        pow(_HASH_BASE, -len(data), 2**64)
    )
    powers *= data
    return splitmix64(np.add.reduceat(powers, starts) * scale_factors)
