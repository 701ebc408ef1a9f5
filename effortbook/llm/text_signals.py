"""Exact text quality signals: counts of symbols, duplicate lines and repeated n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from effortbook.llm.arrays import to_byte_buffers, owners, sums
from effortbook.llm.terms import codes, encode_pairs, split_terms
from effortbook.llm.words import WHITE_SPACE

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

SYMBOLS = "#*$%&|<>"
PHRASE_WORDS = 3

_IS_SYMBOL = bytes(chr(byte) in SYMBOLS for byte in range(256))


def compute_text_signals(texts: pa.StringArray) -> list[np.ndarray]:
    """Compute the `SIGNALS` for each text, splitting words on ASCII whitespace.

    `word_chars` counts the code points in words, `n_dup_lines` the non-blank lines that duplicate
    an earlier line, and `n_repeat_words` the words covered by a trigram that occurs more than once
    in the text.
    """
    words, offsets = split_terms(texts, WHITE_SPACE)
    word_lengths = pc.utf8_length(words.view(pa.string())).to_numpy().astype(np.int64)
    return [
        np.diff(offsets),
        sums(word_lengths, offsets),
        _symbols(texts),
        _count_duplicate_lines(texts),
        _measure_repeated_ngrams(codes(words), offsets),
    ]


def _symbols(texts: pa.StringArray) -> np.ndarray:
    data, offsets = to_byte_buffers(texts)
    positions = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_IS_SYMBOL), bool)
    )
    return np.diff(np.searchsorted(positions, offsets))


def _count_duplicate_lines(texts: pa.StringArray) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_indices = line_lists.value_parent_indices().to_numpy()
    is_duplicate = pc.binary_length(pc.ascii_trim(lines, WHITE_SPACE)).to_numpy() > 0
    _, first_indices = np.unique(
        encode_pairs(text_indices, codes(lines)), return_index=True
    )
    is_duplicate[first_indices] = False
    return np.bincount(text_indices[is_duplicate], minlength=len(texts))


def _measure_repeated_ngrams(word_codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words in repeated n-grams per text, pruning unique prefixes one word at a time."""
    text_indices = owners(offsets)
    starts = np.flatnonzero(
        np.arange(len(word_codes)) + PHRASE_WORDS <= offsets[text_indices + 1]
    )
    ngram_codes = text_indices[starts]
    for position in range(PHRASE_WORDS):
        ngram_codes = encode_pairs(ngram_codes, word_codes[starts + position])
        is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[is_repeated]
        ngram_codes = ngram_codes[is_repeated]
    covered = np.zeros(len(word_codes), np.int64)
    covered[starts[:, None] + np.arange(PHRASE_WORDS)] = 1
    return sums(covered, offsets)
