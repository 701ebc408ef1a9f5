"""Count the tokens in a text's best unigram segmentation without materializing it.

An Aho-Corasick automaton yields vocabulary matches by end position, longest first. The Viterbi
recurrence stores the best score and token count per position, with no backpointers. As in
SentencePiece, a path replaces another only if it scores strictly higher, so ties go to the path
with the longest last piece. An out-of-vocabulary character scores 10 below the lowest piece score.

SentencePiece sums scores in single precision, while this module uses double precision. The counts
match unless two paths differ by less than SentencePiece's rounding error, which cannot happen with
scores generated by `to_unigram_model`.
"""

from functools import cached_property
from math import inf

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from effortbook.llm.arrays import sums
from effortbook.llm.pieces import PieceType, PieceModel
from effortbook.llm.word_cache import CACHED_SLICE_BYTES, WordCache
from effortbook.llm.workers import with_computed_columns

_UNKNOWN_PENALTY = 10.0

# Scores are quantized to this step so that their sums are exact in single precision.
_SCORE_STEP = 1 / 64


def to_unigram_model(model_bytes: bytes) -> bytes:
    """Convert a serialized model to a unigram model with the same pieces, unless it already is one.

    A BPE model has ranks rather than probabilities, so these are estimated using Zipf's law. The
    resulting token counts only approximate those of BPE merging.
    """
    model = ModelProto.FromString(model_bytes)
    if model.trainer_spec.model_type != model.trainer_spec.UNIGRAM:
        model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
        ranked_pieces = [
            piece for piece in model.pieces if piece.type == PieceType.NORMAL
        ]
        weights = 1 / np.arange(1, len(ranked_pieces) + 1)
        for piece, score in zip(ranked_pieces, np.log(weights / weights.sum())):
            piece.score = round(score / _SCORE_STEP) * _SCORE_STEP
    return model.SerializeToString()


class UnigramCounter:
    """Counts the tokens that SentencePiece produces for a unigram model."""

    def __init__(self, model: PieceModel):
        if model.is_bpe:
            raise ValueError(
                "The scores of a BPE model are no probabilities; see as_unigram."
            )
        self._model = model
        self._letters = frozenset(piece for piece in model.ids if len(piece) == 1)
        self._unknown_score = (
            float(model.scores[list(model.ids.values())].min()) - _UNKNOWN_PENALTY
        )

    def count(self, texts: pa.StringArray) -> tuple[np.ndarray]:
        """Return the token count of each text."""
        words, offsets = self._model.words(texts)
        return (sums(self._cache.lookup(words).to_numpy().astype(np.int64), offsets),)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(
            lambda words: pa.array(map(self._viterbi, words.to_pylist()), pa.int32())
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, piece_id in self._model.ids.items():
            automaton.add_word(
                piece, (len(piece), float(self._model.scores[piece_id]), 1)
            )
        automaton.make_automaton()
        return automaton

    def _viterbi(self, word: str) -> int:
        matches = self._automaton.iter(word)
        if not self._letters.issuperset(word):
            matches = sorted(
                [*matches, *self._unknowns(word)], key=lambda match: match[0]
            )
        # Index i holds the best path ending at character i; index -1 holds the empty path.
        scores = [-inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        for end, (length, score, n_tokens) in matches:
            score += scores[end - length]
            if score > scores[end]:
                scores[end], counts[end] = score, counts[end - length] + n_tokens
        return counts[-2]

    def _unknowns(self, word: str) -> list[tuple]:
        """Return a match, including its token count, for each out-of-vocabulary character."""
        matches = []
        for position, char in enumerate(word):
            if char not in self._letters:
                is_run_start = position == 0 or word[position - 1] in self._letters
                n_tokens = (
                    len(char.encode()) if self._model.byte_ids else int(is_run_start)
                )
                matches.append((position, (1, self._unknown_score, n_tokens)))
        return matches


def with_token_counts(docs: DataFrame, counter: UnigramCounter) -> DataFrame:
    """Add or replace `n_tokens`, the token count of the full `text` (0 if null or empty).

    With byte fallback, an unknown character counts as one token per byte; otherwise consecutive
    unknown characters count as one token. Rows are counted independently, and duplicate rows and
    other columns are preserved. Empty input returns no rows.
    """
    return with_computed_columns(
        docs, counter.count, "n_tokens bigint", slice_size=CACHED_SLICE_BYTES
    )
