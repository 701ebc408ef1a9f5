"""Vectorized SentencePiece byte-pair encoding (BPE) and decoding over flat arrays.

The distinct words of a chunk are concatenated into one symbol array. Each round finds the
best-ranked adjacent pair in every word, merges its leftmost occurrence in all words at once, and
compacts the array. Fully merged words are removed. Very long words are processed in windows.
"""

import re
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from effortbook.llm import arrays
from effortbook.llm.long_runs import WINDOW_SYMBOLS, merge_in_windows
from effortbook.llm.pieces import PieceType, PieceModel
from effortbook.llm.word_cache import CACHED_SLICE_BYTES, WordCache
from effortbook.llm.workers import SLICE_BYTES, with_computed_columns

_NO_MERGE = np.iinfo(np.int32).max

_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class MergeTable:
    """Maps symbol pairs to merged pieces. A symbol is a piece id or, past those, a code point."""

    def __init__(self, model: PieceModel):
        self.first_character = len(model.pieces)
        self.symbols = self.first_character + np.arange(0x110000, dtype=np.int32)
        self.joins = np.zeros(0x110000, bool)
        merges = []
        for piece, piece_id in model.ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = piece_id
            else:
                self.joins[list(map(ord, piece))] = True
            for split_pos in range(1, len(piece)):
                left = model.ids.get(piece[:split_pos])
                right = model.ids.get(piece[split_pos:])
                if left is not None and right is not None:
                    merges.append((left << 32 | right, piece_id))

        # Pieces with equal scores share a rank. The last entry is a sentinel for unmergeable pairs.
        ranks = np.unique(-model.scores, return_inverse=True)[1]
        self._pairs, pieces = np.array([*sorted(merges), (2**62, 0)]).T.copy()
        self._pieces = pieces.astype(np.int32)
        self._ranks = np.append(ranks[pieces[:-1]], _NO_MERGE).astype(np.int32)

    def merge(self, symbols: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Return each final piece id at the position of its first symbol, and -1 elsewhere.

        `is_word_start` marks the first symbol of each word.
        """
        lengths = np.diff(np.flatnonzero(is_word_start), append=len(symbols))
        is_short_word = lengths <= WINDOW_SYMBOLS
        in_short_word = np.repeat(is_short_word, lengths)
        merged = np.empty(len(symbols), np.int32)
        merged[in_short_word] = self.rounds(
            symbols[in_short_word], lengths[is_short_word]
        )
        long_runs = np.split(
            symbols[~in_short_word], np.cumsum(lengths[~is_short_word])[:-1]
        )
        merged[~in_short_word] = np.concatenate(
            merge_in_windows(long_runs, self.rounds)
        )
        return merged

    def rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Merge words of the given `lengths` like `merge`, but without windowing."""
        merged, symbols = np.full(len(symbols), -1, np.int32), symbols.copy()
        positions, is_word_end = np.arange(len(symbols)), np.zeros(len(symbols), bool)
        is_word_end[np.cumsum(lengths) - 1] = True
        entries = self._entries(symbols, is_word_end, positions)
        while len(symbols):
            # Pack rank and position into one key, so the minimum is the leftmost best-ranked pair.
            sort_keys = self._ranks[entries].astype(np.int64) << 32 | np.arange(
                len(symbols)
            )
            best_keys = np.minimum.reduceat(
                sort_keys, arrays.counts_to_offsets(lengths)[:-1]
            )
            has_merge = best_keys >> 32 != _NO_MERGE
            is_active = np.repeat(has_merge, lengths)
            merged[positions[~is_active]] = symbols[~is_active]

            merge_idx = best_keys[has_merge] & 0xFFFFFFFF
            symbols[merge_idx], is_word_end[merge_idx] = (
                self._pieces[entries[merge_idx]],
                is_word_end[merge_idx + 1],
            )
            is_new = np.zeros(len(symbols), bool)
            is_new[merge_idx], is_active[merge_idx + 1] = True, False
            active_idx = np.flatnonzero(is_active)
            symbols, positions, is_word_end, entries, is_new = (
                values[active_idx]
                for values in (symbols, positions, is_word_end, entries, is_new)
            )
            lengths = lengths[has_merge] - 1
            changed_idx = np.flatnonzero(is_new | np.roll(is_new, -1))
            entries[changed_idx] = self._entries(symbols, is_word_end, changed_idx)
        return merged

    def _entries(
        self, symbols: np.ndarray, is_word_end: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Look up the merge table entry for the pair starting at each of `indices`."""
        pairs = symbols[indices].astype(np.int64) << 32 | symbols.take(
            indices + 1, mode="clip"
        )
        entries = np.searchsorted(self._pairs, pairs)
        entries[(self._pairs[entries] != pairs) | is_word_end[indices]] = (
            len(self._pairs) - 1
        )
        return entries


class PieceCodec:
    """Encoder and decoder matching the sentencepiece library, without sampling or BOS/EOS ids."""

    def __init__(self, model: PieceModel):
        if not model.is_bpe:
            raise ValueError("Merging needs a BPE model.")
        self._model = model
        self._merges = MergeTable(model)
        surfaces = [piece.encode() for piece in model.pieces]
        for piece_id in np.flatnonzero(model.kinds == PieceType.CONTROL):
            surfaces[piece_id] = b""
        for byte, piece_id in enumerate(model.byte_ids):
            surfaces[piece_id] = bytes([byte])
        surfaces[model.unknown_id] = model.unknown_text.encode()
        # A second set of surface forms for the start of a text, without the space added by encoding.
        strip_mask = (model.kinds == PieceType.NORMAL) & (
            model.adds_space or model.trims_spaces
        )
        leading_surfaces = [
            text.removeprefix(b" ") if strip else text
            for text, strip in zip(surfaces, strip_mask)
        ]
        self._surfaces = pa.array(surfaces + leading_surfaces, pa.binary())
        self._is_visible = np.array(
            list(map(bool, leading_surfaces if model.trims_spaces else surfaces))
        )

    def encode(self, texts: pa.StringArray) -> tuple[pa.ListArray]:
        """Encode each text as a list of token ids."""
        words, offsets = self._model.words(texts)
        ids = self._cache.lookup(words)
        return (pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values),)

    def decode(self, token_ids: pa.ListArray) -> tuple[pa.StringArray]:
        """Decode each list of token ids to text."""
        decoded_chunks = [
            self._decode_slice(chunk)
            for chunk in arrays.iter_chunks(token_ids, SLICE_BYTES)
        ]
        return (pa.concat_arrays(decoded_chunks),)

    def round_trip(self, texts: pa.StringArray) -> tuple[pa.ListArray, pa.StringArray]:
        """Return the token ids of each text and the text they decode to."""
        (ids,) = self.encode(texts)
        return ids, *self.decode(ids)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        encoded_chunks = [
            self._encode_slice(chunk)
            for chunk in arrays.iter_chunks(words, SLICE_BYTES)
        ]
        return pa.concat_arrays(encoded_chunks)

    def _encode_slice(self, words: pa.StringArray) -> pa.ListArray:
        data, word_starts = arrays.to_byte_buffers(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        offsets = np.searchsorted(char_starts, word_starts)

        # Merges never cross a character that is in no multi-character piece, such as a newline.
        is_word_start = np.ones(len(code_points) + 1, bool)
        is_mergeable = self._merges.joins[code_points]
        is_word_start[1:-1] = ~(is_mergeable[1:] & is_mergeable[:-1])
        is_word_start[offsets] = True
        merged = self._merges.merge(
            self._merges.symbols[code_points], is_word_start[:-1]
        )

        is_unknown = merged >= self._merges.first_character
        ids_by_byte = np.full(len(data), -1, np.int32)
        ids_by_byte[char_starts[:-1]] = np.where(is_unknown, -1, merged)
        if self._model.byte_ids:
            is_byte_fallback = np.repeat(is_unknown, np.diff(char_starts))
            ids_by_byte[is_byte_fallback] = np.take(
                self._model.byte_ids, data[is_byte_fallback]
            )
        else:
            is_unknown_start = is_unknown & arrays.run_start_mask(is_unknown)
            is_unknown_start[offsets[:-1]] = is_unknown[offsets[:-1]]
            ids_by_byte[char_starts[:-1][is_unknown_start]] = self._model.unknown_id
        return arrays.to_list_array(
            ids_by_byte[ids_by_byte >= 0],
            arrays.counts_to_offsets(ids_by_byte >= 0)[word_starts],
        )

    def _decode_slice(self, token_ids: pa.ListArray) -> pa.StringArray:
        ids = arrays.flat(token_ids)
        offsets = arrays.counts_to_offsets(token_ids.value_lengths())
        vocab_size = len(self._model.pieces)
        ids = np.where(
            (ids >= 0) & (ids < vocab_size), ids, self._model.unknown_id
        ).astype(np.int32)
        visible_cumsum = arrays.counts_to_offsets(self._is_visible[ids])
        is_leading = visible_cumsum[:-1] == np.repeat(
            visible_cumsum[offsets[:-1]], np.diff(offsets)
        )
        surfaces = self._surfaces.take(ids + vocab_size * is_leading)
        data, piece_starts = arrays.to_byte_buffers(surfaces)
        piece_types = self._model.kinds[ids]
        if not (
            (piece_types[:-1] == PieceType.CONTROL)
            & (piece_types[1:] == PieceType.BYTE)
            & ~is_leading[1:]
        ).any():
            try:
                return arrays.from_bytes(data, piece_starts[offsets], pa.binary()).cast(
                    pa.string()
                )
            except pa.ArrowInvalid:
                pass
        spans = map(slice, offsets, offsets[1:])
        return pa.array(
            [
                _decode_with_replacement(surfaces[span], piece_types[span])
                for span in spans
            ],
            pa.string(),
        )


def encode_pieces(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add or replace `token_ids` by encoding the full `text`. Null or empty text gives no ids.

    Rows are encoded independently, with no shuffle. Duplicate rows and other columns are
    preserved. Empty input returns no rows.
    """
    return with_computed_columns(
        docs, codec.encode, "token_ids array<int>", slice_size=CACHED_SLICE_BYTES
    )


def decode_pieces(df: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add or replace `decoded` with the text decoded from `token_ids`.

    A null list decodes to an empty string, a null or out-of-vocabulary id to the text of the
    unknown piece, and each invalid UTF-8 byte to the replacement character.
    """
    return with_computed_columns(
        df, codec.decode, "decoded string", "coalesce(token_ids, array())"
    )


def round_trip_pieces(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Apply `encode_pieces` and then `decode_pieces` in a single pass through the Python worker."""
    output_schema = "token_ids array<int>, decoded string"
    return with_computed_columns(
        docs, codec.round_trip, output_schema, slice_size=CACHED_SLICE_BYTES
    )


def _decode_with_replacement(surfaces: pa.BinaryArray, piece_types: np.ndarray) -> str:
    """Decode pieces whose byte runs may be invalid UTF-8, replacing each invalid byte."""
    runs = groupby(
        zip(surfaces.to_pylist(), piece_types == PieceType.BYTE), lambda piece: piece[1]
    )
    parts = (b"".join(surface for surface, _ in run) for _, run in runs)
    return _ESCAPED_BYTE_PATTERN.sub(
        "�", "".join(part.decode(errors="surrogateescape") for part in parts)
    )
