"""SentencePiece vocabulary loading, text normalization and pre-tokenization into words."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from effortbook.llm import arrays

PieceType = ModelProto.SentencePiece

# SentencePiece's whitespace marker. It is converted back to a plain space in pieces and texts.
_SPACE_MARK = "▁"


class PieceModel:
    """A vocabulary: `pieces`, `scores` and `kinds` indexed by id, and the `ids` of normal pieces.

    `content` is a serialized model file. The model is rejected if it has user-defined or unused
    pieces, or pieces that span words or contain a character that is not itself a piece.
    """

    def __init__(self, content: bytes):
        self._content = content
        model = ModelProto.FromString(content)
        self.pieces = [entry.piece.replace(_SPACE_MARK, " ") for entry in model.pieces]
        self.scores = np.array([entry.score for entry in model.pieces], np.float32)
        self.kinds = np.array([entry.type for entry in model.pieces], np.int8)
        self.ids = {
            self.pieces[piece_id]: piece_id
            for piece_id in self._of_kind(PieceType.NORMAL)
        }
        self.byte_ids = sorted(
            self._of_kind(PieceType.BYTE), key=self.pieces.__getitem__
        )
        (self.unknown_id,) = self._of_kind(PieceType.UNKNOWN)

        trainer_spec = model.trainer_spec
        normalizer_spec = model.normalizer_spec
        self.is_bpe = trainer_spec.model_type == trainer_spec.BPE
        self.unknown_text = trainer_spec.unk_surface
        self.adds_space = normalizer_spec.add_dummy_prefix
        self.trims_spaces = normalizer_spec.remove_extra_whitespaces
        self._maps_characters = bool(normalizer_spec.precompiled_charsmap)
        if (
            np.isin(self.kinds, [PieceType.USER_DEFINED, PieceType.UNUSED]).any()
            or any(" " in piece.lstrip(" ") for piece in self.ids)
            or not self.ids.keys() >= {" ", *"".join(self.ids)}
            or not normalizer_spec.escape_whitespaces
            or model.denormalizer_spec.precompiled_charsmap
        ):
            raise ValueError("This model cannot be applied word by word.")

    def words(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Normalize texts and split before each run of spaces. Return words and per-text offsets."""
        data, text_starts = arrays.to_byte_buffers(self._normalized(texts))
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.from_bytes(data, boundaries, pa.string()), np.searchsorted(
            boundaries, text_starts
        )

    def _normalized(self, texts: pa.StringArray) -> pa.StringArray:
        if self._maps_characters or self.trims_spaces:
            texts = pa.array(
                map(self._processor.normalize, texts.to_pylist()), pa.string()
            )
        elif self.adds_space:
            prefixed = pc.binary_join_element_wise(" ", texts, "")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return pc.replace_substring(texts, _SPACE_MARK, " ")

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    def _of_kind(self, piece_type: int) -> list[int]:
        return np.flatnonzero(self.kinds == piece_type).tolist()
