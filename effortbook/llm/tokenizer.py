"""Encode texts as token ids using a Hugging Face `tokenizers` definition file."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from effortbook.llm import arrays
from effortbook.llm.word_cache import WordCache

# The pipeline of a word-level tokenizer: it lowercases, drops whitespace and never merges letters
# and punctuation into one token, so a word's token ids do not depend on its context.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_TRAILING_PUNCTUATION = '.,;:!?)"%&*#$'
_LATIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+[{_TRAILING_PUNCTUATION}]*$"
_LATIN_STEM_PATTERN = "^[a-zß-öø-ÿ]+$"
_END_OF_WORD_SUFFIX = "</w>"

# Limit the batch size because `Encoding` objects use on the order of 100 bytes per token.
_BYTES_PER_CALL = 1 << 15
_STEMS_PER_LINE = 128


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path to `name` in `directory` (default: the TOKENIZER_DIR environment variable)."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode` without special tokens, truncation or padding.

    Word-level tokenizers encode each distinct word once; all others encode the full texts.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._is_word_level = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRETOKENIZERS
            and config["model"].get("end_of_word_suffix") == _END_OF_WORD_SUFFIX
            and all(
                byte + _END_OF_WORD_SUFFIX in config["model"]["vocab"]
                for byte in ByteLevel.alphabet()
            )
            and all(_is_tag(token["content"]) for token in config["added_tokens"])
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._is_word_level:
            return _encode_with_tokenizer(self._tokenizer, texts)
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        segment_ids = self._cache.lookup(_split_trailing_punctuation(words.dictionary))
        ids = pa.ListArray.from_arrays(
            segment_ids.offsets[::2], segment_ids.values
        ).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _stem_tokenizer(self) -> Tokenizer:
        """A tokenizer with the same model that skips steps with no effect on lowercase Latin text."""
        tokenizer = Tokenizer(self._tokenizer.model)
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        tokenizer.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
        return tokenizer

    @cached_property
    def _word_ends(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab().items()
        return np.array(
            [
                token_id
                for token, token_id in vocabulary
                if token.endswith(_END_OF_WORD_SUFFIX)
            ]
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        """Encode words, batching stems into lines for speed and splitting on end-of-word tokens."""
        is_stem = pc.match_substring_regex(words, _LATIN_STEM_PATTERN).to_numpy(
            zero_copy_only=False
        )
        stems = words.filter(is_stem)
        line_offsets = pa.array(
            [*range(0, len(stems), _STEMS_PER_LINE), len(stems)], pa.int32()
        )
        lines = pc.binary_join(pa.ListArray.from_arrays(line_offsets, stems), " ")
        ids = arrays.flat(_encode_with_tokenizer(self._stem_tokenizer, lines))
        stem_ids = arrays.to_list_array(
            ids, np.flatnonzero(np.r_[True, np.isin(ids, self._word_ends)])
        )
        other_ids = _encode_with_tokenizer(self._tokenizer, words.filter(~is_stem))
        indices = (
            np.where(is_stem, np.cumsum(is_stem), len(stems) + np.cumsum(~is_stem)) - 1
        )
        return pa.concat_arrays([stem_ids, other_ids]).take(indices)


def _encode_with_tokenizer(tokenizer: Tokenizer, texts: pa.StringArray) -> pa.ListArray:
    id_chunks = []
    for chunk in arrays.iter_chunks(texts, _BYTES_PER_CALL):
        encodings = tokenizer.encode_batch_fast(
            chunk.to_pylist(), add_special_tokens=False
        )
        id_chunks.append(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
        )
    return pa.concat_arrays(id_chunks)


def _is_tag(content: str) -> bool:
    return content.startswith("<") and content.split() == [content]


def _split_trailing_punctuation(words: pa.StringArray) -> pa.StringArray:
    """Split each word into two segments with the same token ids, e.g. "Word," to "word" and ","."""
    is_latin = pc.match_substring_regex(words, _LATIN_WORD_PATTERN)
    stems = pc.if_else(is_latin, pc.ascii_rtrim(words, _TRAILING_PUNCTUATION), words)
    data, offsets = arrays.to_byte_buffers(
        pc.if_else(is_latin, pc.utf8_lower(words), words)
    )
    segment_offsets = np.repeat(offsets, 2)[:-1]
    segment_offsets[1::2] += pc.binary_length(stems).to_numpy()
    return arrays.from_bytes(data, segment_offsets, pa.string())
