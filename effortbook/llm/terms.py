"""Batch tokenization into exact terms, and collision-free dictionary encoding of values."""

import numpy as np
import pyarrow as pa

from effortbook.llm.arrays import to_byte_buffers, from_bytes, counts_to_offsets


def split_terms(
    texts: pa.StringArray, separators: str
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts on ASCII `separators`; return the terms and the index of each text's first term."""
    data, text_offsets = to_byte_buffers(texts)
    lookup_table = bytes(chr(byte) not in separators for byte in range(256))
    is_term_byte = np.frombuffer(data.tobytes().translate(lookup_table), bool)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_term_byte[1:] & is_term_byte[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(is_term_byte & ~is_continuation[:-1])
    ends = np.flatnonzero(is_term_byte & ~is_continuation[1:]) + 1
    terms = from_bytes(
        data[is_term_byte], counts_to_offsets(ends - starts), pa.binary()
    )
    return terms, np.searchsorted(starts, text_offsets)


def codes(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode `values` as zero-based integer codes, one per distinct value."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of integers below 2^31 using `codes`."""
    return codes(left << 31 | right)
