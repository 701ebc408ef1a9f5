"""Tests comparing windowed merging of long runs with SentencePiece and unwindowed merging."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from effortbook.llm import queries
from effortbook.llm.long_runs import WINDOW_SYMBOLS, merge_in_windows
from effortbook.llm.piece_codec import MergeTable, PieceCodec
from effortbook.llm.pieces import PieceModel
from effortbook.llm.tokenizer import vocabulary_path

# Synthetic texts with no word boundaries: periodic (all merge pairs tie) and random.
RUN_GENERATORS = {
    "letter": lambda rng, n: "a" * n,
    "spaces": lambda rng, n: " " * n,
    "dashes": lambda rng, n: "-" * n,
    "period": lambda rng, n: "hahaho" * n,
    "genes": lambda rng, n: "".join(rng.choices("acgt", k=n)),
    "words": lambda rng, n: "".join(
        rng.choices(["inter", "nation", "al", "the", "s"], k=n)
    ),
    "rules": lambda rng, n: "".join(
        c * rng.randint(1, 70) for c in rng.choices("-=*_.", k=n)
    ),
}


@pytest.fixture(scope="module")
def content() -> bytes:
    return vocabulary_path(queries.PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def table(content) -> MergeTable:
    return MergeTable(PieceModel(content))


def generate_run(kind: str, size: int) -> str:
    return RUN_GENERATORS[kind](Random(size), size)[:size]


def encode_symbols(table: MergeTable, text: str) -> np.ndarray:
    return table.symbols[list(map(ord, text))]


def test_encoding_matches_sentencepiece_across_run_lengths(content):
    sizes = [*range(WINDOW_SYMBOLS - 2, 3 * WINDOW_SYMBOLS), 20_001]
    texts = [generate_run(kind, size) for kind in RUN_GENERATORS for size in sizes]
    texts.append(" and ".join(texts[::50]))
    (token_ids,) = PieceCodec(PieceModel(content)).encode(pa.array(texts))
    assert token_ids.to_pylist() == SentencePieceProcessor(model_proto=content).encode(
        texts
    )


@pytest.mark.parametrize("stride", [2, 5, 16])
def test_narrow_windows_widen_to_match_unwindowed_merge(table, stride):
    runs = [
        encode_symbols(table, generate_run(kind, size))
        for kind in RUN_GENERATORS
        for size in range(1, 400, 19)
    ]
    expected = table.rounds(np.concatenate(runs), np.array(list(map(len, runs))))
    assert np.array_equal(
        np.concatenate(merge_in_windows(runs, table.rounds, stride)), expected
    )


@pytest.mark.parametrize("kind", RUN_GENERATORS)
def test_merge_cost_is_linear_in_run_length(table, kind):
    size, pass_costs = 50_000, []

    def rounds_spy(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        pass_costs.append(lengths @ lengths)
        return table.rounds(symbols, lengths)

    merge_in_windows([encode_symbols(table, generate_run(kind, size))], rounds_spy)
    assert sum(pass_costs) < 4 * WINDOW_SYMBOLS * size
    assert len(pass_costs) < 20
