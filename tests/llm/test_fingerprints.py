"""Tests comparing one-permutation MinHash fingerprints with exact Jaccard similarities."""

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from effortbook.llm.fingerprints import Fingerprinter, to_hex, with_fingerprints
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_df,
    make_edge_case_documents,
)


def make_overlapping_pair(
    pair_id: int, num_shingles: int, offset: int
) -> tuple[str, str, float]:
    words = [f"w{pair_id}x{i}" for i in range(num_shingles + offset + 4)]
    similarity = (num_shingles - offset) / (num_shingles + offset)
    return " ".join(words[: num_shingles + 4]), " ".join(words[offset:]), similarity


@pytest.mark.parametrize(
    "fingerprinter", [Fingerprinter(), Fingerprinter(bins=512, bits=1)]
)
def test_estimates_are_unbiased_for_sparse_and_full_bins(spark, fingerprinter):
    cases = [(4, 2), (30, 10), (300, 30), (2000, 1000)]
    rows = [
        (n, *make_overlapping_pair(pair_id, n, offset))
        for n, offset in cases
        for pair_id in range(30)
    ]
    pairs_df = make_df(
        spark, rows, size=pa.int32(), a=pa.string(), b=pa.string(), exact=pa.float64()
    )
    for column in "ab":
        pairs_df = with_fingerprints(pairs_df, fingerprinter, text=column, name=column)
    errors = np.array(
        collect_sorted_rows(
            pairs_df, "size", f"{fingerprinter.likeness('a', 'b')} - exact"
        )
    )
    for size, _ in cases:
        case_errors = errors[errors[:, 0] == size, 1]
        assert abs(case_errors.mean()) < 0.025 and case_errors.std() < 0.07


def chained_hash(*values: bytes) -> int:
    """Compute Spark's xxhash64 of multiple values as an unsigned integer."""
    digest = 42
    for value in values:
        digest = xxh64_intdigest(value, digest)
    return digest


def test_fingerprints_match_reference_implementation(spark):
    probes = spark.range(256).selectExpr(
        "transform(sequence(0, 23), n -> hash(int(id), n) & 255)"
    )
    probes = [sequence for [sequence] in probes.collect()]

    def to_le_bytes(value: int, size: int = 4) -> bytes:
        return value.to_bytes(size, "little")

    def compute_fingerprint(text: str) -> str:
        word_hashes = [
            to_le_bytes(chained_hash(word), 8) for word in text.lower().encode().split()
        ]
        bins = {}
        for start in range(max(len(word_hashes) - 4, 1)):
            shingle_hash = chained_hash(*word_hashes[start : start + 5]) >> 2
            bins[shingle_hash >> 54] = min(
                shingle_hash, bins.get(shingle_hash >> 54, shingle_hash)
            )

        def compute_hex_digit(bin_index: int) -> str:
            fallback_bins = sorted(
                bins,
                key=lambda i: chained_hash(to_le_bytes(bin_index), to_le_bytes(i))
                ^ 1 << 63,
            )
            source_bin = next(
                i for i in [bin_index, *probes[bin_index], *fallback_bins] if i in bins
            )
            return f"{chained_hash(to_le_bytes(bins[source_bin], 8), to_le_bytes(bin_index)) & 15:x}"

        return "".join(map(compute_hex_digit, range(256)))

    texts = [
        "",
        "Two Words",
        *(make_overlapping_pair(1, size, 0)[0] for size in (6, 100, 3000)),
    ]
    result_df = with_fingerprints(documents(spark, enumerate(texts)))
    expected = list(enumerate(map(compute_fingerprint, texts)))
    assert collect_sorted_rows(result_df, "doc_id", to_hex("fingerprint")) == expected


def test_handles_edge_case_rows_and_identical_texts(spark):
    result_df = with_fingerprints(make_edge_case_documents(spark))
    fingerprints = [
        value
        for _, value in collect_sorted_rows(result_df, "doc_id", to_hex("fingerprint"))
    ]
    assert len(fingerprints) == len(EDGE_CASE_ROWS) and {
        len(value) for value in fingerprints
    } == {256}
    assert (
        fingerprints[1] == fingerprints[2] == fingerprints[3]
        and fingerprints[4] == fingerprints[5]
    )
    assert len(set(fingerprints)) == len(EDGE_CASE_ROWS) - 3
    assert set(
        collect_sorted_rows(
            result_df, Fingerprinter().likeness("fingerprint", "fingerprint")
        )
    ) == {(1.0,)}
    assert with_fingerprints(documents(spark, [])).count() == 0


def test_plan_has_no_python_udf_or_shuffle(spark, capsys):
    with_fingerprints(spark.range(3).selectExpr("string(id) AS text")).explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Exchange", "Generate")
    )
