"""Test the deterministic corpus queries against plain Python references on the sample tables."""

import os
import zlib
from hashlib import sha256
from itertools import accumulate
from statistics import mean

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from effortbook.llm import queries
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {row["doc_id"]: row["text"] or "" for row in rows}


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_token_file_checksums_match_reference(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts.values()
    ]
    checksums = [
        zlib.crc32(b"".join(token_id.to_bytes(4, "little") for token_id in token_ids))
        for token_ids in ids
    ]
    expected = list(
        zip(texts, accumulate(map(len, ids), initial=0), map(len, ids), checksums)
    )
    assert (
        collect_sorted_rows(queries.token_file_checksums(spark, sample_dir)) == expected
    )


def test_piece_round_trips_match_sentencepiece(spark, sample_dir, texts):
    processor = SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    assert collect_sorted_rows(queries.piece_round_trips(spark, sample_dir)) == [
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(processor.decode(ids)),
        )
        for doc_id, ids in zip(texts, processor.encode(list(texts.values())))
    ]


def test_toxicity_held_out_split_and_accuracy(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    held_out = [label for label in labels if rows_by_id[label["doc_id"]].held_out]
    assert (
        mean(
            rows_by_id[label["doc_id"]].predicted == label["toxic"]
            for label in held_out
        )
        > 0.92
    )


def test_mixing_token_totals_match_domain_weights(spark, sample_dir):
    rates_df = queries.mixing_rates(spark, sample_dir)
    domain_totals = set(
        collect_sorted_rows(rates_df, "domain", "target_tokens", "expected_tokens")
    )
    token_budget = sum(target for _, target, _ in domain_totals)
    assert {
        domain: total / token_budget for domain, _, total in domain_totals
    } == pytest.approx(queries.DOMAIN_WEIGHTS, abs=0.005)
