"""Test token files, token counts and the SentencePiece codec against the tokenizer libraries."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from effortbook.llm import piece_codec, queries, token_files
from effortbook.llm.piece_codec import PieceCodec
from effortbook.llm.pieces import PieceType, PieceModel
from effortbook.llm.token_counts import (
    UnigramCounter,
    to_unigram_model,
    with_token_counts,
)
from effortbook.llm.tokenizer import TextEncoder, vocabulary_path
from effortbook.llm.word_cache import WordCache
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.physical_plans import count_scanned_rows

FRAGMENTS = [
    *" " * 6,
    "  ",
    "\n",
    "\t",
    " ",
    "▁",
    "\x00",
    "\x1f",
    "a",
    "b",
    "e",
    "J",
    "É",
    "İ",
    "Σ",
    "th",
    "ing",
    "The",
    "'s",
    "'",
    ".",
    ",",
    "!",
    "1",
    "́",
    "̌",
    "中",
    "𐍈",
    "😀",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return fuzzed strings, synthetic prose, and long character runs without word boundaries."""
    rng = random.Random(9)
    fuzzed = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(3000)
    ]
    long_runs = [" " * 3000, "a" * 3001, "".join(rng.choices("theinab", k=5000))]
    return [
        *fuzzed,
        *long_runs,
        generate_text(rng, 3000),
        generate_text(rng, 3000, "south"),
    ]


@pytest.fixture(scope="module", params=["as given", "no bytes", "trimming"])
def model_content(request) -> bytes:
    model = ModelProto.FromString(vocabulary_path(queries.PIECE_MODEL).read_bytes())
    if request.param == "no bytes":
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
        assert all(piece.type != PieceType.BYTE for piece in model.pieces)
    model.normalizer_spec.remove_extra_whitespaces = request.param == "trimming"
    return model.SerializeToString()


def test_bpe_encoding_and_decoding_match_sentencepiece(texts, model_content):
    processor = SentencePieceProcessor(model_proto=model_content)
    ids, decoded = PieceCodec(PieceModel(model_content)).round_trip(pa.array(texts))
    assert ids.to_pylist() == processor.encode(texts)
    assert decoded.to_pylist() == [
        processor.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(model_content):
    rng = random.Random(10)
    processor = SentencePieceProcessor(model_proto=model_content)
    codec = PieceCodec(PieceModel(model_content))
    candidate_ids = [0, 1, 2, 35, 68, 198, 172, 259, 272]
    for _ in range(500):
        ids = rng.choices(
            [*candidate_ids, processor.piece_to_id("▁")], k=rng.randint(1, 5)
        )
        assert codec.decode(pa.array([ids]))[0].to_pylist() == [
            processor.decode(ids)
        ], ids


def test_token_counts_match_unigram_encoder(texts, model_content):
    unigram_proto = to_unigram_model(model_content)
    expected = SentencePieceProcessor(model_proto=unigram_proto).encode(texts)
    (counts,) = UnigramCounter(PieceModel(unigram_proto)).count(pa.array(texts))
    assert counts.tolist() == list(map(len, expected))


def test_codec_and_token_counts_handle_edge_case_rows(spark):
    bpe_proto = vocabulary_path(queries.PIECE_MODEL).read_bytes()
    codec = PieceCodec(PieceModel(bpe_proto))
    counter = UnigramCounter(PieceModel(to_unigram_model(bpe_proto)))
    bpe, unigram = (
        SentencePieceProcessor(model_proto=m)
        for m in (bpe_proto, to_unigram_model(bpe_proto))
    )
    expected = [
        (doc_id, ids := bpe.encode(text), bpe.decode(ids), len(unigram.encode(text)))
        for doc_id, text in [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS]
    ]
    for docs, expected_rows in [
        (make_edge_case_documents(spark), sort_rows(expected)),
        (documents(spark, []), []),
    ]:
        result_df = piece_codec.decode_pieces(
            piece_codec.encode_pieces(docs, codec), codec
        )
        result_df = with_token_counts(result_df, counter)
        assert (
            collect_sorted_rows(result_df, "doc_id", "token_ids", "decoded", "n_tokens")
            == expected_rows
        )
    invalid_df = spark.sql("VALUES (NULL), (array(NULL, 99999)) AS t(token_ids)")
    assert collect_sorted_rows(
        piece_codec.decode_pieces(invalid_df, codec), "decoded"
    ) == [("",), (" ⁇  ⁇ ",)]


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_text_encoding_matches_tokenizers_library(texts, name):
    tokenizer = Tokenizer.from_file(str(vocabulary_path(name)))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        TextEncoder(vocabulary_path(name)).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_full_cache_evicts_rare_words_and_returns_correct_results():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words.to_pylist()) or words, capacity=200
    )
    for batch in range(20):
        words = ["common", *(f"rare{batch}-{n}" for n in range(5)), "common"]
        assert cache.lookup(pa.array(words)).to_pylist() == words
    assert cache_misses.count("common") == 1
    cache.lookup(pa.array(["rare9-4"]))
    assert cache_misses.count("rare9-4") == 2


def test_token_files_contain_all_rows_in_order(spark, tmp_path, texts, capsys):
    output_path = str(tmp_path / "tokens")
    vocab_path = vocabulary_path(queries.WORD_TOKENIZER)
    rows = [
        *EDGE_CASE_ROWS,
        *zip(random.Random(11).sample(range(10, 10**12), 600), texts),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    layout = token_files.OrcLayout(shards=4)
    token_files.write_tokens(docs, output_path, TextEncoder(vocab_path), 2, layout)

    tokenizer = Tokenizer.from_file(str(vocab_path))
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    expected = [
        (
            row[0],
            start,
            len(token_ids),
            token_ids,
            zlib.crc32(np.array(token_ids, "<u4").tobytes()),
        )
        for row, token_ids, start in zip(
            rows, ids, accumulate(map(len, ids), initial=0)
        )
    ]
    tokens_df = token_files.read_tokens(spark, output_path)
    assert collect_sorted_rows(token_files.with_checksums(tokens_df)) == sort_rows(
        expected
    )

    files = [
        orc.ORCFile(path) for path in sorted(tmp_path.glob("tokens/documents/*.orc"))
    ]
    assert [(file.file_version, file.row_index_stride) for file in files] == [
        ("0.12", 1000)
    ] * 4
    assert [
        token_ids
        for file in files
        for token_ids in file.read()["token_ids"].to_pylist()
    ] == ids
    tokens_df.filter("doc_id = 6").explain("formatted")
    assert "EqualTo(doc_id,6)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "files", [[(8, 7, 9), (2, 1, 3)], [(1, 5, 9), (2, 5, 8)], [(1,), (None,)]]
)
def test_start_offsets_follow_doc_id_order_regardless_of_input_order(
    spark, tmp_path, files
):
    for doc_ids in files:
        docs = documents(spark, [(doc_id, "a b") for doc_id in doc_ids])
        docs.coalesce(1).write.parquet(
            str(tmp_path / "documents.parquet"), mode="append"
        )
    sorted_ids = sorted(sum(files, ()), key=lambda doc_id: doc_id or 0)
    actual = collect_sorted_rows(
        queries.token_file_checksums(spark, str(tmp_path)), "start", "doc_id"
    )
    assert actual == [(3 * i, doc_id) for i, doc_id in enumerate(sorted_ids)]


def test_stripes_are_read_in_parallel_and_pruned_by_point_lookup(
    spark, tmp_path, configure
):
    docs = spark.range(0, 200_000, 2, 1).selectExpr(
        "id AS doc_id", "'word ' || id AS text"
    )
    encoder = TextEncoder(vocabulary_path(queries.WORD_TOKENIZER))
    layout = token_files.OrcLayout(shards=1, stripe_bytes=1 << 16)
    token_files.write_tokens(docs, str(tmp_path), encoder, 2, layout)
    [file] = tmp_path.glob("documents/*.orc")
    assert orc.ORCFile(file).nstripes > 3

    max_partition_bytes = file.stat().st_size // 4
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.files.maxPartitionBytes": max_partition_bytes,
        }
    )
    tokens_df = token_files.read_tokens(spark, str(tmp_path))
    assert len(set(collect_sorted_rows(tokens_df, "spark_partition_id()"))) > 3
    # A lookup scans the shard's metadata row plus one row group, unless the Bloom filter rules out the ID.
    assert (
        count_scanned_rows(tokens_df.filter("doc_id = 123456"))
        <= 1 + layout.index_stride
    )
    assert count_scanned_rows(tokens_df.filter("doc_id = 123457")) == 1


def test_empty_input_writes_empty_token_files(spark, tmp_path):
    encoder = TextEncoder(vocabulary_path(queries.WORD_TOKENIZER))
    token_files.write_tokens(documents(spark, []), str(tmp_path), encoder, 2)
    assert token_files.read_tokens(spark, str(tmp_path)).count() == 0
