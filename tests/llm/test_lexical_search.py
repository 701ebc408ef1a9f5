"""Tests comparing BM25 search with brute-force scoring in Python. All texts are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from effortbook.llm import queries
from effortbook.llm.lexical_search import (
    Bm25Params,
    ItemBlock,
    TileScorer,
    TilingConfig,
    search,
)
from effortbook.sql_statements import load_statements
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    make_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

SMALL_TILES = TilingConfig(block_bytes=900, items=3, terms=5, documents=7)


def make_items_df(spark, rows):
    return make_df(spark, rows, item_id=pa.int64(), text=pa.string())


def tokenize_terms(text: str | None) -> list[bytes]:
    terms = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in terms]


def brute_force_search(docs, items, top=10, k=8, b=90) -> list[tuple]:
    doc_term_counts = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text in docs
        if tokenize_terms(text)
    ]
    num_docs = len(doc_term_counts)
    total_length = sum(counts.total() for _, counts in doc_term_counts)
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(tokenize_terms(text))

    def compute_score(terms: set, counts: Counter) -> int:
        length_norm = 100 - b + b * counts.total() * num_docs // total_length
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * counts[term] // (1000 * counts[term] + k * length_norm))
            for term in terms & counts.keys()
        )

    expected = []
    for item_id, terms in query_terms.items():
        hits = sorted(
            (-compute_score(terms, counts), doc_id)
            for doc_id, counts in doc_term_counts
            if doc_id is not None
        )
        expected += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(hits[:top], 1)
            if neg_score
        ]
    return sort_rows(expected)


@pytest.mark.parametrize("tiling", [TilingConfig(), SMALL_TILES])
def test_ranks_match_brute_force_with_many_duplicates(spark, tiling):
    rng = random.Random(11)
    duplicate_text = generate_text(rng, 30)
    texts = [
        duplicate_text if i % 3 == 0 else generate_text(rng, rng.randint(1, 200))
        for i in range(300)
    ]
    docs = list(zip(rng.sample(range(10_000), 300), texts))
    items = [
        (0, duplicate_text.upper()),
        *((i, generate_text(rng, rng.randint(1, 12))) for i in range(1, 12)),
    ]
    result_df = search(
        documents(spark, docs).repartition(5),
        make_items_df(spark, items),
        tiling=tiling,
    )
    assert collect_sorted_rows(result_df) == brute_force_search(docs, items)


def test_supports_custom_top_k_and_bm25_params(spark):
    rng = random.Random(3)
    docs = [(i, generate_text(rng, 20 * i)) for i in range(40)]
    items = [(1, generate_text(rng, 30))]
    result_df = search(
        documents(spark, docs), make_items_df(spark, items), 3, Bm25Params(12, 75)
    )
    assert collect_sorted_rows(result_df) == brute_force_search(
        docs, items, top=3, k=12, b=75
    )


def test_handles_edge_case_rows(spark):
    items = [
        (None, "no id, at ALL; least"),
        (1, None),
        (2, "?!"),
        (3, "unheard"),
        (4, "same"),
        (4, "same"),
        (4, "greatest_one"),
        (5, LONG_TEXT),
        (6, "é中😀"),
        (7, "É中😀"),
    ]
    actual = collect_sorted_rows(
        search(
            make_edge_case_documents(spark),
            with_conflicting_columns(make_items_df(spark, items)),
        )
    )
    assert actual == brute_force_search(EDGE_CASE_ROWS, items)
    assert {item_id for item_id, *_ in actual} == {None, 4, 5, 6}


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "")])]
)
def test_empty_documents_or_items_return_no_hits(spark, docs, items):
    result_df = search(documents(spark, docs), make_items_df(spark, items))
    assert (result_df.columns, result_df.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )


def test_score_is_exact_beyond_double_precision():
    num_terms = 3_001
    block = ItemBlock.of({1: [f"t{i}" for i in range(num_terms)]})
    weights = np.full(num_terms, 10**8 + 1)
    term_counts = pa.record_batch(
        {
            "doc_id": [5],
            "length": [num_terms],
            "terms": [np.arange(num_terms)],
            "counts": [[1] * num_terms],
        }
    )
    [hits] = TileScorer(
        block, weights, 1, num_terms, 1, Bm25Params(), TilingConfig()
    ).best_hits([term_counts])
    exact_score = num_terms * (10**8 + 1) * (10**9 // 1_800)
    assert hits["score"].to_pylist() == [exact_score] != [int(float(exact_score))]


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(
            load_statements()["benchmark_matches"]
        ).to_arrow_table()
    assert_same_rows(queries.benchmark_matches(spark, sample_dir), expected)
