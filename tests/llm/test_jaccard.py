"""Tests comparing the n-gram Jaccard join with a brute-force reference."""

import random

import pytest

from effortbook.llm import jaccard
from effortbook.llm.jaccard import JaccardJoin
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    brute_force_components,
    documents,
    make_edge_case_documents,
    generate_text,
)


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    tokenized_texts = [(text or "").lower().encode().split() for _, text in rows]
    ngram_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized_texts
    ]
    return brute_force_components(
        [doc_id for doc_id, _ in rows],
        lambda i, j: 5 * len(ngram_sets[i] & ngram_sets[j])
        >= 4 * len(ngram_sets[i] | ngram_sets[j]),
    )


def make_near_duplicates() -> list[tuple]:
    """Build borderline near-duplicates, exact duplicates, an edit chain and a shared passage."""
    rng = random.Random(4)

    def replace_random_words(text: str, num_edits: int) -> str:
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        return " ".join(words)

    base_text = generate_text(rng, 150)
    chain = [generate_text(rng, 150)]
    passage = generate_text(rng, 100)
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], 2))
    texts = (
        [replace_random_words(base_text, rng.randint(0, 4)) for _ in range(120)]
        + chain
        + [base_text.upper()] * 30
    )
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 60))}" for _ in range(40)]
    # This pair shares 8 of 10 n-grams, so its similarity is exactly at the threshold.
    texts += [" ".join(map(str, range(length))) for length in (12, 14)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("block_rows", [512, 16])
def test_links_and_clusters_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(jaccard, "_BROADCAST_ROWS", block_rows)
    rows = make_near_duplicates()
    result_df = jaccard.find_similar_documents(
        documents(spark, rows), JaccardJoin(block_rows=block_rows)
    )
    assert collect_sorted_rows(
        result_df, "doc_id", "n_links", "class_id"
    ) == brute_force_clusters(rows)
    assert result_df.filter("kept != (doc_id = class_id)").isEmpty()


@pytest.mark.parametrize("block_rows", [16, 3])
def test_deduplication_keeps_min_id_of_each_brute_force_cluster(spark, block_rows):
    rows = make_near_duplicates()
    deduplicated_df = jaccard.drop_near_duplicates(
        documents(spark, rows), JaccardJoin(block_rows=block_rows)
    )
    assert collect_sorted_rows(deduplicated_df) == sorted(
        {rows[min_id] for _, _, min_id in brute_force_clusters(rows)}
    )


def test_deduplicates_large_cluster_without_pairing_blocks(spark, monkeypatch):
    def block_pairs_spy(blocked_df):
        pairs_df = original_block_pairs(blocked_df)
        pair_counts.append(pairs_df.count())
        return pairs_df

    original_block_pairs = jaccard._block_pairs
    pair_counts = []
    monkeypatch.setattr(jaccard, "_block_pairs", block_pairs_spy)
    text = generate_text(random.Random(5), 100)
    cluster_df = documents(
        spark, [(doc_id, f"{text} {doc_id}") for doc_id in range(5000)]
    )
    assert collect_sorted_rows(jaccard.drop_near_duplicates(cluster_df), "doc_id") == [
        (0,)
    ] and pair_counts == [0]


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.9999), (0.5, 0.9), (1.0, 0.99)]
)
def test_banding_meets_target_recall_with_fewest_bands(threshold, recall):
    num_bands, rows_per_band = JaccardJoin(threshold=threshold, recall=recall).banding()
    miss_prob = 1 - threshold**rows_per_band
    assert (
        num_bands * rows_per_band <= 192
        and miss_prob**num_bands <= 1 - recall < miss_prob ** (num_bands - 1)
    )


def test_unreachable_recall_raises_error():
    with pytest.raises(ValueError, match="cannot reach"):
        JaccardJoin(threshold=0.1, max_hashes=8).banding()


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark)
    result_df = jaccard.find_similar_documents(docs_df)
    assert collect_sorted_rows(
        result_df, "doc_id", "n_links", "class_id"
    ) == brute_force_clusters(EDGE_CASE_ROWS)
    expected_df = docs_df.filter("doc_id IS NULL OR doc_id NOT IN (2, 3)").distinct()
    assert collect_sorted_rows(
        jaccard.drop_near_duplicates(docs_df)
    ) == collect_sorted_rows(expected_df)


def test_handles_empty_input(spark):
    assert jaccard.drop_near_duplicates(documents(spark, [])).count() == 0
    assert jaccard.find_similar_documents(documents(spark, [])).count() == 0
