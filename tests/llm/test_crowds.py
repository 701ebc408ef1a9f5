"""Tests for link count accuracy and join scaling on large clusters of near-duplicates."""

from itertools import combinations
from random import Random

import pytest

from effortbook.llm import jaccard
from effortbook.llm.jaccard import JaccardJoin, find_similar_documents
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import documents


def variant(rng: Random, num_edits: int, offset: int = 0) -> str:
    """Generate 150 words numbered from `offset`, with `num_edits` of them randomly replaced."""
    words = [f"w{i}" for i in range(offset, offset + 150)]
    for index in rng.sample(range(150), num_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def brute_force_link_counts(
    texts: list[str], threshold: float
) -> list[tuple[int, int]]:
    ngram_sets = [
        set(zip(*(text.split()[start:] for start in range(5)))) for text in texts
    ]
    link_counts = [0] * len(texts)
    for (left, a), (right, b) in combinations(enumerate(ngram_sets), 2):
        is_linked = len(a & b) / len(a | b) >= threshold
        link_counts[left] += is_linked
        link_counts[right] += is_linked
    return list(enumerate(link_counts))


@pytest.fixture
def sets_sent(monkeypatch) -> list[int]:
    """Record the number of n-gram sets that each join sends to comparison tiles."""
    counts, original_compare = [], jaccard._compare

    def compare_spy(assigned_df, *args, **kwargs):
        counts.append(assigned_df.count())
        return original_compare(assigned_df, *args, **kwargs)

    monkeypatch.setattr(jaccard, "_compare", compare_spy)
    return counts


@pytest.mark.parametrize("threshold", [0.8, 0.6])
def test_link_counts_are_exact_for_overlapping_clusters_with_outliers_and_duplicates(
    spark, threshold
):
    rng = Random(1)
    texts = [
        variant(rng, rng.choice([1, 1, 2, 3, 6]), rng.choice([0, 14, 40]))
        for _ in range(400)
    ]
    texts += rng.choices(texts, k=60)
    join = JaccardJoin(threshold=threshold, recall=1 - 1e-9, block_rows=24)
    result_df = find_similar_documents(documents(spark, enumerate(texts)), join)
    assert collect_sorted_rows(
        result_df, "doc_id", "n_links"
    ) == brute_force_link_counts(texts, threshold)


def test_ngram_sets_sent_scale_linearly_with_cluster_size(spark, sets_sent):
    for size in (2_000, 8_000):
        rng = Random(2)
        texts = [
            *(variant(rng, 8) for _ in range(20)),
            *(variant(rng, 1) for _ in range(size)),
        ]
        result_df = find_similar_documents(documents(spark, enumerate(texts))).filter(
            "doc_id >= 20"
        )
        assert collect_sorted_rows(
            result_df.groupBy("class_id", "n_links").count()
        ) == [(20, size - 1, size)]
    small_count, large_count = sets_sent
    assert 0 < large_count < 5 * small_count
