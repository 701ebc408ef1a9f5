"""Tests for the cost of collecting a training sample. All texts are synthetic."""

from collections import Counter

import pytest

from effortbook.llm import samples
from effortbook.llm.samples import SampleLimits, collect_labelled_sample


@pytest.fixture
def sketched(monkeypatch) -> list[int]:
    """Record how many texts each sampling pass computes signatures for."""
    counts = []
    original_signatures = samples._signatures

    def signatures_spy(texts):
        counts.append(texts.count())
        return original_signatures(texts)

    monkeypatch.setattr(samples, "_signatures", signatures_spy)
    return counts


def make_corpus(spark, label: str, text: str = "string(id)", partitions: int = 2):
    columns = ["id AS doc_id", f"{text} AS text", f"{label} AS mark"]
    return spark.range(0, 30_000, 1, partitions).selectExpr(*columns)


def test_signature_count_is_bounded_regardless_of_partitioning(spark, sketched):
    sampled_texts = [
        collect_labelled_sample(docs, docs, "mark", SampleLimits(rows=100))[
            0
        ].to_pylist()
        for docs in (
            make_corpus(spark, "id % 2", partitions=num_partitions)
            for num_partitions in (1, 3)
        )
    ]
    assert sampled_texts[0] == sampled_texts[1] and len(set(sampled_texts[0])) == 100
    assert len(sketched) == 2 and max(sketched) < 400


def test_sampling_rate_increases_only_for_mostly_duplicate_label(spark, sketched):
    docs = make_corpus(
        spark,
        label="CASE WHEN id < 10 THEN 'rare' WHEN id < 10000 THEN 'copied' ELSE 'common' END",
        text="IF(id BETWEEN 10 AND 9999 AND id % 10 > 0, 'the same again', string(id))",
    )
    texts, labels = collect_labelled_sample(
        docs, docs, "mark", SampleLimits(rows=150), balanced=True
    )
    label_counts = Counter(labels)
    assert len(set(texts.to_pylist())) == 150
    assert (
        label_counts["rare"] == 10
        and min(label_counts["copied"], label_counts["common"]) > 50
    )
    assert len(sketched) == 2 and sketched[-1] < 5_000
