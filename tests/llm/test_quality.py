"""Tests for the ordinal quality grading model."""

import math
import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from effortbook.llm import quality, queries
from effortbook.llm.linear import BUCKETS, FeatureMatrix
from effortbook.llm.samples import SampleLimits, collect_labelled_sample
from effortbook.llm.words import split_words
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_df,
    make_edge_case_documents,
    generate_text,
)


def generate_graded_text(rng: random.Random, grade: int) -> str:
    """Generate synthetic text in which lower grades have more uppercase words ending in "!!"."""
    words = generate_text(rng, 150).split()
    return " ".join(
        f"{w.upper()}!!" if rng.random() > (grade - 1) / 3 else w for w in words
    )


@pytest.fixture(scope="module")
def rated(spark):
    rng = random.Random(1)
    rows = [(n, generate_graded_text(rng, n % 4 + 1), n % 4 + 1) for n in range(400)]
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), grade=pa.int32())


@pytest.fixture(scope="module")
def model(rated):
    return quality.fit_grades(rated, rated.filter("doc_id < 300"), steps=40)


def test_predicts_held_out_grades(rated, model):
    assert (
        model.grades.tolist() == [1, 2, 3, 4] and (np.diff(model.thresholds) > 0).all()
    )
    graded_rows = quality.with_grades(
        rated.filter("doc_id >= 300"), model, least_grade=3
    ).collect()
    assert (
        np.mean([round(row.expected_grade) == row.grade for row in graded_rows]) >= 0.97
    )
    assert all((row.tail_probability >= 0.5) == (row.grade >= 3) for row in graded_rows)


def test_tail_probabilities_decrease_with_grade_and_sum_to_expected_grade(model):
    texts = pa.array(
        [generate_graded_text(random.Random(grade), grade) for grade in (1, 2, 3, 4)]
    )
    tail_probs = np.array([model.predict(texts, grade)[1] for grade in (1, 2, 3, 4, 5)])
    assert (
        (np.diff(tail_probs, axis=0) <= 0).all()
        and (tail_probs[0] == 1).all()
        and not tail_probs[-1].any()
    )
    assert tail_probs.sum(axis=0) == pytest.approx(model.predict(texts, 1)[0])


def test_tail_probabilities_match_per_word_reference(spark, model):
    def char_class(byte: int) -> int:
        classes = {"a": byte > 127 or chr(byte).islower(), "A": chr(byte).isupper()}
        classes |= {"0": chr(byte).isdigit(), chr(byte): True}
        return ord(next(symbol for symbol, matches in classes.items() if matches))

    def pack_affix(affix: bytes) -> int:
        return int.from_bytes(bytes(byte + 1 for byte in affix), "little")

    def reference_probability(text: str) -> float:
        words, score = text.encode().split(), 0.0
        for prev_word, word in zip([None, *words], words):
            word_shape = char_class(word[0]) | char_class(word[-1]) << 8
            features = [
                int(split_words(pa.array([word.decode()])).hashes[0]),
                pack_affix(word[:3]),
                pack_affix(word[::-1][:3]),
                word_shape | min(len(word), 16) << 16,
                word_shape | (word == prev_word) << 16,
            ]
            for feature_type, feature in enumerate(features):
                score += model.weights[
                    (feature + (feature_type << 24)) * 0x9E3779B1 % 2**32 >> 16
                ]
        return 1 / (1 + math.exp(model.thresholds[1] - score / len(words)))

    texts = [generate_graded_text(random.Random(7), grade) for grade in (2, 3)] + [
        "a a Ño 42 " + "x" * 40
    ]
    graded_df = quality.with_grades(
        documents(spark, enumerate(texts)), model, least_grade=3
    )
    _, probabilities = zip(
        *collect_sorted_rows(graded_df, "doc_id", "tail_probability")
    )
    assert probabilities == pytest.approx(list(map(reference_probability, texts)))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    levels = np.arange(12) % 4
    features = FeatureMatrix(
        pa.array([generate_graded_text(random.Random(1), n + 1) for n in levels])
    )
    loss = partial(quality.ordinal_loss, features, levels, 1e-4)
    params, direction = rng.normal(size=(2, BUCKETS + 3))
    slope = (
        loss(params + 1e-6 * direction)[0] - loss(params - 1e-6 * direction)[0]
    ) / 2e-6
    assert slope == pytest.approx(loss(params)[1] @ direction, rel=1e-5)


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    fitted_model = quality.fit_grades(
        docs, labels.filter(f"NOT {queries.IS_HELD_OUT}"), queries.GRADE_EXPR
    )
    graded_df = quality.with_grades(
        docs.join(labels, "doc_id").filter(queries.IS_HELD_OUT), fitted_model, 1
    )
    assert (
        graded_df.selectExpr(
            "avg(int(int(tail_probability >= 0.5) = quality))"
        ).first()[0]
        > 0.95
    )


def test_sample_respects_limits_and_supports_class_balancing(rated):
    texts, labels = collect_labelled_sample(
        rated, rated, "grade = 1", SampleLimits(rows=100), balanced=True
    )
    assert len(texts) == 100 and 40 <= sum(labels) <= 60
    texts, _ = collect_labelled_sample(
        rated, rated, "grade", SampleLimits(text_bytes=30_000)
    )
    assert 27_000 < sum(len(text.encode()) for text in texts.to_pylist()) <= 30_000


def test_sample_removes_near_duplicates(spark):
    rng = random.Random(2)
    duplicated_text = generate_text(rng, 200)
    unique_texts = [generate_text(rng, 200) for _ in range(20)]
    docs = documents(
        spark,
        enumerate([*unique_texts, *(f"{duplicated_text} {n}" for n in range(100))]),
    )
    assert collect_labelled_sample(docs, docs, "1", SampleLimits())[0].to_pylist() == [
        *unique_texts,
        f"{duplicated_text} 0",
    ]


def test_duplicates_do_not_count_toward_sample_row_or_byte_limits(spark):
    rng = random.Random(3)
    duplicated_text = generate_text(rng, 300)
    unique_texts = [generate_text(rng, 100) for _ in range(40)]
    docs = documents(
        spark,
        enumerate(
            [*unique_texts, *(f"{duplicated_text} {n % 50}" for n in range(400))]
        ),
    )
    limits = SampleLimits(rows=41, text_bytes=50_000)
    for balanced in (False, True):
        texts, _ = collect_labelled_sample(docs, docs, "doc_id >= 20", limits, balanced)
        assert texts.to_pylist() == [*unique_texts, f"{duplicated_text} 0"]


def test_grades_all_edge_case_rows_and_gives_blank_text_lowest_grade(spark, model):
    docs = make_edge_case_documents(spark)
    graded_df = quality.with_grades(docs, model, 2)
    actual = collect_sorted_rows(
        graded_df, "doc_id", "expected_grade", "tail_probability"
    )
    assert len(actual) == len(EDGE_CASE_ROWS) and all(
        1 <= grade <= 4 for _, grade, _ in actual
    )
    assert actual[1:4] == [(1, 1.0, 0.0), (2, 1.0, 0.0), (3, 1.0, 0.0)]
    filtered_df = quality.filter_by_grade(docs, model, 2)
    assert collect_sorted_rows(filtered_df) == [
        row[:-2]
        for row in collect_sorted_rows(graded_df.filter("tail_probability >= 0.5"))
    ]


def test_model_fitted_without_labels_keeps_all_rows(spark, model):
    empty_df = documents(spark, [])
    docs = make_edge_case_documents(spark)
    assert quality.with_grades(empty_df, model, 2).count() == 0
    untrained_model = quality.fit_grades(empty_df, empty_df, "1")
    assert quality.filter_by_grade(docs, untrained_model, 2).count() == len(
        EDGE_CASE_ROWS
    )
    single_grade_model = quality.fit_grades(docs, docs, "IF(doc_id = 1, NULL, 3)")
    assert set(
        collect_sorted_rows(
            quality.with_grades(docs, single_grade_model, 2), "expected_grade"
        )
    ) == {(3.0,)}
