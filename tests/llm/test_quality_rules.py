"""Tests for the quality rules and their n-gram model. All texts, including spam, are synthetic."""

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from effortbook.llm import queries
from effortbook.llm.ngram_model import (
    BUCKETS,
    CHARACTER_ORDERS,
    WORD_ORDERS,
    NgramModel,
    fit_ngram_model,
    iter_ngram_buckets,
)
from effortbook.llm.quality_rules import (
    QualityThresholds,
    fit_rule_model,
    filter_by_rules,
    with_rule_results,
)
from effortbook.llm.text_signals import SIGNALS, compute_text_signals
from effortbook.sql_statements import load_statements
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    make_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

NEUTRAL_MODEL = NgramModel(np.zeros(BUCKETS), 0.0)


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def signals_by_brute_force(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), quality=pa.int64())


def test_signals_match_brute_force():
    rng = random.Random(12)
    fragments = [
        "a ",
        "b ",
        "a",
        "é😀 ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "\x1c",
        "#|",
        "\x00",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(1_500)
    ]
    actual = zip(
        *(
            signal.tolist()
            for signal in compute_text_signals(pa.array(["cut off", *texts])[1:])
        )
    )
    assert list(actual) == list(map(signals_by_brute_force, texts))


def test_probabilities_match_per_ngram_reference():
    model = NgramModel(np.random.default_rng(1).normal(size=BUCKETS), 0.3)

    def reference_probability(text: str) -> float:
        ngram_specs = [(split_words(text), " ", order) for order in WORD_ORDERS]
        ngram_specs += [(text, "", order) for order in CHARACTER_ORDERS]
        log_odds = model.bias
        for spec_index, (tokens, separator, order) in enumerate(ngram_specs):
            for end in range(1, len(tokens) + 1):
                ngram = separator.join(tokens[max(end - order, 0) : end])
                buckets, _ = list(iter_ngram_buckets(pa.array([ngram])))[spec_index]
                log_odds += model.weights[buckets[-1]] / len(tokens)
        return 1 / (1 + math.exp(-log_odds))

    texts = ["one two  three", "", "é", " ", "ñ😀 ñ😀\nlast", ""]
    assert model.probabilities(pa.array(texts)) == pytest.approx(
        list(map(reference_probability, texts))
    )


def test_probabilities_are_calibrated_with_noisy_labels():
    rng = random.Random(5)
    positive_rates = {"north": 0.85, "south": 0.5, "east": 0.15}
    languages = [*positive_rates] * 400
    texts = pa.array(generate_text(rng, 40, language) for language in languages)
    model = fit_ngram_model(
        texts, [rng.random() < positive_rates[language] for language in languages]
    )
    for language, rate in positive_rates.items():
        held_out_texts = pa.array(generate_text(rng, 40, language) for _ in range(100))
        assert model.probabilities(held_out_texts).mean() == pytest.approx(
            rate, abs=0.08
        )


def test_thresholds_are_inclusive(spark):
    def make_text(num_unique: int, num_repeated: int) -> str:
        return " ".join([*map(str, range(num_unique)), *["again"] * num_repeated])

    docs = documents(
        spark,
        enumerate(
            [make_text(49, 0), make_text(50, 0), make_text(25, 25), make_text(24, 26)]
        ),
    )
    assert collect_sorted_rows(
        with_rule_results(docs, NEUTRAL_MODEL), "doc_id", "base_failed", "kept"
    ) == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]
    assert filter_by_rules(
        docs, NEUTRAL_MODEL, QualityThresholds(min_probability=0.51)
    ).isEmpty()


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    labels = [
        (None, 1),
        (1, 0),
        (2, 0),
        (3, None),
        (4, 0),
        (4, 1),
        (5, 1),
        (6, 1),
        (7, 0),
        (8, 0),
    ]
    model = fit_rule_model(docs, make_labels_df(spark, [*labels, (2**63 - 1, 7)]))
    results_df = with_rule_results(docs.selectExpr("*", "'old' AS kept"), model)
    assert collect_sorted_rows(
        results_df, "doc_id", *SIGNALS, "probability BETWEEN 0 AND 1"
    ) == sort_rows(
        (doc_id, *signals_by_brute_force(text or ""), True)
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert dict(results_df.dtypes)["kept"] == "boolean"

    filtered_df = filter_by_rules(docs, NEUTRAL_MODEL, QualityThresholds(min_words=5))
    assert (
        collect_sorted_rows(filtered_df)
        == [(*EDGE_CASE_ROWS[4], *["mine"] * len(CONFLICTING_COLUMNS))] * 2
    )


def test_handles_empty_input(spark):
    model = fit_rule_model(documents(spark, []), make_labels_df(spark, []))
    assert model.probabilities(pa.array(["any text"])) == [0.5]
    assert with_rule_results(documents(spark, []), model).count() == 0


def test_held_out_accuracy_on_sample_tables(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_rule_model(docs, labels.filter("doc_id % 3 > 0"))
    results_df = with_rule_results(docs, model).join(
        labels.filter("doc_id % 3 = 0"), "doc_id"
    )
    [accuracy] = results_df.selectExpr(
        "avg(int(int(probability >= 0.5) = quality))"
    ).first()
    assert accuracy > 0.97


def test_query_base_rules_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            load_statements()["base_rule_counts"]
        ).to_arrow_table()
    actual_df = queries.quality_verdicts(spark, sample_dir)
    assert_same_rows(actual_df.select(expected.column_names), expected)


def test_query_computes_signals_for_every_document(spark, sample_dir):
    rows = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(
        queries.quality_verdicts(spark, sample_dir), "doc_id", *SIGNALS
    ) == [(doc_id, *signals_by_brute_force(text or "")) for doc_id, text in rows]
