"""End-to-end tests for the corpus pipeline."""

import pyarrow as pa
import pytest

import corpus_pipeline
from effortbook.llm.queries import DOMAIN_WEIGHTS, read_table
from effortbook.storage.scratch import materialize
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, make_edge_case_documents


def test_each_stage_has_expected_effect_on_sample_data(spark, sample_dir):
    docs_df = input_df = read_table(spark, sample_dir, "documents")
    labels = {
        row.doc_id: row for row in read_table(spark, sample_dir, "labels").collect()
    }
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = outputs[name] = materialize(stage(spark, docs_df, sample_dir))
    ids = {name: {row.doc_id for row in df.collect()} for name, df in outputs.items()}
    assert all(df.dtypes == input_df.dtypes for df in list(outputs.values())[:-1])

    def get_retention_rate(stage_name: str, **label_filters: int) -> float:
        matching_ids = {
            doc_id
            for doc_id, row in labels.items()
            if label_filters.items() <= row.asDict().items()
        }
        return len(matching_ids & ids[stage_name]) / len(matching_ids)

    assert (
        get_retention_rate("quality", quality=0) < 0.05
        and get_retention_rate("toxicity", toxic=1) < 0.1
    )
    assert get_retention_rate("toxicity", quality=1, toxic=0) > 0.97
    assert outputs["near_duplicates"].select("text").distinct().count() == len(
        ids["near_duplicates"]
    )
    assert ids["toxicity"] > ids["near_duplicates"] > ids["mixing"] == ids["encoding"]
    word_counts_df = outputs["mixing"].selectExpr(
        "lang", "size(split(text, ' ')) AS words"
    )
    words_by_lang = dict(
        collect_sorted_rows(word_counts_df.groupBy("lang").sum("words"))
    )
    proportions = {
        lang: count / sum(words_by_lang.values())
        for lang, count in words_by_lang.items()
    }
    assert proportions == pytest.approx(DOMAIN_WEIGHTS, abs=0.05)


@pytest.mark.parametrize(("condition", "expected"), [("true", 10), ("false", 0)])
def test_removes_only_duplicates_without_labels_or_languages(
    spark, tmp_path, condition, expected
):
    docs_df = (
        make_edge_case_documents(spark)
        .filter(condition)
        .selectExpr("*", "string(NULL) AS lang")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    columns = {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    make_df(spark, [(1, None, None)], **columns).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == expected


def test_trained_stages_handle_edge_case_rows(spark, sample_dir):
    edge_case_df = make_edge_case_documents(spark).selectExpr(
        "*", "IF(doc_id > 4, 'en', 'xx') AS lang"
    )
    input_rows = set(collect_sorted_rows(edge_case_df))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, edge_case_df, sample_dir)
        assert (
            result_df.dtypes == edge_case_df.dtypes
            and set(collect_sorted_rows(result_df)) <= input_rows
        )
    assert corpus_pipeline.encode(spark, edge_case_df, sample_dir).count() == len(
        EDGE_CASE_ROWS
    )
