"""Corpus preprocessing: quality and toxicity filters, deduplication, language mixing and tokenization.

Each stage consumes the output of the previous one. Both filters are trained on the labelled
documents in `sf_dir`, regardless of which of those remain in the stage's input.

Every stage treats null text as empty, never truncates text, and returns an empty DataFrame for empty
input. All stages except the last pass retained rows through unchanged, including extra columns of
any name. Handling of null ids and duplicate rows is documented per stage.
"""

from pyspark.sql import DataFrame, SparkSession

from effortbook.llm import jaccard, mixing, quality, queries, toxicity
from effortbook.storage.scratch import Scratch


def keep_well_formed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely low quality than well formed; ties are kept.

    Rows are scored on text only, so duplicate rows and null ids get no special handling.
    """
    return quality.filter_by_grade(
        docs, queries.grade_model(spark, sf_dir), queries.MIN_WELL_FORMED_GRADE
    )


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage with a toxicity score of 0.5 or higher.

    Rows are scored on text only, so duplicate rows and null ids get no special handling.
    """
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact and near duplicates.

    Blank texts are duplicates of each other, identical rows are kept once, and null ids sort last.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents without replacement to each language's target token share.

    A language with no weight has a target of 0 and is dropped. Documents with a null language are
    excluded from training but still classified; if no document has a language, all are kept. Rows
    with the same id, including null, get the same random draw.
    """
    model, _, mixture = queries.language_mixture(docs)
    return mixing.resample_documents(docs, model, mixture)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids, with digests of the ids and the decoded text.

    Emits one row per input row, including duplicates and null ids. Empty text yields no token ids.
    """
    return queries.piece_digests(docs)


STAGES = [
    ("quality", keep_well_formed),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_per_class),
    ("mixing", mix_languages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, keeping each Parquet output until the next one is written."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = Scratch(spark)
        docs = scratch.materialize(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        previous_scratch = scratch
    return docs
