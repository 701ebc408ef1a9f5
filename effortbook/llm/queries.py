"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang, ...), `labels` (doc_id, quality, toxic), which
covers a subset of the documents, `embeddings` (vec_id, embedding, label) and `benchmark` (item_id,
text).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, get, lit

from effortbook.functions.sql import aliased_columns
from effortbook.llm import (
    grid_join,
    jaccard,
    lexical_search,
    mixing,
    quality,
    quality_rules,
    token_files,
    toxicity,
)
from effortbook.llm.piece_codec import PieceCodec, round_trip_pieces
from effortbook.llm.pieces import PieceModel
from effortbook.llm.token_counts import (
    UnigramCounter,
    to_unigram_model,
    with_token_counts,
)
from effortbook.llm.tokenizer import TextEncoder, vocabulary_path
from effortbook.storage.scratch import Scratch, materialize

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2

# Map labels to an ordinal grade: 0 = low quality, 1 = well-formed but toxic, 2 = well-formed and
# non-toxic.
GRADE_EXPR = "IF(quality = 0, 0, 1 + quality - toxic)"
MIN_WELL_FORMED_GRADE = 1

# Target fraction of tokens for each language.
DOMAIN = "lang"
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}

IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS string)) % 5 = 0, false)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def grade_model(spark: SparkSession, data_dir: str) -> quality.GradeModel:
    """Fit the quality model on the labelled documents in `data_dir`."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.fit_grades(docs, labels, GRADE_EXPR)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the 20% holdout set."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_toxicity(docs, labels.filter(f"NOT {IS_HELD_OUT}"))


def language_mixture(
    docs: DataFrame,
) -> tuple[mixing.DomainModel, DataFrame, mixing.Mixture]:
    """Return the language classifier, document posteriors and sampling rates for `DOMAIN_WEIGHTS`."""
    model = mixing.fit_domains(docs, docs.select("doc_id", DOMAIN), DOMAIN)
    classified_df = mixing.with_domains(docs.select("doc_id", "text"), model)
    posteriors_df = materialize(classified_df.drop("text"))
    return (
        model,
        posteriors_df,
        mixing.fit_mixture(posteriors_df, model.domains, DOMAIN_WEIGHTS),
    )


def piece_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's `token_ids`, token count, and SHA-256 of the ids and decoded text."""
    codec = PieceCodec(
        PieceModel(vocabulary_path(PIECE_MODEL, tokenizer_dir).read_bytes())
    )
    return round_trip_pieces(docs.select("doc_id", "text"), codec).select(
        "doc_id",
        *aliased_columns(
            n_tokens="CAST(size(token_ids) AS bigint)",
            ids_sha256="sha2(array_join(CAST(token_ids AS array<string>), ','), 256)",
            decoded_sha256="sha2(decoded, 256)",
        ),
        "token_ids",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being well-formed, and `kept` flag."""
    docs = read_table(spark, data_dir, "documents")
    return quality.with_grades(
        docs, grade_model(spark, data_dir), MIN_WELL_FORMED_GRADE
    ).selectExpr(
        "doc_id",
        "expected_grade",
        "tail_probability",
        "tail_probability >= 0.5 AS kept",
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and copy count in the mixed corpus.

    Each row also has the `target_tokens` and `expected_tokens` of its most likely language.
    """
    model, posteriors_df, mixture = language_mixture(
        read_table(spark, data_dir, "documents")
    )
    domain_index = (
        array_position(lit(model.domains).cast("array<string>"), col("domain")) - 1
    )
    domain_token_counts = {
        "target_tokens": mixture.targets,
        "expected_tokens": mixture.totals,
    }
    return mixing.with_sampling_rates(posteriors_df, mixture).withColumns(
        {
            name: get(
                lit(counts.tolist()).cast("array<double>"), domain_index.cast("int")
            )
            for name, counts in domain_token_counts.items()
        }
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 0.8 Jaccard similarity on word 5-grams."""
    return jaccard.find_similar_documents(read_table(spark, data_dir, "documents"))


def token_file_checksums(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files to `path` or scratch space; return each document's location and checksum."""
    path = path or Scratch(spark).path
    encoder = TextEncoder(vocabulary_path(WORD_TOKENIZER, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    token_files.write_tokens(
        docs, path, encoder, EOS_TOKEN_ID, token_files.OrcLayout(follow_input=True)
    )
    return token_files.with_checksums(token_files.read_tokens(spark, path)).drop(
        "token_ids"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component at 0.93 cosine similarity, per label."""
    return grid_join.find_similar_vectors(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.with_toxicity_score(
        docs, toxicity_model(spark, data_dir)
    ).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        "CAST(score >= 0.5 AS int) AS predicted",
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's best unigram segmentation."""
    model_bytes = to_unigram_model(
        vocabulary_path(PIECE_MODEL, tokenizer_dir).read_bytes()
    )
    docs = read_table(spark, data_dir, "documents")
    return with_token_counts(docs, UnigramCounter(PieceModel(model_bytes))).select(
        "doc_id", "n_tokens"
    )


def piece_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    return piece_digests(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return lexical_search.search(docs, items)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts and its quality rule results."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = quality_rules.fit_rule_model(docs, labels)
    return quality_rules.with_rule_results(docs.select("doc_id", "text"), model).drop(
        "text"
    )
