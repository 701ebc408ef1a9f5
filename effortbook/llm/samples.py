"""Bounded sampling of labelled documents for classifier training.

Candidate ids are oversampled from the labels first, and only their texts are MinHashed for
deduplication. If too few remain, the sampling fraction is increased. The work done in Python
therefore scales with the sample size rather than the corpus size.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from effortbook.functions.sql import aliased_columns, struct_of
from effortbook.llm.arrays import matrix_to_list_array, splitmix64
from effortbook.llm.columns import CLEAN_TEXT_EXPR
from effortbook.llm.words import compute_minhash_signatures, hash_ngrams
from effortbook.llm.workers import with_computed_columns
from effortbook.operators.joins import lookup, semi_join
from effortbook.storage.scratch import Scratch

_BANDS, _BAND_ROWS = 6, 3

# Oversample ids to make up for the duplicates removed later.
_OVERSAMPLING_FACTOR = 3

# Hash each id to [0, 1), independently of the order in which candidates enter the sample.
_SAMPLING_KEY_EXPR = f"shiftrightunsigned(xxhash64(doc_id, 'candidate'), 11) / {2**53}D"


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text bytes to hold in memory for training."""

    rows: int = 4_000
    text_bytes: int = 16_000_000


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    sample_limits: SampleLimits,
    balanced: bool = False,
) -> tuple[pa.StringArray, list]:
    """Collect full texts and their values of `label`, an expression on `labels`, joined on `doc_id`.

    Exact and near duplicates are removed first, so they do not count toward `sample_limits`. The
    rest are sampled by id hash, so the result does not depend on partitioning. With `balanced`,
    each class gets roughly the same number of documents until it is exhausted. Null ids, null
    labels and texts larger than 10% of the byte limit are excluded. If an id has several labels or
    texts, the maximum label and the longest text are used. Empty tables return an empty sample.
    """
    labels_df = labels.selectExpr("doc_id", f"{label} AS label").dropna()
    stratum = "xxhash64(label)" if balanced else "0L"
    with Scratch(docs.sparkSession) as scratch:
        texts, candidates_df = _fill_candidate_quotas(
            docs, labels_df, stratum, sample_limits, scratch
        )
        sampled_df = _draw_sample(candidates_df, sample_limits, balanced)
        sample = (
            texts.join(broadcast(sampled_df), ["doc_id", "digest"])
            .groupBy("doc_id", "label")
            .agg(*aliased_columns(text="max(text)"))
            .toArrow()
            .sort_by("doc_id")
        )
    pa.default_memory_pool().release_unused()
    return (
        sample["text"].cast(pa.string()).combine_chunks(),
        sample["label"].to_pylist(),
    )


def _fill_candidate_quotas(
    docs: DataFrame,
    labels_df: DataFrame,
    stratum: str,
    sample_limits: SampleLimits,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Run `_load_candidates` with growing fractions until each stratum meets its quota or runs out."""
    stratum_sizes = _sizes(labels_df, stratum, sample_limits.rows)
    quota = sample_limits.rows / max(len(stratum_sizes), 1)
    fractions = {
        key: _OVERSAMPLING_FACTOR * quota / size for key, size in stratum_sizes.items()
    }
    while True:
        predicates = (
            f"{stratum} = {key}L AND {_SAMPLING_KEY_EXPR} < {fraction}D"
            for key, fraction in fractions.items()
        )
        ids = (
            labels_df.filter(" OR ".join(predicates) or "false")
            .select("doc_id")
            .distinct()
        )
        texts, candidates_df = _load_candidates(
            docs, labels_df, scratch.materialize(ids), sample_limits, scratch
        )
        unexhausted_strata = [
            key for key, fraction in fractions.items() if fraction < 1
        ]
        if not unexhausted_strata:
            return texts, candidates_df
        candidate_counts = _sizes(candidates_df, stratum, sample_limits.rows)
        exhausted_rows = candidate_counts.total() - sum(
            candidate_counts[key] for key in unexhausted_strata
        )
        required_rows = max(
            quota, (sample_limits.rows - exhausted_rows) / len(unexhausted_strata)
        )
        underfilled_strata = [
            key for key in unexhausted_strata if candidate_counts[key] < required_rows
        ]
        if not underfilled_strata:
            return texts, candidates_df
        for key in underfilled_strata:
            fractions[key] *= (
                _OVERSAMPLING_FACTOR * required_rows / max(candidate_counts[key], 1)
            )


def _sizes(rows: DataFrame, stratum: str, max_strata: int) -> Counter:
    """Count rows in the `max_strata` largest strata; a sample of that many rows cannot cover more."""
    counts_df = (
        rows.select(*aliased_columns(stratum=stratum)).groupBy("stratum").count()
    )
    return Counter(dict(counts_df.orderBy(desc("count"), "stratum").take(max_strata)))


def _load_candidates(
    docs: DataFrame,
    labels_df: DataFrame,
    ids: DataFrame,
    sample_limits: SampleLimits,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return the texts for `ids`, and the labels and sizes of those eligible for the sample."""
    selected_df = semi_join(
        docs.selectExpr("doc_id", f"{CLEAN_TEXT_EXPR} AS text"), ids, "doc_id"
    )
    texts = scratch.materialize(selected_df.selectExpr("*", "xxhash64(text) AS digest"))
    labelled_df = (
        semi_join(labels_df, ids, "doc_id")
        .groupBy("doc_id")
        .agg(*aliased_columns(label="max(label)"))
        .join(_signatures(texts), "doc_id")
        .filter(f"size <= {sample_limits.text_bytes // 10}")
    )
    return texts, scratch.materialize(_deduplicate_by_band(labelled_df))


def _signatures(texts: DataFrame) -> DataFrame:
    """Compute `size`, `digest` and `bands` per `doc_id`, to be shuffled instead of the text."""
    signature = struct_of(size="octet_length(text)", digest="digest", bands="bands")
    return (
        with_computed_columns(texts, _compute_band_hashes, "bands array<bigint>")
        .select("doc_id", *aliased_columns(signature=signature))
        .groupBy("doc_id")
        .agg(*aliased_columns(longest="max(signature)"))
        .select("doc_id", "longest.*")
    )


def _compute_band_hashes(texts: pa.StringArray) -> tuple[pa.ListArray]:
    """Hash each MinHash LSH band of each text. Near duplicates are likely to share a band hash."""
    signatures = compute_minhash_signatures(
        *hash_ngrams(texts, 5), _BANDS * _BAND_ROWS
    ).T
    bands = np.zeros((len(texts), _BANDS), np.uint64)
    for row in range(_BAND_ROWS):
        bands = splitmix64(bands + signatures[:, row::_BAND_ROWS])
    return (matrix_to_list_array(bands.view(np.int64)),)


def _deduplicate_by_band(known: DataFrame) -> DataFrame:
    """Keep the documents with the lowest `doc_id` in all of their LSH buckets, per label.

    Otherwise, a heavily duplicated text would teach a model that all its words predict the label.
    """
    return (
        known.selectExpr("*", "posexplode(bands) AS (place, band)")
        .groupBy("label", "place", "band")
        .agg(
            *aliased_columns(
                doc_id="min(doc_id)",
                size="min_by(size, doc_id)",
                digest="min_by(digest, doc_id)",
            )
        )
        .groupBy("doc_id", "label", "size", "digest")
        .agg(*aliased_columns(first_in="count(*)"))
        .filter(f"first_in = {_BANDS}")
        .drop("first_in")
    )


def _draw_sample(
    known: DataFrame, sample_limits: SampleLimits, balanced: bool
) -> DataFrame:
    """Return the `doc_id`, `digest` and `label` of as many documents as fit in `sample_limits`."""
    sort_key = "CAST(shiftrightunsigned(xxhash64(doc_id), 11) AS double)"
    if balanced:
        label_counts_df = known.groupBy("label").agg(*aliased_columns(peers="count(*)"))
        known = lookup(known, label_counts_df, "label", ["peers"])
        sort_key = f"{sort_key} * peers"
    return (
        known.withColumn("draw", expr(sort_key))
        .orderBy("draw", "doc_id")
        .limit(sample_limits.rows)
        .withColumn("so_far", expr("sum(size) OVER (ORDER BY draw, doc_id)"))
        .filter(f"so_far <= {sample_limits.text_bytes}")
        .select("doc_id", "digest", "label")
    )
