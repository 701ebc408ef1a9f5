"""BM25 ranking of all documents for each query item, using dense matrix multiplication.

Scores are integers, so they do not depend on summation order or partitioning. Let N be the number
of documents with at least one term and L the total term count. For a document of n terms, each
distinct query term with term frequency tf and document frequency df contributes the product of

    weight = floor(1000 ln((2 N + 2) / (2 df + 1)))
    impact = 10^9 tf div (1000 tf + k (100 - b + b n N div L))

where k is BM25's k1 in tenths and b is its length normalization in percent.

Items are processed in blocks of bounded size. For each block, one pass over the texts materializes
each document's frequencies for the block's terms. A second pass over those frequencies multiplies
tiles of item weights by tiles of document impacts, and each task emits only its top hits per item.
Texts and postings are never shuffled, so frequent terms and duplicate documents cause no skew.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from effortbook.functions.sql import aliased_columns
from effortbook.llm.arrays import (
    to_list_array,
    flat,
    counts_to_offsets,
    owners,
    concat_ranges,
)
from effortbook.llm.columns import CLEAN_TEXT_EXPR
from effortbook.llm.terms import split_terms
from effortbook.llm.workers import with_computed_columns
from effortbook.operators.frames import create_literal_df, union_by_name
from effortbook.operators.latest import top_n_per_key
from effortbook.storage.scratch import Scratch, materialize

SEPARATORS = "".join(chr(byte) for byte in range(128) if not chr(byte).isalnum())

_HITS_SCHEMA = "item_id bigint, doc_id bigint, score bigint"

# Impacts are below _IMPACT_SCALE, and doubles represent integers exactly up to _EXACT_IN_DOUBLES.
_IMPACT_SCALE, _EXACT_IN_DOUBLES = 10**6, 2**53


@dataclass(frozen=True)
class Bm25Params:
    """BM25 term frequency saturation (k1) and document length normalization (b)."""

    k1_tenths: int = 8
    b_percent: int = 90


@dataclass(frozen=True)
class TilingConfig:
    """Bytes of item text per broadcast, and tile dimensions. These settings do not affect scores."""

    block_bytes: int = 1 << 22
    items: int = 64
    terms: int = 2_048
    documents: int = 512


def search(
    docs: DataFrame,
    items: DataFrame,
    top: int = 10,
    scoring: Bm25Params = Bm25Params(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the `top` documents (doc_id, text) per item (item_id, text), with `rank` and `score`.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Only
    positive scores are ranked, and ties are broken by ascending `doc_id`.

    Texts are never truncated. A null or empty text has no terms and matches nothing, and empty
    input returns no rows. Every row of `docs` counts as a document, including duplicates; a row
    with a null id contributes to corpus statistics but is not ranked. Rows of `items` with the same
    id, including null, are merged into one item with all their terms. Other columns are ignored.
    """
    hits = [create_literal_df(docs.sparkSession, [], _HITS_SCHEMA)]
    for block in _iter_item_blocks(items, tiling.block_bytes):
        hits.append(_search_block(docs, block, top, scoring, tiling))
    ranked = top_n_per_key(
        union_by_name(hits), ["item_id"], "score DESC, doc_id", top, position="rank"
    )
    return ranked.select("item_id", "rank", "doc_id", "score")


@dataclass(frozen=True)
class ItemBlock:
    """Query items and their vocabulary. Item `i` has the term ids `terms[offsets[i]:offsets[i + 1]]`."""

    ids: pa.Int64Array
    vocabulary: pa.BinaryArray
    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts_by_id: dict[int | None, list[str]]) -> "ItemBlock":
        """Build a block from a mapping of item id to one or more texts."""
        texts = pa.array(map(" ".join, texts_by_id.values()), pa.string())
        vocabulary = _terms(texts)[0].unique()
        _, terms, _ = _count_terms(vocabulary, texts)
        ids = pa.array(list(texts_by_id), pa.int64())
        return cls(ids, vocabulary, flat(terms), terms.offsets.to_numpy())


@dataclass(frozen=True)
class TileScorer:
    """Scores a partition's documents against a block of items, using corpus-wide statistics."""

    block: ItemBlock
    weights: np.ndarray
    n_documents: int
    n_terms: int
    top: int
    scoring: Bm25Params
    tiling: TilingConfig

    def best_hits(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Return the `top` hits per item among the documents whose term counts are in `batches`."""
        size = self.tiling.items
        tile_starts = range(0, len(self.block.ids), size)
        tiles = [
            ItemTile(self.block, first, size, self.weights, self.top)
            for first in tile_starts
        ]
        # Limit the terms per tile so that partial sums are exact in doubles, in any summation order.
        max_exact_terms = _EXACT_IN_DOUBLES // (
            _IMPACT_SCALE * (int(self.weights.max(initial=0)) + 1)
        )
        for batch in batches:
            for start in range(0, batch.num_rows, self.tiling.documents):
                postings = self._postings(batch.slice(start, self.tiling.documents))
                for tile in tiles:
                    tile.offer(postings, min(self.tiling.terms, max_exact_terms))
        return (tile.hits() for tile in tiles)

    def _postings(self, batch: pa.RecordBatch) -> "Postings":
        b = self.scoring.b_percent
        # Use Python integers because the product below can overflow int64 on a large corpus.
        lengths = batch["length"].to_numpy().astype(object)
        norms = (100 - b + b * lengths * self.n_documents // self.n_terms).astype(
            np.int64
        )
        terms = flat(batch["terms"])
        counts = flat(batch["counts"]).astype(np.int64)
        doc_indices = owners(
            counts_to_offsets(pc.list_value_length(batch["terms"]).to_numpy())
        )
        saturation = 1000 * counts + self.scoring.k1_tenths * norms[doc_indices]
        impacts = 1000 * _IMPACT_SCALE * counts // saturation
        order = np.argsort(terms)
        return Postings(
            batch["doc_id"].to_numpy(), terms[order], doc_indices[order], impacts[order]
        )


@dataclass(frozen=True)
class Postings:
    """Impacts for a tile of documents, sorted by term. `places` holds indices into `doc_ids`."""

    doc_ids: np.ndarray
    terms: np.ndarray
    places: np.ndarray
    impacts: np.ndarray

    def dense(self, term_ids: np.ndarray) -> np.ndarray:
        """Return a dense impact matrix with one row per requested term and one column per document."""
        starts = np.searchsorted(self.terms, term_ids)
        counts = np.searchsorted(self.terms, term_ids, "right") - starts
        indices = concat_ranges(starts, counts)
        matrix = np.zeros((len(term_ids), len(self.doc_ids)))
        matrix[owners(counts_to_offsets(counts)), self.places[indices]] = self.impacts[
            indices
        ]
        return matrix


class ItemTile:
    """A slice of items, restricted to their own terms, with the running top-k documents for each."""

    def __init__(
        self, block: ItemBlock, first: int, size: int, weights: np.ndarray, top: int
    ):
        offsets = block.offsets[first : first + size + 1]
        self._ids = block.ids[first : first + size]
        self._rows = owners(offsets)
        self._terms, self._columns = np.unique_inverse(
            block.terms[offsets[0] : offsets[-1]]
        )
        self._weights = weights[self._terms]
        # Sorted by descending score. A score of 0 marks an empty slot.
        self._scores = np.zeros((len(self._ids), top), np.int64)
        self._doc_ids = np.zeros_like(self._scores)

    def offer(self, postings: Postings, chunk_size: int) -> None:
        """Score a tile of documents, `chunk_size` terms at a time, and update the top-k hits."""
        scores = np.zeros((len(self._ids), len(postings.doc_ids)), np.int64)
        for start in range(0, len(self._terms), chunk_size):
            terms = self._terms[start : start + chunk_size]
            in_chunk = (self._columns >= start) & (self._columns < start + chunk_size)
            columns = self._columns[in_chunk]
            weights = np.zeros((len(self._ids), len(terms)))
            weights[self._rows[in_chunk], columns - start] = self._weights[columns]
            scores += (weights @ postings.dense(terms)).astype(np.int64)
        self._keep_best(scores, postings.doc_ids)

    def hits(self) -> pa.RecordBatch:
        """Return the current top-k hits for each item."""
        rows, slots = np.nonzero(self._scores)
        columns = [
            self._ids.take(rows),
            self._doc_ids[rows, slots],
            self._scores[rows, slots],
        ]
        return pa.record_batch(columns, names=["item_id", "doc_id", "score"])

    def _keep_best(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        """Merge new scores into the top k, breaking ties at the cutoff by document id."""
        top = self._scores.shape[1]
        doc_ids = np.hstack([self._doc_ids, np.broadcast_to(doc_ids, scores.shape)])
        scores = np.hstack([self._scores, scores])
        is_candidate = scores >= np.partition(scores, -top)[:, [-top]]
        offsets = counts_to_offsets(is_candidate.sum(axis=1))
        scores = scores[is_candidate]
        doc_ids = doc_ids[is_candidate]
        top_indices = np.lexsort((doc_ids, -scores, owners(offsets)))[
            offsets[:-1, None] + np.arange(top)
        ]
        self._scores, self._doc_ids = scores[top_indices], doc_ids[top_indices]


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[ItemBlock]:
    """Yield items in blocks. A block exceeds `block_bytes` by at most its last item."""
    rows = items.selectExpr(
        "CAST(item_id AS bigint) AS item_id", f"{CLEAN_TEXT_EXPR} AS text"
    ).distinct()
    texts_by_id, size = {}, 0
    for item_id, text in rows.orderBy("item_id").toLocalIterator():
        if size >= block_bytes and item_id not in texts_by_id:
            yield ItemBlock.of(texts_by_id)
            texts_by_id, size = {}, 0
        texts_by_id.setdefault(item_id, []).append(text)
        size += len(text.encode()) + 64
    if texts_by_id:
        yield ItemBlock.of(texts_by_id)


def _search_block(
    docs: DataFrame,
    block: ItemBlock,
    top: int,
    scoring: Bm25Params,
    tiling: TilingConfig,
) -> DataFrame:
    """Return each partition's top hits for a block of items, materialized in scratch storage."""
    term_counts = with_computed_columns(
        docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text"),
        partial(_count_terms, block.vocabulary),
        "length bigint, terms array<int>, counts array<int>",
    )
    with Scratch(docs.sparkSession) as scratch:
        term_counts, corpus_stats = scratch.materialize_observing(
            term_counts.drop("text"),
            documents="count_if(length > 0)",
            terms="sum(length)",
        )
        weights = _weights(
            term_counts, len(block.vocabulary), corpus_stats["documents"]
        )
        scorer = docs.sparkSession.sparkContext.broadcast(
            TileScorer(
                block,
                weights,
                corpus_stats["documents"],
                corpus_stats["terms"],
                top,
                scoring,
                tiling,
            )
        )
        matched_df = term_counts.filter("doc_id IS NOT NULL AND size(terms) > 0")
        hits = materialize(
            matched_df.mapInArrow(
                lambda batches: scorer.value.best_hits(batches), _HITS_SCHEMA
            )
        )
    scorer.destroy()
    return hits


def _weights(
    term_counts: DataFrame, vocabulary_size: int, n_documents: int
) -> np.ndarray:
    """Return the IDF weight of each term in a block, or 0 if it appears in no document."""
    doc_frequencies = (
        term_counts.select(*aliased_columns(term="explode(terms)"))
        .groupBy("term")
        .count()
    )
    weights = np.zeros(vocabulary_size, np.int64)
    for term, count in doc_frequencies.collect():
        weights[term] = math.floor(
            1000 * math.log((2 * n_documents + 2) / (2 * count + 1))
        )
    return weights


def _terms(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    return split_terms(pc.ascii_lower(texts), SEPARATORS)


def _count_terms(
    vocabulary: pa.BinaryArray, texts: pa.StringArray
) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
    """Return each text's total term count, matching vocabulary term ids and their frequencies."""
    terms, offsets = _terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    packed_keys, counts = np.unique(
        (owners(offsets) << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    list_offsets = np.searchsorted(packed_keys >> 32, np.arange(len(texts) + 1))
    matched_ids, counts = (
        to_list_array(values.astype(np.int32), list_offsets)
        for values in (packed_keys, counts)
    )
    return np.diff(offsets), matched_ids, counts
