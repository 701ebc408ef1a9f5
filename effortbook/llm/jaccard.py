"""Jaccard similarity self-join of documents on word n-grams, using MinHash LSH banding.

1. A single pass computes each text's digest and band hashes. Exact duplicates collapse to one item.
2. Items are shuffled by band hash. The leader of a bucket with multiple items is its minimum node.
   Buckets with the same leader form a group, so near-duplicates are paired a few times rather than
   once per band.
3. Full n-gram sets are built only for items in a group. Large groups are split into blocks, and
   each block pair (tile) is a separate task.
4. Each candidate pair is verified exactly in the group that contains its first matching band.

Bucket sizes are not capped and pairs are never materialized. Links within a dense cluster of
near-duplicates are counted using a similarity bound, without pairwise comparison (see `crowds`).
The cost is quadratic only for texts that share a bucket but are less similar than that; these
comparisons run as matrix multiplications distributed across tasks.

Deduplication needs only cluster membership. In that mode, each block is first compared with itself
and with the group leader. Items that this connects to the leader need no further comparison with
each other, so the cost of a dense cluster is linear in its size.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, monotonically_increasing_id

from effortbook.functions.numbers import total
from effortbook.functions.sql import aliased_columns, struct_of
from effortbook.llm import arrays
from effortbook.llm.columns import unique_column_name
from effortbook.llm.crowds import find_dense_clusters, with_dense_clusters
from effortbook.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkAccumulator,
    resolve_linked_classes,
)
from effortbook.llm.words import compute_minhash_signatures, hash_ngrams
from effortbook.llm.workers import with_computed_columns
from effortbook.operators.frames import repartition_for_fanout
from effortbook.operators.joins import attach, lookup
from effortbook.storage.scratch import Scratch, materialize

# Distinguishes rows even when ids are null or duplicated, and sorts by id with nulls last.
_ROW_KEY_EXPR = struct_of(
    unnamed="doc_id IS NULL", doc_id="doc_id", text_hash="xxhash64(text)"
)

# Broadcast up to this many row keys (tens of megabytes) to avoid shuffling the texts.
_BROADCAST_ROWS = 500_000

_BLOCK_NGRAMS = 500_000
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for linking texts whose n-gram sets have a Jaccard similarity >= `threshold`.

    `words` is the n-gram length. A pair exactly at the threshold is found with probability
    `recall`, and more similar pairs with higher probability. A signature has at most `max_hashes`
    values, and a block holds about `block_rows` texts.
    """

    words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_rows: int = 512

    def banding(self) -> tuple[int, int]:
        """Return the (bands, rows per band) that meet the recall with the fewest false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be in (0, 1] and the recall in (0, 1)."
            )
        for rows in range(self.max_hashes, 0, -1):
            match_prob = self.threshold**rows
            if (1 - match_prob) ** (self.max_hashes // rows) <= 1 - self.recall:
                return (
                    1
                    if match_prob == 1
                    else ceil(log(1 - self.recall) / log1p(-match_prob))
                ), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}."
        )


def find_similar_documents(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `class_id`, `n_links` and `kept` for each row.

    `n_links` counts the other rows that meet the similarity threshold, `class_id` is the minimum id
    in the connected component, and `kept` flags the row with that id.

    Texts are lowercased and split on ASCII whitespace. A text shorter than the n-gram length is a
    single n-gram, so null, empty and blank texts are duplicates of each other. Duplicate rows are
    linked and get identical results. Null ids sort last, so `class_id` is null only if every id in
    the cluster is null. Other columns are ignored, and empty input returns no rows.
    """
    return _compute_duplicate_classes(docs, join, every_link=True).selectExpr(
        "row.doc_id", "leader.doc_id AS class_id", "n_links", "row = leader AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep exactly one unmodified row per `find_similar_documents` cluster: the one with the lowest id."""
    duplicate_keys, metrics = Scratch(docs.sparkSession).materialize_observing(
        _compute_duplicate_classes(docs, join, every_link=False)
        .filter("n_links > 0")
        .groupBy("row")
        .agg(*aliased_columns(leads="any(row = leader)", times="count(*)"))
        .filter("times > 1 OR NOT leads"),
        count="count(*)",
    )
    key_column = unique_column_name(docs)
    keyed_df = docs.withColumn(key_column, expr(_ROW_KEY_EXPR))
    keys = _broadcast_if_small(
        duplicate_keys.withColumnRenamed("row", key_column), metrics["count"]
    )
    deduped_leaders = keyed_df.join(
        keys.filter("leads"), key_column, "left_semi"
    ).dropDuplicates([key_column])
    return (
        keyed_df.join(keys, key_column, "left_anti")
        .union(deduped_leaders)
        .drop(key_column)
    )


def _compute_duplicate_classes(
    docs: DataFrame, join: JaccardJoin, every_link: bool
) -> DataFrame:
    """Return each row's key (`row`), its `n_links`, and the key of its cluster's `leader`.

    If `every_link` is false, `n_links` only indicates whether the row has any links.
    """
    texts = docs.selectExpr(f"{_ROW_KEY_EXPR} AS row", "text")
    sketch_fn = partial(_compute_minhash_sketches, join.words, *join.banding())
    with Scratch(docs.sparkSession) as scratch:
        sketches = scratch.materialize(
            with_computed_columns(
                texts, sketch_fn, "digest binary, size bigint, bands array<bigint>"
            ).drop("text")
        )
        items = scratch.materialize(
            sketches.groupBy("digest", "size", "bands")
            .agg(*aliased_columns(first="min(row)", copies="count(*)"))
            .withColumn("node", monotonically_increasing_id())
        )
        members, metrics = scratch.materialize_observing(
            _group_members(items), count="count(*)"
        )
        candidate_keys = _broadcast_if_small(members.select("row"), metrics["count"])
        sets = with_computed_columns(
            texts.join(candidate_keys, "row", "left_semi").distinct(),
            partial(_build_ngram_sets, join.words),
            "ngrams array<bigint>",
        ).drop("text")
        find_links = _find_all_links if every_link else _find_spanning_links
        link_counts = find_links(members, scratch.materialize(sets), join, scratch)
        clusters = resolve_linked_classes(items, link_counts, scratch)
        return materialize(
            lookup(sketches, clusters, "digest", ["leader", "n_links"]).selectExpr(
                "row",
                "coalesce(leader, row) AS leader",
                "coalesce(n_links, 0) AS n_links",
            )
        )


def _group_members(items: DataFrame) -> DataFrame:
    """Return one row per item and `group` in which it shares a bucket, with those `group_bands`."""
    item_buckets = items.selectExpr("node", "posexplode(bands) AS (band, bucket)")
    shared_buckets = (
        item_buckets.groupBy("bucket")
        .agg(*aliased_columns(group="min(node)", items="count(*)"))
        .filter("items > 1")
    )
    return (
        lookup(item_buckets, shared_buckets, "bucket", ["group"], "inner")
        .groupBy("group", "node")
        .agg(*aliased_columns(group_bands="collect_list(band)"))
        .join(items.drop("digest").withColumnRenamed("first", "row"), "node")
    )


def _assign_blocks(
    members: DataFrame, block_rows: int, settled: str = "false"
) -> DataFrame:
    """Assign each member a `block`, to be compared with the first `meet` blocks of its group.

    Members matching the `settled` predicate go in the last blocks and need not be compared with
    each other.
    """

    def block_count_expr(condition: str) -> str:
        rows = f"count_if({condition})"
        ngrams = total("size", where=condition)
        return f"least({rows}, ceil(greatest({rows} / {block_rows}, {ngrams} / {_BLOCK_NGRAMS})))"

    count_exprs = {
        "open": block_count_expr(f"NOT ({settled})"),
        "closed": block_count_expr(settled),
    }
    block_counts = members.groupBy("group").agg(*aliased_columns(**count_exprs))
    return lookup(members, block_counts, "group", list(count_exprs), "inner").select(
        *members.columns,
        *aliased_columns(
            block=f"IF({settled}, open + pmod(hash(node), closed), pmod(hash(node), open))",
            meet=f"IF({settled}, open, open + closed)",
        ),
    )


def _block_pairs(blocked: DataFrame) -> DataFrame:
    """Explode each member into one row per `other` block it must be compared with."""
    return blocked.filter("meet > 0").withColumn(
        "other", expr("explode(sequence(0, meet - 1))")
    )


def _find_all_links(
    members: DataFrame, sets: DataFrame, join: JaccardJoin, scratch: Scratch
) -> DataFrame:
    """Count every link exactly once, combining dense cluster links with those found in tiles."""
    dense_clusters = scratch.materialize(
        find_dense_clusters(members, sets, join.threshold, join.block_rows, scratch)
    )
    blocked = _assign_blocks(
        with_dense_clusters(members, dense_clusters),
        join.block_rows,
        settled="in_main_crowd",
    )
    return dense_clusters.union(
        _compare(_block_pairs(blocked), sets, join.threshold, crowd="crowd")
    )


def _find_spanning_links(
    members: DataFrame, sets: DataFrame, join: JaccardJoin, scratch: Scratch
) -> DataFrame:
    """Find enough links to connect every cluster. A link may be counted in multiple groups."""
    members = members.withColumn("group_bands", expr("sequence(0, size(bands) - 1)"))
    blocked = scratch.materialize(_assign_blocks(members, join.block_rows))
    with_leader = blocked.withColumn(
        "block", expr("explode(IF(node = group, sequence(0, meet - 1), array(block)))")
    )
    intra_block_links = scratch.materialize(
        _compare(with_leader.withColumn("other", col("block")), sets, join.threshold)
    )
    multi_block_df = blocked.filter("meet > 1").select(*members.columns)
    edges = intra_block_links.select("node", "peer").distinct()
    multi_block_df = attach(
        multi_block_df, edges, {"node": "node", "group": "peer"}, ["peer"]
    )
    remaining_pairs = _block_pairs(
        _assign_blocks(multi_block_df, join.block_rows, settled="peer IS NOT NULL")
    )
    return intra_block_links.union(_compare(remaining_pairs, sets, join.threshold))


def _compare(
    placed: DataFrame, sets: DataFrame, threshold: float, crowd: str = "node"
) -> DataFrame:
    """Compare members within each (`block`, `other`) tile and return their link counts.

    Pairs with the same value in the column named by `crowd` are skipped.
    """
    tiles = placed.selectExpr(
        "concat_ws(' ', group, least(block, other), greatest(block, other)) AS tile",
        "block <= other AS is_left",
        "block >= other AS is_right",
        f"{crowd} AS crowd",
        "row",
        "node",
        "copies",
        "bands",
        "group_bands",
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _verify_candidates(tile, threshold)

    with_ngrams = lookup(tiles, sets, "row", ["ngrams"], "inner").drop("row")
    return (
        repartition_for_fanout(with_ngrams, "tile")
        .groupBy("tile")
        .applyInArrow(verify_tile, LINK_COUNTS_SCHEMA)
    )


def _broadcast_if_small(keys: DataFrame, count: int) -> DataFrame:
    return broadcast(keys) if count <= _BROADCAST_ROWS else keys


def _compute_minhash_sketches(
    length: int, bands: int, rows: int, texts: pa.StringArray
) -> tuple:
    """Return each text's 128-bit n-gram digest, n-gram count and band hashes."""
    ngrams, offsets = hash_ngrams(texts, length)
    digest_halves = [
        arrays.sums(values, offsets) for values in (ngrams, arrays.splitmix64(ngrams))
    ]
    digests = np.column_stack(digest_halves).view(np.uint8).ravel()

    signatures = compute_minhash_signatures(ngrams, offsets, bands * rows)
    band_hashes = arrays.splitmix64(np.arange(1, bands + 1, dtype=np.uint64))[:, None]
    for minhashes in signatures.reshape(rows, bands, len(texts)):
        band_hashes = arrays.splitmix64(band_hashes + minhashes)
    return (
        arrays.from_bytes(digests, 16 * np.arange(len(texts) + 1), pa.binary()),
        np.diff(offsets),
        arrays.matrix_to_list_array(band_hashes.T.view(np.int64)),
    )


def _build_ngram_sets(length: int, texts: pa.StringArray) -> tuple[pa.ListArray]:
    ngrams, offsets = hash_ngrams(texts, length)
    for start, end in zip(offsets, offsets[1:]):
        ngrams[start:end].sort()
    is_first = arrays.run_start_mask(ngrams)
    is_first[offsets[:-1]] = True
    return (
        arrays.to_list_array(
            ngrams[is_first].view(np.int64), arrays.counts_to_offsets(is_first)[offsets]
        ),
    )


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Check the exact similarity of this tile's candidate pairs and return their link counts."""
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    bands = arrays.flat(tile["bands"]).reshape(len(tile), -1)
    in_group = np.zeros(bands.shape, bool)
    in_group[
        pc.list_parent_indices(tile["group_bands"]), arrays.flat(tile["group_bands"])
    ] = True

    band_matches = bands[left, None] == bands[None, right]
    is_candidate = (
        band_matches.any(axis=2) & in_group[left[:, None], band_matches.argmax(axis=2)]
    )
    cluster_ids = tile["crowd"].to_numpy()
    is_candidate &= cluster_ids[left, None] != cluster_ids[None, right]
    if np.array_equal(left, right):
        is_candidate = np.triu(is_candidate, 1)

    sizes = pc.list_value_length(tile["ngrams"]).to_numpy()
    intersections = _count_intersections(
        arrays.flat(tile["ngrams"]), sizes, left, right
    )
    similarity = intersections / (
        sizes[left, None] + sizes[None, right] - intersections
    )
    rows, columns = np.nonzero(is_candidate & (similarity >= threshold))
    accumulator = LinkAccumulator(tile["node"].to_numpy(), tile["copies"].to_numpy())
    accumulator.add(left[rows], right[columns])
    return accumulator.table()


def _count_intersections(
    ngrams: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the n-grams each set in `left` shares with each set in `right`, other than itself."""
    order = np.argsort(ngrams)
    is_run_start = arrays.run_start_mask(ngrams[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    rows = arrays.owners(arrays.counts_to_offsets(sizes))[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1

    intersections = np.zeros((len(left), len(right)))
    chunk_size = max(1, _MATRIX_CELLS // len(sizes))
    n_shared = int(is_run_start[is_shared].sum())
    for chunk_start in range(0, n_shared, chunk_size):
        start, end = np.searchsorted(columns, [chunk_start, chunk_start + chunk_size])
        incidence = np.zeros(
            (len(sizes), min(chunk_size, n_shared - chunk_start)), np.float32
        )
        incidence[rows[start:end], columns[start:end] - chunk_start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections
