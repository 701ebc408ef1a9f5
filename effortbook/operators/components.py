"""Connected components by iterative graph contraction.

Spark shuffles the edges by node, and each task finds the local components of its own edges. Local
components from different tasks that share a node form the edges of a smaller graph, which is
contracted in turn. Labels are chosen in hash order, so even a long chain shrinks by a constant factor
(Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018). The
hash seed changes every two iterations: the second collapses the stars formed by the first.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.functions.sql import aliased_columns
from effortbook.operators.joins import lookup
from effortbook.storage.scratch import Scratch

# Number of edges that a task holds in memory and merges at a time.
EDGES_PER_CHUNK = 2_000_000

# Splitting fewer edges than this into slices would only add iterations.
_EDGES_PER_SLICE = 512


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each `node` of the undirected edges (`a`, `b`) to its `component`, a member node's ID."""
    scratch, levels = Scratch(edges.sparkSession), []
    for iteration in count():
        seed = iteration // 2
        edges, edge_metrics = scratch.materialize_observing(edges, edges="count(*)")
        local_labels = scratch.materialize(
            _find_local_components(edges, seed, edge_metrics["edges"], edges_per_chunk)
        )
        assignments = local_labels.groupBy("node").agg(
            *aliased_columns(
                component=f"min_by(label, xxhash64(label, {seed}))",
                is_shared="min(label) != max(label)",
            )
        )
        level, level_metrics = scratch.materialize_observing(
            assignments, any_shared="any(is_shared)"
        )
        levels.append(level.drop("is_shared"))
        if not level_metrics["any_shared"]:
            break
        edges = (
            lookup(
                local_labels, level.filter("is_shared"), "node", ["component"], "inner"
            )
            .filter("label != component")
            .selectExpr("label AS a", "component AS b")
            .distinct()
        )

    components = levels.pop()
    for level in reversed(levels):
        merged = lookup(
            level, components, {"component": "node"}, ["component AS merged_into"]
        )
        components = merged.selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return components


def _find_local_components(
    edges: DataFrame, seed: int, num_edges: int, edges_per_chunk: int
) -> DataFrame:
    """Return each `node` with its local component `label`, once per edge chunk that contains it.

    Uses one partition per core, or more if the edges fill more chunks. A node's edges are kept
    adjacent but salted into slices, so a high-degree node is spread over several partitions.
    """
    num_partitions = max(
        1 + 2 * num_edges // edges_per_chunk,
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    num_slices = min(num_partitions, 1 + num_edges // _EDGES_PER_SLICE)
    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
        .selectExpr(
            "a", "b", f"xxhash64(a, {seed}) AS a_rank", f"xxhash64(b, {seed}) AS b_rank"
        )
        .repartitionByRange(
            num_partitions, "a_rank", expr(f"pmod(b_rank, {num_slices})")
        )
        .sortWithinPartitions("a_rank")
        .mapInArrow(_make_chunk_merger(edges_per_chunk), "node bigint, label bigint")
    )


def _make_chunk_merger(edges_per_chunk: int) -> Callable:
    """Build the `mapInArrow` function as a closure, so executors need not import this package."""

    def label_nodes(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, a_rank, b_rank = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        nodes, first_indices, endpoint_indices = np.unique(
            np.concatenate([a, b]), return_index=True, return_inverse=True
        )
        rank_order = np.argsort(
            np.concatenate([a_rank, b_rank])[first_indices], kind="stable"
        )
        nodes, (left, right) = nodes[rank_order], np.argsort(rank_order)[
            endpoint_indices
        ].reshape(2, -1)
        parent = np.arange(len(nodes))
        while (unmerged := left != right).any():
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            left, right = parent[left], parent[right]
        return pa.RecordBatch.from_pydict({"node": nodes, "label": nodes[parent]})

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_per_chunk:
                yield label_nodes(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield label_nodes(chunk)

    return label_partition
