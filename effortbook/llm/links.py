"""Aggregation of similarity links into counts and clusters, without materializing the pairs.

A task that compares two blocks can find a number of links quadratic in the block size. It emits one
row per item instead, with the number of rows linked to it and the minimum node connected to it.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from effortbook.functions.sql import aliased_columns
from effortbook.operators.components import connected_components
from effortbook.operators.joins import lookup
from effortbook.storage.scratch import Scratch

LINK_COUNTS_SCHEMA = "node bigint, links bigint, peer bigint"


class LinkAccumulator:
    """Tracks link counts and connected components (union-find) for the `nodes` of one task.

    Each node represents `copies` duplicate rows.
    """

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self._nodes, self._copies = nodes, copies
        self._links = np.zeros(len(nodes), np.int64)
        self._leader = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between indices into `nodes`. Pass each link only once across all calls."""
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        parent = self._leader
        while (needs_union := parent[left] != parent[right]).any():
            left = parent[left[needs_union]]
            right = parent[right[needs_union]]
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
        self._leader = parent

    def table(self) -> pa.Table:
        """Return one `LINK_COUNTS_SCHEMA` row per node with at least one link."""
        min_nodes = self._nodes.copy()
        np.minimum.at(min_nodes, self._leader, self._nodes)
        has_links = self._links > 0
        columns = {
            "node": self._nodes,
            "links": self._links,
            "peer": min_nodes[self._leader],
        }
        return pa.table({name: values[has_links] for name, values in columns.items()})


def resolve_linked_classes(
    items: DataFrame, link_counts: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return `digest`, `n_links` and the cluster `leader` for each item with links or duplicates.

    An item (`node`, `digest`, `copies`, `first`) represents a set of duplicate rows, where `first`
    is their minimum key. The leader is the minimum `first` in the item's connected component.
    """
    link_counts = scratch.materialize(link_counts)
    edges = link_counts.filter("node != peer").selectExpr("node AS a", "peer AS b")
    node_stats = (
        link_counts.unionByName(connected_components(edges), allowMissingColumns=True)
        .groupBy("node")
        .agg(*aliased_columns(links="sum(links)", component="max(component)"))
    )
    members = scratch.materialize(
        items.join(node_stats, "node", "left")
        .filter("links > 0 OR copies > 1")
        .selectExpr(
            "digest",
            "first",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    leaders = members.groupBy("component").agg(*aliased_columns(leader="min(first)"))
    return lookup(members, leaders, "component", ["leader"]).select(
        "digest", "n_links", "leader"
    )
