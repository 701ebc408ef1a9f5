"""Tests for the graph operators, using breadth-first search as the reference implementation."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest

from effortbook.operators.components import connected_components
from effortbook.operators.reachability import (
    compute_basins_and_paths,
    summarize_upstream,
)
from effortbook.operators.trees import roll_up_tree
from tests.comparison import collect_sorted_rows


def make_df(spark, rows, *columns):
    return spark.createDataFrame(
        pa.table([list(values) for values in zip(*rows)], names=list(columns))
    )


def build_adjacency(edges) -> dict:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def shortest_distances(adjacency: dict, start: int) -> dict[int, int]:
    """Return the shortest path length to each node reachable from `start` in one or more hops."""
    distances, frontier, distance = {}, {start}, 0
    while frontier:
        distance += 1
        frontier = {
            neighbor for node in frontier for neighbor in adjacency.get(node, ())
        } - distances.keys()
        distances |= dict.fromkeys(frontier, distance)
    return distances


def test_roll_up_handles_trees_deep_chains_and_cycles(spark):
    rng = Random(11)
    parents = {
        node: rng.choice([None, *rng.sample(range(150), 9)]) for node in range(150)
    }
    parents |= dict(pairwise([*range(1000, 1070), None]))
    parents |= dict(pairwise([*range(2000, 2040), 2021]))
    parents |= dict(pairwise([*range(3016, 3000, -1), 3016])) | {4000: 4000, -1: 4000}
    values = {node: rng.randint(-5, 100) for node in parents}
    parent_adjacency = build_adjacency(
        (node, parent) for node, parent in parents.items() if parent is not None
    )
    ancestors = {node: shortest_distances(parent_adjacency, node) for node in parents}

    def build_expected_row(node):
        chain = {node: 0} | ancestors[node]
        root = next((member for member in chain if parents[member] is None), None)
        descendants = [
            other for other in parents if other != node and node in ancestors[other]
        ]
        total = values[node] + sum(values[other] for other in descendants)
        anchor = min(
            (member for member in chain if member in ancestors[member]), default=root
        )
        tree_position = root, chain.get(root), node in ancestors[node]
        return node, values[node], *tree_position, len(descendants), total, anchor

    nodes_df = make_df(
        spark,
        [(node, parents[node], values[node]) for node in parents],
        "id",
        "parent",
        "value",
    )
    assert collect_sorted_rows(roll_up_tree(nodes_df)) == [
        build_expected_row(node) for node in sorted(parents)
    ]


@pytest.mark.parametrize("random_edges", [90, 150, 400])
def test_upstream_summary_matches_bfs(spark, random_edges):
    rng = Random(13)
    edges = {tuple(rng.sample(range(110), 2)) for _ in range(random_edges)}
    edges |= {*pairwise(range(200, 220)), (219, 5), (300, 301), (301, 300), (301, 302)}
    edges |= {*pairwise([*range(400, 423), 411]), (7, 405), (7, 415), (500, 420)}
    predecessors = build_adjacency((node, source) for source, node in edges)

    def build_expected_row(node):
        upstream = shortest_distances(predecessors, node)
        origins = [
            (distance, source)
            for source, distance in upstream.items()
            if source not in predecessors
        ]
        distance, origin = min(origins, default=(None, None))
        upstream_count = len(upstream.keys() - {node})
        return (
            node,
            len(predecessors[node]),
            upstream_count,
            node in upstream,
            origin,
            distance,
        )

    summary_df = summarize_upstream(make_df(spark, edges, "source", "node"))
    assert collect_sorted_rows(summary_df) == [
        build_expected_row(node) for node in sorted(predecessors)
    ]


def test_upstream_summary_avoids_cross_join_at_hub_node(spark):
    """Cross joining the hub's predecessors and successors would produce ten billion rows."""
    edges_df = spark.range(1, 200_001).selectExpr(
        "IF(id % 2 = 0, id, 0) AS source", "IF(id % 2 = 0, 0, id) AS node"
    )
    summary_df = (
        summarize_upstream(edges_df).groupBy("upstream", "origin", "distance").count()
    )
    assert collect_sorted_rows(summary_df) == [
        (100_000, 2, 1, 1),
        (100_001, 2, 2, 100_000),
    ]


CHAIN_EDGES = list(pairwise(range(1000)))
HOURGLASS_EDGES = [
    edge
    for leaf in range(100, 1700)
    for edge in pairwise([-leaf, -1 - leaf % 40, 0, 1 + leaf % 40, leaf])
]


@pytest.mark.parametrize(
    "edges", [CHAIN_EDGES, HOURGLASS_EDGES], ids=["chain", "hourglass"]
)
def test_path_count_does_not_exceed_edge_count(spark, edges):
    _, paths_df = compute_basins_and_paths(make_df(spark, set(edges), "source", "node"))
    assert paths_df.count() <= len(set(edges))


def test_connected_components_across_tasks_and_chunks(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
        }
    )
    rng = Random(17)
    edges = [tuple(rng.sample(range(-200, 200), 2)) for _ in range(180)]
    edges += [
        *pairwise(range(1000, 1300)),
        *((2**62, leaf) for leaf in range(5000, 5200)),
    ]
    neighbors = build_adjacency([*edges, *((b, a) for a, b in edges)])

    node_labels = collect_sorted_rows(
        connected_components(make_df(spark, edges, "a", "b"), edges_per_chunk=60)
    )
    members = build_adjacency((component, node) for node, component in node_labels)
    assert len(node_labels) == len(neighbors)
    assert all(
        nodes == shortest_distances(neighbors, component).keys()
        for component, nodes in members.items()
    )
