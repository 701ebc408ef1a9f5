"""Upstream reachability for each node of a directed graph that may contain cycles.

A node with out-degree 1 reaches other nodes only through its successor. Following such edges ends
at a *head*: a node with zero or several outgoing edges, or the minimum node of a cycle. The nodes
that end at the same head form its *basin*. Basins are disjoint, and every node in a basin reaches
whatever its head reaches. A node's upstream count is therefore a sum of basin sizes, and only heads
need to be paired with their downstream nodes.

Chains, in-trees and simple cycles of n nodes thus need O(n) rows and about log2(n) iterations.
Beyond that, one row is needed for each pair of a branching node and a node that it reaches.
"""

from pyspark.sql import DataFrame

from effortbook.functions.numbers import total
from effortbook.functions.sql import null_to_false, aliased_columns, struct_of
from effortbook.operators.frames import union_by_name
from effortbook.operators.joins import attach, lookup, semi_join
from effortbook.operators.trees import roll_up_tree
from effortbook.storage.scratch import iterate_while, materialize


def summarize_upstream(edges: DataFrame) -> DataFrame:
    """Return one row per `node` with an incoming edge, given distinct edges (`source`, `node`).

    `direct` is the in-degree and `upstream` counts the other nodes that reach it. `in_cycle` is true
    if it reaches itself. `origin` is the nearest upstream node with no incoming edges, with ties
    going to the smallest, and `distance` is the number of edges from that origin.
    """
    nodes, paths = compute_basins_and_paths(edges)
    heads = nodes.groupBy("head").agg(
        *aliased_columns(size="count(*)", entry="min(IF(node = head, nearest, NULL))")
    )
    origin_via_head = struct_of(
        distance="entry.distance + distance", origin="entry.origin"
    )
    paths = lookup(paths, heads, {"source": "head"}, ["size", "entry"], "inner")
    upstream_stats = (
        lookup(paths, nodes, "node", ["head"], "inner")
        .groupBy("node")
        .agg(
            *aliased_columns(
                in_basins=total("size"),
                returns="any(source = head)",
                farther=f"min(IF(entry IS NULL, NULL, {origin_via_head}))",
            )
        )
    )
    joined = attach(
        nodes.filter("direct > 0"),
        upstream_stats,
        "node",
        ["in_basins", "returns", "farther"],
    )
    return joined.select(
        "node",
        "direct",
        *aliased_columns(
            # A node reachable from its own head is already counted in that head's basin.
            upstream="coalesce(in_basins, 0) + IF(returns, -1, descendants)",
            in_cycle=null_to_false("returns"),
            origin="least(nearest, farther).origin",
            distance="int(least(nearest, farther).distance)",
        ),
    )


def compute_basins_and_paths(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and the shortest `distance` from each head (`source`) to each downstream `node`.

    Each node has its `head`, plus its `descendants` and `nearest` origin within its basin.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr("stack(2, source, node, node, NULL) AS (node, next)")
    degrees = materialize(
        endpoints.groupBy("node").agg(
            *aliased_columns(
                direct="count_if(next IS NULL)",
                next="IF(count(next) = 1, max(next), NULL)",
            )
        )
    )
    basins = roll_up_tree(
        degrees.selectExpr("node AS id", "next AS parent", "0L AS value")
    )
    nodes = materialize(
        attach(
            degrees, basins, {"node": "id"}, ["anchor AS head", "descendants"], "inner"
        )
    )
    distances = _propagate_to_heads(nodes, edges)
    origins = distances.filter("source IS NULL").selectExpr("node", "best AS nearest")
    nodes = attach(nodes, origins, "node", ["nearest"])

    direct_paths = distances.filter("source IS NOT NULL").selectExpr(
        "source", "node", "best.distance"
    )
    branch_nodes = direct_paths.select("source").distinct()
    head_paths = _shortest_paths(
        semi_join(direct_paths, branch_nodes, {"node": "source"})
    )
    paths = union_by_name([direct_paths, _extend_paths(head_paths, direct_paths)])
    return nodes, paths.groupBy("source", "node").agg(
        *aliased_columns(distance="min(distance)")
    )


def _propagate_to_heads(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each `node`'s shortest distance (`best`) from every head with an edge into its basin.

    Rows with a null `source` hold the shortest distance from the origins in that basin. Uses pointer
    jumping: each iteration propagates known distances toward the head and doubles the jump length.
    """
    null_id = "bigint(NULL)"
    initial_state = union_by_name(
        [
            nodes.filter("node != head").selectExpr(
                "node", "next AS jump", "1L AS length"
            ),
            nodes.filter("direct = 0").selectExpr(
                "node",
                f"{null_id} AS source",
                f"{struct_of(distance='0L', origin='node')} AS best",
            ),
            semi_join(
                edges, nodes.filter("node = head"), {"source": "node"}
            ).selectExpr(
                "node", "source", f"{struct_of(distance='1L', origin=null_id)} AS best"
            ),
        ]
    )

    def propagate(state: DataFrame, _: int) -> DataFrame:
        pointers = state.filter("jump IS NOT NULL")
        pointer_cols = ["jump AS target", "length AS step"]
        joined = lookup(
            state, pointers, {"coalesce(jump, node)": "node"}, pointer_cols, "inner"
        )
        extended_best = struct_of(distance="best.distance + step", origin="best.origin")
        candidates = union_by_name(
            [
                state.filter("jump IS NULL"),
                joined.filter("jump IS NULL").select(
                    "source", *aliased_columns(node="target", best=extended_best)
                ),
            ]
        )
        next_pointer_cols = aliased_columns(jump="target", length="length + step")
        return union_by_name(
            [
                candidates.groupBy("node", "source").agg(
                    *aliased_columns(best="min(best)")
                ),
                joined.filter("jump IS NOT NULL").select("node", *next_pointer_cols),
            ]
        )

    return iterate_while(
        materialize(initial_state), propagate, go_on="jump IS NOT NULL"
    )


def _shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths from weighted edges, including paths from a node to itself.

    Uses path doubling: a shortest path with more hops than any known path is a known path with the
    maximum hop count followed by another path.
    """

    def double_paths(paths: DataFrame, iteration: int) -> DataFrame:
        extended = _extend_paths(
            paths.filter(f"hops = {1 << iteration}"), paths, ("distance", "hops")
        )
        return (
            union_by_name([paths, extended])
            .groupBy("source", "node")
            .agg(*aliased_columns(best="min(struct(distance, hops))"))
            .selectExpr(
                "source",
                "node",
                "best.*",
                f"best.hops = {2 << iteration} AS is_longest",
            )
        )

    return iterate_while(
        materialize(edges.selectExpr("*", "1L AS hops")),
        double_paths,
        go_on="is_longest",
    )


def _extend_paths(
    paths: DataFrame, suffixes: DataFrame, sums: tuple = ("distance",)
) -> DataFrame:
    suffix_cols = [f"struct(node, {', '.join(sums)}) AS rest"]
    return lookup(paths, suffixes, {"node": "source"}, suffix_cols, "inner").selectExpr(
        "source", "rest.node", *(f"{name} + rest.{name} AS {name}" for name in sums)
    )
