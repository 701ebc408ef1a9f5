"""Roll-ups over a parent-child hierarchy of any depth that may contain cycles.

Uses pointer jumping: every node points to an ancestor, and each iteration replaces that pointer with
the ancestor's own. The distance doubles, so a chain of n nodes takes about log2(n) iterations with
one row per node.
"""

from pyspark.sql import DataFrame

from effortbook.functions.sql import null_to_false, aliased_columns
from effortbook.operators.joins import lookup
from effortbook.storage.scratch import iterate_while, materialize


def roll_up_tree(nodes: DataFrame) -> DataFrame:
    """Compute each node's position in its tree and its subtree totals.

    `nodes` has a unique `id`, a `parent` that is null or another row's id, and an integer `value`.
    The result adds `root` and `depth`, both null if the ancestor chain leads to a cycle;
    `in_cycle`; the number of `descendants`; `subtree_value`, which includes the node's own value;
    and `anchor`, the root or else the minimum id of the cycle in which the chain ends.
    """
    nodes = materialize(nodes)
    pointers = nodes.filter("parent IS NOT NULL").selectExpr(
        "id",
        "value",
        "parent AS ancestor",
        "1L AS distance",
        "false AS at_root",
        "id AS least_passed",
        "bigint(NULL) AS cycle",
        "1L AS size",
        "value AS amount",
    )
    pointers = iterate_while(
        pointers, lambda df, _: _pointer_jump(df), "NOT at_root AND cycle IS NULL"
    )

    # Every pointer now targets a root or a cycle node, whose subtree is its whole connected component.
    anchor_expr = "coalesce(cycle, ancestor)"
    components = pointers.groupBy(*aliased_columns(anchor=anchor_expr)).agg(
        *aliased_columns(members="count(*)", members_value="sum(value)")
    )
    total_cols = ["members", "members_value"]
    roots = lookup(
        nodes.filter("parent IS NULL"), components, {"id": "anchor"}, total_cols
    ).selectExpr(
        "id",
        "value",
        "id AS root",
        "0 AS depth",
        "false AS in_cycle",
        "coalesce(members, 0) AS descendants",
        "value + coalesce(members_value, 0) AS subtree_value",
        "id AS anchor",
    )
    cycle_nodes = (
        pointers.filter("cycle IS NOT NULL")
        .selectExpr("ancestor AS id", "cycle")
        .distinct()
    )
    cycle_totals = lookup(cycle_nodes, components, {"cycle": "anchor"}, total_cols)
    non_roots = lookup(pointers, cycle_totals, "id", total_cols).selectExpr(
        "id",
        "value",
        "IF(at_root, ancestor, NULL) AS root",
        "int(IF(at_root, distance, NULL)) AS depth",
        "members IS NOT NULL AS in_cycle",
        "coalesce(members, size) - 1 AS descendants",
        "coalesce(members_value, amount) AS subtree_value",
        f"{anchor_expr} AS anchor",
    )
    return roots.unionByName(non_roots)


def _pointer_jump(pointers: DataFrame) -> DataFrame:
    """Run one pointer-jumping iteration.

    `size` and `amount` aggregate a node's subtree to a depth less than the pointer distance, so
    adding the totals of the nodes that point to it doubles the depth covered. On a cycle they count
    nodes repeatedly and are not used. A cycle is detected when the minimum id on the path to the
    ancestor recurs on the ancestor's own path, and is labelled with that id.
    """
    descendant_totals = (
        pointers.filter("NOT at_root")
        .groupBy("ancestor")
        .agg(
            *aliased_columns(size_below="try_sum(size)", amount_below="try_sum(amount)")
        )
    )
    next_pointer = "struct(ancestor, distance, at_root, least_passed, cycle) AS next"
    detected_cycle = "IF(least_passed = next.least_passed, least_passed, NULL)"
    with_totals = lookup(
        pointers, descendant_totals, {"id": "ancestor"}, ["size_below", "amount_below"]
    )
    return lookup(with_totals, pointers, {"ancestor": "id"}, [next_pointer]).select(
        "id",
        "value",
        *aliased_columns(
            ancestor="coalesce(next.ancestor, ancestor)",
            distance="distance + coalesce(next.distance, 0)",
            at_root=f"next IS NULL OR {null_to_false('next.at_root')}",
            least_passed="least(least_passed, next.least_passed)",
            cycle=f"coalesce(cycle, next.cycle, {detected_cycle})",
            size="try_add(size, coalesce(size_below, 0))",
            amount="try_add(amount, coalesce(amount_below, 0))",
        ),
    )
