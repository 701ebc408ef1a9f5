"""Graph analytics over the issue hierarchy and issue links."""

from pyspark.sql import DataFrame

from effortbook.core.bridges import BUDGET_LINK_TYPE
from effortbook.core.dimensions import aggregate_logged_time
from effortbook.functions.sql import literal, aliased_columns
from effortbook.operators.components import connected_components
from effortbook.operators.joins import lookup, semi_join
from effortbook.operators.reachability import summarize_upstream
from effortbook.operators.trees import roll_up_tree
from effortbook.staging.issues import deduplicate_by_key


def compute_subtree_effort(issues: DataFrame, worklogs: DataFrame) -> DataFrame:
    """Return each issue's root, depth, descendant count, and its own and subtree logged time."""
    nodes = issues.select("issue_id", "parent_key")
    nodes = lookup(
        nodes,
        deduplicate_by_key(issues),
        {"parent_key": "issue_key"},
        ["issue_id AS parent"],
    )
    nodes = lookup(
        nodes,
        aggregate_logged_time(worklogs, "issue_id"),
        "issue_id",
        ["total_seconds"],
    )
    rollup_df = roll_up_tree(
        nodes.selectExpr(
            "issue_id AS id", "parent", "coalesce(total_seconds, 0) AS value"
        )
    )
    return rollup_df.selectExpr(
        "id AS issue_id",
        "root AS root_id",
        "depth",
        "in_cycle",
        "descendants",
        "value AS own_seconds",
        "subtree_value AS subtree_seconds",
    )


def find_blocker_chains(issues: DataFrame, links: DataFrame) -> DataFrame:
    """Summarize each blocked open issue's direct and transitive open blockers, and which to start with."""
    blocker_links = links.filter(
        "is_active_blocker AND source_issue_id != target_issue_id"
    )
    edges = semi_join(
        blocker_links, issues.filter("is_open"), {"source_issue_id": "issue_id"}
    ).selectExpr(
        "IF(direction = 'outward', source_issue_id, target_issue_id) AS source",
        "IF(direction = 'outward', target_issue_id, source_issue_id) AS node",
    )
    return summarize_upstream(edges.distinct()).selectExpr(
        "node AS issue_id",
        "direct AS direct_blockers",
        "upstream AS all_blockers",
        "in_cycle",
        "origin AS start_with_id",
        "distance",
    )


def find_link_clusters(issues: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each linked issue to its connected component, ignoring budget links."""
    non_budget_links = links.filter(
        f"link_type != {literal(BUDGET_LINK_TYPE)} AND source_issue_id != target_issue_id"
    )
    edges = semi_join(
        non_budget_links, issues, {"source_issue_id": "issue_id"}
    ).selectExpr(
        "least(source_issue_id, target_issue_id) AS a",
        "greatest(source_issue_id, target_issue_id) AS b",
    )
    members = connected_components(edges.distinct()).withColumnRenamed(
        "node", "issue_id"
    )
    agg_exprs = {
        "cluster_id": "min(issue_id)",
        "cluster_size": "count(*)",
        "cluster_projects": "count(DISTINCT project_id)",
        "open_issues": "count_if(is_open)",
    }
    enriched_members = lookup(
        members, issues, "issue_id", ["project_id", "is_open"], "inner"
    )
    clusters = enriched_members.groupBy("component").agg(*aliased_columns(**agg_exprs))
    return lookup(members, clusters, "component", list(agg_exprs)).drop("component")
