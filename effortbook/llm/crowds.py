"""Find dense clusters (cliques) of near-duplicate texts without pairwise comparison.

For any set c, two sets a and b share at least |a & c| + |b & c| - |c| elements. They reach a
Jaccard similarity of t if they share t / (1 + t) of |a| + |b|. Both sides are sums of one term per
set, so all sets with |a & c| - |c| / 2 > |a| * t / (1 + t) are near-duplicates of each other.

Here c is the *centroid* of a large group: the n-grams found in most of a small sample of members.
It affects only how many members are proven to match. The rest are compared pairwise as usual, so
no matches are lost.
"""

from pyspark.sql import DataFrame

from effortbook.functions.sql import aliased_columns
from effortbook.operators.joins import attach, lookup
from effortbook.operators.latest import top_n_per_key
from effortbook.storage.scratch import Scratch

_CENTROID_SAMPLE_SIZE = 9

# Sets within rounding error of the bound fall back to exact comparison.
_FLOAT_TOLERANCE = 1e-6


def find_dense_clusters(
    members: DataFrame,
    ngram_sets: DataFrame,
    threshold: float,
    group_size_cutoff: int,
    scratch: Scratch,
) -> DataFrame:
    """Return each clustered `node`, its in-cluster `links` count, and the minimum node as `peer`.

    `members` (`group`, `node`, `row`, `copies`) is joined to `ngram_sets` on `row` to get `ngrams`.
    Centroids are computed for groups with more than `group_size_cutoff` members. A node close to
    several centroids is assigned to the largest group.
    """
    group_sizes_df = members.groupBy("group").agg(
        *aliased_columns(group_size="count(*)")
    )
    large_groups_df = scratch.materialize(
        lookup(
            members.select("group", "node", "row", "copies"),
            group_sizes_df.filter(f"group_size > {group_size_cutoff}"),
            "group",
            ["group_size"],
            "inner",
        )
    )
    centroids_df = scratch.materialize(_compute_centroids(large_groups_df, ngram_sets))
    overlap = "size(array_intersect(ngrams, centre))"
    min_overlap_ratio = threshold / (1 + threshold)
    member_ngrams_df = attach(large_groups_df, ngram_sets, "row", ["ngrams"], "inner")
    clustered_df = scratch.materialize(
        lookup(member_ngrams_df, centroids_df, "group", ["centre"], "inner")
        .filter(
            f"{overlap} - size(centre) / 2 > size(ngrams) * {min_overlap_ratio}D + {_FLOAT_TOLERANCE}"
        )
        .groupBy("node", "copies")
        .agg(*aliased_columns(group="max_by(group, struct(group_size, group))"))
    )
    cluster_stats_df = clustered_df.groupBy("group").agg(
        *aliased_columns(peer="min(node)", all_copies="sum(copies)")
    )
    return lookup(
        clustered_df, cluster_stats_df, "group", ["peer", "all_copies"], "inner"
    ).selectExpr("node", "all_copies - copies AS links", "peer")


def with_dense_clusters(members: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add each member's dense cluster ID as `crowd`, defaulting to its own node.

    Also add `in_main_crowd`, which flags members of the largest cluster in their group.
    """
    assigned_df = attach(members, clusters, "node", ["peer"])
    largest_cluster_df = (
        assigned_df.filter("peer IS NOT NULL")
        .groupBy("group", "peer")
        .agg(*aliased_columns(members="count(*)"))
        .groupBy("group")
        .agg(*aliased_columns(main="max_by(peer, struct(members, peer))"))
    )
    return lookup(assigned_df, largest_cluster_df, "group", ["main"]).select(
        *members.columns,
        *aliased_columns(
            crowd="coalesce(peer, node)", in_main_crowd="coalesce(peer = main, false)"
        ),
    )


def _compute_centroids(members: DataFrame, ngram_sets: DataFrame) -> DataFrame:
    sample_df = top_n_per_key(
        members, ["group"], "xxhash64(row), node", _CENTROID_SAMPLE_SIZE
    )
    return (
        attach(sample_df, ngram_sets, "row", ["ngrams"], "inner")
        .selectExpr("group", "group_size", "explode(ngrams) AS ngram")
        .groupBy("group", "group_size", "ngram")
        .agg(*aliased_columns(votes="count(*)"))
        .filter(f"2 * votes > least(group_size, {_CENTROID_SAMPLE_SIZE})")
        .groupBy("group")
        .agg(*aliased_columns(centre="collect_list(ngram)"))
    )
