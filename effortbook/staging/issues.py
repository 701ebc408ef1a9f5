"""Stage work issues and resolve the issue hierarchy."""

from itertools import pairwise

from pyspark.sql import DataFrame

from effortbook.functions.json_values import (
    DOCUMENT,
    with_parsed_document,
    extract_text_columns,
)
from effortbook.functions.sql import (
    array_of,
    null_to_false,
    literal,
    aliased_columns,
    is_in,
    struct_of,
)
from effortbook.operators.joins import lookup
from effortbook.operators.latest import get_latest_records
from effortbook.staging.rich_text import extract_node_text

# The tracker also stores staff records, as issues of type "employee" (in Turkish).
STAFF_RECORD_TYPE = "çalışan"
IS_WORK_ISSUE = f"lower(issue_type) != {literal(STAFF_RECORD_TYPE)}"

# Lowercase epic issue types, in English and Turkish.
EPIC_TYPES = ("epic", "epik")
HIERARCHY_LEVELS = 5
ANCESTOR_COLUMNS = tuple(f"l{level + 1}_issue_id" for level in range(HIERARCHY_LEVELS))

# The columns that determine an issue's position in the hierarchy and its epic name.
TREE_COLUMNS = ("issue_key", "parent_key", "issue_type", "summary")

# The (paragraph, node) indexes that make up the plain text of a description.
DESCRIPTION_NODES = ((0, 0), (0, 1), (1, 0), (1, 1), (2, 0))


def work_issues(current_issues: DataFrame) -> DataFrame:
    """Filter to work issues and add `is_open` and `is_done`, both false if the status is null."""
    return current_issues.filter(f"issue_id IS NOT NULL AND {IS_WORK_ISSUE}").select(
        "*",
        *aliased_columns(
            is_open=null_to_false("status_category != 'Done'"),
            is_done=null_to_false("status_category = 'Done'"),
        ),
    )


def deduplicate_by_key(issues: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate issues by `issue_key`, keeping the row with the highest `issue_id`."""
    return get_latest_records(
        issues.selectExpr("issue_key", "issue_id", *columns), ["issue_key"], "issue_id"
    )


def extract_issue_texts(issues: DataFrame) -> DataFrame:
    """Extract each issue's description and labels as plain text. Blank results become null."""
    node_texts = array_of(
        extract_node_text(DOCUMENT, *position) for position in DESCRIPTION_NODES
    )
    df = extract_text_columns(
        with_parsed_document(issues, "description"),
        plain=f"array_join({node_texts}, ' ', '')",
    )
    return df.selectExpr(
        "issue_id",
        "issue_key",
        "issue_type",
        "project_id",
        "created",
        "status_category",
        "nullif(trim(plain), '') AS description_text",
        """nullif(trim(translate(array_join(labels, ', '), '[]"', '')), '') AS labels_text""",
    )


def with_epic(issues: DataFrame) -> DataFrame:
    """Add `epic_id`: the issue's own ID if it is an epic, otherwise its nearest epic ancestor's."""
    # Include project_id so the traversal reads the same columns as the worklog fact and reuses
    # its shuffle.
    hierarchy_df = with_ancestors(issues, ["issue_id", "project_id"])
    return hierarchy_df.selectExpr(
        "* EXCEPT (ancestors, sought_keys, epic)", "epic.issue_id AS epic_id"
    )


def build_issue_hierarchy(issues: DataFrame) -> DataFrame:
    """Return each issue's ancestors by level, its nearest epic and the parent keys looked up.

    Cycles are not detected; their issues repeat across levels.
    """
    return with_ancestors(issues, ["issue_id", "issue_key", "summary"]).selectExpr(
        "issue_id",
        *(
            f"ancestors[{level}] AS {column}"
            for level, column in enumerate(ANCESTOR_COLUMNS)
        ),
        "epic.issue_id AS epic_id",
        "epic.issue_key AS epic_key",
        "epic.summary AS epic_name",
        "issue_key",
        "sought_keys",
    )


def with_ancestors(issues: DataFrame, epic_columns: list[str]) -> DataFrame:
    """Add `ancestors` (IDs), `sought_keys` (parent keys looked up) and the nearest `epic` struct.

    The traversal runs on a narrow projection of only the parent issues, and its result is joined
    back to the issues once. Spark can infer that the result is unique per join key, so it
    eliminates the joins when a query reads none of the added columns. Rows without a parent join
    on their own key to avoid skew on null keys.
    """
    epic_expr = f"IF({is_in('lower(issue_type)', EPIC_TYPES)}, struct({', '.join(epic_columns)}), NULL)"
    node_expr = f"struct(issue_id, parent_key, {epic_expr} AS epic)"
    parents_df = (
        issues.selectExpr(
            f"stack(2, issue_key, {node_expr}, parent_key, NULL) AS (issue_key, node)"
        )
        .filter("issue_key IS NOT NULL")
        .groupBy("issue_key")
        .agg(
            *aliased_columns(
                node="max_by(node, node.issue_id)", is_parent="any(node IS NULL)"
            )
        )
        .filter("is_parent AND node IS NOT NULL")
    )
    paths_df = parents_df.selectExpr("issue_key AS start", "node AS level1")
    levels = [f"level{level}" for level in range(1, HIERARCHY_LEVELS + 1)]
    for child_level, level in pairwise(levels):
        parent_key = f"{child_level}.parent_key"
        paths_df = lookup(
            paths_df,
            parents_df,
            {f"coalesce({parent_key}, start)": "issue_key"},
            ["node"],
        )
        # Unlike IF, this reads the whole node struct at every level, so all levels reuse one shuffle.
        parent_node = f"get(array(node), int({parent_key} IS NULL))"
        paths_df = paths_df.selectExpr("* EXCEPT (node)", f"{parent_node} AS {level}")
    path_expr = struct_of(
        ancestors=array_of(f"{level}.issue_id" for level in levels),
        keys=array_of(f"{level}.parent_key" for level in levels[:-1]),
        epic=f"coalesce({', '.join(f'{level}.epic' for level in levels)})",
    )
    join_keys = {"coalesce(parent_key, string(issue_id))": "start"}
    return lookup(issues, paths_df, join_keys, [f"{path_expr} AS line"]).selectExpr(
        "* EXCEPT (line)",
        "IF(parent_key IS NULL, NULL, line.ancestors) AS ancestors",
        "array_compact(array(parent_key) || IF(parent_key IS NULL OR line.keys IS NULL,"
        " array(), line.keys)) AS sought_keys",
        f"coalesce({epic_expr}, IF(parent_key IS NULL, NULL, line.epic)) AS epic",
    )
