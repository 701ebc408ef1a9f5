"""Bridge tables between issues: links and subtasks."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from effortbook.functions.dates import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
)
from effortbook.functions.numbers import rounded_ratio
from effortbook.functions.sql import null_to_false, aliased_columns
from effortbook.operators.joins import lookup
from effortbook.staging.issues import IS_WORK_ISSUE, deduplicate_by_key

BLOCKS_LINK_TYPE = "Blocks"
# Link type from an epic to its budget request (Turkish for "budget").
BUDGET_LINK_TYPE = "Bütçe"


def link_entries(current_issues: DataFrame) -> DataFrame:
    """Explode issue links into one row each. A link with both keys set is treated as outward."""
    return current_issues.selectExpr(
        "issue_id",
        "issue_key",
        f"IF({IS_WORK_ISSUE}, project_key, NULL) AS source_project_key",
        "posexplode(links) AS (position, link)",
    ).selectExpr(
        "issue_id AS source_issue_id",
        "position",
        "issue_key AS source_key",
        "link.link_type",
        """CASE WHEN link.outward_key IS NOT NULL THEN 'outward'
                WHEN link.inward_key IS NOT NULL THEN 'inward' END AS direction""",
        "coalesce(link.outward_key, link.inward_key) AS target_key",
        "source_project_key",
    )


def link_bridge(entries: DataFrame, issues: DataFrame) -> DataFrame:
    """Join links to their target issues and flag cross-project links and active blockers."""
    targets = deduplicate_by_key(issues, "status_category", "project_key")
    lookup_columns = [
        "issue_id AS target_issue_id",
        "status_category AS target_status",
        "project_key",
    ]
    return (
        lookup(entries, targets, {"target_key": "issue_key"}, lookup_columns)
        .select(
            "*",
            *aliased_columns(
                is_cross_project=null_to_false("source_project_key != project_key"),
                is_active_blocker=null_to_false(
                    f"link_type = '{BLOCKS_LINK_TYPE}' AND target_status != 'Done'"
                ),
            ),
        )
        .drop("source_project_key", "project_key")
    )


def subtask_entries(current_issues: DataFrame) -> DataFrame:
    """Explode each issue's subtasks into one row per subtask."""
    return current_issues.selectExpr(
        "issue_id", "issue_key", "posexplode(subtasks) AS (position, subtask)"
    ).selectExpr(
        "issue_id AS parent_issue_id",
        "position",
        "issue_key AS parent_key",
        "subtask.subtask_key",
        "subtask.status_name AS subtask_status",
    )


def subtask_bridge(entries: DataFrame, issues: DataFrame) -> DataFrame:
    """Enrich subtask entries with the assignee, progress flags and days to resolution."""
    lead_time = f"{micros_between('created', 'resolved')} AS lead_time"
    subtasks = deduplicate_by_key(issues, "assignee_id", "status_category", lead_time)
    lookup_columns = [
        "issue_id AS subtask_issue_id",
        "assignee_id",
        "status_category",
        "lead_time",
    ]
    return (
        lookup(entries, subtasks, {"subtask_key": "issue_key"}, lookup_columns)
        .select(
            "*",
            *aliased_columns(
                is_done=null_to_false("subtask_status = 'Done'"),
                is_in_progress=null_to_false("status_category = 'In Progress'"),
                resolution_days=rounded_ratio(
                    "lead_time", str(SECONDS_PER_DAY * MICROS_PER_SECOND), 2
                ),
            ),
        )
        .drop("status_category", "lead_time")
    )


@dataclass(frozen=True)
class BridgeSpec:
    """Defines a bridge between the *owner* issue of an entry and the *target* issue it references.

    `owner_id`, `target_id` and `target_key` name bridge columns. `owner_columns` and
    `target_columns` list every issue column the bridge depends on, so changes to other columns do
    not affect it.
    """

    entries: Callable[[DataFrame], DataFrame]
    describe: Callable[[DataFrame, DataFrame], DataFrame]
    owner_id: str
    owner_columns: tuple[str, ...]
    target_id: str
    target_key: str
    target_columns: tuple[str, ...]


BRIDGES = {
    "map_issue_links": BridgeSpec(
        link_entries,
        link_bridge,
        owner_id="source_issue_id",
        owner_columns=("links", "issue_key", "issue_type", "project_key"),
        target_id="target_issue_id",
        target_key="target_key",
        target_columns=("issue_key", "issue_type", "status_category", "project_key"),
    ),
    "map_issue_subtasks": BridgeSpec(
        subtask_entries,
        subtask_bridge,
        owner_id="parent_issue_id",
        owner_columns=("subtasks", "issue_key"),
        target_id="subtask_issue_id",
        target_key="subtask_key",
        target_columns=(
            "issue_key",
            "issue_type",
            "status_category",
            "assignee_id",
            "created",
            "resolved",
        ),
    ),
}
