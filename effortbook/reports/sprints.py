"""Story point burndown across sprints."""

from pyspark.sql import DataFrame

from effortbook.functions.numbers import total
from effortbook.functions.sql import filter_array, aliased_columns
from effortbook.staging.custom_fields import with_sprints


def compute_burndown(issues: DataFrame) -> DataFrame:
    """Compute committed, completed, carried-over and remaining work per project and sprint.

    An issue counts as carried over in every sprint except its last, where it counts as completed
    if it is done. Its points are outstanding from its first sprint until completion, so remaining
    points are a running total.
    """
    matching_sprints = filter_array(
        "sprints", lambda sprint: f"{sprint}.id = sprint_id"
    )
    issue_sprints_df = (
        with_sprints(issues)
        .selectExpr("*", "explode(array_distinct(sprints.id)) AS sprint_id")
        .select(
            "project_id",
            "sprint_id",
            "points",
            *aliased_columns(
                name=f"array_max({matching_sprints}.name)",
                committed="true",
                carried="sprint_id < array_max(sprints.id)",
                completed="is_done AND NOT carried",
                change="int(sprint_id = array_min(sprints.id)) - int(completed)",
            ),
        )
    )
    flag_columns = ("committed", "completed", "carried")
    agg_exprs = {
        "sprint_name": "max(name)",
        **{f"{flag}_issues": f"count_if({flag})" for flag in flag_columns},
        **{f"{flag}_points": total("points", where=flag) for flag in flag_columns},
    }
    window = "OVER (PARTITION BY project_id ORDER BY sprint_id)"
    return (
        issue_sprints_df.groupBy("project_id", "sprint_id")
        .agg(
            *aliased_columns(
                **agg_exprs, added=total("change * points"), opened="sum(change)"
            )
        )
        .select(
            "project_id",
            "sprint_id",
            *agg_exprs,
            # Return exactly 0 when no issues remain, ignoring accumulated floating-point error.
            *aliased_columns(
                remaining_points=f"IF(sum(opened) {window} = 0, 0, sum(added) {window})"
            ),
        )
    )
