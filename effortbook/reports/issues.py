"""Dashboard queries over issues."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc

from effortbook.functions.dates import day_literal, day_start, utc_day, utc_period
from effortbook.functions.numbers import to_hours, percentage, total, totals
from effortbook.functions.sql import aliased_columns, is_in
from effortbook.operators.frames import union_by_name
from effortbook.operators.joins import lookup, anti_join
from effortbook.operators.ranking import top
from effortbook.staging.custom_fields import with_story_points

# The backlog excludes subtasks (part of another issue) and epics (containers of other issues).
IN_BACKLOG = "NOT is_subtask AND issue_type != 'Epic'"

# Issue types that are expected to have story points.
ESTIMATED_TYPES = ("Story", "Task")


def summarize_issue_types(bookings: DataFrame, cost_classes: DataFrame) -> DataFrame:
    """Sum worklogs and hours per classified issue type, keeping the spelling used on the issues."""
    measures = {
        "worklogs": total("worklogs"),
        "total_hours": to_hours(total("time_spent_seconds")),
    }
    classification_columns = ["title", "capex_opex", "type_category", "is_active"]
    type_totals = bookings.groupBy("issue_type").agg(*aliased_columns(**measures))
    type_totals = lookup(
        type_totals,
        cost_classes,
        {"lower(issue_type)": "type_key"},
        classification_columns,
        "inner",
    )
    return type_totals.select("issue_type", *classification_columns, *measures)


def compute_backlog_trend(
    issues: DataFrame, bookings: DataFrame, since: date
) -> DataFrame:
    """Report monthly backlog issues created from `since`, how many are done, and work logged."""
    created_counts = (
        issues.filter(f"{IN_BACKLOG} AND created >= {day_start(since)}")
        .groupBy(*aliased_columns(period=utc_period("created")))
        .agg(
            *aliased_columns(
                issues_created="count(*)",
                issues_resolved="count_if(is_done)",
                backlog_delta="count_if(NOT is_done)",
            )
        )
    )
    logged_totals = bookings.groupBy("period").agg(
        *aliased_columns(
            hours_logged=to_hours(total("time_spent_seconds")),
            issues_worked="count(DISTINCT issue_key)",
        )
    )
    monthly_metrics = union_by_name([created_counts, logged_totals])
    return monthly_metrics.groupBy("period").agg(
        *aliased_columns(**totals(*monthly_metrics.drop("period").columns))
    )


def find_issues_without_worklogs(
    issues: DataFrame, bookings: DataFrame, today: date, grace_days: int = 7
) -> DataFrame:
    """Return open backlog issues older than `grace_days` with no worklog matching their key."""
    open_issues = issues.filter(
        f"is_open AND {IN_BACKLOG} AND created < {day_start(today - timedelta(days=grace_days))}"
    )
    return anti_join(
        open_issues, bookings.select("issue_key").distinct(), "issue_key"
    ).selectExpr(
        "issue_id",
        "issue_key",
        "project_key",
        "issue_type",
        "assignee_name",
        _age_days(today),
    )


def get_oldest_open_issues(issues: DataFrame, count: int = 20) -> DataFrame:
    """Return the `count` oldest open issues, with their rank in `position`."""
    return top(issues.filter("is_open"), [asc("created"), asc("issue_id")], count)


def get_oldest_open_issues_with_age(
    issues: DataFrame, today: date, count: int = 20
) -> DataFrame:
    """Return the issues from `get_oldest_open_issues` with their assignee and age in days."""
    return get_oldest_open_issues(issues, count).selectExpr(
        "position",
        "issue_id",
        "issue_key",
        "project_key",
        "priority",
        "assignee_name",
        _age_days(today),
    )


def progress(issues_with_epic: DataFrame) -> DataFrame:
    """Compute each project's issue completion by epic and by status, excluding subtasks."""
    breakdown_expr = """stack(2, 'epic', epic_id, NULL, 'status', NULL, status_name)
                AS (breakdown, epic_id, status_name)"""
    return (
        issues_with_epic.filter("NOT is_subtask")
        .selectExpr("project_key", "is_done", breakdown_expr)
        .filter("breakdown = 'status' OR epic_id IS NOT NULL")
        .groupBy("breakdown", "project_key", "epic_id", "status_name")
        .agg(*aliased_columns(total_issues="count(*)", done_issues="count_if(is_done)"))
        .select(
            "*",
            *aliased_columns(
                completion_pct=percentage("done_issues", "total_issues", places=1)
            ),
        )
    )


def summarize_stalled_by_assignee(
    issues: DataFrame, recent_worklogs: DataFrame
) -> DataFrame:
    """Summarize, per assignee, in-progress issues with story points but no recent worklogs."""
    in_progress_issues = issues.filter("status_category = 'In Progress'")
    estimated_issues = with_story_points(in_progress_issues).filter("points > 0")
    return (
        anti_join(
            estimated_issues, recent_worklogs.select("issue_id").distinct(), "issue_id"
        )
        .groupBy("assignee_id")
        .agg(
            *aliased_columns(
                assignee_name="max(assignee_name)",
                stalled_issues="count(*)",
                stalled_points="sum(points)",
            )
        )
    )


def find_unestimated_issues(issues: DataFrame, today: date) -> DataFrame:
    """Return open stories and tasks without story points."""
    estimable_issues = issues.filter(
        f"is_open AND {is_in('issue_type', ESTIMATED_TYPES)}"
    )
    return (
        with_story_points(estimable_issues)
        .filter("points IS NULL")
        .selectExpr(
            "issue_id",
            "issue_key",
            "project_key",
            "issue_type",
            "status_name",
            "assignee_name",
            _age_days(today),
        )
    )


def _age_days(today: date) -> str:
    return f"datediff({day_literal(today)}, {utc_day('created')}) AS age_days"
