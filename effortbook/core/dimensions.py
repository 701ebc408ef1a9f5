"""Staff, user, project and issue dimensions."""

from datetime import date

from pyspark.sql import DataFrame

from effortbook.functions.dates import day_literal, days_between, day_start
from effortbook.functions.numbers import (
    SECONDS_PER_HOUR,
    percentage,
    rounded_ratio,
    totals,
    fill_nulls_with_zero,
)
from effortbook.functions.sql import null_to_false, aliased_columns, is_in
from effortbook.operators.frames import create_literal_df, union_by_name
from effortbook.operators.joins import attach, lookup
from effortbook.operators.latest import get_latest_records
from effortbook.staging.issues import deduplicate_by_key

# Lowercase HR statuses, in English and Turkish.
ACTIVE_STATUSES = ("active", "aktif")
INACTIVE_STATUSES = ("inactive", "inaktif", "ınaktif")

# Name the issue tracker assigns to all closed accounts (Turkish for "former user").
FORMER_USER = "Eski kullanıcı"

ISSUE_COUNTS = {
    name: f"coalesce(array_size({array_expr}), 0L)"
    for name, array_expr in {
        "total_links": "links",
        "blocks_count": "filter(links.link_type, kind -> kind = 'Blocks')",
        "duplicates_count": "filter(links.link_type, kind -> kind = 'Duplicate')",
        "relates_count": "filter(links.link_type, kind -> kind = 'Relates')",
        "total_subtasks": "subtasks",
        "completed_subtasks": "filter(subtasks.status_name, status -> status = 'Done')",
        "open_subtasks": "filter(subtasks.status_name, status -> status != 'Done')",
    }.items()
}
_STATUS_COUNTS = {
    "completed_issues": "count_if(status_category = 'Done')",
    "in_progress_issues": "count_if(status_category = 'In Progress')",
    "todo_issues": "count_if(status_category = 'To Do')",
}
_TOTAL_HOURS = rounded_ratio("coalesce(total_seconds, 0)", str(SECONDS_PER_HOUR), 2)
_WORKLOG_TOTAL_COLUMNS = ("total_worklogs", "total_seconds")


def aggregate_logged_time(worklogs: DataFrame, key: str) -> DataFrame:
    """Return the worklog count and total seconds per `key`, from raw or pre-aggregated worklogs."""
    count_expr = "sum(worklogs)" if "worklogs" in worklogs.columns else "count(*)"
    return worklogs.groupBy(key).agg(
        *aliased_columns(
            total_worklogs=count_expr, total_seconds="sum(time_spent_seconds)"
        )
    )


def build_staff_dimension(hr_records: DataFrame) -> DataFrame:
    """Deduplicate HR records by user name and add a placeholder row for closed accounts.

    Records are ranked by status (unknown, then active, then inactive), with ties broken by the
    latest creation time.
    """
    detail_columns = [
        "team",
        "unit",
        "upper_unit",
        "sourcing",
        "start_date",
        "exit_date",
    ]
    is_active = f"""
        CASE WHEN {is_in("lower(hr_status)", ACTIVE_STATUSES)} THEN true
             WHEN {is_in("lower(hr_status)", INACTIVE_STATUSES)} THEN false END"""
    records = hr_records.filter("user_name IS NOT NULL").selectExpr(
        "user_name",
        "record_id",
        f"{is_active} AS is_active",
        *detail_columns,
        "created_at",
    )
    placeholder = create_literal_df(
        hr_records.sparkSession,
        [{"user_name": FORMER_USER, "is_active": False, "sourcing": "Inhouse"}],
        "user_name string, is_active boolean, sourcing string",
    )
    precedence = (
        "struct(record_id IS NULL, is_active IS NULL, is_active, created_at, record_id)"
    )
    return get_latest_records(
        union_by_name([records, placeholder]), ["user_name"], precedence
    ).drop("created_at")


def build_user_dimension(
    users: DataFrame, issues: DataFrame, worklogs: DataFrame
) -> DataFrame:
    """Return users with their assigned and reported issue counts and total logged time."""
    roles = issues.selectExpr(
        """stack(2, assignee_id, true, status_category, reporter_id, false, NULL)
           AS (user_id, is_assignee, status_category)"""
    )
    count_aggs = {
        "assigned_issues": "count_if(is_assignee)",
        **_STATUS_COUNTS,
        "reported_issues": "count_if(NOT is_assignee)",
    }
    users = attach(
        users,
        roles.groupBy("user_id").agg(*aliased_columns(**count_aggs)),
        "user_id",
        list(count_aggs),
    )
    users = attach(
        users,
        aggregate_logged_time(worklogs, "author_id"),
        {"user_id": "author_id"},
        _WORKLOG_TOTAL_COLUMNS,
    )
    return users.select(
        "user_id",
        "full_name",
        "team",
        "unit",
        "is_active",
        *aliased_columns(
            **fill_nulls_with_zero("assigned_issues", *_STATUS_COUNTS),
            completion_pct=percentage("completed_issues", "assigned_issues"),
            **fill_nulls_with_zero("reported_issues", "total_worklogs"),
            total_hours=_TOTAL_HOURS,
        ),
    )


def build_project_dimension(
    projects: DataFrame, issues: DataFrame, worklogs: DataFrame
) -> DataFrame:
    """Return projects with issue counts, user counts and logged hours aggregated by project key."""
    count_aggs = {
        "total_issues": "count(*)",
        **_STATUS_COUNTS,
        "unique_assignees": "count(DISTINCT assignee_id)",
        "unique_reporters": "count(DISTINCT reporter_id)",
    }
    timestamp_aggs = {"first_created": "min(created)", "last_updated": "max(updated)"}
    issue_metrics = issues.groupBy("project_key").agg(
        *aliased_columns(**count_aggs, **timestamp_aggs)
    )
    issue_projects = deduplicate_by_key(issues, "project_key")
    worklog_totals = (
        attach(
            aggregate_logged_time(worklogs, "issue_key"),
            issue_projects,
            "issue_key",
            ["project_key"],
            "inner",
        )
        .groupBy("project_key")
        .agg(*aliased_columns(**totals(*_WORKLOG_TOTAL_COLUMNS)))
    )
    projects = attach(
        projects, issue_metrics, "project_key", [*count_aggs, *timestamp_aggs]
    )
    return attach(
        projects, worklog_totals, "project_key", _WORKLOG_TOTAL_COLUMNS
    ).select(
        "project_id",
        "project_key",
        "tribe",
        *aliased_columns(**fill_nulls_with_zero(*count_aggs)),
        *timestamp_aggs,
        *aliased_columns(
            completion_pct=f"coalesce({percentage('completed_issues', 'total_issues')}, 0)",
            **fill_nulls_with_zero("total_worklogs"),
            total_hours=_TOTAL_HOURS,
        ),
    )


def build_stored_issue_dimension(
    issues_with_epic: DataFrame, cost_classes: DataFrame, today: date
) -> DataFrame:
    """Build the stored form of the issue dimension, with `created` instead of `age_days`.

    Storing the age would change every row daily, so `with_age` derives it at read time.
    """
    classified = with_cost_class(issues_with_epic, cost_classes)
    return with_progress(classified, day_literal(today)).select(
        "issue_id",
        "issue_key",
        "project_id",
        "status_name",
        "epic_id",
        "capex_opex",
        "type_category",
        *ISSUE_COUNTS,
        "subtask_completion_pct",
        "created",
        "resolution_days",
        "is_overdue",
        "assignee_id",
        "reporter_id",
    )


def with_age(stored_issues: DataFrame, today: date) -> DataFrame:
    """Replace `created` in the stored issue dimension with `age_days` as of `today`."""
    age_expr = f"{age_in_days(today)} AS age_days"
    return stored_issues.selectExpr(
        *(age_expr if name == "created" else name for name in stored_issues.columns)
    )


def age_in_days(as_of: date) -> str:
    """Return a SQL expression for the days from issue creation to the start of `as_of`."""
    return days_between("created", day_start(as_of))


def with_cost_class(issues: DataFrame, cost_classes: DataFrame) -> DataFrame:
    """Add `capex_opex` and `type_category`, looked up by issue type."""
    join_keys = {"lower(issue_type)": "type_key"}
    return lookup(issues, cost_classes, join_keys, ["capex_opex", "type_category"])


def with_progress(issues: DataFrame, as_of_expr: str) -> DataFrame:
    """Add link and subtask metrics, days to resolution and an overdue flag as of `as_of_expr`."""
    return issues.select("*", *aliased_columns(**ISSUE_COUNTS)).select(
        "*",
        *aliased_columns(
            subtask_completion_pct=percentage("completed_subtasks", "total_subtasks"),
            resolution_days=days_between("created", "resolved"),
            is_overdue=null_to_false(f"is_open AND due_date < {as_of_expr}"),
        ),
    )
