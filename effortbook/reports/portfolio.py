"""Project portfolio dashboards."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from effortbook.core.bridges import BLOCKS_LINK_TYPE
from effortbook.functions.dates import day_literal, days_between, day_start, period_code
from effortbook.functions.numbers import (
    TOLERANCE,
    to_hours,
    person_days,
    safe_divide,
    total,
)
from effortbook.functions.sql import case_when, filter_array, literal, aliased_columns
from effortbook.operators.breakdowns import explode_breakdowns
from effortbook.operators.frames import cross_join_summaries
from effortbook.operators.joins import lookup
from effortbook.staging.custom_fields import with_story_points

# Health score points by mean issue age (exclusive upper bound in days), and the fallback above that.
AGE_POINTS = {30: 25, 60: 15, 90: 10}
OLD_AGE_POINTS = 5

# Minimum completion percentage per progress band; a project below all of them is behind schedule.
PROGRESS_BANDS = {"On Track": 80, "At Risk": 50}


def compute_health_scores(issues: DataFrame, today: date) -> DataFrame:
    """Score each project key: up to 50 points for completion, 25 for issue age and 25 for activity."""
    age_days = days_between("created", day_start(today))
    blocking_links = filter_array(
        "links.link_type", lambda link_type: f"{link_type} = '{BLOCKS_LINK_TYPE}'"
    )
    age_points = case_when(
        {
            f"avg_age_days < {days} - {TOLERANCE}": points
            for days, points in AGE_POINTS.items()
        },
        otherwise=OLD_AGE_POINTS,
    )
    return (
        issues.groupBy("project_key")
        .agg(
            *aliased_columns(
                total_issues="count(*)",
                done_issues="count_if(is_done)",
                in_progress_issues="count_if(status_category = 'In Progress')",
                bug_count="count_if(issue_type = 'Bug')",
                urgent_count="count_if(priority IN ('Highest', 'High'))",
                total_blocks=total(f"array_size({blocking_links})"),
                avg_age_days=f"avg({age_days})",
                oldest_age_days=f"max({age_days})",
            )
        )
        .selectExpr(
            "*",
            f"""50 * done_issues / total_issues + {age_points}
                + IF(in_progress_issues > 0, 25, 0) AS health_score""",
        )
    )


def build_portfolio_table(project_metrics: DataFrame, projects: DataFrame) -> DataFrame:
    """Enrich the project dimension with attributes, a progress band and hours per issue."""
    attribute_columns = ["project_name", "customer", "it_domain", "open_closed"]
    band_cases = {
        f"completion_pct >= {min_pct}": literal(band)
        for band, min_pct in PROGRESS_BANDS.items()
    }
    return lookup(project_metrics, projects, "project_id", attribute_columns).select(
        "project_id",
        "project_key",
        "project_name",
        "customer",
        "it_domain",
        "tribe",
        "open_closed",
        *aliased_columns(
            project_health=case_when(band_cases, otherwise="'Behind Schedule'")
        ),
        "total_issues",
        "completed_issues",
        "completion_pct",
        "total_hours",
        *aliased_columns(
            hours_per_issue=safe_divide("total_hours", "total_issues"),
            hours_per_completed_issue=safe_divide("total_hours", "completed_issues"),
        ),
    )


def build_project_master(
    project_metrics: DataFrame, projects: DataFrame, current_projects: DataFrame
) -> DataFrame:
    """Return each project's master data, issue counts by status, hours and last load time."""
    attribute_columns = [
        "project_name",
        "category",
        "customer",
        "it_domain",
        "product",
        "business_line",
        "financial_code",
        "open_closed",
    ]
    enriched_df = lookup(project_metrics, projects, "project_id", attribute_columns)
    enriched_df = lookup(
        enriched_df,
        current_projects,
        "project_id",
        ["project_type", "loaded_at AS last_load"],
    )
    return enriched_df.select(
        "project_id",
        "project_key",
        "project_type",
        *attribute_columns,
        "tribe",
        "total_issues",
        "completed_issues",
        "in_progress_issues",
        "todo_issues",
        "completion_pct",
        "total_hours",
        "last_load",
    )


def count_projects_by_status(
    project_metrics: DataFrame, projects: DataFrame
) -> DataFrame:
    """Compute project counts and mean completion in total, by status and by domain."""
    enriched_df = lookup(
        project_metrics, projects, "project_id", ["open_closed", "it_domain"]
    )
    breakdowns = {
        "status": "coalesce(open_closed, 'Unknown')",
        "it_domain": "coalesce(it_domain, 'Unknown')",
    }
    return (
        explode_breakdowns(enriched_df, breakdowns)
        .groupBy("breakdown", "member")
        .agg(
            *aliased_columns(
                projects="count(project_id)",
                project_keys="count(DISTINCT project_key)",
                open_keys="count(DISTINCT IF(open_closed = 'open', project_key, NULL))",
                avg_completion_pct="avg(completion_pct)",
            )
        )
    )


def compute_headline_kpis(
    projects: DataFrame,
    issues: DataFrame,
    month_worklogs: DataFrame,
    worklog_loads: DataFrame,
) -> DataFrame:
    """Return one row of KPIs: project and unresolved issue counts, monthly effort, last load time."""
    return cross_join_summaries(
        projects.agg(*aliased_columns(total_projects="count(*)")),
        issues.agg(*aliased_columns(open_issues="count_if(resolution IS NULL)")),
        month_worklogs.agg(
            *aliased_columns(
                person_days_this_month=person_days(total("time_spent_seconds"))
            )
        ),
        worklog_loads.agg(*aliased_columns(last_refresh="max(loaded_at)")),
    )


def summarize_recent_activity(
    projects: DataFrame, bookings: DataFrame, today: date, idle_days: int = 30
) -> DataFrame:
    """Return each project's last activity date, hours this month and inactivity flag."""
    activity_df = bookings.groupBy("project_id").agg(
        *aliased_columns(
            last_activity="max(last_day)",
            seconds=total("time_spent_seconds", f"period = '{period_code(today)}'"),
        )
    )
    idle_cutoff = day_literal(today - timedelta(days=idle_days))
    return lookup(
        projects, activity_df, "project_id", ["last_activity", "seconds"]
    ).select(
        "project_id",
        "project_name",
        "last_activity",
        *aliased_columns(
            is_inactive=f"last_activity IS NULL OR last_activity < {idle_cutoff}",
            hours_this_month=to_hours("coalesce(seconds, 0)"),
        ),
    )


def summarize_monthly_status(
    projects: DataFrame, issues: DataFrame, month_bookings: DataFrame
) -> DataFrame:
    """Summarize issue counts, hours and workload concentration for projects active in the month."""
    effort_df = (
        month_bookings.groupBy("project_id", "author_id")
        .agg(*aliased_columns(seconds=total("time_spent_seconds")))
        .groupBy("project_id")
        .agg(
            *aliased_columns(
                hours_this_month=to_hours("sum(seconds)"),
                people="count(author_id)",
                busiest_person_pct=safe_divide("100 * max(seconds)", "sum(seconds)"),
            )
        )
    )
    count_exprs = {"total_issues": "count(*)", "open_issues": "count_if(is_open)"}
    df = lookup(
        effort_df, projects, "project_id", ["project_key", "project_name"], "inner"
    )
    df = lookup(
        df,
        issues.groupBy("project_id").agg(*aliased_columns(**count_exprs)),
        "project_id",
        [*count_exprs],
    )
    return df.select(
        "project_id",
        "project_key",
        "project_name",
        *count_exprs,
        "hours_this_month",
        "people",
        "busiest_person_pct",
    )


def compute_velocity(issues: DataFrame, today: date, weeks: int = 8) -> DataFrame:
    """Compute each project's total and weekly completed story points over the last full `weeks`."""
    end = today - timedelta(days=today.weekday())
    start = end - timedelta(weeks=weeks)
    completed_df = issues.filter(
        f"is_done AND resolved >= {day_start(start)} AND resolved < {day_start(end)}"
    )
    return (
        with_story_points(completed_df)
        .groupBy("project_id")
        .agg(
            *aliased_columns(
                done_issues="count(*)",
                unpointed_issues="count_if(points IS NULL)",
                total_points=total("points"),
                points_per_week=f"{total('points')} / {weeks}",
            )
        )
    )
