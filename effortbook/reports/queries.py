"""Entry points for the dashboards and reports built from a delivery folder."""

import logging
from collections.abc import Collection, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from effortbook.core.calendar import CALENDAR_START
from effortbook.core.facts import LOOKUP_KEYS, WORKLOG_LAYOUT
from effortbook.functions.dates import one_year_before, period_code
from effortbook.loads.attributes import parse_staff_forms
from effortbook.marts import timesheet_summary
from effortbook.operators.hot_keys import hot_keys
from effortbook.plans.models import Models
from effortbook.reports import (
    chats,
    effort,
    estimates,
    exports,
    flow,
    issues,
    people,
    portfolio,
    questions,
    sprints,
    statements,
)
from effortbook.reports.filters import (
    SELECT_ALL,
    Selection,
    explode_selections,
    narrow_to_most_frequent,
    quarter_to_date,
)
from effortbook.settings import REPORTING_DAY
from effortbook.storage.formats import CSV
from effortbook.storage.scratch import materialize
from effortbook.storage.tables import Store

logger = logging.getLogger(__name__)

SERVICE_DESK_KEY = "DESK"

EXAMPLE_QUERY = """
    SELECT w.tribe, p.it_domain, count(DISTINCT w.author_id) AS people,
           sum(w.time_spent_seconds) / 3600 AS hours
    FROM fact_worklogs w JOIN stage_projects p ON w.project_id = p.project_id
    WHERE w.capex_opex = 'Capitalized'
    GROUP BY w.tribe, p.it_domain
    ORDER BY hours DESC, w.tribe NULLS LAST, p.it_domain NULLS LAST
    LIMIT 50
"""


def timesheet_dashboard(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORTING_DAY,
    selections: Mapping[str, Selection] | None = None,
) -> DataFrame:
    """Return timesheet metrics per selection, in total and by day, team, division and employee.

    The default selections are 'all' and 'quarter' (quarter to date).
    """
    selections = selections or {"all": SELECT_ALL, "quarter": quarter_to_date(today)}
    models = Models.over(spark, data_dir, today)
    within_grain = all(
        selection.needs_only(timesheet_summary.GRAIN)
        for selection in selections.values()
    )
    if within_grain and (summary := models.stored("timesheet_summary")):
        return people.get_overview_from_summary(
            summary, models.missing_effort, selections
        )
    return people.build_timesheet_overview(models.missing_effort, selections)


def timesheet_cards(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORTING_DAY,
    selection: Selection = SELECT_ALL,
    teams: Collection[str] = (),
) -> DataFrame:
    """Return timesheet metrics from the summary for any date range, optionally filtered by team."""
    summary = Models.over(spark, data_dir, today).timesheet_summary
    daily_df = timesheet_summary.filter_daily_rows(summary).filter(
        selection.condition()
    )
    return timesheet_summary.aggregate_metrics(
        daily_df.filter(col("team").isin(*teams)) if teams else daily_df
    )


def rolling_timesheet_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORTING_DAY,
    windows: Sequence[int] = (7, 30),
) -> DataFrame:
    """Return daily team and company timesheet metrics over trailing windows (default 7 and 30 days)."""
    models = Models.over(spark, data_dir, today)
    table_name = "timesheet_summary"
    summary = models.stored(table_name) or Store(spark, store_dir).save(
        table_name, models.timesheet_summary
    )
    return timesheet_summary.aggregate_trailing_metrics(summary, today, windows)


def missing_effort_by_week(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORTING_DAY,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Return each employee's missing effort per month, pivoted by week of the month."""
    missing_effort = Models.over(spark, data_dir, today).missing_effort
    return people.pivot_missing_days_by_week(
        missing_effort.filter(selection.condition())
    )


def effort_dashboard(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORTING_DAY,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Return 2026 effort in total and by month, domain, category, customer, product and tribe."""
    models = Models.over(spark, data_dir, today)
    return effort.build_effort_overview(
        models.distributed_efforts_2026, models.stage_projects, selection
    )


def tribe_effort_steps(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return each tribe's monthly 2026 effort at every allocation step, from logged to final."""
    models = Models.over(spark, data_dir, today)
    return effort.summarize_tribe_allocation(
        models.effort_ledger(), models.distributed_efforts_2026, models.stage_projects
    )


def project_financial_summary(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORTING_DAY,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Return each project's 2026 effort by cost class and sourcing, ranking the top 20."""
    models = Models.over(spark, data_dir, today)
    efforts_df = effort.filter_efforts(
        models.distributed_efforts_2026, models.stage_projects, selection
    )
    return effort.compute_project_totals(efforts_df, models.stage_projects)


def distribution_detail(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORTING_DAY,
    selection: Selection = SELECT_ALL,
) -> DataFrame:
    """Return the top 500 rows of the 2026 distribution by recency and size, with per-step amounts."""
    models = Models.over(spark, data_dir, today)
    efforts_df = effort.filter_efforts(
        models.distributed_efforts_2026, models.stage_projects, selection
    )
    return effort.get_top_recent_efforts(efforts_df, models.stage_projects)


def worklog_drilldown(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORTING_DAY,
    selections: Mapping[str, Selection] | None = None,
) -> DataFrame:
    """Return worklogs with project, epic and organization details, once per matching selection.

    The default selections are all worklogs, the service desk's worklogs for the quarter to date,
    the busiest team's story worklogs, and the busiest employee's worklogs for last month.
    """
    details_df = Models.over(spark, data_dir, today).worklog_details
    if not selections:
        details_df = materialize(details_df)
        quarter = quarter_to_date(today)
        stories = Selection(values={"issue_type": "Story"})
        last_month = Selection(values={"period": period_code(today, -1)})
        selections = {
            "all": SELECT_ALL,
            "project_quarter": Selection(
                quarter.first_day, today, {"project_key": SERVICE_DESK_KEY}
            ),
            "team_stories": narrow_to_most_frequent(details_df, stories, "team"),
            "person_month": narrow_to_most_frequent(
                details_df, last_month, "author_name"
            ),
        }
    return explode_selections(
        details_df,
        {name: selection for name, selection in selections.items() if selection},
    )


def worklog_statements(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Return the full worklog history of the 20 oldest open issues and of their assignees."""
    models = Models.over(spark, data_dir, today)
    table_name = "fact_worklogs"
    fact_df = models.stored(table_name)
    if fact_df is None:
        fact_df = Store(spark, store_dir).save(
            table_name, models.to_store(table_name), WORKLOG_LAYOUT
        )
    oldest_issues = (
        issues.get_oldest_open_issues(models.work_issues)
        .select("issue_id", "assignee_id")
        .collect()
    )
    assignee_ids = {issue.assignee_id for issue in oldest_issues} - {None}
    return statements.build_worklog_statements(
        fact_df, [issue.issue_id for issue in oldest_issues], assignee_ids
    )


def project_health(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Score each project from 0 to 100 based on completion, issue age and work in progress."""
    return portfolio.compute_health_scores(
        Models.over(spark, data_dir).work_issues, today
    )


def portfolio_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's attributes, progress band and hours per issue."""
    models = Models.over(spark, data_dir)
    return portfolio.build_portfolio_table(models.dim_projects, models.stage_projects)


def project_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's master data, issue counts by status, hours and last load time."""
    models = Models.over(spark, data_dir)
    return portfolio.build_project_master(
        models.dim_projects, models.stage_projects, models.raw_projects
    )


def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user with their team, managers, sourcing, status and hours."""
    models = Models.over(spark, data_dir)
    return people.build_employee_directory(
        models.stage_users,
        parse_staff_forms(models.source("hr_records")),
        models.dim_users,
    )


def portfolio_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return project counts and mean completion in total, by status and by domain."""
    models = Models.over(spark, data_dir)
    return portfolio.count_projects_by_status(
        models.dim_projects, models.stage_projects
    )


def home_kpi_tiles(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return the four headline KPIs: projects, open issues, this month's effort and last load time."""
    models = Models.over(spark, data_dir, today)
    month_worklogs = models.worklogs(since=today.replace(day=1))
    return portfolio.compute_headline_kpis(
        models.raw_projects,
        models.work_issues,
        month_worklogs,
        models.source("worklogs"),
    )


def export_worklog_analysis(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Export the worklog analysis dataset to CSV and return the data read back from the files."""
    models = Models.over(spark, data_dir, today)
    hierarchy = models.stored("issue_hierarchy") or materialize(models.issue_hierarchy)
    skewed_keys = hot_keys(models.source("worklogs"), LOOKUP_KEYS)
    worklogs = models.with_tables(issue_hierarchy=hierarchy).described_worklogs(
        skewed_keys
    )
    analysis_df = exports.worklog_analysis(worklogs, hierarchy, skewed_keys["issue_id"])
    path = exports.export_csv(
        analysis_df, Store(spark, store_dir).path, "worklog_analysis"
    )
    return CSV.reader(spark, analysis_df.schema).load(path)


def issue_type_inventory(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return worklog counts and hours per classified issue type."""
    models = Models.over(spark, data_dir, today)
    return issues.summarize_issue_types(
        models.bookings("issue_type"), models.cost_classes
    )


def monthly_backlog_trend(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return issues created and resolved, backlog growth and logged hours for the last 12 months."""
    models = Models.over(spark, data_dir, today)
    since = one_year_before(today)
    return issues.compute_backlog_trend(
        models.work_issues, models.bookings("issue_key", since=since), since
    )


def unworked_open_issues(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return open issues older than a week that have no worklogs."""
    models = Models.over(spark, data_dir, today)
    return issues.find_issues_without_worklogs(
        models.work_issues, models.bookings("issue_key"), today
    )


def stalled_issues_by_assignee(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY, idle_days: int = 14
) -> DataFrame:
    """Return in-progress issues and story points with no worklog in `idle_days` days, per assignee."""
    models = Models.over(spark, data_dir, today)
    return issues.summarize_stalled_by_assignee(
        models.work_issues, models.worklogs(since=today - timedelta(days=idle_days))
    )


def unestimated_open_issues(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return open stories and tasks that have no story points."""
    return issues.find_unestimated_issues(
        Models.over(spark, data_dir).work_issues, today
    )


def oldest_open_issues(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return the 20 oldest open issues."""
    return issues.get_oldest_open_issues_with_age(
        Models.over(spark, data_dir).work_issues, today
    )


def epic_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's issue progress by epic and by status."""
    return issues.progress(Models.over(spark, data_dir).issues_with_epic)


def weekly_workload(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY, weeks: int = 12
) -> DataFrame:
    """Return hours per employee and week over the last `weeks` weeks."""
    models = Models.over(spark, data_dir, today)
    return people.aggregate_weekly_hours(
        models.worklogs(since=today - timedelta(weeks=weeks)), models.raw_accounts
    )


def monthly_workload_bands(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return each employee's workload band for this month, ranking the top 10 by hours."""
    models = Models.over(spark, data_dir, today)
    return people.assign_workload_bands(
        models.worklogs(since=today.replace(day=1)), models.raw_accounts
    )


def project_activity(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return each project's hours this month and last activity, flagging those idle for 30 days."""
    models = Models.over(spark, data_dir, today)
    return portfolio.summarize_recent_activity(
        models.raw_projects, models.bookings("project_id"), today
    )


def active_project_status(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return issue counts, hours and workload concentration for each project active this month."""
    models = Models.over(spark, data_dir, today)
    month_bookings = models.bookings(
        "project_id", per=["author_id"], since=today.replace(day=1)
    )
    return portfolio.summarize_monthly_status(
        models.raw_projects, models.work_issues, month_bookings
    )


def project_velocity(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return each project's completed story points per week over the last eight full weeks."""
    return portfolio.compute_velocity(Models.over(spark, data_dir).work_issues, today)


def sprint_burndown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return story points committed, completed, carried over and remaining per project and sprint."""
    return sprints.compute_burndown(Models.over(spark, data_dir).work_issues)


def daily_issue_flow(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return daily issue counts per project: waiting, running, done, overdue, arrived and finished."""
    return flow.compute_daily_flow(
        Models.over(spark, data_dir).history("issues"), CALENDAR_START, today
    )


def estimates_vs_actuals(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Compare completed issues' estimates and story points with logged time, by project and type."""
    models = Models.over(spark, data_dir, today)
    return estimates.compute_estimate_accuracy(models.work_issues, models.worklogs())


def recent_chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 latest assistant sessions with their titles and message counts."""
    return chats.get_latest_sessions(
        Models.over(spark, data_dir).source("conversations")
    )


def adhoc_sql_question(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORTING_DAY,
    question: str = EXAMPLE_QUERY,
    max_rows: int = questions.MAX_RESULT_ROWS,
) -> DataFrame:
    """Run a read-only SQL query, logging a warning if the result is truncated to `max_rows` rows.

    The default query returns the top 50 tribe and domain pairs by capitalized hours.
    """
    result = questions.run_adhoc_query(
        Models.over(spark, data_dir, today), question, max_rows
    )
    if result.is_cut:
        logger.warning("The answer has more rows than the %d returned.", max_rows)
    return result.rows
