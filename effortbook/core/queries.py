"""Entry points that build the core models from a directory of source data.

Persisted models are written to `store_dir`, or to scratch space if it is not set.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from effortbook.core import bridges, employment, history, snapshots
from effortbook.core.facts import ISSUE_LAYOUT, refresh_issue_fact
from effortbook.plans.models import Models, stored_to_model
from effortbook.settings import FIRST_SNAPSHOT_DAY, REPORTING_DAY
from effortbook.storage.merging import upsert
from effortbook.storage.scratch import materialize
from effortbook.storage.tables import Store


def dim_calendar(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return the calendar dimension with period locks, holidays and expected person-days."""
    return Models.over(spark, data_dir, today).dim_calendar


def dim_calc_period(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Save and return accounting periods through the current month, with dates and lock status."""
    periods = Models.over(spark, data_dir, today).dim_calc_period
    return Store(spark, store_dir).save("dim_calc_period", periods)


def dim_hr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return HR records deduplicated by user name, plus a placeholder for closed accounts."""
    return Models.over(spark, data_dir).dim_hr


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with their team, assigned and reported issue counts, and logged time."""
    return Models.over(spark, data_dir).dim_users


def dim_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return projects with their issue and user counts, completion rate and logged hours."""
    return Models.over(spark, data_dir).dim_projects


def dim_issues(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Upsert and return issues with their cost class, epic, link and subtask counts, and age."""
    table = Store(spark, store_dir).table("dim_issues")
    upsert(
        table, Models.over(spark, data_dir, today).to_store("dim_issues"), ["issue_id"]
    )
    return stored_to_model("dim_issues", table.read(), today)


def fact_issues(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_days: Sequence[date] = (date(2026, 6, 1), REPORTING_DAY),
) -> DataFrame:
    """Load the issue fact incrementally for `run_days`, recording which run wrote each row."""
    table = Store(spark, store_dir).table("fact_issues", ISSUE_LAYOUT)
    for run_number, models in enumerate(
        Models.replay(spark, data_dir, run_days), start=1
    ):
        refresh_issue_fact(table, models.fact_issues, run_number)
    return table.read().drop("issue_key", "project_key")


def fact_worklogs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Save and return worklogs with their issue, epic, project, author and effort columns.

    The table is partitioned by period.
    """
    fact = Models.over(spark, data_dir, today).described_worklogs()
    stored = Store(spark, store_dir).save("fact_worklogs", fact, partition_by="period")
    return stored_to_model("fact_worklogs", stored, today)


def worklog_employment(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return worklogs with the team and sourcing as of their date, or why no HR record matched."""
    models = Models.over(spark, data_dir, today)
    worklogs = models.worklogs().select(
        "worklog_id", "trx_date", "author_name", "person_days"
    )
    return employment.match_worklogs_to_hr_records(
        materialize(worklogs), models.source("hr_records")
    )


def fact_project_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return budget requests with their status, joined to projects by name."""
    return Models.over(spark, data_dir).fact_project_budget


def map_issue_links(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Save and return the issue link bridge, flagging cross-project links and active blockers."""
    store = Store(spark, store_dir)
    models = Models.over(spark, data_dir)
    entries = store.save("raw_issue_links", models.raw_issue_links)
    return store.save(
        "map_issue_links", bridges.link_bridge(entries, models.work_issues)
    )


def map_issue_subtasks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Save and return the parent-subtask bridge, with subtask progress and days to resolution."""
    store = Store(spark, store_dir)
    models = Models.over(spark, data_dir)
    entries = store.save("raw_issue_subtasks", models.raw_issue_subtasks)
    return store.save(
        "map_issue_subtasks", bridges.subtask_bridge(entries, models.work_issues)
    )


def snapshot_worklogs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_days: Sequence[date] = (FIRST_SNAPSHOT_DAY, REPORTING_DAY),
) -> DataFrame:
    """Run the monthly worklog snapshot for each of `run_days`; locked periods never change."""
    table = snapshots.get_snapshot_table(
        Store(spark, store_dir), "snapshot_worklog_efforts"
    )
    for models in Models.replay(spark, data_dir, run_days):
        fact = models.worklogs("project_id", "tribe").select(
            "worklog_id", "period", "project_id", "tribe", "time_spent_seconds"
        )
        snapshots.take_worklog_snapshot(
            table, fact, models.worklogs(), models.snapshot_run()
        )
    return table.read().drop("period")


def snapshot_issues(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_days: Sequence[date] = (FIRST_SNAPSHOT_DAY, REPORTING_DAY),
) -> DataFrame:
    """Snapshot issues on each of `run_days`, with one row per issue and period since creation."""
    table = snapshots.get_snapshot_table(Store(spark, store_dir), "snapshot_issues")
    for models in Models.replay(spark, data_dir, run_days):
        snapshots.take_issue_snapshot(table, models.work_issues, models.snapshot_run())
    return table.read()


def snapshot_projects(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_days: Sequence[date] = (FIRST_SNAPSHOT_DAY, REPORTING_DAY),
) -> DataFrame:
    """Snapshot each project's tribe, status and issue count per period on each of `run_days`."""
    table = snapshots.get_snapshot_table(
        Store(spark, store_dir), "snapshot_project_status"
    )
    for models in Models.replay(spark, data_dir, run_days):
        states = models.project_states.select(
            "project_id", "tribe", "open_closed", "receives_l1", "total_issues"
        )
        snapshots.take_project_snapshot(table, states, models.snapshot_run())
    return table.read()


def snapshot_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return issues whose status changed between consecutive month ends."""
    return snapshots.detect_status_changes(
        Models.over(spark, data_dir).history("issues")
    )


def issue_month_end_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Save and return the enriched state of each issue at each month end, partitioned by period."""
    models = Models.over(spark, data_dir, today)
    periods = [period for [period] in models.dim_calc_period.select("period").collect()]
    states = history.build_month_end_states(
        models.history("issues"), models.cost_classes, periods, today
    )
    table = Store(spark, store_dir).table(
        "issue_month_end_history", partition_by="period"
    )
    table.replace(states, gather=False)
    return table.read()


def issue_cycle_times(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return each issue's start and completion times, days in each status and reopen count."""
    models = Models.over(spark, data_dir, today)
    return history.compute_cycle_times(
        models.work_issues, models.history("issues"), today
    )
