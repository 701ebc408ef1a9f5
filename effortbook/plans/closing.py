"""Month-end close: allocate effort from snapshots so that locked figures do not change."""

from pyspark.sql import DataFrame

from effortbook.core.facts import to_bookings
from effortbook.core.snapshots import (
    PERIOD_COLUMN,
    get_snapshot_table,
    take_issue_snapshot,
    take_project_snapshot,
    take_worklog_snapshot,
)
from effortbook.marts import pool_method
from effortbook.plans.models import Models
from effortbook.storage.tables import Store, Table
from effortbook.threads import map_concurrently

WORKLOG_SNAPSHOT = "snapshot_worklogs"
ISSUE_SNAPSHOT = "snapshot_issues"
PROJECT_SNAPSHOT = "snapshot_projects"
SNAPSHOTS = (WORKLOG_SNAPSHOT, ISSUE_SNAPSHOT, PROJECT_SNAPSHOT)

CLOSED_MART = "closed_efforts_2026"


def take_snapshot(name: str, table: Table, models: Models, **properties) -> None:
    """Update the named snapshot as of the run date of `models`."""
    run = models.snapshot_run()
    if name == WORKLOG_SNAPSHOT:
        fact = models.whole_fact()
        take_worklog_snapshot(table, fact, models.worklogs(), run, **properties)
    elif name == ISSUE_SNAPSHOT:
        take_issue_snapshot(table, models.work_issues, run, **properties)
    else:
        take_project_snapshot(table, models.project_states, run, **properties)


def snapshot_for_close(store: Store, models: Models) -> None:
    """Take the worklog and project snapshots used for effort allocation."""
    map_concurrently(
        store.spark,
        lambda name: take_snapshot(name, get_snapshot_table(store, name), models),
        [WORKLOG_SNAPSHOT, PROJECT_SNAPSHOT],
    )


def allocate_from_snapshots(store: Store, adjustments: DataFrame) -> DataFrame:
    """Build and save the pool method mart from each month's snapshot of worklogs and project flags."""

    def read_snapshot_year(name: str) -> DataFrame:
        return (
            get_snapshot_table(store, name)
            .read()
            .filter(f"{PERIOD_COLUMN} LIKE '{pool_method.YEAR}-%'")
        )

    ledger = pool_method.effort_ledger(
        to_bookings(read_snapshot_year(WORKLOG_SNAPSHOT)),
        read_snapshot_year(PROJECT_SNAPSHOT).withColumnRenamed(PERIOD_COLUMN, "period"),
        pool_method.SPLIT_GRAIN,
        project_keys=["period", "project_id"],
    )
    return store.save(CLOSED_MART, pool_method.distribute_effort(ledger, adjustments))


def close_months(store: Store, models: Models) -> DataFrame:
    """Take the snapshots and allocate effort from them."""
    snapshot_for_close(store, models)
    return allocate_from_snapshots(store, models.effort_adjustments)
