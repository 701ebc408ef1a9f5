"""Monthly snapshots that track the source while a period is open and freeze once it is locked.

Snapshots are partitioned by period. A run writes only the partitions that are not frozen, so the
files of a frozen period are never rewritten.
"""

from collections.abc import Callable, Set
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from effortbook.functions.dates import day_start, period_code, utc_period
from effortbook.functions.sql import (
    array_of,
    null_to_false,
    literal,
    aliased_columns,
    is_in,
)
from effortbook.operators.frames import repartition_for_fanout
from effortbook.operators.joins import semi_join
from effortbook.operators.latest import get_latest_records
from effortbook.storage.tables import Store, Table

PERIOD_COLUMN = "snapshot_period"

# Lookback window for refreshing the issue snapshot after its initial load.
ISSUE_REFRESH_MONTHS = 2


@dataclass(frozen=True)
class SnapshotRun:
    """The run date, the periods the run covers, and the periods locked as of that date."""

    today: date
    periods: frozenset[str]
    locked: frozenset[str]

    @classmethod
    def on(cls, today: date, accounting_periods: DataFrame) -> "SnapshotRun":
        """Create a run covering all periods through `today`'s month. Expects one row per period."""
        is_locked = (
            f"is_locked AND (lock_date IS NULL OR lock_date < {day_start(today)})"
        )
        period_rows = (
            accounting_periods.filter(f"period <= {literal(period_code(today))}")
            .selectExpr("period", is_locked)
            .collect()
        )
        return cls(
            today,
            periods=frozenset(period for period, _ in period_rows),
            locked=frozenset(period for period, locked in period_rows if locked),
        )


def get_snapshot_table(store: Store, name: str) -> Table:
    """Return the named snapshot table, partitioned by period."""
    return store.table(name, partition_by=PERIOD_COLUMN)


def get_frozen_periods(table: Table) -> set[str]:
    """Return the periods with locked rows, without rescanning those already recorded as frozen."""
    if not table.exists():
        return set()
    known_frozen = set(table.properties().get("frozen_periods", []))
    locked_df = table.read().filter(
        f"is_period_locked AND NOT {_in_periods(PERIOD_COLUMN, known_frozen)}"
    )
    return known_frozen | {
        period for [period] in locked_df.select(PERIOD_COLUMN).distinct().collect()
    }


def take_worklog_snapshot(
    table: Table, fact: DataFrame, fact_ids: DataFrame, run: SnapshotRun, **properties
) -> None:
    """Upsert worklogs into their own period and remove deleted worklogs from open periods.

    `fact` is read only for the open periods; `fact_ids` has every `worklog_id` in the fact table.
    A worklog moved to another month does not count as deleted, so it appears in both periods.
    """

    def build_rows(periods: Set[str]) -> DataFrame:
        return fact.filter(_in_periods("period", periods)).selectExpr(
            f"period AS {PERIOD_COLUMN}", "*"
        )

    _upsert_open_periods(
        table, build_rows, "worklog_id", run, properties, survivors=fact_ids
    )


def take_issue_snapshot(
    table: Table, issues: DataFrame, run: SnapshotRun, **properties
) -> None:
    """Upsert issues into each period since their creation; later runs refresh only recent ones."""
    if table.exists():
        cutoff_period = period_code(run.today, -ISSUE_REFRESH_MONTHS)
        run = replace(
            run,
            periods=frozenset(
                period for period in run.periods if period >= cutoff_period
            ),
        )
    issue_states_df = issues.selectExpr(
        "issue_id",
        "project_id",
        "status_name",
        "assignee_id",
        f"{utc_period('created')} AS first_period",
    )

    def build_rows(periods: Set[str]) -> DataFrame:
        exploded_df = _explode_by_period(issue_states_df, "issue_id", periods)
        return exploded_df.filter(f"first_period <= {PERIOD_COLUMN}").drop(
            "first_period"
        )

    _upsert_open_periods(table, build_rows, "issue_id", run, properties)


def take_project_snapshot(
    table: Table, projects: DataFrame, run: SnapshotRun, **properties
) -> None:
    """Upsert all projects into every period that is not frozen."""
    build_rows = partial(_explode_by_period, projects, "project_id")
    _upsert_open_periods(table, build_rows, "project_id", run, properties)


def detect_status_changes(issue_history: DataFrame) -> DataFrame:
    """Return the issues whose month-end status differs from the previous month's.

    Status carries forward through months with no loaded record, so only months with records need
    to be compared, and the window has at most one row per issue and month.
    """
    history_df = issue_history.selectExpr(
        "issue_id",
        f"{utc_period('loaded_at')} AS period",
        "loaded_at",
        "issue_key",
        "status_name",
        "status_category",
    )
    issue_window = "OVER (PARTITION BY issue_id ORDER BY period)"
    return (
        get_latest_records(history_df, ["issue_id", "period"], "loaded_at")
        .select(
            "issue_id",
            "period",
            "issue_key",
            *aliased_columns(
                old_status=f"lag(status_name) {issue_window}",
                new_status="status_name",
                is_reopened=null_to_false(
                    f"lag(status_category) {issue_window} = 'Done' AND status_category != 'Done'"
                ),
            ),
        )
        .filter("old_status != new_status")
    )


def _in_periods(period_column: str, periods: Set[str]) -> str:
    return is_in(period_column, sorted(periods)) if periods else "false"


def _explode_by_period(rows: DataFrame, key: str, periods: Set[str]) -> DataFrame:
    period_array = f"CAST({array_of(map(literal, sorted(periods)))} AS array<string>)"
    return repartition_for_fanout(rows, key).selectExpr(
        f"explode({period_array}) AS {PERIOD_COLUMN}", "*"
    )


def _upsert_open_periods(
    table: Table,
    build_rows: Callable[[Set[str]], DataFrame],
    key: str,
    run: SnapshotRun,
    properties: dict,
    survivors: DataFrame | None = None,
) -> None:
    """Upsert rows into the periods that are not frozen, deleting keys absent from `survivors`.

    Run numbers are assigned per run date, so a rerun writes the same audit column values.
    """
    run_days = list(
        dict.fromkeys([*table.properties().get("run_days", []), str(run.today)])
    )
    run_number = run_days.index(str(run.today)) + 1
    frozen_periods = get_frozen_periods(table)
    open_periods = run.periods - frozen_periods

    def build_audited_rows(target_periods: Set[str]) -> DataFrame:
        df = build_rows(target_periods)
        return df.selectExpr(
            PERIOD_COLUMN,
            key,
            f"{_in_periods(PERIOD_COLUMN, run.locked)} AS is_period_locked",
            *(column for column in df.columns if column not in (PERIOD_COLUMN, key)),
            f"{run_number} AS created_run",
            f"{run_number} AS updated_run",
        )

    # Only periods with existing rows need a shuffle to merge in the updates.
    version = table.version()
    if existing_periods := {
        period for period in open_periods if version.folders_of([period])
    }:
        existing_df = table.read(existing_periods)
        if survivors is not None:
            # Force a sort-merge join: IDs compress so well that Spark would broadcast millions.
            existing_df = semi_join(existing_df, survivors.hint("merge"), key)
        output_df = _preserve_created_run(
            existing_df, build_audited_rows(existing_periods), [PERIOD_COLUMN, key]
        )
        if new_periods := open_periods - existing_periods:
            output_df = output_df.unionByName(build_audited_rows(new_periods))
    else:
        output_df = build_audited_rows(open_periods)
    # Skip repartitioning: rows are already spread across tasks, and each writes to few periods.
    table.replace_partitions(
        output_df,
        open_periods,
        gather=False,
        run_days=run_days,
        frozen_periods=sorted(frozen_periods),
        **properties,
    )


def _preserve_created_run(
    existing_df: DataFrame, updates_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Upsert `updates_df` into `existing_df`, keeping the original `created_run`."""
    combined_df = existing_df.selectExpr("*", "0 AS age").unionByName(
        updates_df.selectExpr("*", "1 AS age"), allowMissingColumns=True
    )
    agg_exprs = {
        column: f"max_by({column}, age)"
        for column in updates_df.columns
        if column not in keys
    }
    return combined_df.groupBy(*keys).agg(
        *aliased_columns(**agg_exprs | {"created_run": "min_by(created_run, age)"})
    )
