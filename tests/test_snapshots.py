"""Tests for period snapshots across multiple runs."""

from datetime import date

from effortbook.core.snapshots import (
    SnapshotRun,
    get_snapshot_table,
    take_worklog_snapshot,
)
from tests.comparison import collect_sorted_rows

PERIODS = frozenset({"2026-01", "2026-02", "2026-03"})


def test_snapshot_refreshes_open_periods_and_preserves_locked_periods(spark, store):
    table = get_snapshot_table(store, "worklogs")

    def take_snapshot(day: int, locked_periods: set[str], values_sql: str) -> None:
        fact_df = spark.sql(
            f"SELECT * FROM VALUES {values_sql} AS t(worklog_id, period, seconds)"
        )
        take_worklog_snapshot(
            table,
            fact_df,
            fact_df,
            SnapshotRun(date(2026, 3, day), PERIODS, frozenset(locked_periods)),
        )

    def get_january_folders() -> list[str]:
        return [folder for folder in table.data_folders() if folder.endswith("2026-01")]

    take_snapshot(
        1,
        {"2026-01"},
        "(1, '2026-01', 10), (2, '2026-02', 20), (3, '2026-02', 30), (4, '2026-02', 40)",
    )
    locked_folders = get_january_folders()

    # Worklogs 1 and 3 are deleted, 2 is updated, 4 changes period, 5 arrives late,
    # and January is reopened.
    updated_values = "(2, '2026-02', NULL), (4, '2026-03', 40), (5, '2026-01', 50), (6, '2026-04', 60)"
    for _ in range(2):
        take_snapshot(9, {"2026-02"}, updated_values)
        assert collect_sorted_rows(table.read().drop("period")) == [
            ("2026-01", 1, True, 10, 1, 1),
            ("2026-02", 2, True, None, 1, 2),
            ("2026-02", 4, False, 40, 1, 1),
            ("2026-03", 4, False, 40, 2, 2),
        ]
    assert get_january_folders() == locked_folders
