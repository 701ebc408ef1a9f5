"""Tests for the write and shuffle volume of the jobs. All test data is synthetic."""

from datetime import date
from pathlib import Path

import pytest

from effortbook.core.facts import WORKLOG_LAYOUT
from effortbook.core.queries import issue_month_end_history
from effortbook.core.snapshots import (
    SnapshotRun,
    get_snapshot_table,
    take_project_snapshot,
    take_worklog_snapshot,
)
from effortbook.loads import ledger, raw
from effortbook.operators.joins import BROADCAST_BYTES_CONFIG_KEY
from effortbook.plans import closing, warehouse
from effortbook.plans.models import Models
from effortbook.plans.queries import warehouse_foreign_key_tests
from effortbook.plans.warehouse import WarehouseRun
from effortbook.reports.queries import export_worklog_analysis
from effortbook.settings import REPORTING_DAY
from effortbook.sources.deliveries import DeliveryFolder
from effortbook.storage.scratch import Scratch
from effortbook.storage.tables import Table
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.odd_deliveries import (
    make_deliveries_df,
    issue,
    payloads,
    make_worklog,
    write_deliveries,
)
from tests.physical_plans import STATIC_SHUFFLE_SETTINGS, nodes


def get_data_size_bytes(folder) -> int:
    return sum(file.stat().st_size for file in Path(folder).rglob("part-*"))


@pytest.fixture
def shuffled(configure, monkeypatch) -> dict[str, list[str]]:
    """Map each table name to the DDL schemas of the shuffles in its latest write."""
    configure(STATIC_SHUFFLE_SETTINGS)
    original_write = Table._write
    schemas_by_table = {}

    def spy_write(table: Table, df, layout):
        shuffles = nodes(df, "Exchange")
        schemas_by_table[Path(table.path).name] = [
            shuffle.schema().toDDL() for shuffle in shuffles
        ]
        return original_write(table, df, layout)

    monkeypatch.setattr(Table, "_write", spy_write)
    return schemas_by_table


def test_initial_load_shuffles_issues_and_worklogs_once(
    spark, small_dir, store, shuffled
):
    ledger.load_new_files(store, DeliveryFolder(spark, small_dir))
    assert len(shuffled["raw_issues"]) == len(shuffled["raw_worklogs"]) == 1


def test_full_warehouse_load_shuffles_worklogs_once(spark, small_dir, store, shuffled):
    with WarehouseRun(store, "load", REPORTING_DAY) as run:
        run.load(DeliveryFolder(spark, small_dir), ["worklogs"], replace=True)
    assert len(shuffled["raw_worklogs"]) == 1


def test_single_row_fact_file_has_small_bloom_filters(spark, store):
    df = spark.sql(
        "SELECT 1L worklog_id, '2026-01' period, 'ada' author_id, 1L issue_id"
    )
    store.save("fact", df, WORKLOG_LAYOUT)
    assert get_data_size_bytes(store.path) < 8_000


def test_foreign_key_tests_take_snapshot_from_stored_fact_table(
    spark, small_dir, monkeypatch
):
    original_take_snapshot = closing.take_worklog_snapshot
    input_files = []

    def spy_take_snapshot(table: Table, fact_df, *args) -> None:
        input_files.append(fact_df.inputFiles())
        original_take_snapshot(table, fact_df, *args)

    monkeypatch.setattr(closing, "take_worklog_snapshot", spy_take_snapshot)
    warehouse_foreign_key_tests(spark, small_dir)
    _, latest_files = input_files
    assert latest_files and all("/fact_worklogs/" in file for file in latest_files)


def test_history_does_not_shuffle_full_issue_rows_per_month(spark, small_dir, shuffled):
    assert not issue_month_end_history(spark, small_dir).isEmpty()
    monthly_schemas = [
        ddl for ddl in shuffled["issue_month_end_history"] if "period" in ddl
    ]
    assert monthly_schemas and not any(
        "assignee_name" in ddl for ddl in monthly_schemas
    )


def test_export_spreads_skewed_issue_without_epic_across_files(
    spark, tmp_path, configure
):
    configure(STATIC_SHUFFLE_SETTINGS)
    rows = [
        make_worklog(worklog_id, "2026-06-01", issue_id=1)
        for worklog_id in range(2_000)
    ]
    folder = write_deliveries(tmp_path / "data", worklogs=rows, issues=[issue(1)])
    counts_df = (
        export_worklog_analysis(spark, folder).groupBy("_metadata.file_name").count()
    )
    row_counts = [row_count for _, row_count in counts_df.collect()]
    assert sum(row_counts) == len(rows)
    assert max(row_counts) < len(rows) / 4


def test_refresh_finds_affected_worklogs_without_shuffling_full_rows(
    spark, tmp_path, store, configure, monkeypatch
):
    rows = [make_worklog(i, "2026-05-04", issue_id=1 + i % 2) for i in range(20)]
    rows += [make_worklog(i, "2026-06-10", issue_id=2, seconds=1) for i in (3, 4, 20)]
    issues = [issue(1), issue(2), issue(1, "2026-06-10", issue_type="Epic")]
    folder = write_deliveries(tmp_path / "data", worklogs=rows, issues=issues)
    first_day = date(2026, 6, 1)
    warehouse.merge_models(
        store, DeliveryFolder(spark, folder, None, first_day), first_day
    )
    original_materialize = Scratch.materialize
    shuffle_schemas = []

    def spy_materialize(scratch: Scratch, df, *args):
        shuffle_schemas.extend(
            shuffle.schema().toDDL() for shuffle in nodes(df, "Exchange")
        )
        return original_materialize(scratch, df, *args)

    configure(STATIC_SHUFFLE_SETTINGS)
    monkeypatch.setattr(Scratch, "materialize", spy_materialize)
    warehouse.merge_models(
        store, DeliveryFolder(spark, folder, first_day), REPORTING_DAY
    )
    assert shuffle_schemas and not any(
        "started" in ddl and "note" not in ddl for ddl in shuffle_schemas
    )
    expected_df = Models.over(spark, folder).described_worklogs()
    assert_same_rows(store.table("fact_worklogs").read(), expected_df)


@pytest.mark.parametrize(("most_bytes", "shuffles"), [(1_000_000, 2), (0, 4)])
def test_fact_joins_small_lookup_tables_after_last_shuffle(
    spark, small_dir, store, shuffled, configure, request, most_bytes, shuffles
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    spark.conf.set(BROADCAST_BYTES_CONFIG_KEY, most_bytes)
    request.addfinalizer(lambda: spark.conf.unset(BROADCAST_BYTES_CONFIG_KEY))
    warehouse.merge_models(store, DeliveryFolder(spark, small_dir), REPORTING_DAY)
    worklog_schemas = [ddl for ddl in shuffled["fact_worklogs"] if "worklog_id" in ddl]
    assert len(worklog_schemas) == shuffles
    assert any("tribe" in ddl or "team" in ddl for ddl in worklog_schemas) == (
        not most_bytes
    )
    assert not any("person_days" in ddl for ddl in worklog_schemas)
    expected_df = Models.over(spark, small_dir).described_worklogs()
    assert_same_rows(store.table("fact_worklogs").read(), expected_df)


def test_initial_snapshots_do_not_shuffle_period_rows(spark, store, monkeypatch):
    original_write, shuffles = Table._write, []

    # Keep adaptive query execution enabled, since Spark only rebalances when it is on.
    def spy_write(table: Table, df, layout):
        plan = df._jdf.queryExecution().executedPlan().toString()
        shuffles.extend(line for line in plan.splitlines() if "Exchange" in line)
        return original_write(table, df, layout)

    monkeypatch.setattr(Table, "_write", spy_write)
    run = SnapshotRun(date(2026, 2, 9), frozenset({"2026-01", "2026-02"}), frozenset())
    fact_df = spark.range(10).selectExpr(
        "id AS worklog_id", "'2026-0' || (1 + id % 2) AS period"
    )
    worklog_table = get_snapshot_table(store, "worklogs")
    project_table = get_snapshot_table(store, "projects")
    take_worklog_snapshot(worklog_table, fact_df, fact_df, run)
    take_project_snapshot(project_table, spark.range(5).toDF("project_id"), run)
    [project_shuffle] = shuffles
    assert "hashpartitioning(project_id" in project_shuffle
    for table in (worklog_table, project_table):
        counts_df = table.read().groupBy("snapshot_period").count()
        assert collect_sorted_rows(counts_df) == [("2026-01", 5), ("2026-02", 5)]


def test_reload_shuffles_full_rows_only_for_requested_records(
    spark, store, configure, monkeypatch
):
    configure(STATIC_SHUFFLE_SETTINGS)
    rows = [make_worklog(i, "2026-06-01", issue_key=f"AA-{i // 3}") for i in range(300)]
    # Worklog 0 moves out of issue AA-0, 1 has an exact duplicate, and 7 moves into AA-0.
    rows += [make_worklog(0, "2026-06-02", issue_key="AA-9"), rows[1]]
    rows += [make_worklog(7, "2026-06-02", issue_key="AA-0")]
    original_materialize = raw.materialize
    shuffle_row_counts = []

    def spy_materialize(batch_df):
        batch_df.collect()
        shuffles = [
            node
            for node in nodes(batch_df, "Exchange")
            if "note" in node.schema().toDDL()
        ]
        shuffle_row_counts.extend(
            node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
        )
        return original_materialize(batch_df)

    monkeypatch.setattr(raw, "materialize", spy_materialize)
    request = raw.ReloadRequest(matching={"issue_key": ["AA-0"]})
    raw.reload_records(
        store, "worklogs", make_deliveries_df(spark, "worklogs", rows), [request]
    )
    assert collect_sorted_rows(
        raw.raw_table(store, "worklogs").read(), "worklog_id"
    ) == [(1,), (2,), (7,)]
    assert 0 < max(shuffle_row_counts) <= 5


def test_subsequent_snapshot_does_not_shuffle_new_period_rows(
    spark, store, configure, monkeypatch
):
    configure(STATIC_SHUFFLE_SETTINGS)
    table = get_snapshot_table(store, "worklogs")
    original_write = Table._write
    shuffle_row_counts = []
    fact_df = spark.range(100).selectExpr(
        "id worklog_id", "IF(id < 5, '2026-01', '2026-02') period"
    )

    def spy_write(target: Table, df, layout):
        df.collect()
        shuffles = [
            node for node in nodes(df, "Exchange") if "period" in node.schema().toDDL()
        ]
        shuffle_row_counts.extend(
            node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
        )
        return original_write(target, df, layout)

    monkeypatch.setattr(Table, "_write", spy_write)
    for month, periods in enumerate([{"2026-01"}, {"2026-01", "2026-02"}], start=1):
        run = SnapshotRun(date(2026, month, 9), frozenset(periods), frozenset())
        take_worklog_snapshot(table, fact_df, fact_df, run)
    counts_df = (
        table.read().groupBy("snapshot_period", "created_run", "updated_run").count()
    )
    assert collect_sorted_rows(counts_df) == [
        ("2026-01", 1, 2, 5),
        ("2026-02", 2, 2, 95),
    ]
    assert 0 < max(shuffle_row_counts) <= 10


def test_rebuild_deduplicates_deliveries_once_for_all_tables(
    spark, small_dir, store, shuffled
):
    table_names = [
        "dim_users",
        "dim_projects",
        "dim_issues",
        "fact_worklogs",
        "map_issue_links",
    ]
    with WarehouseRun(
        store, "rebuild", REPORTING_DAY, DeliveryFolder(spark, small_dir)
    ) as run:
        run.build(table_names, replace=True)
    for name in table_names:
        dedup_schemas = [ddl for ddl in shuffled[name] if "loaded_at" in ddl]
        assert not any(
            "issue_id" in ddl or "worklog_id" in ddl for ddl in dedup_schemas
        )
    assert not store.table("raw_worklogs").exists()
    assert_same_rows(
        store.table("dim_users").read(), Models.over(spark, small_dir).dim_users
    )
