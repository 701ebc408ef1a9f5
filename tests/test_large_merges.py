"""Tests for merges too large to run as one task per bucket. All test data is synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from effortbook.loads import backfill, raw
from effortbook.plans import warehouse
from effortbook.sources.deliveries import DeliveryFolder
from effortbook.storage.layout import Layout
from effortbook.storage.merging import read_changed_keys, synchronize, upsert
from effortbook.storage.tables import Table
from effortbook.streaming import worklogs
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.odd_deliveries import (
    make_deliveries_df,
    issue,
    payloads,
    make_worklog,
    write_deliveries,
)
from tests.physical_plans import STATIC_SHUFFLE_SETTINGS, nodes

TASK_ROWS = 250

# With two buckets, these IDs form four blocks of 250 IDs each.
IDS = [4_096 * block + number for block in range(4) for number in range(250)]

SINGLE_PARTITION_SETTINGS = {"spark.sql.shuffle.partitions": "1"}


@pytest.fixture(autouse=True)
def small_tasks(spark):
    settings = {
        "spark.effortbook.mergeTaskRows": TASK_ROWS,
        "spark.effortbook.buckets": 2,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def assert_written_by_small_tasks(
    table: Table, expected_row_count: int = len(IDS)
) -> None:
    rows_per_task = Counter()
    for folder in table.data_folders():
        for file in Path(folder).glob("part-*"):
            rows_per_task[file.name.rpartition("_")[0]] += pq.read_metadata(
                file
            ).num_rows
    assert rows_per_task.total() == expected_row_count
    # Keys are hash-partitioned across tasks, so allow for some skew.
    assert max(rows_per_task.values()) < 1.25 * TASK_ROWS


def make_worklog_batch(day: str, **overrides) -> list[dict]:
    return [make_worklog(worklog_id, day, **overrides) for worklog_id in IDS]


@pytest.fixture
def raw_worklogs(spark, store) -> Table:
    table = raw.raw_table(store, "worklogs")
    table.replace(
        make_deliveries_df(
            spark, "worklogs", make_worklog_batch("2026-06-01", issue_id=1)
        )
    )
    return table


def make_rows_df(spark, *column_exprs: str, offset: int = 0):
    ids_df = (
        spark.range(4 * 4_096)
        .filter("id % 4096 < 250")
        .selectExpr(f"id + {offset} AS id")
    )
    return ids_df.selectExpr("id", *column_exprs)


@pytest.mark.parametrize(
    ("keys", "every"), [(["id"], 50), (["id"], 1), (["id", "copy"], 1)]
)
def test_large_upsert_limits_task_size_without_shuffling_target_rows(
    spark, store, configure, monkeypatch, keys, every
):
    configure(STATIC_SHUFFLE_SETTINGS)
    table = store.table("things", Layout(key="id"))
    original_write = Table._write
    shuffles = []

    def spy_write(target: Table, df, layout):
        shuffles.extend(shuffle.toString() for shuffle in nodes(df, "Exchange"))
        return original_write(target, df, layout)

    table.replace(make_rows_df(spark, "0 AS copy", "1 AS version"))
    expected_df = make_rows_df(
        spark, "0 AS copy", f"IF(id % {every} = 0, 2, 1) AS version"
    )
    monkeypatch.setattr(Table, "_write", spy_write)
    batch_df = expected_df.filter("version = 2")
    upsert(table, batch_df, keys, newer_by="version")
    assert_same_rows(table.read(), expected_df)
    assert collect_sorted_rows(
        read_changed_keys(table, "id", 1), "id"
    ) == collect_sorted_rows(batch_df, "id")
    assert_written_by_small_tasks(table)
    assert not any("spark_catalog" in shuffle for shuffle in shuffles)
    assert not spark.catalog.listTables(pattern="effortbook_*")


def test_upsert_into_single_large_block_limits_task_size(spark, store):
    table = store.table("things", Layout(key="id"))
    for version in (1, 2):
        upsert(
            table, make_rows_df(spark, f"{version} AS version", offset=2**50), ["id"]
        )
    assert len(table.data_folders()) == 1
    assert_same_rows(table.read(), make_rows_df(spark, "2 AS version", offset=2**50))
    assert_written_by_small_tasks(table)


def test_daily_worklog_load_limits_task_size(spark, raw_worklogs):
    updates_df = make_deliveries_df(
        spark, "worklogs", make_worklog_batch("2026-06-20", seconds=1)
    )
    raw.merge_recent_worklogs(raw_worklogs, updates_df, date(2026, 6, 30))
    assert collect_sorted_rows(raw_worklogs.read(), "sum(time_spent_seconds)") == [
        (len(IDS),)
    ]
    assert_written_by_small_tasks(raw_worklogs)


def test_large_sync_moves_and_deletes_rows_with_limited_task_size(spark, store):
    table = store.table("things", Layout("part", "id"))
    synchronize(table, make_rows_df(spark, "'a' AS part").filter("id != 5"), ["id"])
    source_df = make_rows_df(spark, "IF(id % 2 = 0, 'b', 'a') AS part").filter(
        "id DIV 4096 != 2"
    )
    for _ in range(2):
        synchronize(table, source_df, ["id"])
    assert table.version().number == 2
    assert_same_rows(table.read(), source_df)
    assert collect_sorted_rows(
        read_changed_keys(table, "id", 1).groupBy("action").count()
    ) == [
        ("deleted", 250),
        ("inserted", 1),
        ("updated", 375),
    ]
    assert_written_by_small_tasks(table, 750)


def test_subsequent_backfill_commits_limit_task_size(spark, store):
    table = raw.raw_table(store, "worklogs")
    df = make_deliveries_df(
        spark,
        "worklogs",
        [make_worklog(300, "2026-06-01"), *make_worklog_batch("2026-06-07")],
    )
    slicing = backfill.Slicing(date(2026, 6, 1), date(2026, 6, 11))
    backfill.backfill(table, df, slicing, slices_per_commit=1)
    assert_same_rows(table.read(), df)
    assert_written_by_small_tasks(table, len(IDS) + 1)


def test_reload_across_all_blocks_limits_task_size(spark, store, raw_worklogs):
    reload_df = make_deliveries_df(
        spark, "worklogs", make_worklog_batch("2026-06-20", issue_key="AA-1")[::10]
    )
    raw.reload_records(
        store,
        "worklogs",
        reload_df,
        [raw.ReloadRequest(matching={"issue_key": ["AA-1"]})],
    )
    assert collect_sorted_rows(raw_worklogs.read(), "count(last_request)") == [
        (len(IDS) // 10,)
    ]
    assert_written_by_small_tasks(raw_worklogs)


@pytest.mark.parametrize("offset", [0, 2**50])
def test_initial_worklog_load_limits_task_size_and_shuffles_once(
    spark, store, configure, offset
):
    configure(STATIC_SHUFFLE_SETTINGS | SINGLE_PARTITION_SETTINGS)
    df = make_deliveries_df(
        spark,
        "worklogs",
        make_worklog_batch("2026-06-01") + make_worklog_batch("2026-06-20", seconds=1),
    )
    df = df.withColumn("worklog_id", df.worklog_id + offset)
    table = raw.raw_table(store, "worklogs")
    raw.replace_with_current(table, "worklogs", df)
    assert_same_rows(table.read(), df.filter("time_spent_seconds = 1"))
    assert_written_by_small_tasks(table)
    layout = table.version().layout
    latest_df = layout.gather_newest(layout.with_block(df), "loaded_at", df)
    assert len(nodes(latest_df, "Exchange")) == 1


def test_sync_limits_task_size_in_every_write(spark, store, configure, monkeypatch):
    configure(SINGLE_PARTITION_SETTINGS)
    table = store.table("things", Layout("part", "id"))
    original_publish = Table._publish
    published_paths = []

    def spy_publish(target: Table, *args) -> None:
        original_publish(target, *args)
        assert_written_by_small_tasks(target)
        published_paths.append(target.path)

    monkeypatch.setattr(Table, "_publish", spy_publish)
    for partition_value in ("a", "b"):
        synchronize(table, make_rows_df(spark, f"'{partition_value}' AS part"), ["id"])
    assert [path == table.path for path in published_paths] == [True, False, True]
    assert_same_rows(table.read(), make_rows_df(spark, "'b' AS part"))


def test_issues_by_key_write_uses_more_tasks_than_buckets(spark, store):
    issues_df = make_deliveries_df(
        spark, "issues", [issue(issue_id) for issue_id in range(2_000)]
    )
    table = raw.issues_by_key_table(store)
    table.replace(raw.get_latest_issues_by_key(issues_df))
    assert collect_sorted_rows(table.read(), "issue_key") == collect_sorted_rows(
        issues_df, "issue_key"
    )
    assert_written_by_small_tasks(table, 2_000)


def test_initial_quick_refresh_limits_task_size_for_fact_table(
    spark, store, tmp_path, configure
):
    configure(SINGLE_PARTITION_SETTINGS)
    rows = make_worklog_batch("2026-06-01", issue_id=1)
    folder = write_deliveries(tmp_path / "data", worklogs=rows, issues=[issue(1)])
    warehouse.quick_refresh(store, DeliveryFolder(spark, folder), date(2026, 6, 30))
    fact_table = store.table("fact_worklogs")
    assert collect_sorted_rows(fact_table.read(), "count_if(issue_key = 'AA-1')") == [
        (len(IDS),)
    ]
    assert_written_by_small_tasks(fact_table)
