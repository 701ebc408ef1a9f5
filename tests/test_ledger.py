"""Tests for new file discovery and the load ledger. The corrupt file is synthetic."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from effortbook.loads import ledger
from effortbook.plans.warehouse import WarehouseRun
from effortbook.settings import REPORTING_DAY
from effortbook.sources.deliveries import RECORD_ID_COLUMNS, DeliveryFolder
from effortbook.sql_statements import load_statements
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.odd_deliveries import (
    make_delivery_table,
    issue,
    make_worklog,
    write_deliveries,
)


def list_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("*"))


def test_incremental_load_reads_only_new_files(spark, store, tmp_path):
    folder = tmp_path / "data" / "worklogs.parquet"
    folder.mkdir(parents=True)

    def add_and_load(file_name: str, *rows: dict) -> None:
        pq.write_table(make_delivery_table("worklogs", list(rows)), folder / file_name)
        with WarehouseRun(store, "load", REPORTING_DAY) as run:
            run.load(DeliveryFolder(spark, str(folder.parent)), ["worklogs"])

    add_and_load(
        "first.parquet", make_worklog(1, "2026-06-01"), make_worklog(2, "2026-06-01")
    )
    first_file = folder / "first.parquet"
    original_stat = first_file.stat()
    first_file.write_bytes(b"?" * original_stat.st_size)
    os.utime(first_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    add_and_load("second [b].parquet", make_worklog(2, "2026-06-02", seconds=5))
    stored_df = store.table("raw_worklogs").read()
    assert collect_sorted_rows(stored_df, "worklog_id", "time_spent_seconds") == [
        (1, 3600),
        (2, 5),
    ]


def test_ledger_is_consistent_across_split_and_interrupted_loads(
    spark, odd_dir, store, tmp_path, monkeypatch
):
    def raise_connection_error(*_, **__):
        raise ConnectionError

    def write_half(half: int) -> None:
        # Rows are in random order, so loads and duplicates are split across both halves.
        for name in RECORD_ID_COLUMNS:
            rows = pq.read_table(f"{odd_dir}/{name}.parquet")
            (tmp_path / f"{name}.parquet").mkdir(exist_ok=True)
            subset = rows.take(list(range(half, len(rows), 2)))
            pq.write_table(subset, tmp_path / f"{name}.parquet" / f"{half}.parquet")

    feed = DeliveryFolder(spark, str(tmp_path))
    write_half(0)
    ledger.load_new_files(store, feed)
    write_half(1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ledger, "upsert", raise_connection_error)
        ledger.load_new_files(store, feed)

    expected = run_sql(load_statements()["deliveries_per_load"], odd_dir)
    assert_same_rows(ledger.load_new_files(store, feed), expected)
    assert_same_rows(store.table("raw_accounts").read(), feed.current("accounts"))
    files_before = list_files(store.path)
    ledger.load_new_files(store, feed)
    assert list_files(store.path) == files_before


def test_change_detection_compares_raw_values(spark, store, tmp_path):
    original = issue(1, "2026-01-01", budget={"person_days": float("nan")})
    updates = [{}, {"labels": []}, {"labels": [None]}, {"labels": [None], "status": {}}]
    rows = [original, original] + [
        original | update | {"loaded_at": issue(1, f"2026-01-0{day}")["loaded_at"]}
        for day, update in enumerate(updates, start=2)
    ]
    feed = DeliveryFolder(spark, write_deliveries(tmp_path / "data", issues=rows))
    columns = (
        "day(load_date)",
        "delivered",
        "copies",
        "inserted",
        "changed",
        "unchanged",
    )
    assert collect_sorted_rows(
        ledger.load_new_files(store, feed), *columns, "stored_rows"
    ) == [
        (1, 2, 1, 1, 0, 0, 1),
        (2, 1, 0, 0, 0, 1, 1),
        (3, 1, 0, 0, 1, 0, 1),
        (4, 1, 0, 0, 1, 0, 1),
        (5, 1, 0, 0, 1, 0, 1),
    ]
