"""Merging and repairing the stored issue dimension and worklog fact."""

import logging
from datetime import date
from pathlib import Path
from random import Random

import pytest

from effortbook.loads.raw import raw_table
from effortbook.plans import increments, warehouse
from effortbook.plans.models import Models
from effortbook.sources.deliveries import DeliveryFolder
from effortbook.sql_statements import load_statements
from effortbook.storage.folders import Folder
from effortbook.storage.merging import upsert
from effortbook.storage.tables import Store, Table
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.odd_deliveries import make_deliveries_df, issue

FIRST_DAY = date(2026, 6, 1)
TODAY = date(2026, 6, 30)


def get_table_versions(store: Store) -> dict[str, int]:
    names = set(Folder(store.spark, store.path).names()) - {warehouse.RUN_LOG_TABLE}
    return {name: store.table(name).version().number for name in names}


def test_merged_models_of_odd_rows_equal_a_fresh_build(spark, odd_dir, store, caplog):
    caplog.set_level(logging.INFO, increments.__name__)
    earlier = DeliveryFolder(spark, odd_dir, loaded_before=FIRST_DAY)
    warehouse.merge_models(store, earlier, FIRST_DAY)
    warehouse.merge_models(
        store, DeliveryFolder(spark, odd_dir, loaded_from=FIRST_DAY), TODAY
    )
    assert "is compared" not in caplog.text
    for name, key in [("dim_issues", "issue_id"), ("fact_worklogs", "worklog_id")]:
        builds = [
            run_sql(load_statements()[name], odd_dir, day) for day in (FIRST_DAY, None)
        ]
        assert_same_rows(Models.of_warehouse(store, TODAY).stored(name), builds[1])

        old, new = (
            {row[key]: row | {"age_days": 0} for row in b.to_pylist()} for b in builds
        )
        logged = warehouse.read_change_log(store).filter(f"model = '{name}'")
        differing = [
            (row_id,) for row_id in old | new if old.get(row_id) != new.get(row_id)
        ]
        assert collect_sorted_rows(logged, "row_id") == sorted(differing)


def test_the_merged_hierarchy_follows_moves_renames_and_clashing_keys(
    spark, store, caplog
):
    caplog.set_level(logging.INFO, increments.__name__)
    random = Random(6)
    table = raw_table(store, "issues")

    def delivered(issue_id: int, day: int) -> dict:
        return issue(
            issue_id,
            f"2026-06-{day:02d}",
            issue_key=f"AA-{random.choice([issue_id] * 3 + [random.randrange(900)])}",
            parent_key=random.choice([None, *[f"AA-{random.randrange(900)}"] * 12]),
            issue_type=random.choice(["Task"] * 8 + ["Epic", None]),
            summary=str(day),
        )

    for day, count in enumerate([850, 25, 60], start=1):
        batch = [
            delivered(issue_id, day) for issue_id in random.sample(range(900), count)
        ]
        upsert(table, make_deliveries_df(spark, "issues", batch), ["issue_id"])
        with warehouse.WarehouseRun(store, "merge", TODAY) as run:
            run.load(None, ["issues"])
            run.build(["issue_hierarchy"])
        fresh = Models(spark, lambda _: table.read(), TODAY).to_store("issue_hierarchy")
        assert collect_sorted_rows(
            store.table("issue_hierarchy").read()
        ) == collect_sorted_rows(fresh)
    assert "is compared" not in caplog.text


def test_merged_staging_tables_of_odd_rows_equal_a_fresh_build(
    spark, odd_dir, store, caplog
):
    caplog.set_level(logging.INFO, increments.__name__)
    names = ["stage_issues", "stage_custom_fields"]
    for window in [(None, FIRST_DAY), (FIRST_DAY, None)]:
        with warehouse.WarehouseRun(store, "stage", TODAY) as run:
            run.load(DeliveryFolder(spark, odd_dir, *window), ["issues"])
            run.build(names)
    assert "is compared" not in caplog.text
    for name in names:
        assert_same_rows(
            store.table(name).read(), run_sql(load_statements()[name], odd_dir)
        )


def test_an_edited_issue_is_read_from_its_own_block_alone(spark, store, monkeypatch):
    table = raw_table(store, "issues")
    types = raw_table(store, "issue_types")
    types.replace(make_deliveries_df(spark, "issue_types", []))
    synchronize = increments.synchronize
    blocks_read = {}

    def note_blocks(target: Table, rows, *arguments, **properties) -> None:
        files = [Path(file) for file in rows.inputFiles() if "/raw_issues/" in file]
        blocks_read[Path(target.path).name] = {file.parent.name for file in files}
        synchronize(target, rows, *arguments, **properties)

    monkeypatch.setattr(increments, "synchronize", note_blocks)
    for batch in [issue(1), issue(2**20), issue(2**21)], [issue(2**20, labels=["new"])]:
        upsert(table, make_deliveries_df(spark, "issues", batch), ["issue_id"])
        with warehouse.WarehouseRun(store, "stage", TODAY) as run:
            run.load(None, ["issues", "issue_types"])
            run.build(["stage_issues", "issue_hierarchy", "dim_issues"])
    assert (
        blocks_read["stage_issues"]
        == blocks_read["dim_issues"]
        == {f"id_block={2**20}"}
    )
    assert collect_sorted_rows(
        store.table("stage_issues").read(), "issue_id", "labels_text"
    ) == [
        (1, None),
        (2**20, "new"),
        (2**21, None),
    ]


def test_a_replaced_input_is_logged_too_and_a_rebuild_leaves_a_reported_gap(
    spark, small_dir, store, caplog
):
    warehouse.merge_models(store, DeliveryFolder(spark, small_dir), TODAY)
    types = raw_table(store, "issue_types")
    types.replace(types.read().replace("Capitalized", "Expensed"))
    warehouse.merge_models(store, None, TODAY)
    assert collect_sorted_rows(
        warehouse.read_change_log(store), "model", "row_id", "changed_columns"
    ) == [
        ("dim_issues", 2, "capex_opex"),
        ("fact_worklogs", 3, "capex_opex"),
    ]
    assert "lacks" not in caplog.text

    store.table("dim_issues").replace(store.table("dim_issues").read())
    warehouse.read_change_log(store)
    assert "lacks the versions [3] of dim_issues" in caplog.text
