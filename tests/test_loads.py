"""Tests for reading landed files and loading the raw layer. The malformed files are synthetic."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from effortbook.core import sheet_facts
from effortbook.loads import backfill, lists, raw
from effortbook.loads.raw import ReloadRequest, raw_table
from effortbook.sources.deliveries import (
    DeliveryFolder,
    current,
    filter_since_first_match,
)
from effortbook.sources.schemas import MONTHS
from effortbook.sql_statements import load_statements
from effortbook.storage.tables import Table
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.odd_deliveries import make_deliveries_df, issue, payloads, make_worklog

TODAY = date(2026, 6, 30)
JANUARY_SLICING = backfill.Slicing(date(2026, 1, 1), date(2026, 1, 18))


def test_skipping_old_loads_keeps_deliveries_that_supersede_a_match(spark):
    deliveries_df = make_deliveries_df(
        spark,
        "worklogs",
        [
            make_worklog(1, "2025-01-05"),
            make_worklog(2, "2025-03-01", started="2026-02-01"),
            make_worklog(2, "2025-04-01", started="2025-02-01"),
            make_worklog(3, "2026-02-01"),
        ],
    )
    filtered_df = filter_since_first_match(deliveries_df, "year(started) = 2026")
    assert filtered_df.count() == 3
    assert collect_sorted_rows(
        current("worklogs", filtered_df).filter("year(started) = 2026"), "worklog_id"
    ) == [(3,)]


def test_full_issue_load_overwrites_table_with_current_issues(spark, store):
    table = raw_table(store, "issues")
    raw.load_all_issues(table, make_deliveries_df(spark, "issues", [issue(9)]))
    deliveries = [
        issue(1),
        issue(1, "2026-02-01", summary="new"),
        issue(2, "2023-12-31 23:59"),
    ]
    raw.load_all_issues(table, make_deliveries_df(spark, "issues", deliveries * 2))
    assert collect_sorted_rows(
        table.read(), "issue_id", "summary", "is_subtask", "status_name"
    ) == [(1, "new", False, None)]


def test_daily_issue_load_merges_recent_updates_by_key(spark, store):
    table = raw.issues_by_key_table(store)
    raw.merge_recent_issues(
        table, make_deliveries_df(spark, "issues", [issue(1), issue(2)]), TODAY, 365
    )
    batch_df = make_deliveries_df(
        spark,
        "issues",
        [issue(1, "2026-05-01", issue_key="BB-1"), issue(3, "2026-04-30 23:59")],
    )
    for _ in range(2):
        raw.merge_recent_issues(table, batch_df, TODAY)
        assert collect_sorted_rows(table.read(), "issue_key", "issue_id") == [
            ("AA-1", 1),
            ("AA-2", 2),
            ("BB-1", 1),
        ]


def test_daily_worklog_load_replaces_whole_rows(spark, store):
    table = raw_table(store, "worklogs")
    table.replace(
        make_deliveries_df(
            spark,
            "worklogs",
            [make_worklog(1, "2026-01-01"), make_worklog(2, "2026-01-01")],
        )
    )
    before_df = table.read()
    batch = [
        make_worklog(1, "2026-05-31", seconds=None),
        make_worklog(2, "2026-05-30", seconds=5),
        make_worklog(3, "2026-06-02"),
    ]
    raw.merge_recent_worklogs(
        table, make_deliveries_df(spark, "worklogs", batch), TODAY
    )
    actions_df = raw.classify_merge_actions(before_df, table.read(), "worklog_id")
    assert collect_sorted_rows(
        actions_df, "worklog_id", "time_spent_seconds", "action"
    ) == [
        (1, None, "replaced"),
        (2, 3600, "kept"),
        (3, 3600, "inserted"),
    ]


def test_reload_requests_merge_matching_records(spark, store):
    table = raw_table(store, "issues")
    table.replace(make_deliveries_df(spark, "issues", [issue(1), issue(9)]))
    deliveries = [
        issue(1, "2026-02-01", issue_type="Bug", project_key="OPS"),
        issue(2, "2026-02-28", issue_type="Bug"),
        issue(3, "2026-03-01", issue_type="Bug"),
    ]
    requests = [
        ReloadRequest(before=date(2026, 3, 1), matching={"issue_type": ["Bug"]}),
        ReloadRequest(matching={"project_key": ["OPS"]}),
        ReloadRequest(),
    ]
    report_df = raw.reload_records(
        store, "issues", make_deliveries_df(spark, "issues", deliveries), requests
    )
    assert collect_sorted_rows(report_df, "request", "rows_loaded") == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]
    assert collect_sorted_rows(table.read(), "issue_id", "last_request") == [
        (1, 2),
        (2, 1),
        (9, None),
    ]


def test_interrupted_backfill_resumes_without_duplicates(spark, store, monkeypatch):
    table = raw_table(store, "worklogs")
    table.replace(
        make_deliveries_df(spark, "worklogs", [make_worklog(99, "2020-01-01")])
    )
    deliveries = [
        make_worklog(day, f"2026-01-{day:02d}") for day in (1, 2, 5, 6, 17, 18)
    ]

    def raise_connection_error(*_, **__):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "replace_partitions", raise_connection_error)
        backfill.backfill(
            table,
            make_deliveries_df(spark, "worklogs", deliveries),
            JANUARY_SLICING,
            slices_per_commit=2,
        )
    assert table.properties()["slices_done"] == 2

    deliveries += [
        make_worklog(2, "2026-02-01", started="2026-01-16"),
        make_worklog(50, "2026-02-01", started="2026-01-03"),
    ]
    backfill.backfill(
        table,
        make_deliveries_df(spark, "worklogs", deliveries),
        JANUARY_SLICING,
        slices_per_commit=2,
    )
    assert collect_sorted_rows(table.read(), "worklog_id") == [
        (1,),
        (2,),
        (5,),
        (6,),
        (17,),
    ]
    manifest_df = backfill.build_manifest(table.read(), JANUARY_SLICING)
    assert collect_sorted_rows(
        manifest_df, "day(slice_end)", "worklogs", "worklogs_so_far"
    ) == [
        (6, 2, 2),
        (11, 1, 3),
        (16, 0, 3),
        (18, 2, 5),
    ]


def test_malformed_list_item_is_reported_and_its_values_are_cleared(spark, store):
    def make_item(item_id, fields):
        return {"item_id": item_id, "list_name": "risks", "item_fields": fields}

    lists.load_lists(
        store,
        make_deliveries_df(
            spark, "list_items", [make_item(1, '{"A":1}'), make_item(2, '{"A":[2]}')]
        ),
    )
    lists.load_lists(
        store, make_deliveries_df(spark, "list_items", [make_item(1, '{"A":')])
    )
    assert collect_sorted_rows(
        lists.list_table(store, "risks").read(), "item_id", "fields.field_value"
    ) == [(1, None), (2, ["2"])]
    assert collect_sorted_rows(
        store.table("unparsed_list_items").read(), "item_id"
    ) == [(1,)]


@pytest.mark.parametrize(
    ("build", "statement"),
    [
        (sheet_facts.adjustment_fact, "adjustment_months"),
        (sheet_facts.capex_ratio_months, "capex_ratio_months"),
        (sheet_facts.operation_effort_fact, "operation_months"),
    ],
)
def test_sheet_columns_are_unpivoted_to_monthly_rows(spark, odd_dir, build, statement):
    sheets_df = DeliveryFolder(spark, odd_dir).read("month_sheets")
    assert_same_rows(build(sheets_df), run_sql(load_statements()[statement], odd_dir))


def test_sheet_csv_load_requires_header_to_match_schema(store, tmp_path):
    header = "row_id,sheet,sheet_year,project_id,project_name," + ",".join(
        f"{month}_adjusted" for month in MONTHS
    )
    line = '1,adjustment,2026,7,"A, ""B""",0,-2.5' + "," * 10
    (tmp_path / "good.csv").write_text(f"{header}\r\n{line}\r\n", newline="")
    (tmp_path / "swapped.csv").write_text(f"{header.replace('jan_', 'dec_')}\n{line}\n")

    stored_df = sheet_facts.load_adjustments(store, str(tmp_path / "good.csv"))
    assert collect_sorted_rows(stored_df) == [
        (1, 2, "2026-02", "February", 7, 'A, "B"', -2.5)
    ]
    with pytest.raises(Py4JJavaError, match="header"):
        sheet_facts.load_adjustments(store, str(tmp_path / "swapped.csv"))
