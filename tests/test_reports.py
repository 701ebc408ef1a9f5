"""Tests for dashboard filters and ad hoc queries."""

from datetime import date
from pathlib import Path

import pytest

from effortbook.catalog import QUERIES
from effortbook.plans.models import Models
from effortbook.reports import queries
from effortbook.reports.filters import Selection, quarter_to_date
from effortbook.reports.questions import RefusedQuestion, run_adhoc_query
from effortbook.sql_statements import load_statements
from tests.comparison import collect_sorted_rows, run_sql


def expected_total(column: str, statement: str, condition: str, folder: str) -> float:
    sql = (
        f"SELECT sum({column}) FROM ({load_statements()[statement]}) WHERE {condition}"
    )
    return pytest.approx(run_sql(sql, folder)[0][0].as_py())


def test_effort_dashboard_filters_by_quarter(spark, odd_dir):
    dashboard_df = queries.effort_dashboard(
        spark, odd_dir, selection=quarter_to_date(date(2026, 5, 2))
    )
    expected_effort = expected_total(
        "final_effort",
        "distributed_efforts_2026",
        "period IN ('2026-04', '2026-05')",
        odd_dir,
    )
    assert collect_sorted_rows(
        dashboard_df.filter("breakdown = 'total'"), "final_effort"
    ) == [(expected_effort,)]


def test_adhoc_query_preserves_order_and_limits_rows(spark, odd_dir):
    sql = """
        WITH known AS (SELECT project_id FROM RAW_PROJECTS)
        SELECT project_id, '{braces}' FROM known ORDER BY project_id DESC; """
    result_df, is_truncated = run_adhoc_query(
        Models.over(spark, odd_dir), sql, max_rows=2
    )
    assert result_df.collect() == [(12, "{braces}"), (11, "{braces}")] and is_truncated


def test_adhoc_query_allows_blocked_keywords_in_string_literals(spark, small_dir):
    sql = """
        SELECT team, rank() OVER (ORDER BY team) FROM team_map
        WHERE team NOT LIKE '%using' AND team NOT IN (SELECT 'reflect(' FROM VALUES (1))"""
    result_df, is_truncated = run_adhoc_query(
        Models.over(spark, small_dir), sql, max_rows=1
    )
    assert result_df.collect() == [("New", 1)] and not is_truncated


def test_export_overwrites_previous_output(spark, small_dir, tmp_path):
    for _ in range(2):
        queries.export_worklog_analysis(spark, small_dir, str(tmp_path))
    assert spark.read.csv(str(tmp_path / "worklog_analysis"), header=True).count() == 6


@pytest.mark.parametrize(
    "query", [queries.project_financial_summary, queries.distribution_detail]
)
def test_effort_reports_filter_by_tribe(spark, small_dir, query):
    report_df = query(spark, small_dir, selection=Selection(values={"tribe": "West"}))
    assert collect_sorted_rows(report_df, "project_id", "final_effort") == [(20, 1)]


@pytest.mark.parametrize(
    "question",
    [
        "DROP TABLE dim_hr",
        "SET spark.sql.ansi.enabled = false",
        "WITH one AS (SELECT 1) INSERT OVERWRITE DIRECTORY 'out' USING csv SELECT * FROM one",
        "SELECT 1; SELECT 2",
        "SELECT reflect('java.lang.System', 'gc')",
        "SELECT reflect/**/('java.lang.Math', 'abs', -3)",
        "SELECT (SELECT IDENTIFIER('try_' || 'reflect')('java.lang.Math', 'abs', -3))",
        "SELECT TRANSFORM(1) USING 'cat'",
        "SELECT 1 FROM dim_hr WHERE EXISTS (SELECT 1 FROM parquet.`{folder}/accounts.parquet`)",
    ],
)
def test_adhoc_query_rejects_unsafe_sql(spark, odd_dir, question):
    with pytest.raises(RefusedQuestion):
        run_adhoc_query(Models.over(spark, odd_dir), question.format(folder=odd_dir))


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in QUERIES if f"| `{name}` |" not in guide] == []
