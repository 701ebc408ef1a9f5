"""Tests that compare the month-end history with point-in-time builds of the issue models."""

import pyarrow.compute as pc

from effortbook.core.queries import issue_month_end_history
from effortbook.sql_statements import load_statements
from tests.comparison import assert_same_rows, run_sql


def test_each_period_matches_point_in_time_build(spark, odd_dir):
    history = issue_month_end_history(spark, odd_dir).toArrow()
    as_of_dates = history["as_of"].unique().to_pylist()
    assert len(as_of_dates) > 10
    for as_of_date in as_of_dates:
        for model_name in ("dim_issues", "issue_hierarchy"):
            expected = run_sql(load_statements()[model_name], odd_dir, as_of=as_of_date)
            actual = history.filter(pc.field("as_of") == as_of_date)
            common_columns = [
                column
                for column in expected.column_names
                if column in history.column_names
            ]
            assert_same_rows(
                actual.select(common_columns), expected.select(common_columns)
            )


def test_history_is_empty_without_periods(spark, empty_dir):
    assert issue_month_end_history(spark, empty_dir).count() == 0
