"""Check results on the small portfolio against manually calculated values."""

from datetime import date

import pytest

from effortbook.catalog import QUERIES
from effortbook.marts.finance import build_ratio_method_finance
from tests.comparison import collect_sorted_rows


def test_all_declared_keys_are_tested(spark, small_dir):
    results = collect_sorted_rows(QUERIES["warehouse_key_tests"](spark, small_dir))
    assert len(set(results)) == 55 and {status for *_, status in results} == {"PASS"}
    assert ("fact_issues", "issue_key", "unique", 8, 0, "PASS") in results


def test_components_are_rescaled_when_effort_transfer_makes_infrastructure_negative(
    spark,
):
    efforts_df = spark.sql("""
        SELECT '2025-08' period, 1L project_id, 'main' row_kind, 9D final_effort,
               1D distributed_adjusted, 2D l1_typed, 1D l2_typed, 2D l1_share, 1D app_share,
               1D l2_share, 0D infosec_share, 0D infra_share, -3D moved_effort""")
    finance_sheet_df = efforts_df.selectExpr(
        "period", "project_id", "1L row_id", "10D amount", ".3D ratio_capex"
    )
    # Support 4, applications 2 and infrastructure -2 become 4, 2 and 2, then are halved
    # to preserve the original total of 4.
    assert collect_sorted_rows(
        build_ratio_method_finance(efforts_df, finance_sheet_df, finance_sheet_df)
    ) == [("2025-08", 1, "main", 10, True, 3, 7, 4, 6, 2, 1, 1)]
