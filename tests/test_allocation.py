"""Test pool and ratio allocation against hand-calculated results and check that totals reconcile."""

import pytest
from pytest import approx

from effortbook.marts import pool_method, queries
from effortbook.plans.models import Models
from tests.comparison import collect_sorted_rows
from tests.odd_deliveries import (
    parse_utc_timestamp,
    issue,
    make_worklog,
    write_deliveries,
)

# Project ID -> (key, category, properties, person-days logged per month).
EXAMPLE_PROJECTS = {
    1: ("ONE", "Customer", {"Tribe": "North", "L1 Distribution Effort": "Yes"}, 6),
    2: (
        "TWO",
        "Customer",
        {"Tribe": "North", "L1 Distribution Effort": "yes", "Open.Closed": "closed"},
        2,
    ),
    3: ("TEAM", "Board", {"Tribe": "North"}, 4),
    4: ("DESK", "Internal", {"Tribe": "South", "Subject to L1 Distribution": "Yes"}, 8),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    return write_deliveries(
        tmp_path_factory.mktemp("example"),
        projects=[
            {
                "project_id": project_id,
                "loaded_at": parse_utc_timestamp("2025-01-01"),
                "project_key": key,
                "category": category,
                "properties": [
                    {"prop_key": f"pp-{name}", "prop_value": value}
                    for name, value in properties.items()
                ],
            }
            for project_id, (key, category, properties, _) in EXAMPLE_PROJECTS.items()
        ],
        issues=[
            issue(project_id, project_id=project_id) for project_id in EXAMPLE_PROJECTS
        ],
        worklogs=[
            make_worklog(
                id_offset + project_id,
                day,
                seconds=person_days * 28_800,
                issue_id=project_id,
            )
            for id_offset, day in [
                (10, "2025-03-03"),
                (20, "2025-09-01"),
                (30, "2026-02-02"),
            ]
            for project_id, (*_, person_days) in EXAMPLE_PROJECTS.items()
        ],
        month_sheets=[
            {
                "row_id": 1,
                "sheet": "adjustment",
                "sheet_year": 2026,
                "project_id": 2,
                "feb_adjusted": 5.0,
            }
        ],
    )


def test_pool_method_matches_expected_allocations(spark, example_dir):
    mart_df = queries.distributed_efforts_2026(spark, example_dir)
    columns = ["project_id", "row_kind", "team_share", "final_effort", "final_adjusted"]
    assert collect_sorted_rows(mart_df, *columns) == [
        (1, "L1", 0, 6, 6),
        (1, "base", 3, 9, 9),
        (2, "L1", 0, 2, 2),
        (2, "base", 1, 3, 5),
        (3, "base", 0, 0, 0),
    ]


def test_ratio_method_matches_expected_allocations(spark, example_dir):
    """March is an open period and is excluded; the closed project's September share is reallocated."""
    mart_df = queries.distributed_efforts_2025(spark, example_dir)
    columns = [
        "period",
        "project_id",
        "team_share",
        "distributed_effort",
        "final_adjusted",
    ]
    assert collect_sorted_rows(mart_df, *columns) == [
        ("2025-09", 1, 3, 6, 17),
        ("2025-09", 2, 1, 2, 3),
        ("2025-09", 4, 0, 0, 8),
    ]


@pytest.mark.parametrize(
    ("targets", "expected"), [("true", [0, 5, 3]), ("false", [6, 2, 0])]
)
def test_donor_and_target_filters_are_configurable(
    spark, example_dir, targets, expected
):
    mart_df = queries.distributed_efforts_2025(
        spark, example_dir, donors="project_key = 'ONE'", targets=targets
    )
    assert collect_sorted_rows(mart_df, "project_id", "distributed_adjusted") == list(
        zip([1, 2, 4], expected)
    )


def test_pools_are_fully_allocated(spark, sample_dir):
    ledger_df = Models.over(spark, sample_dir).effort_ledger(*pool_method.SPLIT_GRAIN)
    source_totals = (
        pool_method.allocate_pools(ledger_df)
        .groupBy(
            "period",
            "pool",
            "source_project_id",
            *pool_method.SPLIT_GRAIN,
            "source_effort",
        )
        .sum("weight", "distributed_effort")
        .collect()
    )
    assert source_totals
    for *_, source_effort, total_weight, total_distributed in source_totals:
        assert (total_weight, total_distributed) == approx((1, source_effort))
