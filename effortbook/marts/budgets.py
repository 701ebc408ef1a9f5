"""Budget versus actual effort for epics and projects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from effortbook.core.bridges import BUDGET_LINK_TYPE
from effortbook.functions.numbers import TOLERANCE, safe_divide, total
from effortbook.functions.sql import literal, aliased_columns, is_in
from effortbook.operators.frames import union_by_name
from effortbook.operators.joins import lookup
from effortbook.staging.issues import EPIC_TYPES


def build_epic_budgets(
    normalized_effort: DataFrame, issues: DataFrame, links: DataFrame
) -> DataFrame:
    """Return effort and budget utilization for each epic with logged work.

    An epic's effort is repeated for each linked budget. `used_pct` is relative to their total.
    """
    epic_efforts = (
        normalized_effort.filter("epic_id IS NOT NULL")
        .groupBy("epic_id")
        .agg(*aliased_columns(epic_effort=total("final_effort")))
    )
    budget_links = (
        links.filter(
            f"link_type = {literal(BUDGET_LINK_TYPE)} AND target_key IS NOT NULL"
        )
        .selectExpr(
            "source_issue_id AS epic_id", "target_key AS budget_key", "target_issue_id"
        )
        .distinct()
    )
    budget_columns = ["budget_person_days", "budget_year"]
    budgets = lookup(
        budget_links, issues, {"target_issue_id": "issue_id"}, budget_columns
    )
    budget_totals = budgets.groupBy("epic_id").agg(
        *aliased_columns(granted=total("budget_person_days"))
    )

    epics = issues.filter(is_in("lower(issue_type)", EPIC_TYPES))
    enriched = lookup(
        epic_efforts, epics, {"epic_id": "issue_id"}, ["issue_key AS epic_key"]
    )
    enriched = lookup(enriched, budget_totals, "epic_id", ["granted"])
    return lookup(enriched, budgets, "epic_id", ["budget_key", *budget_columns]).select(
        "epic_id",
        "budget_key",
        "epic_key",
        "epic_effort",
        *budget_columns,
        *aliased_columns(used_pct=safe_divide("100 * epic_effort", "granted")),
    )


def build_project_budgets(
    budgets: DataFrame, efforts: DataFrame, years: Sequence[int]
) -> DataFrame:
    """Compare each project's annual budget with its effort after allocation."""
    budgets_and_actuals = union_by_name(
        [
            budgets.select(
                "project_id", "budget_year", "issue_id", "budget_person_days"
            ),
            efforts.selectExpr(
                "project_id", "int(left(period, 4)) AS budget_year", "final_effort"
            ),
        ]
    )
    return (
        budgets_and_actuals.filter(
            f"project_id IS NOT NULL AND budget_year IN ({', '.join(map(str, years))})"
        )
        .groupBy("project_id", "budget_year")
        .agg(
            *aliased_columns(
                budgets="count(issue_id)",
                budget_days=total("budget_person_days"),
                actual_days=total("final_effort"),
            )
        )
        .select(
            "*",
            *aliased_columns(
                used_pct=safe_divide("100 * actual_days", "budget_days"),
                status=f"""
                    CASE WHEN used_pct IS NULL THEN 'unbudgeted'
                         WHEN actual_days - budget_days > {TOLERANCE} THEN 'over'
                         ELSE 'within' END""",
            ),
        )
    )
