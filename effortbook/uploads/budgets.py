"""Parse published uploads into typed budget lines and compare them with allocated project effort."""

from pyspark.sql import DataFrame

from effortbook.functions.numbers import safe_divide, total
from effortbook.functions.sql import literal, aliased_columns
from effortbook.operators.joins import attach, lookup
from effortbook.uploads.parsing import parse_uploads


def budget_lines(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """Extract the project key, year and budget from each record of every published version.

    If a column name is duplicated, the last occurrence is used. Malformed values become null.
    """

    def get_cell(name: str) -> str:
        position_from_end = (
            f"nullif(array_position(reverse(columns), {literal(name)}), 0)"
        )
        return f"nullif(trim(get(cells, int(size(columns) - {position_from_end}))), '')"

    def parse_number(name: str, pattern: str, dtype: str) -> str:
        return f"try_cast(regexp_extract({get_cell(name)}, {literal(rf'\A{pattern}\z')}, 0) AS {dtype})"

    published = registry.filter("is_published")
    sheets = parse_uploads(attach(requests, published, "upload_id", how="left_semi"))
    return (
        attach(sheets, published, "upload_id", ["dataset", "version"], "inner")
        .filter("rejection IS NULL AND size(columns) > 0")
        .selectExpr("*", "posexplode(records) AS (place, cells)")
        .select(
            "dataset",
            "version",
            "sheet_number",
            *aliased_columns(
                record_number="place + 1",
                project_key=get_cell("project_key"),
                fiscal_year=parse_number("fiscal_year", "[0-9]{4}", "int"),
                budget_k=parse_number("budget_k", r"[0-9]+(\.[0-9]+)?", "double"),
            ),
        )
    )


def compare_budgets_to_effort(
    lines: DataFrame, projects: DataFrame, efforts: DataFrame
) -> DataFrame:
    """Sum each dataset's budget by project key and year, and join the project's final effort."""
    budgets = lines.groupBy("dataset", "project_key", "fiscal_year", "version").agg(
        *aliased_columns(records="count(*)", budget_k=total("budget_k"))
    )
    project_ids = projects.groupBy("project_key").agg(
        *aliased_columns(project_id="max(project_id)")
    )
    actuals = efforts.groupBy(
        "project_id", *aliased_columns(fiscal_year="int(left(period, 4))")
    ).agg(*aliased_columns(effort="sum(final_effort)"))
    project_budgets = lookup(budgets, project_ids, "project_key", ["project_id"])
    return lookup(
        project_budgets, actuals, ["project_id", "fiscal_year"], ["effort"]
    ).select(
        *project_budgets.columns,
        *aliased_columns(
            status="""
                CASE WHEN project_key IS NULL THEN 'no_key'
                     WHEN project_id IS NULL THEN 'unknown_project'
                     WHEN fiscal_year IS NULL THEN 'no_year' ELSE 'matched' END""",
            actual_days="IF(status = 'matched', coalesce(effort, 0), NULL)",
            budget_per_day=safe_divide("budget_k", "actual_days"),
        ),
    )
