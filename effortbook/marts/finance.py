"""Finance reports of effort allocated by the ratio and pool methods."""

from pyspark.sql import DataFrame

from effortbook.functions.numbers import TOLERANCE, is_nonzero, safe_divide
from effortbook.functions.sql import aliased_columns
from effortbook.marts import ratio_method
from effortbook.operators.joins import lookup
from effortbook.operators.latest import get_latest_records

ROW_KEY = ("period", "project_id", "row_kind")

_SUPPORT_COMPONENTS = ("support_effort", "app_effort", "infra_effort")
_REPORTED_COMPONENTS = (
    "capex_effort",
    "opex_effort",
    "dev_effort",
    *_SUPPORT_COMPONENTS,
)


def union_method_marts(ratio_mart: DataFrame, pool_mart: DataFrame) -> DataFrame:
    """Union the ratio and pool method effort marts under a common schema."""
    shared_columns = [
        "distributed_effort",
        "final_effort",
        "final_adjusted",
        "capex_effort",
        "opex_effort",
        "inhouse_effort",
        "outsource_effort",
    ]
    ratio_rows = ratio_mart.selectExpr(
        *ROW_KEY,
        f"IF({ratio_method.IN_SECOND_HALF}, 'ratio_h2', 'ratio_h1') AS method",
        "logged",
        "team_share",
        "0D AS dev_effort",
        *shared_columns,
        "false AS has_adjustment",
    )
    pool_rows = pool_mart.selectExpr(
        *ROW_KEY,
        "'pool' AS method",
        "raw_effort AS logged",
        "team_share",
        "dev_effort",
        *shared_columns,
        "has_adjustment",
    )
    return ratio_rows.unionByName(pool_rows)


def build_ratio_method_finance(
    efforts: DataFrame, adjustments: DataFrame, ratios: DataFrame
) -> DataFrame:
    """Apply overrides and capex ratios to the ratio method mart and derive its support components.

    If an effort transfer makes the non-L2 part of the infrastructure component negative, all three
    components are rescaled to sum to the operations total.
    """
    efforts = _with_sheet_value(efforts, adjustments, "amount")
    efforts = _with_sheet_value(efforts, ratios, "ratio_capex").select(
        "*",
        *aliased_columns(
            reported_effort="coalesce(amount, final_effort)",
            operations_total="distributed_adjusted + l1_typed + l2_typed",
            support="l1_share + l1_typed",
            app="app_share + l2_typed",
            beyond_l2="infosec_share + infra_share + moved_effort",
            is_rescaled=f"beyond_l2 < -{TOLERANCE}",
            infra="IF(is_rescaled, abs(l2_share + beyond_l2), l2_share + beyond_l2)",
            scale=f"IF(is_rescaled, {safe_divide('operations_total', 'support + app + infra', '0')}, 1)",
        ),
    )
    return efforts.selectExpr(
        *ROW_KEY,
        "reported_effort",
        "amount IS NOT NULL AS has_adjustment",
        "reported_effort * ratio_capex AS capex_effort",
        "reported_effort - reported_effort * ratio_capex AS opex_effort",
        "operations_total",
        "reported_effort - operations_total AS dev_effort",
        "support * scale AS support_effort",
        "app * scale AS app_effort",
        "infra * scale AS infra_effort",
    )


def build_pool_method_finance(efforts: DataFrame) -> DataFrame:
    """Return the pool method mart for finance, with its components and overrides unchanged."""
    return efforts.withColumnRenamed("final_adjusted", "reported_effort")


def build_annual_finance_report(
    reported_effort: DataFrame, operations: DataFrame, projects: DataFrame, year: int
) -> DataFrame:
    """Combine a year's reported effort with its planned and actual operation hours, by project."""
    effort_rows = reported_effort.selectExpr(
        *ROW_KEY,
        "bigint(NULL) AS sheet_row_id",
        "string(NULL) AS sheet_project_name",
        "reported_effort",
        "has_adjustment",
        *_REPORTED_COMPONENTS,
        "0D AS planned",
        "0D AS actual",
    )
    operation_rows = operations.filter(
        f"startswith(period, '{year}-') AND ({is_nonzero('planned')} OR {is_nonzero('actual')})"
    ).selectExpr(
        "period",
        "project_id",
        "'operation' AS row_kind",
        "row_id AS sheet_row_id",
        "project_name AS sheet_project_name",
        "0D AS reported_effort",
        "false AS has_adjustment",
        *(f"0D AS {component}" for component in _REPORTED_COMPONENTS),
        "planned",
        "actual",
    )
    project_columns = ["customer", "tribe", "financial_code"]
    enriched = lookup(
        effort_rows.unionByName(operation_rows),
        projects,
        "project_id",
        ["project_name", *project_columns],
    )
    return enriched.selectExpr(
        *ROW_KEY,
        "sheet_row_id",
        "coalesce(project_name, sheet_project_name) AS project_name",
        *project_columns,
        "reported_effort",
        "has_adjustment",
        *_REPORTED_COMPONENTS,
        "planned",
        "actual",
    )


def _with_sheet_value(efforts: DataFrame, sheet: DataFrame, column: str) -> DataFrame:
    """Join `column` onto 'main' rows from the last sheet row for each period and project."""
    keys = ["period", "project_id"]
    latest_values = get_latest_records(
        sheet.select(*keys, "row_id", column), keys, "row_id"
    )
    join_keys = {
        "period": "period",
        "IF(row_kind = 'main', project_id, NULL)": "project_id",
    }
    return lookup(efforts, latest_values, join_keys, [column])
