"""Monthly fact tables built from the finance spreadsheets."""

from pyspark.sql import DataFrame

from effortbook.functions.numbers import is_nonzero, safe_divide
from effortbook.functions.sql import case_when, literal, aliased_columns
from effortbook.sources.sheets import read_sheet, unpivot_sheet_months
from effortbook.storage.tables import Store

# Inclusive upper bound of each overrun category, as a fraction of planned hours.
OVERRUN_THRESHOLDS = {"Slight Overrun": 0.1, "Moderate Overrun": 0.2}


def adjustment_fact(lines: DataFrame) -> DataFrame:
    """Return monthly person-day overrides for computed project effort. Zero means no override."""
    return (
        unpivot_sheet_months(lines.filter("sheet_year IS NOT NULL"), "adjustment")
        .filter(is_nonzero("amount"))
        .selectExpr(
            "row_id",
            "month_num",
            "period",
            "date_format(make_date(2000, month_num, 1), 'MMMM') AS month_name",
            "project_id",
            "project_name",
            "amount",
        )
    )


def capex_ratio_months(lines: DataFrame) -> DataFrame:
    """Unpivot capex and opex ratios to one row per sheet line and month, including empty months."""
    return (
        unpivot_sheet_months(lines, "capex_ratio")
        .drop("project_name")
        .selectExpr("*", "coalesce(ratio_capex, ratio_opex) IS NOT NULL AS has_ratio")
    )


def operation_effort_fact(lines: DataFrame) -> DataFrame:
    """Return monthly planned and actual operation hours, with variance and overrun category."""
    overrun_ratio = safe_divide("actual - planned", "planned")
    indicator_cases = {
        f"{overrun_ratio} IS NULL": "'Incomplete Data'",
        "actual <= planned": "'On Track'",
        **{
            f"{overrun_ratio} <= {threshold}D": literal(label)
            for label, threshold in OVERRUN_THRESHOLDS.items()
        },
    }
    return (
        unpivot_sheet_months(lines, "operation")
        .filter("coalesce(planned, actual) IS NOT NULL")
        .select(
            "*",
            *aliased_columns(
                variance_hours="actual - planned",
                variance_pct=f"100 * {overrun_ratio}",
                indicator=case_when(indicator_cases, otherwise="'Significant Overrun'"),
            ),
        )
    )


def load_adjustments(store: Store, csv_path: str) -> DataFrame:
    """Overwrite the adjustment fact table from a CSV sheet and return it."""
    return store.save(
        "effort_adjustments",
        adjustment_fact(read_sheet(store.spark, csv_path, "adjustment")),
    )


def load_capex_ratios(store: Store, csv_path: str) -> DataFrame:
    """Overwrite the capex ratio table with a CSV sheet's populated months and return all months."""
    monthly_ratios = capex_ratio_months(
        read_sheet(store.spark, csv_path, "capex_ratio")
    )
    store.save("capex_ratios", monthly_ratios.filter("has_ratio"))
    return monthly_ratios


def load_operation_efforts(store: Store, csv_path: str) -> DataFrame:
    """Overwrite the operation effort fact table from a CSV sheet and return it."""
    fact = operation_effort_fact(read_sheet(store.spark, csv_path, "operation"))
    return store.save("operation_effort_variance", fact)
