"""Read and unpivot finance sheets, which have one row per project and year and monthly columns."""

from pyspark.sql import DataFrame, SparkSession

from effortbook.functions.numbers import nan_to_null
from effortbook.functions.sql import literal
from effortbook.sources.schemas import MONTHS, SHEET_MEASURE_COLUMNS, build_sheet_schema
from effortbook.storage.formats import SHEET_CSV


def read_sheet(spark: SparkSession, path: str, sheet: str) -> DataFrame:
    """Read one sheet from CSV. The header must match the declared schema."""
    return SHEET_CSV.reader(spark, build_sheet_schema(sheet)).load(path)


def unpivot_sheet_months(df: DataFrame, sheet: str) -> DataFrame:
    """Unpivot each sheet row into twelve rows with a column per measure, keeping empty months."""
    measures = SHEET_MEASURE_COLUMNS[sheet]
    stack_args = []
    for month_num, month in enumerate(MONTHS, start=1):
        stack_args.append(str(month_num))
        stack_args.extend(
            nan_to_null(pattern.format(month=month)) for pattern in measures.values()
        )
    return (
        df.filter(f"sheet = {literal(sheet)}")
        .selectExpr(
            "row_id",
            "sheet_year",
            "project_id",
            "project_name",
            f"stack({len(MONTHS)}, {', '.join(stack_args)}) AS (month_num, {', '.join(measures)})",
        )
        .selectExpr(
            "row_id",
            "month_num",
            "concat(string(sheet_year), '-', lpad(string(month_num), 2, '0')) AS period",
            "project_id",
            "project_name",
            *measures,
        )
    )
