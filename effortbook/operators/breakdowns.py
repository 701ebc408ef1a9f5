"""Helpers for computing all dashboard breakdowns in a single pass over the data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from effortbook.functions.sql import array_of, literal, struct_of
from effortbook.operators.frames import union_by_name


def explode_breakdowns(df: DataFrame, breakdowns: Mapping[str, str]) -> DataFrame:
    """Emit each row once per breakdown, labeled with `breakdown` and `member` for grouping.

    `breakdowns` maps a name to a string-typed grouping expression; a row is omitted from a breakdown
    if that expression is null. The 'total' breakdown has the single member 'all' and covers every
    row. It also gets a placeholder row of nulls, so its group exists even if the input is empty.
    """
    groupings = {"total": "'all'", **breakdowns}
    labels = array_of(
        struct_of(breakdown=literal(name), member=expr)
        for name, expr in groupings.items()
    )
    labeled_df = df.selectExpr(f"inline({labels})", "*").filter("member IS NOT NULL")
    total_placeholder = df.sparkSession.sql(
        "SELECT 'total' AS breakdown, 'all' AS member"
    )
    return union_by_name([labeled_df, total_placeholder])
