"""Exact medians for groups of any size, without collecting or sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from effortbook.functions.sql import aliased_columns
from effortbook.operators.joins import lookup

# Log-scale bins, about 0.3% wide. The offset keeps even the smallest double's bin positive, preserving order.
_BIN_EXPR = (
    "IF(_value = 0, 0, signum(_value) * (floor(256 * log2(abs(_value))) + 300000D))"
)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the median of the finite values of `value_col` per group, as `output_col`.

    For an even count, this is the mean of the middle two. Groups with no finite value are omitted.
    Spark's built-in percentile collects a group's distinct values in one task's memory. Instead, a
    histogram locates the one or two bins that contain the median, and only their distinct values
    are sorted. Null keys are grouped like any other. `df` is read twice.
    """
    partition_by = f"PARTITION BY {', '.join(keys)}"
    bin_window = f"OVER ({partition_by}, _bin ORDER BY _value)"
    values = df.select(*keys, *aliased_columns(_value=f"double({value_col})"))
    binned = values.filter("abs(_value) < double('inf')").select(
        "*", *aliased_columns(_bin=_BIN_EXPR)
    )
    median_bins = (
        binned.groupBy(*keys, "_bin")
        .agg(*aliased_columns(_rows="count(*)"))
        .select(
            "*",
            *aliased_columns(
                _below=f"sum(_rows) OVER ({partition_by} ORDER BY _bin) - _rows",
                _all=f"sum(_rows) OVER ({partition_by})",
            ),
        )
        .filter(_contains_median("_below"))
    )
    return (
        lookup(
            binned,
            median_bins,
            [*keys, "_bin"],
            ["_below", "_all"],
            "inner",
            null_safe=True,
        )
        .groupBy(*keys, "_bin", "_below", "_all", "_value")
        .agg(*aliased_columns(_rows="count(*)"))
        .selectExpr("*", f"_below + sum(_rows) {bin_window} - _rows AS _less")
        .filter(_contains_median("_less"))
        .groupBy(*keys)
        .agg(*aliased_columns(**{output_col: "min(_value) / 2 + max(_value) / 2"}))
    )


def _contains_median(offset_col: str) -> str:
    """Return SQL testing whether the `_rows` values after `offset_col` include a middle one of `_all`."""
    return f"2 * {offset_col} <= _all AND 2 * ({offset_col} + _rows) >= _all"
