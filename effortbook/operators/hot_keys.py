"""Hot key detection using a frequent-items sketch.

Each task keeps one bounded-size sketch per column, and only the sketches are shuffled, regardless
of column cardinality.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from effortbook.functions.sql import array_of, literal, aliased_columns, struct_of

HOT_KEY_THRESHOLD = 1 / 500

# A sketch tracking m values has an error of at most about 2.6 / m of the row count. Tracking this
# many candidates per possible frequent value keeps the error below a quarter of the threshold.
_CANDIDATES_PER_FREQUENT_VALUE = 12
_THRESHOLD_MARGIN = 0.75


def find_frequent_values(
    rows: DataFrame,
    columns: Sequence[str],
    share: float = HOT_KEY_THRESHOLD,
    by: Sequence[str] = (),
) -> DataFrame:
    """Find each `key_value` in at least `share` of `total_rows`, per `by` group and `column_name`.

    There are no false negatives, and no value below half of `share` is returned. Values are cast to
    string, and null counts as a value. The error in `estimated_rows` is less than a quarter of
    `share * total_rows`.
    """
    top_k = ceil(2 / share)
    max_tracked = ceil(_CANDIDATES_PER_FREQUENT_VALUE / share)
    sketches = array_of(
        struct_of(
            column_name=literal(name),
            top=f"approx_top_k(string({name}), {top_k}, {max_tracked})",
        )
        for name in columns
    )
    return (
        rows.groupBy(*by)
        .agg(*aliased_columns(total_rows="count(*)", sketches=sketches))
        .selectExpr(*by, "total_rows", "inline(sketches)")
        .selectExpr("*", "inline(top) AS (key_value, estimated_rows)")
        .filter(f"estimated_rows >= {_THRESHOLD_MARGIN * share}D * total_rows")
        .select(*by, "column_name", "key_value", "total_rows", "estimated_rows")
    )


def hot_keys(
    rows: DataFrame, columns: Sequence[str], share: float = HOT_KEY_THRESHOLD
) -> dict[str, list[str]]:
    """Collect the non-null results of `find_frequent_values`, at most 2 / `share` per column."""
    frequent_values = (
        find_frequent_values(rows, columns, share)
        .filter("key_value IS NOT NULL")
        .collect()
    )
    return {
        name: sorted(
            row.key_value for row in frequent_values if row.column_name == name
        )
        for name in columns
    }
