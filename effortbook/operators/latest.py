"""Deduplication and top-N per key. Both operators reduce each key's rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.functions.sql import identifier, aliased_columns


def get_latest_records(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the greatest `order_by` per key. Tied rows must be exact duplicates.

    The result is an aggregate, so Spark knows that the keys are unique and eliminates a left join
    to it whenever a query uses none of its columns. For wide rows, `top_n_per_key` is faster.
    """
    agg_exprs = {
        column: f"max_by({identifier(column)}, {order_by})"
        for column in df.columns
        if column not in keys
    }
    return df.groupBy(*keys).agg(*aliased_columns(**agg_exprs))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    count: int = 1,
    position: str | None = None,
) -> DataFrame:
    """Return the first `count` rows per key by `order_by`, numbered in column `position` if given."""
    rank_col = position or "_position"
    rank = expr(
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    )
    top_df = df.withColumn(rank_col, rank).filter(f"{rank_col} <= {count}")
    return top_df if position else top_df.drop(rank_col)
