"""Top-k reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, row_number


def top(
    df: DataFrame, order_by: Sequence[Column], count: int, rank_col: str = "position"
) -> DataFrame:
    """Return the top `count` rows, numbered from 1. Each task emits only its local top `count`."""
    top_df = df.orderBy(*order_by).limit(count)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def with_top_rank(
    df: DataFrame, key: str, order_by: Sequence[Column], count: int
) -> DataFrame:
    """Add a `top_rank` column that numbers the top `count` rows and is null for the rest."""
    top_ranks = top(df, order_by, count, "top_rank").select(key, "top_rank")
    return df.join(broadcast(top_ranks), key, "left")
