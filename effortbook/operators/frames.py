"""Helpers for creating, combining and repartitioning DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from effortbook.functions.sql import aliased_columns


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Embed a few rows, such as a run log, as a query plan literal that needs no Python worker."""
    rows_json = lit(json.dumps(rows, default=str))
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(rows_json, f"array<struct<{schema}>>"))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    union_df = union_by_name(summaries)
    return union_df.agg(
        *aliased_columns(**{column: f"max({column})" for column in union_df.columns})
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    The explicit partition count stops Spark from coalescing partitions that are still small.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *keys)
