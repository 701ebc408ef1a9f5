"""Read-only ad hoc SQL queries over the models."""

import json
import re
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from effortbook.plans.models import Models

MAX_RESULT_ROWS = 100

# Matches analyzed plan nodes that can execute arbitrary code.
_CODE_EXECUTION_PATTERN = re.compile(r"Reflect|ScriptTransformation|UD[AT]?F")

# Analyzed plan leaf nodes that produce rows without reading a data source.
_ALLOWED_LEAF_NODES = {
    "CTERelationRef",
    "LocalRelation",
    "OneRowRelation",
    "Range",
    "UnionLoopRef",
}
_EXPRESSIONS_PACKAGE = "org.apache.spark.sql.catalyst.expressions."


class RefusedQuestion(ValueError):
    """Raised when a query is not a single SELECT, reads outside the models or executes code."""


class QueryResult(NamedTuple):
    """The rows returned by a query, and whether the result was truncated."""

    rows: DataFrame
    is_cut: bool


def run_adhoc_query(
    models: Models, sql_text: str, max_rows: int = MAX_RESULT_ROWS
) -> QueryResult:
    """Run a SELECT with the models available as named tables and return up to `max_rows` rows.

    The SQL is wrapped in a subquery, where Spark's parser rejects writes and configuration changes.
    It is first analyzed against empty placeholder tables, so any file, table or external code in
    that plan must come from the query itself and causes rejection, regardless of the syntax used.
    """
    tokens = set(re.findall(r"\w+", sql_text.lower()))
    tables = {name: getattr(models, name) for name in Models.names() if name in tokens}
    placeholder_tables = {
        name: _make_placeholder_table(df) for name, df in tables.items()
    }
    plan = (
        _build_query(models.spark, sql_text, placeholder_tables)
        ._jdf.queryExecution()
        .analyzed()
    )
    json.loads(plan.toJSON(), object_hook=_validate_plan_node)

    query_df = _build_query(models.spark, sql_text, tables)
    collected_rows = query_df.limit(max_rows + 1).collect()
    result_df = models.spark.createDataFrame(collected_rows[:max_rows], query_df.schema)
    return QueryResult(result_df, is_cut=len(collected_rows) > max_rows)


def _build_query(
    spark: SparkSession, sql_text: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    body = sql_text.strip().rstrip(";")
    if tables:
        body = body.replace("{", "{{").replace("}", "}}")
    ctes = [f"{name} AS (SELECT * FROM {{{name}}})" for name in tables]
    with_clause = f"WITH {', '.join(ctes)}" if tables else ""
    try:
        return spark.sql(
            f"SELECT * FROM ({with_clause} SELECT * FROM (\n{body}\n))", **tables
        )
    except ParseException as error:
        reason = str(error).strip().splitlines()[0]
        raise RefusedQuestion(
            f"A question must be one SELECT statement. {reason}"
        ) from error


def _make_placeholder_table(df: DataFrame) -> DataFrame:
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in df.schema]
    return df.sparkSession.range(0).select(*columns)


def _validate_plan_node(node: dict) -> None:
    """Raise `RefusedQuestion` if a JSON plan node executes code or reads a data source."""
    if "num-children" not in node:
        return
    node_type = node["class"].rpartition(".")[2].rstrip("$")
    if _CODE_EXECUTION_PATTERN.search(node_type):
        raise RefusedQuestion(
            "A question may not run scripts or call into the JVM or Python."
        )
    is_relation = not (
        node["num-children"] or node["class"].startswith(_EXPRESSIONS_PACKAGE)
    )
    if is_relation and node_type not in _ALLOWED_LEAF_NODES:
        raise RefusedQuestion("A question may read only the models.")
