"""Helpers for inspecting a DataFrame's physical plan with adaptive query execution disabled."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

# Keep plans static at runtime and make Spark broadcast only when given an explicit hint.
STATIC_SHUFFLE_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def nodes(df: DataFrame, prefix: str) -> list:
    """Return the physical plan operators whose name starts with `prefix`, in pre-order."""

    def walk(node) -> Iterator:
        yield node
        for index in range(node.children().size()):
            yield from walk(node.children().apply(index))

    plan = df._jdf.queryExecution().executedPlan()
    return [node for node in walk(plan) if node.nodeName().startswith(prefix)]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of rows output by its scan operators."""
    df.collect()
    return sum(
        scan.metrics().apply("numOutputRows").value() for scan in nodes(df, "Scan")
    )
