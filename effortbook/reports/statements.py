"""Full worklog history of individual issues and authors, read from the stored worklog fact table."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from effortbook.operators.frames import union_by_name
from effortbook.operators.sequences import with_running_total
from effortbook.storage.scratch import materialize

_OUTPUT_COLUMNS = (
    "worklog_id",
    "trx_date",
    "issue_id",
    "issue_key",
    "project_id",
    "author_id",
    "author_name",
    "time_spent_seconds",
)


def find_worklogs(
    fact_df: DataFrame,
    issue_ids: Collection[int] = (),
    author_ids: Collection[str] = (),
) -> DataFrame:
    """Return the worklogs of the given issues and authors, tagged with `kind` and `lookup_value`.

    Each kind is scanned separately because Parquet file and page skipping needs a simple predicate.
    """
    lookups = {"issue": ("issue_id", issue_ids), "author": ("author_id", author_ids)}
    return union_by_name(
        fact_df.filter(col(column).isin(list(values))).selectExpr(
            f"'{kind}' AS kind", f"string({column}) AS lookup_value", *_OUTPUT_COLUMNS
        )
        for kind, (column, values) in lookups.items()
    )


def build_worklog_statements(
    fact_df: DataFrame,
    issue_ids: Collection[int] = (),
    author_ids: Collection[str] = (),
) -> DataFrame:
    """Return `find_worklogs` rows with `running_seconds` per lookup, accumulated by date, then ID."""
    matched_df = materialize(find_worklogs(fact_df, issue_ids, author_ids))
    return with_running_total(
        matched_df,
        ["kind", "lookup_value"],
        "worklog_id",
        "coalesce(time_spent_seconds, 0)",
        "running_seconds",
        first_by=["trx_date"],
    )
