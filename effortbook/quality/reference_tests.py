"""Declarative referential integrity tests for facts, bridge tables and the issue dimension."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from effortbook.functions.numbers import total
from effortbook.functions.sql import literal, aliased_columns
from effortbook.operators.joins import attach
from effortbook.quality.stored_models import StoredModels
from effortbook.storage.tables import Store

RESULTS_TABLE = "reference_test_results"


class ForeignKey(NamedTuple):
    """A model column whose non-null values must exist in the referenced dimension column."""

    model: str
    column_name: str
    target_model: str
    target_column: str


_PROJECT_KEY_TARGET = ("dim_projects", "project_key")
_USER_ID_TARGET = ("dim_users", "user_id")
_ISSUE_KEY_TARGET = ("dim_issues", "issue_key")

FOREIGN_KEYS = (
    ForeignKey("dim_issues", "project_id", "dim_projects", "project_id"),
    ForeignKey("dim_issues", "assignee_id", *_USER_ID_TARGET),
    ForeignKey("dim_issues", "reporter_id", *_USER_ID_TARGET),
    ForeignKey("fact_issues", "project_key", *_PROJECT_KEY_TARGET),
    ForeignKey("fact_project_budget", "project_key", *_PROJECT_KEY_TARGET),
    ForeignKey("fact_worklogs", "project_key", *_PROJECT_KEY_TARGET),
    ForeignKey("fact_worklogs", "author_id", *_USER_ID_TARGET),
    ForeignKey("fact_worklogs", "issue_key", *_ISSUE_KEY_TARGET),
    ForeignKey("snapshot_worklogs", "project_key", *_PROJECT_KEY_TARGET),
    ForeignKey("snapshot_worklogs", "author_id", *_USER_ID_TARGET),
    ForeignKey("map_issue_links", "source_key", *_ISSUE_KEY_TARGET),
    ForeignKey("map_issue_links", "target_key", *_ISSUE_KEY_TARGET),
    ForeignKey("map_issue_subtasks", "parent_key", *_ISSUE_KEY_TARGET),
    ForeignKey("map_issue_subtasks", "subtask_key", *_ISSUE_KEY_TARGET),
)


def check_stored_foreign_keys(store: Store) -> DataFrame:
    """Validate `FOREIGN_KEYS` against a warehouse and save the results.

    `failures` counts orphaned rows and `missing_values` counts their distinct key values. A test
    whose model or dimension is not stored has the status 'NOT RUN' and no counts.
    """
    models = StoredModels(store)

    def evaluate_foreign_key(foreign_key: ForeignKey) -> DataFrame:
        model, column, target_model, target_column = foreign_key
        labels = {"model": model, "column_name": column, "target_model": target_model}
        counts = _count_orphans(
            models.columns(model, column), models.columns(target_model, target_column)
        )
        return models.judged(counts, model, target_model).select(
            *aliased_columns(
                **{name: literal(value) for name, value in labels.items()}
            ),
            "*",
        )

    return models.save_results(RESULTS_TABLE, map(evaluate_foreign_key, FOREIGN_KEYS))


def _count_orphans(source_keys: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Count orphaned rows, aggregating by key before the join to avoid skew from hot keys."""
    key_counts = source_keys.toDF("value").groupBy("value").count()
    joined_df = attach(
        key_counts, target_keys.toDF("value").distinct(), "value", ["true AS is_found"]
    )
    is_orphan = "value IS NOT NULL AND is_found IS NULL"
    return joined_df.agg(
        *aliased_columns(
            rows_tested=total("count"),
            null_rows=total("count", where="value IS NULL"),
            failures=total("count", where=is_orphan),
            missing_values=f"count_if({is_orphan})",
        )
    )
