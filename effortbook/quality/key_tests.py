"""Declarative not-null and uniqueness tests for model keys."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from effortbook.functions.numbers import total
from effortbook.functions.sql import array_of, literal, aliased_columns, struct_of
from effortbook.operators.frames import union_by_name
from effortbook.quality.stored_models import STATUS, StoredModels
from effortbook.staging.lists import TYPED_LISTS
from effortbook.storage.tables import Store

RESULTS_TABLE = "stored_key_test_results"


@dataclass(frozen=True)
class UniqueKey:
    """Columns of a model that must be non-null and unique together.

    If `combination` is set, each column gets its own not-null test and uniqueness is null-safe.
    """

    model: str
    columns: tuple[str, ...]
    combination: bool = False


# Keys tested on every warehouse run.
MAIN_KEYS = (
    UniqueKey("stage_issues", ("issue_id",)),
    UniqueKey("stage_issues", ("issue_key",)),
    UniqueKey("dim_projects", ("project_id",)),
    UniqueKey("dim_users", ("user_id",)),
    UniqueKey("fact_worklogs", ("worklog_id",)),
    UniqueKey("fact_project_budget", ("issue_id",)),
    UniqueKey("effort_adjustments", ("period", "project_id"), combination=True),
)
DECLARED_KEYS = (
    *MAIN_KEYS,
    UniqueKey("stage_projects", ("project_id",)),
    UniqueKey("stage_project_properties", ("project_id", "prop_key")),
    UniqueKey("stage_users", ("user_id",)),
    UniqueKey("stage_custom_fields", ("issue_id", "field_id")),
    UniqueKey("load_hr_records", ("record_id",)),
    UniqueKey("issue_types", ("type_id",)),
    *(UniqueKey(name, ("item_id",)) for name in TYPED_LISTS),
    UniqueKey("dim_hr", ("user_name",)),
    UniqueKey("dim_calendar", ("calendar_date",)),
    UniqueKey("dim_issues", ("issue_id",)),
    UniqueKey("dim_issues", ("issue_key",)),
    UniqueKey("fact_issues", ("issue_id",)),
    UniqueKey("fact_issues", ("issue_key",)),
    UniqueKey("fact_project_budget", ("issue_key",)),
    UniqueKey("snapshot_worklogs", ("snapshot_period", "worklog_id")),
    UniqueKey("map_issue_links", ("source_issue_id", "position")),
    UniqueKey("map_issue_subtasks", ("parent_issue_id", "position")),
)


def check_stored_keys(store: Store) -> DataFrame:
    """Run all declared key tests against a warehouse and save the results.

    A test whose model is not stored has the status 'NOT RUN' and no counts.
    """
    models = StoredModels(store)
    results = (
        models.judged(
            _evaluate_key(models.columns(key.model, *key.columns), key), key.model
        )
        for key in DECLARED_KEYS
    )
    return models.save_results(RESULTS_TABLE, results)


def run_key_tests(
    load_model: Callable[[str], DataFrame], keys: Iterable[UniqueKey] = MAIN_KEYS
) -> DataFrame:
    """Return one row per test with its failure count: null-key rows or duplicate key values."""
    return union_by_name(
        _evaluate_key(load_model(key.model), key) for key in keys
    ).selectExpr("*", STATUS)


def _evaluate_key(df: DataFrame, key: UniqueKey) -> DataFrame:
    def build_result(column_name: str, test_name: str, failures_expr: str) -> str:
        return struct_of(
            column_name=literal(column_name),
            test_name=literal(test_name),
            rows_tested=total("count"),
            failures=failures_expr,
        )

    key_label = ",".join(key.columns)
    null_conditions = {column: f"{column} IS NULL" for column in key.columns}
    if key.combination:
        results = [
            build_result(name, "not_null", total("count", condition))
            for name, condition in null_conditions.items()
        ]
        results.append(
            build_result(key_label, "unique_combination", "count_if(count > 1)")
        )
    else:
        has_null = " OR ".join(null_conditions.values())
        results = [
            build_result(key_label, "not_null", total("count", has_null)),
            build_result(
                key_label, "unique", f"count_if(count > 1 AND NOT ({has_null}))"
            ),
        ]
    return (
        df.groupBy(*key.columns)
        .count()
        .agg(*aliased_columns(results=array_of(results)))
        .selectExpr(f"{literal(key.model)} AS model", "inline(results)")
    )
