"""Flattening of nested issue tracker payloads."""

from pyspark.sql import DataFrame

from effortbook.functions.numbers import nan_to_null


def flatten(table_name: str, payloads: DataFrame) -> DataFrame:
    """Flatten a table's payloads. Most tables are already flat and are returned unchanged."""
    flattener = {"issues": flatten_issues, "worklogs": flatten_worklogs}.get(table_name)
    return flattener(payloads) if flattener else payloads


def flatten_worklogs(payloads: DataFrame) -> DataFrame:
    """Flatten the `author` and `update_author` structs into top-level columns."""
    return payloads.selectExpr(
        "worklog_id",
        "loaded_at",
        "issue_id",
        "issue_key",
        *_flatten_person("author"),
        *_flatten_person("update_author"),
        "started",
        "time_spent",
        "time_spent_seconds",
        "created",
        "updated",
        "note",
    )


def flatten_issues(payloads: DataFrame) -> DataFrame:
    """Flatten the status, person and budget structs into top-level columns, leaving arrays intact."""
    return payloads.selectExpr(
        "issue_id",
        "loaded_at",
        "issue_key",
        "project_id",
        "project_key",
        "project_name",
        "parent_id",
        "parent_key",
        "summary",
        "issue_type",
        "priority",
        "resolution",
        "coalesce(is_subtask, false) AS is_subtask",
        "status.name AS status_name",
        "status.category AS status_category",
        *_flatten_person("assignee"),
        *_flatten_person("reporter"),
        *_flatten_person("creator"),
        "created",
        "updated",
        "resolved",
        "due_date",
        "estimate_seconds",
        "description",
        "labels",
        "custom_fields",
        "links",
        "subtasks",
        "to_json(labels) AS labels_json",
        f"{nan_to_null('budget.person_days')} AS budget_person_days",
        "budget.project_choice",
        "budget.budget_year",
    )


def _flatten_person(role: str) -> tuple[str, str]:
    return f"{role}.account_id AS {role}_id", f"{role}.display_name AS {role}_name"
