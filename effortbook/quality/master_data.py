"""Completeness checks for master data and bookings."""

from pyspark.sql import DataFrame

from effortbook.functions.numbers import total
from effortbook.functions.sql import array_of, literal, aliased_columns
from effortbook.functions.text import is_empty
from effortbook.operators.frames import union_by_name
from effortbook.operators.joins import lookup, anti_join
from effortbook.storage.scratch import materialize

PROJECT_GAP_CONDITIONS = {
    "projects_without_name_or_key": "project_name IS NULL OR project_key IS NULL",
    "projects_without_customer": is_empty("customer"),
    "projects_without_it_domain": is_empty("it_domain"),
    "projects_without_financial_code": is_empty("financial_code"),
}
USER_GAP_CONDITIONS = {
    "users_without_team": is_empty("team"),
    "users_without_team_or_name": "team IS NULL OR display_name IS NULL",
    "users_without_manager": is_empty("manager_director"),
}


def count_data_gaps(
    projects: DataFrame,
    users: DataFrame,
    staff_forms: DataFrame,
    issues: DataFrame,
    bookings: DataFrame,
) -> DataFrame:
    """Return one row per check with the number of failing projects, users, worklogs or issues."""
    enriched_users = _with_manager(users, staff_forms)
    unclassified_expr = total("worklogs", where="capex_opex IS NULL")
    issue_totals = materialize(
        bookings.groupBy("issue_key").agg(
            *aliased_columns(unclassified=unclassified_expr)
        )
    )
    issues_without_worklogs = anti_join(
        issues.filter("is_open AND NOT is_subtask"), issue_totals, "issue_key"
    )
    return union_by_name(
        [
            _unpivot_counts(
                projects,
                **{
                    name: f"count_if({condition})"
                    for name, condition in PROJECT_GAP_CONDITIONS.items()
                },
            ),
            _unpivot_counts(
                enriched_users,
                **{
                    name: f"count_if({condition})"
                    for name, condition in USER_GAP_CONDITIONS.items()
                },
            ),
            _unpivot_counts(
                issue_totals, worklogs_without_capex_opex=total("unclassified")
            ),
            _unpivot_counts(
                issues_without_worklogs,
                open_issues_without_worklogs="count(DISTINCT issue_key)",
            ),
        ]
    )


def find_incomplete_records(
    projects: DataFrame, users: DataFrame, staff_forms: DataFrame
) -> DataFrame:
    """Return the projects and users counted by `count_data_gaps`, one row per failed check."""

    def explode_failures(
        rows: DataFrame, conditions: dict[str, str], *columns: str
    ) -> DataFrame:
        failed_checks = array_of(
            f"IF({condition}, {literal(name)}, NULL)"
            for name, condition in conditions.items()
        )
        return rows.selectExpr(
            f"explode(array_compact({failed_checks})) AS check_name", *columns
        )

    project_columns = ("project_key", "project_name")
    user_columns = ("display_name", "email", "is_active", "hr_record_id")
    return union_by_name(
        [
            explode_failures(
                projects, PROJECT_GAP_CONDITIONS, "project_id", *project_columns
            ),
            explode_failures(
                _with_manager(users, staff_forms),
                USER_GAP_CONDITIONS,
                "user_id",
                *user_columns,
            ),
        ]
    ).select("check_name", "project_id", "user_id", *project_columns, *user_columns)


def _with_manager(users: DataFrame, staff_forms: DataFrame) -> DataFrame:
    return lookup(
        users, staff_forms, {"hr_record_id": "record_id"}, ["manager_director"]
    )


def _unpivot_counts(rows: DataFrame, **counts: str) -> DataFrame:
    return rows.agg(*aliased_columns(**counts)).unpivot(
        [], list(counts), "check_name", "offenders"
    )
