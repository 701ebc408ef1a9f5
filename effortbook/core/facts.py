"""Worklog, issue and budget fact tables."""

from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce

from effortbook.core.dimensions import aggregate_logged_time
from effortbook.functions.dates import day_literal, period_of, utc_day, utc_period
from effortbook.functions.numbers import (
    SECONDS_PER_HOUR,
    person_days,
    rounded_ratio,
    fill_nulls_with_zero,
)
from effortbook.functions.sql import aliased_columns, translate
from effortbook.operators.joins import attach, fits_broadcast, lookup, skew_aware_lookup
from effortbook.storage.layout import Layout
from effortbook.storage.merging import upsert
from effortbook.storage.tables import Table
from effortbook.threads import map_concurrently

WORKLOG_COLUMNS = (
    "worklog_id",
    "period",
    "trx_date",
    "issue_id",
    "issue_key",
    "issue_type",
    "capex_opex",
    "epic_id",
    "project_id",
    "category",
    "tribe",
    "customer",
    "author_id",
    "author_name",
    "team",
    "unit",
    "sourcing",
    "upper_unit",
    "exit_date",
    "time_spent_seconds",
    "hours",
    "person_days",
)

# The finest grain at which the effort marts group worklogs.
BOOKING_KEYS = ("period", "project_id", "issue_type", "sourcing", "capex_opex")

# Lets a merge rewrite only the changed ID blocks within a period, and supports point lookups of
# worklogs by author or issue.
WORKLOG_LAYOUT = Layout(
    "period",
    "worklog_id",
    lookup_columns=("author_id", "issue_id"),
    audited_columns=(*BOOKING_KEYS, "time_spent_seconds"),
)
ISSUE_LAYOUT = Layout(key="issue_id")

# Source columns the fact reads in addition to the worklog ID, and the join keys for its lookups.
SOURCE_COLUMNS = (
    "issue_id",
    "issue_key",
    "author_id",
    "author_name",
    "started",
    "time_spent_seconds",
)
LOOKUP_KEYS = ("issue_id", "author_id", "author_name")

# Worklog fact columns populated by issue or author lookups.
_ISSUE_CONTEXT_COLUMNS = (
    "issue_key",
    "issue_type",
    "capex_opex",
    "epic_id",
    "project_id",
    "project_key",
    "category",
    "tribe",
    "customer",
)
CONTEXT_COLUMNS = (
    *_ISSUE_CONTEXT_COLUMNS,
    "team",
    "unit",
    "sourcing",
    "upper_unit",
    "exit_date",
)
DETAIL_CONTEXT_COLUMNS = (
    "issue_key",
    "issue_type",
    "capex_opex",
    "team",
    "unit",
    "sourcing",
)

# Lookup model name -> (join keys, columns it provides).
_ISSUE_LOOKUPS = {
    "cost_classes": ({"lower(issue_type)": "type_key"}, ["capex_opex"]),
    "stage_projects": ({"project_id": "project_id"}, ["category", "tribe", "customer"]),
}
_AUTHOR_LOOKUPS = {
    "stage_users": ({"author_id": "user_id"}, ["team", "unit"]),
    "dim_hr": ({"author_name": "user_name"}, ["sourcing", "upper_unit", "exit_date"]),
}
LOOKUP_COLUMNS_BY_MODEL = {
    "raw_issues": ["issue_key", "issue_type", "project_id", "project_key"],
    **{
        name: columns
        for name, (_, columns) in (_ISSUE_LOOKUPS | _AUTHOR_LOOKUPS).items()
    },
}

_EFFORT_EXPRESSIONS = {
    "hours": rounded_ratio("time_spent_seconds", str(SECONDS_PER_HOUR), 2),
    "person_days": person_days("time_spent_seconds"),
}

# Issue status category -> budget request status. Unmapped categories default to "Pending".
BUDGET_STATUSES = {"Done": "Completed", "In Progress": "Active"}


def prepare_worklogs(worklogs: DataFrame, today: date) -> DataFrame:
    """Filter to worklogs dated on or before `today` and add date, period and effort columns."""
    return (
        worklogs.selectExpr("*", f"{utc_day('started')} AS trx_date")
        .filter(f"trx_date <= {day_literal(today)}")
        .selectExpr(
            "worklog_id",
            "trx_date",
            "issue_id",
            "author_id",
            "author_name",
            "time_spent_seconds",
            "issue_key AS own_key",
            f"{period_of('trx_date')} AS period",
            *(f"{expr} AS {name}" for name, expr in _EFFORT_EXPRESSIONS.items()),
        )
    )


def bookings(
    worklogs: DataFrame, context_columns: Collection[str], per: Collection[str]
) -> DataFrame:
    """Aggregate prepared worklogs by period, `per` and the join keys `context_columns` require.

    Each resulting row (a booking) has the `worklogs` count, total `time_spent_seconds` and
    `last_day`. Aggregating before the lookups avoids join skew, since even the busiest issue or
    author is reduced to a few rows.
    """
    group_keys = ["period", *per]
    if "issue_key" in context_columns:
        group_keys.append("own_key")
    for on, columns in [
        (["issue_id"], _ISSUE_CONTEXT_COLUMNS),
        *_AUTHOR_LOOKUPS.values(),
    ]:
        if set(columns) & set(context_columns):
            group_keys.extend(on)
    return worklogs.groupBy(*dict.fromkeys(group_keys)).agg(
        *aliased_columns(
            worklogs="count(*)",
            time_spent_seconds="sum(time_spent_seconds)",
            last_day="max(trx_date)",
        )
    )


def to_bookings(fact: DataFrame) -> DataFrame:
    """Convert worklog fact rows to bookings of one worklog each."""
    return fact.selectExpr("*", "1L AS worklogs", "trx_date AS last_day")


def with_context(
    df: DataFrame,
    get_model: Callable[[str], DataFrame],
    context_columns: Collection[str],
    hot_keys: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Enrich prepared worklogs or bookings with `context_columns`; unmatched lookups yield nulls.

    `get_model` returns a model by name and is called only for the required models. Issue-level
    lookups are joined to the issues first, so the worklogs need only one join to get them. For
    unaggregated worklogs, `hot_keys` can map each of the `LOOKUP_KEYS` to its skewed values, which
    are then joined separately.
    """

    def join_lookup(
        left_df: DataFrame, lookup_df: DataFrame, on: dict, columns: list[str]
    ) -> DataFrame:
        if hot_keys is None:
            return lookup(left_df, lookup_df, on, columns)
        [key] = on
        return skew_aware_lookup(
            left_df, lookup_df, on, columns, hot_keys[key], "worklog_id"
        )

    if issue_columns := [
        column for column in _ISSUE_CONTEXT_COLUMNS if column in context_columns
    ]:
        df = join_lookup(
            df,
            _enrich_issues(get_model, context_columns),
            {"issue_id": "issue_id"},
            issue_columns,
        )
    if "issue_key" in context_columns:
        df = df.withColumn("issue_key", coalesce("own_key", "issue_key"))
    return _with_lookups(
        df.drop("own_key"), _AUTHOR_LOOKUPS, get_model, context_columns, join_lookup
    )


def with_full_context(
    worklogs: DataFrame,
    get_model: Callable[[str], DataFrame],
    find_hot_keys: Callable[[Sequence[str]], Mapping[str, Sequence[str]]],
    repartition_for_write: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Enrich prepared worklogs with all context columns, minimizing row width in each shuffle.

    Lookup models are checked for size, and those small enough to broadcast are joined last, after
    `repartition_for_write` has distributed the rows by output file. For the remaining joins,
    `find_hot_keys` returns the skewed values of each join key.
    """
    lookups = _ISSUE_LOOKUPS | _AUTHOR_LOOKUPS

    def can_broadcast(name: str) -> bool:
        on, columns = lookups[name]
        return fits_broadcast(get_model(name).select(*on.values(), *columns))

    broadcast_flags = map_concurrently(worklogs.sparkSession, can_broadcast, lookups)
    broadcast_lookups = {
        name: lookups[name] for name, fits in zip(lookups, broadcast_flags) if fits
    }
    deferred_columns = {
        column for _, columns in broadcast_lookups.values() for column in columns
    }
    hot_keys = find_hot_keys(
        [
            key
            for key in LOOKUP_KEYS
            if all(key not in on for on, _ in broadcast_lookups.values())
        ]
    )
    df = repartition_for_write(
        with_context(
            worklogs, get_model, set(CONTEXT_COLUMNS) - deferred_columns, hot_keys
        )
    )
    df = _with_lookups(
        df,
        broadcast_lookups,
        lambda name: broadcast(get_model(name)),
        deferred_columns,
        attach,
    )
    return df.withColumns(
        {name: F.expr(expr) for name, expr in _EFFORT_EXPRESSIONS.items()}
    )


def worklog_details(
    worklogs: DataFrame, issues: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Add readable project and epic names to worklogs that have `DETAIL_CONTEXT_COLUMNS`."""
    issues_with_epic_name = attach(issues, hierarchy, "issue_id", ["epic_name"])
    lookup_columns = ["project_key", "project_name", "epic_name"]
    return lookup(worklogs, issues_with_epic_name, "issue_id", lookup_columns).select(
        "worklog_id",
        "trx_date",
        "period",
        "project_key",
        "project_name",
        "issue_key",
        "issue_type",
        "capex_opex",
        "epic_name",
        "author_name",
        "team",
        "unit",
        "sourcing",
        "hours",
        "person_days",
    )


def build_issue_fact(
    issues_with_epic: DataFrame, projects: DataFrame, worklogs: DataFrame
) -> DataFrame:
    """Return one row per issue with its tribe, epic and total logged time."""
    total_columns = ["total_worklogs", "total_seconds"]
    issues = attach(
        issues_with_epic,
        aggregate_logged_time(worklogs, "issue_id"),
        "issue_id",
        total_columns,
    )
    return lookup(issues, projects, "project_id", ["tribe"]).select(
        "issue_id",
        "issue_key",
        "project_key",
        *aliased_columns(period=utc_period("created")),
        "updated",
        "status_category",
        "is_done",
        "tribe",
        "epic_id",
        *aliased_columns(**fill_nulls_with_zero(*total_columns)),
    )


def refresh_issue_fact(
    table: Table, fact: DataFrame, run: int, replace: bool = False, **properties
) -> None:
    """Upsert issues updated after the table's high-water mark.

    Run a full refresh instead if `replace` is set or the table does not exist.
    """
    fact = fact.selectExpr("*", f"{run} AS written_by_run")
    if replace or not table.exists():
        table.replace(fact, **properties)
        return
    [high_water_mark] = table.read().selectExpr("unix_micros(max(updated))").first()
    if high_water_mark is not None:
        fact = fact.filter(f"updated > timestamp_micros({high_water_mark})")
    upsert(table, fact, ["issue_id"], **properties)


def build_budget_fact(current_issues: DataFrame, projects: DataFrame) -> DataFrame:
    """Join budget requests to projects by name, repeating a request for each matching project."""
    requests = current_issues.filter("issue_type = 'Budget'").select(
        "issue_id",
        "issue_key",
        "budget_year",
        "project_choice",
        "budget_person_days",
        *aliased_columns(
            budget_status=translate(
                "status_category", BUDGET_STATUSES, otherwise="'Pending'"
            )
        ),
    )
    lookup_columns = ["project_id", "project_key", "tribe", "customer"]
    return lookup(
        requests, projects, {"project_choice": "project_name"}, lookup_columns
    ).select(
        "issue_id",
        "project_id",
        "issue_key",
        "budget_year",
        "budget_status",
        "project_choice",
        "budget_person_days",
        "tribe",
        "customer",
        "project_key",
    )


def _enrich_issues(
    get_model: Callable[[str], DataFrame], context_columns: Collection[str]
) -> DataFrame:
    issues = get_model(
        "issues_with_epic" if "epic_id" in context_columns else "work_issues"
    )
    return _with_lookups(issues, _ISSUE_LOOKUPS, get_model, context_columns)


def _with_lookups(
    df: DataFrame,
    lookups: dict,
    get_model: Callable[[str], DataFrame],
    context_columns: Collection[str],
    join_fn: Callable[..., DataFrame] = lookup,
) -> DataFrame:
    for name, (on, columns) in lookups.items():
        if requested_columns := [
            column for column in columns if column in context_columns
        ]:
            df = join_fn(df, get_model(name), on, requested_columns)
    return df
