"""People dashboards: timesheets, workload and the employee directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, asc, desc, explode, expr, inline, struct, when

from effortbook.functions.dates import week_start
from effortbook.functions.numbers import to_hours, safe_divide, total, totals
from effortbook.functions.sql import literal, aliased_columns
from effortbook.marts import timesheet_summary
from effortbook.operators.breakdowns import explode_breakdowns
from effortbook.operators.frames import create_literal_df, union_by_name
from effortbook.operators.joins import lookup
from effortbook.operators.ranking import with_top_rank
from effortbook.reports.filters import Selection

MONTHLY_BREAKDOWNS = {
    "team": "team",
    "upper_unit": "upper_unit",
    "employee": "author_name",
    "team_period": "concat(period, '/', team)",
}

# Inclusive day-of-month range for each of the month's four weekly buckets.
MONTH_WEEKS = {"week1": (1, 7), "week2": (8, 14), "week3": (15, 21), "week4": (22, 31)}

# Monthly hours above or below which an employee is over- or under-allocated.
HIGH_HOURS_THRESHOLD = 160
LOW_HOURS_THRESHOLD = 80


def build_timesheet_overview(
    missing_effort: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Aggregate timesheet metrics per selection, in total and by day, team, division and employee.

    Distinct employee counts come from aggregating per employee first. Every breakdown except the
    daily one uses monthly pre-aggregates, which avoids duplicating the daily rows per breakdown.
    """
    selection_labels = [
        when(selection.condition(), name) for name, selection in selections.items()
    ]
    daily_df = (
        missing_effort.withColumn("selection", explode(array(*selection_labels)))
        .filter("selection IS NOT NULL")
        .selectExpr(
            "*",
            "IF(weekday(trx_date) < 5, expected_days, 0) AS weekday_expected",
            "1 AS days",
            "int(actual_days > 0) AS days_worked",
        )
    )
    metric_columns = [
        "expected_days",
        "weekday_expected",
        "actual_days",
        "missing_days",
    ]
    sum_exprs = aliased_columns(
        **totals(*metric_columns, "entry_pct", "days", "days_worked")
    )
    monthly_df = daily_df.groupBy(
        "selection", "author_name", "team", "upper_unit", "period"
    ).agg(*sum_exprs)
    # Placeholder rows ensure that a selection with no matching days still gets a total row.
    placeholder_df = create_literal_df(
        daily_df.sparkSession,
        [{"selection": name} for name in selections],
        "selection string",
    )
    breakdown_df = union_by_name(
        [
            daily_df.selectExpr(
                "*", "'day' AS breakdown", "string(trx_date) AS member"
            ),
            explode_breakdowns(
                union_by_name([monthly_df, placeholder_df]), MONTHLY_BREAKDOWNS
            ),
        ]
    )
    return (
        breakdown_df.filter("selection IS NOT NULL")
        .groupBy("selection", "breakdown", "member", "author_name")
        .agg(*sum_exprs)
        .groupBy("selection", "breakdown", "member")
        .agg(
            *aliased_columns(
                **totals(*metric_columns),
                avg_entry_pct=safe_divide("sum(entry_pct)", "sum(days)"),
                employees="count(author_name)",
                active_employees="count(author_name) FILTER (WHERE days_worked > 0)",
            )
        )
    )


def get_overview_from_summary(
    summary: DataFrame, missing_effort: DataFrame, selections: Mapping[str, Selection]
) -> DataFrame:
    """Compute the same result as `build_timesheet_overview` from the stored summary.

    Selections must be within the summary's grain. Full months use its monthly rows. Partial months
    use its daily rows, except in the employee breakdown, which reads them from `missing_effort`.
    """
    group_keys = ("selection", "breakdown", "member")
    full_months = {
        name: selection.whole_months() for name, selection in selections.items()
    }
    selection_structs = [
        struct(
            when(selection.condition(), name).alias("selection"),
            full_months[name].condition().alias("is_whole"),
        )
        for name, selection in selections.items()
    ]
    member_exprs = {
        name: f"IF(is_month = is_whole, {member}, NULL)"
        for name, member in {"total": "'all'", **MONTHLY_BREAKDOWNS}.items()
    }
    member_exprs["day"] = "IF(is_month, NULL, string(trx_date))"
    stack_args = ", ".join(
        f"'{name}', {member}" for name, member in member_exprs.items()
    )
    # Placeholder rows ensure that a selection with no matching days still gets a total row.
    placeholder_rows = [
        dict(zip(group_keys, (name, "total", "all"))) for name in selections
    ]
    dfs = [
        summary.select("*", inline(array(*selection_structs)))
        .filter("selection IS NOT NULL")
        .selectExpr(
            "*", f"stack({len(member_exprs)}, {stack_args}) AS (breakdown, member)"
        ),
        create_literal_df(
            summary.sparkSession,
            placeholder_rows,
            ", ".join(f"{name} string" for name in group_keys),
        ),
    ]
    for name, selection in selections.items():
        if selection != full_months[name]:
            partial_months_df = missing_effort.filter(
                selection.condition() & ~full_months[name].condition()
            )
            label_columns = aliased_columns(
                selection=literal(name), breakdown="'employee'", member="author_name"
            )
            dfs.append(
                timesheet_summary.to_single_name_summary(partial_months_df).select(
                    "*", *label_columns
                )
            )
    breakdown_df = union_by_name(dfs).filter("member IS NOT NULL")
    # Detail rows don't use the employee's bitmap position from the summary, so cap the count at 1.
    capped_counts = {
        name: expr(f"IF(breakdown = 'employee', least({name}, 1), {name})")
        for name in timesheet_summary.BITMAP_COLUMNS
    }
    return (
        timesheet_summary.aggregate_metrics(breakdown_df, group_keys)
        .withColumns(capped_counts)
        .drop("short_days")
    )


def pivot_missing_days_by_week(missing_effort: DataFrame) -> DataFrame:
    """Sum missing person-days per author name and month, with one column per week of the month."""
    week_exprs = {
        week: f"sum(missing_days) FILTER (WHERE day(trx_date) BETWEEN {first_day} AND {last_day})"
        for week, (first_day, last_day) in MONTH_WEEKS.items()
    }
    return (
        missing_effort.filter("author_name IS NOT NULL")
        .groupBy("author_name", "period")
        .agg(*aliased_columns(**week_exprs, total_missing="sum(missing_days)"))
    )


def aggregate_weekly_hours(worklogs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sum logged hours per account and week, excluding authors with no matching account."""
    weekly_df = worklogs.groupBy(
        *aliased_columns(user_id="author_id", week_start=week_start("trx_date"))
    ).agg(*aliased_columns(hours_logged=to_hours(total("time_spent_seconds"))))
    return lookup(
        weekly_df, accounts, {"user_id": "account_id"}, ["display_name"], "inner"
    ).select("user_id", "week_start", "display_name", "hours_logged")


def assign_workload_bands(
    month_worklogs: DataFrame, accounts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Assign each known account a workload band by its monthly hours and rank the `top_n` busiest."""
    hours_df = month_worklogs.groupBy(*aliased_columns(user_id="author_id")).agg(
        *aliased_columns(hours_logged=to_hours(total("time_spent_seconds")))
    )
    enriched_df = lookup(
        hours_df,
        accounts,
        {"user_id": "account_id"},
        ["display_name", "email"],
        "inner",
    )
    banded_df = enriched_df.selectExpr(
        "user_id",
        "display_name",
        "email",
        "hours_logged",
        f"""CASE WHEN hours_logged > {HIGH_HOURS_THRESHOLD} THEN 'over'
                 WHEN hours_logged < {LOW_HOURS_THRESHOLD} THEN 'under' ELSE 'balanced' END AS band""",
    )
    return with_top_rank(
        banded_df, "user_id", [desc("hours_logged"), asc("user_id")], top_n
    )


def build_employee_directory(
    users: DataFrame, staff_forms: DataFrame, user_metrics: DataFrame
) -> DataFrame:
    """Return every user with their organizational units, managers and total hours."""
    manager_columns = ["manager_director", "manager_deputy_gm"]
    enriched_df = lookup(
        users, staff_forms, {"hr_record_id": "record_id"}, manager_columns
    )
    return lookup(enriched_df, user_metrics, "user_id", ["total_hours"]).select(
        "user_id",
        "display_name",
        "email",
        "team",
        "unit",
        "upper_unit",
        *manager_columns,
        "sourcing",
        "is_active",
        "hr_status",
        "total_hours",
    )
