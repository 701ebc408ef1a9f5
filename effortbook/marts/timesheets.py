"""Comparison of logged time with the expected time from the working calendar."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from effortbook.core.calendar import build_working_calendar
from effortbook.functions.dates import day_literal, month_start, period_of
from effortbook.functions.numbers import (
    SECONDS_PER_PERSON_DAY,
    percentage,
    person_days,
    safe_divide,
    total,
    totals,
)
from effortbook.functions.sql import aliased_columns
from effortbook.operators.frames import repartition_for_fanout, union_by_name
from effortbook.operators.joins import lookup
from effortbook.storage.scratch import materialize

# Employee columns required by the report, in addition to ID and name.
EMPLOYEE_CONTEXT = ("team", "upper_unit", "exit_date")


def aggregate_logged_days(worklogs: DataFrame) -> DataFrame:
    """Sum logged time per author ID, name and day, and materialize it for downstream steps."""
    return materialize(
        worklogs.filter("author_id IS NOT NULL")
        .groupBy("author_id", "author_name", "trx_date")
        .agg(*aliased_columns(seconds=total("time_spent_seconds")))
    )


def get_employees(daily_totals: DataFrame) -> DataFrame:
    """Return the distinct ID and name pairs of authors who logged time."""
    return daily_totals.select("author_id", "author_name").distinct()


def find_shortfall_days(
    employees: DataFrame,
    daily_totals: DataFrame,
    holidays: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Find working days in the range, up to each employee's exit, with less time than expected.

    Employees are joined to their logged time at monthly grain before the months are exploded into
    days, so the largest intermediate result is never shuffled.
    """
    monthly_logs = (
        daily_totals.select("*", *aliased_columns(period=period_of("trx_date")))
        # The input is already summed per day, so each author-month is small. Both aggregations
        # reuse this shuffle.
        .repartition("author_id", "period")
        .groupBy("author_id", "period", "trx_date")
        .agg(*aliased_columns(**totals("seconds")))
        .groupBy("author_id", "period")
        .agg(
            *aliased_columns(
                seconds_on="map_from_entries(collect_list(struct(trx_date, seconds)))"
            )
        )
    )
    employees = repartition_for_fanout(
        employees, "author_id", "author_name"
    ).selectExpr("*", "date(NULL) AS start_date")
    employee_months = _explode_employment_months(employees, first_day, last_day)
    employee_months = lookup(
        employee_months, monthly_logs, ["author_id", "period"], ["seconds_on"]
    )
    return (
        _with_calendar(employee_months, holidays, first_day, last_day)
        .selectExpr("*", "inline(days) AS (trx_date, expected_days)")
        .filter("expected_days > 0 AND trx_date BETWEEN since AND through")
        .selectExpr("*", "coalesce(seconds_on[trx_date], 0) AS seconds")
        .select(
            "author_id",
            "author_name",
            "trx_date",
            "period",
            "team",
            "upper_unit",
            "expected_days",
            *aliased_columns(
                actual_days=person_days("seconds"),
                missing_days="expected_days - actual_days",
                entry_pct=percentage(
                    "seconds", f"expected_days * {SECONDS_PER_PERSON_DAY}"
                ),
            ),
        )
        .filter("entry_pct < 100")
    )


def compute_team_capacity(
    employees: DataFrame,
    worklogs: DataFrame,
    holidays: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Compute headcount, available and logged person-days, and utilization per team and month."""
    team_members = employees.filter("team != ''")
    capacity_expr = """
        aggregate(days, 0D, (so_far, day) ->
            so_far + IF(day.calendar_date BETWEEN since AND through, day.expected_days, 0))"""
    employee_months = _explode_employment_months(team_members, first_day, last_day)
    capacity_df = _with_calendar(employee_months, holidays, first_day, last_day).select(
        "team", "period", *aliased_columns(capacity=capacity_expr)
    )
    author_totals = worklogs.groupBy("author_name", "period").agg(
        *aliased_columns(**totals("time_spent_seconds"))
    )
    logged_df = lookup(
        author_totals, team_members, {"author_name": "user_name"}, ["team"], "inner"
    )
    return (
        union_by_name([capacity_df, logged_df])
        .groupBy("team", "period")
        .agg(
            *aliased_columns(
                headcount="count(capacity)",
                capacity_days=total("capacity"),
                logged_days=person_days(total("time_spent_seconds")),
            )
        )
        .select(
            "*",
            *aliased_columns(
                utilization_pct=safe_divide("100 * logged_days", "capacity_days")
            ),
        )
    )


def _explode_employment_months(
    employees: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per employee and month of employment within the date range.

    `since` and `through` are the employment dates clamped to that range.
    """
    return (
        employees.selectExpr(
            "*",
            f"greatest(start_date, {day_literal(first_day)}) AS since",
            f"least(exit_date, {day_literal(last_day)}) AS through",
        )
        .filter("since <= through")
        .selectExpr(
            "*", f"explode(sequence({month_start('since')}, through, INTERVAL 1 MONTH))"
        )
        .selectExpr("* EXCEPT (col)", f"{period_of('col')} AS period")
    )


def _with_calendar(
    employee_months: DataFrame, holidays: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Add a `days` array of the dates in each row's period and their expected person-days."""
    calendar = (
        build_working_calendar(holidays, first_day, last_day)
        .groupBy("period")
        .agg(
            *aliased_columns(
                days="sort_array(collect_list(struct(calendar_date, expected_days)))"
            )
        )
    )
    # Safe to broadcast: the calendar has one row per month.
    return employee_months.join(broadcast(calendar), "period")
