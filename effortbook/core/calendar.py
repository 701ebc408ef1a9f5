"""Calendar and accounting period dimensions, including expected person-days per date."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from effortbook.functions.dates import (
    day_literal,
    period_code,
    period_of,
    period_start,
    week_start,
)
from effortbook.functions.numbers import nan_to_null
from effortbook.functions.sql import literal

CALENDAR_START = date(2020, 1, 1)


def build_period_dimension(periods: DataFrame, today: date) -> DataFrame:
    """Return accounting periods through the current month, with date ranges and lock status."""
    is_valid_period = f"period RLIKE {literal(r'\A[0-9]{4}-(0[1-9]|1[0-2])\z')}"
    return periods.filter(
        f"{is_valid_period} AND period <= {literal(period_code(today))}"
    ).selectExpr(
        "period",
        "period_name",
        "is_locked",
        "lock_date",
        "try_cast(concat(period, '-01') AS date) AS period_start",
        "last_day(period_start) AS period_end",
    )


def build_working_calendar(
    holidays: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per date in the inclusive range, with its expected person-days.

    A holiday's value takes precedence over the default of 0 on weekends and 1 on weekdays.
    """
    days = holidays.sparkSession.range(
        0, (end_date - start_date).days + 1, 1, 1
    ).selectExpr(f"date_add({day_literal(start_date)}, int(id)) AS calendar_date")
    return with_expected_days(days, holidays).selectExpr(
        "calendar_date",
        f"{period_of('calendar_date')} AS period",
        "is_weekend",
        "holiday_name",
        "expected_days",
    )


def with_expected_days(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add `is_weekend`, `holiday_name` and `expected_days` based on `calendar_date`."""
    # Safe to broadcast: there is at most one holiday per date.
    holiday_lookup = broadcast(
        holidays.withColumnRenamed("holiday_date", "calendar_date")
    )
    is_weekend = "weekday(calendar_date) >= 5"
    return df.join(holiday_lookup, "calendar_date", "left").selectExpr(
        *df.columns,
        f"{is_weekend} AS is_weekend",
        "holiday_name",
        f"coalesce({nan_to_null('expected_days')}, IF({is_weekend}, 0D, 1D)) AS expected_days",
    )


def build_calendar_dimension(
    periods: DataFrame, holidays: DataFrame, today: date
) -> DataFrame:
    """Return every date through the current month end, with date parts, period lock and holiday."""
    month_end = period_start(period_code(today, 1)) - timedelta(days=1)
    days = build_working_calendar(holidays, CALENDAR_START, month_end)
    # Safe to broadcast: there is one period per month.
    return days.join(broadcast(periods), "period", "left").selectExpr(
        "calendar_date",
        "int(replace(string(calendar_date), '-')) AS date_key",
        "period",
        "concat(year(calendar_date), '-Q', quarter(calendar_date)) AS year_quarter",
        "weekofyear(calendar_date) AS iso_week",
        "dayofweek(calendar_date) - 1 AS day_of_week",
        "date_format(calendar_date, 'EEEE') AS day_name",
        f"{week_start('calendar_date')} AS week_start",
        "last_day(calendar_date) AS month_end",
        "trunc(calendar_date, 'quarter') AS quarter_start",
        "is_weekend",
        "is_locked AS is_period_locked",
        "holiday_name",
        "expected_days",
        f"{week_start('calendar_date')} = {week_start(day_literal(today))} AS is_current_week",
        f"period = {literal(period_code(today))} AS is_current_month",
    )
