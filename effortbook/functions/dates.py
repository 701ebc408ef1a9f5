"""Date expressions. Days, weeks and periods use UTC regardless of the session time zone."""

from datetime import date

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def day_literal(day: date) -> str:
    """Return a SQL date literal."""
    return f"DATE '{day.isoformat()}'"


def day_start(day: date) -> str:
    """Return a SQL timestamp literal for midnight UTC at the start of `day`."""
    return f"TIMESTAMP '{day.isoformat()} 00:00:00Z'"


def period_code(day: date, months_later: int = 0) -> str:
    """Return the accounting period ('yyyy-MM') of `day`, offset by `months_later` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + months_later, 12)
    return f"{year:04d}-{month + 1:02d}"


def period_start(period: str) -> date:
    """Return the first day of an accounting period."""
    return date.fromisoformat(f"{period}-01")


def one_year_before(day: date) -> date:
    """Return the same date in the previous year, or 28 February for a leap day."""
    is_leap_day = (day.month, day.day) == (2, 29)
    return day.replace(year=day.year - 1, day=28 if is_leap_day else day.day)


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def period_of(day: str) -> str:
    """Return the accounting period of a date."""
    return f"left(string({day}), 7)"


def utc_period(timestamp: str) -> str:
    """Return the accounting period of a timestamp in UTC."""
    return period_of(utc_day(timestamp))


def week_start(day: str) -> str:
    """Return the Monday on or before a date."""
    return f"trunc({day}, 'week')"


def month_start(day: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"trunc({day}, 'month')"


def micros_between(start: str, end: str) -> str:
    """Return the number of microseconds from `start` to `end`."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def days_between(start: str, end: str) -> str:
    """Return the signed, fractional number of days from `start` to `end`."""
    return f"({micros_between(start, end)} / {SECONDS_PER_DAY * MICROS_PER_SECOND})"
