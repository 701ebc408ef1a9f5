"""Point-in-time join of worklogs to HR records.

The worklog fact uses the team from each author's latest staff record. This module uses the record
in effect on the worklog date, which also exposes work logged outside any employment period.
"""

from pyspark.sql import DataFrame

from effortbook.core.dimensions import FORMER_USER
from effortbook.functions.dates import utc_day
from effortbook.functions.sql import case_when, literal, aliased_columns
from effortbook.operators.intervals import interval_join
from effortbook.operators.joins import lookup

_HR_RECORD_COLUMNS = ("record_id", "team", "unit", "sourcing")
_AUTHOR_DAY_KEYS = ["author_name", "trx_date"]


def match_worklogs_to_hr_records(
    worklogs: DataFrame, hr_records: DataFrame
) -> DataFrame:
    """Join each worklog by author name to the HR record in effect on the worklog date.

    If several records match, use the latest one created on or before that date, falling back to
    the earliest created. Ties go to the highest record ID. `placement` is one of 'employed',
    'no_record', 'before_start', 'after_exit' or 'between'.

    Records under the name shared by closed accounts, or that end before they start, are ignored.
    The interval join runs on distinct (author, date) pairs rather than individual worklogs.
    """
    valid_records = hr_records.filter(
        f"user_name != {literal(FORMER_USER)} AND coalesce(start_date <= exit_date, true)"
    ).withColumnRenamed("user_name", "author_name")
    matches = interval_join(
        worklogs.select(*_AUTHOR_DAY_KEYS).distinct(),
        valid_records,
        *_AUTHOR_DAY_KEYS,
        ("start_date", "exit_date"),
        [*_HR_RECORD_COLUMNS, "created_at"],
    )
    already_created = f"{utc_day('created_at')} <= trx_date"
    created_micros = "unix_micros(created_at)"
    precedence = f"struct({already_created}, IF({already_created}, {created_micros}, -{created_micros}), record_id)"
    daily_matches = matches.groupBy(*_AUTHOR_DAY_KEYS).agg(
        *aliased_columns(
            covering="count(*)",
            chosen=f"max_by(struct({', '.join(_HR_RECORD_COLUMNS)}), {precedence})",
        )
    )
    employment_ranges = valid_records.groupBy("author_name").agg(
        *aliased_columns(
            has_records="true",
            joined="IF(any(start_date IS NULL), NULL, min(start_date))",
            parted="IF(any(exit_date IS NULL), NULL, max(exit_date))",
        )
    )
    placement = case_when(
        {
            "has_records IS NULL": "'no_record'",
            "covering > 0": "'employed'",
            "trx_date < joined": "'before_start'",
            "trx_date > parted": "'after_exit'",
        },
        otherwise="'between'",
    )
    enriched = lookup(worklogs, daily_matches, _AUTHOR_DAY_KEYS, ["covering", "chosen"])
    return lookup(
        enriched, employment_ranges, "author_name", ["has_records", "joined", "parted"]
    ).select(
        "worklog_id",
        "trx_date",
        "author_name",
        "person_days",
        *aliased_columns(placement=placement, covering_records="coalesce(covering, 0)"),
        "chosen.*",
    )
