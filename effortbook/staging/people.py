"""Enrich tracker accounts with their staff records."""

from pyspark.sql import DataFrame

from effortbook.functions.text import is_blank
from effortbook.operators.joins import lookup
from effortbook.operators.latest import get_latest_records

_STAFF_COLUMNS = ("hr_status", "team", "unit", "upper_unit", "sourcing", "exit_date")


def join_staff_records(accounts: DataFrame, hr_records: DataFrame) -> DataFrame:
    """Left join each account to its latest staff record, matching email case-insensitively."""
    staff_df = hr_records.filter(f"NOT {is_blank('email')}").selectExpr(
        "lower(email) AS address",
        "record_id",
        "created_at",
        "name_surname",
        *_STAFF_COLUMNS,
    )
    latest_df = get_latest_records(
        staff_df, ["address"], "struct(created_at, record_id)"
    )
    lookup_columns = ["record_id", "name_surname", *_STAFF_COLUMNS]
    return lookup(
        accounts, latest_df, {"lower(email)": "address"}, lookup_columns
    ).selectExpr(
        "account_id AS user_id",
        "display_name",
        "email",
        "coalesce(name_surname, display_name) AS full_name",
        "IF(hr_status = 'Inactive', false, active) AS is_active",
        "record_id IS NOT NULL AS has_hr_data",
        "record_id AS hr_record_id",
        *_STAFF_COLUMNS,
    )
