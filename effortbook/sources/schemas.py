"""Schema definitions for all source datasets."""

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Maps each finance sheet to its measures and the name pattern of their twelve monthly columns.
SHEET_MEASURE_COLUMNS = {
    "adjustment": {"amount": "{month}_adjusted"},
    "capex_ratio": {
        "ratio_capex": "ratio_{month}_capex",
        "ratio_opex": "ratio_{month}_opex",
    },
    "operation": {"planned": "{month}_planned", "actual": "{month}_actual"},
}

_SHEET_BASE_SCHEMA = "row_id bigint, sheet string, sheet_year int, project_id bigint, project_name string"
_PERSON_TYPE = "struct<account_id string, display_name string>"


def build_sheet_schema(*sheets: str) -> str:
    """Build the DDL schema string for the given finance sheets."""
    measure_columns = (
        f"{pattern.format(month=month)} double"
        for sheet in sheets
        for pattern in SHEET_MEASURE_COLUMNS[sheet].values()
        for month in MONTHS
    )
    return ", ".join([_SHEET_BASE_SCHEMA, *measure_columns])


SCHEMAS = {
    "worklogs": f"""
        worklog_id bigint, loaded_at timestamp, issue_id bigint, issue_key string,
        author {_PERSON_TYPE}, update_author {_PERSON_TYPE}, started timestamp, time_spent string,
        time_spent_seconds bigint, created timestamp, updated timestamp, note string""",
    "issues": f"""
        issue_id bigint, loaded_at timestamp, issue_key string, project_id bigint,
        project_key string, project_name string, parent_id bigint, parent_key string,
        summary string, issue_type string, is_subtask boolean, priority string,
        status struct<name string, category string>, resolution string,
        assignee {_PERSON_TYPE}, reporter {_PERSON_TYPE}, creator {_PERSON_TYPE},
        created timestamp, updated timestamp, resolved timestamp, due_date date,
        estimate_seconds bigint, description string, labels array<string>, custom_fields string,
        links array<struct<link_type string, outward_key string, inward_key string>>,
        subtasks array<struct<subtask_key string, summary string, status_name string>>,
        budget struct<person_days double, project_choice string, budget_year int>""",
    "projects": """
        project_id bigint, loaded_at timestamp, project_key string, project_name string,
        description string, project_type string, category string, is_private boolean,
        properties array<struct<prop_key string, prop_value string>>""",
    "accounts": """
        account_id string, loaded_at timestamp, display_name string, email string,
        account_type string, active boolean, time_zone string, locale string""",
    "hr_records": """
        record_id bigint, created_at timestamp, user_name string, name_surname string,
        email string, hr_status string, start_date date, exit_date date, team string, unit string,
        upper_unit string, sourcing string, form_fields string""",
    "month_sheets": build_sheet_schema(*SHEET_MEASURE_COLUMNS),
    "list_items": """
        item_id bigint, loaded_at timestamp, list_name string, modified timestamp,
        item_fields string""",
    "uploads": """
        upload_id bigint, dataset string, uploaded_at timestamp, uploaded_by string,
        file_name string, csv_delimiter string, activate boolean, restore_version int,
        sheets array<struct<sheet_name string, content string>>""",
    "job_runs": """
        run_id bigint, job_name string, job_kind string, schedule string, status string,
        created_at timestamp, started_at timestamp, completed_at timestamp""",
    "issue_types": """
        type_id bigint, title string, capex_opex string, type_category string, active string""",
    "calc_periods": "period_code string, title string, lock_flag string, lock_date timestamp",
    "holidays": "holiday_date date, holiday_name string, holiday_type string, expected_days double",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
