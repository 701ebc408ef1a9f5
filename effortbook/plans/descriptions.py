"""Catalog descriptions of the published tables and their main columns."""

TABLE_DESCRIPTIONS = {
    "stage_projects": "One row per project, with its portfolio attributes and distribution flags.",
    "stage_users": "One row per tracker account, with its newest staff record.",
    "stage_issues": "The latest version of each work issue, with its texts in plain form.",
    "stage_custom_fields": "One row per issue and custom field, with a readable value.",
    "issue_hierarchy": "Five levels of ancestors and the nearest epic of each work issue.",
    "dim_calendar": "One row per day, with its period's lock and the work expected on it.",
    "dim_hr": "The best staff record per user name, and a stand-in for closed accounts.",
    "dim_users": "One row per user, with their issues and logged time.",
    "dim_projects": "One row per project, with its issues, people, completion and hours.",
    "dim_issues": "One row per work issue, with its cost class, links, subtasks and age.",
    "fact_worklogs": "One row per time entry, with its issue, epic, project and person.",
    "fact_project_budget": "Budget requests, once for each project of the name they give.",
    "map_issue_links": "One row per entry of an issue's links, with both ends.",
    "map_issue_subtasks": "One row per parent and subtask, with the subtask's progress.",
    "missing_effort": "The working days on which a person logged less than expected.",
    "distributed_efforts_all": "Effort per project and month once shared work is allocated.",
    "financial_dashboard_all": "Allocated and operation effort with project attributes.",
}

COLUMN_DESCRIPTIONS = {
    "actual_days": "Person-days logged on the day.",
    "age_days": "Days from the issue's creation to the day of the last refresh.",
    "author_id": "Account that logged the time; refers to dim_users.user_id.",
    "author_name": "Display name under which the time was logged.",
    "budget_person_days": "Person-days requested.",
    "budget_status": "Pending, Active or Completed, by the status of the request.",
    "calendar_date": "The day, in UTC.",
    "capex_opex": "Cost class of the issue type: Capitalized or Expensed.",
    "category": "Kind of project, such as Customer or Product.",
    "completion_pct": "Done issues as a percentage of all.",
    "customer": "Customer that the project works for.",
    "description_text": "The opening of the description, as plain text.",
    "entry_pct": "Logged time as a percentage of the expected.",
    "epic_id": "Nearest epic among the issue and five levels of its ancestors.",
    "exit_date": "Last day of employment, if any.",
    "expected_days": "Person-days of work that the calendar expects on the day.",
    "field_id": "The tracker's key of the custom field.",
    "field_value": "The field's value as people read it.",
    "final_effort": "Person-days after team and support work is allocated.",
    "hours": "Length in hours, rounded to two decimals.",
    "is_active_blocker": "Whether the link is a block and its target is not done.",
    "is_overdue": "Whether the issue is open past its due date.",
    "is_period_locked": "Whether the day's accounting month is closed.",
    "issue_id": "The tracker's id of the issue, which never changes.",
    "issue_key": "Project key and number; changes when the issue moves.",
    "issue_type": "Type of the issue, such as Story or Bug.",
    "link_type": "Kind of link, such as Blocks or Relates.",
    "missing_days": "Expected less logged person-days.",
    "parent_issue_id": "Issue that lists the subtask.",
    "period": "Accounting month, as yyyy-MM in UTC.",
    "person_days": "Length in working days of eight hours.",
    "project_id": "The tracker's id of the project.",
    "project_key": "Short code of the project, with which its issue keys begin.",
    "resolution_days": "Days from creation to resolution.",
    "source_issue_id": "Issue that lists the link.",
    "sourcing": "Whether the person is Inhouse or Outsource.",
    "status_category": "To Do, In Progress or Done.",
    "team": "Team of the person, by their staff record.",
    "time_spent_seconds": "Length as delivered; may be null or negative.",
    "total_hours": "Hours logged in all, rounded to two decimals.",
    "tribe": "Group of teams that owns the project.",
    "trx_date": "Day on which the work began, in UTC.",
    "upper_unit": "Division of the person, by their staff record.",
    "user_id": "The tracker's id of the account.",
    "user_name": "Display name that ties a staff record to worklogs.",
    "worklog_id": "The tracker's id of the time entry.",
}
