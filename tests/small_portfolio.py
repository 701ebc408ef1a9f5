"""A synthetic portfolio small enough to calculate expected results by hand.

Epic 1 is the parent of story 2, which is the parent of task 3. In June the story moves to project
20 and epic 4, project 20 changes tribe, and Bo's account takes on Ada's email address.
"""

import json
from datetime import date
from pathlib import Path

from tests.odd_deliveries import (
    parse_utc_timestamp,
    issue,
    make_worklog,
    write_deliveries,
)

WORKDAY_SECONDS = 28_800
ADA = {"account_id": "ada", "display_name": "Ada"}
RENAMED_ADA = {"account_id": "ada", "display_name": "Ada L"}
BO = {"account_id": "bo", "display_name": "Bo"}
TO_DO, RUNNING, DONE = (
    {"name": name, "category": name} for name in ("To Do", "In Progress", "Done")
)


def _make_project(
    project_id: int, key: str, tribe: str, loaded: str = "2026-01-01"
) -> dict:
    return {
        "project_id": project_id,
        "loaded_at": parse_utc_timestamp(loaded),
        "project_key": key,
        "project_name": f"Project {key}",
        "category": "Customer",
        "properties": [{"prop_key": "pp-Tribe", "prop_value": tribe}],
    }


def _make_account(name: str, email: str, loaded: str = "2026-01-01") -> dict:
    return {
        "account_id": name.lower(),
        "loaded_at": parse_utc_timestamp(loaded),
        "display_name": name,
        "email": email,
        "active": True,
    }


def _make_list_item(
    item_id: int, list_name: str, loaded: str, fields_json: str
) -> dict:
    timestamps = dict.fromkeys(["loaded_at", "modified"], parse_utc_timestamp(loaded))
    return {
        "item_id": item_id,
        "list_name": list_name,
        "item_fields": fields_json,
        **timestamps,
    }


def _make_upload(
    upload_id: int, dataset: str, file_name: str, content: str, **overrides
) -> dict:
    return {
        "upload_id": upload_id,
        "dataset": dataset,
        "file_name": file_name,
        "sheets": [{"content": content}],
        **overrides,
    }


def _make_planning_fields(story_points: float, *sprint_ids) -> str:
    sprints = [
        {"id": sprint_id, "name": f"Sprint {sprint_id}"} for sprint_id in sprint_ids
    ]
    return json.dumps({"customfield_10037": story_points, "customfield_10020": sprints})


def _make_story(loaded: str, status: dict, **overrides) -> dict:
    defaults = {
        "issue_type": "Story",
        "project_id": 10,
        "project_key": "AA",
        "parent_key": "AA-1",
        "created": parse_utc_timestamp("2026-04-10"),
        "assignee": ADA,
        "custom_fields": _make_planning_fields(5, 7, 9, 7),
    }
    return issue(2, loaded, status=status, **defaults | overrides)


def write_small_portfolio(folder: Path) -> str:
    """Write the portfolio's source tables to `folder` and return its path."""
    registry_fields = {
        "Title": "AA",
        "Archived": False,
        "Folder": {"Path": "/aa"},
        "Domains": [
            {"LookupValue": "x"},
            {"LookupValue": None},
            3,
            {"LookupValue": "x"},
        ],
    }
    header = "project_key,budget_k,fiscal_year,Budget K\n"
    budget_rows = " AA ,1,2026,4\nAA,1,2026,6.0\nAA,,26,x\nQ,,,\n,,,7"
    return write_deliveries(
        folder,
        projects=[
            *[_make_project(10, "AA", "North")] * 2,
            _make_project(20, "BB", "South"),
            _make_project(20, "BB", "West", "2026-06-29"),
        ],
        accounts=[
            _make_account("Ada", "ada@example.com"),
            _make_account("Bo", "bo@example.com"),
            _make_account("Bo", "ADA@example.com", "2026-06-01 12:00"),
        ],
        hr_records=[
            {
                "record_id": 1,
                "created_at": parse_utc_timestamp("2024-01-01"),
                "user_name": "Ada",
                "email": "ada@example.com",
                "team": "Core",
                "sourcing": "Inhouse",
                "exit_date": date(2025, 1, 6),
                "form_fields": '{"manager_director": "Cy"}',
            },
        ],
        issues=[
            issue(
                1, issue_type="Epic", summary="First", project_id=10, project_key="AA"
            ),
            _make_story("2026-04-10", TO_DO),
            _make_story("2026-04-12", RUNNING),
            *[_make_story("2026-04-15", DONE)] * 2,
            _make_story("2026-05-20", RUNNING),
            _make_story(
                "2026-06-10", DONE, project_id=20, project_key="BB", parent_key="AA-4"
            ),
            issue(
                3,
                project_id=10,
                project_key="AA",
                parent_key="AA-2",
                status=TO_DO,
                assignee=ADA,
                due_date=date(2026, 6, 29),
                custom_fields=_make_planning_fields(3, 8, "9", 1.5),
            ),
            issue(4, "2026-06-05", issue_type="Epik", summary="Second", project_id=20),
            issue(5, project_id=99, project_key="ZZ", project_name="Old name"),
            issue(
                6,
                "2026-01-11",
                project_id=99,
                project_key="GONE",
                project_name="Renamed",
            ),
            issue(7, project_key="ZZZ"),
            issue(7, "2026-06-01", project_key="ZZZ", status=DONE),
            issue(8, project_key="ZZZ"),
            issue(8, "2026-06-20", issue_type="Çalışan"),
        ],
        worklogs=[
            make_worklog(
                1, "2025-01-02", seconds=WORKDAY_SECONDS // 4, issue_id=5, author=ADA
            ),
            make_worklog(
                2, "2025-01-03", seconds=WORKDAY_SECONDS, issue_id=7, author=RENAMED_ADA
            ),
            *[
                make_worklog(
                    3,
                    "2026-04-13",
                    seconds=WORKDAY_SECONDS,
                    issue_id=2,
                    issue_key="AA-2",
                    author=ADA,
                )
            ]
            * 2,
            make_worklog(
                4,
                "2026-05-04",
                seconds=WORKDAY_SECONDS // 2,
                issue_id=3,
                issue_key="AA-3",
                author=BO,
            ),
            make_worklog(
                5,
                "2026-05-05",
                started="2026-06-02",
                seconds=-WORKDAY_SECONDS,
                issue_id=404,
                author=ADA,
            ),
            make_worklog(
                6, "2026-05-06", seconds=WORKDAY_SECONDS, issue_id=1, issue_key="AA-1"
            ),
            make_worklog(
                6,
                "2026-06-15",
                "2026-05-06",
                2 * WORKDAY_SECONDS,
                issue_id=1,
                issue_key="AA-1",
            ),
            make_worklog(7, "2026-05-07", issue_id=1),
            make_worklog(7, "2026-06-16", started="2026-08-01", issue_id=1),
        ],
        issue_types=[{"type_id": 1, "title": "story", "capex_opex": "Capitalized"}],
        calc_periods=[
            {"period_code": code}
            for code in ("2026-04", "2026-05", "2026-06", "2026-07", "2025-13")
        ],
        holidays=[
            {"holiday_date": date(2025, 1, 1), "expected_days": 0},
            {"holiday_date": date(2025, 1, 2), "expected_days": 0.5},
        ],
        list_items=[
            _make_list_item(
                1, "project_registry", "2025-12-01", json.dumps(registry_fields)
            ),
            _make_list_item(
                2,
                "project_registry",
                "2026-02-01",
                '{"Title": "AA ", "Archived": "true"}',
            ),
            _make_list_item(3, "project_risks", "2025-12-01", '{"Title": "AA"}'),
            _make_list_item(3, "project_risks", "2026-02-01", '{"Title": '),
            _make_list_item(
                4, "team_map", "2025-12-01", '{"Title": "AA", "Team": "Old"}'
            ),
            _make_list_item(
                4, "team_map", "2026-02-01", '{"Title": "AA", "Team": "New"}'
            ),
        ],
        uploads=[
            _make_upload(1, "plan", "a.csv", header + budget_rows),
            _make_upload(2, "plan", "b.csv", f"{header}BB,1,2026,1", activate=False),
            _make_upload(
                3, "other", "c.json", '[{"project_key": "BB", "fiscal_year": 2025}]'
            ),
        ],
    )
