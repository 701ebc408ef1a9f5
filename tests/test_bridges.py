"""Test link and subtask bridge table merges against hand-calculated rows and full rebuilds."""

import logging
from datetime import date
from itertools import pairwise
from random import Random

import pytest

from effortbook.core.bridges import BRIDGES
from effortbook.loads.raw import raw_table
from effortbook.plans import increments, warehouse
from effortbook.plans.models import Models
from effortbook.storage.merging import synchronize, upsert
from effortbook.storage.tables import Store
from tests.comparison import collect_sorted_rows
from tests.odd_deliveries import make_deliveries_df, parse_utc_timestamp, issue
from tests.small_portfolio import ADA, BO, DONE, RUNNING


@pytest.fixture(autouse=True)
def only_merges(caplog):
    """Fail the test if a bridge table merge falls back to a full rebuild and diff."""
    caplog.set_level(logging.INFO, increments.__name__)
    yield
    assert not [
        record
        for record in caplog.get_records("call")
        if record.name == increments.__name__
    ]


def make_link_fields(*target_keys: str | None) -> dict:
    """Build issue fields that list each target as both a blocked issue and a subtask."""
    return {
        "links": [{"link_type": "Blocks", "outward_key": key} for key in target_keys],
        "subtasks": [
            {"subtask_key": key, "status_name": "Open"} for key in target_keys
        ],
    }


def merge(store: Store, day: int, *issues: dict) -> None:
    upsert(
        raw_table(store, "issues"),
        make_deliveries_df(store.spark, "issues", [*issues]),
        ["issue_id"],
    )
    warehouse.merge_bridges(store, None, date(2026, 6, day))


def assert_matches_full_rebuild(store: Store) -> None:
    rebuilt_models = Models(
        store.spark, lambda _: raw_table(store, "issues").read(), date(2026, 6, 30)
    )
    for name in BRIDGES:
        assert collect_sorted_rows(store.table(name).read()) == collect_sorted_rows(
            rebuilt_models.to_store(name)
        )


def test_bridge_rows_update_when_target_issue_changes(store):
    merge(
        store,
        1,
        issue(1, project_key="AA", **make_link_fields("AA-2", "AA-3", "AA-4")),
        issue(2, project_key="AA", status=RUNNING, assignee=ADA),
        issue(4, project_key="AA", status=RUNNING),
    )
    # Target 2 is resolved, target 3 arrives late in another project, and target 4 changes its key.
    merge(
        store,
        2,
        issue(
            2,
            project_key="AA",
            status=DONE,
            assignee=BO,
            resolved=parse_utc_timestamp("2026-01-12 12:00"),
        ),
        issue(3, project_key="BB", status=RUNNING),
        issue(4, project_key="AA", status=RUNNING, issue_key="BB-1"),
    )
    assert collect_sorted_rows(store.table("map_issue_links").read()) == [
        (1, 0, "AA-1", "Blocks", "outward", "AA-2", 2, "Done", False, False),
        (1, 1, "AA-1", "Blocks", "outward", "AA-3", 3, "In Progress", True, True),
        (1, 2, "AA-1", "Blocks", "outward", "AA-4", None, None, False, False),
    ]
    assert collect_sorted_rows(store.table("map_issue_subtasks").read()) == [
        (1, 0, "AA-1", "AA-2", "Open", 2, "bo", False, False, 2.5),
        (1, 1, "AA-1", "AA-3", "Open", 3, None, False, True, None),
        (1, 2, "AA-1", "AA-4", "Open", None, None, False, False, None),
    ]
    change_log_df = warehouse.read_bridge_change_log(store).filter("position = 0")
    assert collect_sorted_rows(
        change_log_df, "day(run_date)", "model", "action", "changed_columns"
    ) == [
        (2, "map_issue_links", "updated", "is_active_blocker,target_status"),
        (
            2,
            "map_issue_subtasks",
            "updated",
            "assignee_id,is_in_progress,resolution_days",
        ),
    ]


def test_single_field_updates_and_deletes_match_full_rebuild(store):
    rng, table = Random(4), raw_table(store, "issues")

    def make_random_fields() -> dict:
        keys = [None, *(f"AA-{rng.randrange(400)}" for _ in range(6))]
        return {
            **make_link_fields(*rng.sample(keys, rng.randrange(4))),
            "issue_key": keys[-1],
            "issue_type": rng.choice(["Task", "Task", "Çalışan", None]),
            "project_key": rng.choice(["AA", "BB", None]),
            "status": rng.choice([RUNNING, DONE, None]),
            "assignee": rng.choice([ADA, BO, None]),
            "created": parse_utc_timestamp(f"2026-01-0{rng.randint(1, 9)}"),
            "resolved": parse_utc_timestamp(f"2026-02-0{rng.randint(1, 9)}"),
        }

    issues = [issue(issue_id, **make_random_fields()) for issue_id in range(900)]
    merge(store, 1, *issues[:880])
    updated_issues = [
        row | dict(rng.sample([*make_random_fields().items()], 1))
        for row in issues[:880:4]
    ]
    merge(store, 2, *updated_issues, *issues[880:])
    assert_matches_full_rebuild(store)

    # The next merge has to process two loads at once: the deletes and the upsert.
    synchronize(table, table.read().filter("issue_id % 10 > 0"), ["issue_id"])
    merge(store, 3, *issues[:100])
    assert_matches_full_rebuild(store)


def test_merge_rewrites_only_partitions_of_affected_source_issues(store):
    ids = [1, 1_000_000, 2_000_000, 3_000_000]
    merge(
        store,
        1,
        *(
            issue(source_id, **make_link_fields(f"AA-{target_id}"))
            for source_id, target_id in pairwise(ids)
        ),
    )
    folders_before = {name: set(store.table(name).data_folders()) for name in BRIDGES}
    merge(
        store,
        2,
        issue(1, summary="Reworded", **make_link_fields("AA-1000000")),
        issue(3_000_000),
    )
    for name, folders in folders_before.items():
        assert (
            len(folders) == 3
            and len(folders - set(store.table(name).data_folders())) == 1
        )
    assert (
        collect_sorted_rows(warehouse.read_bridge_change_log(store), "issue_id")
        == [(2_000_000,)] * 2
    )


def test_merge_handles_bridge_tables_that_start_and_end_empty(store):
    for day, fields in enumerate(
        [{}, make_link_fields("AA-1"), make_link_fields()], start=1
    ):
        merge(store, day, issue(1, **fields))
    assert_matches_full_rebuild(store)
    changes = collect_sorted_rows(
        warehouse.read_bridge_change_log(store), "day(run_date)", "action"
    )
    assert changes == [(2, "inserted")] * 2 + [(3, "deleted")] * 2
