"""Tests for the warehouse jobs and their CLI. The invalid batch is synthetic."""

from datetime import date

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from effortbook.plans import warehouse
from effortbook.quality.key_tests import check_stored_keys
from effortbook.reports.people import build_timesheet_overview
from effortbook.reports.queries import (
    effort_dashboard,
    home_kpi_tiles,
    project_activity,
    rolling_timesheet_summary,
    timesheet_cards,
    timesheet_dashboard,
    weekly_workload,
    worklog_statements,
)
from effortbook.sql_statements import load_statements
from effortbook.staging.lists import TYPED_LISTS
from effortbook.storage.tables import Store
from tests.comparison import collect_sorted_rows

FIRST_DAY = date(2026, 6, 1)
TODAY = date(2026, 6, 30)
DERIVED_TABLES = [
    name for layer in ("staging", "core", "mart") for name in warehouse.LAYERS[layer]
]


def get_last_run_statuses(store: Store) -> dict[str, str]:
    """Return the status of each step in the latest run."""
    run_log = store.journal(warehouse.RUN_LOG_TABLE)
    return dict(
        collect_sorted_rows(run_log.read(run_log.numbers()[-1:]), "step", "status")
    )


def test_publish_refuses_to_overwrite_table_it_does_not_own(spark, store, tmp_path):
    spark.sql(f"CREATE DATABASE their_core LOCATION '{tmp_path}/theirs'")
    spark.range(3).write.saveAsTable("their_core.dim_hr")
    store.table("dim_hr").replace(spark.range(1), built_for=str(TODAY))
    with pytest.raises(FileExistsError, match="their_core.dim_hr"):
        warehouse.publish(store, prefix="their_")
    assert spark.table("their_core.dim_hr").count() == 3
