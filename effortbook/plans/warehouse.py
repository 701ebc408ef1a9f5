"""Warehouse tables and the jobs that load and refresh them.

Every table records its run date and the versions of its input tables. A step is skipped if these
are unchanged, so jobs are idempotent and can be rerun after completing or being interrupted. A
refresh incrementally merges the staging tables, the issue dimension, the bridge tables and the
worklog fact, and applies the deltas to the running totals of logged time. Other tables are rebuilt
when an input changes or, if they are date-dependent, when the run date does. Dimensions and effort
marts are rebuilt from the running totals without scanning worklogs.
"""

import logging
from collections.abc import Callable, Iterable
from datetime import date
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame

from effortbook.core.bridges import BRIDGES
from effortbook.core.facts import (
    SOURCE_COLUMNS,
    ISSUE_LAYOUT,
    WORKLOG_LAYOUT,
    refresh_issue_fact,
)
from effortbook.core.snapshots import get_snapshot_table
from effortbook.core.time_totals import TIME_TOTALS
from effortbook.functions.sql import array_of, literal, aliased_columns
from effortbook.loads.intake import begin_intake
from effortbook.loads.raw import merge_current, raw_table, replace_with_current
from effortbook.operators.changes import compare_totals
from effortbook.operators.frames import create_literal_df, union_by_name
from effortbook.plans import publishing
from effortbook.plans.closing import SNAPSHOTS, take_snapshot
from effortbook.plans.increments import MERGED_MODELS, refresh_model, refresh_totals
from effortbook.plans.models import (
    DATE_INDEPENDENT_MODELS,
    RUN_LOG_TABLE,
    Models,
    stored_to_model,
)
from effortbook.plans.steps import LOG_SCHEMA, Steps
from effortbook.quality.key_tests import run_key_tests
from effortbook.reports.restatements import BOOKED_COLUMNS
from effortbook.settings import REPORTING_DAY
from effortbook.sources.deliveries import (
    RECORD_ID_COLUMNS,
    DeliveryFolder,
    DeliveryFeed,
)
from effortbook.staging.lists import TYPED_LISTS
from effortbook.storage.formats import COMPRESSION
from effortbook.storage.layout import Layout
from effortbook.storage.merging import (
    CHANGE_SCHEMA,
    get_change_journal,
    build_audit_schema,
)
from effortbook.storage.scratch import Scratch
from effortbook.storage.tables import Store, Table
from effortbook.threads import map_concurrently

logger = logging.getLogger(__name__)

TRACKER_SOURCES = (
    "projects",
    "accounts",
    "issues",
    "worklogs",
    "hr_records",
    "issue_types",
)
ALL_SOURCES = (*TRACKER_SOURCES, "calc_periods", "holidays", "month_sheets")
LIST_SOURCES = ("list_items", "issue_types", "calc_periods", "month_sheets")

# User-facing tables, by layer.
LAYERS = {
    "raw": ("raw_projects", "raw_accounts", "raw_issues", "raw_worklogs"),
    "staging": (
        "stage_projects",
        "stage_users",
        "stage_issues",
        "stage_custom_fields",
        "issue_hierarchy",
    ),
    "core": (
        "dim_calendar",
        "dim_hr",
        "dim_users",
        "dim_projects",
        "dim_issues",
        "fact_worklogs",
        "fact_project_budget",
        "map_issue_links",
        "map_issue_subtasks",
    ),
    "mart": ("missing_effort", "distributed_efforts_all", "financial_dashboard_all"),
}

# Also materialized because several tables or tests read them.
SHARED_MODELS = (
    "effort_adjustments",
    "distributed_efforts_2025",
    "distributed_efforts_2026",
)

# Materialized for dashboards and key tests; no downstream table depends on them.
DETAIL_MODELS = (
    "raw_staff_forms",
    "stage_project_properties",
    "fact_issues",
    "timesheet_summary",
)

# Models tracked in the change log, and their lookup tables.
CHANGE_LOGGED_MODELS = ("dim_issues", "fact_worklogs")
_LOOKUP_MODELS = ("stage_projects", "stage_users", "issue_hierarchy", "dim_hr")

QUICK_REFRESH_TABLES = (
    *_LOOKUP_MODELS,
    *CHANGE_LOGGED_MODELS,
    "time_by_author",
    "time_by_issue",
    "dim_projects",
    "dim_users",
)

LIST_MODELS = (
    *TYPED_LISTS,
    "issue_types",
    "calc_periods",
    "effort_adjustments",
    "capex_ratios",
    "operation_effort_variance",
)

KEY_TEST_RESULTS_TABLE = "key_test_results"

_LAYOUTS = {
    "stage_issues": ISSUE_LAYOUT,
    "stage_custom_fields": ISSUE_LAYOUT,
    "issue_hierarchy": ISSUE_LAYOUT,
    "dim_issues": ISSUE_LAYOUT,
    "fact_issues": ISSUE_LAYOUT,
    "fact_worklogs": WORKLOG_LAYOUT,
    **{name: Layout(key=bridge.owner_id) for name, bridge in BRIDGES.items()},
    **{name: totals.layout for name, totals in TIME_TOTALS.items()},
}

# A fact table is published after its dimensions to preserve referential integrity.
_DIMENSIONS_BY_FACT = {"fact_worklogs": ("dim_projects", "dim_users", "dim_issues")}

# Columns the models read from the large raw tables. A run that reads deliveries directly
# materializes them once and shares the result across models.
_READ_COLUMNS = {"raw_issues": ("*",), "raw_worklogs": ("worklog_id", *SOURCE_COLUMNS)}


def initial_load(store: Store, feed: DeliveryFeed, today: date) -> None:
    """Overwrite the raw tables with a full load of the feed and build all downstream tables."""
    _load_and_build_all(store, "initial_load", feed, today, replace=True)


def daily_refresh(store: Store, feed: DeliveryFeed, today: date) -> None:
    """Merge new deliveries and refresh every layer and the open snapshot periods."""
    _load_and_build_all(store, "daily_refresh", feed, today, replace=False)


def quick_refresh(store: Store, feed: DeliveryFeed, today: date) -> None:
    """Merge new tracker data and refresh only the main dimensions and the worklog fact."""
    with WarehouseRun(store, "quick_refresh", today) as run:
        run.load(feed, TRACKER_SOURCES)
        run.build(QUICK_REFRESH_TABLES)


def merge_models(store: Store, feed: DeliveryFeed | None, today: date) -> None:
    """Propagate new deliveries to the issue dimension and the worklog fact. Without a feed,
    propagate only the changes already in the raw tables.
    """
    with WarehouseRun(store, "merge_models", today) as run:
        run.load(feed, TRACKER_SOURCES)
        run.build([*_LOOKUP_MODELS, *CHANGE_LOGGED_MODELS])


def merge_bridges(store: Store, feed: DeliveryFeed | None, today: date) -> None:
    """Like `merge_models`, but propagate issue changes to the link and subtask bridge tables."""
    with WarehouseRun(store, "merge_bridges", today) as run:
        run.load(feed, ["issues"])
        run.build(BRIDGES)


def list_refresh(store: Store, feed: DeliveryFeed, today: date) -> None:
    """Merge the manually maintained lists, overwrite the finance sheets and write typed models.

    Items that fail to parse are excluded and quarantined in `rejected_list_items`.
    """
    with WarehouseRun(store, "list_refresh", today) as run:
        run.load(feed, LIST_SOURCES)
        run.build([*LIST_MODELS, "rejected_list_items"])


def rebuild(store: Store, today: date, raw: DeliveryFolder | None = None) -> None:
    """Rebuild and test the core and mart tables without ingesting, e.g. after a code change.

    Reads the stored raw tables, or the deliveries in `raw` if given. Staging models are registered
    as temporary views instead of being written.
    """
    with WarehouseRun(store, "rebuild", today, raw=raw, force=True) as run:
        marts = (*SHARED_MODELS, *LAYERS["mart"], "timesheet_summary")
        run.build([*LAYERS["core"], *marts], replace=True)
        run.test_keys()
        run.create_views(LAYERS["staging"])


def publish(store: Store, prefix: str = "") -> DataFrame:
    """Register the staging, core and mart tables in the catalog and return the data dictionary."""
    layers = {layer: names for layer, names in LAYERS.items() if layer != "raw"}
    return publishing.publish(store, layers, prefix)


def count_table_rows(store: Store) -> DataFrame:
    """Return the row count of each table in each layer."""
    tables = [
        {"table_name": name, "layer": layer}
        for layer in LAYERS
        for name in LAYERS[layer]
    ]

    def read_labeled_rows(table: dict[str, str]) -> DataFrame:
        labels = {column: literal(value) for column, value in table.items()}
        return (
            store.table(table["table_name"])
            .read()
            .select(*aliased_columns(**labels, is_row="true"))
        )

    placeholder_df = create_literal_df(
        store.spark, tables, "table_name string, layer string"
    )
    labeled_df = union_by_name(
        [*map_concurrently(store.spark, read_labeled_rows, tables), placeholder_df]
    )
    return labeled_df.groupBy("table_name", "layer").agg(
        *aliased_columns(row_count="count(is_row)")
    )


def read_change_log(store: Store) -> DataFrame:
    """Read the inserts, updates and deletes of the `CHANGE_LOGGED_MODELS` from their journals.

    Logs a warning for versions after a table's first that were full rebuilds and so have no entry.
    """

    def read_model_changes(name: str) -> DataFrame:
        table, [key] = store.table(name), MERGED_MODELS[name]
        model_columns = array_of(
            map(literal, stored_to_model(name, table.read(), REPORTING_DAY).columns)
        )
        return _read_logged_changes(store, name, f"{key} bigint").selectExpr(
            "run_date",
            f"'{name}' AS model",
            f"{key} AS row_id",
            "action",
            f"array_join(array_intersect(changed_columns, {model_columns}), ',') AS changed_columns",
        )

    return union_by_name(map(read_model_changes, CHANGE_LOGGED_MODELS)).filter(
        "NOT changed_columns <=> ''"
    )


def read_bridge_change_log(store: Store) -> DataFrame:
    """Like `read_change_log`, for links and subtasks, keyed by issue and `position`."""
    return union_by_name(
        _read_logged_changes(
            store, name, f"{bridge.owner_id} bigint, position int"
        ).selectExpr(
            "run_date",
            f"'{name}' AS model",
            f"{bridge.owner_id} AS issue_id",
            "position",
            "action",
            "array_join(changed_columns, ',') AS changed_columns",
        )
        for name, bridge in BRIDGES.items()
    )


def read_worklog_change_log(store: Store) -> DataFrame:
    """Read the worklog fact's change log, with the old and new month, project and duration."""
    name = "fact_worklogs"
    return _read_logged_changes(
        store, name, build_audit_schema(store.table(name).version(), BOOKED_COLUMNS)
    )


def compare_booked_effort(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare worklog counts and person-days per month and project across two fact versions."""
    return compare_totals(
        {"before": before_df, "after": after_df},
        ["period", "project_id"],
        {"worklogs_{}": "1", "person_days_{}": "person_days"},
    )


def _read_logged_changes(store: Store, name: str, schema: str) -> DataFrame:
    table = store.table(name)
    journal = get_change_journal(table)
    versions = set(range(2, table.version().number + 1))
    logged_versions = versions.intersection(journal.numbers())
    if missing_versions := sorted(versions - logged_versions):
        logger.warning(
            "The change log lacks the versions %s of %s.", missing_versions, name
        )
    return journal.read(logged_versions, f"{schema}, {CHANGE_SCHEMA}")


def _load_and_build_all(
    store: Store, job: str, feed: DeliveryFeed, today: date, replace: bool
) -> None:
    with WarehouseRun(store, job, today) as run:
        run.load(feed, ALL_SOURCES, replace)
        layer_tables = (*LAYERS["staging"], *LAYERS["core"], *LAYERS["mart"])
        run.build(
            [*layer_tables, *TIME_TOTALS, *SHARED_MODELS, *DETAIL_MODELS], replace
        )
        run.take_snapshots()
        run.test_keys()


class WarehouseRun:
    """Context manager for a single job run, with methods that start the job's steps.

    A step reads the output tables of previously started steps and computes any other model itself.
    Exiting the `with` block waits for all steps, appends them to the run log, updates any published
    catalog entries, and raises `StepFailed` if a step did not complete.
    """

    def __init__(
        self,
        store: Store,
        job: str,
        today: date,
        raw: DeliveryFolder | None = None,
        force: bool = False,
    ):
        self._store = store
        self._today = today
        self._raw = raw
        self._force = force
        self._identity = {"run_id": uuid4().hex, "job": job, "today": today}
        self._steps = Steps(store.spark)
        self._current: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in _READ_COLUMNS}

    def __enter__(self) -> "WarehouseRun":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self._steps.wait()
        entries = [self._identity | entry for entry in self._steps.log]
        schema = f"run_id string, job string, today date, {LOG_SCHEMA}"
        self._store.journal(RUN_LOG_TABLE).append(
            create_literal_df(self._store.spark, entries, schema)
        )
        publishing.keep_names_current(self._store)
        if error is None:
            self._steps.raise_first_failure()

    def load(
        self, feed: DeliveryFeed | None, sources: Iterable[str], replace: bool = False
    ) -> None:
        """Merge each source's new deliveries into its raw table, or fully reload if `replace`."""
        for source in sources:
            update = partial(_load_source, source, feed, replace)
            self._steps.start(f"raw_{source}", raw_table(self._store, source), update)

    def build(self, names: Iterable[str], replace: bool = False) -> None:
        """Write the named models as tables. With `replace`, always overwrite instead of merging."""
        for name in sorted(names, key=Models.names().index):
            dimension_steps = set(_DIMENSIONS_BY_FACT.get(name, ())).intersection(
                self._steps.started()
            )
            wait_for_dimensions = partial(self._wait_for, dimension_steps)
            table = self._store.table(
                name, _LAYOUTS.get(name), ready=wait_for_dimensions
            )
            self._derive(name, table, partial(self._write_model, name, replace))

    def take_snapshots(self) -> None:
        """Refresh the open periods of every snapshot."""
        for name in SNAPSHOTS:
            table = get_snapshot_table(self._store, name)
            self._derive(name, table, partial(take_snapshot, name))

    def test_keys(self) -> None:
        """Run the key tests and write their results. A failing test does not fail the step."""
        self._derive(
            KEY_TEST_RESULTS_TABLE,
            self._store.table(KEY_TEST_RESULTS_TABLE),
            _write_key_tests,
        )

    def create_views(self, names: Iterable[str]) -> None:
        """Register the named models as temporary views."""
        models = self._models(self._steps.started(), inputs={})
        for name in names:
            getattr(models, name).createOrReplaceTempView(name)

    def _write_model(
        self, name: str, replace: bool, table: Table, models: Models, **lineage
    ) -> None:
        if name == "fact_issues":
            run_number = table.version().number + 1
            refresh_issue_fact(
                table, models.fact_issues, run_number, replace, **lineage
            )
        elif name in MERGED_MODELS and table.exists() and not replace:
            refresh_model(self._store, name, table, models, **lineage)
        elif name in TIME_TOTALS and table.exists() and not replace:
            refresh_totals(self._store, name, table, models, **lineage)
        elif name == "fact_worklogs":
            repartition = partial(table.gathered, sized_by=models.source("worklogs"))
            table.replace(models.whole_fact(repartition), gather=False, **lineage)
        else:
            table.replace(models.to_store(name), **lineage)

    def _wait_for(self, steps: Iterable[str]) -> None:
        for name in steps:
            self._steps.output(name)

    def _derive(self, name: str, table: Table, write: Callable[..., None]) -> None:
        """Start a step that calls `write(table, models, **lineage)` if stale or forced."""
        upstream_steps = self._steps.started()

        def update(table: Table) -> None:
            if self._force or not self._is_up_to_date(name, table, upstream_steps):
                inputs = {}
                models = self._models(upstream_steps, inputs)
                write(table, models, built_for=str(self._today), built_from=inputs)

        self._steps.start(name, table, update)

    def _is_up_to_date(
        self, name: str, table: Table, upstream_steps: list[str]
    ) -> bool:
        properties = table.properties()
        is_valid_for_date = name in DATE_INDEPENDENT_MODELS or properties.get(
            "built_for"
        ) == str(self._today)
        if not (is_valid_for_date and properties.get("built_from")):
            return False
        return all(
            step in upstream_steps and self._steps.output(step).version == version
            for step, version in properties["built_from"].items()
        )

    def _current_records(self, name: str) -> DataFrame:
        """Materialize the latest records in scratch storage as a substitute for a large raw table."""
        with self._locks[name]:
            if name not in self._current:
                latest_df = self._raw.current(name.removeprefix("raw_")).select(
                    *_READ_COLUMNS[name]
                )
                self._current[name] = Scratch(
                    self._store.spark, COMPRESSION
                ).materialize(latest_df)
        return self._current[name]

    def _models(
        self, upstream_steps: list[str], inputs: dict[str, int | None]
    ) -> Models:
        """Create models over the upstream steps' tables, recording their lineage in `inputs`."""

        def read_table(name: str) -> DataFrame:
            if name not in upstream_steps:
                inputs[name] = None
                return self._store.table(name).read()
            output = self._steps.output(name)
            inputs[name] = output.version
            return output.rows

        def read_source(name: str) -> DataFrame:
            if self._raw is None:
                return read_table(f"raw_{name}")
            inputs[name] = None
            return self._raw.read(name)

        def read_stored(name: str) -> DataFrame | None:
            if (
                self._raw is not None
                and name in _READ_COLUMNS
                and name not in upstream_steps
            ):
                inputs[name] = None
                return self._current_records(name)
            is_stored = name in upstream_steps or (
                self._raw is None and name in LAYERS["raw"]
            )
            return read_table(name) if is_stored else None

        return Models(self._store.spark, read_source, self._today, read_stored)


def _load_source(
    source: str, feed: DeliveryFeed | None, replace: bool, table: Table
) -> None:
    if not (intake := feed and begin_intake(table, feed, source, afresh=replace)):
        return
    load = (
        replace_with_current
        if replace or source not in RECORD_ID_COLUMNS
        else merge_current
    )
    load(table, source, intake.arrival.rows, **intake.progress)


def _write_key_tests(table: Table, models: Models, **lineage) -> None:
    table.replace(
        run_key_tests(partial(getattr, models)).drop("rows_tested"), **lineage
    )
