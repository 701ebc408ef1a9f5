"""Entry points that run warehouse jobs on a delivery directory and report the results.

Tables are written to `store_dir`, or to scratch storage if it is omitted.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effortbook.core.queries import fact_issues
from effortbook.core.snapshots import get_frozen_periods, get_snapshot_table
from effortbook.functions.sql import literal, aliased_columns
from effortbook.operators.frames import cross_join_summaries, union_by_name
from effortbook.plans import closing, warehouse
from effortbook.plans.models import Models
from effortbook.quality.key_tests import check_stored_keys
from effortbook.quality.reference_tests import check_stored_foreign_keys
from effortbook.settings import FIRST_SNAPSHOT_DAY, REPORTING_DAY
from effortbook.sources.deliveries import DeliveryFolder
from effortbook.staging.lists import TYPED_LISTS
from effortbook.storage.tables import Store
from effortbook.threads import run_concurrently

MERGE_DAYS = (date(2026, 6, 1), date(2026, 6, 2), date(2026, 6, 29), REPORTING_DAY)

# For each quick refresh table: its primary key and the column whose changes are counted.
WATCHED_COLUMNS = {
    "dim_projects": ("project_id", "total_worklogs"),
    "dim_users": ("user_id", "total_worklogs"),
    "dim_issues": ("issue_id", "status_name"),
    "fact_worklogs": ("worklog_id", "time_spent_seconds"),
}


def incremental_model_merge(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_days: Sequence[date] = MERGE_DAYS,
) -> DataFrame:
    """Merge the issue dimension and worklog fact on each run date and return their change log.

    The first run is a full build. Later runs read only the data loaded since the previous run.
    """
    store = _replay_runs(
        warehouse.merge_models, Store(spark, store_dir), data_dir, run_days
    )
    return warehouse.read_change_log(store)


def merged_bridges(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_days: Sequence[date] = MERGE_DAYS,
) -> DataFrame:
    """Merge the link and subtask bridge tables on each run date and return their change log.

    A row is also updated when the issue it references changes, e.g. when a blocker is resolved.
    """
    store = _replay_runs(
        warehouse.merge_bridges, Store(spark, store_dir), data_dir, run_days
    )
    return warehouse.read_bridge_change_log(store)


def warehouse_key_tests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Build a warehouse from the deliveries and run all declared key tests."""
    base_models = (
        *warehouse.LAYERS["staging"],
        *warehouse.LAYERS["core"],
        *warehouse.LIST_MODELS,
    )
    names = [*base_models, "stage_project_properties", "raw_staff_forms"]
    return check_stored_keys(
        _build_with_history(Store(spark, store_dir), data_dir, names, today)
    )


def warehouse_foreign_key_tests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Build a warehouse from the deliveries and run all declared foreign key tests."""
    names = {*warehouse.QUICK_REFRESH_TABLES, *warehouse.LAYERS["core"]}
    return check_stored_foreign_keys(
        _build_with_history(Store(spark, store_dir), data_dir, names, today)
    )


def publish_warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    first_run: date = date(2026, 6, 1),
    today: date = REPORTING_DAY,
    prefix: str = "",
) -> DataFrame:
    """Publish a warehouse on `first_run`, refresh it on `today` and return its data dictionary."""
    store = Store(spark, store_dir)
    initial_feed = DeliveryFolder(spark, data_dir, loaded_before=first_run)
    warehouse.initial_load(store, initial_feed, first_run)
    warehouse.publish(store, prefix)
    warehouse.daily_refresh(
        store, DeliveryFolder(spark, data_dir, loaded_from=first_run), today
    )
    return warehouse.publish(store, prefix)


def rebuild_and_test_models(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Rebuild the core and mart tables and return the key test results."""
    store = Store(spark, store_dir)
    warehouse.rebuild(store, today, raw=DeliveryFolder(spark, data_dir))
    return store.table(warehouse.KEY_TEST_RESULTS_TABLE).read()


def _replay_runs(
    job: Callable, store: Store, data_dir: str, run_days: Sequence[date]
) -> Store:
    """Run a job on each run date with the deliveries loaded since the previous run."""
    cutoffs = [None, *run_days[:-1], None]
    for day, since, until in zip(run_days, cutoffs, cutoffs[1:]):
        job(store, DeliveryFolder(store.spark, data_dir, since, until), day)
    return store


def _build_with_history(
    store: Store, data_dir: str, names: Iterable[str], today: date
) -> Store:
    """Write the named models and replay the stateful worklog snapshot and issue fact runs.

    Today's snapshot reads the stored worklog fact, so the fact is built only once.
    """

    def build_models() -> None:
        with warehouse.WarehouseRun(store, "tests", today) as run:
            feed = DeliveryFolder(store.spark, data_dir)
            run.load(feed, {*warehouse.ALL_SOURCES, *warehouse.LIST_SOURCES})
            run.build(names)

    def write_snapshot(models: Models) -> None:
        name = closing.WORKLOG_SNAPSHOT
        closing.take_snapshot(name, get_snapshot_table(store, name), models)

    def write_issue_fact() -> None:
        fact_issues(store.spark, data_dir, store.path)

    earlier_models = Models.as_they_were(store.spark, data_dir, FIRST_SNAPSHOT_DAY)
    run_concurrently(
        store.spark,
        build_models,
        lambda: write_snapshot(earlier_models),
        write_issue_fact,
    )
    write_snapshot(Models.of_warehouse(store, today))
    return store
