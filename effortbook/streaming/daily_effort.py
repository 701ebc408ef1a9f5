"""Running effort totals per person and day, where an edit replaces a worklog's prior contribution.

Entries for days within the lateness limit are kept in Spark's state store. Older entries time out
and move to an archive table bucketed by worklog ID. The archive is only needed when an edit moves
an old worklog to a recent day, and only the block containing that ID is read.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from effortbook.functions.dates import days_between, period_of
from effortbook.functions.numbers import person_days, totals
from effortbook.functions.sql import aliased_columns
from effortbook.operators.joins import attach
from effortbook.storage.layout import Layout
from effortbook.storage.merging import stored_rows, upsert
from effortbook.storage.scratch import Scratch
from effortbook.storage.tables import Store, Table
from effortbook.streaming.entries import track_entry_changes, to_signed_entries
from effortbook.streaming.runner import is_batch_pending, start

LATENESS_DAYS = 30

STREAM_NAME = "track_daily_effort"
TOTALS_TABLE = "daily_effort"
ARCHIVE_TABLE = "daily_effort_archive"

_DAILY_KEY_COLUMNS = ["author_id", "work_day", "period"]


def track_daily_effort(
    deliveries_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
    lateness_days: int = LATENESS_DAYS,
) -> StreamingQuery:
    """Start a stream that updates the daily totals from deliveries within the lateness limit.

    Out-of-order and duplicate files are tolerated.
    """
    lateness_expr = days_between("started", "loaded_at")
    on_time_df = deliveries_df.filter(f"{lateness_expr} BETWEEN 0 AND {lateness_days}")
    return start(
        track_entry_changes(on_time_df, lateness_days),
        store,
        STREAM_NAME,
        _process_batch,
        trigger_interval,
    )


def read_daily_totals(store: Store) -> DataFrame:
    """Read the stored worklog count and effort per person and day."""
    return (
        store.table(TOTALS_TABLE)
        .read()
        .select(
            "author_id",
            "work_day",
            "worklogs",
            *aliased_columns(person_days=person_days("seconds")),
        )
    )


def _process_batch(store: Store, batch: DataFrame, batch_id: int) -> None:
    """Apply a micro-batch to the totals and archive its closed entries.

    The archive is written last, so a replay that still has to update the totals sees it unchanged.
    """
    totals_table = store.table(TOTALS_TABLE, partition_by="period")
    archive_table = store.table(ARCHIVE_TABLE, Layout(key="worklog_id"))
    with Scratch(store.spark) as scratch:
        batch, metrics = scratch.materialize_observing(
            batch, any_new="any(NOT is_closed)", any_closed="any(is_closed)"
        )
        if (metrics["any_new"] or not totals_table.exists()) and is_batch_pending(
            totals_table, batch_id
        ):
            changes_df = _reconcile_with_archive(
                batch.filter("NOT is_closed"), archive_table
            )
            _apply_deltas_to_totals(
                totals_table, to_signed_entries(changes_df), scratch, batch_id
            )
        if metrics["any_closed"]:
            closed_df = batch.filter("is_closed").select("worklog_id", "entry.*")
            upsert(archive_table, closed_df, ["worklog_id"], newer_by="loaded")


def _reconcile_with_archive(changes_df: DataFrame, archive_table: Table) -> DataFrame:
    """Replace `entry` and `previous` with the archived entry where they are older or null."""
    if not archive_table.exists():
        return changes_df
    archived_exprs = ["struct(loaded, author_id, day, seconds) AS archived"]
    return attach(
        changes_df, stored_rows(archive_table, changes_df), "worklog_id", archived_exprs
    ).selectExpr(
        "greatest(entry, archived) AS entry", "greatest(previous, archived) AS previous"
    )


def _apply_deltas_to_totals(
    table: Table, signed_entries_df: DataFrame, scratch: Scratch, batch_id: int
) -> None:
    deltas_df = signed_entries_df.select(
        "author_id",
        *aliased_columns(
            work_day="date_from_unix_date(day)", period=period_of("work_day")
        ),
        *aliased_columns(worklogs="weight", seconds="weight * seconds"),
    )
    net_deltas_df, metrics = scratch.materialize_observing(
        _sum_by_day(deltas_df).filter("worklogs != 0 OR seconds != 0"),
        periods="collect_set(period)",
    )
    combined_df = (
        net_deltas_df.unionByName(table.read(metrics["periods"]))
        if table.exists()
        else net_deltas_df
    )
    totals_df = _sum_by_day(combined_df).filter("worklogs > 0")
    table.replace_partitions(totals_df, metrics["periods"], batch_id=batch_id)


def _sum_by_day(df: DataFrame) -> DataFrame:
    return df.groupBy(*_DAILY_KEY_COLUMNS).agg(
        *aliased_columns(**totals("worklogs", "seconds"))
    )
