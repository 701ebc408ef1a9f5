"""Streaming queries that keep the worklog tables up to date as deliveries arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from effortbook.functions.dates import days_between, utc_period
from effortbook.functions.sql import null_to_false, aliased_columns
from effortbook.loads.raw import WORKLOG_LOOKBACK_DAYS, merge_current, raw_table
from effortbook.operators.frames import union_by_name
from effortbook.storage.layout import Layout
from effortbook.storage.merging import upsert
from effortbook.storage.tables import Store
from effortbook.streaming.runner import start, write_batch_once
from effortbook.threads import run_concurrently

ACCEPTED_TABLE = "accepted_worklogs"
QUARANTINE_TABLE = "quarantined_worklogs"
CHANGE_FEED_TABLE = "worklog_versions"


def upsert_worklogs(
    deliveries: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert deliveries into the raw worklog table.

    Only a newer delivery replaces a row, so out-of-order and replayed batches are safe.
    """

    def write_batch(batch_store: Store, batch: DataFrame, _batch_id: int) -> None:
        merge_current(raw_table(batch_store, "worklogs"), "worklogs", batch)

    return start(deliveries, store, "upsert_worklogs", write_batch, trigger_interval)


def quarantine_late_worklogs(
    deliveries: DataFrame,
    store: Store,
    load_accounting_periods: Callable[[], DataFrame],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert deliveries, quarantining those loaded after their accounting period was locked.

    Periods are reloaded for each batch, so a running stream picks up newly locked months.
    """
    is_late = null_to_false(
        "is_locked AND (lock_date IS NULL OR lock_date < loaded_at)"
    )
    delivery_key = ["worklog_id", "loaded_at"]

    def write_batch(batch_store: Store, batch: DataFrame, _batch_id: int) -> None:
        with_period = batch.selectExpr("*", f"{utc_period('started')} AS period")
        # The periods table has one row per month, so it is small enough to broadcast.
        with_lock_status = with_period.join(
            broadcast(load_accounting_periods()), "period", "left"
        )
        on_time_df = with_lock_status.filter(f"NOT {is_late}").selectExpr(
            *with_period.columns
        )
        late_df = (
            with_lock_status.filter(is_late)
            .selectExpr(*with_period.columns)
            .dropDuplicates(delivery_key)
        )
        accepted_table = batch_store.table(ACCEPTED_TABLE, Layout(key="worklog_id"))
        quarantine_table = batch_store.table(QUARANTINE_TABLE, Layout(key="worklog_id"))
        run_concurrently(
            batch_store.spark,
            lambda: merge_current(accepted_table, "worklogs", on_time_df),
            lambda: upsert(
                quarantine_table, late_df, delivery_key, newer_by="loaded_at"
            ),
        )

    return start(
        deliveries, store, "quarantine_late_worklogs", write_batch, trigger_interval
    )


def read_routed_deliveries(store: Store) -> DataFrame:
    """Return the union of accepted and quarantined deliveries, labeled by `destination`."""
    return union_by_name(
        store.table(table_name)
        .read()
        .selectExpr(
            "worklog_id",
            "loaded_at",
            f"'{destination}' AS destination",
            "period",
            "issue_id",
            "time_spent_seconds",
        )
        for destination, table_name in [
            ("accepted", ACCEPTED_TABLE),
            ("quarantined", QUARANTINE_TABLE),
        ]
    )


def publish_change_feed(
    deliveries: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
    lookback_days: int = WORKLOG_LOOKBACK_DAYS,
) -> StreamingQuery:
    """Append each worklog version to the change feed once, using its earliest delivery.

    Deliveries must arrive in load order. Seen versions are kept in state and evicted once they are
    older than the lookback. Spark's built-in deduplication would keep an arbitrary delivery from a
    batch, so an aggregation tracks the earliest delivery and the batch that first saw it instead.
    """
    recent = deliveries.filter(
        f"{days_between('updated', 'loaded_at')} <= {lookback_days}"
    )
    # A future-dated version must not advance the watermark past versions that have yet to arrive.
    watermarked = recent.filter("updated <= loaded_at").withWatermark(
        "updated", f"{lookback_days} days 1 hour"
    )
    value_columns = ["issue_id", "started", "time_spent_seconds"]
    new_versions = (
        watermarked.unionByName(recent.filter("updated > loaded_at"))
        .withColumn("batch_time", current_timestamp())
        .groupBy("worklog_id", "updated")
        .agg(
            *aliased_columns(
                loaded_at="min(loaded_at)",
                **{column: f"min_by({column}, loaded_at)" for column in value_columns},
                is_new="min(batch_time) = max(batch_time)",
            )
        )
        .filter("is_new")
        .drop("is_new")
    )

    def write_batch(batch_store: Store, batch: DataFrame, batch_id: int) -> None:
        write_batch_once(
            batch_store.journal(CHANGE_FEED_TABLE),
            batch_id,
            batch.withMetadata("updated", {}),
        )

    return start(
        new_versions, store, "publish_change_feed", write_batch, trigger_interval
    )
