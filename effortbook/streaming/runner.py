"""Helpers for writing streams to tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from effortbook.storage.journals import Journal
from effortbook.storage.tables import Store, Table

_MAX_TIMESTAMP = "TIMESTAMP '2200-01-01 00:00:00Z'"


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[Store, DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` with the store, each micro-batch and its batch ID.

    The query polls for new files every `trigger_interval`, such as '5 minutes'. Without an interval
    it processes the available data and stops. The checkpoint is kept in the store under `name`.
    """
    path = store.path

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch has its own SparkSession, and the tables must use the same one.
        write_batch(Store(batch.sparkSession, path), batch, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{path}/checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


def with_timeout_watermark(
    stream: DataFrame, event_time_micros: str, keep: str = "true"
) -> DataFrame:
    """Filter rows by `keep` and add a watermark that is used only to fire state timeouts.

    The watermark is the maximum `event_time_micros` over all input rows, rounded up to milliseconds.
    Spark would normally drop late rows, such as the second half of a load, so the returned rows
    carry a far-future event time that is never late.
    """
    event_times = stream.selectExpr(
        f"timestamp_micros({event_time_micros} + 999) AS clock"
    ).dropna()
    rows = stream.filter(keep).selectExpr("*", f"{_MAX_TIMESTAMP} AS clock")
    return (
        event_times.withWatermark("clock", "0 seconds")
        # Always false, but Spark can neither constant-fold it nor push it below the watermark.
        .filter("unix_micros(clock) < unix_micros(clock) - 1").unionByName(
            rows, allowMissingColumns=True
        )
    )


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return whether a batch is still unwritten. Spark replays the last batch after a restart."""
    return table.properties().get("batch_id", -1) < batch_id


def write_batch_once(journal: Journal, batch_id: int, df: DataFrame) -> None:
    """Write a batch to the journal idempotently. A replay is only evaluated, to advance the state."""
    if journal.has(batch_id):
        df.write.format("noop").mode("append").save()
    else:
        journal.write(batch_id, df)
