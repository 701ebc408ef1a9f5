"""Full, daily incremental and on-demand loads of issues, worklogs and sheets into raw tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from effortbook.functions.dates import day_start, month_start, utc_day
from effortbook.loads.intake import begin_intake
from effortbook.operators.frames import create_literal_df, union_by_name
from effortbook.operators.joins import lookup
from effortbook.operators.latest import top_n_per_key
from effortbook.settings import HISTORY_START
from effortbook.sources.deliveries import (
    LARGE_TABLES,
    RECORD_ID_COLUMNS,
    DeliveryFeed,
    current,
)
from effortbook.sources.schemas import SCHEMAS
from effortbook.storage.layout import Layout
from effortbook.storage.merging import upsert
from effortbook.storage.scratch import Scratch, materialize
from effortbook.storage.tables import Store, Table

# Lookback windows for changed records in the daily load.
ISSUE_LOOKBACK_DAYS = 60
WORKLOG_LOOKBACK_DAYS = 30

# The column that a reload request's date range filters on.
_RELOAD_DATE_COLUMNS = {"issues": "created", "worklogs": "started"}

# Merges log the old and new values of these columns so aggregates can be updated incrementally.
_AUDITED_COLUMNS = {
    "worklogs": ("issue_id", "issue_key", "author_id", "time_spent_seconds")
}


def raw_table(store: Store, name: str) -> Table:
    """Return a source's raw table. Tables that are merged into use the record id as layout key."""
    layout = Layout(
        key=RECORD_ID_COLUMNS.get(name), audited_columns=_AUDITED_COLUMNS.get(name, ())
    )
    return store.table(f"raw_{name}", layout)


def issues_by_key_table(store: Store) -> Table:
    """Return the raw table for loads by issue key, which has a row for every key loaded."""
    return store.table("raw_issues_by_key", Layout(key="issue_key"))


def replace_with_current(
    table: Table, name: str, deliveries: DataFrame, **properties
) -> None:
    """Overwrite an id-keyed table with current records, shuffling large sources only once."""
    if name in LARGE_TABLES:
        table.replace(
            deliveries, newest_by="loaded_at", sized_by=deliveries, **properties
        )
    else:
        table.replace(current(name, deliveries), **properties)


def merge_current(table: Table, name: str, deliveries: DataFrame, **properties) -> None:
    """Upsert the latest delivery of each record by id, creating the table if it does not exist."""
    if table.exists():
        batch = current(name, deliveries)
        upsert(
            table, batch, [RECORD_ID_COLUMNS[name]], newer_by="loaded_at", **properties
        )
    else:
        replace_with_current(table, name, deliveries, **properties)


def load_all_issues(
    table: Table, deliveries: DataFrame, created_from: date = HISTORY_START
) -> None:
    """Overwrite the table with current issues created on or after `created_from`.

    The `slice_start` column holds the start of each issue's creation month.
    """
    issues = current("issues", deliveries).filter(
        f"created >= {day_start(created_from)}"
    )
    table.replace(
        issues.selectExpr("*", f"{month_start(utc_day('created'))} AS slice_start")
    )


def get_latest_issues_by_key(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each issue key, breaking ties by highest issue id."""
    return top_n_per_key(deliveries, ["issue_key"], "loaded_at DESC, issue_id DESC")


def merge_recent_issues(
    table: Table,
    deliveries: DataFrame,
    today: date,
    lookback_days: int = ISSUE_LOOKBACK_DAYS,
) -> None:
    """Upsert recently updated issues by issue key. A moved issue also keeps its old key's row."""
    batch = get_latest_issues_by_key(
        _filter_recently_updated(deliveries, today, lookback_days)
    )
    upsert(table, batch, ["issue_key"], newer_by="loaded_at")


def merge_recent_worklogs(
    table: Table,
    deliveries: DataFrame,
    today: date,
    lookback_days: int = WORKLOG_LOOKBACK_DAYS,
    **properties,
) -> None:
    """Upsert recently updated worklogs by id."""
    batch = current(
        "worklogs", _filter_recently_updated(deliveries, today, lookback_days)
    )
    upsert(table, batch, ["worklog_id"], newer_by="loaded_at", **properties)


def merge_pending_batches(
    store: Store, feed: DeliveryFeed, name: str, today: date, lookback_days: int
) -> None:
    """Run the daily load of 'issues' or 'worklogs' on unprocessed batches.

    Issues are written to both the by-key table and the raw table that the models are built from.
    """
    table = raw_table(store, name)
    if (intake := begin_intake(table, feed, name, f"lookback_{lookback_days}")) is None:
        return
    arrival, _, progress = intake
    if name == "worklogs":
        merge_recent_worklogs(table, arrival.rows, today, lookback_days, **progress)
        return
    with Scratch(store.spark) as scratch:
        recent_issues = scratch.materialize(
            _filter_recently_updated(arrival.rows, today, lookback_days)
        )
        merge_recent_issues(
            issues_by_key_table(store), recent_issues, today, lookback_days
        )
        upsert(
            table,
            current("issues", recent_issues),
            ["issue_id"],
            newer_by="loaded_at",
            **progress,
        )


def classify_merge_actions(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the post-merge rows with an `action` column: 'inserted', 'replaced' or 'kept'."""
    previous_load_times = before.selectExpr(key, "loaded_at AS loaded_before")
    return after.join(previous_load_times, key, "left").selectExpr(
        *after.columns,
        """CASE WHEN loaded_before IS NULL THEN 'inserted'
                WHEN loaded_before = loaded_at THEN 'kept' ELSE 'replaced' END AS action""",
    )


@dataclass(frozen=True)
class ReloadRequest:
    """Filters that select records to reload. All must match; an empty request selects nothing.

    `since` (inclusive) and `before` (exclusive) bound an issue's creation time or a worklog's start
    time. `matching` maps columns to their allowed values.
    """

    since: date | None = None
    before: date | None = None
    matching: Mapping[str, Sequence] = field(default_factory=dict)

    def condition(self, date_column: str) -> Column:
        """Build the predicate that selects the requested records."""
        filters = [
            col(column).isin(list(values)) for column, values in self.matching.items()
        ]
        if self.since:
            filters.append(expr(f"{date_column} >= {day_start(self.since)}"))
        if self.before:
            filters.append(expr(f"{date_column} < {day_start(self.before)}"))
        return reduce(and_, filters) if filters else lit(False)


def reload_records(
    store: Store, name: str, deliveries: DataFrame, requests: Sequence[ReloadRequest]
) -> DataFrame:
    """Upsert the current 'issues' or 'worklogs' that match any request into their raw table.

    Overlapping requests would write the same current row, so a single merge handles them all.
    `last_request` is the 1-based index of the last request that matched the row. Returns the row
    count per request, which is also appended to the `reload_log` journal.
    """
    conditions = [request.condition(_RELOAD_DATE_COLUMNS[name]) for request in requests]
    requested_records = _filter_current_records(
        name, deliveries, reduce(or_, conditions)
    )
    batch = materialize(requested_records.withColumn("asked", array(*conditions)))
    last_request = expr("int(size(asked) + 1 - array_position(reverse(asked), true))")
    upsert(
        raw_table(store, name),
        batch.withColumn("last_request", last_request).drop("asked"),
        [RECORD_ID_COLUMNS[name]],
    )
    count_exprs = ", ".join(
        f"count_if(asked[{index}])" for index in range(len(requests))
    )
    report = (
        batch.selectExpr(f"array({count_exprs}) AS counts")
        .selectExpr("posexplode(counts) AS (index, rows_loaded)")
        .selectExpr(f"'{name}' AS source", "index + 1 AS request", "rows_loaded")
    )
    return store.journal("reload_log").append(report)


def replace_sheet_lines(store: Store, sheet: str, lines: DataFrame) -> None:
    """Replace one finance sheet's rows in the raw table shared by all sheets."""
    table = raw_table(store, "month_sheets")
    empty_df = create_literal_df(store.spark, [], SCHEMAS["month_sheets"])
    existing_df = table.read() if table.exists() else empty_df
    table.replace(union_by_name([existing_df.filter(col("sheet") != sheet), lines]))


def _filter_current_records(
    name: str, deliveries: DataFrame, condition: Column
) -> DataFrame:
    """Return the current records that match a condition.

    For non-matching deliveries, only the id and load time are shuffled.
    """
    key = RECORD_ID_COLUMNS[name]
    latest_loads = deliveries.groupBy(key).agg(F.max("loaded_at").alias("loaded_at"))
    # Force a sort-merge join: ids compress so well that Spark would broadcast even millions.
    latest_loads = latest_loads.hint("merge")
    matching = deliveries.filter(condition)
    latest_matching = lookup(
        matching, latest_loads, [key, "loaded_at"], how="left_semi", null_safe=True
    )
    return current(name, latest_matching)


def _filter_recently_updated(
    deliveries: DataFrame, today: date, days: int
) -> DataFrame:
    return deliveries.filter(f"updated >= {day_start(today - timedelta(days=days))}")
