"""Alert on working days still under-logged a week later, and withdraw once the time is logged.

The pipeline chains two streams because an edit can change a worklog's author. The first tracks
worklogs by ID and journals each load's deltas per author and day. The second keeps those days in
Spark's state store, keyed by author bucket and date window, so pandas can evaluate many at a time.
Its event-time timeouts raise an alert when a deadline passes, even if the author has no new data,
and evict a day once its alert is final.

Deliveries must arrive in load order; a load may be split across batches.
"""

from collections.abc import Callable, Iterable, Iterator
from io import BytesIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from effortbook.core.calendar import with_expected_days
from effortbook.functions.dates import MICROS_PER_SECOND, SECONDS_PER_DAY, period_of
from effortbook.functions.numbers import SECONDS_PER_PERSON_DAY, total
from effortbook.functions.portable import register_pickle_by_value
from effortbook.functions.sql import aliased_columns
from effortbook.operators.frames import repartition_for_fanout, union_by_name
from effortbook.storage.merging import upsert
from effortbook.storage.scratch import Scratch
from effortbook.storage.tables import Store
from effortbook.streaming.entries import track_entry_changes, to_signed_entries
from effortbook.streaming.runner import start, with_timeout_watermark

register_pickle_by_value(__name__)

# A day's deadline is GRACE_DAYS after it ends; its alert can be withdrawn for WITHDRAWAL_DAYS more.
GRACE_DAYS, WITHDRAWAL_DAYS = 7, 30

# An author who logs work is monitored on that day and for this many days after it.
MONITORED_DAYS = 30

# Authors are hashed into this many buckets; each comfortably handles about ten thousand authors.
AUTHOR_GROUPS = 64

STREAM_NAME = "judge_timesheet_days"
ALERTS_TABLE = "timesheet_alerts"
DELTAS_JOURNAL = "timesheet_movements"

_MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND
_DEADLINE_EXPR = f"(day + {1 + GRACE_DAYS}L) * {_MICROS_PER_DAY}"
_DAYS_PER_WINDOW_BITS = 7

# A delta is the change in a day's total at `moment`, which is never before the day's deadline.
_DELTA_FIELDS = {
    "day": "int",
    "expected_days": "double",
    "moment": "bigint",
    "seconds": "bigint",
    "is_watched": "boolean",
}
_ALERT_FIELDS = {
    "author_id": "string",
    "day": "int",
    "expected_days": "double",
    "actual_days": "double",
    "withdrawn": "bigint",
}

# Per-group state: the open days, the delta count per day, the deltas sorted by day and serialized
# as one compressed Arrow file, and the watermark up to which deadlines have been evaluated.
_STATE_SCHEMA = "day array<int>, counts array<int>, movements binary, judged bigint"


def start_timesheet_alert_streams(
    deliveries: DataFrame,
    store: Store,
    load_holidays: Callable[[], DataFrame],
    trigger_interval: str | None = None,
    author_groups: int = AUTHOR_GROUPS,
) -> list[StreamingQuery]:
    """Start the delta and alert streams. Without `trigger_interval`, they run sequentially.

    Holidays are reloaded for each batch. `author_groups` must not change for an existing store.
    """

    def write_deltas(batch_store: Store, batch: DataFrame, batch_id: int) -> None:
        journal = batch_store.journal(DELTAS_JOURNAL)
        with Scratch(batch_store.spark) as scratch:
            changes, metrics = scratch.materialize_observing(
                batch.where("NOT is_closed"), n="count(*)"
            )
            # Write the first batch even if it is empty, so that the alerts table gets created.
            if (metrics["n"] or not batch_id) and not journal.has(batch_id):
                journal.write(batch_id, _compute_deltas(changes, load_holidays()))

    def write_alerts(batch_store: Store, batch: DataFrame, _batch_id: int) -> None:
        table = batch_store.table(ALERTS_TABLE, partition_by="period")
        # The first batch has no watermark yet, so historical alerts are written to an empty table.
        if table.data_folders():
            upsert(table, batch, ["work_day", "author_id"])
        else:
            table.replace(batch)

    entry_changes = track_entry_changes(deliveries, GRACE_DAYS + WITHDRAWAL_DAYS)
    delta_query = start(
        entry_changes, store, "follow_timesheet_entries", write_deltas, trigger_interval
    )
    if not trigger_interval:
        delta_query.awaitTermination()
    deltas = store.journal(DELTAS_JOURNAL).stream(
        f"author_id string, {_to_ddl(_DELTA_FIELDS)}"
    )
    alerts = _build_alert_stream(deltas, author_groups)
    return [
        delta_query,
        start(alerts, store, STREAM_NAME, write_alerts, trigger_interval),
    ]


def read_alerts(store: Store) -> DataFrame:
    """Return each under-logged day with its total at the deadline and its withdrawal time, if any."""
    return store.table(ALERTS_TABLE).read().drop("period")


def _compute_deltas(changes: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return a batch's working-day deltas, plus a watermark row with only its latest `moment`."""
    signed_entries = to_signed_entries(changes, "entry.loaded AS moment").where(
        "author_id IS NOT NULL"
    )
    within_cutoff = signed_entries.where(
        f"moment <= {_DEADLINE_EXPR} + {WITHDRAWAL_DAYS * _MICROS_PER_DAY}"
    )
    deltas = (
        union_by_name(
            [_get_monitored_days(signed_entries.where("weight = 1")), within_cutoff]
        )
        .groupBy(
            "author_id",
            "day",
            *aliased_columns(moment=f"greatest(moment, {_DEADLINE_EXPR})"),
        )
        .agg(
            *aliased_columns(
                seconds=total("weight * seconds"), is_watched="count(is_watched) > 0"
            )
        )
        .withColumn("calendar_date", expr("date_from_unix_date(day)"))
    )
    workday_deltas = with_expected_days(deltas, holidays).where("expected_days > 0")
    watermark_row = changes.agg(*aliased_columns(moment="max(entry.loaded)"))
    return union_by_name(
        [workday_deltas.select("author_id", *_DELTA_FIELDS), watermark_row]
    )


def _get_monitored_days(entries: DataFrame) -> DataFrame:
    """Return the distinct monitored days per author, from entries loaded by each day's deadline.

    An author's date ranges mostly overlap, so they are merged as bitmaps with 64 days per word.
    """
    next_midnight = f"(moment + pmod(-moment, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY}"
    day_ranges = entries.where(
        f"moment <= {_DEADLINE_EXPR} + {MONITORED_DAYS * _MICROS_PER_DAY}"
    ).selectExpr(
        "author_id",
        f"greatest(day, int({next_midnight}) - {1 + GRACE_DAYS}) AS since",
        f"day + {MONITORED_DAYS} AS through",
    )
    word_index = (
        "explode(sequence(shiftright(since, 6), shiftright(through, 6))) AS word"
    )
    bitmask = """shiftleft(-1L, greatest(since - 64 * word, 0))
              & shiftrightunsigned(-1L, greatest(64 * word + 63 - through, 0))"""
    grouped = day_ranges.selectExpr("*", word_index).groupBy("author_id", "word")
    return (
        repartition_for_fanout(
            grouped.agg(*aliased_columns(bits=f"bit_or({bitmask})")),
            "author_id",
            "word",
        )
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .where("bit_get(bits, place) = 1")
        .selectExpr("author_id", "64 * word + place AS day", "true AS is_watched")
    )


def _build_alert_stream(deltas: DataFrame, author_groups: int) -> DataFrame:
    alerts = (
        with_timeout_watermark(
            deltas, "IF(author_id IS NULL, moment, NULL)", keep="author_id IS NOT NULL"
        )
        .withColumn("author_group", expr(f"pmod(xxhash64(author_id), {author_groups})"))
        .withColumn("season", expr(f"shiftright(day, {_DAYS_PER_WINDOW_BITS})"))
        .groupBy("author_group", "season")
        .applyInPandasWithState(
            _update_alert_state,
            _to_ddl(_ALERT_FIELDS),
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return alerts.select(
        "author_id",
        *aliased_columns(work_day="date_from_unix_date(day)"),
        "expected_days",
        "actual_days",
        *aliased_columns(
            raised_at=f"timestamp_micros({_DEADLINE_EXPR})",
            withdrawn_at=f"timestamp_micros(nullif(withdrawn, {_DEADLINE_EXPR}))",
            period=period_of("work_day"),
        ),
    )


def _update_alert_state(
    _key: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a group's state and yield alerts for days that became due or changed while overdue."""
    watermark = 1000 * state.getCurrentWatermarkMs()
    frames = []
    if state.exists:
        days, counts, serialized, previous_watermark = state.get
        stored_deltas = pd.read_feather(BytesIO(serialized)).assign(
            day=np.repeat(days, counts)
        )
        frames.append(
            stored_deltas.assign(
                is_pending=_deadline_micros(stored_deltas.day) >= previous_watermark
            )
        )
    for chunk in filter(len, chunks):
        new_deltas = chunk[["author_id", *_DELTA_FIELDS]].astype({"day": "int64"})
        frames.append(
            new_deltas.assign(is_pending=True)[
                _withdrawal_cutoff_micros(new_deltas.day) >= watermark
            ]
        )
    deltas = pd.concat(frames, ignore_index=True)

    due_deltas = deltas[_deadline_micros(deltas.day) < watermark]
    if due_deltas.is_pending.any() and len(alerts := _find_short_days(due_deltas)):
        yield alerts

    open_deltas = deltas[
        _withdrawal_cutoff_micros(deltas.day) >= watermark
    ].sort_values("day", kind="stable")
    if len(open_deltas):
        days, counts = np.unique(open_deltas.day, return_counts=True)
        serialized = BytesIO()
        deltas_to_store = open_deltas.drop(columns=["day", "is_pending"])
        deltas_to_store.reset_index(drop=True).to_feather(
            serialized, compression="zstd"
        )
        state.update((days.tolist(), counts.tolist(), serialized.getvalue(), watermark))
        timeouts = np.concatenate(
            [_deadline_micros(days), _withdrawal_cutoff_micros(days)]
        )
        state.setTimeoutTimestamp(
            max(1, int(timeouts[timeouts >= watermark].min()) // 1000)
        )
    else:
        state.remove()


def _find_short_days(due_deltas: pd.DataFrame) -> pd.DataFrame:
    """Return alerts for under-logged days that have a pending delta.

    `withdrawn` equals the deadline if the alert has not been withdrawn. Withdrawals are recomputed
    on every call, because the rest of a partially processed load may reverse them.
    """
    rows = due_deltas.assign(
        sheet=due_deltas.groupby(["author_id", "day"], sort=False).ngroup()
    )
    rows = rows.sort_values(["sheet", "moment"], kind="stable")
    by_author_day = rows.assign(
        expected_days=rows.expected_days.where(rows.is_watched)
    ).groupby("sheet")
    running_totals = rows.assign(
        actual_days=by_author_day.seconds.cumsum() / SECONDS_PER_PERSON_DAY,
        expected_days=by_author_day.expected_days.transform("last"),
        is_pending=by_author_day.is_pending.transform("any"),
    ).drop_duplicates(["sheet", "moment"], keep="last")
    at_deadline = running_totals.drop_duplicates("sheet").set_index("sheet")
    short_days = at_deadline[
        at_deadline.is_pending & (at_deadline.actual_days < at_deadline.expected_days)
    ]
    completed_at = (
        running_totals[running_totals.actual_days >= running_totals.expected_days]
        .groupby("sheet")
        .moment.min()
    )
    is_complete = short_days.index.isin(completed_at.index)
    withdrawn_at = np.where(
        is_complete,
        completed_at.reindex(short_days.index, fill_value=0),
        short_days.moment,
    )
    return short_days.assign(withdrawn=withdrawn_at)[list(_ALERT_FIELDS)].reset_index(
        drop=True
    )


def _deadline_micros(days: np.ndarray | pd.Series) -> np.ndarray | pd.Series:
    return (days + 1 + GRACE_DAYS) * _MICROS_PER_DAY


def _withdrawal_cutoff_micros(days: np.ndarray | pd.Series) -> np.ndarray | pd.Series:
    return _deadline_micros(days + WITHDRAWAL_DAYS)


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
