"""Track changes to each worklog across deliveries using Spark's state store.

A streaming aggregate cannot retract a row. Each new delivery is therefore emitted together with the
one it replaces, so downstream aggregations can subtract the old value and add the new one.

State is keyed by worklog ID range, which bounds the group size regardless of author or issue skew
and lets pandas process thousands of worklogs at a time. An entry stays in state until the load-time
watermark passes its day plus the retention period; an event-time timeout then evicts it.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from effortbook.functions.dates import SECONDS_PER_DAY, utc_day
from effortbook.functions.portable import register_pickle_by_value
from effortbook.functions.sql import aliased_columns, struct_of
from effortbook.streaming.runner import with_timeout_watermark

register_pickle_by_value(__name__)

# `loaded` is the load time in epoch microseconds; `day` is the work date in epoch days.
_ENTRY_FIELDS = {
    "loaded": "bigint",
    "author_id": "string",
    "day": "int",
    "seconds": "bigint",
}
_STATE_FIELDS = {"worklog_id": "bigint", **_ENTRY_FIELDS}

_IDS_PER_GROUP_BITS = 12
_MILLIS_PER_DAY = 1000 * SECONDS_PER_DAY


def track_entry_changes(deliveries: DataFrame, open_days: int) -> DataFrame:
    """Stream each `worklog_id` with its new `entry` and the `previous` one, if still in state.

    Duplicates and deliveries older than the stored entry are dropped. `open_days` after the end of
    an entry's day, it is emitted once more with `is_closed` set and then evicted. A delivery without
    a start time gets a null author, so it is not attributed to anyone.
    """
    has_start_time = "started IS NOT NULL"
    entries = deliveries.select(
        "worklog_id",
        *aliased_columns(
            loaded="unix_micros(loaded_at)",
            author_id=f"IF({has_start_time}, author_id, NULL)",
            day=f"IF({has_start_time}, unix_date({utc_day('started')}), 0)",
            seconds="coalesce(time_spent_seconds, 0)",
            id_group=f"shiftright(worklog_id, {_IDS_PER_GROUP_BITS})",
        ),
    )
    output_fields = {
        **_STATE_FIELDS,
        **{f"old_{name}": dtype for name, dtype in _ENTRY_FIELDS.items()},
        "event": "string",
    }
    changes = (
        with_timeout_watermark(entries, "loaded")
        .groupBy("id_group")
        .applyInPandasWithState(
            partial(_follow, open_days),
            ", ".join(f"{name} {dtype}" for name, dtype in output_fields.items()),
            ", ".join(
                f"{name} array<{dtype}>" for name, dtype in _STATE_FIELDS.items()
            ),
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    previous = struct_of(**{name: f"old_{name}" for name in _ENTRY_FIELDS})
    return changes.select(
        "worklog_id",
        *aliased_columns(
            entry=f"struct({', '.join(_ENTRY_FIELDS)})",
            previous=f"IF(event = 'replaced', {previous}, NULL)",
            is_closed="event = 'closed'",
        ),
    )


def to_signed_entries(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot changes into rows with `weight` 1 for `entry` and -1 for `previous`."""
    stacked = changes.selectExpr(
        *extra_columns, "stack(2, 1L, entry, -1L, previous) AS (weight, signed)"
    )
    return stacked.where("signed IS NOT NULL").select("*", "signed.*").drop("signed")


def _follow(
    open_days: int, _key: tuple, chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    rows = (
        pd.DataFrame(dict(zip(_STATE_FIELDS, state.get))).assign(is_new=False)
        if state.exists
        else None
    )
    for chunk in chunks:
        if len(chunk):
            rows = pd.concat([rows, chunk[list(_STATE_FIELDS)].assign(is_new=True)])
            rows = rows.drop_duplicates(["worklog_id", "loaded"])
    rows = rows.sort_values(
        ["worklog_id", "loaded"], ascending=False, ignore_index=True
    )
    is_stale = rows.is_new & ~rows.groupby("worklog_id").is_new.cummin()
    rows = rows[~is_stale].reset_index(drop=True)

    # Rows are sorted newest first, so each delivery's predecessor is in the next row.
    predecessors = rows.iloc[[*range(1, len(rows)), 0]].reset_index(drop=True)
    changes = rows[list(_STATE_FIELDS)].join(
        predecessors[list(_ENTRY_FIELDS)].add_prefix("old_")
    )
    has_predecessor = rows.worklog_id.duplicated(keep="last")
    new_changes = changes.assign(
        event=has_predecessor.map({True: "replaced", False: "first"})
    )[rows.is_new]

    is_latest = ~rows.worklog_id.duplicated()
    closes_at_ms = (rows.day.astype("int64") + 1 + open_days) * _MILLIS_PER_DAY
    is_open = is_latest & (closes_at_ms >= state.getCurrentWatermarkMs())
    yield from filter(
        len, [new_changes, changes.assign(event="closed")[is_latest & ~is_open]]
    )
    if is_open.any():
        state.update(tuple(rows[name][is_open].tolist() for name in _STATE_FIELDS))
        state.setTimeoutTimestamp(max(1, int(closes_at_ms[is_open].min())))
    else:
        state.remove()
