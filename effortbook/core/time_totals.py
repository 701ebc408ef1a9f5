"""Incremental aggregates of logged time, read by dimensions and marts instead of the worklogs."""

from functools import partial

from effortbook.core.facts import BOOKING_KEYS, ISSUE_LAYOUT
from effortbook.storage.layout import Layout
from effortbook.storage.totals import IncrementalAggregate

_worklog_totals = partial(
    IncrementalAggregate, count="worklogs", sums=["time_spent_seconds"]
)

# Dimensions count all worklogs regardless of date. Marts count only those in the fact table.
TIME_TOTALS = {
    "time_by_author": _worklog_totals("raw_worklogs", ["author_id"]),
    "time_by_issue": _worklog_totals(
        "raw_worklogs", ["issue_id", "issue_key"], layout=ISSUE_LAYOUT
    ),
    "time_by_month": _worklog_totals(
        "fact_worklogs", BOOKING_KEYS, layout=Layout("period")
    ),
}
