"""Cumulative flow report: daily issue counts by status."""

from datetime import date

from pyspark.sql import DataFrame

from effortbook.functions.dates import day_literal, utc_day
from effortbook.functions.numbers import total
from effortbook.functions.sql import null_to_false, aliased_columns
from effortbook.operators.frames import repartition_for_fanout
from effortbook.operators.latest import get_latest_records
from effortbook.staging.issues import IS_WORK_ISSUE

# Maps each issue count column to the condition an issue's state must meet to be counted.
_STATE_CONDITIONS = {
    "total_issues": "true",
    "todo_issues": "category = 'To Do'",
    "in_progress_issues": "category = 'In Progress'",
    "done_issues": "category = 'Done'",
}
_TRANSITION_CONDITIONS = {
    "arrived_issues": "NOT (before.counts <=> true AND before.project_id <=> project_id)",
    "finished_issues": "category = 'Done' AND NOT before.category <=> 'Done'",
}


def compute_daily_flow(
    issue_history: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute status, overdue, arrival and completion counts for each project and day with issues.

    An issue's state on a day is its latest record loaded by then. To avoid a cross join of issues
    and days, each state emits a +1 delta on its first day and a -1 delta after its last. Deltas
    are summed per project and day, and only the running totals are exploded into daily rows.
    """
    issue_window = "OVER (PARTITION BY issue_id ORDER BY day)"
    project_window = "OVER (PARTITION BY project_id ORDER BY day)"
    states = issue_history.select(
        "issue_id",
        "loaded_at",
        "project_id",
        "due_date",
        *aliased_columns(
            day=utc_day("loaded_at"),
            category="status_category",
            counts=null_to_false(IS_WORK_ISSUE),
        ),
    ).filter(f"day <= {day_literal(last_day)}")
    intervals = get_latest_records(states, ["issue_id", "day"], "loaded_at").selectExpr(
        "*",
        f"lag(struct(counts, project_id, category)) {issue_window} AS before",
        f"coalesce(lead(day) {issue_window}, {day_literal(last_day)} + 1) AS until",
    )
    is_overdue = "category != 'Done' AND due_date < until - 1"
    deltas = intervals.filter("counts").selectExpr(
        "project_id",
        "category",
        "before",
        f"""stack(4, day, 1, 0, until, -1, 0,
                  IF({is_overdue}, greatest(day, due_date + 1), NULL), 0, 1,
                  IF({is_overdue}, until, NULL), 0, -1) AS (day, step, overdue)""",
    )
    daily_deltas = (
        deltas.filter("day IS NOT NULL")
        .groupBy("project_id", "day")
        .agg(
            *aliased_columns(
                **{
                    name: total("step", where=condition)
                    for name, condition in _STATE_CONDITIONS.items()
                },
                overdue_issues=total("overdue"),
                **{
                    name: f"count_if(step = 1 AND {condition})"
                    for name, condition in _TRANSITION_CONDITIONS.items()
                },
            )
        )
    )
    cumulative_columns = [*_STATE_CONDITIONS, "overdue_issues"]
    return (
        repartition_for_fanout(daily_deltas, "project_id")
        .select(
            "project_id",
            "day",
            *_TRANSITION_CONDITIONS,
            *aliased_columns(
                **{name: f"sum({name}) {project_window}" for name in cumulative_columns}
            ),
            *aliased_columns(since=f"greatest(day, {day_literal(first_day)})"),
            *aliased_columns(until=f"lead(day) {project_window}"),
        )
        .filter("total_issues > 0 AND since < until")
        .selectExpr("*", "explode(sequence(since, until - 1)) AS flow_date")
        .select(
            "project_id",
            "flow_date",
            *cumulative_columns,
            *aliased_columns(
                **{
                    name: f"IF(flow_date = day, {name}, 0)"
                    for name in _TRANSITION_CONDITIONS
                }
            ),
        )
    )
