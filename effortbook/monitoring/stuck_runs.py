"""Alerts for runs that take much longer than usual for their job.

Runs are checked every ten minutes. Checks are numbered from the Unix epoch and processed as ranges,
so the cost of backfilling a year depends on the number of runs rather than the number of checks.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from effortbook.functions.dates import MICROS_PER_SECOND, micros_between
from effortbook.functions.numbers import ceil_div
from effortbook.functions.sql import aliased_columns, struct_of, translate
from effortbook.operators.frames import repartition_for_fanout, union_by_name
from effortbook.operators.joins import lookup
from effortbook.operators.latest import top_n_per_key
from effortbook.storage.journals import Journal

ALERTS_TABLE = "stuck_run_alerts"

MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
CHECK_INTERVAL_MICROS = 10 * MICROS_PER_MINUTE
CHECKS_PER_DAY = 144

# A run is stuck once it reaches this multiple of the mean duration of its job's latest completed
# runs, provided the job has enough history.
STUCK_FACTOR = 2
HISTORY_RUNS = 10
MIN_HISTORY_RUNS = 3

# Expected duration in minutes, by job kind, for jobs without enough history.
DEFAULT_EXPECTED_MINUTES = {"worklogs": 60, "daily": 45, "initial": 180}
FALLBACK_EXPECTED_MINUTES = 30


def monitor_stuck_runs(journal: Journal, runs: DataFrame, now: datetime) -> None:
    """Run the checks due since the last call and append their alerts to the journal.

    Each entry is numbered by its last check and acts as a checkpoint, so a restart repeats no checks.
    """
    last_check = int(now.timestamp()) * MICROS_PER_SECOND // CHECK_INTERVAL_MICROS
    checkpoint = max(journal.numbers(), default=None)
    if checkpoint is None:
        journal.write(last_check, find_due_alerts(runs, last_check))
    elif checkpoint < last_check:
        due_alerts = find_due_alerts(
            runs, last_check, first_check=checkpoint + 1, sent=journal.read()
        )
        journal.write(last_check, due_alerts)


def find_due_alerts(
    runs: DataFrame,
    last_check: int,
    first_check: int | None = None,
    sent: DataFrame | None = None,
) -> DataFrame:
    """Return the alerts due in a range of checks.

    Alerts are throttled to one per stuck run every 24 hours, taking those already `sent` into account.
    """
    running_ranges = _running_ranges(runs, first_check, last_check)
    baselines = _baseline_ranges(runs, running_ranges, last_check)
    # The list is bounded: a run has at most one range per check, however many runs its job has.
    stuck_runs = (
        _stuck_ranges(running_ranges, baselines)
        .groupBy("run_id", "job_name", "started")
        .agg(
            *aliased_columns(
                ranges="sort_array(collect_list(struct(first, last, expected_minutes)))"
            )
        )
    )
    if sent is None:
        stuck_runs = stuck_runs.withColumn("last_alert", lit(None).cast("bigint"))
    else:
        last_alerts = sent.groupBy("run_id").agg(
            *aliased_columns(last_alert=_first_check_at_or_after("max(checked_at)"))
        )
        stuck_runs = lookup(stuck_runs, last_alerts, "run_id", ["last_alert"])

    next_due = f"""greatest(stretch.first,
        coalesce(try_element_at(alerts, -1).check, last_alert) + {CHECKS_PER_DAY})"""
    alerts_expr = f"""
        aggregate(ranges, CAST(array() AS array<struct<check bigint, expected_minutes double>>),
            (alerts, stretch) -> IF({next_due} > stretch.last, alerts, concat(alerts,
                transform(sequence({next_due}, stretch.last, {CHECKS_PER_DAY}), due ->
                    {struct_of(check="due", expected_minutes="stretch.expected_minutes")}))))"""
    return stuck_runs.selectExpr(
        "run_id", "job_name", "started", f"inline({alerts_expr})"
    ).selectExpr(
        "run_id",
        f"timestamp_micros(check * {CHECK_INTERVAL_MICROS}) AS checked_at",
        "job_name",
        f"(check * {CHECK_INTERVAL_MICROS} - started) / {MICROS_PER_MINUTE} AS running_minutes",
        "expected_minutes",
    )


def _first_check_at_or_after(timestamp: str) -> str:
    """Build a SQL expression for the number of the first check at or after `timestamp`."""
    return ceil_div(f"unix_micros({timestamp})", str(CHECK_INTERVAL_MICROS))


def _running_ranges(
    runs: DataFrame, first_check: int | None, last_check: int
) -> DataFrame:
    """Return the first and last check at which each run is in progress."""
    lower_bound = "NULL" if first_check is None else first_check
    return (
        runs.filter(
            "started_at IS NOT NULL AND (completed_at IS NOT NULL OR lower(status) = 'running')"
        )
        .select(
            "run_id",
            "job_name",
            "job_kind",
            *aliased_columns(
                started="unix_micros(started_at)",
                first=f"greatest({_first_check_at_or_after('started_at')}, {lower_bound})",
                last=f"least({_first_check_at_or_after('completed_at')} - 1, {last_check})",
            ),
        )
        .filter("first <= last")
    )


def _baseline_ranges(
    runs: DataFrame, running_ranges: DataFrame, last_check: int
) -> DataFrame:
    """Return the check ranges over which each job's history size and total duration are constant.

    The history is the `HISTORY_RUNS` completed runs with the highest IDs. Runs may complete out of
    order, so each completion goes through one compare-and-swap step per history slot: the higher
    run ID keeps the slot and the lower moves to the next. The run left after the last slot is
    evicted. A job has at most `HISTORY_RUNS` rows per check in these windows.
    """
    completed_runs = runs.filter(
        "lower(status) = 'completed' AND started_at IS NOT NULL AND completed_at IS NOT NULL"
    ).select(
        "job_name",
        "run_id",
        *aliased_columns(
            first=_first_check_at_or_after("completed_at"),
            duration=micros_between("started_at", "completed_at"),
        ),
    )
    # A sentinel row with a null run ID starts the range in which a job has no history yet.
    sentinels = running_ranges.groupBy("job_name").agg(
        *aliased_columns(first="min(first)")
    )
    events = union_by_name(
        [
            top_n_per_key(
                completed_runs, ["job_name", "first"], "run_id DESC", HISTORY_RUNS
            ),
            sentinels,
        ]
    )

    window_spec = "PARTITION BY job_name ORDER BY first, run_id"
    over_preceding = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    over_cumulative = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    event_columns = events.columns
    events = repartition_for_fanout(events, "job_name").selectExpr(
        "*", "run_id AS passed", "duration AS passed_duration"
    )
    for _ in range(HISTORY_RUNS):
        events = events.selectExpr(
            "*",
            f"max(passed) {over_preceding} AS holder",
            f"max_by(passed_duration, passed) {over_preceding} AS holder_duration",
        ).selectExpr(
            *event_columns,
            "CASE WHEN passed < holder THEN passed WHEN holder < passed THEN holder END AS passed",
            "IF(passed < holder, passed_duration, holder_duration) AS passed_duration",
        )
    return events.select(
        "job_name",
        "first",
        *aliased_columns(
            last=f"least(lead(first) OVER ({window_spec}) - 1, {last_check})",
            history_runs=f"least(count(run_id) {over_cumulative}, {HISTORY_RUNS})",
            history_total=f"sum(duration - IF(passed IS NULL, 0, passed_duration)) {over_cumulative}",
        ),
    ).filter("first <= last")


def _stuck_ranges(running_ranges: DataFrame, baselines: DataFrame) -> DataFrame:
    """Return the check ranges in which a run is stuck, with its expected duration at the time."""

    def explode_days(ranges: DataFrame) -> DataFrame:
        days_expr = (
            f"sequence(floor(first / {CHECKS_PER_DAY}), floor(last / {CHECKS_PER_DAY}))"
        )
        return ranges.selectExpr("*", f"explode({days_expr}) AS day")

    baseline_columns = [
        "first AS valid_from",
        "last AS valid_to",
        "history_runs",
        "history_total",
    ]
    default_micros = f"{translate('job_kind', DEFAULT_EXPECTED_MINUTES, FALLBACK_EXPECTED_MINUTES)} * {MICROS_PER_MINUTE}L"
    has_history = f"history_runs >= {MIN_HISTORY_RUNS}"
    first_stuck_check = ceil_div(
        f"started + {ceil_div(f'{STUCK_FACTOR} * total', 'runs')}",
        str(CHECK_INTERVAL_MICROS),
    )
    return (
        lookup(
            explode_days(running_ranges),
            explode_days(baselines),
            ["job_name", "day"],
            baseline_columns,
            "inner",
        )
        .select(
            "*",
            *aliased_columns(
                total=f"IF({has_history}, history_total, {default_micros})",
                runs=f"IF({has_history}, history_runs, 1)",
            ),
        )
        .select(
            "run_id",
            "job_name",
            "started",
            *aliased_columns(
                first=f"greatest(first, valid_from, day * {CHECKS_PER_DAY}, {first_stuck_check})",
                last=f"least(last, valid_to, (day + 1) * {CHECKS_PER_DAY} - 1)",
                expected_minutes=f"total / (runs * {MICROS_PER_MINUTE})",
            ),
        )
        .filter("first <= last")
    )
