"""Daily health report for scheduled jobs."""

from datetime import date

from pyspark.sql import DataFrame

from effortbook.functions.dates import MICROS_PER_SECOND, micros_between, day_start
from effortbook.functions.numbers import to_hours
from effortbook.functions.sql import null_to_false, aliased_columns, translate
from effortbook.operators.latest import top_n_per_key
from effortbook.storage.tables import Store

REPORT_TABLE = "job_health"
SUMMARY_TABLE = "job_health_summary"

RECENT_RUNS = 5
LONG_RUNNING_FACTOR = 1.5

# Run interval of each schedule checked for lateness, and the minimum idle time to count as late.
SCHEDULE_HOURS = {"@hourly": 1, "@daily": 24, "@weekly": 168}
GRACE_HOURS = 2


def write_health_report(store: Store, runs: DataFrame, today: date) -> DataFrame:
    """Write the per-job health report and its summary, and return the report."""
    report = store.save(REPORT_TABLE, compute_job_health(runs, today))
    store.save(SUMMARY_TABLE, summarize_health(report))
    return report


def compute_job_health(runs: DataFrame, today: date) -> DataFrame:
    """Compute each job's last status, durations, failures and lateness from its latest runs."""
    recent_runs = top_n_per_key(
        runs, ["job_name"], "run_id DESC", RECENT_RUNS
    ).selectExpr("*", f"{micros_between('started_at', 'completed_at')} AS duration")
    job_stats = recent_runs.groupBy("job_name").agg(
        *aliased_columns(
            last_status="max_by(status, run_id)",
            last_run_at="max_by(created_at, run_id)",
            schedule="max_by(schedule, run_id)",
            last_micros="max_by(duration, run_id) FILTER (WHERE duration IS NOT NULL)",
            total_micros="sum(duration)",
            timed_runs="count(duration)",
            recent_failures="count_if(lower(status) = 'failed')",
        )
    )
    idle_hours = to_hours(
        f"{micros_between('last_run_at', day_start(today))} / {MICROS_PER_SECOND}"
    )
    interval_hours = translate("schedule", SCHEDULE_HOURS)
    return job_stats.select(
        "job_name",
        "last_status",
        "last_run_at",
        *aliased_columns(
            last_duration=f"last_micros / {MICROS_PER_SECOND}",
            avg_duration=f"try_divide(total_micros, timed_runs * {MICROS_PER_SECOND})",
            is_long_running=null_to_false(
                f"last_micros * timed_runs > {LONG_RUNNING_FACTOR} * total_micros"
            ),
            recent_failures="recent_failures",
            schedule_class="""
                CASE WHEN contains(schedule, '@daily') OR contains(schedule, '0 0 *') THEN 'daily'
                     WHEN contains(schedule, '@hourly') OR contains(schedule, '0 *') THEN 'hourly'
                     ELSE 'other' END""",
            is_late=null_to_false(
                f"{idle_hours} > {interval_hours} AND {idle_hours} > {GRACE_HOURS}"
            ),
        ),
    )


def summarize_health(report: DataFrame) -> DataFrame:
    """Count total, failed, late and long-running jobs per schedule class and overall ('all')."""
    return (
        report.selectExpr("explode(array(schedule_class, 'all')) AS class", "*")
        .groupBy(*aliased_columns(schedule_class="class"))
        .agg(
            *aliased_columns(
                jobs="count(*)",
                failed_jobs="count_if(lower(last_status) = 'failed')",
                late_jobs="count_if(is_late)",
                long_running_jobs="count_if(is_long_running)",
            )
        )
    )
