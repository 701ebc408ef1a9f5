"""Reports on the job runs in a delivery folder, written to `store_dir` or to scratch storage."""

from datetime import date, datetime, time, timezone

from pyspark.sql import DataFrame, SparkSession

from effortbook.monitoring.health import (
    summarize_health,
    compute_job_health,
    write_health_report,
)
from effortbook.monitoring.stuck_runs import ALERTS_TABLE, monitor_stuck_runs
from effortbook.settings import REPORTING_DAY
from effortbook.sources.deliveries import DeliveryFolder
from effortbook.storage.tables import Store

START_OF_REPORTING_DAY = datetime.combine(REPORTING_DAY, time(), timezone.utc)


def run_health_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Persist each job's last status, durations, failures and lateness, plus a summary table."""
    runs = DeliveryFolder(spark, data_dir).read("job_runs")
    return write_health_report(Store(spark, store_dir), runs, today)


def run_health_summary(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Count failed, late and long-running jobs per schedule class and overall."""
    return summarize_health(
        compute_job_health(DeliveryFolder(spark, data_dir).read("job_runs"), today)
    )


def stuck_run_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = START_OF_REPORTING_DAY,
) -> DataFrame:
    """Record and return all alerts for runs at twice their expected time, one per run and day."""
    alerts = Store(spark, store_dir).journal(ALERTS_TABLE)
    monitor_stuck_runs(alerts, DeliveryFolder(spark, data_dir).read("job_runs"), now)
    return alerts.read()
