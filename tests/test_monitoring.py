"""Tests for stuck-run alerts against a brute-force reference that simulates every check."""

from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from effortbook.monitoring.queries import stuck_run_alerts
from tests.comparison import assert_same_rows
from tests.odd_deliveries import parse_utc_timestamp

NOW = parse_utc_timestamp("2026-06-30")
MINUTE = timedelta(minutes=1)


def expected_minutes(run: dict, job_runs: list[dict], checked_at: datetime) -> float:
    durations = [
        other["completed_at"] - other["started_at"]
        for other in job_runs
        if other["status"].lower() == "completed" and other["started_at"]
        if other["completed_at"] and other["completed_at"] <= checked_at
    ][-10:]
    if len(durations) < 3:
        return {"worklogs": 60.0, "daily": 45.0, "initial": 180.0}.get(
            run["job_kind"], 30.0
        )
    return sum(durations, timedelta()) / (len(durations) * MINUTE)


def expected_alerts_for_run(run: dict, runs: list[dict]):
    if not run["started_at"] or not (
        run["completed_at"] or run["status"].lower() == "running"
    ):
        return
    job_runs = [other for other in runs if other["job_name"] == run["job_name"]]
    checked_at = NOW - (NOW - run["started_at"]) // (10 * MINUTE) * 10 * MINUTE
    while checked_at <= NOW and checked_at < (run["completed_at"] or NOW + MINUTE):
        running_minutes = (checked_at - run["started_at"]) / MINUTE
        baseline_minutes = expected_minutes(run, job_runs, checked_at)
        if running_minutes < 2 * baseline_minutes:
            checked_at += 10 * MINUTE
            continue
        yield {
            "run_id": run["run_id"],
            "checked_at": checked_at,
            "job_name": run["job_name"],
            "running_minutes": running_minutes,
            "expected_minutes": baseline_minutes,
        }
        checked_at += timedelta(hours=24)


def expected_alerts(folder: str) -> pa.Table:
    runs = pq.read_table(f"{folder}/job_runs.parquet").sort_by("run_id").to_pylist()
    return pa.Table.from_pylist(
        [alert for run in runs for alert in expected_alerts_for_run(run, runs)]
    )


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_alerts_match_polling_every_ten_minutes(spark, request, data):
    folder = request.getfixturevalue(data)
    assert_same_rows(stuck_run_alerts(spark, folder), expected_alerts(folder))


def test_restarted_monitor_emits_each_alert_exactly_once(spark, odd_dir, store):
    for now in [parse_utc_timestamp("2026-06-28 07:15"), NOW, NOW]:
        alerts_df = stuck_run_alerts(spark, odd_dir, store.path, now)
    assert_same_rows(alerts_df, expected_alerts(odd_dir))
