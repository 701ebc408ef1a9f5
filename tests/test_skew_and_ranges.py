"""Tests for hot keys, interval joins and medians against brute-force references."""

from collections import defaultdict
from datetime import date, timedelta
from random import Random
from statistics import median

import pyarrow as pa
import pytest

from effortbook.analytics.queries import worklog_hot_keys
from effortbook.core.queries import worklog_employment
from effortbook.operators.hot_keys import hot_keys
from effortbook.operators.intervals import interval_join
from effortbook.operators.joins import lookup, skew_aware_lookup
from effortbook.operators.medians import exact_median
from effortbook.plans.models import Models
from effortbook.settings import REPORTING_DAY
from effortbook.sources.deliveries import DeliveryFolder
from effortbook.sql_statements import load_statements
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.odd_deliveries import parse_utc_timestamp, make_worklog, write_deliveries
from tests.physical_plans import STATIC_SHUFFLE_SETTINGS, nodes


def largest_task_share(df) -> float:
    partition_ids = df.selectExpr("*", "spark_partition_id() AS task").toArrow()["task"]
    return max(entry["counts"].as_py() for entry in partition_ids.value_counts()) / len(
        partition_ids
    )


def test_sketch_finds_hot_keys_when_cardinality_exceeds_capacity(spark):
    df = spark.range(0, 300_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, -1, IF(id % 400 = 1, -2, id)) AS key",
        "IF(id % 2 = 0, NULL, id) AS other",
    )
    assert hot_keys(df, ["key", "other"], share=1 / 600) == {
        "key": ["-1", "-2"],
        "other": [],
    }


def test_worklog_hot_key_counts_are_within_error_bounds(spark, sample_dir):
    estimates = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(worklog_hot_keys(spark, sample_dir))
    }
    for row in run_sql(load_statements()["worklogs_per_key"], sample_dir).to_pylist():
        *key, total, count = row.values()
        if estimate := estimates.pop(tuple(key), None):
            assert estimate == (total, pytest.approx(count, abs=total / 1000))
        assert count >= total / 1000 if estimate else count < total / 500
    assert not estimates


@pytest.mark.parametrize("hot_key", ["7L", "NULL"])
def test_skew_aware_lookup_balances_partitions_without_aqe(spark, configure, hot_key):
    configure(STATIC_SHUFFLE_SETTINGS)
    df = spark.range(30_000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id % 7000) AS key"
    )
    lookup_df = spark.range(6_000).selectExpr("id AS key", "-id AS value")
    baseline_df = lookup(df, lookup_df, "key", ["value"])
    hot_values = hot_keys(df, ["key"])["key"]
    skew_aware_df = skew_aware_lookup(
        df, lookup_df, {"key": "key"}, ["value"], hot_values, "id"
    )
    assert_same_rows(skew_aware_df, baseline_df)
    assert (
        largest_task_share(skew_aware_df)
        < 0.14
        < 1 / 3
        < largest_task_share(baseline_df)
    )


def test_stored_fact_handles_skew_from_meetings_issue_and_closed_accounts(
    spark, odd_dir, configure
):
    configure(STATIC_SHUFFLE_SETTINGS)
    worklogs_df = spark.range(30_000).selectExpr(
        "id AS worklog_id",
        "TIMESTAMP '2026-01-05' AS started",
        "started AS loaded_at",
        "IF(id % 3 = 0, 70, id) AS issue_id",
        "string(id % 5000) AS author_id",
        "IF(id % 3 = 1, 'Eski kullanıcı', author_id) AS author_name",
        "'' AS issue_key",
        "60L AS time_spent_seconds",
    )

    def read_source(name: str):
        return (
            worklogs_df
            if name == "worklogs"
            else DeliveryFolder(spark, odd_dir).read(name)
        )

    models = Models(spark, read_source, REPORTING_DAY)
    stored_df = models.to_store("fact_worklogs")
    assert len(nodes(stored_df, "BroadcastHashJoin")) == 2
    assert (
        largest_task_share(stored_df)
        < 0.14
        < 1 / 3
        < largest_task_share(models.fact_worklogs)
    )


@pytest.mark.parametrize("bin_days", [1, 16])
def test_interval_join_matches_brute_force(spark, configure, bin_days):
    configure(STATIC_SHUFFLE_SETTINGS)
    rng = Random(8)

    def random_date() -> date | None:
        return rng.choice(
            [None, *[date(1970, 1, 1) + timedelta(rng.randint(-40, 40))] * 6]
        )

    def random_key() -> str | None:
        return rng.choice(["hot", "hot", "hot", "b", "c", None])

    points = [
        {"point": i, "key": random_key(), "day": random_date()} for i in range(300)
    ]
    intervals = [
        {"span": i, "key": random_key(), "first": random_date(), "last": random_date()}
        for i in range(60)
    ]
    intervals.append(
        {"span": 60, "key": "b", "first": date(1600, 1, 1), "last": date.max}
    )
    dfs = (
        spark.createDataFrame(pa.Table.from_pylist(rows))
        for rows in (points, intervals)
    )
    joined_df = interval_join(*dfs, "key", "day", ("first", "last"), ["span"], bin_days)
    assert collect_sorted_rows(joined_df, "point", "span") == [
        (point["point"], interval["span"])
        for point in points
        for interval in intervals
        if point["key"] and point["key"] == interval["key"] and point["day"]
        if (interval["first"] or date.min)
        <= point["day"]
        <= (interval["last"] or date.max)
    ]
    assert not nodes(joined_df, "BroadcastNestedLoop") + nodes(joined_df, "Cartesian")


def test_worklogs_are_matched_to_employment_periods_by_date(spark, tmp_path):
    def make_hr_record(
        record_id: int, created_at: str, start: date, end: date, name: str = "Ada"
    ) -> dict:
        date_fields = {
            "created_at": parse_utc_timestamp(created_at),
            "start_date": start,
            "exit_date": end,
        }
        return {"record_id": record_id, "user_name": name, **date_fields}

    hr_records = [
        make_hr_record(1, "2025-02-10", date(2025, 2, 1), date(2025, 3, 31)),
        make_hr_record(2, "2025-03-10", date(2025, 2, 1), date(2025, 3, 31)),
        make_hr_record(3, "2025-01-01", date(2025, 6, 1), date(2025, 6, 1)),
        make_hr_record(4, "2025-01-01", date(2026, 1, 1), date(2025, 1, 1)),
        make_hr_record(5, "2025-01-01", None, None, "Eski kullanıcı"),
    ]
    days = ["01-31", "02-01", "03-10", "04-01", "06-01", "06-02"]
    worklogs = [
        make_worklog(i, f"2025-{day}", author={"display_name": "Ada"})
        for i, day in enumerate(days)
    ]
    worklogs.append(
        make_worklog(6, "2025-03-01", author={"display_name": "Eski kullanıcı"})
    )
    folder = write_deliveries(tmp_path, worklogs=worklogs, hr_records=hr_records)
    columns = ("worklog_id", "placement", "covering_records", "record_id")
    assert collect_sorted_rows(worklog_employment(spark, folder), *columns) == [
        (0, "before_start", 0, None),
        (1, "employed", 2, 1),
        (2, "employed", 2, 2),
        (3, "between", 0, None),
        (4, "employed", 1, 3),
        (5, "after_exit", 0, None),
        (6, "no_record", 0, None),
    ]


def test_medians_are_exact(spark):
    rng, groups = Random(2), defaultdict(list)
    for _ in range(3_000):
        near_one = 1 + rng.random() / 1000
        high_variance = rng.gauss(0, 1e6)
        group = rng.choice([None, 0, rng.randrange(400)])
        groups[group].append(
            rng.choice([near_one, near_one, high_variance, 0.0, -5e-324, 2.5])
        )
    keys = [group for group, values in groups.items() for _ in values] + [999, 999]
    values = [value for values in groups.values() for value in values] + [
        None,
        float("nan"),
    ]
    df = spark.createDataFrame(pa.table({"key": keys, "value": values}))
    assert dict(
        collect_sorted_rows(exact_median(df, ["key"], "value", "median"))
    ) == pytest.approx(
        {group: median(values) for group, values in groups.items()}, rel=1e-15
    )
