"""Test approximate aggregates against exact values and predictions against held-out data."""

from math import ceil, floor, isfinite

import pytest

from effortbook.analytics import queries
from effortbook.analytics.demand_forecast import Timeline, forecast_demand
from effortbook.sql_statements import load_statements
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.odd_deliveries import issue, write_deliveries


@pytest.fixture(params=["odd_dir", "sample_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def pair_with_exact_rows(
    estimated_df, statement_name: str, folder: str, *keys: str
) -> list[tuple[dict, dict]]:
    """Return (estimated, exact) row pairs matched on `keys`, asserting that the key sets are equal."""
    estimated, exact = (
        {tuple(row[key] for key in keys): row for row in table.to_pylist()}
        for table in (
            estimated_df.toArrow(),
            run_sql(load_statements()[statement_name], folder),
        )
    )
    assert estimated.keys() == exact.keys()
    return [(estimated[key], exact[key]) for key in exact]


def test_distinct_counts_are_within_five_percent(spark, folder):
    estimated_df = queries.approx_active_people(spark, folder)
    keys = ["grain", "tribe", "period", "worklogs"]
    for estimated, exact in pair_with_exact_rows(
        estimated_df, "exact_active_people", folder, *keys
    ):
        for column in ("people", "issues"):
            assert estimated[column] == pytest.approx(exact[column], rel=0.05, abs=2)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    estimated_df = queries.approx_lead_time_quantiles(spark, folder)
    keys = ["issue_type", "priority", "resolved_issues", "late_issues"]
    for estimated, exact in pair_with_exact_rows(
        estimated_df, "sorted_lead_times", folder, *keys
    ):
        lead_times = exact["days"]
        count = exact["resolved_issues"]
        for percentile in (50, 85, 95):
            lower_bound = lead_times[max(floor((percentile - 1) / 100 * count), 1) - 1]
            upper_bound = lead_times[
                min(ceil((percentile + 1) / 100 * count), count - 1)
            ]
            assert lower_bound <= estimated[f"p{percentile}_days"] <= upper_bound


def test_delivery_predictions_outperform_median_baseline(spark, sample_dir, store):
    queries.predict_delivery_days(spark, sample_dir, store.path)
    errors = store.table("delivery_prediction_errors").read().first()
    assert errors.scored_issues >= 100
    assert errors.model_error <= 0.75 * errors.baseline_error


def test_predictions_are_positive_for_edge_cases_and_without_training_data(
    spark, odd_dir, tmp_path
):
    for folder in (odd_dir, write_deliveries(tmp_path, issues=[issue(1)])):
        predictions = collect_sorted_rows(
            queries.predict_delivery_days(spark, folder), "predicted_days"
        )
        assert predictions and all(
            isfinite(value) and value > 0 for [value] in predictions
        )


def test_demand_forecast_outperforms_last_month_baseline(spark, sample_dir, store):
    forecasts_df = queries.forecast_effort_demand(spark, sample_dir, store.path)
    errors = store.table("demand_forecast_errors").read().first()
    assert (
        errors.forecasts
        == 3 * forecasts_df.select("project_id").distinct().count()
        >= 300
    )
    assert errors.model_error < errors.baseline_error


def test_forecast_is_non_negative_and_does_not_leak_future_data(spark):
    timeline = Timeline(
        [f"2026-0{month}" for month in range(1, 9)], [20.0, 0.0, *[21.0] * 6], known=6
    )
    worklogs_df = spark.range(400).selectExpr(
        "id % 25 AS project_id",
        "concat('2026-0', id % 8 + 1) AS period",
        "hash(id) % 90000 AS time_spent_seconds",
    )
    with_future_df = forecast_demand(worklogs_df, timeline).drop("actual_days")
    without_future_df = forecast_demand(
        worklogs_df.filter("period < '2026-07'"), timeline
    ).drop("actual_days")
    assert_same_rows(with_future_df, without_future_df)
    assert collect_sorted_rows(with_future_df, "count(*)", "min(forecast_days)") == [
        (50, 0)
    ]
