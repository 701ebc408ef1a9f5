"""Analytics queries over a directory of source data.

Models and their error metrics are saved to `store_dir`, or to scratch storage if it is not set.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from effortbook.analytics import graphs, statistics
from effortbook.analytics.delivery_model import DeliveryModel, build_delivery_features
from effortbook.analytics.demand_forecast import (
    Timeline,
    forecast_demand,
    compute_forecast_errors,
)
from effortbook.functions.dates import day_literal, day_start, period_start
from effortbook.operators.hot_keys import find_frequent_values
from effortbook.plans.models import Models
from effortbook.settings import REPORTING_DAY
from effortbook.storage.scratch import materialize
from effortbook.storage.tables import Store


def hierarchy_effort_rollup(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Roll up logged time through the issue hierarchy at any depth, flagging parent cycles."""
    models = Models.over(spark, data_dir, today)
    return graphs.compute_subtree_effort(models.work_issues, models.worklogs())


def transitive_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transitive blockers of each blocked open issue and flag dependency cycles."""
    models = Models.over(spark, data_dir)
    return graphs.find_blocker_chains(models.work_issues, models.map_issue_links)


def dependency_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked issues into clusters, with project and open issue counts per cluster."""
    models = Models.over(spark, data_dir)
    return graphs.find_link_clusters(models.work_issues, models.map_issue_links)


def approx_active_people(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Estimate distinct active people and issues worked on per tribe and month, with totals."""
    bookings = Models.over(spark, data_dir, today).bookings(
        "tribe", per=["author_id", "issue_id"]
    )
    return statistics.estimate_active_people(bookings)


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lead time quantiles and missed due dates per issue type and priority."""
    return statistics.compute_lead_time_stats(Models.over(spark, data_dir).work_issues)


def effort_anomaly_weeks(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Find completed weeks in which a person's logged time is an outlier against their own history."""
    current_week_start = day_literal(today - timedelta(days=today.weekday()))
    worklogs = Models.over(spark, data_dir, today).worklogs()
    return statistics.detect_anomalous_weeks(
        worklogs.filter(f"trx_date < {current_week_start}")
    )


def predict_delivery_days(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    trained_on: date = date(2026, 1, 1),
) -> DataFrame:
    """Train on issues resolved before `trained_on` and predict lead times for those created since."""
    store = Store(spark, store_dir)
    features = materialize(
        build_delivery_features(Models.over(spark, data_dir).work_issues)
    )
    DeliveryModel.train(features.filter(f"resolved < {day_start(trained_on)}")).save(
        store
    )
    model = DeliveryModel.load(store)
    predictions = store.save(
        "delivery_predictions",
        model.predict(features.filter(f"created >= {day_start(trained_on)}")),
    )
    store.save("delivery_prediction_errors", model.errors(predictions))
    return predictions


def forecast_effort_demand(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORTING_DAY,
    history: tuple[str, str] = ("2025-01", "2026-02"),
    horizon: int = 3,
) -> DataFrame:
    """Forecast each project's effort for the months after `history`, alongside the actuals."""
    store = Store(spark, store_dir)
    models = Models.over(spark, data_dir, today)
    timeline = Timeline.of(models.source("holidays"), *history, horizon)
    worklogs = models.bookings("project_id", since=period_start(history[0]))
    forecasts = store.save("demand_forecasts", forecast_demand(worklogs, timeline))
    store.save("demand_forecast_errors", compute_forecast_errors(forecasts))
    return forecasts


def worklog_hot_keys(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Find hot keys among worklog issues, projects and authors, per month and overall."""
    columns = ["issue_id", "project_id", "author_id", "author_name"]
    worklogs = Models.over(spark, data_dir, today).worklogs("project_id")
    exploded_df = worklogs.selectExpr(
        "explode(array(period, 'all')) AS period", *columns
    )
    return find_frequent_values(exploded_df, columns, by=["period"])
