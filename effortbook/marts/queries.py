"""Entry points that build the data marts from a delivery folder.

Persisted marts are written to `store_dir`, or to scratch storage if it is not set.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from effortbook.marts import audits, budgets, pool_method, ratio_method, timesheets
from effortbook.marts.finance import ROW_KEY
from effortbook.plans.models import Models
from effortbook.settings import ACCOUNTING_START, REPORTING_DAY
from effortbook.storage.tables import Store
from effortbook.threads import run_concurrently


def team_effort_normalization(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return 2026 worklogs outside the support pools with their share of tribe team effort."""
    ledger = Models.over(spark, data_dir, today).effort_ledger(per=["worklog_id"])
    return pool_method.normalize_team_effort(ledger).select(
        "worklog_id",
        "period",
        "tribe",
        "project_id",
        "raw_effort",
        "l1_effort",
        "l2_effort",
        "base_effort",
        "team_share",
        "dev_effort",
        "final_effort",
    )


def pool_weights(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return each receiving project's monthly weight per support pool, by development effort."""
    return pool_method.compute_receiver_weights(
        Models.over(spark, data_dir, today).effort_ledger()
    )


def pool_allocation(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return the effort allocated per support project, receiving project, month and pool."""
    ledger = Models.over(spark, data_dir, today).effort_ledger(*pool_method.SPLIT_GRAIN)
    return pool_method.allocate_pools(ledger)


def distributed_efforts_2026(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Persist 2026 direct, team and support effort per project and month, with overrides."""
    mart = Models.over(spark, data_dir, today).distributed_efforts_2026
    return Store(spark, store_dir).save("distributed_efforts_2026", mart)


def pool_allocation_audit(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Allocate the operations pool only among effort with the same sourcing and cost class."""
    ledger = Models.over(spark, data_dir, today).effort_ledger(*pool_method.SPLIT_GRAIN)
    return audits.allocate_like_for_like(ledger)


def effort_rollup_audit(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return team effort normalization steps per project, with subtotals per tribe and month."""
    return audits.build_normalization_audit(
        Models.over(spark, data_dir, today).effort_ledger()
    )


def epic_budget_usage(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Compare the effort spent on each epic in 2026 with its linked budgets."""
    models = Models.over(spark, data_dir, today)
    normalized = pool_method.normalize_team_effort(models.effort_ledger("epic_id"))
    return budgets.build_epic_budgets(
        normalized, models.work_issues, models.map_issue_links
    )


def ratio_effort_base(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return 2025 logged effort per project and month, with exclusions, cost class and sourcing."""
    return Models.over(spark, data_dir, today).ratio_effort_base.drop(
        *ratio_method.PROJECT_ATTRIBUTES
    )


def ratio_pool_shares(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return each project's monthly share of team effort and the five support pools in 2025."""
    return Models.over(spark, data_dir, today).ratio_pool_shares.select(
        *ROW_KEY, "logged", "team_share", *ratio_method.SUPPORT_SHARES
    )


def distributed_efforts_2025(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORTING_DAY,
    donors: str = ratio_method.IS_CLOSED_PROJECT,
    targets: str = ratio_method.IS_CUSTOMER_PROJECT,
) -> DataFrame:
    """Persist 2025 final effort per project and month, partitioned by half-year.

    From July, support effort is reallocated from rows matching the `donors` predicate to rows
    matching `targets`.
    """
    shares = Models.over(spark, data_dir, today).ratio_pool_shares
    mart = ratio_method.distribute_effort(shares, donors, targets).selectExpr(
        "*", f"IF({ratio_method.IN_SECOND_HALF}, 2, 1) AS half_year"
    )
    saved_mart = Store(spark, store_dir).save(
        "distributed_efforts_2025", mart, "half_year"
    )
    return saved_mart.select(
        *ROW_KEY,
        "logged",
        "team_share",
        "distributed_effort",
        "final_effort",
        "capex_effort",
        "opex_effort",
        "distributed_adjusted",
        "final_adjusted",
        "inhouse_effort",
        "outsource_effort",
    )


def distributed_efforts_all(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return 2025 and 2026 distributed effort in a common schema, labeled by allocation method."""
    return Models.over(spark, data_dir, today).distributed_efforts_all


def financial_dashboard_2025(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Persist the 2025 finance report, with overrides, capital ratios and support components."""
    mart = Models.over(spark, data_dir, today).financial_dashboard_2025
    return Store(spark, store_dir).save("financial_dashboard_2025", mart)


def financial_dashboard_all(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Persist reported effort and operation hours per year and register their union as a view."""
    store = Store(spark, store_dir)
    models = Models.over(spark, data_dir, today)
    finance_2025, finance_2026 = run_concurrently(
        spark,
        lambda: store.save("finance_2025", models.finance_2025),
        lambda: store.save("finance_2026", models.finance_2026),
    )
    both_years = finance_2025.unionByName(finance_2026)
    both_years.createOrReplaceTempView("financial_dashboard_all")
    return both_years


def missing_effort(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Persist the days on which an employee logged less than the expected working time."""
    return Store(spark, store_dir).save(
        "missing_effort", Models.over(spark, data_dir, today).missing_effort
    )


def budget_vs_actual(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Compare each project's yearly budget with its effort after allocation."""
    models = Models.over(spark, data_dir, today)
    years = [ratio_method.YEAR, pool_method.YEAR]
    return budgets.build_project_budgets(
        models.fact_project_budget, models.distributed_efforts_all, years
    )


def team_utilization(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Compare each team's monthly capacity, from HR and calendar data, with its logged effort."""
    models = Models.over(spark, data_dir, today)
    worklogs = models.worklogs(since=ACCOUNTING_START)
    return timesheets.compute_team_capacity(
        models.dim_hr, worklogs, models.source("holidays"), ACCOUNTING_START, today
    )
