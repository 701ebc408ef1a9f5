"""Data quality queries over a source data directory. A check passes if it returns no rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from effortbook.loads.attributes import parse_staff_forms
from effortbook.operators.sequences import find_largest_gaps
from effortbook.plans.models import Models
from effortbook.quality.master_data import count_data_gaps, find_incomplete_records
from effortbook.quality.suite import CheckSuite
from effortbook.settings import REPORTING_DAY
from effortbook.storage.tables import Store

# Default as-of date of the worklog fact table that current issues are compared against.
BOOKED_ON = date(2026, 3, 1)


def check_project_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return projects missing master data required for allocation and finance."""
    return _build_check_suite(spark, data_dir).check_project_missing_fields()


def check_project_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return projects with a duplicate ID or key in the project master."""
    return _build_check_suite(spark, data_dir).check_project_duplicate_keys()


def check_negative_worklogs(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return worklogs with negative time spent."""
    return _build_check_suite(spark, data_dir, today).check_negative_worklogs()


def check_effort_components(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return 2026 effort mart rows with negative effort, mismatched components or excess growth."""
    return _build_check_suite(spark, data_dir, today).check_effort_components()


def check_layer_row_counts(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return months whose worklog counts differ between the raw, staging and core layers."""
    return _build_check_suite(spark, data_dir, today).check_layer_row_counts()


def check_projects_not_in_master(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return monthly effort booked on projects missing from the project master."""
    return _build_check_suite(spark, data_dir, today).check_projects_not_in_master()


def check_issue_project_mismatch(
    spark: SparkSession, data_dir: str, booked_on: date = BOOKED_ON
) -> DataFrame:
    """Return issues with effort whose project is null or differs from worklogs as of `booked_on`."""
    return _build_check_suite(
        spark, data_dir, booked_on=booked_on
    ).check_issue_project_mismatch()


def check_freshness(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return the row count and age of each main table, with a reason if it is stale."""
    return _build_check_suite(spark, data_dir, today).check_freshness()


def checks_summary(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORTING_DAY,
    booked_on: date = BOOKED_ON,
) -> DataFrame:
    """Summarize failed checks by severity, saving their failing rows alongside the summary."""
    return _build_check_suite(spark, data_dir, today, booked_on).run(
        Store(spark, store_dir)
    )


def data_quality_dashboard(
    spark: SparkSession, data_dir: str, today: date = REPORTING_DAY
) -> DataFrame:
    """Return the failure count of each completeness check on master data and bookings."""
    models = Models.over(spark, data_dir, today)
    staff_forms = parse_staff_forms(models.source("hr_records"))
    worklogs = models.bookings("issue_key", "capex_opex")
    return count_data_gaps(
        models.stage_projects,
        models.stage_users,
        staff_forms,
        models.work_issues,
        worklogs,
    )


def master_data_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projects and users that fail a master data completeness check."""
    models = Models.over(spark, data_dir)
    staff_forms = parse_staff_forms(models.source("hr_records"))
    return find_incomplete_records(
        models.stage_projects, models.stage_users, staff_forms
    )


def issue_id_gaps(
    spark: SparkSession, data_dir: str, above: int = 50, count: int = 20
) -> DataFrame:
    """Return the largest gaps in the issue ID sequence, which may indicate missing loads."""
    return find_largest_gaps(
        Models.over(spark, data_dir).source("issues"), "issue_id", above, count
    )


def _build_check_suite(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORTING_DAY,
    booked_on: date | None = None,
) -> CheckSuite:
    models = Models.over(spark, data_dir, today)
    baseline_models = (
        Models.as_they_were(spark, data_dir, booked_on) if booked_on else models
    )
    return CheckSuite(models, baseline_models)
