"""Reconciliation checks. Each returns the failing rows, so an empty result means it passed."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from effortbook.functions.dates import day_literal, days_between, day_start, utc_period
from effortbook.functions.numbers import TOLERANCE, to_hours, person_days, total, totals
from effortbook.functions.sql import literal, aliased_columns
from effortbook.functions.text import is_blank
from effortbook.marts.terms import TEAM_CATEGORY
from effortbook.operators.frames import cross_join_summaries, union_by_name
from effortbook.operators.joins import lookup, anti_join
from effortbook.operators.latest import get_latest_records

# Maps each flag to a project column required for allocation and finance.
REQUIRED_PROJECT_FIELDS = {
    "missing_name": "project_name",
    "missing_category": "category",
    "missing_tribe": "tribe",
    "missing_financial_code": "financial_code",
    "missing_it_domain": "it_domain",
    "missing_business_line": "business_line",
}

# Maximum difference between components and their total (person-days), and maximum growth factor.
COMPONENT_TOLERANCE = 0.01
GROWTH_LIMIT = 1.5


def find_incomplete_projects(
    projects: DataFrame, required_fields: Mapping[str, str] = REQUIRED_PROJECT_FIELDS
) -> DataFrame:
    """Return projects with a blank required column, excluding those in the team category."""
    flags = {name: is_blank(column) for name, column in required_fields.items()}
    return (
        projects.filter(f"NOT category <=> {literal(TEAM_CATEGORY)}")
        .select("project_id", "project_key", *aliased_columns(**flags))
        .select(
            "*",
            *aliased_columns(
                missing_count=" + ".join(f"int({name})" for name in flags)
            ),
        )
        .filter("missing_count > 0")
    )


def find_duplicate_projects(project_history: DataFrame) -> DataFrame:
    """Return projects that are duplicated in their latest load or share a key with another."""
    load_counts = project_history.groupBy("project_id", "loaded_at").agg(
        *aliased_columns(
            project_key="max(project_key)",
            project_name="max(project_name)",
            copies="count(*)",
        )
    )
    projects = get_latest_records(load_counts, ["project_id"], "loaded_at")
    key_counts = projects.groupBy("project_key").agg(
        *aliased_columns(holders="count(*)")
    )
    return (
        lookup(projects, key_counts, "project_key", ["holders"])
        .selectExpr(
            "*",
            """stack(2, 'Duplicate project_id', copies, 'Duplicate project_key', holders)
               AS (error_type, duplicate_count)""",
        )
        .filter("duplicate_count > 1")
        .select(
            "error_type", "project_id", "project_key", "project_name", "duplicate_count"
        )
    )


def find_negative_worklogs(worklogs: DataFrame) -> DataFrame:
    """Return worklogs with negative time spent."""
    return worklogs.filter("time_spent_seconds < 0").select(
        "worklog_id",
        "trx_date",
        "issue_key",
        "project_id",
        "author_name",
        "time_spent_seconds",
        "person_days",
    )


def find_implausible_efforts(efforts: DataFrame) -> DataFrame:
    """Return pool-method mart rows with negative effort, mismatched components or excess growth."""
    error_type = f"""
        CASE WHEN row_kind IN ('base', 'user_support') AND final_effort < -{TOLERANCE}
             THEN 'negative'
             WHEN abs(final_effort - component_sum) - {COMPONENT_TOLERANCE} > {TOLERANCE}
             THEN 'mismatch'
             WHEN raw_effort > {TOLERANCE} AND NOT has_adjustment
                  AND final_effort - {GROWTH_LIMIT} * raw_effort > {TOLERANCE}
             THEN 'over_150_percent' END"""
    return (
        efforts.selectExpr(
            "*",
            "dev_effort + support_effort + app_effort + infra_effort AS component_sum",
        )
        .selectExpr(
            "period",
            "project_id",
            "row_kind",
            f"{error_type} AS error_type",
            "raw_effort",
            "final_effort",
            "component_sum",
        )
        .filter("error_type IS NOT NULL")
    )


def find_layer_count_mismatches(
    raw_df: DataFrame, staged_df: DataFrame, fact_df: DataFrame, since: date
) -> DataFrame:
    """Return months whose worklog counts differ between the raw, staging and core layers."""

    def count_by_month(worklogs: DataFrame, **count_exprs: str) -> DataFrame:
        recent_worklogs = worklogs.filter(f"started >= {day_start(since)}")
        return recent_worklogs.groupBy(
            *aliased_columns(period=utc_period("started"))
        ).agg(*aliased_columns(**count_exprs))

    layer_counts = union_by_name(
        [
            count_by_month(
                raw_df, raw_rows="count(*)", raw_ids="count(DISTINCT worklog_id)"
            ),
            count_by_month(staged_df, staging_rows="count(*)"),
            fact_df.filter(f"trx_date >= {day_literal(since)}")
            .groupBy("period")
            .agg(*aliased_columns(core_rows="count(*)")),
        ]
    )
    return (
        layer_counts.groupBy("period")
        .agg(
            *aliased_columns(
                **totals("raw_rows", "raw_ids", "staging_rows", "core_rows")
            )
        )
        .select(
            "*",
            *aliased_columns(
                raw_minus_staging="raw_rows - staging_rows",
                staging_minus_core="staging_rows - core_rows",
                mismatch_type="""
                    CASE WHEN raw_rows != staging_rows THEN 'Raw vs Staging Mismatch'
                         WHEN staging_rows != core_rows THEN 'Staging vs Core Mismatch' END""",
            ),
        )
        .filter("mismatch_type IS NOT NULL")
    )


def find_effort_on_unknown_projects(
    worklogs: DataFrame, issues: DataFrame, projects: DataFrame
) -> DataFrame:
    """Return monthly effort whose project is null or missing from the project master."""
    issue_totals = worklogs.groupBy("period", "issue_id").agg(
        *aliased_columns(worklogs="count(*)", seconds="sum(time_spent_seconds)")
    )
    enriched_df = lookup(
        issue_totals, issues, "issue_id", ["project_id", "project_key"]
    )
    return (
        anti_join(enriched_df, projects, "project_id")
        .groupBy("period", "project_id")
        .agg(
            *aliased_columns(
                project_key="max(project_key)",
                worklogs=total("worklogs"),
                person_days=person_days(total("seconds")),
                hours=to_hours(total("seconds")),
            )
        )
    )


def find_project_mismatches(stored_bookings: DataFrame, issues: DataFrame) -> DataFrame:
    """Return issues with effort whose current project is null or differs from stored worklogs."""
    issue_totals = stored_bookings.groupBy("issue_id").agg(
        *aliased_columns(
            worklog_project_id="max(project_id)",
            person_days=person_days(total("time_spent_seconds")),
        )
    )
    return (
        lookup(
            issue_totals,
            issues,
            "issue_id",
            ["issue_key", "project_id AS issue_project_id"],
            "inner",
        )
        .selectExpr(
            "issue_id",
            "issue_key",
            "issue_project_id",
            "worklog_project_id",
            "person_days",
            """CASE WHEN issue_project_id IS NULL THEN 'no_project'
                    WHEN issue_project_id != worklog_project_id THEN 'mismatch'
               END AS error_type""",
        )
        .filter("error_type IS NOT NULL")
    )


@dataclass(frozen=True)
class FreshnessRule:
    """Maximum age of a table, measured by its latest transaction date and latest source load."""

    table_name: str
    threshold_days: int
    severity: str
    transaction_date: str | None = None
    source: str | None = None


FRESHNESS_RULES = (
    FreshnessRule(
        "fact_worklogs", 2, "Critical", transaction_date="trx_date", source="worklogs"
    ),
    FreshnessRule("dim_issues", 2, "Critical", source="issues"),
    FreshnessRule("dim_projects", 7, "Warning", source="projects"),
    FreshnessRule(
        "distributed_efforts_2026", 31, "Warning", "date(concat(period, '-01'))"
    ),
)


def freshness(
    rule: FreshnessRule, table_df: DataFrame, source_df: DataFrame | None, today: date
) -> DataFrame:
    """Return one row with a table's row count, age and `stale_reason` (null if not stale)."""
    metrics = table_df.agg(
        *aliased_columns(
            row_count="count(*)",
            last_transaction=f"max({rule.transaction_date or 'date(NULL)'})",
        )
    )
    if source_df is None:
        metrics = metrics.selectExpr("*", "timestamp(NULL) AS last_load")
    else:
        metrics = cross_join_summaries(
            metrics, source_df.agg(*aliased_columns(last_load="max(loaded_at)"))
        )
    return metrics.select(
        *aliased_columns(
            table_name=literal(rule.table_name),
            threshold_days=str(rule.threshold_days),
            severity=literal(rule.severity),
        ),
        "*",
        *aliased_columns(
            days_since_transaction=f"datediff({day_literal(today)}, last_transaction)",
            days_since_load=days_between("last_load", day_start(today)),
            stale_reason="""
                CASE WHEN days_since_transaction > threshold_days THEN 'transaction_date'
                     WHEN days_since_load > threshold_days THEN 'load_date' END""",
        ),
    )
