"""Run reconciliation checks against the warehouse models, individually or as a suite."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from effortbook.functions.sql import literal, aliased_columns
from effortbook.operators.frames import union_by_name
from effortbook.plans.models import Models
from effortbook.quality import checks
from effortbook.settings import ACCOUNTING_START
from effortbook.storage.tables import Store
from effortbook.threads import map_concurrently

# Failure severity of each check. The freshness check defines its severity per table.
SEVERITIES = {
    "check_project_missing_fields": "Critical",
    "check_project_duplicate_keys": "Critical",
    "check_negative_worklogs": "Critical",
    "check_layer_row_counts": "Critical",
    "check_projects_not_in_master": "High",
    "check_effort_components": "High",
    "check_issue_project_mismatch": "High",
    "check_freshness": None,
}


@dataclass(frozen=True)
class CheckSuite:
    """Checks on the current `models`. `booked` provides the baseline worklog fact table."""

    models: Models
    booked: Models

    def check_project_missing_fields(self) -> DataFrame:
        return checks.find_incomplete_projects(self.models.stage_projects)

    def check_project_duplicate_keys(self) -> DataFrame:
        return checks.find_duplicate_projects(self.models.history("projects"))

    def check_negative_worklogs(self) -> DataFrame:
        return checks.find_negative_worklogs(
            self.models.worklogs("issue_key", "project_id")
        )

    def check_layer_row_counts(self) -> DataFrame:
        models = self.models
        return checks.find_layer_count_mismatches(
            models.history("worklogs"),
            models.raw_worklogs,
            models.worklogs(),
            ACCOUNTING_START,
        )

    def check_projects_not_in_master(self) -> DataFrame:
        models = self.models
        return checks.find_effort_on_unknown_projects(
            models.worklogs(since=ACCOUNTING_START),
            models.work_issues,
            models.raw_projects,
        )

    def check_effort_components(self) -> DataFrame:
        return checks.find_implausible_efforts(self.models.distributed_efforts_2026)

    def check_issue_project_mismatch(self) -> DataFrame:
        stored_bookings = self.booked.bookings("project_id", since=ACCOUNTING_START)
        return checks.find_project_mismatches(stored_bookings, self.models.work_issues)

    def check_freshness(self) -> DataFrame:
        models = self.models

        def evaluate_rule(rule: checks.FreshnessRule) -> DataFrame:
            # Skip the worklog fact's lookup joins, which do not affect its row count or dates.
            is_worklog_fact = rule.table_name == "fact_worklogs"
            table_df = (
                models.worklogs()
                if is_worklog_fact
                else getattr(models, rule.table_name)
            )
            source_df = models.source(rule.source) if rule.source else None
            return checks.freshness(rule, table_df, source_df, models.today)

        return union_by_name(map(evaluate_rule, checks.FRESHNESS_RULES))

    def run(self, store: Store) -> DataFrame:
        """Save each check's failing rows under its name, then save and return a failure summary."""

        def run_check(name: str) -> DataFrame:
            df = getattr(self, name)()
            if SEVERITIES[name]:
                df = df.select(
                    "*", *aliased_columns(severity=literal(SEVERITIES[name]))
                )
            else:
                df = df.filter("stale_reason IS NOT NULL")
            return store.save(name, df).select(
                *aliased_columns(check_name=literal(name)), "severity"
            )

        summary = (
            union_by_name(map_concurrently(store.spark, run_check, SEVERITIES))
            .groupBy("check_name", "severity")
            .agg(
                *aliased_columns(
                    error_count="count(*)", status="concat('FAIL - ', upper(severity))"
                )
            )
        )
        return store.save("checks_summary", summary)
