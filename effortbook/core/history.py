"""Month-end issue states and cycle times, derived from the issue load history."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.core import dimensions
from effortbook.functions.dates import (
    day_literal,
    days_between,
    day_start,
    period_code,
    period_start,
)
from effortbook.functions.numbers import total, fill_nulls_with_zero
from effortbook.functions.sql import (
    array_of,
    filter_array,
    literal,
    aliased_columns,
    is_in,
    struct_of,
)
from effortbook.operators.joins import attach
from effortbook.staging.issues import EPIC_TYPES, with_ancestors, work_issues
from effortbook.storage.formats import COMPRESSION
from effortbook.storage.scratch import Scratch

_ISSUE_LOAD_WINDOW = "OVER (PARTITION BY issue_id ORDER BY loaded_at)"

# Each task sorts its rows by period before writing; this many rows use a few hundred MB.
_STATES_PER_TASK = 400_000

_MONTH_END_COLUMNS = (
    "period",
    "issue_id",
    "as_of",
    "issue_key",
    "summary",
    "issue_type",
    "capex_opex",
    "type_category",
    "priority",
    "status_name",
    "status_category",
    "resolution",
    "project_id",
    "project_key",
    "project_name",
    "assignee_id",
    "assignee_name",
    "reporter_id",
    "reporter_name",
    "creator_id",
    "creator_name",
    "parent_key",
    "line.epic.issue_id AS epic_id",
    "line.epic.own_key AS epic_key",
    "line.epic.summary AS epic_name",
    "line.l1_issue_id",
    "line.l2_issue_id",
    "created",
    "updated",
    "resolved",
    "due_date",
    *dimensions.ISSUE_COUNTS,
    "subtask_completion_pct",
    f"{days_between('created', 'cutoff')} AS age_days",
    "resolution_days",
    "is_overdue",
)


def build_month_end_states(
    issue_history: DataFrame, cost_classes: DataFrame, periods: list[str], today: date
) -> DataFrame:
    """Reconstruct the enriched state of each work issue as of the end of each period.

    All periods are built in one pass by exploding each issue version into the periods at whose end
    it was the latest. Only the hierarchy columns are shuffled once per period. Full rows are
    exploded after the last shuffle, in partitions sized to be written without repartitioning.
    """
    as_of_dates = {
        code: min(period_start(period_code(period_start(code), 1)), today)
        for code in periods
    }
    cutoff_structs = array_of(
        struct_of(period=literal(period), as_of=day_literal(day), cutoff=day_start(day))
        for period, day in as_of_dates.items()
    )
    period_cutoffs = f"CAST({cutoff_structs} AS array<struct<period string, as_of date, cutoff timestamp>>)"
    effective_periods = filter_array(
        period_cutoffs,
        lambda period: f"loaded_at < {period}.cutoff AND coalesce(next_load >= {period}.cutoff, true)",
    )
    versions = issue_history.drop(
        "description", "custom_fields", "labels", "labels_json"
    ).withColumn("next_load", expr(f"lead(loaded_at) {_ISSUE_LOAD_WINDOW}"))
    spark = issue_history.sparkSession
    effective_versions, metrics = Scratch(spark, COMPRESSION).materialize_observing(
        work_issues(versions)
        .selectExpr("*", f"size({effective_periods}) AS states")
        .filter("states > 0"),
        states=total("states"),
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, metrics["states"] // _STATES_PER_TASK + 1
    )
    lineage = _build_lineage_by_period(
        effective_versions.selectExpr("*", f"inline({effective_periods})"),
        num_partitions,
    )
    classified = dimensions.with_cost_class(
        effective_versions, cost_classes
    ).repartition(num_partitions, "issue_id")
    states = (
        attach(classified, lineage, "issue_id", ["lines"])
        .selectExpr("*", f"inline({effective_periods})")
        .selectExpr("*", "try_element_at(lines, period) AS line")
    )
    return dimensions.with_progress(states, "as_of").selectExpr(*_MONTH_END_COLUMNS)


def _build_lineage_by_period(states: DataFrame, num_partitions: int) -> DataFrame:
    """Build a `lines` map per issue, from period to its epic and first two ancestors, if any.

    Join keys are prefixed with the period so that parents resolve within the same period.
    """
    nodes = states.selectExpr(
        "issue_id",
        "period",
        "issue_type",
        "issue_key AS own_key",
        f"IF({is_in('lower(issue_type)', EPIC_TYPES)}, summary, NULL) AS summary",
        "period || issue_key AS issue_key",
        "period || parent_key AS parent_key",
    )
    lineage_struct = struct_of(
        epic="epic", l1_issue_id="ancestors[0]", l2_issue_id="ancestors[1]"
    )
    return (
        with_ancestors(nodes, ["issue_id", "own_key", "summary"])
        .filter("epic IS NOT NULL OR ancestors IS NOT NULL")
        .selectExpr("issue_id", "period", f"{lineage_struct} AS line")
        .repartition(num_partitions, "issue_id")
        .groupBy("issue_id")
        .agg(
            *aliased_columns(
                lines="map_from_entries(collect_list(struct(period, line)))"
            )
        )
    )


def compute_cycle_times(
    issues: DataFrame, issue_history: DataFrame, today: date
) -> DataFrame:
    """Compute each issue's start and completion times, days in each status and reopen count.

    A version's status is effective from the latest `updated` timestamp seen up to that load until
    the next version takes effect. Rows are deduplicated first, so each issue's window has at most
    one row per load.
    """
    cutoff = day_start(today)
    status_intervals = (
        issue_history.filter("status_category IS NOT NULL")
        .selectExpr("issue_id", "loaded_at", "updated", "status_category AS category")
        .distinct()
        .withColumn(
            "moment",
            expr(
                f"max(IF(updated > {cutoff}, {cutoff}, updated)) {_ISSUE_LOAD_WINDOW}"
            ),
        )
        .withColumn("until", expr(f"lead(moment, 1, {cutoff}) {_ISSUE_LOAD_WINDOW}"))
        .withColumn("previous", expr(f"lag(category) {_ISSUE_LOAD_WINDOW}"))
    )
    days_in_status = days_between("moment", "until")
    total_aggs = {
        "todo_days": total(days_in_status, where="category = 'To Do'"),
        "in_progress_days": total(days_in_status, where="category = 'In Progress'"),
        "transitions": "count_if(category != previous)",
        "reopenings": "count_if(category != previous AND previous = 'Done')",
    }
    timestamp_aggs = {
        "started_at": "min(moment) FILTER (WHERE category = 'In Progress')",
        "done_at": """IF(max_by(category, loaded_at) = 'Done',
                         max(moment) FILTER (WHERE NOT category <=> previous), NULL)""",
    }
    issue_metrics = status_intervals.groupBy("issue_id").agg(
        *aliased_columns(**timestamp_aggs, **total_aggs)
    )
    return attach(
        issues, issue_metrics, "issue_id", [*timestamp_aggs, *total_aggs]
    ).select(
        "issue_id",
        "project_id",
        "issue_type",
        *timestamp_aggs,
        *aliased_columns(
            cycle_days=days_between("started_at", "done_at"),
            **fill_nulls_with_zero(*total_aggs),
        ),
    )
