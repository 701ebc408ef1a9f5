"""Dashboard queries over the pool-method effort mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, desc

from effortbook.functions.numbers import (
    person_days,
    total,
    totals,
    fill_nulls_with_zero,
)
from effortbook.functions.sql import literal, aliased_columns
from effortbook.marts.pool_method import NO_TRIBE, SPLIT_CONDITIONS
from effortbook.operators.breakdowns import explode_breakdowns
from effortbook.operators.joins import attach, lookup
from effortbook.operators.ranking import top, with_top_rank
from effortbook.reports.filters import SELECT_ALL, Selection

ALLOCATION_MEASURES = (
    "raw_effort",
    "team_share",
    "distributed_effort",
    "final_effort",
    "capex_effort",
    "opex_effort",
)
PROJECT_BREAKDOWNS = ("it_domain", "category", "customer", "product", "tribe")

# Round efforts to this precision when ranking, so floating-point noise cannot break a tie.
RANKING_DECIMALS = 6


def build_effort_overview(
    efforts: DataFrame, projects: DataFrame, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Aggregate the allocation measures overall, by month and by each project attribute."""
    filtered_df = _apply_selection(efforts, projects, selection)
    breakdowns = {column: column for column in ("period", *PROJECT_BREAKDOWNS)}
    return (
        explode_breakdowns(filtered_df, breakdowns)
        .groupBy("breakdown", "member")
        .agg(
            *aliased_columns(
                **totals(*ALLOCATION_MEASURES), projects="count(DISTINCT project_id)"
            )
        )
    )


def filter_efforts(
    efforts: DataFrame, projects: DataFrame, selection: Selection
) -> DataFrame:
    """Return the mart rows whose month and project attributes match `selection`."""
    if selection == SELECT_ALL:
        return efforts
    return _apply_selection(efforts, projects, selection).select(*efforts.columns)


def summarize_tribe_allocation(
    ledger: DataFrame, efforts: DataFrame, projects: DataFrame
) -> DataFrame:
    """Summarize each tribe's monthly effort at each allocation step, from logged to charged."""
    logged_totals = ledger.groupBy("period", "tribe").agg(
        *aliased_columns(
            logged=person_days(total("seconds")),
            team_effort=person_days(total("seconds", where="is_team_work")),
            tribe_effort=person_days(total("seconds", where="NOT is_team_work")),
            source_effort=person_days(total("seconds", where="is_source")),
        )
    )
    measures = ["team_share", "distributed_effort", "final_effort", "final_adjusted"]
    charged_totals = (
        lookup(efforts, projects, "project_id", ["tribe"])
        .groupBy(
            "period", *aliased_columns(tribe=f"coalesce(tribe, {literal(NO_TRIBE)})")
        )
        .agg(*aliased_columns(**totals(*measures)))
    )
    return (
        attach(logged_totals, charged_totals, ["period", "tribe"], measures)
        .select(
            *logged_totals.columns, *aliased_columns(**fill_nulls_with_zero(*measures))
        )
        .selectExpr("*", "final_effort - logged AS net_gain")
    )


def compute_project_totals(
    efforts: DataFrame, projects: DataFrame, top_n: int = 20
) -> DataFrame:
    """Sum each project's final effort by cost class and sourcing, ranking the `top_n` largest."""
    measures = ["final_effort", *SPLIT_CONDITIONS]
    attributes = ["project_name", "customer", "category"]
    project_totals = (
        efforts.filter("project_id IS NOT NULL")
        .groupBy("project_id")
        .agg(*aliased_columns(**totals(*measures)))
    )
    enriched_df = lookup(project_totals, projects, "project_id", attributes).select(
        "project_id", *attributes, *measures
    )
    order_by = [F.round("final_effort", RANKING_DECIMALS).desc(), asc("project_id")]
    return with_top_rank(enriched_df, "project_id", order_by, top_n)


def get_top_recent_efforts(
    efforts: DataFrame, projects: DataFrame, count: int = 500
) -> DataFrame:
    """Return the top `count` mart rows, ordered by month and then final effort, descending."""
    order_by = [
        desc("period"),
        F.round("final_effort", RANKING_DECIMALS).desc(),
        asc_nulls_last("project_id"),
        asc("row_kind"),
    ]
    attributes = ["project_name", "customer"]
    return lookup(
        top(efforts, order_by, count), projects, "project_id", attributes
    ).select(
        "position",
        "period",
        "project_id",
        "row_kind",
        *attributes,
        *ALLOCATION_MEASURES,
    )


def _apply_selection(
    efforts: DataFrame, projects: DataFrame, selection: Selection
) -> DataFrame:
    attributes = ["project_key", "project_name", *PROJECT_BREAKDOWNS]
    enriched_df = lookup(efforts, projects, "project_id", attributes)
    return enriched_df.filter(selection.condition(day="date(concat(period, '-01'))"))
