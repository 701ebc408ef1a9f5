"""The ratio method of effort allocation, used in 2025.

Each month, a tribe's team effort and the effort of five groups of support projects are allocated
in proportion to the effort logged by the receiving projects.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from effortbook.functions.numbers import person_days, safe_divide, total
from effortbook.functions.sql import null_to_false, literal, aliased_columns, is_in
from effortbook.marts.terms import (
    L1_SUPPORT,
    L2_SUPPORT,
    OPERATIONS_PROJECT,
    TEAM_CATEGORY,
    USER_SUPPORT,
)
from effortbook.operators.joins import lookup

YEAR = 2025

# From July, unlocked periods are included, operations work is always expensed, and the share of
# closed projects is reallocated. From August, user support is reported separately.
IN_SECOND_HALF = f"period >= '{YEAR}-07'"
SHOWS_USER_SUPPORT = f"period >= '{YEAR}-08'"

# Issue types whose effort is subtracted from a project's final effort.
EXCLUDED_ISSUE_TYPES = (
    "Administrative Activities",
    "Day Off",
    "External Education",
    "Internal Education",
    "Orientation",
    "Information Security Support",
    "SQL Support",
    "System Support",
)

# Worklog and project columns required by this method.
WORKLOG_CONTEXT = ("project_id", "issue_type", "sourcing", "capex_opex")
PROJECT_ATTRIBUTES = ("project_key", "category", "tribe", "hosting", "open_closed")


@dataclass(frozen=True)
class SupportShare:
    """A support allocation rule: source projects, receiver predicate and amount expression."""

    source_projects: tuple[str, ...]
    receivers: str
    amount: str = "logged"


_SERVICE_CATEGORIES = ("Customer", "Maintenance & CRs")
_IS_SELF_HOSTED = "hosting = 'HostingOwn'"
SUPPORT_SHARES = {
    "l1_share": SupportShare(("DESK",), is_in("category", _SERVICE_CATEGORIES)),
    "l2_share": SupportShare(("ESC",), is_in("category", _SERVICE_CATEGORIES)),
    "infosec_share": SupportShare(
        ("SEC",), is_in("category", [*_SERVICE_CATEGORIES, "Product"])
    ),
    "infra_share": SupportShare(
        ("INF", OPERATIONS_PROJECT), _IS_SELF_HOSTED, "logged - user_support"
    ),
    "app_share": SupportShare(("APP",), _IS_SELF_HOSTED),
}

IS_CLOSED_PROJECT = "open_closed = 'closed'"
IS_CUSTOMER_PROJECT = "row_kind = 'main' AND category = 'Customer'"


def build_effort_base(
    worklogs: DataFrame, projects: DataFrame, periods: DataFrame
) -> DataFrame:
    """Aggregate logged effort and its components per period, project and row kind.

    The result includes the project attributes. The operations project is split into user support
    and other work, both of which count as in-house.
    """
    effort_df = worklogs.groupBy("period", *WORKLOG_CONTEXT).agg(
        *aliased_columns(seconds=total("time_spent_seconds"))
    )
    # Safe to broadcast: there is one period per month.
    effort_df = effort_df.join(broadcast(periods), "period", "left")
    effort_df = effort_df.filter(f"is_locked OR {IN_SECOND_HALF}")
    effort_df = lookup(effort_df, projects, "project_id", PROJECT_ATTRIBUTES).select(
        "*",
        *aliased_columns(
            row_kind=f"""
                CASE WHEN NOT project_key <=> {literal(OPERATIONS_PROJECT)} THEN 'main'
                     WHEN NOT issue_type <=> {literal(USER_SUPPORT)} THEN 'ops_other'
                     WHEN {SHOWS_USER_SUPPORT} THEN 'ops_support' ELSE 'main' END""",
            is_outsourced="row_kind = 'main' AND lower(sourcing) = 'outsource'",
            is_always_expense=f"row_kind != 'main' AND {IN_SECOND_HALF}",
            cost_class="IF(is_always_expense, 'expensed', lower(capex_opex))",
        ),
    )

    def sum_effort(condition: str | None = None) -> str:
        return person_days(total("seconds", condition))

    def effort_fraction(condition: str) -> str:
        return safe_divide(total("seconds", condition), total("seconds"), otherwise="0")

    return (
        effort_df.withColumn("category", expr("IF(row_kind = 'main', category, NULL)"))
        .groupBy("period", "project_id", "row_kind", *PROJECT_ATTRIBUTES)
        .agg(
            *aliased_columns(
                logged=sum_effort(),
                l1_typed=sum_effort(f"issue_type = {literal(L1_SUPPORT)}"),
                l2_typed=sum_effort(f"issue_type = {literal(L2_SUPPORT)}"),
                user_support=sum_effort(f"issue_type = {literal(USER_SUPPORT)}"),
                excluded=sum_effort(is_in("issue_type", EXCLUDED_ISSUE_TYPES)),
                outsourced=sum_effort("is_outsourced"),
                capex_weight=effort_fraction("cost_class = 'capitalized'"),
                opex_weight=effort_fraction("cost_class = 'expensed'"),
            )
        )
    )


def allocate_shares(base_df: DataFrame) -> DataFrame:
    """Return the non-team rows with their share of team effort and of each support pool."""

    def allocation_rate(amount: str, sources: str, receivers: str) -> str:
        return safe_divide(
            total(amount, sources), total("logged", receivers), otherwise="0"
        )

    is_team_work = f"category <=> {literal(TEAM_CATEGORY)}"
    team_rates = base_df.groupBy("period", "tribe").agg(
        *aliased_columns(
            team_rate=allocation_rate("logged", is_team_work, f"NOT {is_team_work}")
        )
    )
    support_rates = {
        f"{name}_rate": allocation_rate(
            rule.amount, is_in("project_key", rule.source_projects), rule.receivers
        )
        for name, rule in SUPPORT_SHARES.items()
    }
    non_team_df = base_df.filter(f"NOT {is_team_work}")
    non_team_df = lookup(
        non_team_df, team_rates, ["period", "tribe"], ["team_rate"], null_safe=True
    )
    share_exprs = {
        name: f"IF({rule.receivers}, logged * {name}_rate, 0)"
        for name, rule in SUPPORT_SHARES.items()
    }
    return _with_period_totals(non_team_df, base_df, support_rates).select(
        *base_df.columns,
        *aliased_columns(team_share="logged * team_rate", **share_exprs),
    )


def distribute_effort(
    shares: DataFrame,
    donors: str = IS_CLOSED_PROJECT,
    targets: str = IS_CUSTOMER_PROJECT,
) -> DataFrame:
    """Add final effort, split by cost class and sourcing, to the output of `allocate_shares`.

    From July, the support effort of rows matching the `donors` predicate is reallocated equally
    among the same month's non-donor rows matching `targets`, if there are any.
    """
    effort_df = shares.select(
        "*",
        *aliased_columns(
            distributed_effort=" + ".join(SUPPORT_SHARES),
            final_effort="logged + team_share + distributed_effort - excluded",
            capex_effort="final_effort * capex_weight",
            opex_effort="final_effort * opex_weight",
            is_donor=null_to_false(f"{IN_SECOND_HALF} AND ({donors})"),
            is_target=null_to_false(f"NOT is_donor AND ({targets})"),
        ),
    )
    reallocation_aggs = {
        "donated": total("distributed_effort", "is_donor"),
        "targets": "count_if(is_target)",
    }
    return (
        _with_period_totals(effort_df, effort_df, reallocation_aggs)
        .select(
            "*",
            *aliased_columns(
                moved_effort="""
                    CASE WHEN is_target THEN donated / targets
                         WHEN is_donor AND targets > 0 THEN -distributed_effort ELSE 0 END""",
                distributed_adjusted="distributed_effort + moved_effort",
                final_adjusted="final_effort + moved_effort",
                inhouse_effort="final_adjusted - outsourced",
                outsource_effort="outsourced",
            ),
        )
        .drop("is_donor", "is_target", *reallocation_aggs, *PROJECT_ATTRIBUTES)
    )


def _with_period_totals(
    df: DataFrame, source_df: DataFrame, aggregates: dict[str, str]
) -> DataFrame:
    """Join monthly aggregates of `source_df` to `df`.

    Uses a join because a window function would process each month in a single task.
    """
    # Safe to broadcast: the aggregate has one row per month.
    return df.join(
        broadcast(source_df.groupBy("period").agg(*aliased_columns(**aggregates))),
        "period",
    )
