"""The pool method of effort allocation, used from 2026 onward.

Each month, a tribe's shared team effort is allocated across its project work to give development
effort. Effort on support projects is collected into pools, and each pool is allocated to its
receiving projects in proportion to their development effort.

Every step is linear in the time logged, so worklogs are pre-aggregated into a ledger at the
coarsest grain the result needs. All later steps run on that ledger.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from effortbook.functions.numbers import person_days, safe_divide, total, totals
from effortbook.functions.sql import (
    array_of,
    null_to_false,
    literal,
    aliased_columns,
    is_in,
    translate,
)
from effortbook.marts.terms import (
    L1_SUPPORT,
    L2_SUPPORT,
    OPERATIONS_PROJECT,
    TEAM_CATEGORY,
    USER_SUPPORT,
)
from effortbook.operators.frames import union_by_name
from effortbook.operators.joins import lookup, salted_join
from effortbook.operators.latest import get_latest_records
from effortbook.storage.scratch import materialize

YEAR = 2026
NO_TRIBE = "N/A"

# Worklog columns that the ledger requires in addition to its grain.
WORKLOG_CONTEXT = ("project_id", "issue_type")
_PROJECT_ATTRIBUTES = ("category", "tribe")


@dataclass(frozen=True)
class SupportPool:
    """A pool of support effort."""

    name: str
    source_flag: str  # column that is non-null for projects contributing to the pool
    receiver_flag: str  # column that is 'yes' for projects receiving an allocation
    component: str  # mart column that holds the allocated effort
    ledger_prefix: (
        str  # prepended to the receiver's project id to form its accounting id
    )
    excluded_type: str | None = None  # issue type excluded from the pool


OPERATIONS_POOL = SupportPool(
    "ITOPS", "subject_itops", "receives_itops", "infra_effort", "-500", USER_SUPPORT
)
POOLS = (
    SupportPool("L1", "subject_l1", "receives_l1", "support_effort", "-100"),
    SupportPool("App Management", "subject_app", "receives_app", "app_effort", "-300"),
    OPERATIONS_POOL,
)

# Breakdowns of final effort in the mart, and the ledger columns that they depend on.
SPLIT_CONDITIONS = {
    "capex_effort": "capex_opex = 'Capitalized'",
    "opex_effort": "capex_opex = 'Expensed'",
    "inhouse_effort": "sourcing = 'Inhouse'",
    "outsource_effort": "sourcing = 'Outsource'",
}
SPLIT_GRAIN = ("sourcing", "capex_opex")

MEASURES = (
    "raw_effort",
    "team_share",
    "dev_effort",
    "support_effort",
    "app_effort",
    "infra_effort",
    "distributed_effort",
    "final_effort",
    *SPLIT_CONDITIONS,
)


def effort_ledger(
    bookings: DataFrame,
    projects: DataFrame,
    grain: Sequence[str] = (),
    project_keys: Sequence[str] = ("project_id",),
) -> DataFrame:
    """Aggregate logged time by period, project, support type and `grain`, and materialize it.

    `feeds` lists the pools that a row contributes to, and `receives` the pools allocated to its
    project. To read these from a project snapshot, add the period to `project_keys`. Category and
    tribe come from `bookings` if it has those columns, as in a snapshot, otherwise from `projects`.
    """
    is_support = is_in("issue_type", [L1_SUPPORT, L2_SUPPORT, USER_SUPPORT])
    booking_attributes = [
        column for column in _PROJECT_ATTRIBUTES if column in bookings.columns
    ]
    logged_time = bookings.selectExpr(
        "*",
        f"IF({is_support}, issue_type, '') AS support_type",
        "coalesce(time_spent_seconds, 0) AS seconds",
    )
    keys = ["period", "project_id", "support_type", *grain]
    if "worklog_id" not in grain:
        logged_time = logged_time.groupBy(*keys, *booking_attributes).agg(
            *aliased_columns(**totals("worklogs", "seconds"))
        )

    source_flags = [pool.source_flag for pool in POOLS]
    project_columns = [
        *(column for column in _PROJECT_ATTRIBUTES if column not in booking_attributes),
        *source_flags,
        f"{_matching_pool_names(_is_pool_receiver)} AS receives",
        f"project_key = {literal(OPERATIONS_PROJECT)} AS is_operations",
    ]
    ledger = lookup(logged_time, projects, project_keys, project_columns).select(
        *keys,
        "worklogs",
        "seconds",
        "receives",
        "is_operations",
        *aliased_columns(
            tribe=f"coalesce(tribe, {literal(NO_TRIBE)})",
            is_team_work=f"category <=> {literal(TEAM_CATEGORY)}",
            is_source=f"coalesce({', '.join(source_flags)}) IS NOT NULL",
            feeds=_matching_pool_names(_is_pool_source),
        ),
    )
    return materialize(ledger)


def normalize_team_effort(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows of non-source projects with their share of the tribe's team effort."""
    is_base = (
        f"NOT is_team_work AND NOT {is_in('support_type', [L1_SUPPORT, L2_SUPPORT])}"
    )
    team_rate = safe_divide(
        total("seconds", where="is_team_work"),
        total("seconds", where=f"{is_base} AND NOT is_source"),
        otherwise="0",
    )
    rates = ledger.groupBy("period", "tribe").agg(*aliased_columns(team_rate=team_rate))
    return lookup(
        ledger.filter("NOT is_source"), rates, ["period", "tribe"], ["team_rate"]
    ).select(
        "*",
        *aliased_columns(
            raw_effort=person_days("seconds"),
            l1_effort=f"IF(support_type = {literal(L1_SUPPORT)}, raw_effort, 0)",
            l2_effort=f"IF(support_type = {literal(L2_SUPPORT)}, raw_effort, 0)",
            base_effort=f"IF({is_base}, raw_effort, 0)",
            team_share="base_effort * team_rate",
            dev_effort="base_effort + team_share",
            final_effort="dev_effort + l1_effort + l2_effort",
        ),
    )


def compute_receiver_weights(
    ledger: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Weight each receiver by its development effort, per period, pool and `within` columns."""
    group_keys = ["period", "pool", *within]
    receiver_efforts = normalize_team_effort(ledger).selectExpr(
        "period", "explode(receives) AS pool", *within, "project_id", "dev_effort"
    )
    receiver_totals = receiver_efforts.groupBy(*group_keys, "project_id").agg(
        *aliased_columns(dev_effort="sum(dev_effort)")
    )
    pool_totals = receiver_efforts.groupBy(*group_keys).agg(
        *aliased_columns(pool_total="sum(dev_effort)")
    )
    return lookup(receiver_totals, pool_totals, group_keys, ["pool_total"]).select(
        "*", *aliased_columns(weight=safe_divide("dev_effort", "pool_total"))
    )


def allocate_pools(ledger: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Allocate each source project's effort to receivers, by the source's sourcing and cost class.

    If `within` is given, effort is allocated only to receiver work that matches on those columns.
    """
    sources = (
        _explode_pool_sources(ledger)
        .groupBy(
            "period",
            "pool",
            *aliased_columns(source_project_id="project_id"),
            *SPLIT_GRAIN,
        )
        .agg(*aliased_columns(source_effort=person_days("sum(seconds)")))
    )
    weights = compute_receiver_weights(ledger, within)
    prefix = translate("pool", {pool.name: pool.ledger_prefix for pool in POOLS})
    return salted_join(
        weights, sources, ["period", "pool", *within], "project_id"
    ).selectExpr(
        "period",
        "pool",
        "source_project_id",
        *SPLIT_GRAIN,
        "project_id",
        f"concat({prefix}, project_id) AS ledger_id",
        "source_effort",
        "weight",
        "source_effort * weight AS distributed_effort",
    )


def distribute_effort(ledger: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Build the effort mart, with each project's own effort and pool allocations per period.

    A manual adjustment overrides the final effort of the project's 'base' row.
    """
    efforts = union_by_name(
        [
            _aggregate_base_effort(ledger),
            _aggregate_pool_allocations(ledger),
            _aggregate_user_support(ledger),
        ]
    )
    keys = ["period", "project_id"]
    overrides = get_latest_records(
        adjustments.select(*keys, "row_id", "amount"), keys, "row_id"
    )
    return lookup(efforts.fillna(0.0, MEASURES), overrides, keys, ["amount"]).select(
        *keys,
        "row_kind",
        *MEASURES,
        *aliased_columns(
            has_adjustment=null_to_false("row_kind = 'base' AND amount IS NOT NULL"),
            final_adjusted="IF(has_adjustment, amount, final_effort)",
        ),
    )


def _is_pool_source(pool: SupportPool) -> str:
    is_source = f"{pool.source_flag} IS NOT NULL"
    if pool.excluded_type:
        return f"{is_source} AND support_type != {literal(pool.excluded_type)}"
    return is_source


def _is_pool_receiver(pool: SupportPool) -> str:
    return f"lower({pool.receiver_flag}) = 'yes'"


def _matching_pool_names(condition: Callable[[SupportPool], str]) -> str:
    names = array_of(
        f"IF({condition(pool)}, {literal(pool.name)}, NULL)" for pool in POOLS
    )
    return f"array_compact({names})"


def _explode_pool_sources(ledger: DataFrame) -> DataFrame:
    return ledger.filter("is_source").selectExpr("explode(feeds) AS pool", "*")


def _split_aggregates(effort_expr: str) -> dict[str, str]:
    """Return aggregate expressions for final effort and its cost class and sourcing splits."""
    splits = {
        name: total(effort_expr, where=condition)
        for name, condition in SPLIT_CONDITIONS.items()
    }
    return {"final_effort": total(effort_expr), **splits}


def _aggregate_base_effort(ledger: DataFrame) -> DataFrame:
    return (
        normalize_team_effort(ledger)
        .groupBy("period", "project_id")
        .agg(
            *aliased_columns(
                row_kind="'base'",
                **totals("raw_effort", "team_share", "dev_effort"),
                support_effort=total("l1_effort"),
                app_effort=total("l2_effort"),
                **_split_aggregates("final_effort"),
            )
        )
    )


def _aggregate_pool_allocations(ledger: DataFrame) -> DataFrame:
    """Multiply pool totals by receiver weights, avoiding a many-to-many source-receiver join."""
    measures = _split_aggregates(person_days("seconds"))
    pool_totals = (
        _explode_pool_sources(ledger)
        .groupBy("period", "pool")
        .agg(*aliased_columns(**measures))
    )
    allocated_effort = "weight * final_effort"
    components = {
        pool.component: f"IF(pool = {literal(pool.name)}, {allocated_effort}, 0)"
        for pool in POOLS
    }
    # Safe to broadcast: the totals have only one row per month and pool.
    return (
        compute_receiver_weights(ledger)
        .join(broadcast(pool_totals), ["period", "pool"])
        .select(
            "period",
            "project_id",
            *aliased_columns(
                row_kind="pool",
                distributed_effort=allocated_effort,
                **components,
                **{measure: f"weight * {measure}" for measure in measures},
            ),
        )
    )


def _aggregate_user_support(ledger: DataFrame) -> DataFrame:
    effort_expr = person_days("seconds")
    return (
        ledger.filter(f"is_operations AND support_type = {literal(USER_SUPPORT)}")
        .groupBy("period", "project_id")
        .agg(
            *aliased_columns(
                row_kind="'user_support'",
                raw_effort=total(effort_expr),
                **_split_aggregates(effort_expr),
            )
        )
    )
