"""Audit views that let a financial controller trace pool method allocations."""

from pyspark.sql import DataFrame

from effortbook.functions.numbers import total, totals
from effortbook.functions.sql import literal, aliased_columns
from effortbook.marts.pool_method import (
    OPERATIONS_POOL,
    SPLIT_GRAIN,
    SupportPool,
    allocate_pools,
    normalize_team_effort,
)


def allocate_like_for_like(
    ledger: DataFrame, pool: SupportPool = OPERATIONS_POOL
) -> DataFrame:
    """Allocate a pool only to work with the same sourcing and cost class as the source effort."""
    return (
        allocate_pools(ledger, within=SPLIT_GRAIN)
        .filter(f"pool = {literal(pool.name)}")
        .select(
            "period",
            *SPLIT_GRAIN,
            "source_project_id",
            "project_id",
            "source_effort",
            "weight",
            "distributed_effort",
        )
    )


def build_normalization_audit(ledger: DataFrame) -> DataFrame:
    """Break down team effort normalization by project, with subtotals per month and tribe."""
    detail_columns = ["period", "tribe", "project_id"]
    measures = {
        **totals("worklogs", "raw_effort"),
        "support_effort": total("l1_effort + l2_effort"),
        **totals("base_effort", "team_share", "dev_effort", "final_effort"),
    }
    return (
        normalize_team_effort(ledger)
        .groupingSets([detail_columns, ["period", "tribe"]], *detail_columns)
        .agg(*aliased_columns(is_subtotal="grouping(project_id) = 1", **measures))
        .select("period", "tribe", "is_subtotal", "project_id", *measures)
    )
