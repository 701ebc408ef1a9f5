"""Running totals and gap detection over numeric ids, without sorting a whole table or group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.functions.sql import aliased_columns, struct_of
from effortbook.operators.joins import lookup

# A block is a range of 2 ** 16 consecutive ids; no window below sorts more than one block.
_BLOCK_BITS = 16
_ID_BITS = 64


def with_running_total(
    df: DataFrame,
    group_by: str | Sequence[str],
    order_id: str,
    value_col: str,
    output_col: str,
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the running total of `value_col` per group, ordered by the unique `order_id`.

    Any `first_by` columns take precedence over the id in the ordering. Each block of ids is summed
    separately and offset by the total of the preceding blocks, so a large group spans many tasks.
    """
    group_cols = [group_by] if isinstance(group_by, str) else list(group_by)
    block_cols = [*first_by, "_block"]
    blocked = df.withColumn("_block", expr(f"shiftright({order_id}, {_BLOCK_BITS})"))
    cumulative_sum = f"sum(_sum) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(block_cols)})"
    offsets = (
        blocked.groupBy(*group_cols, *block_cols)
        .agg(*aliased_columns(_sum=f"sum({value_col})"))
        .withColumn("_offset", expr(f"{cumulative_sum} - _sum"))
    )
    in_block_sum = f"sum({value_col}) OVER (PARTITION BY {', '.join(group_cols + block_cols)} ORDER BY {order_id})"
    return (
        lookup(blocked, offsets, group_cols + block_cols, ["_offset"], null_safe=True)
        .withColumn(output_col, expr(f"_offset + {in_block_sum}"))
        .drop("_block", "_offset")
    )


def find_largest_gaps(
    df: DataFrame, id_column: str, above: int, count: int
) -> DataFrame:
    """Return the `count` largest gaps of more than `above` missing ids; ties go to the lower ids.

    Adjacent id ranges are merged block by block into progressively wider ranges. Each range keeps
    only its bounds and its largest gaps, since a new gap can appear only between two ranges.
    """
    ranges = (
        df.selectExpr(f"{id_column} AS low")
        .distinct()
        .selectExpr(
            "low",
            "low AS high",
            "CAST(array() AS array<struct<sort_key bigint, prev_id bigint, next_id bigint>>) AS gaps",
        )
    )
    gap_struct = struct_of(
        sort_key="high - next_low", prev_id="high", next_id="next_low"
    )
    gaps_expr = (
        f"IF(next_low - high - 1 > {above}, array_append(gaps, {gap_struct}), gaps)"
    )
    block_exprs = [
        f"shiftright(low, {bits})" for bits in range(_BLOCK_BITS, _ID_BITS, _BLOCK_BITS)
    ]
    for block_expr in [*block_exprs, "0"]:
        ranges = (
            ranges.withColumn("block", expr(block_expr))
            .withColumn(
                "next_low", expr("lead(low) OVER (PARTITION BY block ORDER BY low)")
            )
            .groupBy("block")
            .agg(
                *aliased_columns(
                    low="min(low)",
                    high="max(high)",
                    gaps=f"slice(sort_array(flatten(collect_list({gaps_expr}))), 1, {count})",
                )
            )
        )
    return ranges.selectExpr("posexplode(gaps) AS (place, gap)").selectExpr(
        "place + 1 AS position",
        "gap.prev_id",
        "gap.next_id",
        "gap.next_id - gap.prev_id - 1 AS gap_size",
    )
