"""Group a table's blocks into ranges so that the task count scales with the row count."""

from collections.abc import Iterable
from math import ceil
from typing import NamedTuple

from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.effortbook.mergeTaskRows"

# Sorting this many wide rows takes a few hundred MB of memory per task.
_DEFAULT_TASK_ROWS = 250_000


class BlockRange(NamedTuple):
    """An inclusive block range, its row count, and the number of tasks to split it into by key."""

    first: int
    last: int
    rows: int
    tasks: int


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows that a single task should sort."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))


def plan_block_ranges(
    block_sizes: Iterable[tuple[int, int]], num_buckets: int, max_rows_per_task: int
) -> list[BlockRange]:
    """Group sorted (block, row count) pairs into one or more block ranges.

    Each range gets one task per bucket. A block that is too large for that forms its own range,
    whose task count is a multiple of the bucket count.
    """
    max_rows_per_range = num_buckets * max_rows_per_task
    ranges = []
    for block, row_count in block_sizes:
        if ranges and ranges[-1].rows + row_count <= max_rows_per_range:
            ranges[-1] = ranges[-1]._replace(
                last=block, rows=ranges[-1].rows + row_count
            )
        else:
            ranges.append(
                BlockRange(
                    block,
                    block,
                    row_count,
                    num_buckets * ceil(row_count / max_rows_per_range),
                )
            )
    return ranges or [BlockRange(0, 0, 0, num_buckets)]
