"""Split the join between a batch and a stored table into chunks with a bounded task size.

A bucketed join has one task per bucket, and each task sorts that bucket across all blocks. Large
inputs are therefore joined in chunks of adjacent blocks. This still avoids shuffling the stored
rows, while the task count scales with the row count.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame

from effortbook.functions.sql import aliased_columns
from effortbook.storage.layout import BLOCK_NUMBER_EXPR, ID_BLOCK_COLUMN, Layout
from effortbook.storage.runs import BlockRange, get_max_rows_per_task, plan_block_ranges
from effortbook.storage.scratch import Scratch
from effortbook.storage.tables import Partitions, Table


class MergeChunk(NamedTuple):
    """The stored and batch rows of a block range, co-partitioned by key into `tasks` partitions."""

    stored: DataFrame
    batch: DataFrame
    tasks: int | None = None


@contextmanager
def portions(
    table: Table, partitions: Partitions | None, batch: DataFrame
) -> Iterator[list[MergeChunk]]:
    """Split table partitions and a batch into chunks that are valid inside a `with` block.

    The batch must be materialized and include the block column. There is always at least one chunk.
    A table without a key yields a single chunk, whose task count is left to Spark.
    """
    layout = table.version().layout
    with table.bucketed(partitions) as stored_df, ExitStack() as stack:
        if not layout.key:
            yield [MergeChunk(stored_df, batch)]
            return
        max_rows_per_task = get_max_rows_per_task(table.spark)
        block_sizes = _collect_block_sizes(stored_df, batch)
        block_ranges = plan_block_ranges(
            [(size.block, size.rows) for size in block_sizes],
            layout.buckets,
            max_rows_per_task,
        )
        # Stage a large batch in the table's layout so that each chunk avoids a full scan of it.
        should_stage_batch = (
            len(block_ranges) > 1
            and sum(size.new for size in block_sizes) > max_rows_per_task
        )
        if should_stage_batch:
            scratch = stack.enter_context(Scratch(table.spark))
            staging_table = Table(
                table.spark,
                scratch.path,
                Layout(key=layout.key, buckets=layout.buckets),
            )
            staging_table.replace(batch.drop(ID_BLOCK_COLUMN), sized_by=batch)
            batch = stack.enter_context(staging_table.bucketed())

        def build_chunk(block_range: BlockRange) -> MergeChunk:
            range_condition = f"{BLOCK_NUMBER_EXPR} BETWEEN {block_range.first} AND {block_range.last}"
            chunk_filter = range_condition if len(block_ranges) > 1 else "true"
            old_df = stored_df.filter(chunk_filter)
            new_df = batch.filter(chunk_filter)
            # Stored rows are shuffled only when a single block is too large for its buckets.
            if block_range.tasks > layout.buckets:
                old_df = old_df.repartition(block_range.tasks, layout.key)
            if block_range.tasks > layout.buckets or not should_stage_batch:
                new_df = new_df.repartition(block_range.tasks, layout.key)
            return MergeChunk(old_df, new_df, block_range.tasks)

        yield [build_chunk(block_range) for block_range in block_ranges]


def _collect_block_sizes(stored_df: DataFrame, batch: DataFrame) -> list:
    """Return the total (`rows`) and batch (`new`) row counts per `block`, sorted by block."""
    old_df = stored_df.select(*aliased_columns(block=BLOCK_NUMBER_EXPR, is_new="false"))
    new_df = batch.select(*aliased_columns(block=BLOCK_NUMBER_EXPR, is_new="true"))
    sizes_df = (
        old_df.union(new_df)
        .groupBy("block")
        .agg(*aliased_columns(rows="count(*)", new="count_if(is_new)"))
    )
    # Safe to collect: there are only a few thousand blocks, regardless of the row count.
    return sorted(sizes_df.collect())
