"""Physical table layout: how rows are partitioned and bucketed into directories and files."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import IntegralType

from effortbook.operators.latest import top_n_per_key
from effortbook.storage.runs import BlockRange, get_max_rows_per_task, plan_block_ranges

ID_BLOCK_COLUMN = "id_block"
BLOCK_NUMBER_EXPR = f"coalesce({ID_BLOCK_COLUMN}, 0)"
BUCKETS_SETTING = "spark.effortbook.buckets"

# Each power-of-two ID range is split into 2 ** 8 blocks, with at least 2 ** 11 IDs per bucket.
_BLOCK_COUNT_BITS, _LEAST_FILE_BITS = 8, 11

# Keep pages small: Parquet skips data page by page, and a lookup needs only a few rows per file.
_LOOKUP_PAGE_ROWS = 1_024

# Parquet picks a Bloom filter size from candidates that halve from 1 MB. The default of five
# candidates stops at 64 KB, even for a single-row file; eleven go down to 1 KB.
_BLOOM_FILTER_SIZES = 11


@dataclass(frozen=True)
class Layout:
    """A table layout partitioned by `partition_by`, then by block of `key`.

    A block is a contiguous ID range. IDs are sequential and old records rarely change, so a load
    touches few blocks. Blocks widen as IDs grow: each spans at most 1/256 of the preceding IDs, so
    a trillion IDs produce a few thousand blocks. String keys are hash-partitioned into blocks.

    Each block is bucketed by the key into `buckets` Spark buckets, so a join on the key shuffles
    only the other side.

    Files are sorted by `lookup_columns` and have Bloom filters on them, so a point lookup skips
    files that lack the value. A lookup on the first column also skips most pages of the remaining
    files.

    A merge logs the before and after values of `audited_columns` for each changed row.
    """

    partition_by: str | None = None
    key: str | None = None
    lookup_columns: Sequence[str] = ()
    buckets: int | None = None
    audited_columns: Sequence[str] = ()

    @property
    def partition_columns(self) -> list[str]:
        """The columns used for directory partitioning."""
        return [
            name for name in (self.partition_by, self.key and ID_BLOCK_COLUMN) if name
        ]

    @property
    def partition(self) -> str:
        """The SQL expression that derives a partition's name from `partition_columns`."""
        value_exprs = [
            f"coalesce(string({name}), '')" for name in self.partition_columns
        ]
        return f"nullif(concat_ws({', '.join(["'/'", *value_exprs])}), '')"

    @property
    def write_options(self) -> dict[str, str]:
        """The Parquet write options that speed up point lookups."""
        if not self.lookup_columns:
            return {}
        return {
            "parquet.page.row.count.limit": str(_LOOKUP_PAGE_ROWS),
            "parquet.bloom.filter.adaptive.enabled": "true",
            **{
                f"parquet.bloom.filter.candidates.number#{name}": str(
                    _BLOOM_FILTER_SIZES
                )
                for name in self.lookup_columns
            },
            **{
                f"parquet.bloom.filter.enabled#{name}": "true"
                for name in self.lookup_columns
            },
        }

    def sized_for(self, spark: SparkSession) -> "Layout":
        """Resolve an unset bucket count from the session config, defaulting to one per two cores."""
        if self.buckets or not self.key:
            return self
        default_buckets = max(2, spark.sparkContext.defaultParallelism // 2)
        return replace(
            self, buckets=int(spark.conf.get(BUCKETS_SETTING, str(default_buckets)))
        )

    def has_fixed_blocks(self, df: DataFrame) -> bool:
        """Return whether the key is hash-partitioned, so blocks grow in size but not in number."""
        return bool(self.key) and not isinstance(
            df.schema[self.key].dataType, IntegralType
        )

    def with_block(self, df: DataFrame) -> DataFrame:
        """Add `ID_BLOCK_COLUMN` if there is a key. An ID block is identified by its first ID."""
        if not self.key:
            return df
        if not self.has_fixed_blocks(df):
            min_bits = _LEAST_FILE_BITS + (self.buckets - 1).bit_length()
            shift_bits = f"greatest({min_bits}, length(bin({self.key})) - {_BLOCK_COUNT_BITS + 1})"
            block_expr = (
                f"shiftleft(shiftright(bigint({self.key}), {shift_bits}), {shift_bits})"
            )
        else:
            block_expr = f"pmod(xxhash64({self.key}), {min(self.buckets, 1 << _BLOCK_COUNT_BITS)})"
        return df.withColumn(ID_BLOCK_COLUMN, expr(block_expr))

    def gather(self, df: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
        """Repartition `df`, which already has its block column, to minimize the output file count.

        `sized_by` is a DataFrame with roughly the same keys. Its rows are counted first, and if the
        session's shuffle partitions would be too large, the task count is scaled to the row count.
        """
        if self.key:
            return self._dealt(df, self.partition_columns, sized_by).drop("_task")
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    def gather_newest(
        self, df: DataFrame, order_by: str, sized_by: DataFrame | None = None
    ) -> DataFrame:
        """Like `gather`, but keep only each key's latest row by `order_by`, in the same shuffle."""
        shuffled_df = self._dealt(df, [ID_BLOCK_COLUMN], sized_by)
        return top_n_per_key(
            shuffled_df, [ID_BLOCK_COLUMN, "_task", self.key], f"{order_by} DESC"
        ).drop("_task")

    def _dealt(
        self, df: DataFrame, partition_columns: list[str], sized_by: DataFrame | None
    ) -> DataFrame:
        """Repartition by `_task` within `partition_columns`. A `_task` never spans two buckets."""
        bucket_expr = f"pmod(hash({self.key}), {self.buckets})"
        block_ranges = [] if sized_by is None else self._needed_runs(sized_by)
        if not block_ranges:
            return df.withColumn("_task", expr(bucket_expr)).repartition(
                *partition_columns, "_task"
            )
        *offsets, num_tasks = accumulate(
            (block_range.tasks for block_range in block_ranges), initial=0
        )
        when_clauses = " ".join(
            f"WHEN {BLOCK_NUMBER_EXPR} <= {block_range.last} THEN {offset} + pmod(hash({self.key}), {block_range.tasks})"
            for offset, block_range in zip(offsets, block_ranges)
        )
        task_id = expr(f"CASE {when_clauses} ELSE {bucket_expr} END")
        return df.withColumn("_task", task_id).repartitionById(num_tasks, "_task")

    def _needed_runs(self, keys_df: DataFrame) -> list[BlockRange]:
        """Plan block ranges for the keys, or return [] if default shuffle tasks are small enough."""
        spark = keys_df.sparkSession
        blocks_df = self.with_block(keys_df)
        # Safe to collect: there are only a few thousand blocks, regardless of the row count.
        block_sizes = sorted(
            blocks_df.groupBy(expr(BLOCK_NUMBER_EXPR)).count().collect()
        )
        block_ranges = plan_block_ranges(
            block_sizes, self.buckets, get_max_rows_per_task(spark)
        )
        num_partitions = max(
            self.buckets, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        task_counts = [block_range.tasks for block_range in block_ranges]
        return (
            block_ranges
            if sum(task_counts) > num_partitions or max(task_counts) > self.buckets
            else []
        )
