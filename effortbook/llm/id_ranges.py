"""Range partitioning by id, for operations that depend on the global row order."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame

from effortbook.functions.sql import array_of, aliased_columns

_MIN_ROWS_PER_RANGE = 128
_SAMPLED_IDS_PER_RANGE = 200
_MAX_SAMPLED_IDS = 5_000_000


def compute_range_starts(
    df: DataFrame, id_column: str, n_ranges: int | None = None
) -> list[int]:
    """Return ascending lower bounds that split `df` into id ranges of similar size.

    Every bound is an id in `df`, starting with the minimum. There are at most `n_ranges` bounds, by
    default one per shuffle partition. Unlike `repartitionByRange`, this reads only the id column,
    and the bounds stay the same when a stage is retried.
    """
    ids = df.select(id_column).dropna()
    n_ids, min_id = ids.selectExpr("count(*)", f"min({id_column})").first()
    if not n_ids:
        return []
    if n_ranges is None:
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        n_ranges = max(1, min(n_partitions, n_ids // _MIN_ROWS_PER_RANGE))
    fraction = min(n_ranges * _SAMPLED_IDS_PER_RANGE, _MAX_SAMPLED_IDS, n_ids) / n_ids
    sample = sorted([min_id, *ids.sample(fraction, seed=0).toArrow()[0].to_pylist()])
    return sorted({sample[len(sample) * i // n_ranges] for i in range(n_ranges)})


def get_partition_starts(df: DataFrame, id_column: str) -> list[int] | None:
    """Return each partition's minimum id, sorted, or None if id ranges overlap or any id is null."""
    partition_stats = (
        df.select(id_column, *aliased_columns(part="spark_partition_id()"))
        .groupBy("part")
        .agg(
            *aliased_columns(
                low=f"min({id_column})",
                high=f"max({id_column})",
                nulls=f"any({id_column} IS NULL)",
            )
        )
        .collect()
    )
    if any(stats.nulls for stats in partition_stats):
        return None
    partition_stats.sort(key=lambda stats: stats.low)
    are_disjoint = all(
        previous.high < current.low for previous, current in pairwise(partition_stats)
    )
    return [stats.low for stats in partition_stats] if are_disjoint else None


def range_index(value: str, starts: Sequence[int]) -> str:
    """Build a SQL binary search for the index of the last start <= `value`; null maps to 0."""
    if len(starts) < 2:
        return "0"
    bounds = f"CAST(split('{','.join(map(str, starts))}', ',') AS array<bigint>)"
    steps = array_of(str(1 << bit) for bit in reversed(range(len(starts).bit_length())))
    next_index = f"IF(get({bounds}, _at + _step) <= {value}, _at + _step, _at)"
    return f"aggregate({steps}, 0, (_at, _step) -> {next_index})"
