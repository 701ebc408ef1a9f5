"""Join helpers that handle data skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from effortbook.functions.sql import identifier, literal
from effortbook.operators.frames import repartition_for_fanout

JoinKeys = str | Sequence[str] | Mapping[str, str]

# Salts are hash-partitioned across tasks, so several per core are needed to keep all cores busy.
_SALTS_PER_CORE = 8

BROADCAST_BYTES_CONFIG_KEY = "spark.effortbook.broadcastBytes"

# Approximate decoded size of 10 MB of Parquet, Spark's default broadcast threshold.
_DEFAULT_BROADCAST_BYTES = 64 << 20


def attach(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    columns: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Join `rows` to `table`, adding only the `columns` expressions from `table`.

    `on` names the join keys shared by both sides, or maps expressions on `rows` to expressions on
    `table`. Use this for keys that cannot be skewed, such as unique or pre-aggregated ones: a side
    that is already partitioned by the key is not shuffled again.
    """
    return _join(rows, table, on, columns, how, "=", splittable=False)


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    columns: Sequence[str] = (),
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join like `attach`, for join keys that may be skewed in `rows`.

    Spark broadcasts `table` if it is small, and otherwise splits skewed partitions, including those
    of null keys. Splitting requires that the join reads two dedicated shuffles and that no later
    step relies on their partitioning, which is not the case if `table` was just aggregated by the
    key. An extra join key that is always 1 gives the join a partitioning that nothing else shares.
    """
    return _join(
        rows, table, on, columns, how, "<=>" if null_safe else "=", splittable=True
    )


def skew_aware_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Mapping[str, str],
    columns: Sequence[str],
    hot_keys: Sequence[str],
    row_id: str,
) -> DataFrame:
    """Join like `lookup` on one column that is unique in `table`, given a few `hot_keys` as strings.

    The rows of `table` for the hot keys, at most one each, are broadcast. The other keys use a
    shuffle join, in which rows with a hot or null key are salted by `row_id`. Partitions stay
    balanced even if adaptive query execution is off or a partition is below its skew threshold.
    """
    [(left_key, right_key)] = on.items()
    key_type = rows.schema[left_key].dataType.simpleString()
    hot_keys_sql = (
        ", ".join(f"CAST({literal(value)} AS {key_type})" for value in hot_keys)
        or "NULL"
    )
    lookup_struct = f"struct({', '.join(columns)})"
    hot_df = broadcast(table.filter(f"{right_key} IN ({hot_keys_sql})"))
    salt_expr = f"IF({left_key} IS NULL OR {left_key} IN ({hot_keys_sql}), xxhash64({row_id}) | 2, 1)"
    rows = attach(rows, hot_df, on, [f"{lookup_struct} AS _hot"])
    rows = attach(
        rows,
        table,
        {**on, salt_expr: _non_foldable_one(right_key)},
        [f"{lookup_struct} AS _rest"],
    )
    return rows.selectExpr(
        "* EXCEPT (_hot, _rest)",
        *(f"coalesce(_hot, _rest).{name} AS {name}" for name in columns),
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the decoded size of a table of primitive columns is small enough to broadcast.

    Spark's own estimate uses file size, regardless of which columns and rows are selected. Always
    returns False if broadcast joins are disabled in the session.
    """
    conf = table.sparkSession.conf
    if conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    string_cols = [
        identifier(name) for name, dtype in table.dtypes if dtype == "string"
    ]
    lengths_sql = "".join(
        f" + coalesce(octet_length({name}), 0)" for name in string_cols
    )
    [size_bytes] = table.selectExpr(
        f"coalesce(sum({16 + 8 * len(table.columns)}{lengths_sql}), 0)"
    ).first()
    return size_bytes <= int(
        conf.get(BROADCAST_BYTES_CONFIG_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )


def semi_join(rows: DataFrame, table: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key exists in `table`."""
    return lookup(rows, table, on, how="left_semi")


def anti_join(rows: DataFrame, table: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose key is null or does not exist in `table`."""
    return lookup(rows, table, on, how="left_anti")


def salted_join(
    large_df: DataFrame, small_df: DataFrame, keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Run a salted inner join, for low-cardinality keys where the output is larger than the inputs.

    Spark detects skew by input size and would assign each key to a single task. Instead, `large_df`
    is salted by the column `salt_by` into several buckets per cluster core, and `small_df` is
    replicated for each salt.
    """
    num_salts = _SALTS_PER_CORE * large_df.sparkSession.sparkContext.defaultParallelism
    salted = large_df.withColumn("_salt", expr(f"pmod(hash({salt_by}), {num_salts})"))
    replicated = small_df.withColumn(
        "_salt", expr(f"explode(sequence(0, {num_salts - 1}))")
    )
    salted_keys = [*keys, "_salt"]
    # Spark's size estimate ignores the replication, so force a sort-merge join to avoid a broadcast.
    replicated = repartition_for_fanout(replicated, *salted_keys).hint("merge")
    return (
        repartition_for_fanout(salted, *salted_keys)
        .join(replicated, salted_keys)
        .drop("_salt")
    )


def _join(
    rows: DataFrame,
    table: DataFrame,
    on: JoinKeys,
    columns: Sequence[str],
    how: str,
    equality_op: str,
    splittable: bool,
) -> DataFrame:
    if isinstance(on, str):
        on = [on]
    key_map = dict(on) if isinstance(on, Mapping) else {key: key for key in on}
    aliases = [f"_key{i}" for i in range(len(key_map))]
    right_df = table.selectExpr(
        *(f"{key} AS {alias}" for key, alias in zip(key_map.values(), aliases)),
        *columns,
    )
    conditions = [
        f"{left_key} {equality_op} {right_key}"
        for left_key, right_key in zip(key_map, aliases)
    ]
    if splittable:
        # Use null-safe equality; from a plain one Spark would infer a filter that every row passes.
        conditions.append(
            f"{_non_foldable_one(next(iter(key_map)))} <=> {_non_foldable_one(aliases[0])}"
        )
    return rows.join(right_df, expr(" AND ".join(conditions)), how).drop(*aliases)


def _non_foldable_one(key: str) -> str:
    """Return SQL that evaluates to 1 for a key of any type but is not constant-folded."""
    return f"array_position(array({key}), {key})"
