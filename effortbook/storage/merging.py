"""Key-based merge operations for stored tables.

A merge first writes the changed keys to the `<table>_changes` journal, then rewrites the affected
partitions. For a table bucketed by key, it reads only the blocks containing the batch's keys and
shuffles only the batch: each task joins and writes one bucket without moving the stored rows.
Large merges are split into chunks of blocks (see `portions`), which are committed together.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StructType

from effortbook.functions.dates import day_literal
from effortbook.functions.sql import array_of, identifier, literal, struct_of
from effortbook.operators.frames import union_by_name
from effortbook.storage.formats import COMPRESSION
from effortbook.storage.journals import Journal
from effortbook.storage.layout import ID_BLOCK_COLUMN
from effortbook.storage.portions import MergeChunk, portions
from effortbook.storage.scratch import Scratch, observe_metrics
from effortbook.storage.tables import Table, TableVersion
from effortbook.threads import map_concurrently

CHANGE_SCHEMA = "action string, changed_columns array<string>, run_date date"

# Table property holding the first and last version of the latest sequence of consecutive merges.
_MERGE_JOURNAL_NAME = "merges"


class SchemaChangePolicy(Enum):
    """How a merge handles column differences between the batch and the table."""

    APPEND = "append"  # keep the union of table and batch columns
    SYNC = "sync"  # keep only the batch columns


def upsert(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    newer_by: str | None = None,
    on_schema_change: SchemaChangePolicy = SchemaChangePolicy.APPEND,
    **properties,
) -> None:
    """Insert the rows of `batch`, replacing stored rows with matching keys.

    Keys must be non-null and unique within the batch. If `newer_by` is set, a stored row is updated
    only when the incoming value in that column is greater. Creates the table if it does not exist.
    """
    version = table.version()
    if not version.number:
        table.replace(batch, sized_by=batch, **properties)
        return
    retained_columns = (
        version.columns if on_schema_change is SchemaChangePolicy.APPEND else []
    )
    columns = list(dict.fromkeys(retained_columns + batch.columns))
    merge = _Merge(table, version, keys, columns, properties, newer_by=newer_by)
    merge.run(batch.selectExpr("*", "true AS _present"))


def synchronize(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    within: DataFrame | None = None,
    run_date: date | None = None,
    **properties,
) -> None:
    """Upsert new and changed rows from `source`, and delete stored rows that are missing from it.

    If `within` is set, only the keys it contains are synchronized and other rows are unchanged.
    A table that is missing or has a different schema is overwritten, unless `within` is set, in
    which case a ValueError is raised.
    """
    version = table.version()
    if not has_same_schema(version, source):
        if within is not None:
            raise ValueError(
                f"{table.path} has other columns than the rows to merge; rebuild it."
            )
        table.replace(source, sized_by=source, **properties)
        return
    batch = source.selectExpr("*", "true AS _present")
    if within is not None:
        batch = within.select(*keys).distinct().join(batch, list(keys), "left")
    merge = _Merge(
        table, version, keys, source.columns, properties, run_date, within is None
    )
    merge.run(batch)


def stored_rows(table: Table, keys_df: DataFrame) -> DataFrame:
    """Return the rows of a bucketed table that match `keys_df`, reading only their blocks."""
    version = table.version()
    [blocks] = (
        version.layout.with_block(keys_df)
        .selectExpr(f"collect_set({ID_BLOCK_COLUMN})")
        .first()
    )
    return table.read(version.partitions_in(blocks)).join(
        keys_df, version.layout.key, "left_semi"
    )


def fetch_rows(
    table: Table, keys_df: DataFrame, columns: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Like `stored_rows`, but materialize `columns` in `scratch`. Only the keys are shuffled."""
    version = table.version()
    key = version.layout.key
    keys_df, metrics = scratch.materialize_observing(
        version.layout.with_block(keys_df.select(key)),
        blocks=f"collect_set({ID_BLOCK_COLUMN})",
    )

    def fetch_chunk(chunk: MergeChunk) -> DataFrame:
        matched_df = chunk.stored.join(chunk.batch, key, "left_semi")
        return scratch.materialize(matched_df.select(*columns))

    with portions(table, version.partitions_in(metrics["blocks"]), keys_df) as chunks:
        return union_by_name(map_concurrently(table.spark, fetch_chunk, chunks))


def has_same_schema(version: TableVersion, df: DataFrame) -> bool:
    """Return whether the table exists and has the same column names and types as `df`."""
    if not version.number:
        return False
    return (
        StructType.fromJson(version.schema).simpleString() == df.schema.simpleString()
    )


def get_change_journal(table: Table) -> Journal:
    """Return the journal of changed keys, with `action` and `changed_columns`, by table version."""
    return Journal(table.spark, f"{table.path}_changes")


def read_changed_keys(table: Table, key: str, since: int) -> DataFrame | None:
    """Return the journal rows for versions after `since`, or None if any version is missing."""
    version = table.version()
    return _read_journal_since(table, version, since, _columns_to_ddl(version, [key]))


def read_changed_values(
    table: Table, columns: Sequence[str], since: int
) -> DataFrame | None:
    """Like `read_changed_keys`, but return the old and new values of `columns`.

    See `build_audit_schema` for the schema. Returns None if any of the columns is not audited.
    """
    version = table.version()
    if not set(columns) <= set(version.layout.audited_columns):
        return None
    return _read_journal_since(
        table, version, since, build_audit_schema(version, columns)
    )


def build_audit_schema(version: TableVersion, columns: Sequence[str]) -> str:
    """Return the DDL schema of the audited columns in the journal.

    `old_values` is null for inserts and `new_values` is null for deletes.
    """
    struct_type = f"struct<{_columns_to_ddl(version, columns)}>"
    return f"old_values {struct_type}, new_values {struct_type}"


def _columns_to_ddl(version: TableVersion, columns: Sequence[str]) -> str:
    schema = StructType.fromJson(version.schema)
    return ", ".join(
        f"{name} {schema[name].dataType.simpleString()}" for name in columns
    )


def _read_journal_since(
    table: Table, version: TableVersion, since: int, schema: str
) -> DataFrame | None:
    journal = get_change_journal(table)
    first, last = version.properties.get(_MERGE_JOURNAL_NAME, (0, 0))
    version_numbers = range(since + 1, version.number + 1)
    if not all(
        first <= number <= last and journal.has(number) for number in version_numbers
    ):
        return None
    return journal.read(version_numbers, f"{schema}, {CHANGE_SCHEMA}")


class _ChunkDiff(NamedTuple):
    """A merge chunk, its changes in journal format, and the partitions they affect."""

    portion: MergeChunk
    changes: DataFrame
    touched: set[str | None]


@dataclass(frozen=True)
class _Merge:
    """A single merge operation whose output has the given `columns`.

    If `is_whole` is set, the batch is a full snapshot and stored rows missing from it are deleted.
    """

    table: Table
    version: TableVersion
    keys: Sequence[str]
    columns: list[str]
    properties: dict
    run_date: date | None = None
    is_whole: bool = False
    newer_by: str | None = None

    def run(self, batch: DataFrame) -> None:
        """Merge a batch into the table. Rows where `_present` is not true mark keys to delete."""
        layout = self.version.layout
        version = self.version
        if layout.key and layout.key not in self.keys:
            raise ValueError(
                f"{self.table.path} is laid out for merges by {layout.key}."
            )
        dropped_columns = set(version.columns) - set(self.columns)
        if dropped_audited := dropped_columns.intersection(layout.audited_columns):
            raise ValueError(
                f"{self.table.path} audits {sorted(dropped_audited)}, which the batch lacks."
            )
        # Remove a dropped column from every file, or re-adding it would restore its stale values.
        drops_columns = bool(dropped_columns)
        with Scratch(self.table.spark, COMPRESSION) as scratch:
            batch, metrics = scratch.materialize_observing(
                layout.with_block(batch),
                blocks=f"collect_set({ID_BLOCK_COLUMN if layout.key else 0})",
                span=f"array(min({self.keys[0]}), max({self.keys[0]}))",
            )
            needs_full_scan = self.is_whole or drops_columns or not layout.key
            partitions = (
                None if needs_full_scan else version.partitions_in(metrics["blocks"])
            )
            with portions(self.table, partitions, batch) as chunks:
                self._rewrite(
                    self._log_changes(chunks, metrics["span"], scratch), drops_columns
                )

    def _sides(self, chunk: MergeChunk) -> tuple[DataFrame, DataFrame]:
        """Return the stored rows as `_old`, with `_old_`-prefixed keys, and the batch as `_new`."""
        old_df = self._packed(chunk.stored).toDF(
            *(f"_old_{key}" for key in self.keys), "_old"
        )
        return old_df, self._packed(chunk.batch, "_present").toDF(*self.keys, "_new")

    def _packed(self, df: DataFrame, present_expr: str = "true") -> DataFrame:
        """Select the keys and a struct of the `partition` and the `row` with the output columns."""
        input_columns = set(df.columns)
        row_fields = ", ".join(
            (
                identifier(column)
                if column in input_columns
                else f"NULL AS {identifier(column)}"
            )
            for column in self.columns
        )
        struct_expr = f"struct({self.version.layout.partition} AS partition, struct({row_fields}) AS row)"
        return df.selectExpr(
            *self.keys, f"IF({present_expr}, {struct_expr}, NULL) AS packed"
        )

    def _joined(self, new_df: DataFrame, old_df: DataFrame, how: str) -> DataFrame:
        layout = self.version.layout
        # An equi-join on additional keys would make Spark shuffle by all keys despite bucketing.
        join_conditions = (
            (
                f"{key} = _old_{key}"
                if layout.key in (None, key)
                else f"{key} <= _old_{key} AND {key} >= _old_{key}"
            )
            for key in self.keys
        )
        return new_df.join(old_df, expr(" AND ".join(join_conditions)), how)

    def _log_changes(
        self, chunks: list[MergeChunk], key_range: list, scratch: Scratch
    ) -> list[_ChunkDiff]:
        """Diff each chunk and write all changed keys as a single journal entry."""
        write_journal = partial(
            get_change_journal(self.table).write, self.version.number + 1
        )
        if len(chunks) == 1:
            return [self._compare(key_range, write_journal, chunks[0])]
        diff_chunk = partial(self._compare, key_range, scratch.materialize)
        diffs = map_concurrently(self.table.spark, diff_chunk, chunks)
        write_journal(union_by_name(diff.changes for diff in diffs))
        return diffs

    def _compare(
        self,
        key_range: list,
        persist: Callable[[DataFrame], DataFrame],
        chunk: MergeChunk,
    ) -> _ChunkDiff:
        old_df, new_df = self._sides(chunk)
        if not self.is_whole:
            # Skip files whose min/max statistics fall outside the batch's key range.
            old_df = old_df.filter(old_df[0].between(*key_range))
        column_diff_exprs = ", ".join(
            "IF(_old.row.{0} <=> _new.row.{0}, NULL, {1})".format(
                identifier(name), literal(name)
            )
            for name in sorted(self.columns)
        )
        order_column = self.newer_by
        update_condition = (
            f"_new.row.{order_column} > _old.row.{order_column}"
            if order_column
            else "NOT _new.row <=> _old.row"
        )
        action_expr = f"""
            CASE WHEN _old IS NULL THEN IF(_new IS NULL, NULL, 'inserted')
                 WHEN _new IS NULL THEN 'deleted' WHEN {update_condition} THEN 'updated' END"""
        changes_df, get_metrics = observe_metrics(
            self._joined(new_df, old_df, "full" if self.is_whole else "left")
            .selectExpr("*", f"{action_expr} AS action")
            .filter("action IS NOT NULL"),
            left="collect_set(IF(_old IS NULL, NULL, array(_old.partition)))",
            entered="collect_set(IF(_new IS NULL, NULL, array(_new.partition)))",
        )
        journal_df = changes_df.selectExpr(
            *(f"coalesce({key}, _old_{key}) AS {key}" for key in self.keys),
            "action",
            f"IF(action = 'updated', array_compact(array({column_diff_exprs})), NULL) AS changed_columns",
            f"{day_literal(self.run_date) if self.run_date else 'date(NULL)'} AS run_date",
            *self._audited_values(),
        )
        persisted_df = persist(journal_df)
        affected_partitions = {
            partition
            for partitions in get_metrics().values()
            for [partition] in partitions
        }
        return _ChunkDiff(chunk, persisted_df, affected_partitions)

    def _audited_values(self) -> list[str]:
        """Return the `old_values` and `new_values` expressions, if any columns are audited."""
        audited_columns = [
            name for name in self.version.layout.audited_columns if name in self.columns
        ]
        if not audited_columns:
            return []
        # The array coerces both structs to the same type, even if one side is missing a column.
        values_array = array_of(
            f"IF({side} IS NULL, NULL, {struct_of(**{n: f'{side}.row.{n}' for n in audited_columns})})"
            for side in ("_old", "_new")
        )
        return [f"{values_array}[0] AS old_values", f"{values_array}[1] AS new_values"]

    def _rewrite(self, diffs: list[_ChunkDiff], full_rewrite: bool) -> None:
        version = self.version
        affected_partitions = set().union(*(diff.touched for diff in diffs))
        has_same_columns = self.columns == version.columns
        if (
            has_same_columns
            and not affected_partitions
            and self.properties.items() <= version.properties.items()
        ):
            return
        # If no rows changed, one chunk is still needed to supply the table schema.
        diffs_to_apply = [
            diff for diff in diffs if full_rewrite or diff.touched
        ] or diffs[:1]
        merged_dfs = [self._merged(diff, full_rewrite) for diff in diffs_to_apply]
        first, last = version.properties.get(_MERGE_JOURNAL_NAME, (0, 0))
        next_version = version.number + 1
        properties = {
            **self.properties,
            _MERGE_JOURNAL_NAME: (
                first if last == next_version - 1 else next_version,
                next_version,
            ),
        }
        if full_rewrite:
            self.table.replace(union_by_name(merged_dfs), **properties)
        else:
            rows = merged_dfs if version.layout.key else union_by_name(merged_dfs)
            self.table.replace_partitions(rows, affected_partitions, **properties)

    def _merged(self, diff: _ChunkDiff, full_rewrite: bool) -> DataFrame:
        """Return a chunk's merged rows, limited to affected partitions unless `full_rewrite`."""
        old_df, new_df = self._sides(diff.portion)
        if not full_rewrite:
            partition = coalesce("_old.partition", lit(""))
            old_df = old_df.filter(
                partition.isin([name or "" for name in diff.touched])
            )
        keys_df = diff.changes.select(*self.keys)
        if diff.portion.tasks:
            keys_df = keys_df.repartition(diff.portion.tasks, self.version.layout.key)
        changes_df = self._joined(
            new_df, keys_df.toDF(*old_df.columns[:-1]), "right"
        ).selectExpr(*(f"_old_{key} AS {key}" for key in self.keys), "_new")
        return (
            self._joined(changes_df, old_df, "full")
            .selectExpr(f"IF({self.keys[0]} IS NULL, _old.row, _new.row) AS row")
            .filter("row IS NOT NULL")
            .select("row.*")
        )
