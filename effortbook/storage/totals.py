"""Aggregates maintained incrementally from a table's change journal, without rescanning the table.

A merge logs the old and new values of the audited columns for each changed row. Subtracting the old
values and adding the new ones gives the same result as a full recomputation, even when a row moves
to another group or is deleted. Integer arithmetic keeps the result exact over any number of
merges.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from effortbook.functions.numbers import totals
from effortbook.functions.sql import aliased_columns
from effortbook.operators.frames import union_by_name
from effortbook.storage.layout import Layout
from effortbook.storage.scratch import Scratch
from effortbook.storage.tables import Table


@dataclass(frozen=True)
class IncrementalAggregate:
    """The row `count` and column `sums` of the `source` table, grouped by `keys`.

    Null keys form their own group, null values count as 0, and empty groups are not stored.
    """

    source: str
    keys: Sequence[str]
    count: str
    sums: Sequence[str]
    layout: Layout = Layout()

    @property
    def columns(self) -> list[str]:
        """The columns that the source table must audit."""
        return [*self.keys, *self.sums]

    def of(self, source_df: DataFrame) -> DataFrame:
        """Compute the totals from all rows of the source table."""
        return self._added_up(
            source_df.selectExpr(*self.columns, f"1L AS {self.count}")
        )

    def advance(self, table: Table, changes_df: DataFrame, **properties) -> None:
        """Apply journaled changes to the stored totals, rewriting only the affected partitions.

        `properties` are committed with the data. Record the journal offset in them so that a
        restarted job does not apply any change twice.
        """
        layout = table.version().layout
        with Scratch(table.spark) as scratch:
            deltas_df, metrics = scratch.materialize_observing(
                layout.with_block(self._net(changes_df)),
                touched=f"collect_set(array({layout.partition}))",
            )
            affected_partitions = {partition for [partition] in metrics["touched"]}
            totals_df = self._added_up(
                union_by_name([table.read(affected_partitions), deltas_df])
            )
            table.replace_partitions(
                totals_df.filter(f"{self.count} > 0"), affected_partitions, **properties
            )

    def _net(self, changes_df: DataFrame) -> DataFrame:
        """Return the net delta per group, omitting groups whose changes cancel out."""
        delta_exprs = {
            self.count: "sign",
            **{name: f"sign * {name}" for name in self.sums},
        }
        deltas_df = self._added_up(
            to_signed_deltas(changes_df).select(
                *self.keys, *aliased_columns(**delta_exprs)
            )
        )
        return deltas_df.filter(" OR ".join(f"{name} != 0" for name in delta_exprs))

    def _added_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(
            *aliased_columns(**totals(self.count, *self.sums))
        )


def to_signed_deltas(changes_df: DataFrame) -> DataFrame:
    """Unpivot changes into flattened rows, with `sign` -1 for `old_values` and 1 for `new_values`."""
    return (
        changes_df.selectExpr(
            "*", "stack(2, -1L, old_values, 1L, new_values) AS (sign, state)"
        )
        .filter("state IS NOT NULL")
        .selectExpr("* EXCEPT (old_values, new_values, state)", "state.*")
    )
