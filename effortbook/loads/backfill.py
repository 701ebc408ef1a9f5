"""Resumable initial worklog backfill, processed in date slices of a few days."""

import logging
from dataclasses import dataclass
from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from effortbook.functions.dates import day_literal, day_start, utc_day
from effortbook.functions.numbers import fill_nulls_with_zero
from effortbook.functions.sql import aliased_columns
from effortbook.sources.deliveries import current
from effortbook.storage.formats import COMPRESSION
from effortbook.storage.merging import upsert
from effortbook.storage.scratch import Scratch
from effortbook.storage.tables import Table

logger = logging.getLogger(__name__)

# Limits the progress lost on interruption to about six months of five-day slices.
SLICES_PER_COMMIT = 36


@dataclass(frozen=True)
class Slicing:
    """The date range from `start` to `end` (exclusive), split into slices numbered from 1."""

    start: date
    end: date
    days: int = 5

    @property
    def count(self) -> int:
        """The number of slices, including a partial final slice."""
        return ceil((self.end - self.start).days / self.days)

    def assign(self, worklogs: DataFrame) -> DataFrame:
        """Filter to worklogs that started within the date range and add `slice_number`."""
        day_offset = f"datediff({utc_day('started')}, {day_literal(self.start)})"
        return worklogs.filter(
            f"started >= {day_start(self.start)} AND started < {day_start(self.end)}"
        ).selectExpr("*", f"int({day_offset} DIV {self.days}) + 1 AS slice_number")


def backfill(
    table: Table,
    deliveries: DataFrame,
    slicing: Slicing,
    slices_per_commit: int = SLICES_PER_COMMIT,
) -> None:
    """Overwrite the table with the current worklogs of all slices, or resume an interrupted run.

    Deliveries are read once and partitioned by commit. The first commit overwrites the table and
    later ones upsert into it, each checkpointing the number of completed slices. Ids increase over
    time, so an upsert mostly appends new blocks. A worklog that moved to another slice since the
    interruption is not duplicated.
    """
    completed_slices = _count_completed_slices(table, slicing)
    commit_number_expr = f"(slice_number - {completed_slices + 1}) DIV {slices_per_commit} AS commit_number"
    pending_df = (
        slicing.assign(current("worklogs", deliveries))
        .filter(f"slice_number > {completed_slices}")
        .selectExpr("* EXCEPT (slice_number)", commit_number_expr)
    )
    with Scratch(table.spark, COMPRESSION) as scratch:
        pending_df = scratch.materialize(pending_df, partition_by="commit_number")
        for commit_number, batch_start in enumerate(
            range(completed_slices, slicing.count, slices_per_commit)
        ):
            batch_df = pending_df.filter(f"commit_number = {commit_number}").drop(
                "commit_number"
            )
            batch_end = min(batch_start + slices_per_commit, slicing.count)
            checkpoint = {"backfill": repr(slicing), "slices_done": batch_end}
            if batch_start:
                upsert(
                    table, batch_df, ["worklog_id"], newer_by="loaded_at", **checkpoint
                )
            else:
                table.replace(batch_df, **checkpoint)
            logger.info("Backfilled %d of %d slices", batch_end, slicing.count)


def build_manifest(stored_df: DataFrame, slicing: Slicing) -> DataFrame:
    """Summarize the stored worklogs per slice, including empty slices."""
    stats_df = (
        slicing.assign(stored_df)
        .groupBy("slice_number")
        .agg(
            *aliased_columns(
                worklogs="count(*)",
                seconds="sum(time_spent_seconds)",
                authors="count(DISTINCT author_id)",
            )
        )
    )
    slices_df = stored_df.sparkSession.range(0, slicing.count, 1, 1).select(
        *aliased_columns(
            slice_number="int(id) + 1",
            slice_start=f"date_add({day_literal(slicing.start)}, int(id) * {slicing.days})",
            slice_end=f"least(date_add(slice_start, {slicing.days}), {day_literal(slicing.end)})",
        )
    )
    # There is only one row per slice, so the broadcast and the unpartitioned window are cheap.
    return (
        slices_df.join(broadcast(stats_df), "slice_number", "left")
        .select(
            *slices_df.columns,
            *aliased_columns(**fill_nulls_with_zero("worklogs", "seconds", "authors")),
        )
        .selectExpr(
            "*", "sum(worklogs) OVER (ORDER BY slice_number) AS worklogs_so_far"
        )
    )


def _count_completed_slices(table: Table, slicing: Slicing) -> int:
    """Return the slices completed by an interrupted backfill with the same slicing, or 0 if none."""
    checkpoint = table.properties()
    if (
        checkpoint.get("backfill") == repr(slicing)
        and checkpoint["slices_done"] < slicing.count
    ):
        return checkpoint["slices_done"]
    return 0
