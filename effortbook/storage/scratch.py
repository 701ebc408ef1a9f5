"""Temporary storage in the cluster's shared checkpoint directory."""

import json
import tempfile
from collections.abc import Callable
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from effortbook.functions.sql import aliased_columns, struct_of
from effortbook.storage.folders import TemporaryFolder


class Scratch(TemporaryFolder):
    """A temporary directory for intermediate results, accessible to all executors.

    It is removed when the application ends, or on exit when used as a context manager. Files use
    the given `compression` codec, which defaults to the session's.
    """

    def __init__(self, spark: SparkSession, compression: str | None = None):
        super().__init__(spark, _get_checkpoint_dir(spark))
        self._compression = compression

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self.remove()

    def materialize(
        self, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Compute `rows` once, write them to this directory and read them back.

        The copy survives executor loss and truncates the lineage. Parquet provides compression,
        column pruning and accurate size statistics for Spark to choose a join strategy.
        """
        path = f"{self.path}/{uuid4().hex}"
        rows.write.parquet(
            path, partitionBy=partition_by, compression=self._compression
        )
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def materialize_observing(
        self, rows: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, dict]:
        """Like `materialize`, but also compute small aggregate metrics in the same pass."""
        rows, get_metrics = observe_metrics(rows, **aggregates)
        return self.materialize(rows), get_metrics()


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Callable[[], dict]]:
    """Attach small aggregate metrics to `rows`.

    Returns the observed DataFrame and a function that gets the metrics once it has been written.
    """
    observation = Observation()
    metrics_expr = (
        f"to_json({struct_of(**aggregates)}, map('ignoreNullFields', 'false'))"
    )
    observed_df = rows.observe(observation, *aliased_columns(summary=metrics_expr))
    return observed_df, lambda: json.loads(observation.get["summary"])


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and keep the result in scratch storage until the application ends."""
    return Scratch(rows.sparkSession).materialize(rows)


def iterate_while(
    state_df: DataFrame, step: Callable[[DataFrame, int], DataFrame], go_on: str
) -> DataFrame:
    """Apply `step(state_df, iteration)`, repeating while any resulting row satisfies `go_on`.

    Iterations are numbered from 0. Each result is materialized, then removed once the next one has
    been written.
    """
    previous_scratch = None
    for iteration in count():
        scratch = Scratch(state_df.sparkSession)
        state_df, metrics = scratch.materialize_observing(
            step(state_df, iteration), go_on=f"any({go_on})"
        )
        if previous_scratch:
            previous_scratch.remove()
        if not metrics["go_on"]:
            return state_df
        previous_scratch = scratch


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode may fall back to the temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"
