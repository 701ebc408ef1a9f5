"""Run NumPy code on the executors in chunks of bounded size."""

from collections.abc import Callable, Sequence
from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from effortbook.llm.arrays import iter_chunks
from effortbook.llm.columns import CLEAN_TEXT_EXPR, unique_column_name
from effortbook.storage.scratch import Scratch

# Keep chunks small: their intermediate arrays use tens of times as much memory as the input.
SLICE_BYTES = 1 << 19

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 22

_prepared_app_ids: set[str] = set()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once, and cap the Arrow batch size if not already set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    with _prepare_lock:
        if sc.applicationId not in _prepared_app_ids:
            scratch = Scratch(spark)
            archive_name = f"{Path(scratch.path).name}.zip"
            scratch.publish(archive_name, _build_package_archive())
            sc.addPyFile(scratch.uri(archive_name))
            _prepared_app_ids.add(sc.applicationId)


def with_computed_columns(
    df: DataFrame,
    compute: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    source: str = CLEAN_TEXT_EXPR,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema_ddl` (e.g. "a int, b string") by applying `compute` to `source`.

    `compute` receives chunks of complete values and returns one array per column. It is broadcast,
    so it must be a function or a method of an object of bounded size; workers reuse that object
    across tasks. Only `source` leaves the JVM. Existing columns with the same names are replaced.
    """
    prepare_workers(df.sparkSession)
    broadcast_compute = df.sparkSession.sparkContext.broadcast(compute)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def compute_batch(values: pa.Array) -> pa.Array:
        if pa.types.is_large_string(values.type):
            values = values.cast(pa.string())
        results = []
        for chunk in iter_chunks(values, slice_size):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(broadcast_compute.value(chunk), fields)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        pa.default_memory_pool().release_unused()
        return results[0] if len(results) == 1 else pa.concat_arrays(results)

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each filter on its result.
    compute_udf = arrow_udf(compute_batch, schema).asNondeterministic()
    result_col = unique_column_name(df, "_computed")
    return (
        df.withColumn(result_col, compute_udf(expr(source)))
        .withColumns({name: col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def _build_package_archive() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                str(path.relative_to(package_dir.parent)), path.read_bytes()
            )
    return buffer.getvalue()
