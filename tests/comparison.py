"""Helpers for comparing Spark results with reference SQL queries."""

from datetime import date
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from effortbook.settings import REPORTING_DAY
from effortbook.sources.schemas import SCHEMAS


def run_sql(statement: str, data_dir: str, as_of: date | None = None) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`.

    If `as_of` is set, use it as the reporting day and exclude rows not loaded before that date.
    """
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            relation = connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            )
            if as_of and "loaded_at" in relation.columns:
                relation = relation.filter(f"loaded_at < '{as_of}'")
            relation.create_view(name)
        query = statement.replace(str(REPORTING_DAY), str(as_of or REPORTING_DAY))
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(*pair), f"{name} differs: " + " != ".join(
                str(table.slice(index, 1).to_pylist()) for table in (actual, expected)
            )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, optionally selecting SQL expressions first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(x is None, x) for x in row]
    )
