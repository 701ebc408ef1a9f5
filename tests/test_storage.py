"""Tests for tables, merges, file formats and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from effortbook.storage.formats import CSV
from effortbook.storage.merging import SchemaChangePolicy, synchronize, upsert
from effortbook.storage.scratch import Scratch, materialize
from tests.comparison import assert_same_rows, collect_sorted_rows


@pytest.fixture
def values(spark):
    return lambda rows: spark.sql(
        f"SELECT * FROM VALUES {rows} AS t(id, part, version)"
    )


@pytest.fixture
def table(store, values):
    table = store.table("things", partition_by="part")
    table.replace(
        values("(1, 'a', 1), (2, 'b/=%', 1), (3, NULL, 1), (4, 'c', 1)"), note="first"
    )
    return table


def get_partition_folders(table, partition: str) -> list[str]:
    return [
        folder
        for folder in table.data_folders()
        if folder.endswith(f"part={partition}")
    ]


def test_failed_write_leaves_table_unchanged(spark, table):
    rows_before = collect_sorted_rows(table.read())
    failing_df = spark.range(10).selectExpr(
        "int(id)", "'a' AS part", "IF(id < 9, 1, raise_error('lost')) AS version"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, note="second")
    assert collect_sorted_rows(table.read()) == rows_before
    assert table.properties() == {"note": "first"}


def test_overwriting_table_from_itself_does_not_affect_existing_readers(table):
    before_df = table.read()
    table.replace(before_df.filter("id > 3"))
    assert collect_sorted_rows(table.read()) == [(4, "c", 1)]
    assert before_df.count() == 4
    assert len(table.obsolete_folders()) == 1


def test_empty_table_preserves_schema(table):
    table.replace(table.read().filter("false"))
    assert table.read().columns == ["id", "part", "version"]
    assert table.read().isEmpty()


def test_reading_missing_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.table("missing").read()


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(table, values):
    untouched_folders = get_partition_folders(table, "a")
    upsert(table, values("(2, 'c', 2), (3, 'd', 0), (5, 'd', 1)"), ["id"])
    assert collect_sorted_rows(table.read()) == [
        (1, "a", 1),
        (2, "c", 2),
        (3, "d", 0),
        (4, "c", 1),
        (5, "d", 1),
    ]
    assert get_partition_folders(table, "a") == untouched_folders
    assert len(table.obsolete_folders()) == 3


def test_each_write_increments_table_version(table, values):
    for version in range(2, 11):
        table.replace_partitions(values(f"(9, 'a', {version})"), ["a"])
        assert (table.version().number, len(table.data_folders())) == (version, 4)


def test_journal_is_plain_parquet_and_retries_do_not_duplicate_entries(
    spark, store, values
):
    journal = store.journal("log")
    journal.append(values("(1, 'a', 1)"))
    for attempt in (1, 2):
        journal.write(7, values(f"(2, 'b', {attempt})"))
    with pytest.raises(PySparkException):
        journal.append(
            spark.range(2).selectExpr("IF(id = 0, 1, raise_error('lost')) AS id")
        )
    assert collect_sorted_rows(spark.read.parquet(journal.path)) == [
        (1, "a", 1, 1),
        (2, "b", 2, 7),
    ]


def test_upsert_without_newer_rows_is_noop(table, values):
    version = table.version()
    upsert(table, values("(1, 'z', 1), (3, 'z', 0)"), ["id"], newer_by="version")
    assert table.version() == version


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (SchemaChangePolicy.APPEND, [(1, "a", None, "x"), (4, "c", 1, None)]),
        (SchemaChangePolicy.SYNC, [(1, "a", "x"), (4, "c", None)]),
    ],
)
def test_upsert_applies_schema_change_policy(spark, table, mode, expected):
    upsert(
        table,
        spark.sql("SELECT 1 AS id, 'a' AS part, 'x' AS `new.one`"),
        ["id"],
        on_schema_change=mode,
    )
    assert collect_sorted_rows(table.read().filter("id IN (1, 4)")) == expected


def test_re_adding_dropped_column_does_not_restore_old_values(spark, table, values):
    upsert(
        table,
        values("(1, 'a', 0)").drop("version"),
        ["id"],
        on_schema_change=SchemaChangePolicy.SYNC,
    )
    upsert(table, values("(1, 'a', 7)"), ["id"])
    assert collect_sorted_rows(table.read(), "version") == [
        (7,),
        (None,),
        (None,),
        (None,),
    ]


def test_synchronize_upserts_deletes_and_is_idempotent(table, values):
    untouched_folders = get_partition_folders(table, "a")
    source_df = values("(1, 'a', 1), (4, 'c', NULL), (6, NULL, 1)")
    synchronize(table, source_df, ["id"])
    version = table.version()
    synchronize(table, source_df, ["id"])
    assert_same_rows(table.read(), source_df)
    assert get_partition_folders(table, "a") == untouched_folders
    assert table.version() == version


def test_csv_round_trip_is_lossless(spark, store):
    texts = [
        None,
        "",
        " ",
        ' "a", b ',
        '""',
        "line\nbreak",
        "crlf\r\n",
        "\r",
        "back\\",
        "\\N",
        "#x",
        "null",
        "確認😀",
        "\0",
    ]
    df = spark.createDataFrame(
        pa.table(
            {
                "first": texts,
                "number": [i / 7 for i in range(len(texts))],
                "last": texts,
            }
        )
    )
    export_table = store.table("export", file_format=CSV)
    export_table.replace(df.limit(1))
    export_table.replace(df)
    assert_same_rows(export_table.read(), df)
    [folder] = export_table.data_folders()
    assert all(
        path.read_text().startswith("first,number,last\n")
        for path in Path(folder).glob("*.csv")
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(SimpleNamespace(conf={}, sparkContext=spark_context))
