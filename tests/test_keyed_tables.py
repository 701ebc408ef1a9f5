"""Tests for the I/O and shuffles of merges and lookups on tables partitioned and bucketed by key."""

from random import Random

import pyarrow as pa
import pytest

from effortbook.core.facts import WORKLOG_LAYOUT
from effortbook.reports.statements import find_worklogs
from effortbook.storage.journals import Journal
from effortbook.storage.layout import Layout
from effortbook.storage.merging import (
    read_changed_keys,
    stored_rows,
    synchronize,
    upsert,
)
from effortbook.storage.tables import Table
from tests.comparison import collect_sorted_rows
from tests.physical_plans import STATIC_SHUFFLE_SETTINGS, nodes, count_scanned_rows

KEYED_LAYOUT = Layout(key="id", buckets=2)
IDS_PER_BLOCK = 4_096


@pytest.fixture
def large(spark, store):
    table = store.table("large", KEYED_LAYOUT)
    table.replace(spark.range(100_000).selectExpr("id", "0 AS copy", "1 AS version"))
    return table


def make_updates_df(spark, *ids: int):
    return spark.sql(
        f"SELECT bigint(col) id, 0 copy, 2 version FROM explode(array{ids})"
    )


def test_upsert_reads_and_writes_only_affected_blocks(spark, large):
    folders_before = set(large.data_folders())
    batch_df = make_updates_df(spark, 7, 99_999, 100_000)
    assert (
        len(
            {
                file.rpartition("/")[0]
                for file in stored_rows(large, batch_df).inputFiles()
            }
        )
        == 2
    )

    upsert(large, batch_df, ["id"], newer_by="version")
    written_df = spark.read.parquet(*set(large.data_folders()) - folders_before)
    assert written_df.count() <= 2 * IDS_PER_BLOCK
    assert len(written_df.inputFiles()) == 2 * KEYED_LAYOUT.buckets
    assert collect_sorted_rows(
        large.read(), "count(*)", "count(DISTINCT id)", "sum(version)"
    ) == [(100_001, 100_001, 100_004)]


@pytest.mark.parametrize("keys", [["id"], ["id", "copy"]])
def test_upsert_does_not_shuffle_target_rows(
    spark, large, configure, monkeypatch, keys
):
    configure(STATIC_SHUFFLE_SETTINGS)
    scans, shuffles = [], []

    def make_write_spy(original_write, df_arg_index: int):
        def spy_write(*args):
            df = args[df_arg_index]
            scans.extend(scan.toString() for scan in nodes(df, "Scan"))
            shuffles.extend(shuffle.toString() for shuffle in nodes(df, "Exchange"))
            return original_write(*args)

        return spy_write

    monkeypatch.setattr(Journal, "write", make_write_spy(Journal.write, 2))
    monkeypatch.setattr(Table, "_write", make_write_spy(Table._write, 1))
    upsert(
        large,
        spark.range(0, 200_000, 2).selectExpr("id", "0 AS copy", "2 AS version"),
        keys,
    )
    assert sum("Bucketed: true" in scan for scan in scans) == 2
    assert shuffles and not any("spark_catalog" in shuffle for shuffle in shuffles)
    assert collect_sorted_rows(large.read(), "count(*)", "sum(version)") == [
        (150_000, 250_000)
    ]
    assert not spark.catalog.listTables(pattern="effortbook_*")


def test_block_range_grows_with_id_magnitude(spark):
    ids_df = spark.range(0, 10**12, 10**7 + 19).union(spark.range(100_000))
    blocks = (
        KEYED_LAYOUT.with_block(ids_df).groupBy("id_block").agg({"id": "max"}).collect()
    )
    assert len(blocks) < 6_000
    assert all(
        0 <= max_id - start_id < max(IDS_PER_BLOCK, start_id / 256)
        for start_id, max_id in blocks
    )


@pytest.mark.parametrize(
    "ids",
    [
        [-(2**63), -5, 0, 1, 2, 4_096, 10**12, 2**63 - 1],
        ["", "a", "A", "b/=", "ç", "x y"],
    ],
)
def test_successive_merges_match_reference_dict(spark, store, ids):
    rng = Random(4)
    table = store.table("things", Layout("part", "id", buckets=2))

    def to_df(rows: dict):
        partition_values, values = zip(*rows.values())
        columns = {
            "id": list(rows),
            "part": pa.array(partition_values, pa.string()),
            "value": values,
        }
        return spark.createDataFrame(pa.table(columns))

    def make_random_batch() -> dict:
        sampled_ids = rng.sample(ids, 4)
        return {
            key: (rng.choice(["x", "y/=%", None]), rng.randrange(2))
            for key in sampled_ids
        }

    expected = make_random_batch()
    table.replace(to_df(expected))
    for step in range(3):
        previous, batch, version = expected, make_random_batch(), table.version().number
        if step == 1:
            synchronize(table, to_df(batch), ["id"])
            expected = batch
        else:
            upsert(table, to_df(batch), ["id"])
            expected = previous | batch
        assert collect_sorted_rows(table.read()) == sorted(
            (key, *row) for key, row in expected.items()
        )
        changed_keys = [
            (key,) for key in sorted(ids) if previous.get(key) != expected.get(key)
        ]
        assert (
            collect_sorted_rows(read_changed_keys(table, "id", version), "id")
            == changed_keys
        )


def test_changes_are_logged_once_and_unavailable_after_overwrite(
    spark, large, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_publish", raise_connection_error)
        upsert(large, make_updates_df(spark, 1, 2), ["id"])
    assert read_changed_keys(large, "id", since=1).isEmpty()

    upsert(large, make_updates_df(spark, 1, -1), ["id"])
    assert collect_sorted_rows(
        read_changed_keys(large, "id", since=1).drop("run_date")
    ) == [
        (-1, "inserted", None),
        (1, "updated", ["version"]),
    ]
    large.replace(make_updates_df(spark, 5, 6))
    assert read_changed_keys(large, "id", since=1) is None


def test_lookup_by_issue_or_author_skips_most_fact_rows(spark, store, configure):
    configure(STATIC_SHUFFLE_SETTINGS)
    worklogs_df = spark.range(2**26, 2**26 + 600_000).selectExpr(
        "id AS worklog_id",
        "'2026-01' AS period",
        "DATE '2026-01-05' AS trx_date",
        "id DIV 3 * 7919 % 200003 AS issue_id",
        "string(pmod(hash(id, 1), 3000)) AS author_id",
        "'' AS issue_key",
        "1L AS project_id",
        "'' AS author_name",
        "60L AS time_spent_seconds",
    )
    fact = store.save("fact", worklogs_df, WORKLOG_LAYOUT)
    author_worklogs_df = find_worklogs(fact, author_ids=["1234"])
    assert (
        author_worklogs_df.count()
        == worklogs_df.filter("author_id = '1234'").count()
        > 100
    )
    assert count_scanned_rows(author_worklogs_df) < 600_000 / 30
    # An issue's three worklogs span at most three of the twelve files.
    assert (
        3 <= count_scanned_rows(find_worklogs(fact, issue_ids=[100_000])) < 600_000 / 2
    )
    assert count_scanned_rows(find_worklogs(fact, author_ids=["1234x"])) == 0
