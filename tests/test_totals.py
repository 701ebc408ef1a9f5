"""Tests that incremental aggregates match a full recompute while processing only the changes."""

import logging
from collections import Counter
from datetime import date
from random import Random

import pytest
from effortbook.loads.raw import raw_table
from effortbook.operators.frames import create_literal_df
from effortbook.plans import warehouse
from effortbook.storage.layout import Layout
from effortbook.storage.merging import (
    SchemaChangePolicy,
    read_changed_values,
    synchronize,
    upsert,
)
from effortbook.storage.tables import Store, Table
from effortbook.storage.totals import IncrementalAggregate
from tests.comparison import collect_sorted_rows

TODAY = date(2026, 6, 30)
AUDITED_LAYOUT = Layout(key="id", buckets=2, audited_columns=("shop", "item", "amount"))
SALES_AGGREGATE = IncrementalAggregate(
    "sales", ["shop", "item"], "sales", ["amount"], Layout("shop")
)


def make_sales_df(spark, rows: dict):
    records = [
        dict(zip(["id", *SALES_AGGREGATE.columns], (key, *row)))
        for key, row in rows.items()
    ]
    return create_literal_df(
        spark, records, "id bigint, shop string, item bigint, amount bigint"
    )


def build_totals(store: Store) -> None:
    with warehouse.WarehouseRun(store, "totals", TODAY) as run:
        run.load(None, ["worklogs"])
        run.build(["time_by_author", "time_by_issue"])


def test_aggregate_handles_group_changes_deletes_and_nulls_across_merges(spark, store):
    rng = Random(8)
    source = store.table("sales", AUDITED_LAYOUT)

    def make_random_rows() -> dict:
        choices = [["a", "b/=", None], [1, 2, None], [5, -5, 2**55, None]]
        return {
            key: tuple(map(rng.choice, choices)) for key in rng.sample(range(16), 10)
        }

    source.replace(make_sales_df(spark, make_random_rows()))
    target = store.table("totals", SALES_AGGREGATE.layout)
    target.replace(SALES_AGGREGATE.of(source.read()))
    synced_rows = make_random_rows()
    upserted_rows = make_random_rows()
    synchronize(source, make_sales_df(spark, synced_rows), ["id"])
    upsert(source, make_sales_df(spark, upserted_rows), ["id"])
    SALES_AGGREGATE.advance(
        target, read_changed_values(source, SALES_AGGREGATE.columns, since=1)
    )

    counts, amounts = Counter(), Counter()
    for shop, item, amount in (synced_rows | upserted_rows).values():
        counts[shop, item] += 1
        amounts[shop, item] += amount or 0
    expected = [(*group, count, amounts[group]) for group, count in counts.items()]
    assert Counter(collect_sorted_rows(target.read())) == Counter(expected)


def test_aggregate_reads_only_change_log_and_writes_only_changed_partitions(
    spark, store
):
    source = store.table("sales", AUDITED_LAYOUT)
    target = store.table("totals", SALES_AGGREGATE.layout)
    rows = {
        1: ("idle", 1, 9),
        2: ("even", 1, 3),
        3: ("even", 1, 4),
        4: ("closing", 1, 0),
    }
    source.replace(make_sales_df(spark, rows))
    target.replace(SALES_AGGREGATE.of(source.read()))
    folders_before = set(target.data_folders())

    updates = {2: ("even", 1, 4), 3: ("even", 1, 3), 4: ("new", 1, 0)}
    upsert(source, make_sales_df(spark, updates), ["id"])
    changes_df = read_changed_values(source, SALES_AGGREGATE.columns, since=1)
    assert all("/sales_changes/" in file for file in changes_df.inputFiles())
    SALES_AGGREGATE.advance(target, changes_df)
    assert collect_sorted_rows(target.read()) == [
        ("even", 1, 2, 7),
        ("idle", 1, 1, 9),
        ("new", 1, 1, 0),
    ]
    [new_folder] = set(target.data_folders()) - folders_before
    assert new_folder.endswith("shop=new")

    assert read_changed_values(source, ["id"], since=1) is None
    with pytest.raises(ValueError, match="amount"):
        upsert(
            source,
            source.read().drop("amount"),
            ["id"],
            on_schema_change=SchemaChangePolicy.SYNC,
        )
