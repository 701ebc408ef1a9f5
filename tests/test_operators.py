"""Tests for the generic operators, against brute-force references and under data skew."""

from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from effortbook.operators.joins import lookup, salted_join
from effortbook.operators.latest import top_n_per_key, get_latest_records
from effortbook.operators.sequences import find_largest_gaps, with_running_total
from effortbook.plans.models import Models
from tests.comparison import collect_sorted_rows

# Disable broadcast joins and lower the AQE thresholds so a few thousand rows count as skewed.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_uses_skew_join_between_aggregations_on_join_key(
    spark, configure, capsys, hot_key
):
    configure(LARGE_SCALE_SETTINGS)
    fact_df = spark.range(0, 90_000, 1, 8).selectExpr(
        f"IF(id % 3 = 0, {hot_key}, 10 + id % 5000) AS key",
        "sha1(string(id)) AS payload",
    )
    dimension_df = get_latest_records(
        spark.range(12_000).selectExpr("id % 6000 AS key", "id AS version"),
        ["key"],
        "version",
    )
    aggregated_df = (
        lookup(fact_df, dimension_df, "key", ["version"])
        .groupBy("key")
        .agg(F.count("payload").alias("rows"), F.max("payload"), F.max("version"))
    )

    assert sum(row.rows for row in aggregated_df.collect()) == 90_000
    assert "skew=true" in get_query_plan(aggregated_df, capsys)


def test_lookup_widens_key_types_and_matches_nulls_only_when_null_safe(spark):
    df = spark.sql("SELECT * FROM VALUES (1), (NULL) AS t(key)")
    lookup_df = spark.sql(
        "SELECT * FROM VALUES (1L, 'one'), (NULL, 'none') AS t(key, name)"
    )
    assert collect_sorted_rows(lookup(df, lookup_df, "key", ["name"])) == [
        (1, "one"),
        (None, None),
    ]
    assert collect_sorted_rows(
        lookup(df, lookup_df, "key", ["name"], null_safe=True)
    ) == [
        (1, "one"),
        (None, "none"),
    ]


def test_salted_join_distributes_single_key_across_all_partitions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    large_df = spark.range(2000).selectExpr("id DIV 5000 AS key", "id AS receiver")
    small_df = spark.range(3).selectExpr("id DIV 5000 AS key", "id AS source")
    joined_df = salted_join(large_df, small_df, ["key"], "receiver")
    rows = collect_sorted_rows(joined_df, "receiver", "source", "spark_partition_id()")

    assert [row[:2] for row in rows] == [
        (receiver, source) for receiver in range(2000) for source in range(3)
    ]
    assert len({partition_id for *_, partition_id in rows}) == 8


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark, capsys):
    duplicates_df = spark.range(0, 1000, 1, 4).selectExpr(
        "id % 2 AS key", "id AS version"
    )
    pre_shuffle_plan = get_query_plan(
        top_n_per_key(duplicates_df, ["key"], "version DESC"), capsys
    ).split("Exchange")[1]
    assert "Partial" in pre_shuffle_plan


def test_unused_lookups_and_columns_are_pruned(spark, sample_dir, capsys):
    fact_df = Models.over(spark, sample_dir).fact_worklogs
    fact_df.groupBy("project_id").sum("person_days").explain("formatted")
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert len(scans) == 2
    assert not any(
        column in scan for scan in scans for column in ("note", "author", "description")
    )


def test_running_total_across_id_blocks(spark):
    rng = Random(3)
    ids = sorted(rng.sample(range(-300_000, 300_000), 400))
    rows = [
        {
            "id": row_id,
            "name": rng.choice(["a", "a", "b", None]),
            "amount": rng.randint(-3, 9),
        }
        for row_id in ids
    ]
    expected = [
        (
            row["id"],
            sum(
                earlier["amount"]
                for earlier in rows[: i + 1]
                if earlier["name"] == row["name"]
            ),
        )
        for i, row in enumerate(rows)
    ]
    totals_df = with_running_total(
        spark.createDataFrame(pa.Table.from_pylist(rows)),
        "name",
        "id",
        "amount",
        "total",
    )
    assert collect_sorted_rows(totals_df, "id", "total") == expected


@pytest.mark.parametrize("count", [3, 1000])
def test_largest_gaps_within_and_between_blocks(spark, count):
    rng = Random(5)
    ids = [
        0,
        51,
        103,
        155,
        65_535,
        65_536,
        -(2**50),
        2**61,
        *rng.choices(range(200, 200_000), k=300),
    ]
    expected_gaps = sorted(
        (low - high + 1, low, high)
        for low, high in pairwise(sorted(ids))
        if high - low > 51
    )
    gaps_df = find_largest_gaps(
        spark.createDataFrame(pa.table({"id": ids * 2})), "id", above=50, count=count
    )
    assert collect_sorted_rows(gaps_df) == [
        (rank, low, high, -neg_size)
        for rank, (neg_size, low, high) in enumerate(expected_gaps[:count], 1)
    ]


@pytest.mark.parametrize(
    ("model", "most"), [("dim_projects", 10), ("fact_worklogs", 27)]
)
def test_shuffle_count_is_bounded_without_auto_broadcast(
    spark, odd_dir, configure, capsys, model, most
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    plan = get_query_plan(getattr(Models.over(spark, odd_dir), model), capsys)
    assert plan.count("- Exchange ") <= most
