"""Tests comparing the epsilon grid order join with a brute-force reference."""

from math import inf, nan

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from effortbook.llm.grid_join import find_neighbor_blocks, find_similar_vectors
from effortbook.llm.queries import near_duplicate_embeddings
from effortbook.sql_statements import load_statements
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import brute_force_components, make_df, with_conflicting_columns


def make_vectors_df(spark, rows):
    return make_df(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float32()),
        label=pa.int32(),
    )


@pytest.mark.parametrize("block_rows", [None, 20])
def test_links_and_components_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(900, 7)).astype(np.float32)
    points[::30] = points[0]
    labels = (rng.random(900) < 0.25).astype(int)
    ids = rng.permutation(900).tolist()
    unit_vectors = points / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)

    result_df = find_similar_vectors(
        make_vectors_df(spark, list(zip(ids, points.tolist(), labels))),
        block_rows=block_rows,
    )
    expected = brute_force_components(ids, lambda i, j: adjacency[i, j])
    assert (
        collect_sorted_rows(result_df, "vec_id", "n_links", "component_id") == expected
    )
    assert result_df.filter("kept != (vec_id = component_id)").isEmpty()


def test_query_matches_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(40, 64))[rng.integers(40, size=300)] + rng.normal(
        0, 0.3, (300, 64)
    )
    embedding = pa.array(
        [*points.tolist(), None, [0] * 64, [nan] * 64], pa.list_(pa.float32())
    )
    table = pa.table(
        {"vec_id": range(303), "embedding": embedding, "label": np.arange(303) % 2}
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    with duckdb.connect() as connection:
        connection.register("embeddings", table)
        expected = connection.sql(
            load_statements()["near_duplicate_embeddings"]
        ).to_arrow_table()
    assert_same_rows(near_duplicate_embeddings(spark, str(tmp_path)), expected)


def test_links_high_dimensional_vectors_at_exact_threshold(spark):
    def zero_pad(*components: float) -> list[float]:
        return [0.0] * 1_100 + list(components)

    rows = [
        (1, zero_pad(1, 0, 0, 0), 0),
        (2, zero_pad(1, 1, 1, 1), 0),
        (3, zero_pad(0, 1, 0, -1e-6), 0),
    ]
    result_df = find_similar_vectors(make_vectors_df(spark, rows), threshold=0.5)
    assert collect_sorted_rows(result_df, "vec_id", "n_links", "component_id") == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 0, 3),
    ]


def test_pairs_only_neighboring_blocks(spark):
    bounding_boxes_df = spark.range(2000).selectExpr(
        "0 AS space", "id AS block", "array(id * 1D) AS low", "array(id + 0.9D) AS high"
    )
    pairs_df = find_neighbor_blocks(bounding_boxes_df, 2000, 1, epsilon=0.5)
    assert collect_sorted_rows(pairs_df.groupBy(pairs_df.b - pairs_df.a).count()) == [
        (0, 2000),
        (1, 1999),
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, nan], [inf, 1]]
    rows = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1, 0], None),
        (31, [1, 0], None),
        (32, [1, 0], 2),
        (33, [1, 0, 0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (2, [3e38, 0], 1),
        (1, [1e-40, 0], 1),
        (1, [1e-40, 0], 1),
        (None, [9, 1], 1),
    ]
    actual = collect_sorted_rows(
        find_similar_vectors(with_conflicting_columns(make_vectors_df(spark, rows)))
    )
    assert actual == [(1, 3, 1, True)] * 2 + [
        (2, 3, 1, False),
        *singletons,
        (None, 3, 1, False),
    ]


def test_handles_empty_input(spark):
    assert find_similar_vectors(make_vectors_df(spark, [])).count() == 0
