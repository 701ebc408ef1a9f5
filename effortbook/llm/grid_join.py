"""Near-duplicate detection for embeddings using the epsilon grid order join.

Unit vectors with a cosine similarity of at least `t` are within `epsilon = sqrt(2 - 2t)` of each
other, and remain so when projected onto any orthonormal axes. Vectors are sorted by their cell in
an epsilon-wide grid over the leading principal axes. Two ranges of this ordering are joined by
recursively splitting them and pruning pairs whose bounding boxes are more than epsilon apart (Böhm,
Braunmüller, Krebs and Kriegel, "Epsilon Grid Order", 2001). Spark runs the upper levels of the
recursion on the bounding boxes alone; each remaining block pair continues it inside a task.

The join is exact, but pruning depends on the data. If vectors are spread uniformly in all
directions, few pairs can be pruned and the cost is nearly quadratic in the rows per label.
"""

from collections.abc import Iterator
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, spark_partition_id

from effortbook.functions.sql import array_of, aliased_columns, struct_of
from effortbook.llm import arrays
from effortbook.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkAccumulator,
    resolve_linked_classes,
)
from effortbook.llm.workers import prepare_workers, with_computed_columns
from effortbook.operators.frames import repartition_for_fanout
from effortbook.operators.joins import lookup
from effortbook.storage.scratch import Scratch, materialize

_IS_VALID_VECTOR = (
    "label IS NOT NULL AND exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)
_DIGEST_EXPR = struct_of(
    high="xxhash64(label, embedding)", low="xxhash64(1, embedding, label)"
)

# PCA uses at most this many dimensions, to bound the size of the covariance matrix. Longer vectors
# are still compared in full.
_MAX_COMPONENTS = 1024

# A range splits into 2 ** 5 subranges per level in Spark, and into halves within a task.
_LEVEL_BITS = 5
_LEAF_ROWS = 256
_BLOCK_VALUES = 1 << 19

# Prevents rounding errors from pruning a pair that is exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    grid_axes: int = 8,
    block_rows: int | None = None,
) -> DataFrame:
    """Cluster rows of (`vec_id`, `embedding`, `label`) by cosine similarity.

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each input row. Two rows are linked
    if they have the same label and dimension and their double-precision cosine similarity is at
    least `threshold`. `component_id` is the minimum id in the connected component, and `kept` flags
    the rows with that id.

    A row has no links if its label is null or its vector is null, empty, zero, or contains a null
    or non-finite value. Duplicate rows are linked and get identical results. A row with a null id
    is linked like any other but is never kept. Other columns are ignored, and empty input returns
    no rows.

    Each task compares two blocks of `block_rows` distinct vectors, 4 MB per block by default.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold is a cosine, from -1 to 1.")
    prepare_workers(vectors.sparkSession)
    hashed_df = vectors.select("vec_id", "label", "embedding").withColumn(
        "digest", expr(f"IF({_IS_VALID_VECTOR}, {_DIGEST_EXPR}, NULL)")
    )
    with Scratch(vectors.sparkSession) as scratch:
        items, metrics = scratch.materialize_observing(
            hashed_df.filter("digest IS NOT NULL")
            .groupBy("digest", "label", "embedding")
            .agg(*aliased_columns(first="min(vec_id)", copies="count(*)"))
            .withColumn("node", monotonically_increasing_id()),
            length="coalesce(max(size(embedding)), 1)",
        )
        axes = _compute_principal_axes(
            items, min(metrics["length"], _MAX_COMPONENTS), grid_axes
        )
        epsilon = sqrt(2 - 2 * threshold + _FLOAT_TOLERANCE)
        sorted_df, n_blocks = _sort_by_grid(items, axes, epsilon, block_rows, scratch)
        boxes = _compute_bounding_boxes(sorted_df, axes.shape[1], scratch)
        block_pairs = find_neighbor_blocks(boxes, n_blocks, axes.shape[1], epsilon)
        exploded_pairs = block_pairs.selectExpr(
            "*", "explode(array_distinct(array(a, b))) AS block"
        )
        tiles = exploded_pairs.join(sorted_df, ["space", "block"])

        def join_tile(tile: pa.Table) -> pa.Table:
            return _join_blocks(tile, threshold, epsilon)

        keys = ("space", "a", "b")
        link_counts = (
            repartition_for_fanout(tiles, *keys)
            .groupBy(*keys)
            .applyInArrow(join_tile, LINK_COUNTS_SCHEMA)
        )
        clusters = resolve_linked_classes(items, link_counts, scratch)
        return materialize(
            lookup(hashed_df, clusters, "digest", ["leader", "n_links"]).selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(leader, vec_id) AS component_id",
                "coalesce(vec_id = component_id, false) AS kept",
            )
        )


def find_neighbor_blocks(
    boxes: DataFrame, n_blocks: int, axes: int, epsilon: float
) -> DataFrame:
    """Return block pairs `a` <= `b` in the same `space` whose bounding boxes are within `epsilon`.

    `boxes` holds the `low` and `high` corners of each `block`; block ids are less than `n_blocks`.
    Ranges are refined level by level, and only subranges of nearby ranges are paired.
    """
    gaps = (
        f"greatest(a_low[{i}] - b_high[{i}], b_low[{i}] - a_high[{i}], 0)"
        for i in range(axes)
    )
    is_near = f"sqrt({' + '.join(f'pow({gap}, 2)' for gap in gaps)}) <= {epsilon}D"
    pairs = boxes.selectExpr("space", "0L AS a", "0L AS b").distinct()
    for shift in reversed(range(0, (n_blocks - 1).bit_length(), _LEVEL_BITS)):
        level_boxes = boxes.groupBy(
            "space", *aliased_columns(part=f"shiftright(block, {shift})")
        ).agg(*_bounding_box_columns("low", "high", axes))
        for side in "ab":
            join_keys = {"space": "space", side: f"shiftright(part, {_LEVEL_BITS})"}
            columns = [f"{name} AS {side}_{name}" for name in ("part", "low", "high")]
            pairs = lookup(pairs, level_boxes, join_keys, columns, "inner")
        pairs = pairs.filter(f"a_part <= b_part AND {is_near}").selectExpr(
            "space", "a_part AS a", "b_part AS b"
        )
    return pairs


def _compute_principal_axes(items: DataFrame, n_dims: int, count: int) -> np.ndarray:
    """Return the top `count` principal axes of the normalized vectors as matrix columns."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            points = np.column_stack(
                [_normalize_vectors(batch[0], n_dims), np.ones(len(batch))]
            )
            moments += points.T @ points
        indices = np.flatnonzero(moments)
        yield pa.record_batch({"cell": indices, "value": moments.ravel()[indices]})

    partial_sums = items.select("embedding").mapInArrow(
        compute_moments, "cell bigint, value double"
    )
    indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    moments = np.zeros((n_dims + 1, n_dims + 1))
    moments.flat[indices.to_numpy()] = values.to_numpy()
    scatter = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) / max(
        moments[-1, -1], 1
    )
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :count].copy()


def _sort_by_grid(
    items: DataFrame,
    axes: np.ndarray,
    epsilon: float,
    block_rows: int | None,
    scratch: Scratch,
) -> tuple[DataFrame, int]:
    """Sort items in grid order and return them with an exclusive upper bound on block ids.

    Adds `point` (the projection onto `axes`), `place` (the sort position), `block` and `space` (the
    label and dimension). Only items in the same `space` are compared.
    """
    projected_df = scratch.materialize(
        with_computed_columns(
            items, partial(_project, axes), "point array<double>", "embedding"
        ).select(
            *aliased_columns(space=struct_of(label="label", length="size(embedding)")),
            *("node", "copies", "embedding", "point"),
        )
    )
    sort_keys = (
        "space",
        expr(f"transform(point, x -> floor(x / {epsilon}D))"),
        "point",
        "node",
    )
    block_size = block_rows or f"greatest({_BLOCK_VALUES} DIV space.length, 1)"
    sorted_df, metrics = scratch.materialize_observing(
        projected_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"place": monotonically_increasing_id(), "run": spark_partition_id()}
        )
        # The lower 33 bits of monotonically_increasing_id are the row number within the partition.
        .withColumn("block", expr(f"place % {1 << 33} DIV {block_size}")),
        runs="coalesce(max(run), 0) + 1",
        per_run="coalesce(max(block), 0) + 1",
    )
    blocked_df = sorted_df.withColumn(
        "block", expr(f"run * {metrics['per_run']}L + block")
    )
    return blocked_df.drop("run"), metrics["runs"] * metrics["per_run"]


def _compute_bounding_boxes(
    sorted_df: DataFrame, axes: int, scratch: Scratch
) -> DataFrame:
    corners = _bounding_box_columns("point", "point", axes)
    return scratch.materialize(sorted_df.groupBy("space", "block").agg(*corners))


def _bounding_box_columns(low_column: str, high_column: str, axes: int) -> list:
    return aliased_columns(
        low=array_of(f"min({low_column}[{axis}])" for axis in range(axes)),
        high=array_of(f"max({high_column}[{axis}])" for axis in range(axes)),
    )


def _normalize_vectors(
    embeddings: pa.Array | pa.ChunkedArray, n_dims: int
) -> np.ndarray:
    """L2-normalize the vectors, then truncate or zero-pad them to `n_dims` dimensions."""
    values = arrays.flat(embeddings).astype(np.float64)
    sizes = pc.list_value_length(embeddings).to_numpy()
    starts = arrays.counts_to_offsets(sizes)[:-1]
    # Scale by the largest magnitude first so that squaring does not overflow or underflow.
    values /= np.repeat(np.maximum.reduceat(abs(values), starts), sizes)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), sizes)
    result = np.zeros((len(sizes), n_dims))
    result[np.arange(n_dims) < sizes[:, None]] = values[
        arrays.concat_ranges(starts, np.minimum(sizes, n_dims))
    ]
    return result


def _project(axes: np.ndarray, embeddings: pa.ListArray) -> tuple[pa.ListArray]:
    return (
        arrays.matrix_to_list_array(_normalize_vectors(embeddings, len(axes)) @ axes),
    )


def _join_blocks(tile: pa.Table, threshold: float, epsilon: float) -> pa.Table:
    """Return per-node counts of the links between two blocks, or within a single block."""
    tile = tile.sort_by("place")
    unit_vectors = _normalize_vectors(tile["embedding"], len(tile["embedding"][0]))
    points = arrays.flat(tile["point"]).reshape(len(tile), -1)
    accumulator = LinkAccumulator(tile["node"].to_numpy(), tile["copies"].to_numpy())

    def join_ranges(left: slice, right: slice) -> None:
        if right.stop - right.start > left.stop - left.start:
            left, right = right, left
        left_points = points[left]
        right_points = points[right]
        gaps = np.maximum(
            left_points.min(0) - right_points.max(0),
            right_points.min(0) - left_points.max(0),
        )
        if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
            return
        if len(left_points) <= _LEAF_ROWS:
            is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
            rows, columns = np.nonzero(
                np.triu(is_similar, 1) if left == right else is_similar
            )
            accumulator.add(left.start + rows, right.start + columns)
            return
        middle = (left.start + left.stop) // 2
        lower = slice(left.start, middle)
        upper = slice(middle, left.stop)
        if left == right:
            range_pairs = [(lower, lower), (lower, upper), (upper, upper)]
        else:
            range_pairs = [(lower, right), (upper, right)]
        for pair in range_pairs:
            join_ranges(*pair)

    block_a = slice(0, pc.sum(pc.equal(tile["block"], tile["a"])).as_py())
    join_ranges(
        block_a,
        block_a if block_a.stop == len(tile) else slice(block_a.stop, len(tile)),
    )
    return accumulator.table()
