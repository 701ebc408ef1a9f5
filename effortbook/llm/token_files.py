"""Read and write a tokenized corpus as ORC files sorted by document id.

`documents/` has one file per shard, each covering a range of document ids. ORC stores a stripe's
token ids as one run-length encoded integer stream, so stripes are read in parallel, and row indexes
and Bloom filters on `doc_id` let a lookup skip most rows. `shards/` is a manifest, written last,
that lists the files in order with their starting token offsets, so no task needs a global ordering.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from effortbook.functions.sql import aliased_columns
from effortbook.llm import arrays
from effortbook.llm.columns import CLEAN_TEXT_EXPR
from effortbook.llm.id_ranges import (
    get_partition_starts,
    range_index,
    compute_range_starts,
)
from effortbook.llm.tokenizer import TextEncoder
from effortbook.llm.word_cache import CACHED_SLICE_BYTES
from effortbook.llm.workers import prepare_workers, with_computed_columns

_DOCUMENTS_SCHEMA = "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, token_ids array<int>"
_SHARDS_SCHEMA = (
    "shard int, file string, documents bigint, tokens bigint, shard_start bigint"
)


@dataclass(frozen=True)
class OrcLayout:
    """Sharding and indexing settings. `shards` defaults to the number of shuffle partitions.

    With `follow_input`, input already range-partitioned by id keeps its partitions as shards, so no
    text is shuffled. Use it only for plain file scans, which partition identically on every read.
    """

    shards: int | None = None
    follow_input: bool = False
    stripe_bytes: int = 16 << 20
    index_stride: int = 1_000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        """Return the ORC writer options."""
        return {
            "compression": self.compression,
            # Format 0.12 uses RLE v2, the adaptive run-length encoding for integers.
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.index_stride,
            "orc.create.index": True,
            "orc.row.index.stride": self.index_stride,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each full `text`, append `end_id` and write the result to the new directory `path`.

    A null or empty text produces only `end_id`. Every row is written, sorted by `doc_id` (nulls
    first) with ties broken by text. Other columns are ignored. Empty input produces a corpus with
    no rows.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in batches:
            row_offset = 0
            for texts in arrays.iter_chunks(
                batch["text"].cast(pa.string()), CACHED_SLICE_BYTES
            ):
                ids, offsets = _append_end_id(
                    broadcast_encoder.value.encode(texts), end_id
                )
                yield (
                    batch.slice(row_offset, len(texts))
                    .drop_columns("text")
                    .append_column(
                        "shard_offset", pa.array(token_offset + offsets[:-1])
                    )
                    .append_column("n_tokens", pa.array(np.diff(offsets)))
                    .append_column("token_ids", arrays.to_list_array(ids, offsets))
                )
                row_offset = row_offset + len(texts)
                token_offset = token_offset + len(ids)

    partition_starts = (
        get_partition_starts(docs, "doc_id") if layout.follow_input else None
    )
    range_starts = partition_starts or compute_range_starts(
        docs, "doc_id", layout.shards
    )
    shard_expr = range_index("doc_id", range_starts)
    sharded_df = docs.select(
        *aliased_columns(
            doc_id="CAST(doc_id AS bigint)", shard=shard_expr, text=CLEAN_TEXT_EXPR
        )
    )
    if not partition_starts:
        sharded_df = sharded_df.repartitionById(max(len(range_starts), 1), "shard")
    (
        sharded_df.sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode_partition, _DOCUMENTS_SCHEMA)
        .write.options(**layout.options())
        .orc(f"{path}/documents")
    )
    file_expr = "IF(min(file) = max(file), min(file), raise_error('The input changed partitions.'))"
    (
        _read_documents(spark, path)
        .selectExpr("shard", "n_tokens", "_metadata.file_name AS file")
        .groupBy("shard")
        .agg(
            *aliased_columns(
                file=file_expr, documents="count(*)", tokens="sum(n_tokens)"
            )
        )
        .withColumn("shard_start", expr("sum(tokens) OVER (ORDER BY shard) - tokens"))
        .write.orc(f"{path}/shards")
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    Filters on `doc_id` are pushed down to the ORC indexes, and `token_ids` is read only if selected.
    """
    shards_df = spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards")
    return (
        _read_documents(spark, path)
        .join(shards_df, "shard")
        .selectExpr(
            "doc_id", "shard_start + shard_offset AS start", "n_tokens", "token_ids"
        )
    )


def with_checksums(tokens_df: DataFrame) -> DataFrame:
    """Add `ids_crc32`, the CRC-32 of `token_ids` as little-endian unsigned 32-bit integers."""
    return with_computed_columns(
        tokens_df, _compute_checksums, "ids_crc32 bigint", source="token_ids"
    )


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).orc(f"{path}/documents")


def _append_end_id(encoded: pa.ListArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    counts = encoded.value_lengths().to_numpy()
    return np.insert(
        arrays.flat(encoded), np.cumsum(counts), end_id
    ), arrays.counts_to_offsets(counts + 1)


def _compute_checksums(ids: pa.ListArray) -> tuple[list[int]]:
    values = arrays.flat(ids).astype("<u4")
    offsets = arrays.counts_to_offsets(ids.value_lengths())
    return (
        [zlib.crc32(values[start:end]) for start, end in zip(offsets, offsets[1:])],
    )
