"""Build a trie of conversation prefixes and count the tokens saved by prefix sharing per subtree.

A node is a prefix of turns, and its members are the conversations that start with that prefix. It
is keyed by `depth` and `conv_id`, the minimum member id, which can also be used to look up its
text. Turns and prefixes are compared by 128-bit hashes, so no text is shuffled.

Subtree totals use time-forward processing (Chiang et al., "External-Memory Graph Algorithms",
1995). Spark sorts the nodes of each partition by descending depth, and every node sends its totals
to its parent through a priority queue that spills to disk.

The trie is sharded by size rather than at a fixed depth, so a system prompt shared by most
conversations does not cause skew. A node's tier is the base-`fan_in` logarithm of its member count,
and a shard is a connected component within one tier, so it has fewer than `fan_in` branches. The
roots of completed shards are aggregated by parent and included when the parent's tier is processed.
A conversation's turns lie on one branch; they are sorted and streamed, never all held in memory.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from effortbook.functions.numbers import fill_nulls_with_zero
from effortbook.functions.sql import aliased_columns
from effortbook.llm.spilling_queue import SpillingQueue
from effortbook.llm.workers import prepare_workers
from effortbook.operators.frames import union_by_name
from effortbook.operators.joins import attach, lookup
from effortbook.storage.scratch import Scratch

_WORD_COUNT_EXPR = r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')"
_NODE_KEYS = ["depth", "conv_id"]
_PREFIX_KEYS = ["high", "low", "depth"]
_NODE_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_words"]
_TOTAL_COLUMNS = ["n_children", "n_leaves", "saved_tokens"]

_SHARD_TOTALS_SCHEMA = pa.schema(
    {
        **dict.fromkeys([*_NODE_COLUMNS, *_TOTAL_COLUMNS], pa.int64()),
        "tops_shard": pa.bool_(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {"depth": pa.int64(), "conv_id": pa.int64(), "ends_sha256": pa.string()}
)

_BATCH_ROWS = 8_192
_IDS_PER_PART_BITS = 14


@dataclass(frozen=True)
class ShardingConfig:
    """Limits on branches per shard and in-memory queue entries. Neither affects the result."""

    fan_in: int = 64
    queue_capacity: int = 200_000


@dataclass(frozen=True)
class Trie:
    """The nodes of a trie and the terminal node of each conversation.

    `nodes` has `conv_id`, `depth`, `parent_conv_id`, `n_convs`, `n_words` (of the last turn) and
    `n_children`, plus two subtree totals that include the node itself: `n_leaves` and
    `saved_tokens`, the number of words that need not be stored or encoded again. `endings` maps
    each `member_id` to the `conv_id` and `depth` of its terminal node.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    sharding: ShardingConfig = ShardingConfig(),
) -> Trie:
    """Build a trie from `turns` (conv_id, turn, role, text), with an empty root at depth 0.

    `conversations` may list additional `conv_id`s; those without turns end at the root. Turns are
    ordered by `turn`, nulls first, with ties broken by a hash of role and text. A duplicate row
    counts as an extra turn. A null role or text is treated as empty, and text is never truncated.
    Rows with a null `conv_id` and extra columns are ignored. With no conversations, the trie has
    no nodes, not even a root.
    """
    spark = turns.sparkSession
    prepare_workers(spark)
    result_scratch = Scratch(spark)
    with Scratch(spark) as temp_scratch:
        prefixes = temp_scratch.materialize(
            _build_prefixes(temp_scratch.materialize(_hash_turns(turns)), conversations)
        )
        shared_prefixes = temp_scratch.materialize(_find_shared_prefixes(prefixes))
        sharded_df, metrics = result_scratch.materialize_observing(
            _assign_shards(prefixes, shared_prefixes, sharding.fan_in),
            tiers="collect_set(tier)",
        )
        aggregate_fn = partial(
            _aggregate_shards, temp_scratch.uri(""), sharding.queue_capacity
        )
        completed_tiers = []
        for tier in sorted(metrics["tiers"]) or [0]:
            nodes = sharded_df.where(f"tier = {tier} AND member_id = conv_id")
            sorted_df = (
                _with_child_shard_totals(nodes, completed_tiers)
                .repartition("shard")
                .sortWithinPartitions(_NODE_KEYS, ascending=[False, True])
                .select(_SHARD_TOTALS_SCHEMA.names)
            )
            totals_df = sorted_df.mapInArrow(
                aggregate_fn, from_arrow_schema(_SHARD_TOTALS_SCHEMA)
            )
            completed_tiers.append(result_scratch.materialize(totals_df))
    endings = sharded_df.where("is_last").select("member_id", "conv_id", "depth")
    return Trie(union_by_name(completed_tiers).drop("tops_shard"), endings)


def with_ending_digests(trie: Trie) -> DataFrame:
    """Add `ends_sha256` to each node: the hash of the sorted, comma-joined ids that end there.

    Ids are concatenated in chunks of bounded size, which are then hashed incrementally.
    """
    digests = (
        trie.endings.groupBy(
            *_NODE_KEYS,
            *aliased_columns(part=f"shiftright(member_id, {_IDS_PER_PART_BITS})"),
        )
        .agg(*aliased_columns(ids="sort_array(collect_list(member_id))"))
        .repartition(*_NODE_KEYS)
        .sortWithinPartitions(*_NODE_KEYS, "part")
        .selectExpr(*_NODE_KEYS, "array_join(CAST(ids AS array<string>), ',') AS ids")
        .mapInArrow(_digest_parts, from_arrow_schema(_DIGEST_SCHEMA))
    )
    nodes = attach(trie.nodes, digests, _NODE_KEYS, ["ends_sha256"])
    return nodes.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Replace each turn's role and text with two hashes and a word count."""
    normalized_df = turns.selectExpr(
        "CAST(conv_id AS bigint) AS member_id",
        "turn",
        *(
            f"coalesce(CAST({name} AS string), '') AS {name}"
            for name in ("role", "text")
        ),
    )
    return normalized_df.where("member_id IS NOT NULL").select(
        "member_id",
        "turn",
        *aliased_columns(
            said_high="xxhash64(1, role, text)", said_low="xxhash64(2, role, text)"
        ),
        *aliased_columns(n_words=f"bigint({_WORD_COUNT_EXPR})"),
    )


def _build_prefixes(
    hashed_turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return one row per conversation and depth (from 0), with its prefix hash (`high`, `low`)."""
    member_ids = hashed_turns.select("member_id")
    if conversations is not None:
        member_ids = member_ids.union(
            conversations.selectExpr("CAST(conv_id AS bigint)").dropna()
        )
    turn_window = "PARTITION BY member_id ORDER BY turn, said_high, said_low"
    cumulative_window = (
        "OVER (PARTITION BY member_id ORDER BY depth ROWS UNBOUNDED PRECEDING)"
    )
    # Each conversation's root row has null sort keys, so it sorts before every turn.
    numbered_turns = union_by_name([hashed_turns, member_ids.distinct()]).selectExpr(
        "*",
        f"row_number() OVER ({turn_window}) - 1L AS depth",
        f"lead(false, 1, true) OVER ({turn_window}) AS is_last",
    )
    return numbered_turns.selectExpr(
        "member_id",
        "depth",
        "is_last",
        "coalesce(n_words, 0) AS n_words",
        *(
            f"bit_xor(xxhash64(depth, said_{half})) {cumulative_window} AS {half}"
            for half in ("high", "low")
        ),
    )


def _find_shared_prefixes(prefixes: DataFrame) -> DataFrame:
    """Return prefixes shared by multiple conversations, with their member count and minimum id."""
    prefix_counts = prefixes.groupBy(*_PREFIX_KEYS).agg(
        *aliased_columns(conv_id="min(member_id)", n_convs="count(*)")
    )
    return prefix_counts.where("n_convs > 1")


def _assign_shards(
    prefixes: DataFrame, shared_prefixes: DataFrame, fan_in: int
) -> DataFrame:
    """Add parent, tier and shard, keeping prefixes that represent a node or end a conversation."""
    depth_window = "OVER (PARTITION BY member_id ORDER BY depth)"
    return (
        lookup(
            prefixes,
            shared_prefixes,
            _PREFIX_KEYS,
            ["conv_id AS least", "n_convs AS members"],
        )
        .selectExpr(
            "*",
            "coalesce(least, member_id) AS conv_id",
            "coalesce(members, 1) AS n_convs",
        )
        .selectExpr("*", f"int(log({fan_in}, n_convs)) AS tier")
        .selectExpr(
            "*",
            f"lag(conv_id) {depth_window} AS parent_conv_id",
            f"NOT tier <=> lag(tier) {depth_window} AS tops_shard",
        )
        .selectExpr(
            *_NODE_COLUMNS,
            "member_id",
            "is_last",
            "tier",
            "tops_shard",
            f"last(IF(tops_shard, hash(depth, conv_id), NULL), true) {depth_window} AS shard",
        )
        .where("is_last OR member_id = conv_id")
    )


def _with_child_shard_totals(
    nodes: DataFrame, completed_tiers: list[DataFrame]
) -> DataFrame:
    """Add to each node the totals of its children that are roots of completed shards."""
    if not completed_tiers:
        return nodes.select(
            "*", *aliased_columns(**dict.fromkeys(_TOTAL_COLUMNS, "0L"))
        )
    child_totals = (
        union_by_name(completed_tiers)
        .where("tops_shard")
        .groupBy(*aliased_columns(depth="depth - 1", conv_id="parent_conv_id"))
        .agg(
            *aliased_columns(
                n_children="count(*)",
                n_leaves="sum(n_leaves)",
                saved_tokens="sum(saved_tokens)",
            )
        )
    )
    joined_df = attach(nodes, child_totals, _NODE_KEYS, _TOTAL_COLUMNS)
    return joined_df.select(
        *nodes.columns, *aliased_columns(**fill_nulls_with_zero(*_TOTAL_COLUMNS))
    )


def _aggregate_shards(
    folder: str, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute subtree totals for whole shards. Nodes must be sorted by descending depth, then id."""
    queue = SpillingQueue(folder, capacity)

    def aggregate_node(
        conv_id,
        depth,
        parent_id,
        n_convs,
        n_words,
        n_children,
        n_leaves,
        saved_tokens,
        is_shard_root,
    ):
        for _, _, child_leaves, child_saved_tokens in queue.pop_below(
            (-depth, conv_id + 1)
        ):
            n_children = n_children + 1
            n_leaves = n_leaves + child_leaves
            saved_tokens = saved_tokens + child_saved_tokens
        n_leaves = n_leaves or 1
        saved_tokens = saved_tokens + (n_convs - 1) * n_words
        if not is_shard_root:
            queue.push((1 - depth, parent_id, n_leaves, saved_tokens))
        return (
            conv_id,
            depth,
            parent_id,
            n_convs,
            n_words,
            n_children,
            n_leaves,
            saved_tokens,
            is_shard_root,
        )

    return _rows_to_batches(
        (aggregate_node(*node) for node in _batches_to_rows(batches)),
        _SHARD_TOTALS_SCHEMA,
    )


def _digest_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(chunks: Iterable[tuple]) -> str:
        hasher = hashlib.sha256()
        for index, (*_, ids) in enumerate(chunks):
            hasher.update(f",{ids}".encode() if index else ids.encode())
        return hasher.hexdigest()

    chunks_by_node = groupby(_batches_to_rows(batches), key=lambda row: row[:2])
    return _rows_to_batches(
        ((*node_key, compute_digest(chunks)) for node_key, chunks in chunks_by_node),
        _DIGEST_SCHEMA,
    )


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch_rows in batched(rows, _BATCH_ROWS):
        yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)
