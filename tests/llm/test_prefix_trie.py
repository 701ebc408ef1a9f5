"""Tests comparing the prefix trie with a tuple-based reference. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest

from effortbook.llm.prefix_trie import ShardingConfig, build_trie, with_ending_digests
from effortbook.llm.spilling_queue import SpillingQueue
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import LONG_TEXT, make_df, sort_rows, with_conflicting_columns


def make_turns_df(spark, rows):
    return make_df(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def brute_force_trie(chats: dict[int, tuple]) -> list[tuple]:
    node_conv_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, chat in sorted(chats.items()):
        for depth in range(len(chat) + 1):
            node_conv_ids[chat[:depth]].append(conv_id)
            children[chat[:depth]].update(chat[depth : depth + 1])

    def count_saved_tokens(node: tuple) -> int:
        words = re.findall(r"[^\x20\x09-\x0D]+", node[-1][1]) if node else []
        return (len(node_conv_ids[node]) - 1) * len(words)

    def build_node_row(node: tuple) -> tuple:
        subtree = [other for other in node_conv_ids if other[: len(node)] == node]
        ending_ids = ",".join(
            str(conv_id) for conv_id in node_conv_ids[node] if chats[conv_id] == node
        )
        return (
            node_conv_ids[node][0],
            len(node),
            node_conv_ids[node[:-1]][0] if node else None,
            len(node_conv_ids[node]),
            len(children[node]),
            sum(not children[other] for other in subtree),
            sum(map(count_saved_tokens, subtree)),
            sha256(ending_ids.encode()).hexdigest(),
        )

    return sort_rows(map(build_node_row, node_conv_ids))


def collect_trie_nodes(*args, **kwargs) -> list[tuple]:
    return collect_sorted_rows(
        with_ending_digests(build_trie(*args, **kwargs)).drop("n_words")
    )


@pytest.mark.parametrize(
    "sharding", [ShardingConfig(), ShardingConfig(fan_in=4, queue_capacity=3)]
)
def test_nodes_match_brute_force_with_shared_prompt_and_duplicates(spark, sharding):
    rng = random.Random(13)
    messages = [
        (role, text)
        for role in ("user", "bot")
        for text in ("", "yes", "no\x0bthanks a\xa0b")
    ]
    prompt = (("system", "be kind"),) * 9
    chats = {
        conv_id: prompt[: 9 * (i % 2)]
        + tuple(rng.choices(messages, k=rng.randint(0, 5)))
        for i, conv_id in enumerate(rng.sample(range(-50_000, 50_000), 400))
    }
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(rows)
    conv_ids_df = make_df(spark, [(conv_id,) for conv_id in chats], conv_id=pa.int64())
    assert collect_trie_nodes(
        make_turns_df(spark, rows), conv_ids_df, sharding
    ) == brute_force_trie(chats)


def test_traverses_very_long_conversation_without_recursion(spark):
    turns_df = spark.range(40_000).selectExpr(
        "id % 2 AS conv_id",
        "id DIV 2 AS turn",
        "'user' AS role",
        "IF(id < 39998, 'a b', string(id)) AS text",
    )
    root_df = build_trie(turns_df).nodes.filter("depth = 0")
    assert collect_sorted_rows(
        root_df, "n_convs", "n_children", "n_leaves", "saved_tokens"
    ) == [(2, 1, 2, 39_998)]


def test_handles_edge_case_rows(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    rows = [
        (None, 0, "a", "nobody's"),
        (min_id, 0, "a", LONG_TEXT),
        (min_id, None, None, None),
        (max_id, -5, "", ""),
        (max_id, 7, "a", LONG_TEXT),
        (max_id, 7, "a", LONG_TEXT),
        (1, 0, "ab", "c"),
        (2, 0, "a", "bc"),
    ]
    shared_prefix = (("", ""), ("a", LONG_TEXT))
    assert collect_trie_nodes(
        with_conflicting_columns(make_turns_df(spark, rows))
    ) == brute_force_trie(
        {
            min_id: shared_prefix,
            max_id: shared_prefix + shared_prefix[1:],
            1: (("ab", "c"),),
            2: (("a", "bc"),),
        }
    )


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [(1, 0, "a", "x"), (1, 0, "a", "y"), (2, 5, "a", "y"), (2, 5, "a", "x")]
    trie = build_trie(make_turns_df(spark, rows))
    assert collect_sorted_rows(trie.nodes, "depth", "n_convs") == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]
    assert collect_sorted_rows(trie.endings) == [(1, 1, 2), (2, 1, 2)]


def test_handles_empty_input(spark):
    assert collect_trie_nodes(make_turns_df(spark, [])) == []


def test_queue_pops_in_sorted_order_after_spilling_to_disk(tmp_path):
    rng, queue, pending = random.Random(2), SpillingQueue(tmp_path.as_uri(), 1_500), []
    for bound in range(0, 110, 10):
        for _ in range(2_000):
            pending.append((rng.randint(bound - 10, 99), rng.randint(-3, 3)))
            queue.push(pending[-1])
        assert list(queue.pop_below((bound,))) == sorted(
            entry for entry in pending if entry < (bound,)
        )
        pending = [entry for entry in pending if entry >= (bound,)]
    assert len(list(tmp_path.iterdir())) == queue.spills > 5
