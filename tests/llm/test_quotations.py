"""Tests for linking replies to their parents by quoted text. All messages are synthetic."""

from os.path import commonprefix
from random import Random

import pyarrow as pa

from effortbook.llm.quotations import format_conversations, link_replies
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import LONG_TEXT, make_df, with_conflicting_columns

THREAD_POSITION_COLUMNS = (
    "message_id",
    "parent_id",
    "thread_id",
    "conversation_id",
    "turn",
    "text",
)

THREAD = [
    (50, 1, "ann", "How do I bake\na rye loaf?\n\nThanks"),
    (
        40,
        2,
        "bob",
        "On Monday Ann wrote:\r\n> HOW do I\r\n> bake a rye loaf\r\n\r\nUse a starter.",
    ),
    (30, 3, "ann", "Which one?\n\n> Use a starter.\n>\n> > How do I bake a rye loaf?"),
    (20, 4, "cy", "Hello\n> a rye loaf?\nBuy one."),
    (10, 5, "di", "> This message was lost.\n>> Which one?\nAny will do."),
    (60, 6, "ed", "> Nobody said this.\nThanks"),
]


def make_messages_df(spark, rows):
    columns = {"message_id": pa.int64(), "sent_at": pa.int64()}
    return make_df(spark, rows, **columns, role=pa.string(), text=pa.string())


def test_links_replies_by_rewrapped_partial_and_nested_quotations(spark):
    assert collect_sorted_rows(
        link_replies(make_messages_df(spark, THREAD)), *THREAD_POSITION_COLUMNS
    ) == [
        (10, 30, 50, 50, 3, "Any will do."),
        (20, 50, 50, 20, 1, "Hello\n\nBuy one."),
        (30, 40, 50, 50, 2, "Which one?"),
        (40, 50, 50, 50, 1, "Use a starter."),
        (50, None, 50, 50, 0, "How do I bake\na rye loaf?\n\nThanks"),
        (60, None, 60, 60, 0, "Thanks"),
    ]


def test_splits_long_conversation_into_chunks(spark):
    rows = [(-n, n, "me", f"> line {n - 1}\nline {n}") for n in range(70)]
    chunks_df = format_conversations(make_messages_df(spark, rows), template="%s: %s;")
    turns = [f"me: line {n};" for n in range(70)]
    assert collect_sorted_rows(chunks_df) == [
        (0, 0, 0, list(range(0, -64, -1)), "".join(turns[:64]), None, None),
        (0, 0, 64, list(range(-64, -70, -1)), "".join(turns[64:]), -63, turns[63]),
    ]


def test_matches_quotations_only_within_scope(spark):
    rows = [(1, 1, "a", "Hi"), (2, 2, "b", "Hi"), (3, 3, "b", "> Hi\nHo")]
    linked_df = link_replies(make_messages_df(spark, rows), scope="role")
    assert collect_sorted_rows(linked_df, "message_id", "parent_id") == [
        (1, None),
        (2, None),
        (3, 2),
    ]


def get_parent_ids(spark, texts: dict[int, str]) -> dict[int, int]:
    linked_df = link_replies(
        make_messages_df(spark, [(n, n, "a", text) for n, text in texts.items()])
    )
    return dict(
        collect_sorted_rows(linked_df.filter("turn > 0"), "message_id", "parent_id")
    )


def test_nested_quotations_disambiguate_parents_with_identical_text(spark):
    # Synthetic conversations with identical answers.
    texts = {
        1: "Is it rye?",
        2: "Is it wheat?",
        3: "> Is it rye?\nYes.\nOf course.",
        4: "> Is it wheat?\nYes.\nOf course.",
        5: "Sure?\n> Yes. Of course.\n>> Is it rye?",
        6: "Sure?\n> Yes. Of course.\n>> Is it\n>> wheat?",
        7: "Quite.\n> Sure?\n>> Yes. Of course.\n>>> Is it wheat?",
        8: "Why?\n> Of course.\n>> Is it wheat?",
        9: "To which of them?\n> Yes. Of course.",
    }
    assert get_parent_ids(spark, texts) == {3: 1, 4: 2, 5: 3, 6: 4, 7: 6, 8: 4, 9: 3}


def test_shared_signature_does_not_link_to_wrong_parent(spark):
    # Synthetic emails whose signature is longer than the body.
    signature = "Sent from the little bakery at the far end of the long street"
    texts = {
        1: f"Rye is in.\n\n{signature}",
        2: f"Oats are out.\n\nSorry.\n\n{signature}",
        3: f"A pity.\n> Oats are out.\n>\n> Sorry.\n>\n> {signature}",
        4: f"Until when?\n> Oats are out.\n>\n> {signature}",
    }
    assert get_parent_ids(spark, texts) == {3: 2, 4: 2}


def test_links_symbol_only_and_empty_turns(spark):
    texts = {
        1: "???",
        2: "> ? ??\nWhat do you need",
        3: "👍\n> What do you need\n>> ???",
        4: "> 👍\n>> What do you need",
        5: "Glad to help\n>\n>> 👍",
    }
    assert get_parent_ids(spark, texts) == {2: 1, 3: 2, 4: 3, 5: 4}


def test_unquoted_text_preserves_whitespace_and_unescapes_quote_markers(spark):
    body = "\n  Try:\n\n\n\\>>> print(1)\nOn it he wrote:\n \\> never run as root\n\\\\> x\n"
    rows = [
        (1, 1, "a", "How?"),
        (2, 2, "b", f"On Monday Ann wrote:\n\n> How?\n\n{body}"),
    ]
    assert collect_sorted_rows(
        link_replies(make_messages_df(spark, rows)), "parent_id", "text"
    )[0] == (
        1,
        "\n  Try:\n\n\n>>> print(1)\nOn it he wrote:\n > never run as root\n\\> x\n",
    )


def test_links_match_brute_force_pairwise_comparison(spark):
    rng, quote_chains = Random(3), []
    for _ in range(150):
        quoted = rng.choice(quote_chains)[: rng.randint(0, 3)] if quote_chains else []
        quote_chains.append(
            [rng.choice(["yes", "no", "why", "so", "!!", "👍", ""]), *quoted]
        )
    messages = {
        message_id: chain
        for message_id, chain in enumerate(quote_chains)
        if rng.random() < 0.8
    }

    def iter_match_ranks(reply_id: int):
        for candidate_id in filter(reply_id.__gt__, messages):
            for level in range(1, len(messages[reply_id])):
                quoted = messages[reply_id][level:]
                depth = (
                    len(commonprefix([[*quoted, "$"], [*messages[candidate_id], "$"]]))
                    - 1
                )
                if depth >= 0 if quoted[0] else level == 1 and depth >= 1:
                    yield -level, depth if level == 1 else min(depth, 1), -candidate_id

    best_ranks = {
        reply_id: max(iter_match_ranks(reply_id), default=None) for reply_id in messages
    }
    texts = {
        message_id: "\n".join(
            ">" * level + text.upper() for level, text in enumerate(chain)
        )
        for message_id, chain in messages.items()
    }
    assert get_parent_ids(spark, texts) == {
        reply_id: -rank[2] for reply_id, rank in best_ranks.items() if rank
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, "nameless"),
        (1, 1, "a", None),
        *[(2, 1, "a", "> nameless\n> later\ntwice")] * 2,
        (3, 1, "a", "> twice\nlater"),
        (4, 1, "a", LONG_TEXT),
        (5, 2, "a", "> " + LONG_TEXT.replace(" ", "\n> ")),
        (5, 2, "a", ">\n \n>>>"),
    ]
    assert collect_sorted_rows(
        link_replies(with_conflicting_columns(make_messages_df(spark, rows))),
        *THREAD_POSITION_COLUMNS,
    ) == [
        (1, None, 1, 1, 0, ""),
        (2, None, None, None, 1, "twice"),
        (3, 2, None, None, 2, "later"),
        (4, None, 4, 4, 0, LONG_TEXT),
        (5, 4, 4, 4, 1, ""),
        (5, None, 5, 5, 0, ""),
        (None, None, None, None, 0, "nameless"),
    ]


def test_handles_empty_input(spark):
    assert format_conversations(make_messages_df(spark, [])).count() == 0
