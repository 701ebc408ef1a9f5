"""Conversation threading for messages that quote each other, such as email and forum posts.

There is no reply metadata, so parents are inferred from passages quoted with ">" markers. Texts
and passages are normalised and hashed, both alone and together with what their author quoted,
which disambiguates identical text from different authors. Linking shuffles only hashes, and each
join key is aggregated to one row before the join, even if a million messages share it. Quoted text
is never shuffled, and a message's unquoted body is joined to its thread position once. Only
DataFrame and SQL functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from effortbook.functions.sql import (
    each,
    filter_array,
    let,
    literal,
    aliased_columns,
    struct_of,
)
from effortbook.llm.columns import CLEAN_TEXT_EXPR
from effortbook.operators.frames import union_by_name
from effortbook.operators.joins import attach, lookup, semi_join
from effortbook.storage.scratch import Scratch, iterate_while, materialize

CHAT_TEMPLATE = "<|%s|>\n%s<|end|>\n"

_QUOTE_PREFIX_PATTERN = literal(r"^[ \t]*>[> \t]*")
# Matches a line such as "On Monday, Ann wrote:" immediately before a more deeply nested quote.
_ATTRIBUTION_PATTERN = literal(
    r"(?md)^((?:[ \t]*>)*+)[ \t]*On .*\bwrote:[ \t]*(?=\n(?:\1[ \t]*\n)*+\1[ \t]*>)"
)
# Matches a block of quoted lines, plus up to one blank line on either side.
_QUOTATION_PATTERN = literal(r"(?md)(?:\n\n?|^)[ \t]*>.*+(?:\n[ \t\n]*+>.*+)*+\n?\n?")
# A literal ">" at the start of an unquoted line is escaped with a backslash, as in Markdown.
_ESCAPED_QUOTE_PATTERN = literal(r"(?md)^([ \t]*)\\(\\*>)")
_NON_WORD_PATTERN = literal(r"[^\p{L}\p{N}]+")
_SPACING_PATTERN = literal(r"[\s\\]+")


def link_replies(messages: DataFrame, scope: str | None = None) -> DataFrame:
    """Link each message to its parent and thread, and strip its quoted text.

    The input columns are `message_id`, `sent_at`, `role` and `text`. The output adds `parent_id`,
    `thread_id` (the root message), `turn` (the reply depth from the root) and `conversation_id`. A
    message's first reply continues its conversation; each later reply starts a new conversation
    identified by that reply's id.

    A quote matches a message's unquoted body, or a paragraph or line of it, ignoring case,
    punctuation and line wrapping. Text without letters or digits matches on its symbols, and an
    empty body matches on the text it quoted. The parent is the earlier message matched at the
    shallowest quote level, so a reply to a missing message attaches to the previous ancestor. Ties
    are broken by the deepest match between the candidate's quotes and the nested quotes, then a
    full-text match, the rarest passages, the most characters in those passages, and the latest
    message. The earliest author is chosen only if the best match still has several. If `scope`
    names a column, such as a mailing list, only messages with the same value are linked.

    The body is preserved at any length, except that line endings are normalised to LF, an escaped
    ">" is unescaped, and an inline quote is replaced with a blank line.

    Messages are ordered by `sent_at` and `message_id`, nulls first. Identical rows are
    deduplicated, while rows that differ are separate messages even if they share an id. Null text
    is treated as empty, and a message with no matching quote starts a new thread. Empty input
    returns no rows, and other columns are ignored.
    """
    bodies_df, positions_df = _build_threads(messages, scope)
    return bodies_df.join(positions_df, "node").selectExpr(
        "node.message_id",
        "node.sent_at",
        "role",
        "text",
        "parent.message_id AS parent_id",
        "root.message_id AS thread_id",
        "turn",
        "head.message_id AS conversation_id",
    )


def format_conversations(
    messages: DataFrame,
    scope: str | None = None,
    turns_per_part: int = 64,
    template: str = CHAT_TEMPLATE,
) -> DataFrame:
    """Format the conversations from `link_replies` as chat text, in reply order, without quotes.

    Each row has `conversation_id`, `thread_id`, `first_turn`, `message_ids` and `chat`, which
    applies `template` to each role ("unknown" if null) and text. Long conversations are split
    into rows of at most `turns_per_part` messages, with no messages dropped. For a row that does
    not start its thread, `parent_id` and `context` hold the message it replies to.
    """
    bodies_df, positions_df = _build_threads(messages, scope)
    bodies_df = bodies_df.select(
        "node",
        *aliased_columns(
            said=f"format_string({literal(template)}, coalesce(role, 'unknown'), text)"
        ),
    )
    part_keys = ["head", "root", "part"]
    positions_df = positions_df.selectExpr("*", f"turn DIV {turns_per_part} AS part")
    part_starts_df = positions_df.filter(
        f"turn > 0 AND (node = head OR turn % {turns_per_part} = 0)"
    )
    parent_bodies_df = attach(
        bodies_df,
        part_starts_df.select("parent").distinct(),
        {"node": "parent"},
        how="left_semi",
    )
    contexts_df = lookup(
        part_starts_df,
        parent_bodies_df,
        {"parent": "node"},
        ["said AS context"],
        "inner",
    )
    turn_struct = struct_of(
        turn="turn", message_id="node.message_id", parent="parent", said="said"
    )
    return (
        union_by_name(
            [
                bodies_df.join(positions_df, "node"),
                contexts_df.select(*part_keys, "context"),
            ]
        )
        .groupBy(*part_keys)
        .agg(
            *aliased_columns(
                turns=f"sort_array(collect_list({turn_struct}) FILTER (WHERE context IS NULL))",
                context="max(context)",
            )
        )
        .selectExpr(
            "head.message_id AS conversation_id",
            "root.message_id AS thread_id",
            "turns[0].turn AS first_turn",
            "turns.message_id AS message_ids",
            "array_join(turns.said, '') AS chat",
            "turns[0].parent.message_id AS parent_id",
            "context",
        )
    )


def _parse_messages(messages: DataFrame, scope: str | None) -> DataFrame:
    """Parse each message into `node`, `role`, `scope`, unquoted `text`, `lines` and `layers`.

    Each line has its quote `level` and its text without quote markers. Each layer has the `hash`
    and `size` of all text at one level, shallowest first. Level 0 is included even if it is empty.
    """

    def parse_line(text: str) -> str:
        return let(
            f"regexp_extract({text}, {_QUOTE_PREFIX_PATTERN}, 0)",
            lambda prefix: struct_of(
                level=f"length({prefix}) - length(replace({prefix}, '>'))",
                text=f"substr({text}, length({prefix}) + 1)",
            ),
        )

    def hash_layer(level: str) -> str:
        level_lines = filter_array("lines", lambda line: f"{line}.level = {level}")
        return _hash_text(level, f"array_join({level_lines}.text, ' ')")

    unquoted_segments = f"array_remove(split(mail, {_QUOTATION_PATTERN}), '')"
    return (
        messages.selectExpr(
            "message_id",
            "sent_at",
            "role",
            f"{CLEAN_TEXT_EXPR} AS text",
            f"{scope or 0} AS scope",
        )
        .select(
            "role",
            "scope",
            *aliased_columns(
                node=struct_of(
                    sent_at="sent_at",
                    message_id="message_id",
                    rest="xxhash64(role, text, scope)",
                ),
                mail=rf"regexp_replace(regexp_replace(text, '\r\n?', '\n'), {_ATTRIBUTION_PATTERN}, '$1>')",
            ),
        )
        .withColumn("lines", expr(each(r"split(mail, '\n')", parse_line)))
        .select(
            "node",
            "role",
            "scope",
            "lines",
            *aliased_columns(
                text=rf"regexp_replace(array_join({unquoted_segments}, '\n\n'), {_ESCAPED_QUOTE_PATTERN}, '$1$2')",
                layers=each(
                    "sort_array(array_union(array(0), lines.level))", hash_layer
                ),
            ),
        )
    )


def _hash_text(level: str, text: str) -> str:
    """Build a SQL struct with the `level`, `hash` and `size` of the normalised text.

    Normalisation keeps only letters and digits, falling back to symbols if there are none.
    """

    def normalise(raw_text: str) -> str:
        return let(
            f"regexp_replace(lower({raw_text}), {_NON_WORD_PATTERN}, '')",
            lambda alnum: f"IF({alnum} = '', regexp_replace({raw_text}, {_SPACING_PATTERN}, ''), {alnum})",
        )

    return let(
        let(text, normalise),
        lambda normalised: struct_of(
            level=level,
            hash=f"xxhash64(scope, {normalised})",
            size=f"length({normalised})",
        ),
    )


def _build_threads(
    messages: DataFrame, scope: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the message bodies (`node`, `role`, unquoted `text`) and their thread positions."""
    parsed_df = _parse_messages(messages, scope)
    materialized_df = materialize(parsed_df.select("node", "role", "text", "layers"))
    with Scratch(messages.sparkSession) as scratch:
        nodes_df = scratch.materialize(
            materialized_df.select("node", "layers").distinct()
        )
        parents_df = scratch.materialize(_resolve_parents(nodes_df, parsed_df, scratch))
        positions_df = _compute_thread_positions(
            nodes_df.select("node"), parents_df, scratch
        )
    return materialized_df.drop("layers").dropDuplicates(["node"]), positions_df


def _resolve_parents(
    nodes_df: DataFrame, parsed_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find the `parent` of each `node` that has one. Parents are earlier, so there are no cycles."""
    matches_df = scratch.materialize(
        _find_parent_candidates(_build_text_keys(nodes_df)).withColumn(
            "whole", lit(True)
        )
    )
    # Skip passage lookup for replies with a full-text match at level 1 and depth 1, since no
    # passage match can outrank it.
    unresolved_df, metrics = scratch.materialize_observing(
        nodes_df.filter("exists(layers, layer -> layer.level > 0 AND layer.size > 0)")
        .select("node")
        .join(matches_df.filter("level = 1 AND depth = 1"), "node", "left_anti"),
        count="count(*)",
    )
    if metrics["count"]:
        keys_df = scratch.materialize(_build_passage_keys(parsed_df))
        quotes_df = scratch.materialize(
            keys_df.filter("level > 0").join(unresolved_df, "node", "left_semi")
        )
        originals_df = semi_join(
            keys_df.filter("level = 0"), quotes_df.select("key").distinct(), "key"
        )
        passage_matches_df = _find_parent_candidates(
            union_by_name([quotes_df, originals_df]).distinct()
        )
        matches_df = matches_df.unionByName(
            passage_matches_df.withColumn("whole", lit(False))
        )
    return matches_df.groupBy("node").agg(
        *aliased_columns(
            parent="max(struct(-level, depth, whole, -uses, quoted, parent)).parent"
        )
    )


def _build_text_keys(nodes_df: DataFrame) -> DataFrame:
    """Build a join `key` from the full text of each `level` and the `depth` levels nested in it.

    The end of the nesting counts as one extra level. Deeper levels matter only when a message is
    missing, so they include at most one nested level to keep the number of keys linear.
    """
    max_depth = "IF(layer.level <= 1, size(layers) - at, 1)"
    return (
        nodes_df.selectExpr("node", "layers", "posexplode(layers) AS (at, layer)")
        .withColumn("depth", expr(f"explode(sequence(0, {max_depth}))"))
        .filter("layer.size > 0 OR layer.level <= 1 AND depth > 0")
        .withColumn(
            "key", expr("xxhash64(slice(layers.hash, at + 1, depth + 1), depth)")
        )
        .select("node", "layer.level", "layer.size", "depth", "key")
    )


def _build_passage_keys(parsed_df: DataFrame) -> DataFrame:
    """Build a join `key` per paragraph and line: alone at `depth` 0, with the nested level at 1."""
    line_levels = each(
        "lines", lambda line: rf"IF({line}.text RLIKE '\\S', {line}.level, -1)"
    )
    indices = "sequence(0, size(lines))"
    boundaries = filter_array(
        indices, lambda index: f"NOT get(runs, {index}) <=> get(runs, {index} - 1)"
    )

    def hash_passages(start: str, index: str) -> str:
        texts = let(
            f"slice(lines, {start} + 1, cuts[{index} + 1] - {start}).text",
            lambda lines: f"array_distinct(array_append({lines}, array_join({lines}, ' ')))",
        )
        return each(texts, lambda text: _hash_text(f"runs[{start}]", text))

    nested_layers = filter_array("layers", lambda layer: f"{layer}.level > level")
    return (
        parsed_df.withColumn("runs", expr(line_levels))
        .withColumn("cuts", expr(boundaries))
        .selectExpr(
            "*",
            f"inline(flatten({each('slice(cuts, 1, size(cuts) - 1)', hash_passages)}))",
        )
        .filter("size > 0")
        .withColumn("nested", expr(f"get({nested_layers}, 0).hash"))
        .withColumn("depth", expr("explode(sequence(0, int(nested IS NOT NULL)))"))
        .withColumn("key", expr("IF(depth = 0, hash, xxhash64(hash, nested))"))
        .select("node", "level", "size", "depth", "key")
    )


def _find_parent_candidates(keys_df: DataFrame) -> DataFrame:
    """Sum the characters each `node` `quoted` from an earlier `parent`, by `level`, `depth`, `uses`.

    `uses` is 1 for a key with a single author, and otherwise the key's unquoted occurrence count.
    """
    originals_df = (
        keys_df.filter("level = 0")
        .groupBy("key", "size")
        .agg(
            *aliased_columns(
                parent="min(node)", uses="IF(min(node) = max(node), 1, count(*))"
            )
        )
    )
    quotes_df = keys_df.filter("level > 0").select(
        "node", "level", "depth", "key", "size"
    )
    return (
        lookup(quotes_df, originals_df, ["key", "size"], ["parent", "uses"], "inner")
        .filter("parent < node")
        .groupBy("node", "parent", "level", "depth", "uses")
        .agg(*aliased_columns(quoted="sum(size)"))
    )


def _compute_thread_positions(
    nodes_df: DataFrame, parents_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each `node` with its `parent`, `root`, `turn` and conversation `head`.

    Pointer jumping doubles the distance covered per iteration, so `n` turns take log `n` iterations.
    """
    first_replies_df = parents_df.groupBy("parent").agg(
        *aliased_columns(first_reply="min(node)")
    )
    replies_df = lookup(
        parents_df, first_replies_df, "parent", ["first_reply"], "inner"
    )
    initial_df = nodes_df.join(replies_df, "node", "left").select(
        "node",
        "parent",
        *aliased_columns(
            reached="parent",
            turn="IF(parent IS NULL, 0L, 1L)",
            root="IF(parent IS NULL, node, NULL)",
            head="IF(node <=> first_reply, NULL, node)",
        ),
    )

    def jump_pointers(state_df: DataFrame, _: int) -> DataFrame:
        ancestor_expr = f"{struct_of(reached='reached', turn='turn', root='root', head='head')} AS theirs"
        joined_df = lookup(
            state_df.filter("root IS NULL"),
            state_df,
            {"reached": "node"},
            [ancestor_expr],
            "inner",
        )
        return state_df.filter("root IS NOT NULL").union(
            joined_df.selectExpr(
                "node",
                "parent",
                "theirs.reached",
                "turn + theirs.turn",
                "theirs.root",
                "coalesce(head, theirs.head)",
            )
        )

    return iterate_while(
        scratch.materialize(initial_df), jump_pointers, "root IS NULL"
    ).drop("reached")
