"""Tests for parsing JSON with the VARIANT type. The malformed documents are synthetic."""

import json
from random import Random

import pyarrow as pa

from effortbook.functions import json_values
from effortbook.functions.json_values import (
    DOCUMENT,
    MEMBER,
    SOURCE_KEYS_EXPR,
    with_parsed_document,
    explode_members,
    extract_text_columns,
)
from effortbook.functions.sql import struct_of
from effortbook.staging.custom_fields import (
    explode_custom_fields,
    with_sprints,
    with_story_points,
)
from effortbook.staging.rich_text import extract_node_texts
from tests.comparison import collect_sorted_rows


def make_issues_df(spark, documents: list):
    columns = {
        "issue_id": range(len(documents)),
        "custom_fields": pa.array(documents, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


def read(spark, expression: str, documents: list) -> list:
    df = extract_text_columns(
        with_parsed_document(make_issues_df(spark, documents), "custom_fields"),
        result=expression,
    )
    return df.toArrow().sort_by("issue_id")["result"].to_pylist()


def random_json(rng: Random, depth: int) -> str:
    """Generate a random JSON value with deliberately non-canonical formatting."""
    scalars = [
        "1.50",
        "-0",
        "1E+3",
        "12345678.0",
        "true",
        "null",
        '""',
        r'"ç\/"',
        r'"]}\\\",:"',
    ]
    if depth == 0 or rng.random() < 0.15:
        return rng.choice(scalars)
    parts = [
        random_json(rng, depth - 1),
        *rng.choices(scalars + ["[ ]", "{}"], k=rng.randint(0, 2)),
    ]
    rng.shuffle(parts)
    whitespace = rng.choice(["", " ", "\n\t"])
    if rng.random() < 0.5:
        return f"[{whitespace}{f'{whitespace},'.join(parts)}]"
    return (
        "{"
        + ",".join(f'"k"{whitespace}:{whitespace}{part}' for part in parts)
        + whitespace
        + "}"
    )


def test_nested_values_preserve_source_text_at_any_depth(spark):
    rng = Random(7)
    value_lists = [
        [random_json(rng, depth) for _ in range(depth % 4)]
        for depth in [*range(40)] * 4
    ]
    arrays = [f" [ {' , '.join(parts)}\r\n] " for parts in value_lists]
    objects = [
        "{" + ",".join(f' "n\\u00e7{i}" : {part}' for i, part in enumerate(parts)) + "}"
        for parts in value_lists
    ]
    members_expr = DOCUMENT.members(
        SOURCE_KEYS_EXPR, lambda value, key: struct_of(key=key, value=value.source)
    )

    assert (
        read(spark, DOCUMENT.each(lambda element: element.source), arrays)
        == value_lists
    )
    assert read(spark, members_expr, objects) == [
        [{"key": f"nç{i}", "value": part} for i, part in enumerate(parts)]
        for parts in value_lists
    ]


def test_numbers_preserve_original_formatting(spark):
    numbers = [
        f"{sign}{integer_part}{fraction}{exponent}"
        for sign in ("", "-")
        for integer_part in ("0", "7", "100", "9" * 18, "9" * 19, "1" + "0" * 40)
        for fraction in (
            "",
            ".0",
            ".00",
            ".5",
            ".50",
            ".05",
            ".000000001",
            "." + "3" * 40,
        )
        for exponent in ("", "e2", "E-07", "e+999")
    ]
    assert (
        read(spark, DOCUMENT["n"].text, [f'{{"n":{number}}}' for number in numbers])
        == numbers
    )
    assert read(spark, DOCUMENT.text, numbers) == numbers


def test_explode_custom_fields_handles_mixed_value_types(spark):
    nested_json = "[ " * 13 + '{"b": 1.0, "a": 2}' + " ]" * 13
    cases = {
        '"price": 1.50': ("price", False, "1.50"),
        '"text": "{}"': ("text", False, "{}"),
        '"object": { }': ("object", False, "{ }"),
        '"quoted": "{\\"name\\": \\"x\\"}"': ("quoted", False, '{"name": "x"}'),
        '"twice": 1, "twice": {"name": "old", "name": "new"}': ("twice", False, "new"),
        f'"deep": {nested_json}': ("deep", False, nested_json),
        '"none": [ ]': ("none", True, None),
        '"a.\'\\"b": "\\uffff~#0\\uffff"': ("a.'\"b", False, "￿~#0￿"),
        '"customfield_10020": [{"name":1e1},{"name":"B"}]': (
            "customfield_10020",
            False,
            "1e1, B",
        ),
    }
    df = explode_custom_fields(make_issues_df(spark, ["{" + ", ".join(cases) + "}"]))
    assert collect_sorted_rows(
        df, "field_id", "is_null_value", "field_value"
    ) == sorted(cases.values())


def test_python_fallback_runs_only_when_selected_value_is_non_canonical(
    spark, monkeypatch
):
    def fake_fill_in(documents: pa.Array, drafts: pa.Array) -> pa.Array:
        markers = [text and '{"result": "decoder"}' for text in documents.to_pylist()]
        return pa.array(markers, pa.string())

    monkeypatch.setattr(json_values, "fill_in", fake_fill_in)
    documents = [
        '{"a": "x", "b": 1.50}',
        '{"a": 5.0, "b": {}}',
        '{"a": 1.50}',
        '{"a": {}}',
    ]
    assert read(spark, DOCUMENT["a"].text, documents) == [
        "x",
        "5.0",
        "decoder",
        "decoder",
    ]


def test_rejects_malformed_json(spark):
    malformed = [
        None,
        "",
        " ",
        "plain",
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1},1]',
        '{"a":1}}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\t"}',
        r'{"a":"\x"}',
        '{"a":[1}',
    ]
    assert read(spark, DOCUMENT.exists, malformed) == [False] * len(malformed)


def test_duplicate_key_keeps_last_value(spark):
    parsed_df = with_parsed_document(
        make_issues_df(spark, ['{"a":1,"b":2,"a":null}']), "custom_fields"
    )
    members_df = extract_text_columns(
        explode_members(parsed_df), text=MEMBER.text, source=MEMBER.source
    )
    assert collect_sorted_rows(members_df, "key", "text", "source") == [
        ("a", None, "null"),
        ("b", "2", "2"),
    ]


def test_large_document_is_not_truncated(spark):
    text = 'quote " and \\ and 😀 ' * 100_000
    document = json.dumps(
        {"filler": [[number] for number in range(50_000)], "text": text}
    )
    assert read(spark, DOCUMENT["text"].text, [document]) == [text]


def test_long_array_with_deeply_nested_element_is_split_in_linear_time(spark):
    nested_json = "[" * 40 + '"]" , -1.50' + "]" * 40
    [elements] = read(
        spark,
        DOCUMENT.each(lambda element: element.text),
        [f"[{'{}, 2,' * 20_000}{nested_json} ]"],
    )
    assert elements == ["{}", "2"] * 20_000 + [nested_json]


def test_each_leaf_flattens_nested_arrays(spark):
    leaves_expr = DOCUMENT.each_leaf(lambda leaf: leaf.source)
    assert read(
        spark,
        leaves_expr,
        ['[1, [[], "a,b", [{"k": [2]}]]]', "[" * 13 + "0" + "]" * 13],
    ) == [["1", '"a,b"', '{"k": [2]}'], ["0"]]


def test_extract_node_texts_handles_irregular_rich_text(spark):
    cases = {
        '{"content":[{"content":[{"text":"a"},{"type":"break"}]},{}]}': [
            ["a", None],
            None,
        ],
        '{"content":["loose",{"content":[7,{"text":"b"}]}]}': [None, [None, "b"]],
        '{"content":[{"content":[{"text":1.50},{"text":{ "k": 1 }}]}]}': [
            ["1.50", '{ "k": 1 }']
        ],
        '{"content":[{"content":[{"text":"old","text":"new"}]}]}': [["new"]],
        '{"content":[{"content":[{"text":"cut"}]}': None,
    }
    assert read(spark, extract_node_texts(DOCUMENT), list(cases)) == list(
        cases.values()
    )


def test_story_points_must_be_plain_decimals(spark):
    cases = {
        "3": 3,
        '"0.25"': 0.25,
        "12345678.0": 12345678,
        "0.0001": 0.0001,
        "1.50": 1.5,
    }
    cases |= dict.fromkeys(
        ["1e1", "-1", "-0", '"3."', '"3\\n"', '" 3"', "true", "[3]", "null"]
    )
    df = make_issues_df(spark, [f'{{"customfield_10037": {value}}}' for value in cases])
    assert collect_sorted_rows(with_story_points(df), "issue_id", "points") == [
        *enumerate(cases.values())
    ]


def test_sprint_ids_must_be_plain_integers(spark):
    entries = ",".join(
        f'{{"id":{raw_id}}}' for raw_id in ["-0", "-1", '"2"', "3.0", "4", "9" * 19]
    )
    df = with_sprints(
        make_issues_df(spark, [f'{{"customfield_10020":[{entries},null]}}'])
    )
    assert collect_sorted_rows(df, "sprints.id") == [([4],)]
