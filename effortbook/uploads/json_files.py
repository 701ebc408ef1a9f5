"""Split an uploaded JSON file into records, preserving the raw text of every key and value."""

import json

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from effortbook.functions.json_spelling import split_json_container

_RESULT_SCHEMA = (
    "is_malformed boolean, objects array<array<struct<key string, value string>>>"
)


def split_json_records(content: str) -> Column:
    """Parse the SQL expression `content` into an `is_malformed` flag and key-value `objects`.

    A top-level array yields one entry per element, and any other value a single entry; non-object
    entries are null. Python's decoder finds the end of each value in one pass at any nesting depth.
    """

    # The functions are nested so that executors do not need to import this package.
    def parse_batch(contents: pa.Array) -> pa.Array:
        def reject_constant(constant: str) -> None:
            raise ValueError(constant)

        decoder = json.JSONDecoder(
            parse_int=str, parse_float=str, parse_constant=reject_constant
        )

        def parse_members(value: str) -> list[tuple[str, str]] | None:
            if not value.startswith("{"):
                return None
            tokens = split_json_container(value)
            return list(zip(tokens[::2], tokens[1::2]))

        def parse_document(text: str | None) -> tuple[bool, list | None]:
            document = (text or "").strip(" \t\r\n")
            try:
                decoder.decode(document)
            except (ValueError, RecursionError):
                return True, None
            return False, list(
                map(
                    parse_members,
                    (
                        split_json_container(document)
                        if document[0] == "["
                        else [document]
                    ),
                )
            )

        member_type = pa.struct({"key": pa.string(), "value": pa.string()})
        result_type = pa.struct(
            {"is_malformed": pa.bool_(), "objects": pa.list_(pa.list_(member_type))}
        )
        return pa.array(
            [parse_document(text) for text in contents.to_pylist()], result_type
        )

    return arrow_udf(parse_batch, _RESULT_SCHEMA).asNondeterministic()(
        expr(f"make_valid_utf8({content})")
    )
