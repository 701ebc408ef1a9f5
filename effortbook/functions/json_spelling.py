"""Recover the original source text of JSON values using Python's standard decoder.

A path has one segment per nesting level: "/" plus a hex-encoded key, or "#" plus an array index.
A placeholder is a delimited path, prefixed with "=" for a value's raw JSON or "~" for its text.
"""

import json
import re
from functools import cache

import pyarrow as pa

from effortbook.functions.portable import register_pickle_by_value

register_pickle_by_value(__name__)

# U+FFFF is a Unicode noncharacter, reserved for internal use.
PLACEHOLDER_DELIMITER = "\uffff"

_PLACEHOLDER_PATTERN = re.compile(
    f"{PLACEHOLDER_DELIMITER}([=~])([/#0-9A-F]*){PLACEHOLDER_DELIMITER}"
)
_PATH_SEGMENT_PATTERN = re.compile("[/#][0-9A-F]*")
_SEPARATOR_PATTERN = re.compile(r"[ \t\r\n,:]*")


def split_json_container(container: str) -> list[str]:
    """Split a well-formed JSON array into raw elements, or an object into raw keys and values."""
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    raw_items = []
    start = _SEPARATOR_PATTERN.match(container, 1).end()
    while start < len(container) - 1:
        end = decoder.raw_decode(container, start)[1]
        raw_items.append(container[start:end])
        start = _SEPARATOR_PATTERN.match(container, end).end()
    return raw_items


def fill_in(documents: pa.Array, drafts: pa.Array) -> pa.Array:
    """Resolve the placeholders in each JSON template in `drafts` from the corresponding document."""
    pairs = zip(documents.to_pylist(), drafts.to_pylist())
    return pa.array(
        [
            template and _fill_placeholders(document, template)
            for document, template in pairs
        ],
        pa.string(),
    )


def _fill_placeholders(document: str, template: str) -> str:
    root = document.strip(" \t\r\n")
    get_children = cache(_parse_children)

    def resolve_placeholder(placeholder: re.Match) -> str:
        prefix, path = placeholder.groups()
        value = root
        for segment in _PATH_SEGMENT_PATTERN.findall(path):
            value = get_children(value)[segment]
        is_text = prefix == "~" and value.startswith('"')
        return (value if is_text else json.dumps(value))[1:-1]

    return _PLACEHOLDER_PATTERN.sub(resolve_placeholder, template)


def _parse_children(container: str) -> dict[str, str]:
    raw_items = split_json_container(container)
    if container.startswith("["):
        return {f"#{index}": element for index, element in enumerate(raw_items)}
    hex_keys = (
        json.loads(key).encode(errors="replace").hex().upper() for key in raw_items[::2]
    )
    return {f"/{key}": value for key, value in zip(hex_keys, raw_items[1::2])}
