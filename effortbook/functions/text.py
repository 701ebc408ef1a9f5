"""Expressions on plain text."""

from effortbook.functions.sql import let, literal


def is_empty(text: str) -> str:
    """Whether text is null or has no characters."""
    return f"(coalesce({text}, '') = '')"


def is_blank(text: str) -> str:
    """Whether text is null or holds only spaces."""
    return is_empty(f"trim({text})")


def join_non_null(texts: str, separator: str) -> str:
    """The non-null elements of an array joined in order; null if there are none."""
    return let(
        f"array_compact({texts})",
        lambda kept: f"IF(array_size({kept}) > 0, array_join({kept}, {literal(separator)}), NULL)",
    )


def to_snake_case(name: str) -> str:
    """A name reduced to lower-case letters and digits, with one underscore between words."""
    return f"btrim(regexp_replace(lower(coalesce({name}, '')), '[^a-z0-9]+', '_'), '_')"


def column_name(header: str) -> str:
    """A header as a usable column name, 'col' if nothing of it is left."""
    return let(to_snake_case(header), lambda name: f"IF({name} = '', 'col', {name})")
