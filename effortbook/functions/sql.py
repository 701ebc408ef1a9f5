"""General-purpose Spark SQL expression builders.

Query plans use the DataFrame API, with expressions written as Spark SQL strings. A string reaches
the JVM in one call, whereas a tree of Column objects needs several calls per node.
"""

from collections.abc import Callable, Iterable, Mapping
from inspect import signature
from itertools import count

from pyspark.sql import Column
from pyspark.sql.functions import expr

_lambda_variable_counter = count()


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for use in `select` and `agg`.

    In a `select`, an expression may reference an earlier alias unless an input column shadows it.
    """
    return [expr(f"{sql} AS {identifier(name)}") for name, sql in expressions.items()]


def identifier(name: str) -> str:
    """Quote a column name so that it may contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Build a SQL string literal, escaped to prevent Spark's ${variable} substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether `value` equals one of the given strings."""
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def null_to_false(condition: str) -> str:
    """Coalesce a nullable condition to false."""
    return f"coalesce({condition}, false)"


def translate(
    value: str, mapping: Mapping[str, str | int], otherwise: object = "NULL"
) -> str:
    """Look up `value` in `mapping`, falling back to the expression `otherwise`."""
    entries = ", ".join(
        f"{literal(old)}, {literal(new) if isinstance(new, str) else new}"
        for old, new in mapping.items()
    )
    return f"coalesce(map({entries})[{value}], {otherwise})"


def case_when(cases: Mapping[str, object], otherwise: object = "NULL") -> str:
    """Build a CASE expression from an ordered mapping of conditions to results."""
    branches = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in cases.items()
    )
    return f"CASE {branches} ELSE {otherwise} END"


def struct_of(**fields: str) -> str:
    """Build a struct with one field per keyword argument."""
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def array_of(items: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(items)})"


def each(array: str, func: Callable[..., str]) -> str:
    """Transform each element with `func`, also passing the index if it takes two arguments."""
    return f"transform({array}, {_build_lambda(func)})"


def filter_array(array: str, predicate: Callable[..., str]) -> str:
    """Filter elements by `predicate`, also passing the index if it takes two arguments."""
    return f"filter({array}, {_build_lambda(predicate)})"


def let(value: str, body: Callable[[str], str]) -> str:
    """Bind `value` in `body` so that it is evaluated once, however often it is referenced."""
    if value.replace(".", "_").isidentifier():
        return body(value)
    return f"{each(f'array({value})', body)}[0]"


def with_pushdown_barrier(value: str) -> str:
    """Wrap an expensive `select` expression so Spark does not inline it into downstream filters."""
    return f"explode(array({value}))"


def deduplicate_keep_last(entries: str, key: str) -> str:
    """Deduplicate an array of structs by the field `key`, keeping last occurrences in order."""

    def drop_duplicates(items: str, keys: str) -> str:
        last_occurrences = filter_array(
            items,
            lambda item, index: f"{index} + array_position(reverse({keys}), {item}.{key}) = size({keys})",
        )
        return f"IF(size(array_distinct({keys})) = size({keys}), {items}, {last_occurrences})"

    return let(entries, lambda items: drop_duplicates(items, f"{items}.{key}"))


def _build_lambda(body: Callable[..., str]) -> str:
    variables = [
        f"_v{next(_lambda_variable_counter)}" for _ in signature(body).parameters
    ]
    param_list = variables[0] if len(variables) == 1 else f"({', '.join(variables)})"
    return f"{param_list} -> {body(*variables)}"
