"""Read semi-structured JSON using Spark's VARIANT type.

A form field may hold a string in one record and an object or array in the next. A variant keeps
the type, even distinguishing the string "{}" from the object {}, and is read in the JVM. It loses
only the formatting: key order, whitespace, and number notation such as 1.50 versus 1.5. When the
output needs that formatting, the value's text is a placeholder that `extract_text_columns`
resolves with Python's decoder. Documents without placeholders never leave the JVM.

    forms = with_parsed_document(records, "form")
    extract_text_columns(forms, owner=DOCUMENT["Owner"]["Email"].text)
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    from_json,
    inline,
)

from effortbook.functions.json_spelling import PLACEHOLDER_DELIMITER, fill_in
from effortbook.functions.sql import (
    with_pushdown_barrier,
    each,
    let,
    literal,
    aliased_columns,
    struct_of,
)

# Matches numbers that may not round-trip through a variant: exponents, trailing zeros after the
# first decimal place, negative zero, and very long numbers. False positives are possible.
_NON_CANONICAL_NUMBER_PATTERN = literal(
    r"[0-9](?:[eE][+-]?[0-9]++|\.[0-9]+0|[0-9.]{18})(?![0-9\"])|-0"
)

_ANY_OBJECT_SCHEMA = "struct<_ int>"


@dataclass(frozen=True)
class Json:
    """A reference to the value at JSON path `steps` in variant `root`, with placeholder `path`.

    Every property is a SQL expression that evaluates to null or false if the value is missing.
    """

    root: str
    steps: str = "$"
    path: str = "''"

    def __getitem__(self, key: str | int) -> "Json":
        """Return an array element or object member. Duplicate keys resolve to the last value."""
        if isinstance(key, int):
            return Json(self.root, f"{self.steps}[{key}]", f"{self.path} || '#{key}'")
        hex_key = key.encode().hex().upper()
        return Json(self.root, f'{self.steps}["{key}"]', f"{self.path} || '/{hex_key}'")

    def cast(self, data_type: str) -> str:
        """Cast the value to a SQL type, returning null if the cast fails."""
        return f"try_variant_get({self.root}, {literal(self.steps)}, '{data_type}')"

    @property
    def variant(self) -> str:
        """The value as a variant, in which JSON null is distinct from SQL null."""
        return self.root if self.steps == "$" else self.cast("variant")

    @property
    def exists(self) -> str:
        """Whether the value is present, even if it is JSON null."""
        return f"({self.variant} IS NOT NULL)"

    @property
    def kind(self) -> str:
        """The value's type, such as 'STRING', 'BOOLEAN' or 'BIGINT'."""
        return f"schema_of_variant({self.variant})"

    @property
    def is_object(self) -> str:
        """Whether the value is an object."""
        return f"({self.cast(_ANY_OBJECT_SCHEMA)} IS NOT NULL)"

    @property
    def is_array(self) -> str:
        """Whether the value is an array."""
        return f"({self.cast(f'array<{_ANY_OBJECT_SCHEMA}>')} IS NOT NULL)"

    @property
    def source(self) -> str:
        """The value's raw JSON, for use in `extract_text_columns`. The value must exist."""
        return self._placeholder("=")

    @property
    def text(self) -> str:
        """The text for `extract_text_columns`: null for null, decoded if a string, else raw JSON."""

        def render_text(typed_value: str) -> str:
            text = f"{typed_value}.text"
            value_type = f"{typed_value}.kind"
            return f"""
                CASE WHEN {text} IS NULL OR {value_type} = 'BIGINT' AND _usual_numbers
                       OR {value_type} IN ('STRING', 'BOOLEAN') AND NOT contains({text}, '{PLACEHOLDER_DELIMITER}')
                     THEN {text}
                     WHEN startswith({value_type}, 'DECIMAL') AND _usual_numbers
                     THEN {text} || IF(contains({text}, '.'), '', '.0')
                     ELSE {self._placeholder("~")} END"""

        return let(struct_of(text=self.cast("string"), kind=self.kind), render_text)

    def each(self, func: Callable[["Json"], str]) -> str:
        """Apply `func` to each array element, returning null if the value is not an array."""
        return each(
            self.cast("array<variant>"),
            lambda element, index: func(
                Json(element, path=f"{self.path} || '#' || {index}")
            ),
        )

    def each_leaf(self, func: Callable[["Json"], str]) -> str:
        """Like `each`, but recursively flatten nested arrays first."""

        def to_struct(value: Json) -> str:
            return struct_of(variant=value.variant, path=value.path)

        def from_struct(item: str) -> Json:
            return Json(f"{item}.variant", path=f"{item}.path")

        has_nested_arrays = (
            f"exists(_so_far.items, _item -> {from_struct('_item').is_array})"
        )
        expanded_items = each(
            "_so_far.items",
            lambda item: f"coalesce({from_struct(item).each(to_struct)}, array({item}))",
        )
        next_state = struct_of(
            items=f"flatten({expanded_items})", goes_on=has_nested_arrays
        )
        # The number of opening brackets is an upper bound on the nesting depth.
        levels = rf"sequence(0, regexp_count({self.cast('string')}, '\\['))"
        leaves = f"""aggregate({levels}, {struct_of(items=self.each(to_struct), goes_on="true")},
                               (_so_far, _level) -> IF(_so_far.goes_on, {next_state}, _so_far)).items"""
        return each(leaves, lambda item: func(from_struct(item)))

    def members(self, keys: str, func: Callable[["Json", str], str]) -> str:
        """Apply `func(member, key)` to this object's member for each key in the array `keys`."""

        def get_member(fields: str, key: str) -> Json:
            return Json(f"{fields}[{key}]", path=f"{self.path} || '/' || hex({key})")

        return let(
            self.cast("map<string, variant>"),
            lambda fields: each(keys, lambda key: func(get_member(fields, key), key)),
        )

    def _placeholder(self, prefix: str) -> str:
        return f"('{PLACEHOLDER_DELIMITER}{prefix}' || {self.path} || '{PLACEHOLDER_DELIMITER}')"


# The document added by `with_parsed_document`, its keys in source order, and the member in each
# row produced by `explode_members`.
DOCUMENT = Json("_document", "$[0]")
SOURCE_KEYS_EXPR = f"IF({DOCUMENT.is_object}, json_object_keys(_source), NULL)"
MEMBER = Json("_member", path="'/' || hex(key)")


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure variant parsing to keep the last value of a duplicate key instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed_document(rows: DataFrame, column: str) -> DataFrame:
    """Parse `column` as `DOCUMENT`, which is null unless the text is exactly one JSON value."""
    allow_duplicate_keys(rows.sparkSession)
    return rows.select(
        "*",
        *aliased_columns(
            _source=column,
            _document=with_pushdown_barrier(_parse_json_strict(column)),
            _usual_numbers=f"NOT {column} RLIKE {_NON_CANONICAL_NUMBER_PATTERN}",
        ),
    )


def explode_members(documents: DataFrame) -> DataFrame:
    """Explode each `DOCUMENT` that is an object into one row per `key` and `MEMBER`."""
    objects_df = documents.select(
        "*",
        *aliased_columns(_object=f"IF({DOCUMENT.is_object}, {DOCUMENT.variant}, NULL)"),
    )
    members_df = documents.sparkSession.tvf.variant_explode(col("_object").outer())
    return (
        objects_df.lateralJoin(members_df)
        .withColumnRenamed("value", "_member")
        .drop("_object", "pos")
    )


def extract_text_columns(documents: DataFrame, **texts: str) -> DataFrame:
    """Add a column per expression in `texts`, resolve placeholders, and drop the parsed document."""
    unresolved_df = documents.select("*", *aliased_columns(_texts=struct_of(**texts)))
    template = f"IF(contains(string(_texts), '{PLACEHOLDER_DELIMITER}'), to_json(_texts), NULL)"
    resolved_json = arrow_udf(fill_in, "string")(
        expr("IF(_draft IS NULL, NULL, make_valid_utf8(_source))"), "_draft"
    )
    resolved_texts = coalesce(
        from_json(resolved_json, unresolved_df.schema["_texts"].dataType), "_texts"
    )
    return (
        unresolved_df.select("*", *aliased_columns(_draft=template))
        # Spark does not inline generators into downstream filters, so the texts are computed once.
        .select("*", inline(array(resolved_texts))).drop(
            "_source", "_document", "_usual_numbers", "_member", "_texts", "_draft"
        )
    )


def extract_leading_string(text: str) -> str:
    """Return the first value of an object like {"label": "Retail"}, or null if not a string."""
    fields = Json(_parse_json_strict(text), "$[0]").cast("map<string, variant>")
    return let(
        f"{fields}[get(json_object_keys({text}), 0)]",
        lambda first_value: f"IF({Json(first_value).kind} = 'STRING', string({first_value}), NULL)",
    )


def _parse_json_strict(text: str) -> str:
    """Parse `text` into element 0 of a variant array, or return null if it is not one JSON value.

    Spark's parser ignores trailing content, so the text's own hash is appended as a sentinel. The
    parser reads it as the second element only if nothing else follows the value.
    """
    return let(
        f"try_parse_json('[' || {text} || ',' || xxhash64({text}) || ']')",
        lambda parsed: f"IF({Json(parsed)[1].cast('bigint')} = xxhash64({text}), {parsed}, NULL)",
    )
