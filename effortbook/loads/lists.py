"""Load manually maintained lists, whose items are JSON objects with no fixed schema."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from effortbook.functions.json_values import (
    DOCUMENT,
    SOURCE_KEYS_EXPR,
    Json,
    with_parsed_document,
    extract_text_columns,
)
from effortbook.functions.sql import (
    each,
    filter_array,
    deduplicate_keep_last,
    aliased_columns,
    struct_of,
)
from effortbook.operators.frames import create_literal_df, union_by_name
from effortbook.operators.latest import get_latest_records
from effortbook.staging.lists import plain_value
from effortbook.storage.merging import upsert
from effortbook.storage.scratch import Scratch, materialize
from effortbook.storage.tables import Store, Table
from effortbook.threads import map_concurrently

INTERNAL_PREFIX = "__"

# Each list becomes a table and each key a column. Exceeding these limits indicates bad input.
MAX_LISTS, MAX_COLUMNS = 1_000, 10_000

# List names are hashed if they are unsafe as directory names or collide with `raw_list_items`.
_IS_VALID_LIST_NAME = (
    r"list_name RLIKE '\\A[a-z0-9_]{1,64}\\z' AND list_name != 'items'"
)
_TABLE_NAME_EXPR = (
    f"concat('raw_list_', IF({_IS_VALID_LIST_NAME}, list_name, sha2(list_name, 256)))"
)


def load_lists(store: Store, items: DataFrame) -> DataFrame:
    """Upsert current items into one raw table per list and return the union of those tables.

    The `fields` array holds an item's plain-text values. It is null for items that cannot be
    parsed, which are also written to the `unparsed_list_items` table.
    """
    items_with_fields = _with_plain_values(items)
    with Scratch(store.spark) as scratch:
        with_table_name = items_with_fields.withColumn(
            "list_table", expr(_TABLE_NAME_EXPR)
        )
        parsed = scratch.materialize(with_table_name, partition_by="list_table")
        unparsed = parsed.filter("fields IS NULL").drop("fields", "list_table")
        store.save("unparsed_list_items", unparsed)

        def upsert_list(table_name: str) -> DataFrame:
            list_items = parsed.filter(col("list_table") == table_name).drop(
                "list_table"
            )
            upsert(store.table(table_name), list_items, ["item_id"])
            return store.table(table_name).read()

        table_names = _collect_distinct_values(
            parsed.select("list_table"), MAX_LISTS, "lists"
        )
        return union_by_name(
            map_concurrently(store.spark, upsert_list, table_names)
            or [items_with_fields]
        )


def list_table(store: Store, list_name: str) -> Table:
    """Return the raw table for a list."""
    list_name_df = create_literal_df(
        store.spark, [{"list_name": list_name}], "list_name string"
    )
    return store.table(list_name_df.selectExpr(_TABLE_NAME_EXPR).first()[0])


def pivot_items(deliveries: DataFrame) -> DataFrame:
    """Pivot each item's latest parseable delivery into one string column per distinct key."""
    json_objects = with_parsed_document(deliveries, "item_fields").filter(
        DOCUMENT.is_object
    )
    latest_items = get_latest_records(
        json_objects.select(*deliveries.columns), ["item_id"], "loaded_at"
    )
    entries = each(
        "keys",
        lambda key, index: struct_of(key=f"lower({key})", value=f"texts[{index}]"),
    )
    items = materialize(
        _with_parsed_fields(latest_items, lambda value: value.text).select(
            "item_id",
            *aliased_columns(
                cells=f"map_from_entries({deduplicate_keep_last(entries, 'key')})"
            ),
        )
    )
    keys = items.selectExpr("explode(map_keys(cells)) AS key").filter(
        "key != 'item_id'"
    )
    columns = [
        col("cells")[key].alias(key)
        for key in _collect_distinct_values(keys, MAX_COLUMNS, "keys")
    ]
    return items.select("item_id", *columns)


def _collect_distinct_values(df: DataFrame, max_count: int, label: str) -> list[str]:
    """Collect a column's sorted distinct values. Raise rather than truncate above `max_count`."""
    values = sorted(value for [value] in df.distinct().take(max_count + 1))
    if len(values) > max_count:
        raise ValueError(f"The list items have over {max_count} different {label}.")
    return values


def _with_parsed_fields(
    items: DataFrame, format_value: Callable[[Json], str]
) -> DataFrame:
    """Add each item's non-internal `keys` and their values as `texts`, using `format_value`.

    Both columns are null unless the item is a JSON object.
    """
    public_keys = filter_array(
        SOURCE_KEYS_EXPR, lambda key: f"NOT startswith({key}, '{INTERNAL_PREFIX}')"
    )
    with_keys = with_parsed_document(items, "item_fields").select(
        "*", *aliased_columns(keys=f"reverse(array_distinct(reverse({public_keys})))")
    )
    return extract_text_columns(
        with_keys, texts=DOCUMENT.members("keys", lambda value, _: format_value(value))
    )


def _with_plain_values(items: DataFrame) -> DataFrame:
    def to_text_array(value: Json) -> str:
        return f"coalesce({value.each(plain_value)}, array({plain_value(value)}))"

    fields = each(
        "keys",
        lambda key, key_index: each(
            f"texts[{key_index}]",
            lambda text, position: struct_of(
                field_name=key, position=position, field_value=text
            ),
        ),
    )
    return _with_parsed_fields(items, to_text_array).select(
        "item_id",
        "list_name",
        "loaded_at",
        *aliased_columns(fields=f"flatten({fields})"),
    )
