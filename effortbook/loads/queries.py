"""Raw loads from a delivery folder into `store_dir`, or into scratch storage if it is omitted.

Each load returns the contents of the raw table after the write.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from effortbook.functions.sql import (
    array_of,
    identifier,
    literal,
    aliased_columns,
    struct_of,
)
from effortbook.loads import attributes, lists
from effortbook.loads.raw import merge_current, raw_table
from effortbook.operators.frames import union_by_name
from effortbook.sources.deliveries import DeliveryFolder
from effortbook.storage.merging import SchemaChangePolicy, upsert
from effortbook.storage.tables import Store
from effortbook.threads import map_concurrently


def load_reference_lists(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load all reference list values, flattening person and lookup fields to plain text."""
    items = DeliveryFolder(spark, data_dir).current("list_items")
    return (
        lists.load_lists(Store(spark, store_dir), items)
        .selectExpr("item_id", "list_name", "inline(fields)")
        .select("item_id", "field_name", "position", "list_name", "field_value")
    )


def load_custom_fields(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load each issue's populated custom fields as a single JSON record."""
    table = Store(spark, store_dir).table("raw_issue_custom_fields")
    issues = DeliveryFolder(spark, data_dir).current("issues")
    upsert(table, attributes.pack_custom_fields(issues), ["issue_id"])
    return table.read()


def load_project_properties(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load each project's properties as a single JSON record."""
    table = Store(spark, store_dir).table("raw_project_properties")
    projects = DeliveryFolder(spark, data_dir).current("projects")
    upsert(table, attributes.pack_properties(projects), ["project_id"])
    return table.read()


def load_hr_records(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load staff records, converting form values of any structure to plain text."""
    records = DeliveryFolder(spark, data_dir).read("hr_records")
    return Store(spark, store_dir).save(
        "raw_staff_forms", attributes.parse_staff_forms(records)
    )


def merge_with_schema_change(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    list_name: str = "project_inventory",
    changed_on: date = date(2026, 1, 1),
) -> DataFrame:
    """Load a list as a wide table under each schema change policy and profile the results.

    Deliveries from `changed_on` onward are merged into the earlier ones. The result has one row per
    merge mode and column, with total and non-null row counts and whether the column is new.
    """
    store = Store(spark, store_dir)
    load_windows = [
        DeliveryFolder(spark, data_dir, loaded_before=changed_on),
        DeliveryFolder(spark, data_dir, loaded_from=changed_on),
    ]
    initial_batch, incremental_batch = map_concurrently(
        spark,
        lambda window: lists.pivot_items(
            window.read("list_items").filter(f"list_name = {literal(list_name)}")
        ),
        load_windows,
    )
    batches = (
        [initial_batch]
        if incremental_batch.isEmpty()
        else [initial_batch, incremental_batch]
    )

    def merge_and_profile(policy: SchemaChangePolicy) -> DataFrame:
        table = lists.list_table(store, f"{list_name}_wide_{policy.value}")
        for batch in batches:
            upsert(table, batch, ["item_id"], on_schema_change=policy)
        profile = _profile_columns(
            table.read().drop("item_id"), known_columns=initial_batch.columns
        )
        return profile.selectExpr(f"'{policy.value}' AS merge_mode", "*")

    return union_by_name(map_concurrently(spark, merge_and_profile, SchemaChangePolicy))


def _profile_columns(rows: DataFrame, known_columns: list[str]) -> DataFrame:
    profiles = array_of(
        struct_of(
            column_name=literal(column),
            table_rows="count(*)",
            filled_rows=f"count({identifier(column)})",
            is_new=str(column not in known_columns),
        )
        for column in rows.columns
    )
    profiles_type = "array<struct<column_name string, table_rows bigint, filled_rows bigint, is_new boolean>>"
    return rows.agg(
        *aliased_columns(profiles=f"CAST({profiles} AS {profiles_type})")
    ).selectExpr("inline(profiles)")
