"""Build raw records from JSON attributes: custom fields, project properties and staff forms."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from effortbook.functions.json_values import (
    DOCUMENT,
    SOURCE_KEYS_EXPR,
    Json,
    with_parsed_document,
    extract_text_columns,
)
from effortbook.functions.sql import (
    case_when,
    filter_array,
    deduplicate_keep_last,
    let,
    aliased_columns,
    is_in,
)
from effortbook.functions.text import join_non_null
from effortbook.staging.custom_fields import FIELD_NAMES

# Staff form fields, and the keys that can supply a JSON object's display label, in priority order.
FORM_FIELDS = ("manager_director", "manager_deputy_gm", "manages_team", "company_info")
FORM_LABEL_KEYS = ("value", "displayName", "name", "accountId")


def pack_custom_fields(
    issues: DataFrame, field_ids: Iterable[str] = tuple(FIELD_NAMES)
) -> DataFrame:
    """Return one record per issue with its selected, non-null custom fields as a JSON object."""
    selected_keys = filter_array(SOURCE_KEYS_EXPR, lambda key: is_in(key, field_ids))
    non_null_keys = let(
        DOCUMENT.cast("map<string, variant>"),
        lambda fields: filter_array(
            f"reverse(array_distinct(reverse({selected_keys})))",
            lambda key: f"NOT is_variant_null({fields}[{key}])",
        ),
    )
    json_entries = DOCUMENT.members(
        "keys", lambda value, key: f"""concat('"', {key}, '":', {value.source})"""
    )
    parsed_df = with_parsed_document(issues, "custom_fields").select(
        "*", *aliased_columns(keys=non_null_keys)
    )
    return extract_text_columns(
        parsed_df, packed=f"'{{' || {join_non_null(json_entries, ',')} || '}}'"
    ).select(
        "issue_id",
        *aliased_columns(
            record_id="concat('issue_', issue_key)",
            field_count="coalesce(array_size(keys), 0)",
            field_ids=join_non_null("sort_array(keys)", ","),
        ),
        "packed",
    )


def pack_properties(projects: DataFrame) -> DataFrame:
    """Return one record per project with its properties as a JSON object."""
    valid_entries = filter_array(
        "properties", lambda entry: f"{entry}.prop_key IS NOT NULL"
    )
    unique_entries = (
        f"coalesce({deduplicate_keep_last(valid_entries, 'prop_key')}, array())"
    )
    return projects.select(
        "project_id", "project_key", *aliased_columns(entries=unique_entries)
    ).selectExpr(
        "project_id",
        "concat('proj_', project_id) AS record_id",
        "project_key",
        "size(entries) AS property_count",
        "size(entries) - size(array_compact(entries.prop_value)) AS null_values",
        "IF(size(entries) > 0, to_json(map_from_entries(entries)), NULL) AS packed",
    )


def parse_staff_forms(hr_records: DataFrame) -> DataFrame:
    """Return staff records with each form value (scalar, object or array) converted to text."""
    text_exprs = {field: _form_value_to_text(DOCUMENT[field]) for field in FORM_FIELDS}
    forms_df = extract_text_columns(
        with_parsed_document(hr_records, "form_fields"), **text_exprs
    )
    return forms_df.select("record_id", "user_name", "email", *FORM_FIELDS)


def _form_value_to_text(value: Json) -> str:
    joined_items = join_non_null(
        filter_array(value.each_leaf(_form_item_to_text), lambda text: f"{text} != ''"),
        ", ",
    )
    return f"IF({value.is_array}, {joined_items}, {_form_item_to_text(value)})"


def _form_item_to_text(value: Json) -> str:
    is_zero_or_false = f"{value.cast('double')} = 0"
    is_unset = (
        f"IF({value.kind} = 'STRING', {value.cast('string')} = '', {is_zero_or_false})"
    )
    label_cases = {value[key].exists: value[key].text for key in FORM_LABEL_KEYS}
    return case_when({**label_cases, is_unset: "NULL"}, otherwise=value.text)
