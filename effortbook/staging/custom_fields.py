"""Parse issue custom fields into rows with a field name and a display value."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from effortbook.functions.json_values import (
    DOCUMENT,
    MEMBER,
    with_parsed_document,
    explode_members,
    extract_text_columns,
)
from effortbook.functions.sql import (
    each,
    filter_array,
    literal,
    aliased_columns,
    is_in,
    struct_of,
    translate,
)
from effortbook.functions.text import join_non_null
from effortbook.staging.rich_text import extract_node_texts

# Maps the tracker IDs of the custom fields in use to their names.
FIELD_NAMES = {
    "customfield_10000": "Development",
    "customfield_10014": "Epic Link",
    "customfield_10019": "Rank",
    "customfield_10020": "Sprint",
    "customfield_10037": "Story Points",
    "customfield_10100": "Acceptance Criteria",
    "customfield_10126": "Approvers",
    "customfield_10129": "Product Choice",
    "customfield_10306": "Record Type",
}
FIELD_IDS = {name: field_id for field_id, name in FIELD_NAMES.items()}

# Maps fields that hold an array of objects to the JSON key used as each object's label.
LIST_LABEL_KEYS = {
    "Sprint": "name",
    "Approvers": "accountId",
    "Product Choice": "value",
}
LIST_FIELDS_WITH_IDS = ("Sprint", "Product Choice")

# JSON keys used as the label of any other object, in order of precedence.
OBJECT_LABEL_KEYS = ("name", "displayName", "value")

# Values treated as null, compared after trimming and lowercasing.
NULL_MARKERS = ("", "[]", "null")


def explode_custom_fields(issues: DataFrame) -> DataFrame:
    """Return one row per issue and custom field. Malformed JSON produces no rows."""
    parsed_df = with_parsed_document(
        issues.select("issue_id", "custom_fields"), "custom_fields"
    )
    fields_df = explode_members(parsed_df).select(
        "*",
        *aliased_columns(
            field_name=translate("key", FIELD_NAMES, otherwise="key"),
            is_null_value=is_in(
                f"lower(trim(coalesce({MEMBER.cast('string')}, '')))", NULL_MARKERS
            ),
        ),
    )
    ids_expr = f"IF({is_in('field_name', LIST_FIELDS_WITH_IDS)}, {_join_list_values('id')}, NULL)"
    return extract_text_columns(
        fields_df, field_value=_display_value_expr(), value_ids=ids_expr
    ).selectExpr(
        "issue_id",
        "key AS field_id",
        "field_name",
        "is_null_value",
        "field_value",
        "value_ids",
    )


def with_story_points(issues: DataFrame) -> DataFrame:
    """Add a `points` column, which is null unless the value is an unsigned decimal number."""
    return _with_points(issues)


def with_sprints(issues: DataFrame) -> DataFrame:
    """Add `points` and a `sprints` array of (id, name), keeping sprints with unsigned integer IDs."""
    raw_sprints = DOCUMENT[FIELD_IDS["Sprint"]].each(
        lambda entry: struct_of(
            id=f"IF({entry['id'].kind} = 'BIGINT', {entry['id'].text}, NULL)",
            name=entry["name"].text,
        )
    )
    valid_sprints = filter_array(
        "sprints", lambda sprint: f"{sprint}.id RLIKE {literal(r'\A[0-9]{1,18}\z')}"
    )
    typed_sprints = each(
        valid_sprints,
        lambda sprint: struct_of(id=f"bigint({sprint}.id)", name=f"{sprint}.name"),
    )
    return _with_points(issues, sprints=raw_sprints).withColumn(
        "sprints", expr(typed_sprints)
    )


def _with_points(issues: DataFrame, **text_exprs: str) -> DataFrame:
    raw_points = DOCUMENT[FIELD_IDS["Story Points"]].text
    is_decimal = f"points RLIKE {literal(r'\A[0-9]+(\.[0-9]+)?\z')}"
    df = extract_text_columns(
        with_parsed_document(issues, "custom_fields"), points=raw_points, **text_exprs
    )
    return df.withColumn(
        "points", expr(f"IF({is_decimal}, try_cast(points AS double), NULL)")
    )


def _join_list_values(key: str) -> str:
    """Build an expression that comma-joins the `key` value of each object in an array field."""
    return join_non_null(MEMBER.each(lambda item: item[key].text), ", ")


def _display_value_expr() -> str:
    list_cases = " ".join(
        f"WHEN field_name = {literal(name)} AND {MEMBER.is_array} THEN {_join_list_values(label_key)}"
        for name, label_key in LIST_LABEL_KEYS.items()
    )
    criteria_expr = join_non_null(
        f"flatten(array_compact({extract_node_texts(MEMBER)}))", " "
    )
    label_exprs = ", ".join(MEMBER[label_key].text for label_key in OBJECT_LABEL_KEYS)
    return f"""
        CASE WHEN is_null_value OR field_name = 'Development' THEN NULL
             {list_cases}
             WHEN field_name = 'Acceptance Criteria' AND {MEMBER.is_object} THEN {criteria_expr}
             WHEN field_name = 'Record Type' AND {MEMBER.is_object} THEN {MEMBER["value"].text}
             ELSE coalesce(IF({MEMBER.is_object}, coalesce({label_exprs}), NULL), {MEMBER.text}) END"""
