"""Stage the manually maintained lists: issue types, accounting periods and project lists."""

from pyspark.sql import DataFrame

from effortbook.functions.json_values import (
    DOCUMENT,
    Json,
    with_parsed_document,
    extract_text_columns,
)
from effortbook.functions.sql import null_to_false, literal, aliased_columns, is_in
from effortbook.functions.text import join_non_null
from effortbook.operators.frames import union_by_name
from effortbook.operators.joins import lookup
from effortbook.operators.latest import get_latest_records

# Lowercase "yes" in Turkish and English, and the case-sensitive flag value of a locked period.
YES_VALUES = ("evet", "yes")
LOCKED_FLAG = "Evet"

TYPED_LISTS = ("project_inventory", "project_risks", "project_registry", "team_map")

# SQL templates that cast a field's text to a typed column.
_BOOLEAN_FLAG_TEMPLATE = "CASE {} WHEN '1' THEN true WHEN '0' THEN false END"
_FIELD_CONVERSIONS = {
    "is_executive": _BOOLEAN_FLAG_TEMPLATE,
    "is_strategic": _BOOLEAN_FLAG_TEMPLATE,
    "is_archived": "boolean({})",
    "escalation": r"try_cast(regexp_extract({}, '\\A([+-]?[0-9]+)(\\.0+)?\\z', 1) AS int)",
}


def cost_classes(issue_types: DataFrame) -> DataFrame:
    """Return the cost classification of each issue type, keyed by lowercase title (`type_key`)."""
    types_df = issue_types.selectExpr(
        "lower(title) AS type_key",
        "type_id",
        "title",
        "capex_opex",
        "type_category",
        f"{null_to_false(is_in('lower(active)', YES_VALUES))} AS is_active",
    )
    return get_latest_records(types_df, ["type_key"], "type_id")


def accounting_periods(calc_periods: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return each accounting period with its lock status, lock date and any extra expressions."""
    return calc_periods.selectExpr(
        "period_code AS period",
        f"lock_flag <=> {literal(LOCKED_FLAG)} AS is_locked",
        "lock_date",
        *extra_exprs,
    )


def plain_value(value: Json) -> str:
    """Build an expression that converts a list field to plain text.

    Person fields return the email, falling back to the name. Lookup fields return their display
    value, and all other fields return their text.
    """
    email = value["Email"]
    lookup_value = value["LookupValue"]
    return f"""
        CASE WHEN {email.cast("string")} != '' THEN {email.text}
             WHEN {email.exists} THEN {value["Title"].text}
             WHEN {lookup_value.exists} THEN {lookup_value.text} ELSE {value.text} END"""


def parse_typed_list(list_items: DataFrame, list_name: str) -> DataFrame:
    """Parse one of the `TYPED_LISTS` into typed columns, dropping items that aren't JSON objects."""
    items_df = with_parsed_document(
        list_items.filter(f"list_name = {literal(list_name)}"), "item_fields"
    )
    text_exprs = {
        "project_code": DOCUMENT["Title"].text,
        **_field_text_exprs()[list_name],
    }
    cast_exprs = {
        column: _FIELD_CONVERSIONS.get(column, "{}").format(column)
        for column in text_exprs
    }
    return extract_text_columns(
        items_df.filter(DOCUMENT.is_object), **text_exprs
    ).select("item_id", *aliased_columns(**cast_exprs), "modified", "loaded_at")


def get_rejected_items(list_items: DataFrame) -> DataFrame:
    """Return the items of the `TYPED_LISTS` that are not JSON objects."""
    items_df = with_parsed_document(
        list_items.filter(is_in("list_name", TYPED_LISTS)), "item_fields"
    )
    return items_df.filter(f"NOT {DOCUMENT.is_object}").select(*list_items.columns)


def build_risk_register(
    inventory: DataFrame, risks: DataFrame, registry: DataFrame, teams: DataFrame
) -> DataFrame:
    """Enrich the typed project inventory with risk counts, team and registration status."""
    agg_exprs = {
        "risks": "count(is_open)",
        "open_risks": "count_if(is_open)",
        "team": "max(team)",
        "in_registry": "any(is_registered)",
    }
    summary_df = (
        union_by_name(
            [
                risks.selectExpr("project_code", "risk_status <=> 'Open' AS is_open"),
                teams.select("project_code", "team"),
                registry.selectExpr("project_code", "true AS is_registered"),
            ]
        )
        .groupBy("project_code")
        .agg(*aliased_columns(**agg_exprs))
    )
    projects_df = inventory.drop("manager", "modified", "loaded_at")
    register_df = lookup(projects_df, summary_df, "project_code", list(agg_exprs))
    return register_df.fillna({"risks": 0, "open_risks": 0, "in_registry": False})


def enrich_project_registry(registry: DataFrame, projects: DataFrame) -> DataFrame:
    """Add to each registry item the attributes of the latest project whose key matches its code."""
    attributes = [
        "project_id",
        "category",
        "customer",
        "it_domain",
        "tribe",
        "product_group",
        "product",
        "hosting",
        "business_line",
    ]
    latest_df = get_latest_records(
        projects.select("project_key", *attributes), ["project_key"], "project_id"
    )
    return lookup(
        registry, latest_df, {"project_code": "project_key"}, attributes
    ).select(
        "item_id",
        "project_code",
        "modified",
        "domains",
        "is_archived",
        "folder_path",
        *attributes,
    )


def _field_text_exprs() -> dict[str, dict[str, str]]:
    item, archived = DOCUMENT, DOCUMENT["Archived"]
    return {
        "project_inventory": {
            "progress": item["Progress"].text,
            "is_executive": item["ExecutiveDashboard"].text,
            "is_strategic": item["Strategic"].text,
            "escalation": item["Escalation"].text,
            "manager": plain_value(item["Manager"]),
        },
        "project_risks": {
            "project_name": plain_value(item["Project"]),
            "risk": item["Risk"].text,
            "risk_status": item["RiskStatus"].text,
            "owner": plain_value(item["Owner"]),
        },
        "project_registry": {
            "domains": join_non_null(
                item["Domains"].each(lambda entry: entry["LookupValue"].text), ", "
            ),
            "is_archived": f"IF({archived.kind} = 'BOOLEAN', {archived.text}, NULL)",
            "folder_path": item["Folder"]["Path"].text,
        },
        "team_map": {"team": item["Team"].text, "team_name": plain_value(item["Team"])},
    }
