"""Extract portfolio attributes from free-form project properties."""

from pyspark.sql import DataFrame

from effortbook.functions.json_values import (
    allow_duplicate_keys,
    extract_leading_string,
)
from effortbook.functions.sql import (
    each,
    deduplicate_keep_last,
    let,
    literal,
    aliased_columns,
    is_in,
    struct_of,
    translate,
)

PORTFOLIO_PREFIX = "pp-"

# Maps each attribute column to the name of its source property.
ATTRIBUTES = {
    "tribe": "Tribe",
    "customer": "Customer",
    "product": "Product",
    "product_group": "Product Group",
    "business_line": "Business Line",
    "it_domain": "IT Domain",
    "hosting": "Hosting",
    "financial_code": "Financial Code",
    "financial_report_display": "Financial Report Display",
    "portfolio_id": "ID",
    "open_closed": "Open.Closed",
    "deployment_apps": "DevOps.ProjectSelectedDeploymentApps",
    "receives_l1": "L1 Distribution Effort",
    "receives_l2": "L2 Distribution Effort",
    "receives_app": "Application Management Distribution Effort",
    "receives_itops": "ITOPS Distribution Effort",
    "receives_infosec": "Information Security Distribution Effort",
    "subject_l1": "Subject to L1 Distribution",
    "subject_app": "Subject to App Management Distribution",
    "subject_itops": "Subject to ITOPS Distribution",
}

# Maps lowercase spelling variants to the standard property name.
PROPERTY_NAME_ALIASES = {
    "businessline": "Business Line",
    "business line": "Business Line",
    "it_domain": "IT Domain",
    "it domain": "IT Domain",
    "itdomain": "IT Domain",
    "productgroup": "Product Group",
    "product group": "Product Group",
    "customer": "Customer",
    "hosting": "Hosting",
    "id": "ID",
}

# Values treated as null or as booleans, compared after trimming and lowercasing.
NULL_MARKERS = ("", "null", "[]")
BOOLEAN_STRINGS = ("true", "false")


def explode_project_properties(projects: DataFrame) -> DataFrame:
    """Return one row per project and portfolio property, with a standard name and cleaned value."""
    allow_duplicate_keys(projects.sparkSession)
    normalized = _normalize_for_comparison("prop_value")
    return (
        projects.selectExpr(
            "project_id", f"inline({deduplicate_keep_last('properties', 'prop_key')})"
        )
        .select(
            "project_id",
            "prop_key",
            *aliased_columns(
                property_name=_standardize_name("prop_key"),
                property_category=f"IF({_has_portfolio_prefix('prop_key')}, 'portfolio', 'other')",
                parsed_value=_clean_value("prop_value"),
                is_null_value=is_in(normalized, NULL_MARKERS),
                is_boolean_value=is_in(normalized, BOOLEAN_STRINGS),
            ),
        )
        .filter(is_in("property_name", ATTRIBUTES.values()))
    )


def pivot_project_attributes(projects: DataFrame) -> DataFrame:
    """Pivot properties into one row per project with a column per attribute.

    If several property keys map to the same attribute, the maximum value is kept.
    """
    allow_duplicate_keys(projects.sparkSession)
    entries = each(
        deduplicate_keep_last("properties", "prop_key"),
        lambda entry: struct_of(
            name=_standardize_name(f"{entry}.prop_key"),
            value=_clean_value(f"{entry}.prop_value"),
        ),
    )
    base_columns = ["project_id", "project_key", "project_name", "category"]
    # Sort descending so the first entry for each name holds its maximum value.
    return projects.selectExpr(
        *base_columns, f"sort_array({entries}, false) AS entries"
    ).selectExpr(
        *base_columns,
        *(
            f"get(entries.value, array_position(entries.name, {literal(name)}) - 1) AS {column}"
            for column, name in ATTRIBUTES.items()
        ),
    )


def _has_portfolio_prefix(key: str) -> str:
    return f"startswith({key}, {literal(PORTFOLIO_PREFIX)})"


def _standardize_name(key: str) -> str:
    unprefixed = f"IF({_has_portfolio_prefix(key)}, substr({key}, {len(PORTFOLIO_PREFIX) + 1}), {key})"
    return let(
        unprefixed,
        lambda name: translate(f"lower({name})", PROPERTY_NAME_ALIASES, otherwise=name),
    )


def _normalize_for_comparison(value: str) -> str:
    return f"lower(trim(coalesce({value}, '')))"


def _clean_value(value: str) -> str:
    return let(
        _normalize_for_comparison(value),
        lambda normalized: f"""
            CASE WHEN {is_in(normalized, NULL_MARKERS)} THEN NULL
                 WHEN {is_in(normalized, BOOLEAN_STRINGS)} THEN {normalized}
                 WHEN contains({normalized}, '{{')
                 THEN coalesce({extract_leading_string(value)}, {value})
                 ELSE {value} END""",
    )
