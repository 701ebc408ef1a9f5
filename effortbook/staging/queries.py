"""Entry points that build the staging models from a source data directory."""

from pyspark.sql import DataFrame, SparkSession

from effortbook.plans.models import Models
from effortbook.staging.lists import enrich_project_registry, build_risk_register
from effortbook.storage.tables import Store


def stage_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each work issue, with plain-text description and labels."""
    return Models.over(spark, data_dir).stage_issues


def stage_custom_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per issue and custom field, with the field name and its display value."""
    return Models.over(spark, data_dir).stage_custom_fields


def stage_project_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's portfolio properties, with standard names and cleaned values."""
    return Models.over(spark, data_dir).stage_project_properties


def stage_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per project, with its portfolio attributes and distribution flags."""
    return Models.over(spark, data_dir).stage_projects


def stage_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracker accounts joined to their latest staff record by email."""
    return Models.over(spark, data_dir).stage_users


def issue_hierarchy(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Save and return the table of each work issue's five ancestor levels and nearest epic."""
    return Store(spark, store_dir).save(
        "issue_hierarchy", Models.over(spark, data_dir).issue_hierarchy
    )


def project_risk_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manually maintained project inventory with risk counts, team and registration."""
    models = Models.over(spark, data_dir)
    return build_risk_register(
        models.project_inventory,
        models.project_risks,
        models.project_registry,
        models.team_map,
    )


def stage_project_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each risk in the manually maintained risk list, with its project, status and owner."""
    return Models.over(spark, data_dir).project_risks.drop("loaded_at")


def stage_project_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manually maintained project registry, enriched with portfolio attributes."""
    models = Models.over(spark, data_dir)
    return enrich_project_registry(models.project_registry, models.stage_projects)
