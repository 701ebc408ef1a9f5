"""Queries over the uploads in a delivery folder. Tables go to `store_dir`, or scratch if unset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from effortbook.operators.frames import repartition_for_fanout
from effortbook.plans.models import Models
from effortbook.settings import REPORTING_DAY
from effortbook.sources.deliveries import DeliveryFolder
from effortbook.storage.tables import Store
from effortbook.threads import run_concurrently
from effortbook.uploads.archive import UploadArchive, store_sheets
from effortbook.uploads.budgets import compare_budgets_to_effort
from effortbook.uploads.parsing import (
    parse_csv_uploads,
    parse_json_uploads,
    explode_sheet_cells,
)


def upload_csv_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return every cell of the uploaded CSV files and workbooks, with normalized column names."""
    uploads = repartition_for_fanout(
        DeliveryFolder(spark, data_dir).read("uploads"), "upload_id"
    )
    records = store_sheets(
        Store(spark, store_dir), "csv_sheets", parse_csv_uploads(uploads)
    )
    return explode_sheet_cells(records).select(
        "upload_id",
        "sheet_number",
        "record_number",
        "column_number",
        "table_suffix",
        "column_name",
        "cell_value",
    )


def upload_json_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return every cell of the uploaded JSON files, with nested values kept as JSON text."""
    uploads = repartition_for_fanout(
        DeliveryFolder(spark, data_dir).read("uploads"), "upload_id"
    )
    records = store_sheets(
        Store(spark, store_dir), "json_sheets", parse_json_uploads(uploads)
    )
    return explode_sheet_cells(records).select(
        "upload_id", "record_number", "column_name", "cell_value", "is_json_column"
    )


def upload_versions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the dataset version registry after applying all uploads and rollbacks."""
    return _build_archive(spark, data_dir, store_dir).registry()


def upload_catalog(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each dataset's active version with its uploader, upload time and record count."""
    return _build_archive(spark, data_dir, store_dir).catalog()


def upload_previews(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the first 50 records per accepted sheet of each dataset's active version."""
    return _build_archive(spark, data_dir, store_dir).previews()


def upload_cross_analysis(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORTING_DAY,
) -> DataFrame:
    """Compare the budgets in each dataset's published version with allocated project effort."""
    models = Models.over(spark, data_dir, today)
    archive, efforts = run_concurrently(
        spark,
        lambda: _build_archive(spark, data_dir, store_dir),
        lambda: models.distributed_efforts_all,
    )
    return compare_budgets_to_effort(
        archive.budget_lines(), models.raw_projects, efforts
    )


def _build_archive(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> UploadArchive:
    archive = UploadArchive(Store(spark, store_dir))
    archive.submit(DeliveryFolder(spark, data_dir).read("uploads"))
    return archive
