"""Storage for uploads: the content of each version, its parsed sheets, and the version registry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from effortbook.functions.numbers import total, fill_nulls_with_zero
from effortbook.functions.sql import identifier, aliased_columns
from effortbook.operators.joins import lookup, anti_join
from effortbook.storage.tables import Store
from effortbook.uploads.budgets import budget_lines
from effortbook.uploads.parsing import parse_uploads, explode_sheet_records
from effortbook.uploads.versions import build_version_registry, with_file_metadata

PREVIEW_ROWS = 50


def store_sheets(store: Store, table_name: str, sheets: DataFrame) -> DataFrame:
    """Save the exploded sheet records to `table_name` and rejections to `<table_name>_rejected`."""
    records = store.save(table_name, explode_sheet_records(sheets))
    rejected = records.filter("rejection IS NOT NULL").select(
        "upload_id", "sheet_number", "rejection"
    )
    store.save(f"{table_name}_rejected", rejected)
    return records


def sheet_to_table(
    records: DataFrame, upload_id: int, sheet_number: int = 1
) -> DataFrame:
    """Convert one sheet from `explode_sheet_records` to string columns, numbering duplicate names."""
    sheet = records.filter(
        (col("upload_id") == upload_id) & (col("sheet_number") == sheet_number)
    )
    header = sheet.select("columns", "rejection").first()
    if header is None:
        raise LookupError(f"Upload {upload_id} has no sheet {sheet_number}")
    if header.rejection:
        raise ValueError(
            f"Sheet {sheet_number} of upload {upload_id} was rejected: {header.rejection}"
        )
    column_exprs = {}
    for index, name in enumerate(header.columns):
        # Normalized names never contain a double underscore, so the suffixed name cannot collide.
        column_exprs[f"{name}__{index + 1}" if name in column_exprs else name] = (
            f"get(cells, {index})"
        )
    return sheet.filter("row_index IS NOT NULL").select(
        *aliased_columns(**column_exprs)
    )


class UploadArchive:
    """A store of uploaded datasets whose versions can be published and rolled back."""

    def __init__(self, store: Store):
        self._requests = store.journal("upload_requests")
        self._registry = store.table("upload_versions")

    def submit(self, requests: DataFrame) -> None:
        """Append requests with a new `upload_id` and rebuild the version registry."""
        if self._requests.has(1):
            requests = anti_join(requests, self._requests.read(), "upload_id")
        self._requests.append(with_file_metadata(requests))
        self._registry.replace(build_version_registry(self._requests.read()))

    def registry(self) -> DataFrame:
        """Return the version registry, with one row per dataset and version."""
        return self._registry.read()

    def read(
        self, dataset: str, version: int | None = None, sheet_number: int = 1
    ) -> DataFrame:
        """Read one sheet of a dataset as a table, defaulting to the published version."""
        version_filter = (
            col("is_published") if version is None else col("version") == version
        )
        entry = (
            self.registry().filter((col("dataset") == dataset) & version_filter).first()
        )
        if entry is None:
            raise LookupError(
                f"Dataset {dataset!r} has no version {version or 'published'}"
            )
        upload = self._requests.read().filter(col("upload_id") == entry.upload_id)
        return sheet_to_table(
            explode_sheet_records(parse_uploads(upload)), entry.upload_id, sheet_number
        )

    def create_view(self, dataset: str) -> None:
        """Register the published version as a temporary view named after the dataset."""
        self.read(dataset).createOrReplaceTempView(identifier(dataset))

    def budget_lines(self) -> DataFrame:
        """Return the records of the currently published versions as typed budget lines."""
        return budget_lines(self._requests.read(), self.registry())

    def catalog(self) -> DataFrame:
        """Return each dataset's active version with its uploader, upload time and record count."""
        uploads = self._active_uploads()
        counts = (
            parse_uploads(uploads)
            .groupBy("upload_id")
            .agg(
                *aliased_columns(
                    records=total("array_size(records)", where="rejection IS NULL"),
                    rejected_sheets="count(rejection)",
                )
            )
        )
        return lookup(
            uploads, counts, "upload_id", ["records", "rejected_sheets"]
        ).select(
            "dataset",
            "version",
            "file_type",
            "uploaded_at",
            "uploaded_by",
            *aliased_columns(**fill_nulls_with_zero("records", "rejected_sheets")),
        )

    def previews(self, max_rows: int = PREVIEW_ROWS) -> DataFrame:
        """Return the first `max_rows` records per accepted sheet of each dataset's active version."""
        uploads = self._active_uploads()
        records = (
            parse_uploads(uploads)
            .filter("rejection IS NULL")
            .selectExpr(
                "upload_id",
                "sheet_number",
                "columns",
                f"posexplode(slice(records, 1, {max_rows})) AS (row_index, cells)",
            )
        )
        return lookup(records, uploads, "upload_id", ["dataset", "version"]).selectExpr(
            "dataset",
            "version",
            "sheet_number",
            "row_index + 1 AS record_number",
            "to_json(columns) AS columns_json",
            "to_json(transform(columns, (name, index) -> get(cells, index))) AS cells_json",
        )

    def _active_uploads(self) -> DataFrame:
        active_versions = self.registry().filter("status = 'active'")
        return lookup(
            self._requests.read(), active_versions, "upload_id", ["version"], "inner"
        )
