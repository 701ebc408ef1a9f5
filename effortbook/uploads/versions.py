"""Build the dataset version registry from the history of upload requests."""

from pyspark.sql import DataFrame

from effortbook.functions.sql import null_to_false, aliased_columns
from effortbook.operators.joins import lookup
from effortbook.operators.sequences import with_running_total
from effortbook.uploads.parsing import FILE_TYPE_EXPR


def with_file_metadata(requests: DataFrame) -> DataFrame:
    """Add the file type, sheet count and size, so the registry never has to read file contents."""
    return requests.select(
        "*",
        *aliased_columns(
            file_type=FILE_TYPE_EXPR,
            sheet_count="coalesce(array_size(sheets), 0)",
            size_bytes="""coalesce(aggregate(sheets.content, 0L,
                (size, content) -> size + coalesce(octet_length(content), 0)), 0)""",
        ),
    )


def build_version_registry(requests: DataFrame) -> DataFrame:
    """Return each dataset's versions, flagging the active one and the published one.

    A new file becomes the next version and is active; it is published unless `activate` is false.
    A restore activates and publishes an earlier version, and is ignored if that version does not
    exist yet.
    """
    is_new_file = "restore_version IS NULL"
    with_version_count = with_running_total(
        requests, "dataset", "upload_id", f"int({is_new_file})", "versions_so_far"
    )
    valid_requests = with_version_count.selectExpr(
        "*", "coalesce(restore_version, int(versions_so_far)) AS version"
    ).filter("version BETWEEN 1 AND versions_so_far")
    should_publish = f"NOT ({is_new_file} AND activate <=> false)"
    current_versions = valid_requests.groupBy("dataset").agg(
        *aliased_columns(
            active="max_by(version, upload_id)",
            published=f"max_by(version, upload_id) FILTER (WHERE {should_publish})",
        )
    )
    return lookup(
        valid_requests.filter(is_new_file),
        current_versions,
        "dataset",
        ["active", "published"],
    ).select(
        "dataset",
        "version",
        "upload_id",
        "file_type",
        "sheet_count",
        "size_bytes",
        *aliased_columns(
            status="IF(version = active, 'active', 'archived')",
            is_published=null_to_false("version = published"),
        ),
    )
