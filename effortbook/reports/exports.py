"""Dataset exports for analysis in external tools."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame

from effortbook.functions.dates import month_start
from effortbook.operators.joins import skew_aware_lookup
from effortbook.storage.folders import Folder
from effortbook.storage.formats import CSV


def worklog_analysis(
    worklogs: DataFrame, hierarchy: DataFrame, hot_issues: Sequence[str]
) -> DataFrame:
    """Build the analyst view of the worklog fact table, adding month start date and epic name.

    The join key is the issue ID, since worklogs without an epic would skew a join on the epic.
    """
    join_keys = {"issue_id": "issue_id"}
    enriched_df = skew_aware_lookup(
        worklogs, hierarchy, join_keys, ["epic_name"], hot_issues, "worklog_id"
    )
    return enriched_df.selectExpr(
        "worklog_id",
        "trx_date",
        f"{month_start('trx_date')} AS month_start",
        "issue_key",
        "issue_type",
        "capex_opex",
        "epic_name",
        "author_name",
        "team",
        "sourcing",
        "hours",
        "person_days",
    )


def export_csv(df: DataFrame, parent_dir: str, name: str) -> str:
    """Write `df` as CSV files with a header to `<parent_dir>/<name>` and return that path.

    The directory holds only this export, so any tool can read it. It is moved into place once the
    write completes. A previous export is renamed with a "_superseded" prefix rather than deleted.
    """
    folder = Folder(df.sparkSession, parent_dir)
    temp_name = f"_draft-{name}-{uuid4().hex}"
    CSV.writer(df).save(f"{folder.path}/{temp_name}")
    folder.supersede(name, temp_name)
    return f"{folder.path}/{name}"
