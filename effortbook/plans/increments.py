"""Incremental refresh of the staging tables, bridges, issue dimension and worklog fact by key.

Every merge logs the keys and columns it changed, and each table records the input versions it was
built from. The keys changed since those versions determine the affected rows. Only those rows are
rebuilt, using the same definitions as a full build. Issue lookups by id read only the blocks that
contain them. Otherwise, a few columns of the large tables are scanned and joined to materialized key
lists, whose size Spark knows, so a small load does not shuffle any large table.
"""

import logging
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from effortbook.core import facts
from effortbook.core.bridges import BRIDGES, BridgeSpec
from effortbook.core.time_totals import TIME_TOTALS
from effortbook.functions.dates import day_start
from effortbook.functions.sql import array_of, literal
from effortbook.operators.frames import union_by_name
from effortbook.operators.joins import attach, fits_broadcast, lookup, semi_join
from effortbook.plans.models import Models
from effortbook.staging.issues import TREE_COLUMNS
from effortbook.storage.formats import COMPRESSION
from effortbook.storage.merging import (
    read_changed_keys,
    read_changed_values,
    fetch_rows,
    has_same_schema,
    stored_rows,
    synchronize,
)
from effortbook.storage.scratch import Scratch
from effortbook.storage.tables import Store, Table
from effortbook.threads import map_concurrently

logger = logging.getLogger(__name__)

# Models that are refreshed by merge, mapped to their merge keys.
MERGED_MODELS = {
    "stage_projects": ["project_id"],
    "stage_users": ["user_id"],
    "stage_issues": ["issue_id"],
    "stage_custom_fields": ["issue_id", "field_id"],
    "issue_hierarchy": ["issue_id"],
    "dim_hr": ["user_name"],
    "dim_issues": ["issue_id"],
    "fact_worklogs": ["worklog_id"],
    **{name: [bridge.owner_id, "position"] for name, bridge in BRIDGES.items()},
}
_MERGE_KEYS = {
    **MERGED_MODELS,
    "raw_issues": ["issue_id"],
    "raw_worklogs": ["worklog_id"],
}


def refresh_model(
    store: Store, name: str, table: Table, models: Models, **lineage
) -> None:
    """Merge changes from `models` into the table of one of the `MERGED_MODELS`.

    Small models are fully rebuilt and diffed against their table. So is a large model if an input
    was overwritten rather than merged, so that its own changes are still logged.
    """
    keys = MERGED_MODELS[name]
    version = table.version()
    with Scratch(store.spark, COMPRESSION) as scratch:
        change_set = _IncrementalBuild(store, table, models, scratch).affected_part(
            name
        )
        if change_set and has_same_schema(version, change_set.rows):
            synchronize(
                table, change_set.rows, keys, change_set.keys, models.today, **lineage
            )
            return
    full_df = models.to_store(name)
    if not has_same_schema(version, full_df):
        logger.warning(
            "%s has other columns than before, so its changes cannot be logged.", name
        )
    synchronize(table, full_df, keys, run_date=models.today, **lineage)


def refresh_totals(
    store: Store, name: str, table: Table, models: Models, **lineage
) -> None:
    """Update one of the `TIME_TOTALS` from its source's change log, falling back to a full rebuild."""
    totals = TIME_TOTALS[name]
    version = table.version()
    full_df = models.to_store(name)
    source_version = version.properties.get("built_from", {}).get(totals.source)
    is_incremental = (
        source_version
        and models.stored(totals.source)
        and has_same_schema(version, full_df)
    )
    if changes := is_incremental and read_changed_values(
        store.table(totals.source), totals.columns, source_version
    ):
        totals.advance(table, changes, **lineage)
    else:
        logger.info(
            "All of %s is summed, since %s was not merged.", name, totals.source
        )
        table.replace(full_df, **lineage)


class _ChangeSet(NamedTuple):
    """The keys that may have changed, and a superset of the up-to-date rows for those keys."""

    keys: DataFrame
    rows: DataFrame


class _UnknownChangesError(LookupError):
    """Raised when an input has changed without logging the changed keys."""


class _IncrementalBuild:
    """Computes the changes between a table's last build and the current `models`."""

    def __init__(self, store: Store, table: Table, models: Models, scratch: Scratch):
        properties = table.properties()
        self._store = store
        self._table = table
        self._models = models
        self._scratch = scratch
        self._keep: Callable[[DataFrame], DataFrame] = scratch.materialize
        self._seen = properties.get("built_from", {})
        last_run_date = date.fromisoformat(
            properties.get("built_for", str(models.today))
        )
        self._days = sorted([last_run_date, models.today])

    def affected_part(self, name: str) -> _ChangeSet | None:
        """Return the change set to merge for a model, or None if it needs a full rebuild."""
        builders = {
            "stage_issues": self._edited_issues,
            "stage_custom_fields": self._edited_fields,
            "issue_hierarchy": self._moved_issues,
            "dim_issues": self._changed_issues,
            "fact_worklogs": self._changed_worklogs,
            **{
                model: partial(self._changed_entries, BRIDGES[model])
                for model in BRIDGES
            },
        }
        try:
            return builders[name]() if name in builders else None
        except _UnknownChangesError as exc:
            logger.info("All of %s is compared, since %s was not merged.", name, exc)
            return None

    def _edited_issues(self) -> _ChangeSet:
        """Return the issues whose raw records changed."""
        ids = self._changed("raw_issues")
        return _ChangeSet(ids, self._of_issues(ids, ["raw_issues"]).stage_issues)

    def _edited_fields(self) -> _ChangeSet:
        """Return the old and new fields of issues whose custom fields changed."""
        ids = self._changed("raw_issues", "custom_fields")
        new_fields = self._keep(
            self._of_issues(ids, ["raw_issues"]).stage_custom_fields
        )
        return _ChangeSet(
            union_by_name([stored_rows(self._table, ids), new_fields]), new_fields
        )

    def _moved_issues(self) -> _ChangeSet:
        """Return the issues that moved in the hierarchy and those that reference their old or new key.

        A new ancestor path follows stored paths except for the edges from a changed issue. All its
        keys therefore appear in the stored paths that start at, or lead to, such an edge.
        """
        changed_ids = self._changed("raw_issues", *TREE_COLUMNS)
        issues = self._models.work_issues
        stored = self._table.read()
        old_and_new = union_by_name(
            [issues.select("issue_id", "issue_key", "parent_key"), stored]
        )
        edge_keys = self._keep(
            semi_join(old_and_new, changed_ids, "issue_id")
            .selectExpr(
                "stack(2, issue_key, true, parent_key, false) AS (key, is_changed)"
            )
            .distinct()
        )
        paths = stored.selectExpr("issue_id", "array(issue_key) || sought_keys AS keys")
        path_nodes = paths.selectExpr("*", "posexplode(keys) AS (level, key)")
        matched_paths = self._keep(
            lookup(path_nodes, edge_keys, "key", ["is_changed"], "inner").filter(
                "level = 0 OR is_changed"
            )
        )
        keys = union_by_name(
            [edge_keys, matched_paths.selectExpr("explode(keys) AS key")]
        )
        related_issues = semi_join(
            issues.select("issue_id", *TREE_COLUMNS), keys, {"issue_key": "key"}
        )
        models = self._models.with_tables(work_issues=self._keep(related_issues))
        return _ChangeSet(
            union_by_name([changed_ids, matched_paths.filter("level > 0")]),
            models.to_store("issue_hierarchy"),
        )

    def _changed_issues(self) -> _ChangeSet:
        """Return the issues that changed, moved to another epic or became overdue."""
        self._require_unchanged("issue_types")
        start_date, end_date = self._days
        affected = union_by_name(
            [
                self._changed("raw_issues"),
                self._models.raw_issues.filter(
                    f"due_date >= '{start_date}' AND due_date < '{end_date}'"
                ),
            ]
        )
        affected_ids = self._keep(affected.select("issue_id"))
        ids = union_by_name([affected_ids, self._changed("issue_hierarchy", "epic_id")])
        return _ChangeSet(ids, self._of_issues(ids).to_store("dim_issues"))

    def _changed_worklogs(self) -> _ChangeSet:
        """Return the worklogs that changed, have changed lookup attributes, or are no longer future-dated."""
        self._require_unchanged("issue_types")
        project_ids = self._changed(
            "stage_projects", *facts.LOOKUP_COLUMNS_BY_MODEL["stage_projects"]
        )
        project_issue_ids = semi_join(
            self._models.raw_issues, project_ids, "project_id"
        ).select("issue_id")
        keys_by_column = {
            "worklog_id": self._changed("raw_worklogs", *facts.SOURCE_COLUMNS),
            "author_id": self._changed(
                "stage_users", *facts.LOOKUP_COLUMNS_BY_MODEL["stage_users"]
            ),
            "author_name": self._changed(
                "dim_hr", *facts.LOOKUP_COLUMNS_BY_MODEL["dim_hr"]
            ),
            "issue_id": union_by_name(
                [
                    self._keep(project_issue_ids),
                    self._changed(
                        "raw_issues", *facts.LOOKUP_COLUMNS_BY_MODEL["raw_issues"]
                    ),
                    self._changed("issue_hierarchy", "epic_id"),
                ]
            ),
        }
        start, end = (day_start(day + timedelta(days=1)) for day in self._days)
        affected = self._worklogs_with(
            keys_by_column, f"started >= {start} AND started < {end}"
        )
        models = self._of_issues(
            affected.select("issue_id").distinct(), raw_worklogs=affected
        )
        return _ChangeSet(affected, models.described_worklogs())

    def _worklogs_with(
        self, keys_by_column: dict[str, DataFrame], condition: str
    ) -> DataFrame:
        """Return the raw worklogs that match `condition` or any of the keys listed for a column.

        Small key lists are broadcast. A large one is joined against only its column and the worklog
        ids, and the full rows are then fetched from the table by id.
        """
        worklogs = self._models.raw_worklogs
        columns = ["worklog_id", *facts.SOURCE_COLUMNS]
        key_dfs = [keys.toDF(column) for column, keys in keys_by_column.items()]
        broadcast_flags = map_concurrently(self._store.spark, fits_broadcast, key_dfs)
        flagged = worklogs
        predicates = [condition]
        id_dfs = []
        for column, keys, can_broadcast in zip(
            keys_by_column, key_dfs, broadcast_flags
        ):
            if can_broadcast:
                flag_col = f"changed_{column}"
                flagged = attach(
                    flagged, broadcast(keys.distinct()), column, [f"true AS {flag_col}"]
                )
                predicates.append(flag_col)
            else:
                id_dfs.append(
                    keys
                    if column == "worklog_id"
                    else semi_join(worklogs, keys, column)
                )
        matched = flagged.filter(" OR ".join(predicates)).select(*columns)
        if not id_dfs:
            return self._keep(matched)
        table = self._store.table("raw_worklogs")
        return fetch_rows(
            table, union_by_name([matched, *id_dfs]), columns, self._scratch
        )

    def _changed_entries(self, bridge: BridgeSpec) -> _ChangeSet:
        """Return the old and new bridge entries of issues that changed or reference a changed issue.

        An entry matches a changed target by its previously resolved id or by the target's current
        key. This also handles a key that is reassigned from one issue to another.
        """
        target_ids = self._changed("raw_issues", *bridge.target_columns)
        stored = self._table.read()
        target_keys = self._keep(
            self._by_id("raw_issues", target_ids).select("issue_key")
        )
        affected = union_by_name(
            [
                self._changed("raw_issues", *bridge.owner_columns).toDF(
                    bridge.owner_id
                ),
                semi_join(stored, target_ids, {bridge.target_id: "issue_id"}),
                semi_join(stored, target_keys, {bridge.target_key: "issue_key"}),
            ]
        )
        owner_ids = self._keep(affected.select(bridge.owner_id).distinct())
        new_entries = self._keep(
            bridge.entries(self._by_id("raw_issues", owner_ids.toDF("issue_id")))
        )
        referenced_keys = new_entries.select(bridge.target_key).distinct()
        referenced_issues = semi_join(
            self._models.work_issues, referenced_keys, {"issue_key": bridge.target_key}
        )
        old_entries = stored_rows(self._table, owner_ids)
        return _ChangeSet(
            union_by_name([old_entries, new_entries]),
            bridge.describe(new_entries, referenced_issues),
        )

    def _of_issues(
        self,
        ids: DataFrame,
        input_names=("raw_issues", "issue_hierarchy"),
        **overrides: DataFrame,
    ) -> Models:
        filtered_dfs = map_concurrently(
            self._store.spark, lambda name: self._by_id(name, ids), input_names
        )
        return self._models.with_tables(
            **overrides, **dict(zip(input_names, filtered_dfs))
        )

    def _by_id(self, name: str, ids: DataFrame) -> DataFrame:
        """Return an input's rows for the given issue ids, reading only the blocks that contain them."""
        if self._models.stored(name) is None:
            raise _UnknownChangesError(name)
        return stored_rows(self._store.table(name), ids.select("issue_id"))

    def _changed(self, name: str, *columns: str) -> DataFrame:
        """Return an input's inserted, deleted and updated keys, limiting updates to `columns` if given."""
        # Requesting a stored table blocks until its step has written it.
        last_version = self._models.stored(name) is not None and self._seen.get(name)
        [key] = _MERGE_KEYS[name]
        changes = last_version and read_changed_keys(
            self._store.table(name), key, self._seen[name]
        )
        if not changes:
            raise _UnknownChangesError(name)
        if columns:
            tracked_cols = array_of(map(literal, columns))
            changes = changes.filter(
                f"coalesce(arrays_overlap(changed_columns, {tracked_cols}), true)"
            )
        return changes.select(key)

    def _require_unchanged(self, source: str) -> None:
        self._models.source(source)
        name = f"raw_{source}"
        if self._store.table(name).version().number != self._seen.get(name):
            raise _UnknownChangesError(name)
