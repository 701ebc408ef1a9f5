"""Readers for deliveries: raw rows from nightly extracts, one per extraction of a record."""

import re
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession

from effortbook.functions.dates import day_start
from effortbook.operators.latest import top_n_per_key, get_latest_records
from effortbook.sources.flatten import flatten
from effortbook.sources.schemas import SCHEMAS
from effortbook.storage.folders import Folder
from effortbook.storage.formats import PARQUET

# Record key of each incremental table, whose records are redelivered when they change.
# All other tables are delivered as full snapshots.
RECORD_ID_COLUMNS = {
    "projects": "project_id",
    "accounts": "account_id",
    "issues": "issue_id",
    "worklogs": "worklog_id",
    "list_items": "item_id",
}
LARGE_TABLES = ("issues", "worklogs")

BATCH_SCHEMA = "batch string"

_GLOB_CHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


class NeedsDeliveries(LookupError):
    """Raised when a folder, such as a warehouse directory, lacks the required deliveries."""


class DeliveryBatch(NamedTuple):
    """A source's new raw payloads and the IDs of the batches or files they came from."""

    source: str
    payloads: DataFrame
    batches: list[str]

    @property
    def rows(self) -> DataFrame:
        """The flattened payloads."""
        return flatten(self.source, self.payloads)


class DeliveryFeed(Protocol):
    """Interface that supplies new deliveries to a warehouse."""

    def pending(self, name: str, loaded: DataFrame) -> DeliveryBatch | None:
        """Return a table's deliveries whose `batch` is not in `loaded`, or None if there are none."""


@dataclass(frozen=True)
class DeliveryFolder:
    """A folder with one Parquet table per source, optionally filtered to a load date range."""

    spark: SparkSession
    path: str
    loaded_from: date | None = None
    loaded_before: date | None = None

    def payloads(self, name: str) -> DataFrame:
        """Read a table's raw payloads."""
        reader = PARQUET.reader(self.spark, SCHEMAS[name])
        return self._in_window(name, reader.load(self._path_of(name)))

    def read(self, name: str) -> DataFrame:
        """Read and flatten a table's deliveries."""
        return flatten(name, self.payloads(name))

    def current(self, name: str) -> DataFrame:
        """Read the latest version of each record in a table."""
        return current(name, self.read(name))

    def pending(self, name: str, loaded: DataFrame) -> DeliveryBatch | None:
        """Return the deliveries from files not yet loaded for this date range, or None.

        Files are identified by path, size and modification time, so a rewritten file counts as new.
        A full-snapshot table is a single batch, identified by a combined hash of its file metadata.
        """
        files_df = self.spark.read.load(
            self._path_of(name), "binaryFile", recursiveFileLookup=True
        )
        fingerprint = "concat_ws(' ', path, length, unix_millis(modificationTime))"
        if name not in RECORD_ID_COLUMNS:
            snapshot_batch_df = files_df.selectExpr(
                f"concat_ws(' ', 'all', bit_xor(xxhash64({fingerprint}))) AS batch"
            )
            new_batches = snapshot_batch_df.join(loaded, "batch", "left_anti").collect()
            return (
                DeliveryBatch(name, self.payloads(name), [new_batches[0].batch])
                if new_batches
                else None
            )
        date_range_suffix = f"' {self.loaded_from}..{self.loaded_before}'"
        batches_df = files_df.selectExpr(
            f"{fingerprint} || {date_range_suffix} AS batch", "path"
        )
        new_batches = batches_df.join(loaded, "batch", "left_anti").collect()
        if not new_batches:
            return None
        reader = PARQUET.reader(self.spark, SCHEMAS[name]).option("basePath", self.path)
        payloads_df = reader.load(
            [_GLOB_CHAR_PATTERN.sub(r"\\\g<0>", file.path) for file in new_batches]
        )
        return DeliveryBatch(
            name,
            self._in_window(name, payloads_df),
            [file.batch for file in new_batches],
        )

    def _in_window(self, name: str, df: DataFrame) -> DataFrame:
        if name in RECORD_ID_COLUMNS and self.loaded_from:
            df = df.filter(f"loaded_at >= {day_start(self.loaded_from)}")
        if name in RECORD_ID_COLUMNS and self.loaded_before:
            df = df.filter(f"loaded_at < {day_start(self.loaded_before)}")
        return df

    def _path_of(self, name: str) -> str:
        if not Folder(self.spark, self.path).contains(f"{name}.parquet"):
            raise NeedsDeliveries(
                f"This needs the deliveries of {name}, which {self.path} lacks."
            )
        return f"{self.path}/{name}.parquet"


def current(name: str, deliveries: DataFrame) -> DataFrame:
    """Deduplicate to the latest delivery per record; full-snapshot tables are returned unchanged."""
    if name not in RECORD_ID_COLUMNS:
        return deliveries
    if name in LARGE_TABLES:
        return top_n_per_key(deliveries, [RECORD_ID_COLUMNS[name]], "loaded_at DESC")
    return get_latest_records(deliveries, [RECORD_ID_COLUMNS[name]], "loaded_at")


def filter_since_first_match(deliveries: DataFrame, condition: str) -> DataFrame:
    """Return the deliveries loaded at or after the earliest one that matches `condition`.

    The predicate cannot be pushed below deduplication, because a later version of a record may no
    longer match. However, rows loaded before the first match can neither match nor supersede a
    match. For a recent date range, pruning them avoids scanning and shuffling most of the history.
    """
    [first_load_micros] = (
        deliveries.filter(condition).selectExpr("unix_micros(min(loaded_at))").first()
    )
    if first_load_micros is None:
        return deliveries.filter("false")
    return deliveries.filter(f"loaded_at >= timestamp_micros({first_load_micros})")
