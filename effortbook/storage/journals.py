"""Logs and other append-only tables, stored as plain Parquet that any tool can read."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from effortbook.storage.folders import Folder

_ENTRY_COLUMN = "entry"


class Journal:
    """A Parquet table partitioned by `entry` number, with each entry committed atomically.

    Writes are idempotent per entry. A job that derives entry numbers from its progress, such as a
    streaming batch ID, can retry a write after a restart without duplicating rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def numbers(self) -> list[int]:
        """Return the entry numbers in ascending order."""
        name_parts = (name.partition("=") for name in self._folder.names())
        return sorted(
            int(number) for column, _, number in name_parts if column == _ENTRY_COLUMN
        )

    def has(self, entry_number: int) -> bool:
        """Return whether an entry has been written."""
        return self._folder.contains(f"{_ENTRY_COLUMN}={entry_number}")

    def write(self, entry_number: int, df: DataFrame) -> DataFrame:
        """Write `df` as an entry, archiving any previous attempt, and return the stored rows."""
        temp_name = f"_draft-{uuid4().hex}"
        df.write.parquet(f"{self.path}/{temp_name}")
        self._folder.supersede(f"{_ENTRY_COLUMN}={entry_number}", temp_name)
        return self.read([entry_number], df.schema)

    def append(self, df: DataFrame) -> DataFrame:
        """Write `df` as the next entry."""
        return self.write(max(self.numbers(), default=0) + 1, df)

    def read(
        self, entry_numbers: Iterable[int] | None = None, schema=None
    ) -> DataFrame:
        """Read the given entries, or all by default. `schema` is required if there are none."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        if entry_numbers is None:
            return reader.parquet(self.path).drop(_ENTRY_COLUMN)
        return reader.parquet(
            *(f"{self.path}/{_ENTRY_COLUMN}={number}" for number in entry_numbers)
        )

    def stream(self, schema: str) -> DataFrame:
        """Read the entries as a streaming DataFrame."""
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(f"{self.path}/{_ENTRY_COLUMN}=*")
