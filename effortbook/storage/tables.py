"""File-based tables with atomic commits.

Spark's overwrite mode clears a folder before writing, so a failed job loses the table and a job
cannot overwrite its own input. Here every write goes to a new folder, and a small version file then
records the current folder of each partition:

    write_id=w3fa1.../period=2026-05/part-....parquet
    _versions/00000002.json

Only the latest version file is read. Files are never modified or deleted in place, and a table
supports only one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from effortbook.functions.sql import identifier, literal
from effortbook.operators.frames import union_by_name
from effortbook.storage.folders import Folder
from effortbook.storage.formats import PARQUET, FileFormat
from effortbook.storage.journals import Journal
from effortbook.storage.layout import ID_BLOCK_COLUMN, Layout
from effortbook.storage.scratch import Scratch
from effortbook.threads import map_concurrently

# A partition is identified by its column values as strings, joined by "/". None represents a null
# value or an unpartitioned table.
Partitions = Collection[str | None]

_WRITE_PREFIX = "write_id=w"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table's metadata. Version 0 means that the table has never been written."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    layout: Layout = Layout()
    folders: list[str] = field(default_factory=list)
    properties: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return [column["name"] for column in self.schema.get("fields", [])]

    def folders_of(self, partitions: Partitions | None) -> list[str]:
        """Return the folders of the given partitions, or of all partitions if None."""
        return [
            folder
            for folder in self.folders
            if partitions is None or _parse_partition(folder) in partitions
        ]

    def partitions_in(self, blocks: Collection[int]) -> set[str]:
        """Return the partitions that contain the given blocks of a table bucketed by key."""
        block_ids = set(map(str, blocks))
        return {
            _parse_partition(folder)
            for folder in self.folders
            if _parse_partition_values(folder)[-1] in block_ids
        }


class Table:
    """A versioned table stored in a folder. `layout` is a `Layout` or a partition column name.

    Every write accepts keyword `properties`, which are committed with the data and retained until
    overwritten. Jobs use them to track where to resume. A write is committed only after `ready`
    returns, so a table can wait for other tables without delaying its own computation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout | str | None = None,
        file_format: FileFormat = PARQUET,
        ready: Callable[[], object] = lambda: None,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._layout = Layout(layout) if isinstance(layout, str) else layout
        self._format = file_format
        self._ready = ready
        self._versions = Folder(spark, f"{self.path}/_versions")

    def version(self) -> TableVersion:
        """Return the latest committed version."""
        number = self._latest_number()
        if not number:
            return TableVersion()
        metadata = json.loads(self._versions.read_text(_version_file_name(number)))
        return TableVersion(**metadata | {"layout": Layout(**metadata["layout"])})

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._has_version(1)

    def properties(self) -> dict:
        """Return the properties recorded by all writes so far."""
        return self.version().properties

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all). Later writes are not visible."""
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        schema = StructType.fromJson(version.schema)
        reader = self._format.reader(self.spark, schema)
        paths = [f"{self.path}/{folder}" for folder in version.folders_of(partitions)]
        if not (version.layout.partition_by and paths):
            return reader.load(paths)
        df = reader.option("basePath", self.path).load(paths)
        return df.selectExpr(*map(identifier, schema.names))

    @contextmanager
    def bucketed(self, partitions: Partitions | None = None) -> Iterator[DataFrame]:
        """Like `read`, but as a context manager that exposes any block column and bucketing.

        Spark gets bucketing metadata only from its catalog, so the files are temporarily registered
        there as an external table.
        """
        if not self.version().layout.key:
            yield self.read(partitions)
            return
        with self._catalog_entry() as name:
            for statement in self.definition(name, partitions):
                self.spark.sql(statement)
            yield self.spark.table(name)

    def definition(
        self,
        name: str,
        partitions: Partitions | None = None,
        comments: Mapping[str, str] | None = None,
        clauses: str = "",
    ) -> list[str]:
        """Return the DDL statements that register the current files as an external table."""
        version = self.version()
        root = Folder(self.spark, self.path).uri("")
        layout = version.layout
        fields = StructType.fromJson(version.schema).toNullable().fields
        if layout.key:
            fields.append(StructField(ID_BLOCK_COLUMN, LongType()))
            clauses += f" CLUSTERED BY ({layout.key}) INTO {layout.buckets} BUCKETS"
        for column in fields:
            comment = (comments or {}).get(column.name)
            column.metadata = {"comment": comment} if comment else {}
        create_sql = f"CREATE TABLE {name} ({StructType(fields).toDDL()}) USING parquet {clauses}"
        if not layout.partition_columns:
            return [f"{create_sql} LOCATION {literal(f'{root}/{version.folders[0]}')}"]

        def build_partition_clause(folder: str) -> str:
            values = (
                literal(value) if value else "NULL"
                for value in _parse_partition_values(folder)
            )
            partition_spec = ", ".join(
                map(" = ".join, zip(layout.partition_columns, values))
            )
            return (
                f"\nPARTITION ({partition_spec}) LOCATION {literal(f'{root}/{folder}')}"
            )

        create_sql += f" PARTITIONED BY ({', '.join(layout.partition_columns)})"
        create_sql += f" LOCATION {literal(root)}"
        partition_clauses = "".join(
            map(build_partition_clause, version.folders_of(partitions))
        )
        return (
            [create_sql, f"ALTER TABLE {name} ADD{partition_clauses}"]
            if partition_clauses
            else [create_sql]
        )

    def replace(
        self,
        rows: DataFrame,
        newest_by: str | None = None,
        gather: bool = True,
        sized_by: DataFrame | None = None,
        **properties,
    ) -> None:
        """Overwrite the entire table with `rows`.

        With `newest_by`, a table bucketed by key is deduplicated to the row with the greatest value
        in that column per key. Set `gather=False` to skip the shuffle if the input already produces
        well-sized files. To bound the shuffle's task size, pass a DataFrame with roughly the same
        keys as `sized_by`.
        """
        current_version = self.version()
        layout = self._layout_after(current_version)
        if sized_by is None and layout.has_fixed_blocks(rows):
            sized_by = rows
        output_df = layout.with_block(rows)
        if newest_by:
            output_df = layout.gather_newest(output_df, newest_by, sized_by)
        elif gather:
            output_df = layout.gather(output_df, sized_by)
        written_folders = self._write(output_df, layout)
        self._publish(current_version, rows.schema, layout, written_folders, properties)

    def gathered(self, rows: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
        """Repartition `rows` as `replace` would, so that columns can be added after the shuffle."""
        layout = self._layout_after(self.version())
        return layout.gather(layout.with_block(rows), sized_by).drop(ID_BLOCK_COLUMN)

    def replace_partitions(
        self,
        rows: DataFrame | list[DataFrame],
        partitions: Partitions,
        gather: bool = True,
        **properties,
    ) -> None:
        """Overwrite the given partitions with `rows`, leaving all other partitions untouched.

        `rows` may be a list of DataFrames that cover disjoint table partitions and already have one
        bucket per task. These are written concurrently, without the `gather` shuffle.
        """
        current_version = self.version()
        is_prebucketed = isinstance(rows, list)
        layout = current_version.layout
        dfs = rows if is_prebucketed else [rows]
        if not current_version.number:
            self.replace(union_by_name(dfs), gather=gather, **properties)
            return

        def write(df: DataFrame) -> list[str]:
            output_df = layout.with_block(df)
            if gather and not is_prebucketed:
                output_df = layout.gather(output_df)
            return self._write(output_df, layout)

        folders = [
            folder
            for folder in current_version.folders
            if _parse_partition(folder) not in partitions
        ]
        if partitions:
            for written_folders in map_concurrently(self.spark, write, dfs):
                folders += written_folders
        self._publish(current_version, dfs[0].schema, layout, folders, properties)

    def data_folders(self) -> list[str]:
        """Return the current data folders, for tools that read the files directly."""
        return [f"{self.path}/{folder}" for folder in self.version().folders]

    def obsolete_folders(self) -> list[str]:
        """Return folders of superseded or failed writes, for a retention job to delete between runs."""

        def find_unreferenced(
            path: str, referenced_paths: list[list[str]]
        ) -> Iterator[str]:
            for name in Folder(self.spark, path).names():
                subpaths = [rest for first, *rest in referenced_paths if first == name]
                if "=" in name and not subpaths:
                    yield f"{path}/{name}"
                elif any(subpaths):
                    yield from find_unreferenced(f"{path}/{name}", subpaths)

        return list(
            find_unreferenced(
                self.path, [folder.split("/") for folder in self.version().folders]
            )
        )

    def _layout_after(self, current_version: TableVersion) -> Layout:
        return (self._layout or current_version.layout).sized_for(self.spark)

    def _has_version(self, number: int) -> bool:
        return self._versions.contains(_version_file_name(number))

    def _latest_number(self) -> int:
        """Find the latest version by binary search, as streaming tables have too many to list."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda number: not self._has_version(number),
        )
        return first_missing - 1

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique name for an external table, and drop it on exit. Its files are kept."""
        name = f"effortbook_{uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    def _write(self, rows: DataFrame, layout: Layout) -> list[str]:
        """Write `rows` to a new folder and return the partition folders created."""
        folders = [f"{_WRITE_PREFIX}{uuid4().hex}"]
        writer = self._format.writer(rows).partitionBy(layout.partition_columns)
        writer = writer.options(path=Folder(self.spark, self.path).uri(folders[0]))
        if layout.key:
            writer = writer.bucketBy(layout.buckets, layout.key).options(
                **layout.write_options
            )
            with self._catalog_entry() as name:
                writer.sortBy(*layout.lookup_columns, layout.key).saveAsTable(name)
        else:
            writer.save()
        for _ in layout.partition_columns:
            folders = [
                f"{folder}/{name}"
                for folder in folders
                for name in Folder(self.spark, f"{self.path}/{folder}").names()
                if "=" in name
            ]
        return folders

    def _publish(
        self,
        current_version: TableVersion,
        schema: StructType,
        layout: Layout,
        folders: list[str],
        new_properties: dict,
    ) -> None:
        self._ready()
        new_version = TableVersion(
            current_version.number + 1,
            schema.jsonValue(),
            layout,
            folders,
            current_version.properties | new_properties,
        )
        self._versions.publish_text(
            _version_file_name(new_version.number), json.dumps(asdict(new_version))
        )


class Store:
    """A folder of tables. Without a path, it uses scratch storage that is removed on exit."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/") if path else Scratch(spark).path

    def table(
        self, name: str, partition_by: Layout | str | None = None, **options
    ) -> Table:
        """Return the named table, which may not exist yet."""
        return Table(self.spark, f"{self.path}/{name}", partition_by, **options)

    def journal(self, name: str) -> Journal:
        """Return the named journal, which may not have any entries yet."""
        return Journal(self.spark, f"{self.path}/{name}")

    def save(
        self, name: str, rows: DataFrame, partition_by: Layout | str | None = None
    ) -> DataFrame:
        """Overwrite the named table with `rows` and read it back."""
        table = self.table(name, partition_by)
        table.replace(rows)
        return table.read()


def _version_file_name(number: int) -> str:
    return f"{number:08d}.json"


def _parse_partition_values(folder: str) -> list[str]:
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:])
    return ["" if value == _NULL_PARTITION else value for value in values]


def _parse_partition(folder: str) -> str | None:
    return "/".join(_parse_partition_values(folder)) or None
