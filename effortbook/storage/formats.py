"""File formats with read and write options that round-trip data losslessly."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options."""

    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession, schema: str | StructType) -> DataFrameReader:
        """Return a reader for this format with an explicit schema."""
        return spark.read.format(self.name).schema(schema).options(**self.read_options)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for `df` that fails if the output path already exists."""
        return df.write.format(self.name).options(**self.write_options)


COMPRESSION = "zstd"

PARQUET = FileFormat("parquet", write_options={"compression": COMPRESSION})

# A non-splittable file is read by a single task, so cap its size.
_FILE_SIZE_OPTIONS = {"maxRecordsPerFile": "250000"}

# Uncompressed JSON repeats every field name and is about 15 times the size of Parquet.
JSON_LINES = FileFormat(
    "json",
    read_options={"mode": "FAILFAST"},
    write_options={
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        **_FILE_SIZE_OPTIONS,
    },
)

_CSV_DIALECT = {"header": "true", "escape": '"', "encoding": "UTF-8"}

# Null is written as an empty field and the empty string as "". The reader parses both as null
# unless nullValue is a sentinel that never occurs in text, such as the noncharacter U+FFFF.
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": "true",
    "nullValue": "\uffff",
    "mode": "FAILFAST",
}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_FILE_SIZE_OPTIONS,
}

# An explicit line separator preserves carriage returns inside values.
CSV = FileFormat("csv", {**_CSV_READ_OPTIONS, "lineSep": "\n"}, _CSV_WRITE_OPTIONS)

# Spreadsheet exports may use LF or CRLF. Their headers are validated against the schema.
SHEET_CSV = FileFormat(
    "csv", {**_CSV_READ_OPTIONS, "enforceSchema": "false"}, _CSV_WRITE_OPTIONS
)
