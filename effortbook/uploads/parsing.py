"""Parse uploaded files into sheets of string cells.

File contents arrive as column values, each with its own header and delimiter, so Spark's file
readers cannot be used. Each file is parsed within its row, without a shuffle.

A parsed sheet is one row of `upload_id`, `sheet_number`, `table_suffix`, `columns`, `json_columns`
(whether each column holds nested values), `records` (arrays of cells) and `rejection` (the reason
the sheet is invalid, or null).
"""

from pyspark.sql import DataFrame

from effortbook.functions.sql import (
    with_pushdown_barrier,
    each,
    null_to_false,
    deduplicate_keep_last,
    let,
    literal,
    aliased_columns,
    is_in,
    struct_of,
)
from effortbook.functions.text import column_name, to_snake_case
from effortbook.uploads.json_files import split_json_records

FILE_TYPE_EXPR = "IF(contains(file_name, '.'), lower(substring_index(file_name, '.', -1)), 'unknown')"

# A workbook's sheets arrive as CSV text.
CSV_FILE_TYPES = ("csv", "xlsx")

# Placeholder that spreadsheet exports write for missing values.
NAN_MARKER = "nan"

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_DELIMITER_PLACEHOLDER = "<delimiter>"
_FIELD_PATTERN = (
    rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?(?:[^{_DELIMITER_PLACEHOLDER}\r\n]++|\r(?!\n))*+'
)

_SHEET_KEY = ("upload_id", "sheet_number", "table_suffix")


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Parse all uploads with a supported file type into sheets."""
    return parse_csv_uploads(uploads).unionByName(parse_json_uploads(uploads))


def parse_csv_uploads(uploads: DataFrame) -> DataFrame:
    """Parse CSV files and workbooks into sheets. No record may have more fields than its header."""
    suffix = f"concat('__', {to_snake_case('sheet.sheet_name')})"
    sheets = (
        uploads.filter(is_in(FILE_TYPE_EXPR, CSV_FILE_TYPES))
        .selectExpr(
            "upload_id",
            "IF(length(csv_delimiter) = 1, csv_delimiter, ',') AS delimiter",
            "size(sheets) > 1 AS is_one_of_several",
            "posexplode(sheets) AS (place, sheet)",
        )
        .selectExpr(
            "upload_id",
            "place + 1 AS sheet_number",
            f"IF(is_one_of_several, {suffix}, '') AS table_suffix",
            f"{with_pushdown_barrier(_split_csv_lines('sheet.content'))} AS lines",
        )
    )
    # An unclosed quote consumes the rest of the file, so it can only occur in the last field.
    last_field = "element_at(element_at(lines, -1), -1)"
    unclosed_quote_pattern = literal(rf'\A"{_QUOTED_TEXT_PATTERN}\z')
    return sheets.select(
        *_SHEET_KEY,
        *aliased_columns(
            rejection=f"""
                CASE WHEN size(lines) = 0 THEN 'no header'
                     WHEN {last_field} RLIKE {unclosed_quote_pattern} THEN 'unclosed quote'
                     WHEN exists(lines, line -> size(line) > size(lines[0]))
                     THEN 'record longer than the header' END""",
            columns=each(
                "get(lines, 0)", lambda field: column_name(_unquote_field(field))
            ),
            json_columns=each("get(lines, 0)", lambda _: "false"),
            records=each(
                "slice(lines, 2, size(lines))", lambda line: each(line, _parse_csv_cell)
            ),
        ),
    )


def parse_json_uploads(uploads: DataFrame) -> DataFrame:
    """The one sheet of each JSON file, which must be an object or an array of objects."""
    objects = each("file.objects", _parse_json_cells)
    columns = "array_distinct(flatten(transform(objects, object -> map_keys(object))))"
    rejection = """
        CASE WHEN is_malformed THEN 'malformed JSON'
             WHEN columns IS NULL THEN 'neither an object nor an array of objects' END"""

    def is_nested(name: str) -> str:
        return null_to_false(
            f"exists(objects, object -> left(object[{name}], 1) IN ('{{', '['))"
        )

    def align_to_columns(cells: str) -> str:
        return each("columns", lambda name: _parse_json_cell(f"{cells}[{name}]"))

    return (
        uploads.filter(f"{FILE_TYPE_EXPR} = 'json'")
        .select("upload_id", split_json_records("get(sheets, 0).content").alias("file"))
        .select(
            "upload_id",
            "file.is_malformed",
            *aliased_columns(objects=with_pushdown_barrier(objects)),
        )
        .select("*", *aliased_columns(columns=with_pushdown_barrier(columns)))
        .select(
            "upload_id",
            *aliased_columns(
                sheet_number="1",
                table_suffix="''",
                rejection=rejection,
                columns="columns",
                json_columns=each("columns", is_nested),
                records=each("objects", align_to_columns),
            ),
        )
    )


def explode_sheet_records(sheets: DataFrame) -> DataFrame:
    """Return one row per record. `row_index` and `cells` are null for a rejected or empty sheet."""
    accepted_records = "IF(rejection IS NULL, records, NULL)"
    return sheets.selectExpr(
        "* EXCEPT (records)",
        f"posexplode_outer({accepted_records}) AS (row_index, cells)",
    )


def explode_sheet_cells(records: DataFrame) -> DataFrame:
    """Return one row per cell of `explode_sheet_records` output, padding short records with nulls."""
    return (
        records.filter("row_index IS NOT NULL")
        .selectExpr("*", "posexplode(columns) AS (column_index, column_name)")
        .selectExpr(
            *_SHEET_KEY,
            "row_index + 1 AS record_number",
            "column_index + 1 AS column_number",
            "column_name",
            "get(cells, column_index) AS cell_value",
            "json_columns[column_index] AS is_json_column",
        )
    )


def _split_csv_lines(content: str) -> str:
    """Build SQL that splits each non-empty line on the row's `delimiter`, leaving fields quoted."""

    def build_pattern(template: str) -> str:
        return rf"replace({literal(template)}, '{_DELIMITER_PLACEHOLDER}', concat('\\Q', delimiter, '\\E'))"

    text = f"regexp_replace(coalesce({content}, ''), {literal(_BYTE_ORDER_MARK)}, '')"
    line_pattern = build_pattern(
        f"{_FIELD_PATTERN}(?:{_DELIMITER_PLACEHOLDER}{_FIELD_PATTERN})*+"
    )
    lines = f"array_remove(regexp_extract_all({text}, {line_pattern}, 0), '')"
    return let(
        build_pattern(f"{_DELIMITER_PLACEHOLDER}({_FIELD_PATTERN})"),
        lambda field_pattern: each(
            lines,
            lambda line: f"regexp_extract_all(concat(delimiter, {line}), {field_pattern}, 1)",
        ),
    )


def _unquote_field(field: str) -> str:
    pattern = literal(rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)')
    quoted_text = f"""replace(regexp_extract({field}, {pattern}, 1), '""', '"')"""
    trailing_text = f"regexp_extract({field}, {pattern}, 2)"
    return f"""IF(startswith({field}, '"'), concat({quoted_text}, {trailing_text}), {field})"""


def _parse_csv_cell(field: str) -> str:
    return _null_if_in(_unquote_field(field), ["", NAN_MARKER])


def _parse_json_cells(members: str) -> str:
    """Build SQL for a map from an object's normalized keys to its raw values."""
    normalized_entries = each(
        members,
        lambda member: struct_of(
            key=column_name(_decode_json_value(f"{member}.key")),
            value=f"{member}.value",
        ),
    )
    return f"map_from_entries({deduplicate_keep_last(normalized_entries, 'key')})"


def _parse_json_cell(json: str) -> str:
    return _null_if_in(let(json, _decode_json_value), [NAN_MARKER])


def _decode_json_value(json: str) -> str:
    """Build SQL that decodes JSON strings, maps JSON null to NULL and keeps other values verbatim."""
    return f"""CASE WHEN startswith({json}, '"') THEN string(try_parse_json({json}))
                    WHEN {json} != 'null' THEN {json} END"""


def _null_if_in(text: str, null_markers: list[str]) -> str:
    return let(text, lambda value: f"IF({is_in(value, null_markers)}, NULL, {value})")
