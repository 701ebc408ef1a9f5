"""Tests for upload parsing and versioning. All file contents are synthetic."""

import csv
import json
import re
from io import StringIO

import pyarrow.parquet as pq
import pytest

from effortbook.uploads import queries
from effortbook.uploads.archive import UploadArchive, sheet_to_table, store_sheets
from effortbook.uploads.parsing import parse_uploads
from tests.comparison import collect_sorted_rows
from tests.odd_deliveries import make_deliveries_df


def make_upload_request(
    upload_id: int, content: str | None = None, file_name: str = "plan.csv", **overrides
) -> dict:
    sheets = [{"content": content}]
    return {
        "upload_id": upload_id,
        "dataset": "plan",
        "file_name": file_name,
        "sheets": sheets,
        **overrides,
    }


def normalize_name(name: str | None) -> str:
    return re.sub("[^a-z0-9]+", "_", (name or "").lower()).strip("_")


def parse_csv_cells(upload: dict):
    """An upload's cells by Python's CSV reader. An unclosed quote swallows the added last line."""
    sheets = [sheet or {} for sheet in upload["sheets"] or []]
    delimiter = (
        upload["csv_delimiter"] if len(upload["csv_delimiter"] or "") == 1 else ","
    )
    for sheet_number, sheet in enumerate(sheets, 1):
        text = (sheet.get("content") or "").removeprefix(
            "\N{BYTE ORDER MARK}"
        ) + "\nend"
        *rows, last_row = filter(
            None, csv.reader(StringIO(text, newline=""), delimiter=delimiter)
        )
        if last_row != ["end"] or any(len(row) > len(rows[0]) for row in rows):
            continue
        suffix = (
            f"__{normalize_name(sheet.get('sheet_name'))}" if len(sheets) > 1 else ""
        )
        for record_number, row in enumerate(rows[1:], 1):
            for i, header in enumerate(rows[0]):
                cell = row[i] if i < len(row) and row[i] not in ("", "nan") else None
                position = (upload["upload_id"], sheet_number, record_number, i + 1)
                yield *position, suffix, normalize_name(header) or "col", cell


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_csv_cells_match_python_csv_reader(spark, request, data):
    folder = request.getfixturevalue(data)
    expected = [
        cell
        for row in pq.read_table(f"{folder}/uploads.parquet")
        .sort_by("upload_id")
        .to_pylist()
        if (row["file_name"] or "").lower().endswith((".csv", ".xlsx"))
        for cell in parse_csv_cells(row)
    ]
    assert expected
    assert collect_sorted_rows(queries.upload_csv_files(spark, folder)) == expected


def test_supports_any_single_character_delimiter(spark):
    delimiters = "|\t^]\\-.& 😀"
    uploads = [
        make_upload_request(
            i, f'a{delimiter}b\n"1{delimiter}"{delimiter}2', csv_delimiter=delimiter
        )
        for i, delimiter in enumerate(delimiters)
    ]
    sheets_df = parse_uploads(make_deliveries_df(spark, "uploads", uploads))
    assert collect_sorted_rows(sheets_df, "upload_id", "records") == [
        (i, [[f"1{delimiter}", "2"]]) for i, delimiter in enumerate(delimiters)
    ]


def test_large_files_and_cells_are_not_truncated(spark):
    cell = 'a "long", \n cell ' * 50_000
    csv_text = "x\n" + "1\n" * 50_000 + '"' + cell.replace('"', '""') + '"'
    json_text = json.dumps([{"x": 1}] * 50_000 + [{"x": cell}])
    sheets_df = parse_uploads(
        make_deliveries_df(
            spark,
            "uploads",
            [
                make_upload_request(1, csv_text),
                make_upload_request(2, json_text, "plan.json"),
            ],
        )
    )
    assert (
        collect_sorted_rows(sheets_df, "size(records)", "element_at(records, -1)")
        == [(50_001, [cell])] * 2
    )


def test_sheets_read_back_as_tables_or_are_rejected_with_a_reason(spark, store):
    uploads = [
        make_upload_request(1, "Key,#,?\nA,nan"),
        make_upload_request(2, '[{"Cost (€)": 1.50}, {"Tags": [ "a" ]}]', "plan.json"),
        make_upload_request(3, "a\n1,2"),
        make_upload_request(4, 'a\n"open'),
        make_upload_request(5, "\n"),
        make_upload_request(6, '[{"a": 1}', "plan.json"),
        make_upload_request(7, '[{"a": 1}, 2]', "plan.json"),
    ]
    sheets_df = store_sheets(
        store, "sheets", parse_uploads(make_deliveries_df(spark, "uploads", uploads))
    )

    assert sheet_to_table(sheets_df, 1).toArrow().to_pylist() == [
        {"key": "A", "col": None, "col__3": None}
    ]
    assert collect_sorted_rows(sheet_to_table(sheets_df, 2), "cost", "tags") == [
        ("1.50", None),
        (None, '[ "a" ]'),
    ]
    assert collect_sorted_rows(
        store.table("sheets_rejected").read(), "upload_id", "rejection"
    ) == [
        (3, "record longer than the header"),
        (4, "unclosed quote"),
        (5, "no header"),
        (6, "malformed JSON"),
        (7, "neither an object nor an array of objects"),
    ]
    with pytest.raises(ValueError, match="unclosed quote"):
        sheet_to_table(sheets_df, 4)


def test_versions_are_published_and_rolled_back_without_duplicates(spark, store):
    archive = UploadArchive(store)
    long_csv = "n,m\n" + "\n".join(map(str, range(80)))
    requests = [
        make_upload_request(1, long_csv),
        make_upload_request(2, "n\ntwo"),
        make_upload_request(3, "n\nthree", activate=False),
    ]
    archive.submit(make_deliveries_df(spark, "uploads", requests))
    archive.create_view("plan")
    assert collect_sorted_rows(spark.sql("SELECT n FROM plan")) == [("two",)]
    assert collect_sorted_rows(archive.read("plan", version=3)) == [("three",)]

    archive.submit(
        make_deliveries_df(
            spark,
            "uploads",
            [
                *requests,
                make_upload_request(4, restore_version=1),
                make_upload_request(5, restore_version=4),
            ],
        )
    )
    assert collect_sorted_rows(
        archive.registry(), "version", "status", "is_published"
    ) == [
        (1, "active", True),
        (2, "archived", False),
        (3, "archived", False),
    ]
    previews_df = archive.previews()
    assert collect_sorted_rows(
        previews_df, "version", "record_number", "columns_json", "cells_json"
    ) == [(1, number + 1, '["n","m"]', f'["{number}",null]') for number in range(50)]
    assert collect_sorted_rows(
        archive.catalog(), "version", "records", "rejected_sheets"
    ) == [(1, 80, 0)]

    archive.submit(
        make_deliveries_df(spark, "uploads", [make_upload_request(6, 'n\n"open')])
    )
    assert collect_sorted_rows(
        archive.catalog(), "version", "records", "rejected_sheets"
    ) == [(4, 0, 1)]
    with pytest.raises(LookupError):
        archive.read("unknown")


def test_deeply_nested_value_in_large_json_does_not_hang_parser(spark):
    nested_value = "[" * 13 + "1.50" + "]" * 13
    content = "[" + '{"a": 1},' * 16_000 + f'{{"a": {nested_value}}}]'
    upload = {
        "upload_id": 1,
        "file_name": "long.json",
        "sheets": [{"content": content}],
    }
    sheets_df = parse_uploads(make_deliveries_df(spark, "uploads", [upload]))
    assert collect_sorted_rows(
        sheets_df, "size(records)", "element_at(records, -1)"
    ) == [(16_001, [nested_value])]
