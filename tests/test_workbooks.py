"""Tests for workbook decoding. The corrupt files are synthetic."""

from __future__ import annotations

import sys
from contextlib import nullcontext
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from cropledger.plans.intake import ingest_binary_xls, list_unreadable_files
from cropledger.sources.decoders import XLS_SIGNATURE, decode_any
from cropledger.sources.workbooks import format_cell, decode_files, get_sheet_rows
from cropledger.tables import LANDING_FILES, UPLOADS
from tests.builders import (
    CATALOGUE_ROWS,
    make_df,
    make_landing_file_row,
    make_report_filename,
    make_small_workbook,
    values,
    make_workbook,
    write_tables,
)
from tests.odd_tables import MALFORMED_CONTENT


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        (2.9999999999999996, "3.0"),
        (-12.0, "-12.0"),
        (0.0001, "0.0001"),
        (5e-05, "5e-05"),
        (1.4210854715202004e-14, "1.42108547152e-14"),
        (999999999999.0, "999999999999.0"),
        (999999999999.9, "1e+12"),
        (None, ""),
        ("1.50", "1.50"),
    ],
)
def test_formats_cells_as_strings(cell, text):
    assert format_cell(cell) == text


def test_lists_only_corrupt_files_as_unreadable(spark, tmp_path):
    corrupt_contents = [
        *MALFORMED_CONTENT,
        b'{"sheets": [{"name": "a", "rows": [[NaN]]}]}',
        b'{"sheets": [{"name": "a", "rows": [["\\ud800"]]}]}',
        b'{"sheets": [{"name": "a", "rows": [[1, 0], [true]]}]}',
        b"[" * 100_000,
    ]
    corrupt_files = [
        make_landing_file_row(f"bad{index:02}", content)
        for index, content in enumerate(corrupt_contents)
    ]
    valid_files = [
        make_landing_file_row("empty", make_workbook({})),
        make_landing_file_row("good", make_small_workbook(1)),
    ]
    unreadable_df = list_unreadable_files(
        spark, write_tables(tmp_path, {LANDING_FILES: corrupt_files + valid_files})
    )
    assert values(unreadable_df.filter("length(error) > 0"), "path") == [
        file[:1] for file in corrupt_files
    ]


def test_decoding_preserves_all_rows_of_large_workbooks(spark):
    rows_by_path = {
        f"book{size}": [[f"{size}-{n}"] for n in range(size)] for size in (25_000, 0, 3)
    }
    files = [
        make_landing_file_row(path, make_workbook({"sheet": rows}))
        for path, rows in rows_by_path.items()
    ]
    decoded_df = get_sheet_rows(
        decode_files(make_df(spark, LANDING_FILES, files).coalesce(1))
    )
    expected = [
        (path, n, row)
        for path, rows in rows_by_path.items()
        for n, row in enumerate(rows)
    ]
    assert values(decoded_df, "path row_no cells") == sorted(expected)


def test_decode_files_accepts_custom_decoder(spark):
    def decode_lines(content):
        return [("text", [line.split(";") for line in content.decode().splitlines()])]

    files_df = make_df(spark, LANDING_FILES, [make_landing_file_row("a", b"x;y\nz")])
    decoded_df = get_sheet_rows(decode_files(files_df, decode_lines))
    assert values(decoded_df, "row_no cells") == [(0, ["x", "y"]), (1, ["z"])]


def test_missing_dependency_fails_job_instead_of_marking_files_unreadable(spark):
    def raise_import_error(_):
        raise ImportError("no such package")

    files_df = make_df(spark, LANDING_FILES, [make_landing_file_row("a", b"x")])
    with pytest.raises(PythonException, match="no such package"):
        decode_files(files_df, raise_import_error).collect()


def test_binary_xls_is_decoded_with_xlrd(monkeypatch):
    # Stub only the parts of the xlrd API that the decoder uses.
    sheet = SimpleNamespace(
        name="s", nrows=2, row_values=[["a", 1.0], ["", 2.5]].__getitem__
    )
    workbook = SimpleNamespace(sheets=lambda: [sheet])
    xlrd_stub = SimpleNamespace(
        open_workbook=lambda file_contents: nullcontext(workbook)
    )
    monkeypatch.setitem(sys.modules, "xlrd", xlrd_stub)
    assert decode_any(XLS_SIGNATURE + b"...") == [("s", [["a", 1.0], ["", 2.5]])]
    assert decode_any(make_workbook({"s": [[1]]})) == [("s", [[1.0]])]


def test_ingestion_reports_status_of_each_file_in_mixed_batch(spark, tmp_path):
    files = [
        make_landing_file_row(make_report_filename(), make_small_workbook(1)),
        make_landing_file_row(make_report_filename("上海"), b"\xff\xfe"),
        make_landing_file_row("notes.txt", b"x"),
    ]
    folder = write_tables(
        tmp_path, {**CATALOGUE_ROWS, UPLOADS: [], LANDING_FILES: files}
    )
    assert values(
        ingest_binary_xls(spark, folder), "fate path harvest_rows rejected_rows"
    ) == [
        ("loaded", make_report_filename(), 1, 2),
        ("not_xls", "notes.txt", 0, 0),
        ("unreadable", make_report_filename("上海"), 0, 0),
    ]
