"""Tests for incremental sheet loads, mixed-layout archives and quarantine reprocessing."""

from __future__ import annotations

import re
from hashlib import md5
from itertools import permutations

import pytest

from cropledger import execution
from cropledger.jobs.importing import import_files
from cropledger.jobs.sheet_loading import (
    load_mixed_layouts,
    load_sheet_rows,
    quarantine_rows,
    reprocess_quarantined_rows,
)
from cropledger.layouts import V1, V3
from cropledger.operators.detection import detect_layouts
from cropledger.operators.extraction import Extractor
from cropledger.plans.inputs import Inputs
from cropledger.plans.loading import load_archive
from cropledger.tables import (
    ARCHIVE_ROWS,
    FORECAST,
    HARVEST,
    LANDING_FILES,
    MOVEMENTS,
    PRODUCTS,
    REFUSED_ROWS,
    SHEET_ROWS,
    UPLOADS,
)
from tests.builders import (
    CATALOGUE_ROWS,
    make_sheet_rows,
    make_df,
    make_landing_file_row,
    make_report_filename,
    values,
    make_workbook,
    write_tables,
)

ARCHIVED_SHEET_ROWS = [
    *make_sheet_rows(
        {4: [[1001, "", "", 9, 0, 0, 1, 2, 50, "", " "]], "notes": [["x"]]}, "new", "v1"
    ),
    *make_sheet_rows(
        {
            4: [[1001, "", "", 9, 0, 0, 1, 8]],
            13: [["no", "品名", "", "", "kg", "order"]],
        },
        "mid",
    ),
    *make_sheet_rows(
        {
            10: [[1, 1001, "", "", 3, "上海"]],
            "forecast": [[1001, "", "", *range(1, 13)]],
        },
        "old",
    ),
    *make_sheet_rows({3: [[1001, "", "", 1, 2]]}, "any"),
]


def load(spark, rows, store, extractor) -> None:
    load_sheet_rows(make_df(spark, SHEET_ROWS, rows), store, extractor)
    quarantine_rows(make_df(spark, SHEET_ROWS, rows), store, extractor)


def test_overlapping_batches_load_each_workbook_row_exactly_once(
    spark, store, catalogues
):
    rows = make_sheet_rows(
        {
            3: [["品名"], [1001, "", "", 1, 2]],
            6: [["品名"], [1001, "", "", 1, 2, 3, 4, 5]],
        }
    )
    for batch in (rows[:2], rows, rows):
        load(spark, batch, store, Extractor(V3, catalogues))
    assert values(store.read(MOVEMENTS), "sheet row_no") == [(3, 1), (6, 1)]
    assert values(store.read(REFUSED_ROWS), "row_no reason") == [(0, "header")] * 2
    assert store.current().number == 4


def test_archive_load_uses_detected_layouts(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, {**CATALOGUE_ROWS, ARCHIVE_ROWS: ARCHIVED_SHEET_ROWS}
    )
    assert values(load_archive(spark, input_dir)) == [
        ("any", None, 0, 0, 0, 1, 0, 0, 0),
        ("mid", "v2", 0, 1, 0, 1, 0, 8, 0),
        ("new", "v3", 0, 1, 0, 1, 0, 6, 0),
        ("old", "v1", 0, 1, 1, 0, 0, 0, 10),
    ]


def test_mixed_layout_load_quarantines_unknown_layouts_and_is_idempotent(
    spark, store, catalogues
):
    for _ in range(2):
        load_mixed_layouts(
            make_df(spark, ARCHIVE_ROWS, ARCHIVED_SHEET_ROWS), store, catalogues
        )
    assert values(store.read(UPLOADS), "upload_id") == [("mid",), ("new",), ("old",)]
    quarantined_rows = values(store.read(REFUSED_ROWS), "upload_id reason")
    assert quarantined_rows == [("any", "unknown_layout"), ("mid", "header")]
    assert store.current().number == 1


def test_reprocessing_with_corrected_catalogues_loads_only_matching_layout(
    spark, store, catalogues, tmp_path
):
    sheets = {
        3: [[9999, "", "", 1, 2], [8888, "", "", 1, 2]],
        "forecast": [[9999, "", "", 6]],
    }
    v1_rows = make_sheet_rows(
        {"harvest": [[1, 9999, "", "", "", "A1", "", "Li", 5, 1]]}, "old"
    )
    load(spark, make_sheet_rows(sheets), store, Extractor(V3, catalogues))
    load(spark, v1_rows, store, Extractor(V1, catalogues))
    corrected_catalogues = CATALOGUE_ROWS | {PRODUCTS: [("9999", "okra", 3)]}
    corrected_catalogues = Inputs(
        spark, write_tables(tmp_path / "new", corrected_catalogues)
    ).catalogues

    version = store.current().number
    assert [
        reprocess_quarantined_rows(store, corrected_catalogues) for _ in range(2)
    ] == [2, 0]
    assert store.current().number == version + 1
    assert values(store.read(MOVEMENTS), "farm stamp standard_waste") == [
        ("北京", "2016041521", 2)
    ]
    assert values(store.read(FORECAST), "product_name day_1") == [("okra", 6)]
    assert values(store.read(REFUSED_ROWS), "upload_id row_no") == [
        ("old", 0),
        ("u", 1),
    ]

    assert reprocess_quarantined_rows(store, corrected_catalogues, V1) == 1
    assert values(store.read(HARVEST), "plot harvest_kg") == [("A1", 5)]


RECEIPT_ROW = [1, 1001, "", "", 10.0]
HARVEST_ROW = [1, 1001, "", "", "A1", "", "Li", 5, 0, "PO1"]
NEW_LAYOUT_STOCK_SHEETS = {4: [[1001, "", "", 9, 0, 0, 1, 2, 6]]}
OLD_LAYOUT_HARVEST_SHEETS = {
    "harvest": [[1, 1001, "", "", "", "A1", 42475, "Li", 5, 1]]
}
HEADER_ROW = ["no", "品名", "", "", "kg", "from"]

LAYOUT_DETECTION_CASES = {
    "loss before origin": ({5: [[*RECEIPT_ROW, 2.0, "上海", ""]]}, "v3"),
    "loss but a cell short": ({5: [[*RECEIPT_ROW, 2.0, "上海"]]}, None),
    "origin before order": ({5: [[*RECEIPT_ROW, "上海", "DB1", "", ""]]}, "v2"),
    "origin or order": ({5: [[*RECEIPT_ROW, "", "上海", ""]]}, None),
    "blank order": ({5: [[*RECEIPT_ROW, "上海", ""]]}, None),
    "captioned blank order": (
        {5: [[*HEADER_ROW, "order"], [*RECEIPT_ROW, "上海", ""]]},
        "v2",
    ),
    "no area": ({"harvest": [HARVEST_ROW], 13: [[*RECEIPT_ROW, "SO1"]]}, None),
    "area": ({"harvest": [[*HARVEST_ROW, 3]], 13: [[*RECEIPT_ROW, "SO1"]]}, "v3"),
    "picker in place of weight": (OLD_LAYOUT_HARVEST_SHEETS, "v1"),
    "spoilt figures": ({5: [[*RECEIPT_ROW[:4], "１２", " 2kg", "上海", ""]]}, "v3"),
    "one odd line": (
        {5: [[*RECEIPT_ROW, "none", "上海", ""], *[[*RECEIPT_ROW, 1, "上海", ""]] * 2]},
        "v3",
    ),
    "uncaptioned remark": (
        OLD_LAYOUT_HARVEST_SHEETS
        | {5: [HEADER_ROW, [*RECEIPT_ROW, "上海", "came late"]]},
        "v1",
    ),
    "a narrow sheet": (
        NEW_LAYOUT_STOCK_SHEETS | {"harvest": [[*HARVEST_ROW, 3]], 5: [RECEIPT_ROW]},
        "v3",
    ),
    "mixed": (
        NEW_LAYOUT_STOCK_SHEETS
        | {"harvest": [[*HARVEST_ROW, 3]], 5: [[*RECEIPT_ROW, "上海", "DB1"]]},
        None,
    ),
    "unknown sheets": ({"notes": [["x"], []]}, None),
}


def test_layout_detection_uses_cell_types_and_ignores_blanks(spark):
    rows = [
        row
        for case_name, (sheets, _) in LAYOUT_DETECTION_CASES.items()
        for row in make_sheet_rows(sheets, case_name)
    ]
    detected_layouts = values(
        detect_layouts(make_df(spark, SHEET_ROWS, rows)), "upload_id detected_layout"
    )
    assert dict(detected_layouts) == {
        case_name: layout for case_name, (_, layout) in LAYOUT_DETECTION_CASES.items()
    }


def test_receipts_without_order_numbers_keep_loss_and_origin(spark, store, catalogues):
    rows = make_sheet_rows(LAYOUT_DETECTION_CASES["loss before origin"][0])
    load_mixed_layouts(make_df(spark, ARCHIVE_ROWS, rows), store, catalogues)
    stored_rows = values(
        store.read(MOVEMENTS), "transfer_loss premium_origin transfer_order"
    )
    assert stored_rows == [(2, "上海", "")]


@pytest.mark.parametrize("sent_again", [True, False])
def test_quarantined_workbook_is_reprocessed_when_later_sheet_identifies_layout(
    spark, store, catalogues, sent_again
):
    first_batch = make_sheet_rows(
        {3: [["品名"], [1001, "", "", 1, 2]], "notes": [["x"]]}
    )
    for batch in (
        first_batch,
        first_batch * sent_again + make_sheet_rows(NEW_LAYOUT_STOCK_SHEETS),
        first_batch[:2],
    ):
        load_mixed_layouts(make_df(spark, ARCHIVE_ROWS, batch), store, catalogues)
    assert values(store.current().read_facts(MOVEMENTS), "sheet row_no") == [
        (3, 1),
        (4, 0),
    ]
    assert values(store.read(REFUSED_ROWS), "row_no reason") == [(0, "header")]
    assert store.current().number == 2


def test_later_sheets_inherit_workbook_layout_unless_incompatible(
    spark, store, catalogues
):
    ambiguous_sheets = {5: [[*RECEIPT_ROW, "", "上海", ""]]}
    old_layout_sheets = {7: [[*RECEIPT_ROW, "广州", "DB1"]]}
    for sheets in (NEW_LAYOUT_STOCK_SHEETS, ambiguous_sheets, old_layout_sheets):
        load_mixed_layouts(
            make_df(spark, ARCHIVE_ROWS, make_sheet_rows(sheets)), store, catalogues
        )
    assert values(store.read(MOVEMENTS), "sheet premium_origin") == [
        (4, None),
        (5, "上海"),
    ]
    assert values(store.read(REFUSED_ROWS), "reason") == [("unknown_layout",)]


@pytest.mark.parametrize(
    "order", list(permutations(["load", "refuse", "import"])), ids="-".join
)
def test_facts_and_quarantine_stay_disjoint_in_any_job_order(
    spark, store, catalogues, tmp_path, order
):
    sheets = {3: [[code, "", "", 1, 2] for code in (1001, 9999, 8888)]}
    sheet_rows_df = make_df(
        spark,
        SHEET_ROWS,
        make_sheet_rows(sheets, md5(make_report_filename().encode()).hexdigest()),
    )
    files_df = make_df(
        spark,
        LANDING_FILES,
        [make_landing_file_row(make_report_filename(), make_workbook(sheets))],
    )
    alternate = write_tables(
        tmp_path / "other", CATALOGUE_ROWS | {PRODUCTS: [("9999", "okra", 3)]}
    )
    alternate = Extractor(V3[2:3], Inputs(spark, alternate).catalogues)
    jobs = {
        "load": lambda: load_sheet_rows(sheet_rows_df, store, alternate),
        "refuse": lambda: quarantine_rows(sheet_rows_df, store, alternate),
        "import": lambda: import_files(files_df, store, catalogues),
    }
    for job_name in order:
        jobs[job_name]()
        row_numbers = [
            row_no
            for table in (MOVEMENTS, REFUSED_ROWS)
            for row_no in values(store.read(table), "row_no")
        ]
        assert len(row_numbers) == len(set(row_numbers))
    assert len(row_numbers) == 3


def test_large_key_sets_are_not_broadcast_regardless_of_file_size(
    spark, store, catalogues, tmp_path, monkeypatch, write_plans
):
    monkeypatch.setattr(execution, "WEIGHED_LIMIT_BYTES", -1)
    rows = make_sheet_rows({3: [["品名"], [1001, "", "", 1, 2], [7777, "", "", 1, 2]]})
    load(spark, rows, store, Extractor(V3, catalogues))
    products = [*CATALOGUE_ROWS[PRODUCTS], ("7777", "kale", 1)]
    corrected_dir = write_tables(
        tmp_path / "corrected", {**CATALOGUE_ROWS, PRODUCTS: products}
    )
    assert (
        reprocess_quarantined_rows(store, Inputs(spark, corrected_dir).catalogues) == 1
    )
    assert values(store.read(MOVEMENTS), "row_no") == [(1,), (2,)]
    assert values(store.read(REFUSED_ROWS), "row_no reason") == [(0, "header")]
    join_strategies = re.findall(r"(\w+Join) .*Left(?:Anti|Semi)", "".join(write_plans))
    assert set(join_strategies) == {"SortMergeJoin"}


def test_layout_detection_uses_one_shuffle(spark):
    layouts_df = detect_layouts(make_df(spark, SHEET_ROWS, ARCHIVED_SHEET_ROWS))
    assert (
        layouts_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    expected = [("any", None), ("mid", "v2"), ("new", "v3"), ("old", "v1")]
    assert values(layouts_df, "upload_id detected_layout") == expected
