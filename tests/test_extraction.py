"""Extraction tests on handwritten sheet rows. Cells are semicolon-delimited; ``_`` is a blank."""

from __future__ import annotations

import pytest

from cropledger.jobs.sheet_loading import load_sheet_rows
from cropledger.layouts import V1, V2, V3, with_required_orders, filter_sheets_by_tag
from cropledger.operators.extraction import Extractor, refused_rows, select_sheets
from cropledger.plans.inputs import Inputs
from cropledger.tables import FACT_TABLES, FORECAST, HARVEST, MOVEMENTS, SHEET_ROWS
from tests.builders import SHEET_NAMES, make_df, values


def sheet_rows(spark, *row_specs: tuple[int | str, str]):
    upload = ("u", "2016041521", "北京", "book.xls", "v3")
    rows = [
        (*upload, SHEET_NAMES[sheet], row_no, text.replace("_", "").split(";"))
        for row_no, (sheet, text) in enumerate(row_specs)
    ]
    return make_df(spark, SHEET_ROWS, rows)


def test_assigns_first_matching_rejection_reason(spark, catalogues):
    cases = [
        ("harvest", "_;品名代码;_", "header"),
        ("harvest", "title", "header"),
        ("harvest", "2.0;10020304;_;_;A2;_;_;_;_;_", None),
        ("harvest", "2.0;1001.0;_;_;甲;_;_;-2.9;_;_", None),
        ("harvest", "2.0;1001.0;_;_;甲;_;_;-3.0;_;_", "inactive"),
        ("harvest", "3.0;1001.0;_;_;_;_;_;_;_;_;2.0", "inactive"),
        ("harvest", "4.0;9999.0;_;_;A1;_;Li;5.0;_;_;_", "unknown_product"),
        ("harvest", "4.0;9999.0;_;_;A1;_;Li;5.0;_", "short_row"),
        (3, "1001.0;_;_;5.0;-5.0", "inactive"),
        (4, "1003.0;_;_;_;_;_;4.0;_;99.0", "inactive"),
        (5, "1.0;1001.0;_;_;_;0.5;上海;T1", None),
        (9, "1.0;1001.0;_;_;_;_;_;_;_;_;SO1", None),
        (11, "2001.0;_;_;1.0;2.0;3.0", None),
        (11, "1002.0;_;_;1.0;2.0;3.0", "unknown_product"),
        ("forecast", "合计;_;_;6.0", "header"),
        ("forecast", "1002.0;_;_;6.0", None),
        ("forecast", "1006.0;_;_;6.0", "unknown_product"),
    ]
    validated_df = Extractor(V3, catalogues).judge(
        sheet_rows(spark, *(case[:2] for case in cases))
    )
    assert values(validated_df, "row_no reason") == [
        (n, case[2]) for n, case in enumerate(cases)
    ]


def test_harvest_trims_text_truncates_quantities_and_derives_date_from_stamp(
    spark, catalogues
):
    rows_df = sheet_rows(
        spark, ("harvest", "1.0;1001.0;_;_; A1 ;42470.0;\tLi;12.34567;0.5; PO1")
    )
    facts_df = Extractor(V3, catalogues).extract(rows_df, HARVEST)
    assert values(
        facts_df, "sheet plot harvest_date picker production_order harvest_kg area"
    ) == [("book.xls", "A1", "2016-04-15", "Li", " PO1", 12.345, 0)]


def test_only_premium_stock_is_recomputed(spark, catalogues):
    rows_df = sheet_rows(
        spark,
        (4, "1001.0;_;_;10.0;5.0;2.0;4.0;1.0;99.0"),
        (4, "1002.0;_;_;1.0;_;_;4.0;_;_"),
        (6, "1001.0;_;_;10.0;5.0;2.0;4.0;99.0"),
        (4, "1002.0;_;_;9e14;9e14;_;_;_;_"),
    )
    facts_df = Extractor(V3, catalogues).extract(rows_df, MOVEMENTS)
    assert values(facts_df, "row_no premium_stock standard_stock") == [
        (0, 12, None),
        (1, -3, None),
        (2, None, 99),
        (3, None, None),
    ]


def test_forecasts_include_catalogue_names_and_allow_short_rows(spark, catalogues):
    rows_df = sheet_rows(
        spark, ("forecast", "1001.0;_;_;_;_;_;_;_;30.0"), ("forecast", "1008;_;_;6")
    )
    facts_df = Extractor(V3, catalogues).extract(rows_df, FORECAST)
    assert values(facts_df, "row_no product_name category_name day_1 month_1") == [
        (0, "carrot", "根茎类", 0, 30),
        (1, None, None, 6, 0),
    ]


def test_compat_mode_shifts_cells_after_embedded_commas(spark, catalogues):
    rows_df = sheet_rows(spark, ("harvest", "5.0;1001.0;_;_;A1;_;Li,Wu;5.0;1.0;PO2;_"))
    columns = "picker harvest_kg residue_kg production_order"
    default_df = Extractor(V3, catalogues).extract(rows_df, HARVEST)
    compat_df = Extractor(V3, catalogues, compat=True).extract(rows_df, HARVEST)
    assert values(default_df, columns) == [("Li,Wu", 5, 1, "PO2")]
    assert values(compat_df, columns) == [("Li", 0, 5, "1.0")]


def test_compat_mode_aborts_sheets_with_invalid_rows(spark, catalogues):
    rows_df = sheet_rows(
        spark,
        (3, "1001.0;_;_;8.0;0.5"),
        (3, "1001.0;_;_;8.0"),
        (3, "1002.0;_;_;8.0;0.5"),
        ("forecast", "1002.0;_;_;6.0"),
        ("forecast", "9999.0;_;_;_"),
        (2, "1001.0;_;_;1.0;2.0;3.0;7.0"),
    )
    assert values(
        refused_rows(Extractor(V3, catalogues, True).judge(rows_df)), "row_no reason"
    ) == [
        (1, "short_row"),
        (2, "sheet_aborted"),
        (3, "sheet_aborted"),
        (4, "inactive"),
    ]


def test_v1_layout_reads_harvest_date_from_cell(spark, catalogues):
    rows_df = sheet_rows(spark, ("harvest", "1.0;1001.0;_;_;_;A1; 42475.0;Li;5.0;1.0"))
    facts_df = HARVEST.conform(Extractor(V1, catalogues).extract(rows_df, HARVEST))
    assert values(
        facts_df, "plot harvest_date harvest_kg residue_kg production_order area"
    ) == [("A1", "42475.0", 5, 1, None, None)]


def test_sheets_requiring_order_number_are_configurable(spark, catalogues):
    rows_df = sheet_rows(
        spark, (5, "1.0;1001.0;_;_;3.0;上海;_"), (7, "1.0;1001.0;_;_;3.0;上海;_")
    )
    default_df = Extractor(V2, catalogues).judge(rows_df)
    custom_df = Extractor(with_required_orders(V2, [5]), catalogues).judge(rows_df)
    assert values(default_df, "row_no reason") == [(0, None), (1, "missing_order")]
    assert values(custom_df, "row_no reason") == [(0, "missing_order"), (1, None)]
    with pytest.raises(ValueError, match=r"\[4\]"):
        with_required_orders(V2, [4, 5])


def test_load_sheet_rows_is_idempotent(spark, store, catalogues):
    rows_df = sheet_rows(spark, (3, "1001.0;_;_;8.0;0.5"), (3, "1001.0;_;_;8.0;0.5"))
    new_upload_df = rows_df.limit(1).replace("u", "v", "upload_id")
    extractor = Extractor(filter_sheets_by_tag(V3, [3]), catalogues)
    load_sheet_rows(rows_df, store, extractor)
    load_sheet_rows(rows_df.union(new_upload_df), store, extractor)
    assert values(store.read(MOVEMENTS), "row_id") == [
        ("u/3/0",),
        ("u/3/1",),
        ("v/3/0",),
    ]


def test_every_row_is_either_loaded_or_rejected(spark, odd_folder):
    inputs = Inputs(spark, odd_folder)
    rows_df = inputs.sheet_rows("v3")
    extractor = Extractor(V3, inputs.catalogues)
    loaded_count = sum(
        extractor.extract(rows_df, table).count() for table in FACT_TABLES
    )
    assert (
        loaded_count + refused_rows(extractor.judge(rows_df)).count()
        == select_sheets(rows_df, V3).count()
    )
