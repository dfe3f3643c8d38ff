"""Queries that transform decoded sheet rows into fact tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from cropledger.analytics.ledger_audits import (
    reconcile_archive,
    compare_archive_progress,
)
from cropledger.analytics.sales import SALES_TAGS, unpivot_sales_channels
from cropledger.jobs.sheet_loading import (
    load_mixed_layouts,
    load_sheet_rows,
    quarantine_rows,
)
from cropledger.layouts import (
    LAYOUTS,
    V2,
    V3,
    with_required_orders,
    filter_sheets_by_table,
    filter_sheets_by_tag,
    find_unchanged_sheets,
)
from cropledger.operators import fact_views
from cropledger.operators.extraction import Extractor
from cropledger.plans.inputs import Inputs
from cropledger.tables import (
    ARCHIVE_ROWS,
    FORECAST,
    FORECAST_WEEKDAYS,
    HARVEST,
    MOVEMENTS,
    REFUSED_ROWS,
    Table,
)


def _load_table(inputs: Inputs, table: Table) -> DataFrame:
    store = inputs.new_store()
    extractor = Extractor(filter_sheets_by_table(V3, table), inputs.catalogues)
    load_sheet_rows(inputs.sheet_rows("v3"), store, extractor)
    return store.read(table)


def _load_layout(inputs: Inputs, name: str) -> DataFrame:
    store = inputs.new_store()
    load_sheet_rows(
        inputs.sheet_rows(name), store, Extractor(LAYOUTS[name], inputs.catalogues)
    )
    return fact_views.unpivot_facts_to_cells(store.current(), LAYOUTS[name])


def _extract_v3_view(
    inputs: Inputs, view: fact_views.View, *id_columns: str
) -> DataFrame:
    return fact_views.extract_view(
        inputs.sheet_rows("v3"), V3, inputs.catalogues, view, *id_columns
    )


def load_harvest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the picking sheet into a table of typed, catalogue-validated harvest lines."""
    return _load_table(Inputs(spark, folder), HARVEST)


def load_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Load the twelve processing, stock, transfer and sales sheets into one wide table."""
    return _load_table(Inputs(spark, folder), MOVEMENTS)


def load_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Load the five-day forecast sheet, with product and category names on each row."""
    forecast = _load_table(Inputs(spark, folder), FORECAST)
    return forecast.drop(*FORECAST_WEEKDAYS, "next_week_total", "month_2", "month_3")


def quarantine_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every rejected sheet row with its rejection reason."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    quarantine_rows(inputs.sheet_rows("v3"), store, Extractor(V3, inputs.catalogues))
    return store.read(REFUSED_ROWS).drop("stamp", "farm", "sheet_form")


def load_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Load each archived workbook using its detected layout and reconcile the results."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    layouts = load_mixed_layouts(inputs.read(ARCHIVE_ROWS), store, inputs.catalogues)
    return reconcile_archive(layouts, store.current())


def load_archive_in_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Load an archive with layout-identifying sheets last, showing that pending rows then load."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    rows = inputs.read(ARCHIVE_ROWS)
    in_first_batch = rows["sheet_name"].isin(find_unchanged_sheets(LAYOUTS.values()))
    load_mixed_layouts(rows.filter(in_first_batch), store, inputs.catalogues)
    after_first_batch = store.current()
    load_mixed_layouts(rows.filter(~in_first_batch), store, inputs.catalogues)
    return compare_archive_progress(after_first_batch, store.current())


def load_layout_v1(spark: SparkSession, folder: str) -> DataFrame:
    """Load workbooks with the v1 layout and return the stored facts unpivoted to cells."""
    return _load_layout(Inputs(spark, folder), "v1")


def load_layout_v2(spark: SparkSession, folder: str) -> DataFrame:
    """Load workbooks with the v2 layout and return the stored facts unpivoted to cells."""
    return _load_layout(Inputs(spark, folder), "v2")


def load_layout_v2_strict_orders(
    spark: SparkSession, folder: str, tags: Collection[int] = (5, 7, 10, 12, 13)
) -> DataFrame:
    """Extract v2 transfers and daily sales, requiring an order number on sheets in ``tags``."""
    inputs = Inputs(spark, folder)
    layout = with_required_orders(V2, tags)
    return fact_views.extract_view(
        inputs.sheet_rows("v2"),
        layout,
        inputs.catalogues,
        fact_views.ORDER_LINES,
        "sheet",
    )


def load_weekly_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Extract typed rows from the week-and-quarter forecast sheet shared by layouts v1 and v2."""
    inputs = Inputs(spark, folder)
    (sheet,) = filter_sheets_by_table(V2, FORECAST)
    extractor = Extractor((sheet,), inputs.catalogues)
    return extractor.extract(
        inputs.sheet_rows("v1", "v2"), FORECAST, keep=["layout"]
    ).select(
        "upload_id",
        "row_no",
        "layout",
        "stamp",
        "farm",
        "product_code",
        *sheet.quantities,
    )


def extract_processing(spark: SparkSession, folder: str) -> DataFrame:
    """Extract processed premium and standard produce, with totals as reported."""
    return _extract_v3_view(Inputs(spark, folder), fact_views.PROCESSING, "grade")


def extract_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Extract both stock sheets, with premium closing stock recomputed and standard as reported."""
    return _extract_v3_view(Inputs(spark, folder), fact_views.STOCK, "grade")


def extract_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Extract receipts from and dispatches to other farms."""
    return _extract_v3_view(
        Inputs(spark, folder), fact_views.TRANSFERS, "grade", "direction"
    )


def extract_outbound(spark: SparkSession, folder: str) -> DataFrame:
    """Extract both outbound summaries, validating each against its own catalogue."""
    return _extract_v3_view(Inputs(spark, folder), fact_views.OUTBOUND, "grade")


def extract_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Extract group sales and daily sales, unpivoted by channel."""
    inputs = Inputs(spark, folder)
    extractor = Extractor(filter_sheets_by_tag(V3, SALES_TAGS), inputs.catalogues)
    return unpivot_sales_channels(
        extractor.extract(inputs.sheet_rows("v3"), MOVEMENTS)
    ).select(
        *("upload_id", "channel", "row_no", "stamp", "farm", "product_code"),
        *("kg", "customer", "sales_order"),
    )
