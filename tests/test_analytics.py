"""Analytics tests with hand-computed expected values, independent of any bugs in the SQL queries."""

from __future__ import annotations

from datetime import date

from cropledger.analytics import forecasts, harvest, stock, transfers
from cropledger.operators.detection import detect_layouts
from cropledger.operators.screening import count_ledger_name_matches
from cropledger.tables import (
    FARM_SNAPSHOTS,
    FORECAST,
    HARVEST,
    LANDING_FILES,
    MOVEMENTS,
    SHEET_ROWS,
    UPLOADS,
)
from tests.builders import (
    SHEET_NAMES,
    make_df,
    make_landing_file_row,
    make_report_filename,
    values,
)


def april_date(day: int) -> date:
    return date(2016, 4, day)


def facts(spark, table, columns: str, rows: list[tuple], **common_fields):
    """Build a fact DataFrame with a default farm and product.

    Each row is a day of April 2016 followed by the values for ``columns``.
    """
    records = [
        {"row_id": str(index), "farm": "北京", "product_code": "1001", **common_fields}
        | {"stamp": f"201604{day:02}21", **dict(zip(columns.split(), column_values))}
        for index, (day, *column_values) in enumerate(rows)
    ]
    return make_df(spark, table, records)


def test_recomputed_stock_is_floored_at_zero(spark):
    columns = "premium_opening premium_stock_local_in premium_stock_out premium_stock"
    rows = [(1, 10, 0, 4, 6), (2, 99, 1, 10, 0), (5, 0, 5, 0, 7), (6, 0, 0, 6, 0)]
    stock_df = stock.recompute_premium_stock(
        facts(spark, MOVEMENTS, columns, rows, sheet=4)
    )
    assert values(stock_df, "report_date replayed_kg shortfall_kg drift_kg") == [
        (april_date(1), 6, 0, 0),
        (april_date(2), 0, 3, 0),
        (april_date(5), 5, 0, 2),
        (april_date(6), 0, 1, 0),
    ]


def test_stock_age_assumes_fifo(spark):
    rows = [(1, 10, 12), (2, 0, 10), (4, 3, 0), (6, 2, 5), (7, -1, 6)]
    movements_df = facts(
        spark, MOVEMENTS, "premium_stock_local_in premium_stock", rows, sheet=4
    )
    stock_age_df = stock.compute_premium_stock_age(movements_df)
    assert values(
        stock_age_df, "report_date fresh_kg recent_kg old_kg oldest_date"
    ) == [
        (april_date(1), 10, 0, 2, None),
        (april_date(2), 0, 10, 0, april_date(1)),
        (april_date(6), 2, 3, 0, april_date(4)),
        (april_date(7), 0, 2, 4, april_date(1)),
    ]


def test_positions_forward_fill_missing_snapshots_for_six_days(spark):
    snapshots_df = facts(
        spark, FARM_SNAPSHOTS, "farm premium_stock", [(1, "a", 5), (9, "b", None)]
    )
    assert values(
        stock.positions(snapshots_df), "as_of carried_farms premium_stock"
    ) == [
        (april_date(1), 0, 5),
        *((april_date(day), 1, 5) for day in range(2, 8)),
        (april_date(9), 0, 0),
    ]


def test_forecast_accuracy_excludes_days_without_harvest(spark):
    forecast_df = facts(spark, FORECAST, "day_1 day_2 day_3", [(1, 10, 20, 30)])
    harvest_df = facts(
        spark, HARVEST, "product_code harvest_kg", [(2, "1001 ", 8), (3, "1002", 5)]
    )
    accuracy_df = forecasts.compute_daily_accuracy(forecast_df, harvest_df)
    assert values(accuracy_df, "lead_days actual_kg abs_error_kg error_rate") == [
        (1, 8, 2, 0.25),
        (2, 0, 20, None),
    ]


def test_harvest_is_split_equally_among_distinct_pickers(spark):
    rows = [(4, "Li，　Wu、Li", 10), (10, "Li", 3), (11, "Li", 1), (4, " ,", 50)]
    allocations_df = harvest.allocate_harvest_to_pickers(
        facts(spark, HARVEST, "picker harvest_kg", rows)
    )
    assert values(allocations_df, "picker week_start days_worked credited_kg") == [
        ("Li", april_date(4), 2, 8),
        ("Li", april_date(11), 1, 1),
        ("Wu", april_date(4), 1, 5),
    ]


def test_loss_rate_excludes_receipts_with_null_loss(spark):
    receipts = [(1, "上海农场", 9, 1), (2, " 上海", 90, None)]
    columns = "premium_origin premium_transfer_in transfer_loss"
    route_losses_df = transfers.compute_route_losses(
        facts(spark, MOVEMENTS, columns, receipts, sheet=5)
    )
    assert values(route_losses_df) == [("上海", "北京", "premium", 2, 99, 1, 0.1)]


def test_filename_matches_count_each_ledger_entry_at_most_once(spark):
    name = make_report_filename()
    ledger_names = [
        name.upper(),
        f"每天的{name}",
        name * 2,
        name.replace(".", "x"),
        name[1:],
    ]
    uploads_df = make_df(
        spark, UPLOADS, [(filename,) for filename in ledger_names], "filename"
    )
    counts_df = count_ledger_name_matches(
        make_df(spark, LANDING_FILES, [make_landing_file_row(name, b"")]), uploads_df
    )
    assert values(counts_df, "containing_uploads equal_uploads") == [(3, 1)]


def test_detects_v1_workbook_declared_as_v3(spark):
    widths = {"harvest": 10, 3: 5, 5: 6}
    rows = [
        ("w", "v3", SHEET_NAMES[sheet], ["kg"] * width)
        for sheet, width in widths.items()
    ]
    sheet_rows_df = make_df(
        spark, SHEET_ROWS, rows, "upload_id layout sheet_name cells"
    )
    detected = values(
        detect_layouts(sheet_rows_df), "upload_id layout detected_layout row_count"
    )
    assert detected == [("w", "v3", "v1", 3)]
