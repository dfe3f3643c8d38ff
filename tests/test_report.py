"""Tests for the daily report against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from functools import partial

import pytest

from cropledger.functions.parameters import Menus
from cropledger.jobs.reporting import rebuild_reports
from cropledger.operators.report import (
    daily_report,
    get_report_page,
    compute_report_totals,
)
from cropledger.tables import DAILY_REPORTS, FARM_SNAPSHOTS, HARVEST, REPORT_MEASURES
from tests.builders import make_df, values

DAY = date(2016, 4, 15)
MEASURE_COLUMNS = " ".join(REPORT_MEASURES)
HARVEST_COLUMNS = "farm product_code stamp harvest_kg"
HARVEST_ROWS = [
    ("北京", "1001", "2016041508", 10),
    ("北京", "1001", "2016041521", 7),
    ("北京", "1001 ", "2016041521", 5.5),
    ("上海", "1001", "2016041524", 3),
    ("北京", "1002", "2016041508", 4),
    ("北京", "1003", "2016041521", 9),
    ("北京", "1001", "2016041608", 99),
    ("上海", "1005", "2016041512", 0),
]
SNAPSHOT_ROWS = [
    ("北京", "1001", "2016041508", 0, 0, 1, 1, 1, 1, 1),
    ("北京", "1001", "2016041521", 0, 0, 20, 2, 8, 1, 6),
    ("北京", "1001", "2016041521", None, 0, 77, 2, 8, 1, 6),
    ("上海", "1001", "2016041512", 0, 0, 5, 0, 0, 0, 4),
    ("北京", "1002", "2016041508", 0, 0, 0, 0, 3, 0, 0),
    ("上海", "1004", "2016041512", 0, 0, 7, 0, 0, 0, 0),
    ("上海", "1005", "2016041512", 0, 0, 0, 0, 0, 0, 0),
    ("北京", "1001", "2016041608", 0, 0, 1, 1, 1, 1, 1),
]


@pytest.fixture(scope="module")
def facts(spark):
    return make_df(spark, HARVEST, HARVEST_ROWS, HARVEST_COLUMNS), make_df(
        spark, FARM_SNAPSHOTS, SNAPSHOT_ROWS
    )


@pytest.fixture(scope="module")
def report(facts, catalogues):
    return partial(daily_report, *facts, catalogues)


def test_sums_latest_measures_of_each_farm(report):
    assert values(report(DAY)) == [
        (1, "1001", "carrot", "根茎类", 15.5, 25, 2, 8, 1, 10),
        (2, "1002", "spinach", "叶菜", 4, 0, 0, 3, 0, 0),
    ]
    assert values(compute_report_totals(report(DAY))) == [
        (19.5, 25, 2, 11, 1, 10, 2, 1)
    ]


def test_keep_partial_includes_products_with_partial_data(report):
    totals_df = compute_report_totals(report(DAY, keep_partial=True), page_size=3)
    assert values(totals_df) == [(28.5, 32, 2, 11, 1, 10, 4, 2)]


def test_filters_by_known_menu_numbers_and_ignores_unknown_ones(report):
    assert values(report(DAY, farm_number=2), MEASURE_COLUMNS) == [(3, 5, 0, 0, 0, 4)]
    assert values(report(DAY, category_number=2), "seq product_code") == [(1, "1002")]
    assert report(DAY, 99, 0).count() == 2
    assert report(DAY, 99, menus=Menus(farms={99: "上海"})).count() == 1


@pytest.mark.parametrize(("page", "shown"), [(None, [1]), (-1, [1]), (2, [2]), (3, [])])
def test_row_numbers_continue_across_pages(report, page, shown):
    assert [
        row.seq for row in get_report_page(report(DAY), page, page_size=1).collect()
    ] == shown


def test_day_without_data_has_zero_totals(report):
    assert values(compute_report_totals(report(date(2016, 4, 14)))) == [(0,) * 8]


@pytest.mark.parametrize(
    ("zone", "hours"),
    [({}, 0), ({"zone": "Etc/GMT-14"}, 14), ({"zone": "Etc/GMT+12"}, -12)],
)
def test_report_day_defaults_to_today(spark, catalogues, zone, hours):
    stamp = f"{datetime.now(timezone.utc) + timedelta(hours=hours):%Y%m%d}08"
    harvest_df = make_df(
        spark, HARVEST, [*HARVEST_ROWS, ("北京", "1003", stamp, 2)], HARVEST_COLUMNS
    )
    snapshots_df = make_df(
        spark, FARM_SNAPSHOTS, [*SNAPSHOT_ROWS, (None, "1003", stamp, *[1] * 7)]
    )
    report_df = daily_report(harvest_df, snapshots_df, catalogues, **zone)
    assert values(report_df, "product_code") == [("1003",)]


def test_rebuild_overwrites_only_the_requested_day(facts, store, catalogues):
    harvest_df, snapshots_df = facts
    next_day_row = (date(2016, 4, 16), "1001", 99)
    columns = "report_date product_code harvest_kg"
    rebuild_reports(harvest_df, snapshots_df, store, catalogues)
    rebuild_reports(
        harvest_df.filter("farm = '上海'"), snapshots_df, store, catalogues, [DAY]
    )
    assert values(store.read(DAILY_REPORTS), columns) == [
        (DAY, "1001", 3),
        next_day_row,
    ]
    rebuild_reports(harvest_df.limit(0), snapshots_df, store, catalogues, [DAY])
    assert values(store.read(DAILY_REPORTS), columns) == [next_day_row]
