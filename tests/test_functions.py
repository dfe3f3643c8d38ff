"""Test column expressions against hand-computed values and pure Python references."""

from __future__ import annotations

import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from cropledger.functions import filenames, parameters, stamps
from cropledger.functions.quantities import format_kg, legacy_cut, parse_quantity
from cropledger.functions.text import (
    clean_label,
    product_code,
    resplit_cells,
    trim_text,
)


def evaluate(spark, column_fn, texts) -> dict:
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    return dict(df.select("text", column_fn(col("text"))).collect())


def assert_maps(spark, column_fn, expected: dict) -> None:
    assert evaluate(spark, column_fn, expected) == expected


# Maps cell text to (correct value, value parsed by the legacy importer).
QUANTITY_CASES = {
    "12.34567": ("12.345", "12.345"),
    "12.9999": ("12.999", "12.999"),
    "-1.2349": ("-1.234", "-1.234"),
    "0.0004": ("0", "0"),
    ".5": ("0.5", "0.5"),
    "+3.": ("3", "3"),
    "1234": ("1234", "123"),
    "-1234": ("-1234", "-12"),
    "123kg": ("0", "123"),
    " 1.2345": ("1.234", "1.23"),
    "1.42108547152e-14": ("0", "1.421"),
    "1.5E2": ("150", "150"),
    "0." + "9" * 60: ("0.999", "0.999"),
    "9" * 60 + "e-60": ("0.999", "999"),
    "0" * 60 + "7.5": ("7.5", "7.5"),
    "999999999999999.9999": ("999999999999999.999", "999999999999999.999"),
    "1e15": ("0", "10"),
    "1e99999999999": ("0", "1000000000"),
    **dict.fromkeys(
        [
            None,
            "",
            ".",
            "-",
            "abc",
            "1.5kg",
            "1,2",
            "１２",
            "nan",
            "inf",
            "　1",
            "1e-99999999999",
        ],
        ("0", "0"),
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_quantity_truncates_and_never_raises(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    assert_maps(
        spark,
        parse_quantity,
        {cell: Decimal(correct) for cell, (correct, _) in QUANTITY_CASES.items()},
    )


def test_legacy_cut_reproduces_legacy_parsing_errors(spark):
    expected = {cell: Decimal(legacy) for cell, (_, legacy) in QUANTITY_CASES.items()}
    assert_maps(spark, lambda cell: parse_quantity(legacy_cut(cell)), expected)


def parse_exact_quantity(cell: str) -> Fraction:
    text = cell.strip(" \t")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
        return Fraction(0)
    number = Fraction(text)
    return Fraction(int(number * 1000), 1000) if abs(number) < 10**15 else Fraction(0)


NUMBER_LIKE_STRINGS = st.from_regex(
    r"[ \t]?[+-]?[0-9]{0,22}\.?[0-9]{0,30}([eE][+-]?[0-9]{0,2})?[ x]?", fullmatch=True
)


@hypothesis_settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(cells=st.lists(NUMBER_LIKE_STRINGS, min_size=25, max_size=60))
def test_parse_quantity_matches_rational_arithmetic(spark, cells):
    assert_maps(
        spark, parse_quantity, {cell: parse_exact_quantity(cell) for cell in cells}
    )


def test_format_kg_uses_three_decimal_places(spark):
    expected = {
        "1234567.5": "1234567.500",
        "-0.25": "-0.250",
        "0": "0.000",
        None: "0.000",
    }
    assert_maps(spark, lambda text: format_kg(text.cast("decimal(18,3)")), expected)


def test_report_date_requires_valid_date_and_hour_up_to_24(spark):
    invalid_stamps = [
        "2015022912",
        "2016041525",
        "20160415",
        "2016041512\n",
        "２０１６041512",
        "0000010100",
    ]
    expected = {
        "2016022900": date(2016, 2, 29),
        "2016041524": date(2016, 4, 15),
        None: None,
    }
    assert_maps(spark, stamps.report_date, expected | dict.fromkeys(invalid_stamps))


def test_enclosing_day_is_consistent_with_is_within_day(spark):
    day = date(2016, 4, 15)
    in_range = ["2016041500", "2016041524", "201604151", "2016041512x"]
    out_of_range = ["20160415", "201604150", "2016041524x", "2016041525", "2016041600"]
    expected = dict.fromkeys(in_range, True) | dict.fromkeys(out_of_range, False)
    assert_maps(spark, lambda _: stamps.is_within_day("text", day), expected)
    assert_maps(
        spark, lambda stamp: stamps.enclosing_day(stamp).eqNullSafe(lit(day)), expected
    )


def test_date_text_does_not_validate_input(spark):
    expected = {
        "2016023012": "2016-02-30",
        "2016041524": "2016-04-15",
        "20160": "2016-0-",
    }
    assert_maps(spark, stamps.date_text, {**expected, "": "--"})


def test_time_conversions_ignore_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "America/Los_Angeles"})
    assert_maps(spark, stamps.stamp_seconds, {"2016031302": 1457834400})
    expected_dates = {
        "2016-04-15T00:00:00Z": date(2016, 4, 15),
        "1969-12-31T23:59:59Z": date(1969, 12, 31),
    }
    assert_maps(
        spark, lambda text: stamps.utc_date(text.cast("timestamp")), expected_dates
    )


def test_date_from_serial_supports_1900_and_1904_date_systems(spark):
    expected = {"42475.375": date(2016, 4, 15), "0061": date(1900, 3, 1)}
    invalid_cases = dict.fromkeys(
        ["60", "2957004", "42475.", " 42475", "2016/03/31", "", "0", "9" * 30]
    )
    assert_maps(spark, stamps.date_from_serial, expected | invalid_cases)
    max_date_case = {"2957003": date(9999, 12, 31)}
    assert_maps(spark, lambda cell: stamps.date_from_serial(cell, 1904), max_date_case)


def test_parses_farm_and_stamp_from_filename(spark):
    def parse_filename(filename):
        return array(
            filenames.farm_from_filename(filename),
            filenames.stamp_from_filename(filename),
        )

    expected = {
        "呼和浩特农场2016022912每日采收表.xls": ["呼和浩特", "2016022912"],
        "农场北京 农场72016041521每日.xls": ["北京 7", "2016041521"],
        "2016041521每": ["", "2016041521"],
        "北京每晚2016041521每日采收表.xls": [None, None],
        "北京农场2016041521考勤表.xls": [None, None],
    }
    assert_maps(spark, parse_filename, expected)


def test_trimming_preserves_ideographic_spaces(spark):
    assert_maps(spark, trim_text, {" \t\n\v\f\ra b\r": "a b", "　a ": "　a"})
    assert_maps(spark, clean_label, {" db1\t": "DB1", " ": None, None: None})


def test_extracts_product_code_and_resplits_cells_on_commas(spark):
    assert_maps(
        spark,
        product_code,
        {"1001.0": "1001", "10010203": "1001", "12": "12", None: ""},
    )
    expected = {"a,b": ["a", "b", "", "z"], "": ["", "", "z"]}
    assert_maps(
        spark, lambda text: resplit_cells(array(text, lit(None), lit("z"))), expected
    )


def test_invalid_page_and_menu_parameters_fall_back_to_defaults(spark):
    default_page_cases = dict.fromkeys([None, "", "0", "00", "-1", "+2", "x", "2\n"], 1)
    assert_maps(
        spark,
        lambda _: parameters.parse_requested_page("text"),
        {"007": 7, **default_page_cases},
    )
    expected_farms = {"1": "北京", "8": "山东", **dict.fromkeys([None, "", "01", "9"])}
    assert_maps(
        spark,
        lambda text: parameters.parse_menu_choice(text, parameters.FARM_MENU),
        expected_farms,
    )
