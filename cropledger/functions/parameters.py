"""Parse the user-supplied parameters of the report page."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    length,
    lit,
    map_from_arrays,
    replace,
    try_element_at,
    when,
)

from cropledger.functions.stamps import parse_compact_date, utc_date

# The report page's farm and category menus, keyed by option number, and its rows per page.
FARM_MENU = {
    1: "北京",
    2: "上海",
    3: "广州",
    4: "成都",
    5: "惠州",
    6: "扬州",
    7: "云南",
    8: "山东",
}
CATEGORY_MENU = {1: "根茎类", 2: "叶菜", 3: "果菜"}
PAGE_SIZE = 10

_MAX_PAGE = 2**31 - 1


@dataclass(frozen=True)
class Menus:
    """Mappings from menu numbers to farm and category names. An unmapped number selects all."""

    farms: Mapping[int, str] = field(default_factory=FARM_MENU.copy)
    categories: Mapping[int, str] = field(default_factory=CATEGORY_MENU.copy)


DEFAULT_MENUS = Menus()


def parse_menu_choice(parameter: Column | str, menu: Mapping[int, str]) -> Column:
    """Look up the name for a menu number; any other input gives null, meaning no filter."""
    numbers = lit([str(number) for number in menu]).cast("array<string>")
    names = lit(list(menu.values())).cast("array<string>")
    return try_element_at(map_from_arrays(numbers, names), parameter)


def parse_requested_day(parameter: Column | str, requested_at: Column | str) -> Column:
    """Parse a date, ignoring dashes; the request's UTC date if empty, null if malformed."""
    parsed_date = parse_compact_date(replace(parameter, lit("-"), lit("")))
    return when(length(parameter) > 0, parsed_date).otherwise(utc_date(requested_at))


def parse_requested_page(parameter: str) -> Column:
    """Parse a page number, defaulting to 1 unless it is a positive, digits-only integer."""
    raw_page = col(parameter)
    page_number = coalesce(raw_page.try_cast("int"), lit(_MAX_PAGE))
    return when(raw_page.rlike(r"^0*+\d++\z"), page_number).otherwise(1)


def count_pages(row_count: Column, page_size: int = PAGE_SIZE) -> Column:
    """Return the page count for ``row_count`` rows, which is also the last row's page number."""
    return ceil(row_count / page_size)
