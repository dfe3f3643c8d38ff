"""Declarative definitions of the three workbook templates.

To support another template, add a tuple of ``Sheet`` values to ``LAYOUTS``.
"""

from __future__ import annotations

import zlib
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from enum import Enum

from cropledger.tables import (
    FORECAST,
    FORECAST_DAYS,
    FORECAST_MONTHS,
    FORECAST_WEEKDAYS,
    HARVEST,
    MOVEMENTS,
    QUANTITY_TYPE,
    Table,
)

ORDER_COLUMNS = ("production_order", "transfer_order", "sales_order")
TRIMMED_COLUMNS = ("plot", "picker", "harvest_date")
# Text columns naming a person, farm or customer. Unlike plots and orders, they are never numeric.
NAME_COLUMNS = (
    "picker",
    *(
        "premium_origin",
        "standard_origin",
        "premium_destination",
        "standard_destination",
    ),
    *("vip_customer", "catering_customer", "gift_customer"),
)

# The value of the sheet column in every forecast fact.
FORECAST_LABEL = "预计出菜表"


class Catalogue(Enum):
    """The lookup table that a sheet's product codes are validated against."""

    PRODUCTS = "products"
    CATEGORISED_PRODUCTS = "categorised_products"
    OUTBOUND_PRODUCTS = "outbound_products"


class HeaderRule(Enum):
    """The rule for detecting title, header and blank rows from the product code cell."""

    BLANK = "blank"
    BLANK_OR_CAPTION = "blank_or_caption"
    NOT_AN_INTEGER = "not_an_integer"


@dataclass(frozen=True)
class Balance:
    """A total and the columns that should add up to it."""

    total: str
    plus: tuple[str, ...]
    minus: tuple[str, ...] = ()


@dataclass(frozen=True)
class Sheet:
    """Specification for parsing one sheet's rows into facts.

    A row is active if its weights, plus the byte lengths of ``counted_texts``, sum above 0.

    Attributes:
        name: The sheet's exact name.
        table: The target fact table.
        code_cell: The zero-based position of the cell that starts with the product code.
        cells: Mapping from cell position to fact column.
        tag: The number that identifies this sheet's rows in the movements table.
        min_cells: The minimum number of cells per row, if trailing cells are optional.
        catalogue: The lookup table that must contain the product code.
        header_rule: The rule for detecting rows without a product.
        counted_texts: Text columns that make a row active even without quantities.
        required_text: A text column that must not be empty.
        recomputed: A total that is computed from its components instead of being read.
    """

    name: str
    table: Table
    code_cell: int
    cells: Mapping[int, str]
    tag: int | None = None
    min_cells: int | None = None
    catalogue: Catalogue = Catalogue.PRODUCTS
    header_rule: HeaderRule = HeaderRule.BLANK_OR_CAPTION
    counted_texts: tuple[str, ...] = ()
    required_text: str | None = None
    recomputed: Balance | None = None

    @property
    def width(self) -> int:
        """The minimum number of cells required in a row."""
        return self.min_cells or max(self.cells) + 1

    @property
    def form(self) -> str:
        """A short fingerprint that distinguishes sheet versions that are parsed differently."""
        parse_spec = self.code_cell, sorted(self.cells.items()), self.catalogue.value
        return f"{zlib.crc32(repr(parse_spec).encode()):08x}"

    @property
    def positions(self) -> dict[str, int]:
        """The cell position of each fact column."""
        return {column: position for position, column in self.cells.items()}

    @property
    def quantities(self) -> list[str]:
        """The quantity columns, in cell order."""
        return [
            name
            for name in self.cells.values()
            if self.table.columns[name] == QUANTITY_TYPE
        ]

    @property
    def weights(self) -> list[str]:
        """The quantity columns measured in kg, i.e. all except the harvested area."""
        return [name for name in self.quantities if name != "area"]


Layout = tuple[Sheet, ...]

PREMIUM_CLOSING_STOCK = Balance(
    "premium_stock",
    plus=("premium_opening", "premium_stock_local_in", "premium_stock_transfer_in"),
    minus=("premium_stock_out", "expired_loss"),
)


def _map_cells(start: int, *columns: str) -> dict[int, str]:
    return dict(enumerate(columns, start))


def _build_summary_sheet(tag: int, name: str, *columns: str, **options) -> Sheet:
    """Build a movements sheet with one row per product: code, two names, then the values."""
    return Sheet(
        name, MOVEMENTS, code_cell=0, cells=_map_cells(3, *columns), tag=tag, **options
    )


def _build_journal_sheet(tag: int, name: str, *columns: str, **options) -> Sheet:
    """Build a movements sheet with numbered rows: row number, code, two names, then the values."""
    return Sheet(
        name, MOVEMENTS, code_cell=1, cells=_map_cells(4, *columns), tag=tag, **options
    )


# Sheet names and cell positions of the current template, in workbook order.
V3: Layout = (
    Sheet(
        "表2.1毛菜采摘表",
        HARVEST,
        code_cell=1,
        cells={
            4: "plot",
            **_map_cells(
                6, "picker", "harvest_kg", "residue_kg", "production_order", "area"
            ),
        },
        min_cells=10,
        counted_texts=("plot", "production_order"),
    ),
    _build_summary_sheet(
        2,
        "表2.2精品菜加工表",
        "premium_processed_1",
        "premium_processed_2",
        "premium_processed_3",
        "premium_processed",
    ),
    _build_summary_sheet(
        3, "表2.3商品菜加工表", "standard_processed", "standard_waste"
    ),
    _build_summary_sheet(
        4,
        "表2.4精品菜总库存表",
        "premium_opening",
        "premium_stock_local_in",
        "premium_stock_transfer_in",
        "premium_stock_out",
        "expired_loss",
        "premium_stock",
        recomputed=PREMIUM_CLOSING_STOCK,
    ),
    _build_journal_sheet(
        5,
        "表2.4.1精品菜调拨入库表",
        "premium_transfer_in",
        "transfer_loss",
        "premium_origin",
        "transfer_order",
    ),
    _build_summary_sheet(
        6,
        "表2.5商品菜总库存表",
        "standard_opening",
        "standard_stock_local_in",
        "standard_stock_transfer_in",
        "standard_stock_out",
        "standard_stock",
    ),
    _build_journal_sheet(
        7,
        "表2.5.1商品菜调拨入库表",
        "standard_transfer_in",
        "transfer_loss",
        "standard_origin",
        "transfer_order",
    ),
    _build_summary_sheet(
        8,
        "表2.6精品菜出库表",
        "premium_out_picked",
        "premium_out_group",
        "premium_out_transfer",
        "premium_out",
    ),
    _build_journal_sheet(
        9,
        "表2.6.1精品菜团购出库表",
        "vip_kg",
        "vip_customer",
        "catering_kg",
        "catering_customer",
        "gift_kg",
        "gift_customer",
        "sales_order",
        counted_texts=("sales_order",),
    ),
    _build_journal_sheet(
        10,
        "表2.6.2精品菜调拨出库表",
        "premium_transfer_out",
        "premium_destination",
        "transfer_order",
    ),
    _build_summary_sheet(
        11,
        "表2.7商品菜出库表",
        "standard_out_daily",
        "standard_out_transfer",
        "standard_out",
        catalogue=Catalogue.OUTBOUND_PRODUCTS,
    ),
    _build_journal_sheet(
        12,
        "表2.7.1商品菜调拨出库表",
        "standard_transfer_out",
        "standard_destination",
        "transfer_order",
        catalogue=Catalogue.OUTBOUND_PRODUCTS,
    ),
    _build_journal_sheet(
        13,
        "表2.7.2当日商品菜出库表",
        "standard_sold",
        "sales_order",
        catalogue=Catalogue.OUTBOUND_PRODUCTS,
    ),
    Sheet(
        "表2.8预计出菜表",
        FORECAST,
        code_cell=0,
        cells=_map_cells(3, *FORECAST_DAYS, "month_1"),
        min_cells=1,
        catalogue=Catalogue.CATEGORISED_PRODUCTS,
        header_rule=HeaderRule.NOT_AN_INTEGER,
    ),
)


def _drop_cells(sheet: Sheet, *columns: str) -> dict[int, str]:
    """Return the sheet's cell mapping with ``columns`` removed and later cells shifted left."""
    remaining_columns = (name for name in sheet.cells.values() if name not in columns)
    return _map_cells(min(sheet.cells), *remaining_columns)


def _to_v2_sheet(sheet: Sheet) -> Sheet:
    """Convert a V3 sheet to V2: manually entered harvest dates, no losses and a weekly forecast."""
    if sheet.table is HARVEST:
        cells = _map_cells(
            4,
            "plot",
            "harvest_date",
            "picker",
            "harvest_kg",
            "residue_kg",
            "production_order",
        )
    elif sheet.table is FORECAST:
        cells = _map_cells(
            3, "day_1", *FORECAST_WEEKDAYS, "next_week_total", *FORECAST_MONTHS
        )
    else:
        cells = _drop_cells(sheet, "expired_loss", "transfer_loss")
    return replace(
        sheet,
        cells=cells,
        min_cells=None,
        catalogue=Catalogue.PRODUCTS,
        recomputed=None,
    )


def _to_v1_sheet(sheet: Sheet) -> Sheet:
    """Convert a V2 sheet to V1, which has no order numbers."""
    base_sheet = replace(sheet, counted_texts=(), required_text=None)
    if sheet.table is HARVEST:
        cells = _map_cells(
            5, "plot", "harvest_date", "picker", "harvest_kg", "residue_kg"
        )
        return replace(base_sheet, cells=cells)
    if sheet.table is MOVEMENTS:
        cells = _drop_cells(sheet, *ORDER_COLUMNS)
        return replace(base_sheet, cells=cells, header_rule=HeaderRule.BLANK)
    return base_sheet


def with_required_orders(layout: Layout, tags: Collection[int]) -> Layout:
    """Return a copy of the layout in which only sheets with these tags require an order number."""
    order_column_by_tag = {
        sheet.tag: column
        for sheet in filter_sheets_by_tag(layout, tags)
        for column in sheet.cells.values()
        if column in ORDER_COLUMNS
    }
    if invalid_tags := sorted(set(tags) - set(order_column_by_tag)):
        raise ValueError(f"no sheet with an order number has the tags {invalid_tags}")
    return tuple(
        replace(sheet, required_text=order_column_by_tag.get(sheet.tag))
        for sheet in layout
    )


def filter_sheets_by_tag(layout: Layout, tags: Collection[int]) -> Layout:
    """Return the movements sheets with the given tags."""
    return tuple(sheet for sheet in layout if sheet.tag in tags)


def filter_sheets_by_table(layout: Layout, table: Table) -> Layout:
    """Return the sheets that load into ``table``."""
    return tuple(sheet for sheet in layout if sheet.table is table)


def find_unchanged_sheets(layouts: Collection[Layout]) -> list[str]:
    """Return the names of sheets with the same cells in all layouts, which cannot identify one."""
    signatures = [
        {(sheet.name, *sheet.cells.items()) for sheet in layout} for layout in layouts
    ]
    return sorted(name for name, *_ in set.intersection(*signatures))


def get_target_tables(layout: Layout) -> list[Table]:
    """Return the distinct fact tables that the layout's sheets load into."""
    return list(dict.fromkeys(sheet.table for sheet in layout))


V2: Layout = with_required_orders(tuple(map(_to_v2_sheet, V3)), tags=(7,))
V1: Layout = tuple(_to_v1_sheet(sheet) for sheet in V2 if sheet.tag != 13)

LAYOUTS: Mapping[str, Layout] = {"v1": V1, "v2": V2, "v3": V3}
