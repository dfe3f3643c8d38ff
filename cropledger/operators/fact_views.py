"""Narrow views of extracted facts that map both produce grades to a common set of columns."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit, when

from cropledger.layouts import (
    Layout,
    Sheet,
    filter_sheets_by_table,
    filter_sheets_by_tag,
)
from cropledger.operators.extraction import Extractor
from cropledger.sources.catalogues import Catalogues
from cropledger.tables import FACT_TABLES, MOVEMENTS, QUANTITY_TYPE, TableSource

# A view maps each output column to a SQL expression per sheet tag. A column is null for tags
# that have no expression.
View = Mapping[str, Mapping[int, str]]

_PREMIUM, _STANDARD = "'premium'", "'standard'"

PROCESSING: View = {
    "grade": {2: _PREMIUM, 3: _STANDARD},
    "class_1_kg": {2: "premium_processed_1"},
    "class_2_kg": {2: "premium_processed_2"},
    "class_3_kg": {2: "premium_processed_3"},
    "processed_kg": {2: "premium_processed", 3: "standard_processed"},
    "waste_kg": {3: "standard_waste"},
}
STOCK: View = {
    "grade": {4: _PREMIUM, 6: _STANDARD},
    "opening_kg": {4: "premium_opening", 6: "standard_opening"},
    "local_in_kg": {4: "premium_stock_local_in", 6: "standard_stock_local_in"},
    "transfer_in_kg": {4: "premium_stock_transfer_in", 6: "standard_stock_transfer_in"},
    "out_kg": {4: "premium_stock_out", 6: "standard_stock_out"},
    "expired_kg": {4: "expired_loss"},
    "closing_kg": {4: "premium_stock", 6: "standard_stock"},
}
TRANSFERS: View = {
    "grade": {5: _PREMIUM, 7: _STANDARD, 10: _PREMIUM, 12: _STANDARD},
    "direction": {5: "'in'", 7: "'in'", 10: "'out'", 12: "'out'"},
    "kg": {
        5: "premium_transfer_in",
        7: "standard_transfer_in",
        10: "premium_transfer_out",
        12: "standard_transfer_out",
    },
    "loss_kg": {5: "transfer_loss", 7: "transfer_loss"},
    "other_farm": {
        5: "premium_origin",
        7: "standard_origin",
        10: "premium_destination",
        12: "standard_destination",
    },
    "transfer_order": dict.fromkeys((5, 7, 10, 12), "transfer_order"),
}
OUTBOUND: View = {
    "grade": {8: _PREMIUM, 11: _STANDARD},
    "direct_kg": {8: "premium_out_picked", 11: "standard_out_daily"},
    "group_kg": {8: "premium_out_group"},
    "transfer_kg": {8: "premium_out_transfer", 11: "standard_out_transfer"},
    "total_kg": {8: "premium_out", 11: "standard_out"},
}
ORDER_LINES: View = {
    "kg": {**TRANSFERS["kg"], 13: "standard_sold"},
    "other_farm": TRANSFERS["other_farm"],
    "order_number": {**TRANSFERS["transfer_order"], 13: "sales_order"},
}


def get_view_tags(view: View) -> list[int]:
    """Return the sorted sheet tags that a view covers."""
    return sorted({tag for sql_by_tag in view.values() for tag in sql_by_tag})


def with_view_columns(movements: DataFrame, view: View) -> DataFrame:
    """Add a view's columns to ``movements``."""

    def build_case_sql(sql_by_tag: Mapping[int, str]) -> str:
        branches = " ".join(f"WHEN {tag} THEN {sql}" for tag, sql in sql_by_tag.items())
        return f"CASE sheet {branches} END"

    return movements.withColumns(
        {name: expr(build_case_sql(sql_by_tag)) for name, sql_by_tag in view.items()}
    )


def extract_view(
    sheet_rows: DataFrame,
    layout: Layout,
    catalogues: Catalogues,
    view: View,
    *key_columns: str,
) -> DataFrame:
    """Extract only the sheets a view covers. ``key_columns`` identify a sheet within a workbook."""
    extractor = Extractor(filter_sheets_by_tag(layout, get_view_tags(view)), catalogues)
    value_columns = (name for name in view if name not in key_columns)
    return with_view_columns(extractor.extract(sheet_rows, MOVEMENTS), view).select(
        "upload_id",
        *key_columns,
        "row_no",
        "stamp",
        "farm",
        "product_code",
        *value_columns,
    )


def _cell_values_sql(sheet: Sheet) -> str:
    def build_struct_sql(column: str) -> str:
        is_quantity = column in sheet.quantities
        quantity, text = (column, "NULL") if is_quantity else ("NULL", column)
        return (
            f"named_struct('column_name', '{column}',"
            f" 'quantity', CAST({quantity} AS {QUANTITY_TYPE}), 'text_value', string({text}))"
        )

    return f"array({', '.join(map(build_struct_sql, sheet.cells.values()))})"


def unpivot_facts_to_cells(source: TableSource, layout: Layout) -> DataFrame:
    """Unpivot stored facts to one row per cell in the layout, for reconciliation with workbooks."""
    unpivoted_tables = []
    for table in FACT_TABLES:
        sheet_name, cell_values = lit(None), lit(None)
        for sheet in filter_sheets_by_table(layout, table):
            matches_sheet = expr(
                f"sheet = {sheet.tag}" if table is MOVEMENTS else "true"
            )
            sheet_name = when(matches_sheet, sheet.name).otherwise(sheet_name)
            cell_values = when(matches_sheet, expr(_cell_values_sql(sheet))).otherwise(
                cell_values
            )
        id_columns = (
            "upload_id",
            sheet_name.alias("sheet_name"),
            "row_no",
            "product_code",
        )
        unpivoted_tables.append(
            source.read(table).select(*id_columns, inline(cell_values))
        )
    return reduce(DataFrame.unionByName, unpivoted_tables)
