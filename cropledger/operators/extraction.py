"""Parse sheet rows into typed facts and reject invalid rows with a reason.

All sheets are processed in one pass without a shuffle: sheet-specific logic is expressed as a
``CASE`` on the sheet number, and only quantity cells are parsed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count,
    expr,
    lit,
    map_from_arrays,
    min_by,
    transform,
    try_element_at,
)

from cropledger.execution import join_group_aggregate
from cropledger.functions.quantities import legacy_cut, parse_quantity
from cropledger.functions.stamps import date_text
from cropledger.functions.text import (
    HEADER_MARKER,
    product_code,
    resplit_cells,
    trim_text,
)
from cropledger.layouts import (
    FORECAST_LABEL,
    TRIMMED_COLUMNS,
    Catalogue,
    HeaderRule,
    Layout,
    Sheet,
    filter_sheets_by_table,
)
from cropledger.sources.catalogues import Catalogues
from cropledger.tables import (
    FORECAST,
    HARVEST,
    QUANTITY_TYPE,
    REFUSED_ROWS,
    TOTAL_TYPE,
    Table,
)

_IS_HEADER_SQL = {
    HeaderRule.BLANK: "product_code = ''",
    HeaderRule.BLANK_OR_CAPTION: f"product_code = '' OR contains(product_code, '{HEADER_MARKER}')",
    HeaderRule.NOT_AN_INTEGER: r"product_code NOT RLIKE r'^\s*[+-]?\d+\s*\z'",
}
_SHEET_KEY = ["upload_id", "sheet_name"]


def select_sheets(sheet_rows: DataFrame, layout: Layout) -> DataFrame:
    """Filter to rows whose sheet name exactly matches a sheet in the layout."""
    return sheet_rows.filter(col("sheet_name").isin([sheet.name for sheet in layout]))


def with_sheet_number(sheet_rows: DataFrame, layout: Layout) -> DataFrame:
    """Add ``sheet_no``: the sheet's 1-based position in the layout, or 0 for an unknown sheet."""
    position = array_position(lit([sheet.name for sheet in layout]), col("sheet_name"))
    return sheet_rows.withColumn("sheet_no", position.cast("int"))


def sheet_lookup_sql(layout: Layout, get_literal: Callable[[Sheet], object]) -> str:
    """Build SQL that looks up ``get_literal(sheet)`` by ``sheet_no``. ``None`` maps to null."""
    literals = (
        "NULL" if value is None else str(value) for value in map(get_literal, layout)
    )
    return f"get(array(NULL, {', '.join(literals)}), sheet_no)"


def sheet_case_sql(layout: Layout, build_sql: Callable[[Sheet], object]) -> str:
    """Build a ``CASE`` on ``sheet_no`` that evaluates ``build_sql(sheet)``. ``None`` maps to null."""
    branches = defaultdict(list)
    for sheet_no, sheet in enumerate(layout, 1):
        if (sql := build_sql(sheet)) is not None:
            branches[sql].append(str(sheet_no))
    cases = (
        f"WHEN sheet_no IN ({', '.join(sheet_nos)}) THEN {sql}"
        for sql, sheet_nos in branches.items()
    )
    return f"CASE {' '.join(cases)} END" if branches else "NULL"


def with_product_code(sheet_rows: DataFrame, layout: Layout) -> DataFrame:
    """Add the ``sheet_no``, ``product_code`` and ``is_header`` columns."""
    code_cell = f"get(cells, {sheet_lookup_sql(layout, lambda sheet: sheet.code_cell)})"
    is_header = sheet_case_sql(layout, lambda sheet: _IS_HEADER_SQL[sheet.header_rule])
    return (
        with_sheet_number(sheet_rows, layout)
        .withColumn("product_code", product_code(expr(code_cell)))
        .withColumn("is_header", expr(is_header))
    )


def _sheet_id_sql(sheet: Sheet) -> str:
    return str(sheet.tag or sheet.table.name)


def fact_row_id(sheets: Layout) -> Column:
    """Derive the fact ``row_id`` for a sheet row. The ID is stable across layouts."""
    sheet_ids = {sheet.name: _sheet_id_sql(sheet) for sheet in sheets}
    id_by_name = map_from_arrays(lit(list(sheet_ids)), lit(list(sheet_ids.values())))
    return concat_ws(
        "/", "upload_id", try_element_at(id_by_name, "sheet_name"), "row_no"
    )


def _quantity_cells_sql(sheet: Sheet) -> str:
    cells = (f"get(cells, {sheet.positions[column]})" for column in sheet.quantities)
    return f"array({', '.join(cells)})"


def _fact_column_sql(sheet: Sheet, column: str) -> str | None:
    """Build SQL for one fact column of a parsed row, or return ``None`` if the sheet lacks it."""
    if sheet.recomputed and column == sheet.recomputed.total:
        return "recomputed"
    if column in sheet.quantities:
        return f"get(quantities, {sheet.quantities.index(column)})"
    if column in sheet.positions:
        return f"coalesce(get(cells, {sheet.positions[column]}), '')"
    return None


def _recomputed_total_sql(sheet: Sheet) -> str | None:
    if not sheet.recomputed:
        return None
    additions = " + ".join(
        _fact_column_sql(sheet, column) for column in sheet.recomputed.plus
    )
    return " - ".join(
        [
            additions,
            *(_fact_column_sql(sheet, column) for column in sheet.recomputed.minus),
        ]
    )


def _is_inactive_sql(sheet: Sheet) -> str:
    if sheet.recomputed or sheet.weights != sheet.quantities:
        terms = [_fact_column_sql(sheet, column) for column in sheet.weights]
    else:
        # Sheets with identical SQL share one CASE branch, which keeps the generated code small.
        terms = [
            f"aggregate(quantities, CAST(0 AS {TOTAL_TYPE}), (sum, kg) -> sum + kg)"
        ]
    terms += [
        f"octet_length({_fact_column_sql(sheet, column)})"
        for column in sheet.counted_texts
    ]
    return f"{' + '.join(terms)} <= 0"


def _is_order_missing_sql(sheet: Sheet) -> str:
    return (
        f"{_fact_column_sql(sheet, sheet.required_text)} = ''"
        if sheet.required_text
        else "false"
    )


def _is_unknown_product_sql(sheet: Sheet) -> str:
    return f"in_{sheet.catalogue.value} IS NULL"


def _name_lookup_fails_sql(sheet: Sheet) -> str:
    return (
        _is_unknown_product_sql(sheet)
        if sheet.catalogue is Catalogue.CATEGORISED_PRODUCTS
        else "false"
    )


def _abort_cause_sql(layout: Layout) -> str:
    """Build SQL for why the legacy importer aborted a sheet at this row, or null if it did not."""
    code_index = sheet_lookup_sql(layout, lambda sheet: sheet.code_cell)
    width = sheet_lookup_sql(layout, lambda sheet: sheet.width)
    return f"""CASE WHEN size(cells) <= {code_index} THEN 'short_row'
                    WHEN is_header THEN NULL
                    WHEN size(cells) < {width} THEN 'short_row'
                    WHEN {sheet_case_sql(layout, _name_lookup_fails_sql)} THEN 'unknown_product' END"""


def _flag_aborted_rows(df: DataFrame, checked_rows: DataFrame) -> DataFrame:
    """Add ``fatal_row_no``, ``cause`` and ``abandoned`` from each sheet's first fatal row.

    Fatal rows are taken from ``checked_rows``. The legacy importer dropped the rest of the sheet
    on a short row, and the entire sheet on a failed product name lookup.
    """
    first_fatal_rows = (
        checked_rows.filter("fatal_cause IS NOT NULL")
        .groupBy(*_SHEET_KEY)
        .agg(
            F.min("row_no").alias("fatal_row_no"),
            min_by("fatal_cause", "row_no").alias("cause"),
        )
    )
    return join_group_aggregate(df, first_fatal_rows, _SHEET_KEY, "left").withColumn(
        "abandoned", expr("cause = 'unknown_product' OR row_no >= fatal_row_no")
    )


def reject_aborted_rows(judged: DataFrame) -> DataFrame:
    """Reject otherwise valid rows that the legacy importer dropped, with reason ``sheet_aborted``."""
    reason = expr("coalesce(reason, if(abandoned, 'sheet_aborted', NULL))")
    return _flag_aborted_rows(judged, judged).withColumn("reason", reason)


def find_aborted_sheets(
    sheet_rows: DataFrame, layout: Layout, catalogues: Catalogues
) -> DataFrame:
    """Return the sheets that the legacy importer silently aborted, with their dropped row counts."""
    df = select_sheets(sheet_rows, layout)
    with_codes = with_product_code(
        df.withColumn("cells", resplit_cells("cells")), layout
    )
    checked_rows = catalogues.mark_members(with_codes, Catalogue.CATEGORISED_PRODUCTS)
    return (
        _flag_aborted_rows(
            df, checked_rows.withColumn("fatal_cause", expr(_abort_cause_sql(layout)))
        )
        .filter("abandoned")
        .groupBy(*_SHEET_KEY, "cause", "fatal_row_no")
        .agg(count("*").alias("rows_lost"))
    )


@dataclass(frozen=True)
class Extractor:
    """Parses and validates sheet rows according to a layout.

    ``compat`` reproduces the legacy importer's bugs so that migrated data can be reconciled with
    that system's output: commas shift cells, quantities are truncated, and one invalid row can
    abort a sheet.
    """

    layout: Layout
    catalogues: Catalogues
    compat: bool = False

    def judge_each(self, sheet_rows: DataFrame) -> DataFrame:
        """Parse and validate each row independently, adding a rejection ``reason`` (null if valid).

        Parsed values are stored in ``quantities`` and ``recomputed`` for use by ``facts``.
        Rows from unknown sheets pass through and are neither loaded as facts nor rejected.
        """
        layout = self.layout
        quantities = expr(
            f"if(is_header, NULL, {sheet_case_sql(layout, _quantity_cells_sql)})"
        )
        if self.compat:
            sheet_rows = sheet_rows.withColumn("cells", resplit_cells("cells"))
            quantities = transform(quantities, legacy_cut)
        df = with_product_code(sheet_rows, layout)
        df = df.withColumn("quantities", transform(quantities, parse_quantity))
        if any(sheet.recomputed for sheet in layout):
            df = df.withColumn(
                "recomputed", expr(sheet_case_sql(layout, _recomputed_total_sql))
            )
        df = self.catalogues.mark_members(
            df, *dict.fromkeys(s.catalogue for s in layout)
        )
        width = sheet_lookup_sql(layout, lambda sheet: sheet.width)
        reason = f"""CASE WHEN is_header THEN 'header'
                          WHEN size(cells) < {width} THEN 'short_row'
                          WHEN {sheet_case_sql(layout, _is_inactive_sql)} THEN 'inactive'
                          WHEN {sheet_case_sql(layout, _is_order_missing_sql)} THEN 'missing_order'
                          WHEN {sheet_case_sql(layout, _is_unknown_product_sql)} THEN 'unknown_product' END"""
        sheet_form = sheet_lookup_sql(layout, lambda sheet: f"'{sheet.form}'")
        df = df.withColumns({"reason": expr(reason), "sheet_form": expr(sheet_form)})
        return (
            df.withColumn("fatal_cause", expr(_abort_cause_sql(layout)))
            if self.compat
            else df
        )

    def judge(self, sheet_rows: DataFrame) -> DataFrame:
        """Validate the rows of the layout's sheets, applying sheet aborts in ``compat`` mode."""
        judged = self.judge_each(select_sheets(sheet_rows, self.layout))
        return reject_aborted_rows(judged) if self.compat else judged

    def facts(
        self, judged: DataFrame, table: Table, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return the valid rows for ``table``, with the columns its sheets populate plus ``keep``."""
        sheets = filter_sheets_by_table(self.layout, table)
        columns = dict.fromkeys(
            column for sheet in sheets for column in sheet.cells.values()
        )
        column_exprs = {"sheet": self._sheet_column(table)}
        for column in columns:
            sql = sheet_case_sql(self.layout, partial(_fact_column_sql, column=column))
            is_quantity = table.columns[column] == QUANTITY_TYPE
            column_exprs[column] = (
                f"try_cast({sql} AS {QUANTITY_TYPE})" if is_quantity else sql
            )
        if any(sheet.catalogue is Catalogue.CATEGORISED_PRODUCTS for sheet in sheets):
            keep = [*keep, "product_name", "category_name"]
        sheet_id = sheet_lookup_sql(
            self.layout, lambda sheet: f"'{_sheet_id_sql(sheet)}'"
        )
        table_rows = judged.filter(
            sheet_lookup_sql(self.layout, lambda sheet: sheet.table is table)
        )
        facts = table_rows.filter("reason IS NULL").selectExpr(
            f"concat_ws('/', upload_id, {sheet_id}, row_no) AS row_id",
            *("upload_id", "row_no", "stamp", "farm", "product_code", *keep),
            *(f"{sql} AS {column}" for column, sql in column_exprs.items()),
        )
        cleaned_columns = {
            column: trim_text(column) for column in TRIMMED_COLUMNS if column in columns
        }
        if table is HARVEST and "harvest_date" not in columns:
            cleaned_columns["harvest_date"] = date_text("stamp")
        return facts.withColumns(cleaned_columns)

    def extract(
        self, sheet_rows: DataFrame, table: Table, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Extract one table's facts from sheet rows, reading only the sheets that populate it."""
        table_extractor = Extractor(
            filter_sheets_by_table(self.layout, table), self.catalogues, self.compat
        )
        return table_extractor.facts(table_extractor.judge(sheet_rows), table, keep)

    def _sheet_column(self, table: Table) -> str:
        if table is HARVEST:
            return "filename"
        if table is FORECAST:
            return f"'{FORECAST_LABEL}'"
        return sheet_lookup_sql(self.layout, lambda sheet: sheet.tag)


def refused_rows(judged: DataFrame) -> DataFrame:
    """Return the rejected rows, conformed to the quarantine table schema."""
    cells = expr("transform(cells, cell -> coalesce(cell, ''))")
    return REFUSED_ROWS.conform(
        judged.filter("reason IS NOT NULL").withColumn("cells", cells)
    )
