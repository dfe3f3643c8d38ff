"""Detect a workbook's layout from its sheet contents, regardless of the declared layout.

Blank cells are inconclusive because farms leave optional columns empty. Detection therefore works
by elimination: a sheet rules out the layouts that would misparse its rows or fail to load it.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    get,
    length,
    lit,
    rtrim,
    sort_array,
    struct,
    when,
)

from cropledger.execution import repartition_by_row_count
from cropledger.layouts import LAYOUTS, NAME_COLUMNS, Layout, Sheet

# A cell counts as numeric if it starts like a number, even with a unit suffix or full-width digits.
_CELL_TYPE_SQL = r"""CASE WHEN cell RLIKE r'^\s*[-+]?\.?[0-9０-９]' THEN 'n'
                      WHEN cell RLIKE r'\S' THEN 't' ELSE '_' END"""
_PRODUCT_CODE_PATTERN = r"^\s*\d{4}"
_ROWS_PER_TASK = 200_000


def _count_row_signatures(
    sheet_rows: DataFrame, code_indexes: Collection[int]
) -> DataFrame:
    """Count each sheet's rows by type signature (``kinds``): n = numeric, t = text, _ = blank.

    Even a long sheet has few distinct signatures, so the result is small. Signatures are shuffled
    once, without the cell values. Partitioning by workbook lets the per-sheet and per-workbook
    aggregations reuse that shuffle.
    """
    signature = expr(
        f"array_join(transform(cells, cell -> {_CELL_TYPE_SQL}), '')"
    ).alias("kinds")
    code_flags = (
        get("cells", i).rlike(_PRODUCT_CODE_PATTERN).alias(f"code_in_{i}")
        for i in code_indexes
    )
    upload_metadata = struct("stamp", "farm", "filename", "layout").alias("origin")
    signatures = sheet_rows.select(
        "upload_id", "sheet_name", upload_metadata, signature, *code_flags
    )
    grouped = repartition_by_row_count(signatures, "upload_id", _ROWS_PER_TASK).groupBy(
        signatures.columns
    )
    return grouped.agg(count("*").alias("row_count"))


def _type_mismatch_pattern(sheet: Sheet) -> str:
    """Build a regex matching signatures with text in a quantity column or a number in a name column."""
    invalid_types = dict.fromkeys(sheet.quantities, "t") | dict.fromkeys(
        NAME_COLUMNS, "n"
    )
    return "|".join(
        f"^.{{{i}}}{invalid_types[name]}"
        for i, name in sheet.cells.items()
        if name in invalid_types
    )


def _aggregate_layout_fit(layout: Layout) -> Column:
    """Aggregate a sheet's row signatures into the layout's ``misreads`` and ``fits`` flags.

    ``misreads`` is true if most data rows have a type mismatch or cells beyond the layout's columns.
    Extra cells are ignored as notes if the sheet has headers and none of them covers those cells.
    ``fits`` is true if the layout does not misread the sheet, has a column for every header cell,
    and at least one row has the required width.
    """

    def lookup_by_sheet_name(get_value: Callable[[Sheet], Column | int]) -> Column:
        return coalesce(
            *(when(col("sheet_name") == s.name, get_value(s)) for s in layout)
        )

    def holds_for_majority(condition: Column) -> Column:
        votes = when(is_data_row, when(condition, 1).otherwise(-1)).otherwise(0)
        return F.sum(votes * col("row_count")) > 0

    signature = col("kinds")
    is_data_row = coalesce(
        lookup_by_sheet_name(lambda sheet: col(f"code_in_{sheet.code_cell}")),
        lit(False),
    )
    has_type_mismatch = lookup_by_sheet_name(
        lambda sheet: signature.rlike(_type_mismatch_pattern(sheet))
    )
    has_extra_cells = length(rtrim(signature, lit("_"))) > lookup_by_sheet_name(
        lambda sheet: max(sheet.cells) + 1
    )
    has_extra_headers = bool_or(when(~is_data_row, has_extra_cells))
    misreads = holds_for_majority(has_type_mismatch) | (
        holds_for_majority(has_type_mismatch | has_extra_cells)
        & coalesce(has_extra_headers, lit(True))
    )
    is_wide_enough = bool_or(
        length(signature) >= lookup_by_sheet_name(lambda sheet: sheet.width)
    )
    fits = ~misreads & ~coalesce(has_extra_headers, lit(False)) & is_wide_enough
    return struct(misreads.alias("misreads"), coalesce(fits, lit(False)).alias("fits"))


def detect_layouts(
    sheet_rows: DataFrame,
    layouts: Mapping[str, Layout] = LAYOUTS,
    known_layouts: DataFrame | None = None,
) -> DataFrame:
    """Return each workbook's ledger columns, declared ``layout``, ``row_count`` and ``detected_layout``.

    The detected layout is the one that fits the most sheets. It is null on a tie, which happens
    when the distinguishing sheets or columns are missing or blank. It is also null if the best match
    would misread a sheet that fits another layout, since such a mixed workbook would be stored with
    incorrect values.

    ``known_layouts`` holds the ``upload_id`` and ``layout`` of workbooks whose best match has
    already been determined from their other sheets.
    """
    code_indexes = sorted(
        {sheet.code_cell for layout in layouts.values() for sheet in layout}
    )
    summary_aggs = F.min("origin").alias("origin"), F.sum("row_count").alias(
        "row_count"
    )
    sheet_fits = (
        _count_row_signatures(sheet_rows, code_indexes)
        .groupBy("upload_id", "sheet_name")
        .agg(
            *summary_aggs,
            array(*map(_aggregate_layout_fit, layouts.values())).alias("evidence"),
        )
    )
    scores = (
        expr(
            f"""struct(count_if(evidence[{i}].fits) AS sheets, '{name}' AS name,
                       any(evidence[{i}].misreads AND array_max(evidence.fits)) AS is_mixed)"""
        )
        for i, name in enumerate(layouts)
    )
    ranked = sort_array(array(*scores), asc=False).alias("ranked")
    workbooks = sheet_fits.groupBy("upload_id").agg(*summary_aggs, ranked)
    best_match_sql = (
        "if(ranked[0].sheets > coalesce(get(ranked, 1).sheets, 0), ranked[0], NULL)"
    )
    if known_layouts is not None:
        workbooks = workbooks.join(
            known_layouts.select("upload_id", "layout"), "upload_id", "left"
        )
        best_match_sql = f"if(layout IS NULL, {best_match_sql}, get(filter(ranked, r -> r.name = layout), 0))"
    return workbooks.withColumn("winner", expr(best_match_sql)).selectExpr(
        *("upload_id", "origin.*", "row_count"),
        "if(winner.is_mixed, NULL, winner.name) AS detected_layout",
    )
