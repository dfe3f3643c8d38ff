"""Profiling metrics per column, sheet and day for comparing two versions of the tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cropledger.execution import prefilter_by_key_bitmap
from cropledger.functions.quantities import total
from cropledger.layouts import Layout, filter_sheets_by_table, get_target_tables
from cropledger.tables import (
    FACT_TABLES,
    FORECAST,
    HARVEST,
    LOSSY_VALUES,
    MOVEMENTS,
    LINEAGE_COLUMNS,
    ORPHAN_TABLES,
    QUANTITY_TYPE,
    REFUSED_ROWS,
    TOTAL_TYPE,
    Table,
    TableSource,
)

_CONTROL_TOTAL_COLUMNS = {
    HARVEST: "harvest_kg",
    MOVEMENTS: "premium_stock",
    FORECAST: "day_1",
}
# Each column needs three aggregation buffer fields, and Spark skips codegen above 100 fields.
_COLUMNS_PER_SCAN = 16


def profile_columns(source: TableSource, tables: Iterable[Table]) -> DataFrame:
    """Return each column's row count, null count and sum (of byte lengths, for strings)."""

    def build_stats_sql(column: str, data_type: str) -> str:
        value_sql = f"octet_length({column})" if data_type == "string" else column
        total_sql = f"CAST(coalesce(sum(CAST({value_sql} AS decimal(28,3))), 0) AS {TOTAL_TYPE})"
        return f"""struct('{column}' AS column_name, count(*) AS row_count,
                          count(*) - count({column}) AS null_count, {total_sql} AS total)"""

    def profile_table(table: Table) -> DataFrame:
        df = source.read(table)
        exprs = [
            build_stats_sql(*c)
            for c in table.columns.items()
            if c[0] not in LINEAGE_COLUMNS
        ]
        scans = (
            df.selectExpr(
                f"array({', '.join(exprs[i : i + _COLUMNS_PER_SCAN])}) AS figures"
            )
            for i in range(0, len(exprs), _COLUMNS_PER_SCAN)
        )
        stats_df = reduce(DataFrame.union, scans)
        return stats_df.selectExpr(f"'{table.name}' AS table_name", "inline(figures)")

    return reduce(DataFrame.union, map(profile_table, tables))


def _read_fact_sheet_keys(
    source: TableSource, layout: Layout, state: str
) -> list[DataFrame]:
    """Return one DataFrame per fact table with each row's upload id, sheet name and ``state``."""

    def build_sheet_name_sql(table: Table) -> str:
        sheets = filter_sheets_by_table(layout, table)
        when_clauses = " ".join(
            f"WHEN {sheet.tag} THEN '{sheet.name}'" for sheet in sheets
        )
        return (
            f"CASE sheet {when_clauses} END"
            if table is MOVEMENTS
            else f"'{sheets[0].name}'"
        )

    return [
        source.read(table).selectExpr(
            "upload_id", build_sheet_name_sql(table), f"'{state}'"
        )
        for table in get_target_tables(layout)
    ]


def reconcile_sheet_counts(
    before: TableSource, after: TableSource, layout: Layout
) -> DataFrame:
    """Count fact rows per workbook and sheet before and after a quarantine release.

    Also counts the rows that remain quarantined.
    """
    quarantined_df = after.read(REFUSED_ROWS).selectExpr(
        "upload_id", "sheet_name", "reason AS state"
    )
    fact_dfs = _read_fact_sheet_keys(before, layout, "before") + _read_fact_sheet_keys(
        after, layout, "after"
    )
    return (
        reduce(DataFrame.union, fact_dfs, quarantined_df)
        .groupBy("upload_id", "sheet_name")
        .agg(
            expr("count_if(state = 'before') AS rows_before"),
            expr("count_if(state = 'after') AS rows_after"),
            expr("count_if(state NOT IN ('before', 'after')) AS quarantined_rows"),
            expr("count_if(state = 'unknown_product') AS unknown_rows"),
        )
    )


def get_lossy_quantities(source: TableSource) -> DataFrame:
    """Return each original quantity preserved by a migration with its fact's ``stored_value``."""

    def join_stored_values(table: Table) -> DataFrame:
        quantity_cols = [
            name for name, dtype in table.columns.items() if dtype == QUANTITY_TYPE
        ]
        originals_df = source.read(LOSSY_VALUES).filter(
            (col("table_name") == table.name) & col("column_name").isin(quantity_cols)
        )
        when_clauses = " ".join(f"WHEN '{name}' THEN {name}" for name in quantity_cols)
        facts_df = prefilter_by_key_bitmap(source.read(table), originals_df, "row_id")
        return originals_df.join(facts_df.hint("merge"), "row_id").selectExpr(
            *LOSSY_VALUES.columns,
            f"CASE column_name {when_clauses} END AS stored_value",
        )

    return reduce(DataFrame.union, map(join_stored_values, FACT_TABLES))


def count_data_files(source: TableSource, tables: Iterable[Table]) -> dict[Table, int]:
    """Return the number of data files read by a full scan of each table."""
    return {table: len(source.read(table).inputFiles()) for table in tables}


def summarize_compaction(
    source: TableSource, files_before: Mapping[Table, int]
) -> DataFrame:
    """Summarize retained rows, orphan rows and file counts per table and day after compaction.

    The day is taken directly from the stamp.
    """
    files_after = count_data_files(source, files_before)

    def read_tagged_rows(table: Table, storage_table: Table) -> DataFrame:
        return source.read(storage_table).selectExpr(
            f"'{table.name}' AS table_name",
            "left(stamp, 8) AS day",
            f"{storage_table is table} AS stays",
            "upload_id",
            f"CAST({_CONTROL_TOTAL_COLUMNS.get(storage_table, 'NULL')} AS {QUANTITY_TYPE}) AS kg",
            f"{files_before[table]}L AS files_before",
            f"{files_after[table]}L AS files_after",
        )

    dfs = [read_tagged_rows(table, table) for table in files_before]
    dfs += [
        read_tagged_rows(table, ORPHAN_TABLES[table])
        for table in files_before
        if table in ORPHAN_TABLES
    ]
    return (
        reduce(DataFrame.union, dfs)
        .groupBy("table_name", "day")
        .agg(
            expr("count_if(stays) AS row_count"),
            expr("count(DISTINCT if(stays, upload_id, NULL)) AS upload_count"),
            total("kg").alias("kg"),
            expr("count_if(NOT stays) AS orphan_rows"),
            *(F.max(name).alias(name) for name in ("files_before", "files_after")),
        )
    )
