"""Audits that reconcile the ledger with the fact tables and validate reported totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit

from cropledger.execution import with_column_no_pushdown, join_group_aggregate
from cropledger.functions.filenames import base_name, normalize_filename
from cropledger.functions.quantities import total, sum_columns
from cropledger.layouts import PREMIUM_CLOSING_STOCK, Balance
from cropledger.operators.latest import (
    with_report_date,
    get_max_row_per_key,
    filter_by_sheet_tags,
    with_trimmed_code,
)
from cropledger.sources.catalogues import Catalogues
from cropledger.sources.store import StoreVersion
from cropledger.tables import (
    FACT_TABLES,
    FORECAST,
    FORECAST_WEEKDAYS,
    HARVEST,
    MOVEMENTS,
    REFUSED_FILES,
    REFUSED_ROWS,
    SNAPSHOT_MEASURES,
    TOTAL_TYPE,
    UPLOADS,
    WORKBOOK_LAYOUTS,
    Table,
    TableSource,
)

# Balance rules for manually entered totals in the movements sheets (by sheet tag) and the forecast.
SHEET_BALANCES = {
    2: Balance(
        "premium_processed",
        ("premium_processed_1", "premium_processed_2", "premium_processed_3"),
    ),
    4: PREMIUM_CLOSING_STOCK,
    6: Balance(
        "standard_stock",
        plus=(
            "standard_opening",
            "standard_stock_local_in",
            "standard_stock_transfer_in",
        ),
        minus=("standard_stock_out",),
    ),
    8: Balance(
        "premium_out",
        ("premium_out_picked", "premium_out_group", "premium_out_transfer"),
    ),
    11: Balance("standard_out", ("standard_out_daily", "standard_out_transfer")),
}
WEEK_BALANCE = Balance("next_week_total", FORECAST_WEEKDAYS)

# Summary sheet totals and the journal detail columns that should sum to them.
SUMMARY_BALANCES = (
    Balance("premium_stock_transfer_in", ("premium_transfer_in",)),
    Balance("standard_stock_transfer_in", ("standard_transfer_in",)),
    Balance("premium_out_group", ("vip_kg", "catering_kg", "gift_kg")),
    Balance("premium_out_transfer", ("premium_transfer_out",)),
    Balance("standard_out_transfer", ("standard_transfer_out",)),
    Balance("standard_out_daily", ("standard_sold",)),
)

# Maps each table to its row count alias and the quantity columns used as control totals.
_CONTROL_TOTAL_SPECS: Mapping[Table, tuple[str, tuple[str, ...]]] = {
    HARVEST: ("harvest_rows", ("harvest_kg",)),
    MOVEMENTS: ("movement_rows", ("premium_stock", "standard_out")),
    FORECAST: ("forecast_rows", ("day_1", "month_1")),
    REFUSED_ROWS: ("rejected_rows", ()),
}


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def compute_control_totals(source: TableSource, tables: Sequence[Table]) -> DataFrame:
    """Return row counts and sums in ``tables`` per upload id, joined to the ledger entry.

    The ledger columns are null for orphan upload ids.
    """
    count_cols = [_CONTROL_TOTAL_SPECS[table][0] for table in tables]
    sum_cols = [name for table in tables for name in _CONTROL_TOTAL_SPECS[table][1]]
    combined_df = _union_by_name(
        [
            source.read(table).selectExpr(
                "upload_id", f"true AS {count_col}", *_CONTROL_TOTAL_SPECS[table][1]
            )
            for table, count_col in zip(tables, count_cols)
        ]
    )
    totals_df = combined_df.groupBy("upload_id").agg(
        *(count(name).alias(name) for name in count_cols), *sum_columns(*sum_cols)
    )
    return (
        source.read(UPLOADS)
        .join(totals_df, "upload_id", "full")
        .fillna(0, count_cols + sum_cols)
    )


def get_file_import_status(source: TableSource) -> DataFrame:
    """Return each processed file's status: ``loaded`` with row counts, or its rejection reason."""
    loaded_df = compute_control_totals(source, [*FACT_TABLES, REFUSED_ROWS]).filter(
        "path IS NOT NULL"
    )
    count_cols = [count_col for count_col, _ in _CONTROL_TOTAL_SPECS.values()]
    return _union_by_name(
        [
            loaded_df.selectExpr("path", "filename", "'loaded' AS fate", *count_cols),
            source.read(REFUSED_FILES).selectExpr("path", "filename", "reason AS fate"),
        ]
    ).fillna(0, count_cols)


def summarize_files_by_poll(
    files_df: DataFrame, versions: Sequence[TableSource]
) -> DataFrame:
    """Return the ``poll`` (1-based) that first added each file to the ledger, with load totals."""
    metric_cols = ["harvest_rows", "movement_rows", "forecast_rows", "harvest_kg"]
    ledger_dfs = [
        v.read(UPLOADS).withColumn("poll", lit(n)) for n, v in enumerate(versions, 1)
    ]
    first_poll_df = (
        _union_by_name(ledger_dfs).groupBy("path").agg(F.min("poll").alias("poll"))
    )
    loaded_df = compute_control_totals(versions[-1], FACT_TABLES).join(
        first_poll_df, "path"
    )
    return (
        files_df.join(loaded_df, "path", "left")
        .select(base_name("path").alias("filename"), "poll", *metric_cols)
        .fillna(0, metric_cols)
    )


def reconcile_archive(layouts_df: DataFrame, source: TableSource) -> DataFrame:
    """Return loaded and unloaded row counts and control totals per ``detect_layouts`` workbook."""
    count_cols = ["harvest_rows", "movement_rows", "forecast_rows"]
    sum_cols = ["harvest_kg", "premium_stock", "month_1"]
    loaded_df = compute_control_totals(source, FACT_TABLES).select(
        "upload_id", *count_cols, *sum_cols
    )
    return (
        layouts_df.join(loaded_df, "upload_id", "left")
        .fillna(0, count_cols + sum_cols)
        .selectExpr(
            "upload_id",
            "detected_layout AS layout",
            *count_cols,
            f"row_count - {' - '.join(count_cols)} AS unloaded_rows",
            *sum_cols,
        )
    )


def compare_archive_progress(before: TableSource, after: TableSource) -> DataFrame:
    """Compare each workbook's quarantined rows ``before`` with its layout and counts ``after``."""
    count_specs = [
        (before, REFUSED_ROWS, "held_rows"),
        *((after, t, "fact_rows") for t in FACT_TABLES),
    ]
    count_specs.append((after, REFUSED_ROWS, "quarantined_rows"))
    dfs = [
        source.read(t).selectExpr("upload_id", f"1 AS {name}")
        for source, t, name in count_specs
    ]
    count_exprs = (
        count(name).alias(name)
        for name in dict.fromkeys(name for *_, name in count_specs)
    )
    grouped = _union_by_name([after.read(WORKBOOK_LAYOUTS), *dfs]).groupBy("upload_id")
    return grouped.agg(F.max("layout").alias("layout"), *count_exprs)


def count_visible_rows(version: StoreVersion) -> DataFrame:
    """Count the rows and distinct ids visible to readers in the ledger and each fact table."""
    ids_by_table = {UPLOADS: version.read(UPLOADS).selectExpr("upload_id AS id")}
    ids_by_table |= {
        table: version.read_facts(table).selectExpr("row_id AS id")
        for table in FACT_TABLES
    }
    return _union_by_name(
        [
            ids_df.selectExpr(
                f"'{table.name}' AS table_name",
                "count(*) AS visible_rows",
                "count(DISTINCT id) AS distinct_ids",
            )
            for table, ids_df in ids_by_table.items()
        ]
    )


def get_ledger_status(source: TableSource) -> DataFrame:
    """Return fact counts per upload id, flagging orphans, duplicate filenames and empty uploads."""
    duplicate_names_df = (
        source.read(UPLOADS)
        .groupBy(normalize_filename("filename").alias("name_key"))
        .agg(count("*").alias("namesakes"))
        .filter("namesakes > 1")
    )
    uploads_df = compute_control_totals(source, FACT_TABLES)
    uploads_df = uploads_df.withColumn("name_key", normalize_filename("filename"))
    return join_group_aggregate(
        uploads_df, duplicate_names_df, ["name_key"], "left"
    ).selectExpr(
        "upload_id",
        "filename",
        "harvest_rows",
        "movement_rows",
        "forecast_rows",
        """CASE WHEN filename IS NULL THEN 'orphan'
                WHEN namesakes IS NOT NULL THEN 'repeated_name'
                WHEN harvest_rows + movement_rows + forecast_rows = 0 THEN 'empty'
                ELSE 'ok' END AS status""",
    )


def summarize_replaced_uploads(before: TableSource, after: TableSource) -> DataFrame:
    """Summarize the rows removed and loaded for each file that replaced an earlier upload."""

    def compute_upload_totals(source: TableSource) -> DataFrame:
        return compute_control_totals(source, FACT_TABLES).withColumns(
            {
                "name_key": normalize_filename("filename"),
                "fact_rows": expr("harvest_rows + movement_rows + forecast_rows"),
            }
        )

    removed_df = (
        compute_upload_totals(before)
        .groupBy("name_key")
        .agg(
            count("*").alias("removed_uploads"),
            F.sum("fact_rows").alias("removed_rows"),
            total("harvest_kg").alias("removed_harvest_kg"),
        )
    )
    loaded_df = compute_upload_totals(after).filter("path IS NOT NULL")
    return (
        loaded_df.join(before.read(UPLOADS), ["path", "modified_at"], "left_anti")
        .join(removed_df, "name_key")
        .selectExpr(
            "path",
            "removed_uploads",
            "removed_rows",
            "fact_rows AS loaded_rows",
            "removed_harvest_kg",
            "harvest_kg AS loaded_harvest_kg",
        )
    )


def compute_table_fingerprints(source: TableSource) -> DataFrame:
    """Compute metrics per table and farm for validating a copy of the ledger and fact tables."""
    order_placeholder = "'-'"
    weight_and_order_exprs = {
        UPLOADS: ("NULL", order_placeholder),
        HARVEST: ("harvest_kg", "production_order"),
        MOVEMENTS: ("premium_stock", "transfer_order"),
        FORECAST: ("day_1", order_placeholder),
    }
    combined_df = _union_by_name(
        [
            source.read(table).selectExpr(
                f"'{table.name}' AS table_name",
                "farm",
                "upload_id",
                f"{kg} AS kg",
                f"{order} AS o",
            )
            for table, (kg, order) in weight_and_order_exprs.items()
        ]
    )
    return combined_df.groupBy("table_name", "farm").agg(
        count("*").alias("row_count"),
        count_distinct("upload_id").alias("upload_count"),
        total("kg").alias("kg"),
        expr("count_if(o = '') AS blank_orders"),
        expr("count_if(o IS NULL) AS null_orders"),
    )


def find_unreportable_codes(
    harvest_df: DataFrame, snapshots_df: DataFrame, catalogues: Catalogues
) -> DataFrame:
    """Find stored product codes excluded from reports due to a missing product or category."""
    harvest_codes_df = with_trimmed_code(harvest_df).selectExpr(
        "product_code", "farm", "harvest_kg", "1 AS line"
    )
    snapshot_codes_df = snapshots_df.filter("product_code IS NOT NULL").select(
        "product_code", "farm"
    )
    codes_df = _union_by_name([harvest_codes_df, snapshot_codes_df])
    unmatched_df = (
        codes_df.join(catalogues.categorised_products(), "product_code", "left_anti")
        .groupBy("product_code")
        .agg(
            count("line").alias("harvest_rows"),
            expr("count_if(line IS NULL) AS snapshot_rows"),
            total("harvest_kg").alias("harvest_kg"),
            count_distinct("farm").alias("farm_count"),
        )
    )
    products_df = catalogues.products().selectExpr(
        "product_code",
        "if(category_id IS NULL, 'no_category', 'unknown_category') AS problem",
    )
    return unmatched_df.join(products_df, "product_code", "left").selectExpr(
        "product_code",
        "coalesce(problem, 'unknown_product') AS problem",
        *unmatched_df.columns[1:],
    )


def _build_components_sql(balance: Balance) -> str:
    additions_sql = " + ".join(f"coalesce({name}, 0)" for name in balance.plus)
    return " - ".join(
        [additions_sql, *(f"coalesce({name}, 0)" for name in balance.minus)]
    )


def _build_comparison_sql(balance: Balance) -> str:
    """Build SQL for a struct of a total's name, reported value and recomputed value."""
    return (
        f"named_struct('name', '{balance.total}', 'reported', {balance.total},"
        f" 'computed', {_build_components_sql(balance)})"
    )


def find_total_mismatches(movements_df: DataFrame, forecast_df: DataFrame) -> DataFrame:
    """Find stored rows whose reported total or closing stock does not match its components."""
    passthrough_cols = ("farm", "stamp", "product_code")
    when_clauses = " ".join(
        f"WHEN {tag} THEN {_build_comparison_sql(b)}"
        for tag, b in SHEET_BALANCES.items()
    )
    checks_df = _union_by_name(
        [
            filter_by_sheet_tags(movements_df, SHEET_BALANCES).selectExpr(
                "row_id", *passthrough_cols, f"CASE sheet {when_clauses} END AS figure"
            ),
            forecast_df.selectExpr(
                "row_id",
                *passthrough_cols,
                f"{_build_comparison_sql(WEEK_BALANCE)} AS figure",
            ),
        ]
    )
    checks_df = with_column_no_pushdown(checks_df, "figure", col("figure"))
    return checks_df.filter("figure.reported != figure.computed").selectExpr(
        "row_id",
        "figure.name AS total_name",
        *passthrough_cols,
        f"CAST(figure.reported AS {TOTAL_TYPE}) AS reported_kg",
        f"CAST(figure.computed AS {TOTAL_TYPE}) AS computed_kg",
        f"CAST(figure.reported - figure.computed AS {TOTAL_TYPE}) AS gap_kg",
    )


def find_summary_mismatches(movements_df: DataFrame) -> DataFrame:
    """Find products for which a workbook's summary sheets do not match its journal lines."""
    agg_exprs, stack_args = [], []
    for balance in SUMMARY_BALANCES:
        summary_col = balance.total
        detail_col = f"{balance.total}_detail"
        # Leave rows from other sheets null so the sum skips them without any arithmetic.
        detail_sql = f"if(coalesce({', '.join(balance.plus)}) IS NULL, NULL, {_build_components_sql(balance)})"
        agg_exprs += [
            *sum_columns(summary_col),
            total(expr(detail_sql)).alias(detail_col),
        ]
        stack_args.append(f"'{summary_col}', {summary_col}, {detail_col}")
    return (
        movements_df.groupBy("upload_id", "product_code")
        .agg(*agg_exprs)
        .selectExpr(
            "upload_id",
            "product_code",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (summary_name, summary_kg, detail_kg)",
        )
        .filter("summary_kg != detail_kg")
        .withColumn("gap_kg", expr("summary_kg - detail_kg"))
    )


def reconcile_snapshots(snapshots_df: DataFrame, movements_df: DataFrame) -> DataFrame:
    """Reconcile snapshot stock against the loaded stock sheets per farm and day."""
    join_keys = ["farm", "report_date", "product_code", "stamp"]
    stock_sql = "coalesce(premium_stock, 0) + coalesce(standard_stock, 0)"
    loaded_stock_df = (
        with_report_date(filter_by_sheet_tags(movements_df, (4, 6)))
        .groupBy(*join_keys)
        .agg(expr(f"sum({stock_sql}) AS loaded"))
    )
    valid_snapshots_df = with_report_date(snapshots_df).filter(
        "farm IS NOT NULL AND product_code IS NOT NULL"
    )
    snapshot_stock_df = get_max_row_per_key(
        valid_snapshots_df, join_keys, SNAPSHOT_MEASURES
    ).selectExpr(*join_keys, f"{stock_sql} AS snapshot")
    return (
        loaded_stock_df.join(snapshot_stock_df, join_keys, "full")
        .groupBy("farm", "report_date")
        .agg(
            expr("count(loaded, snapshot) AS matched_keys"),
            expr("count_if(snapshot IS NULL) AS loaded_only_keys"),
            expr("count_if(loaded IS NULL) AS snapshot_only_keys"),
            total(expr("if(snapshot IS NULL, NULL, loaded)")).alias("loaded_kg"),
            total(expr("if(loaded IS NULL, NULL, snapshot)")).alias("snapshot_kg"),
            total(expr("abs(loaded - snapshot)")).alias("abs_gap_kg"),
        )
    )
