"""Load already decoded sheet rows from another system, an archive or the quarantine table.

Regardless of load order or batching, each row is stored at most once, and never in both a fact
table and quarantine. A row that loads is removed from quarantine in the same transaction, and an
existing fact is retained even if a later load would reject it.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from cropledger.execution import (
    broadcast_if_measured_small,
    join_group_aggregate,
    repartition_small_scan,
)
from cropledger.layouts import LAYOUTS, V3, Layout, get_target_tables
from cropledger.operators.detection import detect_layouts
from cropledger.operators.extraction import Extractor, fact_row_id, refused_rows
from cropledger.sources.catalogues import Catalogues
from cropledger.sources.scratch import cut_lineage, staged, staged_with_figures
from cropledger.sources.store import Store, Transaction
from cropledger.tables import (
    FACT_TABLES,
    ORPHAN_TABLES,
    REFUSED_ROWS,
    SHEET_ROWS,
    UPLOADS,
    WORKBOOK_LAYOUTS,
    Table,
)

UNKNOWN_LAYOUT_REASON = "unknown_layout"

_ROW_KEY = ["upload_id", "sheet_name", "row_no"]

# Pairs of an extractor and the rows it validated, including the rejected ones.
_ValidatedRows = Sequence[tuple[Extractor, DataFrame]]


@contextmanager
def _anti_join(rows: DataFrame, keys: DataFrame) -> Iterator[DataFrame]:
    """Yield the rows with no match in ``keys``, for use inside the ``with`` block.

    Both sides can be large but usually overlap little. Only the key columns are shuffled to find
    the matches; full rows are shuffled only if there are too many matches to broadcast.
    """
    matched_keys = rows.select(keys.columns).join(
        keys.hint("merge"), keys.columns, "left_semi"
    )
    with staged(matched_keys) as staged_keys:
        yield rows.join(
            broadcast_if_measured_small(staged_keys), keys.columns, "left_anti"
        )


def _append_missing_rows(
    transaction: Transaction,
    table: Table,
    rows: DataFrame,
    key: list[str],
    settled: bool = False,
) -> None:
    """Append rows whose key is not yet stored, since a workbook may arrive in several batches."""
    with ExitStack() as stack:
        if transaction.folders(table):
            existing_keys = transaction.read_around(table, rows).select(key)
            rows = stack.enter_context(_anti_join(rows, existing_keys))
        transaction.append(table, rows, settled)


def _remove_from_quarantine(transaction: Transaction, rows: DataFrame) -> None:
    days = transaction.days_around(REFUSED_ROWS, rows)
    transaction.retract(REFUSED_ROWS, rows.select(_ROW_KEY), days)


def _stage_facts(
    transaction: Transaction, verdicts: _ValidatedRows, settled: bool = False
) -> None:
    """Append the valid rows to their fact tables and remove them from quarantine."""
    valid_keys = (
        df.filter("reason IS NULL").select(*_ROW_KEY, "stamp") for _, df in verdicts
    )
    writes = [
        partial(
            _remove_from_quarantine, transaction, reduce(DataFrame.union, valid_keys)
        )
    ]
    for table in FACT_TABLES:
        fact_dfs = [
            e.facts(df, table)
            for e, df in verdicts
            if table in get_target_tables(e.layout)
        ]
        if fact_dfs:
            facts = reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), fact_dfs
            )
            writes.append(
                partial(
                    _append_missing_rows, transaction, table, facts, ["row_id"], settled
                )
            )
    transaction.together(*writes)


def _stage_rejected_rows(
    transaction: Transaction, rejected: DataFrame, sheets: Layout
) -> None:
    """Quarantine the rejected rows that are not already in a fact table or an orphan table."""
    with ExitStack() as stack:
        if tables := [
            t for t in (*FACT_TABLES, *ORPHAN_TABLES.values()) if transaction.folders(t)
        ]:
            days = transaction.days_around(tables[0], rejected)
            fact_ids = (
                transaction.read(table, days).select("row_id") for table in tables
            )
            rejected_with_ids = rejected.withColumn("row_id", fact_row_id(sheets))
            rejected = stack.enter_context(
                _anti_join(rejected_with_ids, reduce(DataFrame.union, fact_ids))
            )
        _append_missing_rows(transaction, REFUSED_ROWS, rejected, _ROW_KEY)


def load_sheet_rows(sheet_rows: DataFrame, store: Store, extractor: Extractor) -> None:
    """Append the valid rows to their fact tables without updating the upload ledger."""
    rows = extractor.judge(repartition_small_scan(sheet_rows))
    with store.transaction() as transaction:
        is_read_once = (
            len(get_target_tables(extractor.layout)) == 1
            and not transaction.all_folders()
        )
        with nullcontext(rows) if is_read_once else staged(rows) as validated:
            _stage_facts(transaction, [(extractor, validated)])


def quarantine_rows(sheet_rows: DataFrame, store: Store, extractor: Extractor) -> None:
    """Append the rows that ``load_sheet_rows`` rejects to the quarantine table."""
    rejected = refused_rows(extractor.judge(repartition_small_scan(sheet_rows)))
    with store.transaction() as transaction:
        with (
            staged(rejected) if transaction.all_folders() else nullcontext(rejected)
        ) as rejected:
            _stage_rejected_rows(transaction, rejected, extractor.layout)


def _read_unknown_layout_rows(
    transaction: Transaction, workbooks: DataFrame
) -> DataFrame:
    """Read the rows of these workbooks that earlier runs quarantined as ``unknown_layout``."""
    quarantined = transaction.read_around(REFUSED_ROWS, workbooks).filter(
        col("reason") == UNKNOWN_LAYOUT_REASON
    )
    upload_ids = broadcast_if_measured_small(workbooks.select("upload_id").distinct())
    return quarantined.join(upload_ids, "upload_id", "left_semi")


def _remove_unknown_layout_rows(
    transaction: Transaction, quarantined: DataFrame, workbooks: DataFrame
) -> None:
    """Delete the ``quarantined`` rows that belong to these workbooks from the quarantine table."""
    upload_ids = broadcast_if_measured_small(workbooks.select("upload_id"))
    with staged(
        quarantined.select(*_ROW_KEY, "stamp").join(
            upload_ids, "upload_id", "left_semi"
        )
    ) as resolved:
        _remove_from_quarantine(transaction, resolved)


def load_mixed_layouts(
    sheet_rows: DataFrame,
    store: Store,
    catalogues: Catalogues,
    layouts: Mapping[str, Layout] = LAYOUTS,
) -> DataFrame:
    """Load each workbook using its detected layout and return the ``detect_layouts`` result.

    A workbook whose layout cannot be detected gets no facts and no ledger entry. Its rows are
    quarantined as ``unknown_layout`` and revalidated when a later run supplies more of its sheets.
    Once a workbook has loaded, any further sheets are read with the same layout.
    The load is atomic and idempotent.
    """
    with store.transaction() as transaction, ExitStack() as stack:
        rows, quarantined = SHEET_ROWS.conform(sheet_rows), None
        if transaction.folders(REFUSED_ROWS):
            quarantined = stack.enter_context(
                staged(_read_unknown_layout_rows(transaction, sheet_rows))
            )
            quarantined_only = stack.enter_context(
                _anti_join(quarantined, sheet_rows.select(_ROW_KEY))
            )
            rows = rows.union(SHEET_ROWS.conform(quarantined_only))
        known_layouts = transaction.read_around(WORKBOOK_LAYOUTS, sheet_rows)
        workbooks = cut_lineage(detect_layouts(rows, layouts, known_layouts))
        detected_layouts = broadcast_if_measured_small(
            workbooks.select("upload_id", "detected_layout")
        )
        rows = stack.enter_context(
            staged(join_group_aggregate(rows, detected_layouts, ["upload_id"]))
        )

        validation_results = []
        for name, layout in layouts.items():
            extractor = Extractor(layout, catalogues)
            layout_rows = repartition_small_scan(
                rows.filter(col("detected_layout") == name)
            )
            validation_results.append(
                (extractor, stack.enter_context(staged(extractor.judge(layout_rows))))
            )
        resolved_workbooks = workbooks.withColumn(
            "layout", col("detected_layout")
        ).filter("layout IS NOT NULL")
        unresolved_rows = rows.filter("detected_layout IS NULL").withColumn(
            "reason", lit(UNKNOWN_LAYOUT_REASON)
        )
        rejected_dfs = map(
            refused_rows, [unresolved_rows, *(df for _, df in validation_results)]
        )

        if quarantined is not None:
            _remove_unknown_layout_rows(transaction, quarantined, resolved_workbooks)
        _stage_rejected_rows(
            transaction,
            reduce(DataFrame.union, rejected_dfs),
            sum(layouts.values(), ()),
        )
        transaction.together(
            partial(_stage_facts, transaction, validation_results, settled=True),
            partial(
                _append_missing_rows,
                transaction,
                UPLOADS,
                resolved_workbooks,
                ["upload_id"],
            ),
            partial(
                _append_missing_rows,
                transaction,
                WORKBOOK_LAYOUTS,
                resolved_workbooks,
                ["upload_id"],
            ),
        )
    return workbooks


def reprocess_quarantined_rows(
    store: Store, catalogues: Catalogues, layout: Layout = V3
) -> int:
    """Load the quarantined rows that are valid under corrected catalogues and return their count.

    Only rows that were read with ``layout`` and rejected as ``unknown_product`` are retried. A
    rerun is a no-op.
    """
    extractor = Extractor(layout, catalogues)
    sheet_forms = [sheet.form for sheet in layout]
    with store.transaction() as transaction:
        retryable_rows = transaction.read(REFUSED_ROWS).filter(
            (col("reason") == "unknown_product") & col("sheet_form").isin(sheet_forms)
        )
        valid_rows = extractor.judge(retryable_rows).filter("reason IS NULL")
        with staged_with_figures(valid_rows, row_count=count("*")) as (
            staged_rows,
            metrics,
        ):
            if metrics.row_count:
                _stage_facts(transaction, [(extractor, staged_rows)])
    return metrics.row_count
