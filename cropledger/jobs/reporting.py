"""Jobs that refresh a store's derived tables: snapshots, latest harvest and daily reports."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cropledger.functions.stamps import is_within_day
from cropledger.jobs.importing import DEFAULT_OPTIONS, ImportOptions, stage_import
from cropledger.operators.latest import (
    FARM_DAY_PRODUCT,
    with_report_date,
    get_latest_harvest,
    merge_harvest,
)
from cropledger.operators.report import build_report_history
from cropledger.operators.snapshots import derive_snapshots
from cropledger.sources.catalogues import Catalogues
from cropledger.sources.periods import collect_storage_days
from cropledger.sources.store import Store, Transaction
from cropledger.tables import (
    DAILY_REPORTS,
    FARM_SNAPSHOTS,
    FORECAST,
    HARVEST,
    LATEST_HARVEST,
    MERGED_UPLOADS,
    MOVEMENTS,
    REPORT_MEASURES,
    SNAPSHOTS,
    Table,
)


def _stage_snapshots(
    transaction: Transaction,
    read: Callable[..., DataFrame],
    days: Collection[str] | None,
) -> None:
    snapshots = derive_snapshots(read(MOVEMENTS, days), read(FORECAST, days))
    transaction.replace(SNAPSHOTS, snapshots, days)
    transaction.record_source(SNAPSHOTS, MOVEMENTS)


def rebuild_snapshots(store: Store) -> None:
    """Rebuild the snapshot table from all stored movements and forecasts, even without a ledger."""
    with store.transaction() as transaction:
        _stage_snapshots(transaction, transaction.read, days=None)


def rebuild_reports(
    harvest: DataFrame,
    snapshots: DataFrame,
    store: Store,
    catalogues: Catalogues,
    days: Collection[date] | None = None,
) -> None:
    """Rebuild the daily reports from externally supplied facts, for all days or only ``days``."""
    partition_days = None
    if days is not None:
        day_filter = reduce(
            or_, (is_within_day("stamp", day) for day in days), lit(False)
        )
        harvest = harvest.filter(day_filter)
        snapshots = snapshots.filter(day_filter)
        partition_days = [day.isoformat() for day in days]
    with store.transaction() as transaction:
        transaction.replace(
            DAILY_REPORTS,
            build_report_history(harvest, snapshots, catalogues),
            partition_days,
        )
        transaction.record_source(DAILY_REPORTS, None)


def _stage_reports(
    transaction: Transaction,
    catalogues: Catalogues,
    source: Table,
    days: Collection[str] | None,
) -> None:
    if source is SNAPSHOTS:
        _stage_snapshots(transaction, transaction.read_facts, days)
    harvest = transaction.read_facts(HARVEST, days)
    snapshots = transaction.read(source, days)
    transaction.replace(
        DAILY_REPORTS, build_report_history(harvest, snapshots, catalogues), days
    )
    transaction.record_source(DAILY_REPORTS, source)


def rebuild_derived_reports(
    store: Store,
    catalogues: Catalogues,
    days: Collection[date] | None = None,
    source: Table = SNAPSHOTS,
) -> None:
    """Rebuild the daily reports from the store's fact tables, for all days or only ``days``.

    Stock levels come from ``source``: either the snapshot table, which is then rebuilt too, or the
    stored ``farm_snapshots``.
    """
    partition_days = None if days is None else [day.isoformat() for day in days]
    with store.transaction() as transaction:
        _stage_reports(transaction, catalogues, source, partition_days)


def _rebuild_latest_harvest(
    transaction: Transaction, days: Collection[str] | None
) -> None:
    dated_harvest = with_report_date(transaction.read_facts(HARVEST, days))
    merged_uploads = dated_harvest.select(*MERGED_UPLOADS.columns).distinct()
    transaction.together(
        partial(
            transaction.replace, LATEST_HARVEST, get_latest_harvest(dated_harvest), days
        ),
        partial(transaction.replace, MERGED_UPLOADS, merged_uploads, days),
    )


def stage_corrections(
    transaction: Transaction, catalogues: Catalogues, days: Collection[str] | None
) -> None:
    """Rebuild the store's existing derived tables for ``days`` after facts have been deleted."""
    rebuilds = [
        partial(_stage_reports, transaction, catalogues, source, days)
        for source in (SNAPSHOTS, FARM_SNAPSHOTS)
        if transaction.is_derived(DAILY_REPORTS, source)
    ]
    has_snapshots = transaction.is_derived(SNAPSHOTS, MOVEMENTS)
    if has_snapshots and not transaction.is_derived(DAILY_REPORTS, SNAPSHOTS):
        rebuilds.append(partial(_stage_snapshots, transaction, transaction.read, days))
    if transaction.is_derived(LATEST_HARVEST, HARVEST):
        rebuilds.append(partial(_rebuild_latest_harvest, transaction, days))
    transaction.together(*rebuilds)


def stage_import_and_report(
    transaction: Transaction,
    files: DataFrame,
    catalogues: Catalogues,
    options: ImportOptions,
) -> int:
    """Stage an import along with the rebuilt snapshots and reports for the affected days."""
    import_result = stage_import(transaction, files, catalogues, options)
    if import_result.file_count:
        _stage_reports(transaction, catalogues, SNAPSHOTS, import_result.days)
    return import_result.file_count


def import_and_report(
    files: DataFrame,
    store: Store,
    catalogues: Catalogues,
    options: ImportOptions = DEFAULT_OPTIONS,
) -> int:
    """Import new workbooks and rebuild the snapshots and reports for the affected days.

    Returns the number of files loaded. Facts and reports are committed atomically.
    """
    with store.transaction() as transaction:
        return stage_import_and_report(transaction, files, catalogues, options)


def stage_latest_harvest(
    transaction: Transaction, dated_harvest: DataFrame, days: Collection[str]
) -> None:
    """Upsert harvest rows into the latest-harvest table, rewriting only the affected ``days``."""
    merged = merge_harvest(transaction.read(LATEST_HARVEST, days), dated_harvest)
    transaction.replace(LATEST_HARVEST, merged, days)


def merge_uploads(harvest: DataFrame, store: Store) -> None:
    """Merge the harvest rows of complete uploads into the latest-harvest table.

    The store tracks which uploads have been merged, so the merge is idempotent. When a file is
    replaced, its day is rebuilt from the store's fact tables.
    """
    dated_harvest = with_report_date(harvest)
    join_keys = list(MERGED_UPLOADS.columns)
    with store.transaction() as transaction:
        new_rows = dated_harvest.join(
            transaction.read_around(MERGED_UPLOADS, dated_harvest),
            join_keys,
            "left_anti",
        )
        transaction.record_source(LATEST_HARVEST, HARVEST)
        if days := collect_storage_days(LATEST_HARVEST, new_rows):
            transaction.together(
                partial(stage_latest_harvest, transaction, new_rows, days),
                partial(
                    transaction.append,
                    MERGED_UPLOADS,
                    new_rows.select(join_keys).distinct(),
                ),
            )


def classify_merge_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the merged latest-harvest table with each row's merge ``outcome``."""
    previous = before.selectExpr(
        *FARM_DAY_PRODUCT, "stamp AS old_stamp", "line_count AS old_lines"
    )
    return after.join(previous, list(FARM_DAY_PRODUCT), "left").selectExpr(
        *after.columns,
        """CASE WHEN old_stamp IS NULL THEN 'inserted'
                WHEN stamp > old_stamp THEN 'replaced'
                WHEN line_count > old_lines THEN 'added'
                ELSE 'kept' END AS outcome""",
    )


def diff_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two report versions, labelling each row as added, removed, changed or unchanged."""
    join_keys = ["report_date", "product_code"]
    measures = ", ".join(REPORT_MEASURES)
    previous = before.selectExpr(*join_keys, f"struct({measures}) AS old")
    return after.join(previous, join_keys, "full").selectExpr(
        *join_keys,
        f"""CASE WHEN old IS NULL THEN 'added'
                 WHEN seq IS NULL THEN 'removed'
                 WHEN old != struct({measures}) THEN 'changed'
                 ELSE 'unchanged' END AS outcome""",
        "seq",
        *REPORT_MEASURES,
    )
