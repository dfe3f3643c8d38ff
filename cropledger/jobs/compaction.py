"""Compact the small files left by frequent loads, and quarantine facts with no ledger entry.

Reports see the same rows before, during and after a run, and an interrupted run changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta
from functools import partial

from pyspark.sql.functions import col

from cropledger.sources.periods import matches_grain
from cropledger.sources.scratch import staged
from cropledger.sources.store import Store, Transaction
from cropledger.tables import APPEND_ONLY_TABLES, ORPHAN_TABLES, UPLOADS, Table

# Folders below this size are merged with the other small folders in their partition.
SMALL_FOLDER_BYTES = 512 << 20

# How long a reader may keep using a version after it has been superseded.
READER_GRACE_PERIOD = timedelta(days=1)


def _find_small_folders(store: Store, folders: Iterable[str]) -> set[str]:
    usage = {folder: store.files.usage(store.resolve(folder)) for folder in folders}
    return {folder for folder, (_, size) in usage.items() if size < SMALL_FOLDER_BYTES}


def _select_folders_to_compact(
    transaction: Transaction, table: Table, required: set[str]
) -> set[str]:
    """Select the ``required`` folders, plus small ones in partitions that would be left with several.

    Other large folders are skipped, so a few late-arriving rows never trigger a huge day's rewrite.
    """
    partitions = transaction.folders(table)
    selected = set(required)
    affects_all_partitions = any(
        required & set(partitions[p]) for p in partitions if not matches_grain(table, p)
    )
    for folders in map(set, partitions.values()):
        max_small_folders = 0 if affects_all_partitions or folders & required else 1
        if len(folders - required) > max_small_folders:
            small_folders = _find_small_folders(transaction.store, folders - required)
            selected |= (
                small_folders if len(small_folders) > max_small_folders else set()
            )
    return selected


def _merge_folders(transaction: Transaction, table: Table, folders: set[str]) -> None:
    if folders:
        settled = folders.isdisjoint(transaction.unsettled_folders(table))
        df = transaction.read_folders(table, folders)
        transaction.replace_folders(table, folders, df, settled)


def stage_merges(transaction: Transaction, max_small_folders: int) -> None:
    """Merge each newly written partition's small folders if it has over ``max_small_folders``."""
    for table in APPEND_ONLY_TABLES:
        partitions = transaction.folders(table).values()
        candidates = (
            f
            for f in partitions
            if len(f) > max_small_folders and transaction.written.intersection(f)
        )
        small_folder_sets = [
            _find_small_folders(transaction.store, folders) for folders in candidates
        ]
        _merge_folders(
            transaction,
            table,
            set().union(*(f for f in small_folder_sets if len(f) > max_small_folders)),
        )


def _find_unpartitioned_folders(transaction: Transaction, table: Table) -> set[str]:
    partitions = transaction.folders(table)
    return {
        folder
        for p in partitions
        if not matches_grain(table, p)
        for folder in partitions[p]
    }


def _compact_table(transaction: Transaction, table: Table) -> None:
    unpartitioned = _find_unpartitioned_folders(transaction, table)
    _merge_folders(
        transaction,
        table,
        _select_folders_to_compact(transaction, table, unpartitioned),
    )


def _compact_facts(
    transaction: Transaction, table: Table, set_orphans_aside: bool
) -> None:
    """Compact a fact table, optionally moving out orphans (found by id alone) in the same pass."""
    transaction.settle(table, transaction.unsettled_folders(table))
    orphan_folders = transaction.unsettled_folders(table)
    if not (set_orphans_aside and orphan_folders):
        _compact_table(transaction, table)
        return
    required = orphan_folders | _find_unpartitioned_folders(transaction, table)
    folders = _select_folders_to_compact(transaction, table, required)
    unsettled_df = transaction.read_folders(table, orphan_folders)
    ledger_df = transaction.read(UPLOADS)
    unmatched_ids = (
        unsettled_df.select("upload_id")
        .distinct()
        .join(ledger_df, "upload_id", "left_anti")
    )
    is_orphan = col("upload_id").eqNullSafe(col("unknown_id"))
    with staged(unmatched_ids.toDF("unknown_id")) as orphan_ids:
        retained_df = transaction.read_folders(table, folders).join(
            orphan_ids, is_orphan, "left_anti"
        )
        transaction.together(
            partial(
                transaction.append,
                ORPHAN_TABLES[table],
                unsettled_df.join(orphan_ids, is_orphan, "left_semi"),
            ),
            partial(
                transaction.replace_folders, table, folders, retained_df, settled=True
            ),
        )


def compact(
    store: Store,
    set_orphans_aside: bool = False,
    reader_grace: timedelta = READER_GRACE_PERIOD,
) -> None:
    """Compact each partition to at most one small folder, and partition adopted data by period.

    With ``set_orphans_aside``, facts whose upload is not in the ledger are moved unchanged to
    ``ORPHAN_TABLES``, so reports no longer need to read the ledger. A second run rewrites nothing.

    Replaced files are cleaned up as described in ``Store.free_own_folders``.
    """
    with store.transaction() as transaction:
        compact_facts = partial(
            _compact_facts, transaction, set_orphans_aside=set_orphans_aside
        )
        transaction.together(
            *(partial(compact_facts, table) for table in ORPHAN_TABLES)
        )
        other_tables = (
            table for table in APPEND_ONLY_TABLES if table not in ORPHAN_TABLES
        )
        transaction.together(
            *(partial(_compact_table, transaction, table) for table in other_tables)
        )
    store.free_own_folders(reader_grace)


def _restore_table_orphans(transaction: Transaction, table: Table) -> None:
    orphan_table = ORPHAN_TABLES[table]
    ledger_ids = transaction.read(UPLOADS).select("upload_id")
    matched_df = transaction.read(orphan_table).join(
        ledger_ids, "upload_id", "left_semi"
    )
    existing_df = transaction.read_around(table, matched_df)
    missing_df = matched_df.join(existing_df, "row_id", "left_anti")
    transaction.append(table, missing_df.dropDuplicates(["row_id"]), settled=True)
    transaction.retract(orphan_table, ledger_ids)


def restore_orphans(store: Store) -> None:
    """Restore orphaned facts whose upload is now in the ledger, deduplicating by ``row_id``."""
    with store.transaction() as transaction:
        tables = (
            table
            for table, orphan_table in ORPHAN_TABLES.items()
            if transaction.folders(orphan_table)
        )
        transaction.together(
            *(partial(_restore_table_orphans, transaction, table) for table in tables)
        )
