"""Replace uploads whose file was resent under the same name, which a regular import skips."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, lit, when

from cropledger.execution import join_group_aggregate
from cropledger.functions.filenames import normalize_filename
from cropledger.jobs.importing import DEFAULT_OPTIONS, ImportOptions, open_workbooks
from cropledger.jobs.reporting import stage_corrections
from cropledger.operators.screening import filter_valid_file_names
from cropledger.sources.catalogues import Catalogues
from cropledger.sources.drop_folder import build_selection_aggregates
from cropledger.sources.periods import storage_day
from cropledger.sources.scratch import staged, staged_with_figures
from cropledger.sources.store import Store, Transaction
from cropledger.tables import FACT_TABLES, REFUSED_FILES, REFUSED_ROWS, UPLOADS, Table


def _newest_first_sort_key() -> Column:
    return expr("struct(-unix_micros(modified_at) AS age, path)")


def _find_resent_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the files that supersede a previously loaded file with the same normalized name."""
    loaded_files = ledger.groupBy("name_key").agg(
        F.min(when(isnotnull("path"), _newest_first_sort_key())).alias("source")
    )
    matched_files = join_group_aggregate(
        filter_valid_file_names(files), loaded_files, ["name_key"]
    )
    return matched_files.filter(
        isnull("source") | (_newest_first_sort_key() < col("source"))
    )


def _find_affected_days(transaction: Transaction, outdated: DataFrame) -> list[str]:
    """Return the day partitions that contain the outdated ledger entries and their rows.

    Imported rows are stored under the same day as their ledger entry. Rows migrated from another
    system have no such guarantee, so the fact tables are scanned only for migrated upload IDs.
    """
    days = outdated.select(storage_day(UPLOADS))
    migrated_ids = outdated.filter("path IS NULL").select("upload_id")
    if not migrated_ids.isEmpty():
        for table in FACT_TABLES:
            facts = transaction.read(table).join(migrated_ids, "upload_id", "left_semi")
            days = days.union(facts.select(storage_day(table)))
    return sorted(day for (day,) in days.distinct().collect())


def _replace_upload_rows(
    transaction: Transaction,
    outdated: DataFrame,
    days: list[str],
    table: Table,
    new_rows: DataFrame | None,
) -> None:
    """Delete the outdated uploads' rows, rewriting only affected files, and append the new rows."""
    transaction.retract(table, outdated.select("upload_id"), days, settled=True)
    if new_rows is not None:
        transaction.append(table, new_rows, settled=True)


def replace_resent(
    files: DataFrame,
    store: Store,
    catalogues: Catalogues,
    options: ImportOptions = DEFAULT_OPTIONS,
) -> int:
    """Replace the ledger entries and facts of each resent file with its newest readable version.

    Returns the number of filenames replaced. Any snapshots, latest harvest and reports that the
    store has derived are rebuilt for the affected days in the same transaction. Readers see either
    the old data or the new, never a mix, and a rerun is a no-op.
    """
    with store.transaction() as transaction:
        ledger = transaction.read(UPLOADS).withColumn(
            "name_key", normalize_filename("filename")
        )
        resent_files = _find_resent_files(files, ledger)
        with (
            staged_with_figures(
                resent_files, **build_selection_aggregates(lit(True))
            ) as (candidates, metrics),
            open_workbooks(
                candidates,
                metrics,
                files,
                catalogues,
                options,
                _newest_first_sort_key(),
            ) as batch,
        ):
            if not batch.intake.file_count:
                return 0
            name_keys = batch.ledger_entries().select(
                normalize_filename("filename").alias("name_key")
            )
            new_rows = batch.contents() | {UPLOADS: batch.ledger_entries()}
            with staged(ledger.join(name_keys, "name_key", "left_semi")) as outdated:
                days = _find_affected_days(transaction, outdated)
                replace_rows = partial(
                    _replace_upload_rows, transaction, outdated, days
                )
                tables = (*FACT_TABLES, REFUSED_ROWS, UPLOADS)
                transaction.together(
                    *(partial(replace_rows, t, new_rows.get(t)) for t in tables)
                )
            transaction.retract(
                REFUSED_FILES, batch.ledger_entries().select("path"), days
            )
            stage_corrections(transaction, catalogues, days)
            return batch.intake.file_count
