"""Load new workbooks into the ledger and the three fact tables.

An import writes two staging tables: the screened file names and the validated rows. All counts and
date lists that drive the import are collected as metrics during those writes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from cropledger.execution import join_group_aggregate
from cropledger.functions.filenames import base_name, upload_id
from cropledger.layouts import V3, Layout, get_target_tables
from cropledger.operators.extraction import Extractor, reject_aborted_rows, refused_rows
from cropledger.operators.screening import (
    filter_modified_in_month,
    screen_files,
    filter_valid_file_names,
)
from cropledger.sources.catalogues import Catalogues
from cropledger.sources.decoders import Decoder, decode_any
from cropledger.sources.drop_folder import (
    read_file_contents,
    build_selection_aggregates,
    listing_of,
)
from cropledger.sources.periods import storage_day
from cropledger.sources.scratch import staged_with_figures
from cropledger.sources.store import Store, Transaction
from cropledger.sources.workbooks import (
    decode_files,
    is_status_row,
    get_decode_statuses,
)
from cropledger.tables import (
    HARVEST,
    ORPHAN_TABLES,
    REFUSED_FILES,
    REFUSED_ROWS,
    UPLOADS,
    Table,
)

log = logging.getLogger(__name__)

_FILE_VERSION_KEY = ["path", "modified_at"]
_REJECT_REASONS_WITH_ROWS = ("duplicate_name", "not_wanted")


@dataclass(frozen=True)
class ImportOptions:
    """Options for selecting and reading workbooks.

    Attributes:
        layout: The template that the workbooks follow.
        decoder: Decodes a file's bytes into sheets.
        compat: Reproduce the legacy importer's quirks, to validate a migration against it.
        month_of: Consider only files modified in this date's month.
        first_to_arrive: Among files with the same name, load the earliest-modified readable one.
            Otherwise only the one with the smallest path is opened.
    """

    layout: Layout = V3
    decoder: Decoder = decode_any
    compat: bool = False
    month_of: date | None = None
    first_to_arrive: bool = False


DEFAULT_OPTIONS = ImportOptions()


@dataclass(frozen=True)
class ImportSummary:
    """The number of accepted files and the report days they cover."""

    file_count: int
    days: Collection[str]


@dataclass(frozen=True)
class ImportBatch:
    """Decoded workbooks that are ready to be written.

    Attributes:
        extractor: The extractor that validated the rows.
        rows: The validated rows of the accepted files.
        outcomes: One row per opened file; ``refusal`` is null if the file is accepted.
        intake: A summary of the accepted files.
    """

    extractor: Extractor
    rows: DataFrame
    outcomes: DataFrame
    intake: ImportSummary

    def ledger_entries(self) -> DataFrame:
        """Return one row per accepted file, even if it yields no facts."""
        return self.outcomes.filter("refusal IS NULL")

    def contents(self) -> dict[Table, DataFrame]:
        """Return all rows of recognized sheets as facts or rejected rows, keyed by target table."""
        tables = get_target_tables(self.extractor.layout)
        facts = {table: self.extractor.facts(self.rows, table) for table in tables}
        return {**facts, REFUSED_ROWS: refused_rows(self.rows)}


def _build_summary_aggregates(is_accepted: Column) -> dict[str, Column]:
    days = collect_set(when(is_accepted, storage_day(HARVEST)))
    return {"file_count": count_if(is_accepted), "days": days}


@contextmanager
def open_workbooks(
    candidates: DataFrame,
    extent: Row,
    files: DataFrame,
    catalogues: Catalogues,
    options: ImportOptions,
    precedence: Column | None = None,
) -> Iterator[ImportBatch]:
    """Decode and validate the screened ``candidates`` once, for reuse by all writes in the block.

    ``extent`` holds their metrics from ``build_selection_aggregates``. Pass ``precedence`` if
    candidates may share a name; the readable file with the lowest value is loaded.
    """
    extractor = Extractor(options.layout, catalogues, options.compat)
    contents_df = read_file_contents(candidates, files, extent)
    valid_files_df = filter_valid_file_names(
        contents_df, keep=["modified_at", "content"]
    ).drop("name_key")
    decoded_df = decode_files(
        valid_files_df.withColumn("upload_id", upload_id("filename")), options.decoder
    )
    validated_df = extractor.judge_each(decoded_df)
    aggregates = _build_summary_aggregates(is_status_row() & isnull("error")) | {
        "opened": count_if(is_status_row())
    }
    with ExitStack() as stack:
        rows, metrics = stack.enter_context(
            staged_with_figures(validated_df, **aggregates)
        )
        outcomes = get_decode_statuses(rows).select(
            *UPLOADS.columns,
            "error",
            when(isnotnull("error"), "unreadable").alias("refusal"),
        )
        if precedence is not None or metrics.opened != extent.file_count:
            selection_df = _select_files(outcomes, candidates, precedence)
            aggregates = _build_summary_aggregates(isnull("refusal"))
            outcomes, accepted_metrics = stack.enter_context(
                staged_with_figures(selection_df, **aggregates)
            )
            if accepted_metrics.file_count < metrics.file_count:
                excluded_df = outcomes.filter(
                    col("refusal").isin(*_REJECT_REASONS_WITH_ROWS)
                )
                rows = rows.join(excluded_df, "path", "left_anti")
            outcomes, metrics = (
                outcomes.filter("refusal IS DISTINCT FROM 'not_wanted'"),
                accepted_metrics,
            )
        if options.compat:
            rows = reject_aborted_rows(rows)
        yield ImportBatch(
            extractor,
            rows,
            outcomes,
            ImportSummary(metrics.file_count, sorted(metrics.days)),
        )


def _select_files(
    outcomes: DataFrame, candidates: DataFrame, precedence: Column | None
) -> DataFrame:
    """Also reject files that were read but are not candidates, or that lose deduplication by name."""
    outcomes = outcomes.join(
        candidates.selectExpr("path", "true AS is_wanted"), "path", "left"
    )
    reject_reason = when(isnull("is_wanted"), "not_wanted").otherwise(col("refusal"))
    if precedence is not None:
        readable_df = outcomes.filter("is_wanted AND error IS NULL")
        preferred_df = readable_df.groupBy("upload_id").agg(
            min_by("path", precedence).alias("winner")
        )
        outcomes = join_group_aggregate(outcomes, preferred_df, ["upload_id"], "left")
        reject_reason = coalesce(
            reject_reason, when(expr("path != winner"), "duplicate_name")
        )
    return outcomes.withColumn("refusal", reject_reason)


def _screen_files(
    transaction: Transaction, files: DataFrame, containment: bool
) -> DataFrame:
    """Screen files against the ledger, pruned to the days in their names.

    Substring matching (``containment``) reads the whole ledger, since a match may be on any day.
    """
    if containment:
        return screen_files(files, transaction.read(UPLOADS), containment=True)
    filenames_df = files.select(base_name("path").alias("filename"))
    return screen_files(files, transaction.read_around(UPLOADS, filenames_df))


def _find_new_rejections(
    transaction: Transaction,
    skipped_df: DataFrame,
    load: ImportBatch,
    days: Collection[str],
) -> DataFrame:
    """Return rejected files whose current version no earlier run has loaded or rejected."""
    rejected_by_name = skipped_df.withColumnRenamed("status", "reason")
    rejected_by_content = load.outcomes.filter("refusal IS NOT NULL").withColumnRenamed(
        "refusal", "reason"
    )
    rejected_df = REFUSED_FILES.conform(rejected_by_name).unionByName(
        REFUSED_FILES.conform(rejected_by_content)
    )
    already_loaded, already_rejected = (
        transaction.read(t, days).select(_FILE_VERSION_KEY)
        for t in (UPLOADS, REFUSED_FILES)
    )
    return rejected_df.join(
        already_loaded.unionByName(already_rejected), _FILE_VERSION_KEY, "left_anti"
    )


def _stage_rejected_files(
    transaction: Transaction,
    refusals: DataFrame,
    load: ImportBatch,
    days: Collection[str],
) -> None:
    """Upsert the latest rejection for each path, and delete it once the file has loaded."""
    stale_paths = refusals.select("path").union(load.ledger_entries().select("path"))
    transaction.retract(REFUSED_FILES, stale_paths, days)
    transaction.append(REFUSED_FILES, refusals)


def _stage_rows(
    transaction: Transaction, load: ImportBatch, table: Table, rows: DataFrame
) -> None:
    """Write a table's rows, replacing any existing rows with the same upload ids.

    These uploads are new to the ledger, so existing rows can only be quarantined rows or orphans.
    """
    upload_ids = load.ledger_entries().select("upload_id")
    days = load.intake.days
    if table in ORPHAN_TABLES:
        transaction.retract(ORPHAN_TABLES[table], upload_ids, days)
    transaction.retract(table, upload_ids, days, only_orphans=table in ORPHAN_TABLES)
    transaction.append(table, rows, settled=True)


def stage_import(
    transaction: Transaction,
    files: DataFrame,
    catalogues: Catalogues,
    options: ImportOptions = DEFAULT_OPTIONS,
    check_facts: Callable[[Transaction], None] | None = None,
) -> ImportSummary:
    """Stage one import in an open transaction.

    ``check_facts`` runs after the facts are written and before the ledger is. It can read them
    from the transaction and raise to abort the run. Without it all tables are written concurrently.
    """
    if options.month_of:
        files = filter_modified_in_month(files, options.month_of)
    if options.first_to_arrive:
        statuses = ["accepted", "duplicate_name"]
        precedence = struct("modified_at", "path")
    else:
        statuses, precedence = ["accepted"], None
    is_candidate = col("status").isin(statuses)
    screened_df = _screen_files(transaction, files, options.compat)
    aggregates = build_selection_aggregates(is_candidate) | {
        "days": collect_set(storage_day(UPLOADS))
    }
    with (
        staged_with_figures(screened_df, **aggregates) as (listing_df, metrics),
        open_workbooks(
            listing_df.filter(is_candidate),
            metrics,
            files,
            catalogues,
            options,
            precedence,
        ) as batch,
    ):
        rejected_df = _find_new_rejections(
            transaction, listing_df.filter(~is_candidate), batch, metrics.days
        )
        writes, ledger_writes = [
            partial(
                _stage_rejected_files, transaction, rejected_df, batch, metrics.days
            )
        ], []
        if batch.intake.file_count:
            writes += (
                partial(_stage_rows, transaction, batch, *item)
                for item in batch.contents().items()
            )
            ledger_writes.append(
                partial(transaction.append, UPLOADS, batch.ledger_entries())
            )
        if check_facts:
            transaction.together(*writes)
            check_facts(transaction)
            transaction.together(*ledger_writes)
        else:
            transaction.together(*writes, *ledger_writes)
    log.info("%d new workbooks for %s", batch.intake.file_count, transaction.store.root)
    return batch.intake


def import_files(
    files: DataFrame,
    store: Store,
    catalogues: Catalogues,
    options: ImportOptions = DEFAULT_OPTIONS,
    check_facts: Callable[[Transaction], None] | None = None,
) -> int:
    """Load every new, validly named and readable workbook in ``files``; return the number loaded.

    Rejected files and rows go to the quarantine tables with a reason. The import is atomic and
    idempotent, so an interrupted run can simply be restarted.
    """
    with store.transaction() as transaction:
        return stage_import(
            transaction, files, catalogues, options, check_facts
        ).file_count


def import_drop_folder(
    drop_folder: str,
    store: Store,
    catalogues: Catalogues,
    options: ImportOptions = DEFAULT_OPTIONS,
) -> int:
    """Run ``import_files`` on a folder and its subfolders."""
    with listing_of(store.spark, drop_folder) as files:
        return import_files(files, store, catalogues, options)
