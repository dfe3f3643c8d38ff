"""Queries that screen, decode and ingest files from the landing folder."""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cropledger.analytics.ledger_audits import (
    compute_control_totals,
    get_file_import_status,
    summarize_replaced_uploads,
    count_visible_rows,
)
from cropledger.execution import repartition_small_scan
from cropledger.jobs.importing import ImportOptions, import_files
from cropledger.jobs.maintenance import copy_tables
from cropledger.jobs.reporting import (
    import_and_report,
    classify_merge_outcomes,
    merge_uploads,
    rebuild_derived_reports,
    diff_reports,
)
from cropledger.jobs.resending import replace_resent
from cropledger.layouts import V3, filter_sheets_by_table
from cropledger.operators.screening import (
    count_ledger_name_matches,
    filter_modified_in_month,
    screen_files,
)
from cropledger.plans.inputs import Inputs
from cropledger.sources.decoders import Decoder, decode_any, decode_json
from cropledger.sources.store import Store, Transaction
from cropledger.sources.workbooks import (
    decode_files,
    get_decode_statuses,
    get_sheet_rows,
)
from cropledger.tables import (
    DAILY_REPORTS,
    FACT_TABLES,
    HARVEST,
    LANDING_FILES,
    LATEST_HARVEST,
    REFUSED_ROWS,
    UPLOADS,
)

# The landing_files table holds workbooks as JSON dumps.
JSON_DUMPS = ImportOptions(decoder=decode_json)


class _SimulatedInterrupt(Exception):
    """Raised to abort an import between its fact and ledger writes."""


def _interrupt_import(_: Transaction) -> None:
    raise _SimulatedInterrupt


def _get_imported_file_totals(store: Store) -> DataFrame:
    return compute_control_totals(store.current(), [*FACT_TABLES, REFUSED_ROWS]).filter(
        "path IS NOT NULL"
    )


def _decode_landing_files(inputs: Inputs, decoder: Decoder) -> DataFrame:
    return decode_files(
        repartition_small_scan(inputs.read(LANDING_FILES).select("path", "content")),
        decoder,
    )


def screen_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each landing file as a new daily report or give the reason it is skipped."""
    inputs = Inputs(spark, folder)
    screened = screen_files(inputs.read(LANDING_FILES), inputs.read(UPLOADS))
    return screened.select("path", "filename", "stamp", "farm", "status")


def screen_files_by_month(
    spark: SparkSession, folder: str, run_date: date = date(2016, 5, 15)
) -> DataFrame:
    """Return the new daily reports among the files modified in the month of ``run_date``."""
    inputs = Inputs(spark, folder)
    files = filter_modified_in_month(inputs.read(LANDING_FILES), run_date)
    accepted = screen_files(files, inputs.read(UPLOADS)).filter("status = 'accepted'")
    return accepted.select("path", "filename", "stamp", "farm")


def screen_files_by_containment(spark: SparkSession, folder: str) -> DataFrame:
    """Screen files with the legacy rule: a substring of any ledger filename counts as loaded."""
    inputs = Inputs(spark, folder)
    return count_ledger_name_matches(inputs.read(LANDING_FILES), inputs.read(UPLOADS))


def decode_workbooks(
    spark: SparkSession, folder: str, decoder: Decoder = decode_json
) -> DataFrame:
    """Decode all readable landing files into sheet rows, with cells as strings."""
    return get_sheet_rows(_decode_landing_files(Inputs(spark, folder), decoder))


def list_unreadable_files(
    spark: SparkSession, folder: str, decoder: Decoder = decode_json
) -> DataFrame:
    """List the landing files that fail to decode, with the error, so that farms can resend them."""
    return get_decode_statuses(
        _decode_landing_files(Inputs(spark, folder), decoder)
    ).filter("error IS NOT NULL")


def ingest_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Import all new workbooks and return row counts and control totals per file."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store(UPLOADS)
    import_files(inputs.read(LANDING_FILES), store, inputs.catalogues, JSON_DUMPS)
    return _get_imported_file_totals(store).select(
        *("filename", "upload_id", "farm", "stamp"),
        *("harvest_rows", "movement_rows", "forecast_rows", "rejected_rows"),
        *("harvest_kg", "premium_stock", "standard_out", "day_1"),
    )


def ingest_workbooks_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Import in bug-compatible mode, to check a migration against the legacy importer's output."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store(UPLOADS)
    options = ImportOptions(decoder=decode_json, compat=True)
    import_files(inputs.read(LANDING_FILES), store, inputs.catalogues, options)
    return _get_imported_file_totals(store).select(
        *("filename", "harvest_rows", "movement_rows", "forecast_rows"),
        *("harvest_kg", "premium_stock", "standard_out", "day_1"),
    )


def ingest_binary_xls(spark: SparkSession, folder: str) -> DataFrame:
    """Import binary workbooks (via xlrd) and JSON dumps, and return each file's import status."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store(UPLOADS)
    options = ImportOptions(decoder=decode_any)
    import_files(inputs.read(LANDING_FILES), store, inputs.catalogues, options)
    return get_file_import_status(store.current())


def ingest_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Check recovery by counting visible rows after an aborted, a resumed and a repeated import."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    files = inputs.read(LANDING_FILES)
    copy_tables(inputs, store, [UPLOADS, *FACT_TABLES])
    phase_counts = []
    for phase, check_facts in (
        ("stopped", _interrupt_import),
        ("resumed", None),
        ("repeated", None),
    ):
        with suppress(_SimulatedInterrupt):
            import_files(files, store, inputs.catalogues, JSON_DUMPS, check_facts)
        phase_counts.append(
            count_visible_rows(store.current()).selectExpr(f"'{phase}' AS phase", "*")
        )
    return reduce(DataFrame.unionByName, phase_counts)


def ingest_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Import new workbooks and write the daily reports for the affected days in one job."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store(UPLOADS)
    import_and_report(inputs.read(LANDING_FILES), store, inputs.catalogues, JSON_DUMPS)
    return store.read(DAILY_REPORTS)


def merge_latest_harvest(spark: SparkSession, folder: str) -> DataFrame:
    """Build the latest-harvest table, merge the new workbooks into it and return the changes."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store(UPLOADS)
    merge_uploads(inputs.read(HARVEST), store)
    before = store.read(LATEST_HARVEST)
    options = ImportOptions(filter_sheets_by_table(V3, HARVEST), decode_json)
    import_files(inputs.read(LANDING_FILES), store, inputs.catalogues, options)
    merge_uploads(store.read(HARVEST), store)
    return classify_merge_outcomes(before, store.read(LATEST_HARVEST))


def replace_resent_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Replace uploads whose file was resent and summarise the removed and added data."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    copy_tables(inputs, store, [UPLOADS, *FACT_TABLES])
    before = store.current()
    replace_resent(inputs.read(LANDING_FILES), store, inputs.catalogues, JSON_DUMPS)
    return summarize_replaced_uploads(before, store.current())


def resend_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """Propagate resent workbooks to all downstream tables and return the daily report diff."""
    inputs = Inputs(spark, folder)
    source = inputs.new_store(UPLOADS, *FACT_TABLES).current()
    store = inputs.new_store(UPLOADS)
    with store.transaction() as transaction:
        transaction.append_all(
            {table: source.read_facts(table) for table in FACT_TABLES}
        )
    rebuild_derived_reports(store, inputs.catalogues)
    merge_uploads(store.read(HARVEST), store)
    before = store.read(DAILY_REPORTS)
    replace_resent(inputs.read(LANDING_FILES), store, inputs.catalogues, JSON_DUMPS)
    return diff_reports(before, store.read(DAILY_REPORTS))
