"""Continuously import workbooks from a file stream."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cropledger.execution import cached
from cropledger.jobs.importing import DEFAULT_OPTIONS, ImportOptions, stage_import
from cropledger.jobs.reporting import stage_import_and_report
from cropledger.sources.catalogues import Catalogues
from cropledger.sources.store import Store, Transaction
from cropledger.streaming.runner import start_stream


def start_importing(
    files: DataFrame,
    store: Store,
    catalogues: Catalogues,
    options: ImportOptions = DEFAULT_OPTIONS,
    interval: str | None = None,
    with_reports: bool = False,
) -> StreamingQuery:
    """Import each micro-batch of files, deduplicating against the current ledger.

    Among files with the same name, the first readable one to arrive is loaded, regardless of
    micro-batch boundaries. ``with_reports`` also rebuilds the derived snapshots and reports for
    the days that each micro-batch affects.
    """
    options = replace(options, first_to_arrive=True)
    job = stage_import_and_report if with_reports else stage_import

    def import_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        # Spark cannot prune a micro-batch's columns, so without caching every query on the
        # filenames would re-read the files.
        with cached(batch_df):
            job(transaction, batch_df, catalogues, options)

    return start_stream(files, store, "import", import_batch, interval)
