"""Poll a folder for files to import, including files that grow or change.

Spark's file source lists the folder on the driver, tracks every path, ignores some filenames and
never reprocesses a file. Each poll instead lists the folder's current contents on the executors and
uses only the ledger to detect new files. It therefore does not depend on a checkpoint, and a
partially uploaded file is simply retried.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql.streaming import StreamingQuery

from cropledger.jobs.compaction import READER_GRACE_PERIOD, stage_merges
from cropledger.jobs.importing import DEFAULT_OPTIONS, ImportOptions, stage_import
from cropledger.jobs.reporting import stage_import_and_report
from cropledger.sources.catalogues import Catalogues
from cropledger.sources.drop_folder import listing_of
from cropledger.sources.scratch import create_scratch_folder
from cropledger.sources.store import Store
from cropledger.streaming import runner


def start_polling(
    drop_folder: str,
    store: Store,
    catalogues: Catalogues,
    options: ImportOptions = DEFAULT_OPTIONS,
    interval: str | None = None,
    with_reports: bool = False,
    reader_grace: timedelta = READER_GRACE_PERIOD,
) -> StreamingQuery:
    """Import the folder recursively at every ``interval``, or once if no interval is given.

    Each poll runs in one transaction and commits nothing if it finds nothing new. It also compacts
    the small files that polling accumulates, and vacuums this job's own files once they have been
    unreferenced for ``reader_grace``. ``with_reports`` rebuilds the derived snapshots and reports
    for the affected days.
    """
    job = stage_import_and_report if with_reports else stage_import

    def poll(*_) -> None:
        with listing_of(
            store.spark, drop_folder
        ) as files_df, store.transaction() as transaction:
            job(transaction, files_df, catalogues, options)
            stage_merges(transaction, runner.MOST_FOLDERS_PER_DAY)
        store.free_own_folders(reader_grace)

    rate_stream = store.spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    return (
        rate_stream.writeStream.foreachBatch(poll)
        .option("checkpointLocation", create_scratch_folder(store.spark, "polls"))
        .trigger(**runner.trigger(interval))
        .start()
    )
