"""Write streams to a store with exactly-once semantics.

Farm reports are accepted however late they arrive, so a watermark could never evict state and
Spark's state store would grow unbounded. The streaming jobs instead keep their state in the store's
daily partitions, where a micro-batch reads and rewrites only the days that it affects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cropledger.jobs.compaction import stage_merges
from cropledger.sources.drop_folder import file_stream_options
from cropledger.sources.store import Store, Transaction
from cropledger.tables import Table

# Compact a day or month partition once micro-batches have left more than this many small folders.
MOST_FOLDERS_PER_DAY = 16


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the declared schema of ``table``."""
    options = file_stream_options(files_per_batch)
    return spark.readStream.schema(table.ddl).options(**options).parquet(folder)


def trigger(interval: str | None) -> dict[str, str | bool]:
    """Return trigger options: ``processingTime`` if ``interval`` is set, else ``availableNow``."""
    return {"processingTime": interval} if interval else {"availableNow": True}


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Process each micro-batch in one transaction, resuming from the checkpoint for ``name``.

    The batch ID is committed with the batch's changes, so an already committed batch is skipped if
    Spark retries it after a failure. Without ``interval``, the query stops after processing all
    available data.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or name
        with Store(spark, store.root).transaction() as transaction:
            if not transaction.has_batch(stream_id, batch_id):
                process_batch(transaction, batch_df)
                stage_merges(transaction, MOST_FOLDERS_PER_DAY)
                transaction.record_batch(stream_id, batch_id)

    return (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger(interval))
        .start()
    )
