"""Track how many farms have reported for each day as ledger entries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr
from pyspark.sql.streaming import StreamingQuery

from cropledger.functions.filenames import normalize_filename
from cropledger.operators.latest import with_report_date
from cropledger.sources.periods import collect_storage_days
from cropledger.sources.store import Store, Transaction
from cropledger.streaming.runner import start_stream
from cropledger.tables import UPLOAD_ACTIVITY, UPLOAD_TALLIES


def _aggregate_activity(counts_df: DataFrame) -> DataFrame:
    """Compute daily activity, pre-aggregating by farm and filename so no task holds a whole day."""
    per_farm_df = counts_df.groupBy("report_date", "farm").agg(
        F.sum("upload_count").alias("upload_count"),
        F.min("stamp").alias("first_stamp"),
        F.max("stamp").alias("last_stamp"),
    )
    farm_stats_df = per_farm_df.groupBy("report_date").agg(
        F.sum("upload_count").alias("upload_count"),
        count("*").alias("farm_count"),
        expr("count_if(first_stamp < last_stamp) AS revising_farms"),
        F.max("last_stamp").alias("last_stamp"),
    )
    file_counts_df = counts_df.groupBy("report_date").agg(
        count_distinct("name_key").alias("file_count")
    )
    return UPLOAD_ACTIVITY.conform(farm_stats_df.join(file_counts_df, "report_date"))


def _update_upload_activity(transaction: Transaction, entries: DataFrame) -> None:
    counts_df = entries.groupBy(entries.columns).agg(count("*").alias("upload_count"))
    transaction.append(UPLOAD_TALLIES, counts_df)
    days = collect_storage_days(UPLOAD_TALLIES, entries)
    recomputed_df = _aggregate_activity(transaction.read(UPLOAD_TALLIES, days))
    is_affected_day = col("report_date").cast("string").isin(days)
    unchanged_df = transaction.read(UPLOAD_ACTIVITY).filter(~is_affected_day)
    transaction.replace(UPLOAD_ACTIVITY, unchanged_df.unionByName(recomputed_df))


def start_upload_activity(
    uploads: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain exact upload, file and farm counts per report date, including late-arriving data."""
    entries = with_report_date(uploads).select(
        "report_date", "farm", "stamp", normalize_filename("filename").alias("name_key")
    )
    return start_stream(
        entries, store, "upload_activity", _update_upload_activity, interval
    )
