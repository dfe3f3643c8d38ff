"""Incrementally update each farm's latest measures and the daily reports."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cropledger.jobs.reporting import stage_latest_harvest
from cropledger.operators.latest import with_report_date, get_latest_snapshots
from cropledger.operators.report import build_daily_reports, union_measures
from cropledger.sources.catalogues import Catalogues
from cropledger.sources.periods import collect_storage_days
from cropledger.sources.store import Store, Transaction
from cropledger.streaming.runner import start_stream
from cropledger.tables import (
    DAILY_REPORTS,
    FARM_SNAPSHOTS,
    LATEST_HARVEST,
    LATEST_SNAPSHOTS,
)


def _stage_snapshots(
    transaction: Transaction, arrived: DataFrame, days: Collection[str]
) -> None:
    existing_df = transaction.read(LATEST_SNAPSHOTS, days)
    candidates_df = existing_df.unionByName(LATEST_SNAPSHOTS.conform(arrived))
    transaction.replace(LATEST_SNAPSHOTS, get_latest_snapshots(candidates_df), days)


def _upsert_snapshots(transaction: Transaction, batch: DataFrame) -> None:
    _stage_snapshots(
        transaction, batch, transaction.days_around(LATEST_SNAPSHOTS, batch)
    )


def start_latest_snapshots(
    snapshots: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest snapshot per farm, day and product, ignoring rows with an older stamp."""
    valid_df = with_report_date(snapshots).filter(
        "farm IS NOT NULL AND product_code IS NOT NULL"
    )
    return start_stream(
        valid_df, store, "latest_snapshots", _upsert_snapshots, interval
    )


def _update_reports(
    transaction: Transaction, batch: DataFrame, catalogues: Catalogues
) -> None:
    days = collect_storage_days(DAILY_REPORTS, batch)
    transaction.together(
        partial(stage_latest_harvest, transaction, batch.filter("is_harvest"), days),
        partial(_stage_snapshots, transaction, batch.filter("NOT is_harvest"), days),
    )
    measures_df = union_measures(
        transaction.read(LATEST_HARVEST, days), transaction.read(LATEST_SNAPSHOTS, days)
    )
    transaction.replace(
        DAILY_REPORTS, build_daily_reports(measures_df, catalogues), days
    )


def start_daily_reports(
    harvest: DataFrame,
    snapshots: DataFrame,
    store: Store,
    catalogues: Catalogues,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the stored reports consistent with all harvest rows and snapshots received so far.

    Each affected day's report is fully overwritten, which covers inserts, updates and deletes.
    """
    harvest_df = harvest.selectExpr(
        "farm", "product_code", "stamp", "harvest_kg", "true AS is_harvest"
    )
    snapshots_df = snapshots.selectExpr(*FARM_SNAPSHOTS.columns, "false AS is_harvest")
    combined_df = with_report_date(
        harvest_df.unionByName(snapshots_df, allowMissingColumns=True)
    )
    process_batch = partial(_update_reports, catalogues=catalogues)
    return start_stream(combined_df, store, "daily_reports", process_batch, interval)
