"""Queries that replay whole tables through the streaming jobs, restarting halfway through."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from cropledger.analytics.ledger_audits import compute_control_totals
from cropledger.analytics.transfers import TRANSFER_TAGS
from cropledger.operators.latest import filter_by_sheet_tags
from cropledger.plans.inputs import Inputs
from cropledger.plans.intake import JSON_DUMPS
from cropledger.streaming.activity import start_upload_activity
from cropledger.streaming.imports import start_importing
from cropledger.streaming.replay import replay
from cropledger.streaming.reports import start_daily_reports, start_latest_snapshots
from cropledger.streaming.transfers import start_transfer_matching
from cropledger.tables import (
    DAILY_REPORTS,
    FACT_TABLES,
    FARM_SNAPSHOTS,
    HARVEST,
    LANDING_FILES,
    LATEST_SNAPSHOTS,
    MOVEMENTS,
    TRANSFER_PAIRS,
    UPLOAD_ACTIVITY,
    UPLOADS,
)


def _stamp_sort_keys() -> list[Column]:
    return [col("stamp"), col("farm")]


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Import workbooks as a stream in arrival order and return control totals per file."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store(UPLOADS)
    start_query = partial(
        start_importing, store=store, catalogues=inputs.catalogues, options=JSON_DUMPS
    )
    arrival_order = [unix_micros("modified_at"), col("path")]
    replay({LANDING_FILES: inputs.read(LANDING_FILES)}, arrival_order, start_query)
    return (
        compute_control_totals(store.current(), FACT_TABLES)
        .filter("path IS NOT NULL")
        .select(
            "path",
            "farm",
            "stamp",
            "harvest_rows",
            "movement_rows",
            "forecast_rows",
            "harvest_kg",
        )
    )


def stream_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the latest snapshot per farm, day and product from a stream."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    start_query = partial(start_latest_snapshots, store=store)
    replay(
        {FARM_SNAPSHOTS: inputs.read(FARM_SNAPSHOTS)}, _stamp_sort_keys(), start_query
    )
    return store.read(LATEST_SNAPSHOTS)


def stream_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the daily reports from streams of harvest lines and snapshots."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    start_query = partial(
        start_daily_reports, store=store, catalogues=inputs.catalogues
    )
    harvest = inputs.read(HARVEST).select("farm", "product_code", "stamp", "harvest_kg")
    replay(
        {HARVEST: harvest, FARM_SNAPSHOTS: inputs.read(FARM_SNAPSHOTS)},
        _stamp_sort_keys(),
        start_query,
    )
    return store.read(DAILY_REPORTS).drop("seq")


def stream_transfer_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match dispatches to their receipts in a stream of movements."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    movements = filter_by_sheet_tags(inputs.read(MOVEMENTS), TRANSFER_TAGS)
    replay(
        {MOVEMENTS: movements},
        _stamp_sort_keys(),
        partial(start_transfer_matching, store=store),
    )
    return store.read(TRANSFER_PAIRS).drop("report_date")


def stream_upload_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count uploads, files and farms per report day from a stream of ledger entries."""
    inputs = Inputs(spark, folder)
    store = inputs.new_store()
    start_query = partial(start_upload_activity, store=store)
    replay({UPLOADS: inputs.read(UPLOADS)}, _stamp_sort_keys(), start_query)
    return store.read(UPLOAD_ACTIVITY)
