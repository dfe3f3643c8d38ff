"""Queries for building and serving the daily product report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cropledger.analytics.harvest import aggregate_daily_processed
from cropledger.jobs.reporting import rebuild_reports
from cropledger.operators import report, serving
from cropledger.plans.inputs import Inputs
from cropledger.sources.catalogues import Catalogues
from cropledger.tables import (
    DAILY_REPORTS,
    FARM_SNAPSHOTS,
    HARVEST,
    REPORT_REQUESTS,
    UPLOADS,
)

REPORT_DAY = date(2016, 4, 15)
FARM_TIMEZONE = "Asia/Shanghai"


def _read_report_inputs(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame, Catalogues]:
    inputs = Inputs(spark, folder)
    return inputs.read(HARVEST), inputs.read(FARM_SNAPSHOTS), inputs.catalogues


def daily_product_report(
    spark: SparkSession,
    folder: str,
    day: date | None = REPORT_DAY,
    farm_number: int | None = None,
    category_number: int | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Return a day's harvest, stock, outbound and forecast per product; ``day=None`` is today."""
    inputs = _read_report_inputs(spark, folder)
    return report.daily_report(*inputs, day, farm_number, category_number, zone=zone)


def daily_report_totals(
    spark: SparkSession,
    folder: str,
    day: date | None = REPORT_DAY,
    farm_number: int | None = None,
    category_number: int | None = None,
) -> DataFrame:
    """Return the totals row and page count of a daily report."""
    lines = daily_product_report(spark, folder, day, farm_number, category_number)
    return report.compute_report_totals(lines)


def daily_report_page(
    spark: SparkSession,
    folder: str,
    day: date | None = REPORT_DAY,
    farm_number: int | None = None,
    category_number: int | None = None,
    page: int = 1,
) -> DataFrame:
    """Return one ten-row page of a daily report, formatted for display."""
    lines = daily_product_report(spark, folder, day, farm_number, category_number)
    return serving.format_measures(report.get_report_page(lines, page))


def daily_report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the report for every day in the input data."""
    harvest, snapshots, catalogues = _read_report_inputs(spark, folder)
    store = Inputs(spark, folder).new_store()
    rebuild_reports(harvest, snapshots, store, catalogues)
    return store.read(DAILY_REPORTS)


def daily_report_keep_partial(spark: SparkSession, folder: str) -> DataFrame:
    """Build all daily reports, including products with missing harvest or stock measures."""
    return report.build_report_history(
        *_read_report_inputs(spark, folder), keep_partial=True
    ).drop("seq")


def farm_daily_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build a paginated report for each farm and day."""
    return report.build_farm_reports(*_read_report_inputs(spark, folder))


def report_totals_by_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the totals row for every combination of day, farm filter and category filter."""
    return report.compute_totals_by_filter(*_read_report_inputs(spark, folder))


def serve_report_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the formatted ten-row report page for each logged request."""
    requests = Inputs(spark, folder).read(REPORT_REQUESTS)
    return serving.serve_page_requests(requests, *_read_report_inputs(spark, folder))


def serve_report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the formatted totals row and page count for each logged request."""
    requests = Inputs(spark, folder).read(REPORT_REQUESTS)
    return serving.serve_totals_requests(
        requests, *_read_report_inputs(spark, folder)
    ).drop("page")


def report_coverage_at_call(
    spark: SparkSession, folder: str, zone: str = FARM_TIMEZONE
) -> DataFrame:
    """Count the farms with reported and final data as of each request, in the farms' local time."""
    inputs = Inputs(spark, folder)
    return serving.compute_coverage_at_request_time(
        inputs.read(REPORT_REQUESTS), inputs.read(UPLOADS), zone
    )


def daily_processing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate processed premium and standard produce per day and product."""
    inputs = Inputs(spark, folder)
    return aggregate_daily_processed(inputs.read(FARM_SNAPSHOTS), inputs.catalogues)
