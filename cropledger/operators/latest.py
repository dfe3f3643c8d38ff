"""Select the latest version of each farm's data, as a farm may upload several times a day.

Versions are resolved per product: a product missing from a later upload keeps its earlier value.
Every operator aggregates before it shuffles, so no task receives all rows of a hot key.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, rtrim, struct

from cropledger.execution import with_column_no_pushdown, join_group_aggregate
from cropledger.functions.stamps import report_date
from cropledger.tables import SNAPSHOT_MEASURES

FARM_DAY_PRODUCT = ("farm", "report_date", "product_code")


def with_report_date(df: DataFrame) -> DataFrame:
    """Add ``report_date`` and drop rows whose stamp has no valid date."""
    return with_column_no_pushdown(df, "report_date", report_date("stamp")).filter(
        "report_date IS NOT NULL"
    )


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, comparing ``columns`` in order with nulls lowest."""
    max_row = F.max(struct(*columns)).alias("best")
    return df.groupBy(*keys).agg(max_row).select(*keys, "best.*")


def filter_to_latest_stamp(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep all rows with the latest stamp for their key. Keys must not be null."""
    # Stamps with a valid date are ten digits; casting to bigint avoids a sort-based aggregation.
    versioned = df.withColumn("version", expr("try_cast(stamp AS bigint)"))
    multi_version_keys = (
        versioned.groupBy(*keys)
        .agg(
            F.min("version").alias("first_version"),
            F.max("version").alias("last_version"),
        )
        .filter("first_version < last_version")
    )
    return (
        join_group_aggregate(versioned, multi_version_keys, keys, "left")
        .filter("last_version IS NULL OR version = last_version")
        .select(df.columns)
    )


def with_trimmed_code(harvest: DataFrame) -> DataFrame:
    """Trim the trailing spaces that stored harvest product codes may have."""
    return harvest.withColumn("product_code", rtrim("product_code"))


def aggregate_harvest_versions(dated_harvest: DataFrame) -> DataFrame:
    """Aggregate ``line_count`` and ``harvest_kg`` by farm, day, product and stamp."""
    return (
        with_trimmed_code(dated_harvest)
        .groupBy(*FARM_DAY_PRODUCT, "stamp")
        .agg(count("*").alias("line_count"), F.sum("harvest_kg").alias("harvest_kg"))
    )


def get_latest_version(versions: DataFrame) -> DataFrame:
    """Return the harvest version with the latest stamp for each farm, day and product."""
    return get_max_row_per_key(
        versions, FARM_DAY_PRODUCT, ["stamp", "line_count", "harvest_kg"]
    )


def get_latest_harvest(dated_harvest: DataFrame) -> DataFrame:
    """Sum the harvest lines with the latest stamp for each farm, day and product."""
    return get_latest_version(aggregate_harvest_versions(dated_harvest))


def merge_harvest(existing: DataFrame, dated_harvest: DataFrame) -> DataFrame:
    """Merge new harvest lines into an existing latest-harvest table.

    A newer stamp replaces the existing value, an equal one adds to it, and an older one is ignored.
    """
    new_lines = with_trimmed_code(dated_harvest).withColumn("line_count", lit(1))
    versions = (
        existing.unionByName(new_lines.select(existing.columns))
        .groupBy(*FARM_DAY_PRODUCT, "stamp")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.sum("harvest_kg").alias("harvest_kg"),
        )
    )
    return get_latest_version(versions)


def get_latest_snapshots(dated_snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per farm, day and product, breaking ties by the larger measures."""
    return get_max_row_per_key(
        dated_snapshots, FARM_DAY_PRODUCT, ["stamp", *SNAPSHOT_MEASURES]
    )


def get_current_harvest_lines(harvest: DataFrame) -> DataFrame:
    """Return the dated harvest lines not superseded by a later upload for the same day."""
    return filter_to_latest_stamp(
        with_trimmed_code(with_report_date(harvest)), FARM_DAY_PRODUCT
    )


def filter_by_sheet_tags(movements: DataFrame, tags: Collection[int]) -> DataFrame:
    """Filter movements to the sheets with the given tags."""
    return movements.filter(col("sheet").isin(*tags))


def get_current_movement_lines(
    movements: DataFrame, tags: Collection[int]
) -> DataFrame:
    """Return the dated journal sheet lines not superseded by a later upload for the same day."""
    return filter_to_latest_stamp(
        with_report_date(filter_by_sheet_tags(movements, tags)),
        [*FARM_DAY_PRODUCT, "sheet"],
    )


def get_current_summary_rows(
    movements: DataFrame, tags: Collection[int], columns: Sequence[str]
) -> DataFrame:
    """Return the latest row of ``columns`` per farm, day, product and summary sheet.

    A summary sheet should list each product once, so repeated lines are deduplicated.
    """
    summary_rows = with_report_date(filter_by_sheet_tags(movements, tags))
    latest = get_max_row_per_key(
        summary_rows, [*FARM_DAY_PRODUCT, "sheet"], ["stamp", "row_id", *columns]
    )
    return latest.drop("stamp", "row_id")
