"""Derive each row's storage day and the period (day or month) it is partitioned by.

Days are formatted as ``yyyy-MM-dd`` and months as ``yyyy-MM``, so a period is a prefix of its days.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, substring

from cropledger.functions.filenames import stamp_from_filename
from cropledger.functions.ranges import build_range_filter
from cropledger.functions.stamps import format_date_prefix
from cropledger.tables import Grain, Table

# Day and period value for rows without a date.
UNDATED = "undated"
# Period value for adopted (external) data and for tables without a grain.
MIXED_DAYS = "mixed"


def _get_date_source_column(table: Table) -> str:
    """Return the name of the column from which the storage day is derived.

    File-level rows use the stamp in the filename, so identical filenames always share a day.
    """
    if "report_date" in table.columns:
        return "report_date"
    return "filename" if "path" in table.columns else "stamp"


def _parse_filename_date(column_name: str) -> Column:
    """Parse the date from a filename's stamp.

    The stamp is referenced only once, because a filter would re-extract it for each reference.
    """
    pattern = r"^(?!0000)(....)(..)(..).."
    return regexp_replace(
        stamp_from_filename(column_name), pattern, "$1-$2-$3"
    ).try_cast("date")


def storage_day(table: Table) -> Column:
    """Return the storage day of each row of ``table`` as a string column."""
    if table.grain is None:
        return lit(MIXED_DAYS)
    column_name = _get_date_source_column(table)
    day = (
        _parse_filename_date(column_name)
        if column_name == "filename"
        else col(column_name)
    )
    if column_name == "stamp":
        day = format_date_prefix(day)
    return coalesce(day.cast("string"), lit(UNDATED))


def storage_period(table: Table) -> Column:
    """Return the period (partition value) under which each row of ``table`` is written."""
    return substring(storage_day(table), 1, (table.grain or Grain.DAY).value)


def get_period_column_name(table: Table) -> str:
    """Return the name of the partition column that is added on write and used in folder names."""
    return (table.grain or Grain.DAY).name.lower()


def matches_grain(table: Table, period: str) -> bool:
    """Return whether ``period`` is a valid partition value for new rows of ``table``."""
    if table.grain is None:
        return period == MIXED_DAYS
    return period == UNDATED or len(period) == table.grain.value


def get_covering_periods(days: Collection[str]) -> set[str]:
    """Return the periods, of any grain, that may contain rows for ``days``."""
    periods = {day[: grain.value] for day in days for grain in Grain}
    return periods | {MIXED_DAYS} if days else set()


def collect_storage_days(table: Table, df: DataFrame) -> list[str]:
    """Collect the distinct storage days of ``df``. The result is bounded by the number of dates."""
    return sorted(day for (day,) in df.select(storage_day(table)).distinct().collect())


def count_rows_by_period(table: Table, df: DataFrame) -> DataFrame:
    """Return ``row_count`` per period of a dated table, parsing each distinct stamp only once."""
    stamp_counts_df = df.groupBy(_get_date_source_column(table)).count()
    by_period = stamp_counts_df.groupBy(
        storage_period(table).alias(get_period_column_name(table))
    )
    return by_period.agg(F.sum("count").alias("row_count"))


def build_day_filter(table: Table, days: Collection[str]) -> Column:
    """Build a filter for rows on ``days``, adding stamp ranges for pushdown where possible."""
    exact_filter = storage_day(table).isin(*days)
    if _get_date_source_column(table) != "stamp" or not all(
        day[0].isdigit() for day in days
    ):
        return exact_filter
    date_keys = (int(day.replace("-", "")) for day in days)
    return (
        build_range_filter("stamp", ((n, n + 1) for n in date_keys), "{:08d}".format)
        & exact_filter
    )
