"""Column expressions for report stamps and dates, independent of the session time zone.

A stamp is the report hour ``yyyyMMddHH`` from a workbook's file name. It is kept as a string because
its lexicographic order is a farm's upload order and because hour 24 belongs to the day it ends.
"""

from __future__ import annotations

from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_add,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    isnotnull,
    lit,
    lpad,
    pmod,
    regexp_extract,
    replace,
    rlike,
    substr,
    substring,
    trunc,
    unix_date,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400

_DATE_PREFIX_PATTERN = r"^(?!0000)\d{8}"

# Epochs of the two spreadsheet date systems, and the range of serial numbers valid in both.
_SERIAL_EPOCHS = {1900: date(1899, 12, 30), 1904: date(1904, 1, 1)}
_SERIAL_RANGE = (61, 2_957_003)


def date_text(stamp: Column | str) -> Column:
    """Slice a stamp into ``yyyy-MM-dd`` without validating it."""
    parts = (substring(stamp, 1, 4), substring(stamp, 5, 2), substring(stamp, 7, 2))
    return concat_ws("-", *parts)


def _parse_date_with_suffix(text: Column | str, suffix_pattern: str) -> Column:
    return when(
        rlike(text, lit(_DATE_PREFIX_PATTERN + suffix_pattern)),
        date_text(text).try_cast("date"),
    )


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the first eight characters as a ``yyyyMMdd`` date; null if invalid."""
    return _parse_date_with_suffix(text, "")


def format_date_prefix(text: Column) -> Column:
    """Return ``parse_date_prefix`` as ``yyyy-MM-dd``, avoiding per-row regex and date formatting.

    The cast rejects all invalid input except year 0 and single-digit days, which are checked here.
    """
    date_string = date_text(text)
    is_well_formed = substring(text, 8, 1).between("0", "9") & ~text.startswith("0000")
    return when(is_well_formed & date_string.try_cast("date").isNotNull(), date_string)


def parse_compact_date(text: Column | str) -> Column:
    """Parse a string that is exactly a valid ``yyyyMMdd`` date; null otherwise."""
    return _parse_date_with_suffix(text, r"\z")


def report_date(stamp: Column | str) -> Column:
    """Return a stamp's date; null unless the stamp is a valid date plus an hour from 00 to 24."""
    return _parse_date_with_suffix(stamp, r"(?:[01]\d|2[0-4])\z")


def is_valid_hour_stamp(stamp: Column | str) -> Column:
    """Return whether a stamp is a valid date plus an hour from 00 to 23, as new files require."""
    return isnotnull(_parse_date_with_suffix(stamp, r"(?:[01]\d|2[0-3])\z"))


def is_within_day(stamp: str, day: date) -> Column:
    """Return whether a stamp sorts between hours 00 and 24 of ``day``; supports filter pushdown."""
    date_prefix = day.isoformat().replace("-", "")
    return col(stamp).between(f"{date_prefix}00", f"{date_prefix}24")


def enclosing_day(stamp: Column | str) -> Column:
    """Return the date for which ``is_within_day`` is true, or null if there is none."""
    return when(substr(stamp, lit(9)).between("00", "24"), parse_date_prefix(stamp))


def stamp_seconds(stamp: Column | str) -> Column:
    """Convert a stamp, interpreted as UTC, to epoch seconds; null if it has no report date."""
    hour = substring(stamp, 9, 2).try_cast("bigint")
    return unix_date(report_date(stamp)).cast("bigint") * SECONDS_PER_DAY + hour * 3600


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def to_local_timestamp(timestamp: Column | str, time_zone: str) -> Column:
    """Shift a timestamp so that its UTC value is the wall-clock time in ``time_zone``."""
    return from_utc_timestamp(timestamp, time_zone)


def to_local_stamp(timestamp: Column | str, time_zone: str) -> Column:
    """Format a timestamp as a ``yyyyMMddHH`` stamp in ``time_zone``."""
    local_timestamp = to_local_timestamp(timestamp, time_zone)
    hour = floor(pmod(unix_seconds(local_timestamp), lit(SECONDS_PER_DAY)) / 3600)
    date_prefix = replace(utc_date(local_timestamp).cast("string"), lit("-"), lit(""))
    return concat(date_prefix, lpad(hour.cast("string"), 2, "0"))


def today(time_zone: str = "UTC") -> date:
    """Return today's date in a time zone such as ``Asia/Shanghai``."""
    return datetime.now(ZoneInfo(time_zone)).date()


def week_start(day: Column | str) -> Column:
    """Return the Monday of a date's week."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of a date's month."""
    return trunc(day, "month")


def date_from_serial(cell: Column | str, date_system: int = 1900) -> Column:
    """Convert a spreadsheet serial such as ``42475.375`` to a date; null for any other input."""
    integer_part = regexp_extract(cell, r"^0*+(\d{1,7})(?:\.\d++)?\z", 1)
    serial = concat(lit("0"), integer_part).cast("int")
    epoch = lit(_SERIAL_EPOCHS[date_system].isoformat()).cast("date")
    return when(serial.between(*_SERIAL_RANGE), date_add(epoch, serial))
