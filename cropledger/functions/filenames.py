"""Parse and validate workbook file names of the form ``<farm>农场<stamp>每日采收表.xls``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    endswith,
    lit,
    lower,
    md5,
    regexp_extract,
    rlike,
    substring_index,
    when,
)

from cropledger.functions.stamps import is_valid_hour_stamp
from cropledger.functions.text import remove_farm_word

# A daily report's file name contains this title ("daily harvest report") and has this extension.
REPORT_TITLE = "每日采收表"
EXTENSION = "xls"

# The stamp is the ten digits before the first occurrence of the title's first character.
_FARM_AND_STAMP_PATTERN = r"^([^每]*)(\d{10})每"


def base_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return substring_index(path, "/", -1)


def _extract_filename_part(filename: Column | str, group: int) -> Column:
    has_stamp = rlike(filename, lit(_FARM_AND_STAMP_PATTERN))
    return when(has_stamp, regexp_extract(filename, _FARM_AND_STAMP_PATTERN, group))


def stamp_from_filename(filename: Column | str) -> Column:
    """Extract the ten-digit stamp without validating it; null if there is none."""
    return _extract_filename_part(filename, 2)


def farm_from_filename(filename: Column | str) -> Column:
    """Extract the text before the stamp, without the word "farm"; null if there is no stamp."""
    return remove_farm_word(_extract_filename_part(filename, 1))


def validate_filename(filename: Column | str, stamp: Column | str) -> Column:
    """Return the rejection reason for a file name, or null for a valid daily report name."""
    return (
        when(~endswith(filename, lit(EXTENSION)), "not_xls")
        .when(~contains(filename, lit(REPORT_TITLE)), "wrong_report")
        .when(~is_valid_hour_stamp(stamp), "bad_stamp")
    )


def normalize_filename(filename: Column | str) -> Column:
    """Lowercase a file name so that names differing only in case count as the same report."""
    return lower(filename)


def upload_id(filename: Column | str) -> Column:
    """Derive a deterministic id from the file name, stable across task retries and reruns."""
    return md5(normalize_filename(filename))
