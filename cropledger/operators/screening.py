"""Identify which incoming files are new daily reports, using only their filenames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, month

from cropledger.execution import (
    with_column_no_pushdown,
    is_source_small,
    join_group_aggregate,
)
from cropledger.functions import filenames
from cropledger.functions.stamps import utc_date


def parse_file_names(
    files: DataFrame, keep: Sequence[str] = ("modified_at",)
) -> DataFrame:
    """Derive ``filename``, ``name_key``, ``stamp``, ``farm`` and any validation ``problem`` per path."""
    parsed_files = (
        files.select("path", *keep)
        .withColumn("filename", filenames.base_name("path"))
        .withColumns(
            {
                "name_key": filenames.normalize_filename("filename"),
                "stamp": filenames.stamp_from_filename("filename"),
                "farm": filenames.farm_from_filename("filename"),
            }
        )
    )
    return with_column_no_pushdown(
        parsed_files, "problem", filenames.validate_filename("filename", "stamp")
    )


def filter_valid_file_names(
    files: DataFrame, keep: Sequence[str] = ("modified_at",)
) -> DataFrame:
    """Parse filenames and keep the files with a valid daily report name."""
    return parse_file_names(files, keep).filter("problem IS NULL").drop("problem")


def filter_modified_in_month(files: DataFrame, run_date: date) -> DataFrame:
    """Keep files modified in the run date's month. The year is ignored, as farm clocks are unreliable."""
    return files.filter(month(utc_date("modified_at")) == run_date.month)


def screen_files(
    files: DataFrame, uploads: DataFrame, containment: bool = False
) -> DataFrame:
    """Parse each filename and assign the file a ``status``.

    Statuses in order of precedence: ``not_xls``, ``wrong_report``, ``bad_stamp``, ``already_loaded``,
    ``duplicate_name`` (a path that sorts earlier has the same name) and ``accepted``. With
    ``containment``, a name counts as loaded if it is a substring of any ledger filename.
    """
    parsed_files = parse_file_names(files)
    candidates = parsed_files.filter("problem IS NULL")
    if containment:
        loaded_names = _count_substring_matches(candidates, uploads)
    else:
        loaded_names = _get_ledger_name_keys(uploads)
    name_summary = (
        candidates.selectExpr("name_key", "path", "false AS loaded")
        .unionByName(
            loaded_names.selectExpr("name_key", "true AS loaded"),
            allowMissingColumns=True,
        )
        .groupBy("name_key")
        .agg(F.min("path").alias("first_path"), F.max("loaded").alias("loaded"))
        .filter("first_path IS NOT NULL")
    )
    status = expr("""CASE WHEN problem IS NOT NULL THEN problem
                WHEN loaded THEN 'already_loaded'
                WHEN path > first_path THEN 'duplicate_name'
                ELSE 'accepted' END""")
    return (
        join_group_aggregate(parsed_files, name_summary, ["name_key"], "left")
        .withColumn("status", status)
        .drop("problem", "first_path", "loaded")
    )


def _get_ledger_name_keys(uploads: DataFrame) -> DataFrame:
    """Return the ``name_key`` of each ledger entry.

    A month is often stored as a single file, so a large ledger is rebalanced for parallelism.
    """
    ledger_names = uploads.select("filename")
    if not is_source_small(ledger_names):
        ledger_names = ledger_names.hint("rebalance", "filename")
    return ledger_names.select(
        filenames.normalize_filename("filename").alias("name_key")
    )


def _count_substring_matches(candidates: DataFrame, uploads: DataFrame) -> DataFrame:
    """Count the ledger rows that contain or equal each potential candidate name.

    Comparing every name with every ledger row would be quadratic. However, a matching ledger name
    must contain the candidate's stamp followed by the 每 marker, which determines the start offset
    of the match. One substring is therefore extracted from the ledger name for each distinct
    (每 position, name length) among candidates with that stamp, allowing an equi-join.
    """
    name_patterns = candidates.selectExpr(
        "stamp",
        "instr(name_key, '每') AS mark_in_name",
        "length(name_key) AS name_length",
    ).distinct()
    marker_positions = (
        uploads.select(filenames.normalize_filename("filename").alias("ledger_name"))
        .selectExpr(
            "ledger_name", "posexplode(split(ledger_name, '每', -1)) AS (part_no, part)"
        )
        .selectExpr(
            "ledger_name",
            "right(part, 10) AS stamp",
            "length(substring_index(ledger_name, '每', part_no + 1)) + 1 AS mark",
        )
        .filter("mark <= length(ledger_name)")
    )
    substrings = (
        marker_positions.join(name_patterns, "stamp")
        .withColumn("start", expr("mark - mark_in_name + 1"))
        .filter("start >= 1 AND start + name_length - 1 <= length(ledger_name)")
        .withColumn("name_key", expr("substring(ledger_name, start, name_length)"))
    )
    # Count each ledger name once per substring, even if the substring occurs in it several times.
    first_occurrences = substrings.filter(
        "instr(name_key, '每') = mark_in_name AND instr(ledger_name, name_key) = start"
    )
    return first_occurrences.groupBy("name_key").agg(
        count("*").alias("containing_uploads"),
        expr("count_if(ledger_name = name_key) AS equal_uploads"),
    )


def count_ledger_name_matches(files: DataFrame, uploads: DataFrame) -> DataFrame:
    """Count the substring and exact matches in the ledger for each file with a valid name."""
    candidates = filter_valid_file_names(files)
    match_counts = join_group_aggregate(
        candidates, _count_substring_matches(candidates, uploads), ["name_key"], "left"
    )
    return match_counts.selectExpr(
        "path",
        "filename",
        "coalesce(containing_uploads, 0) AS containing_uploads",
        "coalesce(equal_uploads, 0) AS equal_uploads",
        "if(containing_uploads > 0, 'already_loaded', 'accepted') AS status",
    )
