"""Read the drop folder where farms upload their workbooks, including all subfolders.

Files are represented as rows of ``path``, ``modified_at`` and ``size_bytes``. A table or stream of
files also includes ``content``; a directory listing does not, and its files are read on demand.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_if,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from cropledger.execution import repartition_small_scan
from cropledger.functions.ranges import build_range_filter
from cropledger.sources.file_tree import (
    ENTRY_COLUMNS,
    examine,
    list_folders,
    read_contents,
)
from cropledger.sources.filesystem import FileSystem
from cropledger.sources.scratch import cut_lineage, staged

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Maximum number of selected files whose 8-byte path hashes are broadcast to filter the scan.
MAX_BROADCAST_PATHS = 2_000_000

_FOLDERS_PER_TASK = 100
_FILES_PER_TASK = 2_000
_MICROS_PER_HOUR = 3_600_000_000


def _repartition_paths(
    paths_df: DataFrame, path_count: int, paths_per_task: int
) -> DataFrame:
    parallelism = paths_df.sparkSession.sparkContext.defaultParallelism
    return paths_df.repartition(
        max(min(path_count, parallelism), path_count // paths_per_task, 1)
    )


def _list_files_recursively(
    spark: SparkSession, folder: str, materialize: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """List the tree breadth-first on the executors, materializing each level in shared storage.

    A folder has a single cursor, so one task pages through its names. The slower metadata lookups
    are then distributed across all tasks. Paths are hash-partitioned so that relisting a folder
    after an executor failure does not produce duplicates.
    """
    filesystem = FileSystem(spark, folder)
    if not filesystem.exists(folder):
        raise FileNotFoundError(folder)
    folders_df = spark.range(1).select(lit(filesystem.qualified(folder)).alias("path"))
    level_dfs = []
    while folder_count := folders_df.count():
        paths_df = _repartition_paths(
            folders_df.select("path"), folder_count, _FOLDERS_PER_TASK
        )
        entries_df = paths_df.mapInArrow(list_folders, ENTRY_COLUMNS).hint(
            "rebalance", "path"
        )
        level_dfs.append(materialize(entries_df.mapInArrow(examine, ENTRY_COLUMNS)))
        folders_df = level_dfs[-1].filter("is_folder")
    return (
        reduce(DataFrame.union, level_dfs)
        .filter("NOT is_folder")
        .selectExpr(
            "path", "timestamp_millis(modified_ms) AS modified_at", "size_bytes"
        )
    )


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List ``folder`` recursively, returning one row per file regardless of its name or size."""
    return _list_files_recursively(spark, folder, cut_lineage)


@contextmanager
def listing_of(spark: SparkSession, folder: str) -> Iterator[DataFrame]:
    """Yield the same listing as ``read_drop_folder`` and delete its staging tables on exit."""
    with ExitStack() as stack:
        yield _list_files_recursively(
            spark, folder, lambda df: stack.enter_context(staged(df))
        )


def file_stream_options(files_per_batch: int | None) -> dict[str, str | int]:
    """Return file stream options that accept files of any age, overriding the 7-day default."""
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return {"maxFileAge": "36500d", **rate_limit}


def watch_drop_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Return a stream that emits each path once with its content, oldest first.

    Use this for folders where files are created atomically. Unlike polling, it skips empty files
    and paths with a component that starts with a dot or an underscore.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    reader = reader.options(
        recursiveFileLookup=True, **file_stream_options(files_per_batch)
    )
    return reader.load(folder).selectExpr(
        "path", "modificationTime AS modified_at", "length AS size_bytes", "content"
    )


def build_selection_aggregates(is_selected: Column) -> dict[str, Column]:
    """Build aggregates for the selected files: count, earliest modification time and hour buckets."""
    modified_micros = when(is_selected, unix_micros("modified_at"))
    return {
        "file_count": count_if(is_selected),
        "first_moment": F.min(modified_micros),
        "hours": collect_set(
            modified_micros - pmod(modified_micros, lit(_MICROS_PER_HOUR))
        ),
    }


def read_file_contents(
    selected_df: DataFrame, files_df: DataFrame, stats: Row | None = None
) -> DataFrame:
    """Return ``path``, ``modified_at`` and ``content`` for at least the files in ``selected_df``.

    File content is not shuffled for the lookup. If ``files_df`` is a directory listing, only paths
    are shuffled and tasks open the files. If it is a table, the scan is limited to the hours in
    which the selected files were modified, and filtered by path unless there are too many paths to
    broadcast; the caller must drop any extra rows. Pass the result of
    ``build_selection_aggregates`` as ``stats`` to avoid the job that computes it.
    """
    if stats is None:
        stats = selected_df.select(
            *(
                agg.alias(name)
                for name, agg in build_selection_aggregates(lit(True)).items()
            )
        ).first()
    if "content" not in files_df.columns:
        paths_df = _repartition_paths(
            selected_df.select("path", "modified_at"), stats.file_count, _FILES_PER_TASK
        )
        return paths_df.mapInArrow(
            read_contents, "path string, modified_at timestamp, content binary"
        )
    time_ranges = [
        (max(hour, stats.first_moment), hour + _MICROS_PER_HOUR - 1)
        for hour in stats.hours
    ]
    candidates_df = files_df.filter(
        build_range_filter(
            "modified_at", time_ranges, lambda bound: timestamp_micros(lit(bound))
        )
    )
    if stats.file_count <= MAX_BROADCAST_PATHS:
        hashes_df = broadcast(selected_df.select(xxhash64("path").alias("path_hash")))
        candidates_df = candidates_df.join(
            hashes_df, xxhash64("path") == col("path_hash"), "left_semi"
        )
    return repartition_small_scan(
        candidates_df.select("path", "modified_at", "content")
    )
