"""Versioned Parquet tables with atomic multi-table commits.

Parquet has no cross-table transactions, but an import must add its ledger rows and facts
atomically. Every write therefore goes to new folders, such as
``<root>/<table>/<write id>/day=<day>``, and a job commits by publishing a small, numbered JSON
manifest that lists the current folders of each table. Readers use the latest manifest. A failed job
leaves only unreferenced folders, and nothing is ever overwritten, so readers get snapshot
isolation. Deletes are copy-on-write: only the affected files are rewritten, and the manifest marks
the old ones as *retired*.

Reports count only facts whose upload is in the ledger. The manifest also tracks which fact folders
are *settled*, meaning known to contain no orphan facts. These are read without joining the ledger.

A store supports one writer at a time. A concurrent writer fails when it tries to publish.
"""

from __future__ import annotations

import json
import time
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import timedelta
from functools import partial
from itertools import count
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, substring_index

from cropledger.execution import (
    cached,
    run_concurrently,
    distinct_before_join,
    in_small_methods,
    is_measured_small,
)
from cropledger.sources.filesystem import FileSystem
from cropledger.sources.periods import (
    MIXED_DAYS,
    collect_storage_days,
    build_day_filter,
    get_period_column_name,
    get_covering_periods,
    storage_day,
    storage_period,
)
from cropledger.sources.placement import repartition_for_write
from cropledger.tables import FACT_TABLES, UPLOADS, Grain, Table

# A join key that includes one of these columns is unique per row, so it needs no deduplication.
_ROW_KEYS = frozenset({"row_id", "row_no"})


class ConcurrentWriteError(RuntimeError):
    """Another job published during this transaction. No changes were applied; retry the job."""


def _is_external_folder(folder: str) -> bool:
    return ":/" in folder


def _relative_file_path() -> Column:
    """Return each row's file path relative to the store root: table/write/period/filename."""
    return substring_index("_metadata.file_path", "/", -4)


def _group_files_by_folder(
    files_df: DataFrame, folders: set[str]
) -> dict[str, list[str]]:
    """Collect the distinct paths in ``files_df``, grouped by folder.

    External folders are not distinguished: a file in any of them maps all of them to an empty list.
    """
    files_by_folder = {}
    for (file,) in files_df.distinct().collect():
        if (folder := file.rpartition("/")[0]) in folders:
            files_by_folder.setdefault(folder, []).append(file)
        else:
            files_by_folder |= {
                external: [] for external in filter(_is_external_folder, folders)
            }
    return files_by_folder


class StoreVersion:
    """A point-in-time snapshot of a store's tables."""

    def __init__(
        self, store: Store, version_number: int, manifest: Mapping[str, dict]
    ) -> None:
        self.store = store
        self.number = version_number
        self._folders: dict[str, dict[str, list[str]]] = manifest.get("folders", {})
        self._batches: dict[str, int] = manifest.get("batches", {})
        self._sources: dict[str, str | None] = manifest.get("sources", {})
        self._retired: dict[str, list[str]] = manifest.get("retired", {})
        self._unsettled: set[str] = set(manifest.get("unsettled", self._fact_folders()))

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Read all rows of ``table``, or only those for ``days`` using partition pruning."""
        return self._read_days(table, self.folders_holding(table, days), days)

    def read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read the given folders or individual files of ``table``, excluding retired files."""
        if not folders:
            return table.conform(self.store.spark.range(1).limit(0))
        paths = map(self.store.resolve, sorted(folders))
        df = self.store.spark.read.schema(table.ddl).parquet(*paths)
        retired = self.retired_files(folders)
        return df.filter(~_relative_file_path().isin(retired)) if retired else df

    def days_around(self, table: Table, df: DataFrame) -> list[str] | None:
        """Return the days in ``df``, or ``None`` (all days) if ``table`` has no partitions to prune."""
        is_partitioned = bool(self.folders(table).keys() - {MIXED_DAYS})
        return collect_storage_days(table, df) if is_partitioned else None

    def read_around(self, table: Table, df: DataFrame) -> DataFrame:
        """Read ``table``, pruned to the days present in ``df`` if it is partitioned."""
        return self.read(table, self.days_around(table, df))

    def read_facts(
        self, table: Table, days: Collection[str] | None = None
    ) -> DataFrame:
        """Read the facts used in reports: those whose upload is in the ledger."""
        folders = self.folders_holding(table, days)
        settled_df = self._read_days(table, folders - self._unsettled, days)
        if folders.isdisjoint(self._unsettled):
            return settled_df
        unsettled_df = self._read_days(table, folders & self._unsettled, days)
        return settled_df.unionByName(
            unsettled_df.join(self.read(UPLOADS), "upload_id", "left_semi")
        )

    def folders(self, table: Table) -> dict[str, list[str]]:
        """Return the folders of ``table``, keyed by period."""
        return {
            period: list(paths)
            for period, paths in self._folders.get(table.name, {}).items()
        }

    def folders_holding(
        self, table: Table, days: Collection[str] | None = None
    ) -> set[str]:
        """Return all folders of ``table``, or only those that may contain rows for ``days``."""
        folders_by_period = self._folders.get(table.name, {})
        periods = folders_by_period if days is None else get_covering_periods(days)
        return {
            folder for period in periods for folder in folders_by_period.get(period, ())
        }

    def unsettled_folders(
        self, table: Table, days: Collection[str] | None = None
    ) -> set[str]:
        """Return the subset of ``folders_holding`` that may contain facts without a ledger entry."""
        return self.folders_holding(table, days) & self._unsettled

    def retired_files(self, folders: Collection[str]) -> list[str]:
        """Return the logically deleted files in ``folders``."""
        return sorted(
            file for folder in folders for file in self._retired.get(folder, ())
        )

    def all_folders(self) -> set[str]:
        """Return the folders of all tables."""
        return {
            f
            for periods in self._folders.values()
            for paths in periods.values()
            for f in paths
        }

    def has_batch(self, stream_id: str, batch_id: int) -> bool:
        """Return whether the given micro-batch of a stream has already been applied."""
        return batch_id <= self._batches.get(stream_id, -1)

    def is_derived(self, table: Table, source: Table) -> bool:
        """Return whether ``table`` was built from this store's ``source`` and must stay in sync."""
        return self._sources.get(table.name) == source.name

    def _fact_folders(self) -> set[str]:
        return {
            folder for table in FACT_TABLES for folder in self.folders_holding(table)
        }

    def _read_days(
        self, table: Table, folders: set[str], days: Collection[str] | None
    ) -> DataFrame:
        df = self.read_folders(table, folders)
        folders_by_period = self._folders.get(table.name, {})
        if days is None or not folders.difference(
            *(folders_by_period.get(day, ()) for day in days)
        ):
            return df
        return df.filter(build_day_filter(table, days))


class Transaction(StoreVersion):
    """Pending changes that are visible only within the transaction until they are published.

    By passing ``settled``, the caller guarantees that the change leaves no new orphan facts (facts
    without a ledger entry) once the transaction completes. Other new facts are checked on publish.
    """

    def __init__(
        self, store: Store, version_number: int, manifest: Mapping[str, dict]
    ) -> None:
        super().__init__(store, version_number, manifest)
        self.written: set[str] = set()
        self._inherited_facts = self._fact_folders()
        self._initial_json = self._to_json()

    def append(self, table: Table, df: DataFrame, settled: bool = False) -> None:
        """Append ``df`` to ``table``, using one file per small period and many tasks per large one."""
        self._write(table, repartition_for_write(table, df), settled)

    def append_all(
        self, dfs_by_table: Mapping[Table, DataFrame], settled: bool = False
    ) -> None:
        """Append to several tables concurrently."""
        self.together(
            *(partial(self.append, *item, settled) for item in dfs_by_table.items())
        )

    def replace(
        self, table: Table, df: DataFrame, days: Collection[str] | None = None
    ) -> None:
        """Overwrite all of ``table``, or only the given ``days``, with ``df``."""
        folders_to_drop = self.folders_holding(table, days)
        folders_by_period = self.folders(table)
        if days and (
            multi_day_folders := folders_to_drop.difference(
                *(folders_by_period.get(day, ()) for day in days)
            )
        ):
            retained_df = self.read_folders(table, multi_day_folders).filter(
                ~storage_day(table).isin(*days)
            )
            df = table.conform(df).unionByName(retained_df)
        self.replace_folders(table, folders_to_drop, df)

    def replace_folders(
        self,
        table: Table,
        folders: Collection[str],
        df: DataFrame,
        settled: bool = False,
    ) -> None:
        """Drop the given folders from ``table`` and append ``df`` in their place."""
        self._drop(table, folders)
        if table is UPLOADS and folders and not settled:
            self._unsettled.update(self._inherited_facts, self.written)
        self.append(table, df, settled)

    def update(self, table: Table, assignments: Mapping[str, Column]) -> None:
        """Update columns in every row without a shuffle: each task rewrites the files it reads.

        Rows keep their period and external data stays unpartitioned, so columns that determine a
        row's date or identity cannot be updated.
        """
        if immutable_columns := sorted(
            assignments.keys() & {"upload_id", "stamp", "filename", "report_date"}
        ):
            raise ValueError(f"an update cannot change {', '.join(immutable_columns)}")
        table_folders = self.folders_holding(table)
        mixed_folders = set(self.folders(table).get(MIXED_DAYS, ()))
        for folders, period in (
            (mixed_folders, lit(MIXED_DAYS)),
            (table_folders - mixed_folders, storage_period(table)),
        ):
            for folder_group, settled in self._by_settlement(folders):
                updated_df = table.conform(
                    self.read_folders(table, folder_group).withColumns(
                        dict(assignments)
                    )
                )
                self._drop(table, folder_group)
                self._write(
                    table,
                    updated_df.withColumn(get_period_column_name(table), period),
                    settled,
                )

    def retract(
        self,
        table: Table,
        keys_df: DataFrame,
        days: Collection[str] | None = None,
        only_orphans: bool = False,
        settled: bool = False,
    ) -> None:
        """Delete the rows that match a row of ``keys_df`` on all of its columns.

        The keys are looked up first, and only files that contain a match are rewritten. To narrow
        the lookup, pass the rows' ``days``, or set ``only_orphans`` if they can only be orphans.
        """
        folders = (self.unsettled_folders if only_orphans else self.folders_holding)(
            table, days
        )
        if not folders:
            return
        existing_df = self._read_days(table, folders, days).select(
            *keys_df.columns, _relative_file_path()
        )
        if is_measured_small(keys_df):
            keys_df = broadcast(keys_df)
        else:
            keys_df = keys_df.hint("merge")
            if _ROW_KEYS.isdisjoint(keys_df.columns):
                existing_df = distinct_before_join(existing_df, keys_df.columns[0])
        matched_files = _group_files_by_folder(
            existing_df.join(keys_df, keys_df.columns, "left_semi").drop(
                *keys_df.columns
            ),
            folders,
        )
        for folder_group, was_settled in self._by_settlement(set(matched_files)):
            retained_folders = {
                folder
                for folder in folder_group
                if self._has_other_files(folder, matched_files[folder])
            }
            paths_to_rewrite = (folder_group - retained_folders).union(
                *(matched_files[folder] for folder in retained_folders)
            )
            retained_df = self.read_folders(table, paths_to_rewrite).join(
                keys_df, keys_df.columns, "left_anti"
            )
            for folder in retained_folders:
                self._retired[folder] = sorted(
                    self._retired.get(folder, []) + matched_files[folder]
                )
            is_settled = settled if table is UPLOADS else was_settled
            self.replace_folders(
                table, folder_group - retained_folders, retained_df, is_settled
            )

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet data in place as a read-only external folder of ``table``."""
        self._add(
            table, MIXED_DAYS, FileSystem(self.store.spark, path).qualified(path), False
        )

    def settle(self, table: Table, folders: set[str]) -> None:
        """Check fact folders against the ledger and mark those without orphans as settled."""
        if folders and self.folders(UPLOADS):
            self._unsettled.difference_update(
                folders - self._folders_with_orphans(table, folders)
            )

    def together(self, *writes: Callable[[], None]) -> None:
        """Run writes to different tables as concurrent Spark jobs."""
        run_concurrently(self.store.spark, *writes)

    def record_batch(self, stream_id: str, batch_id: int) -> None:
        """Record that this transaction applies a micro-batch, so that a replay can be skipped."""
        self._batches[stream_id] = batch_id

    def record_source(self, table: Table, source: Table | None) -> None:
        """Record which of the store's tables ``table`` is derived from, if any."""
        self._sources[table.name] = source and source.name

    def publish(self) -> None:
        """Commit all changes atomically. No version is written if nothing changed."""
        new_unsettled = {
            table: self.unsettled_folders(table) & self.written for table in FACT_TABLES
        }
        self.together(
            *(partial(self.settle, *item) for item in new_unsettled.items() if item[1])
        )
        manifest_json = self._to_json()
        if manifest_json == self._initial_json:
            return
        try:
            self.store.files.create_text(
                self.store.version_path(self.number + 1), manifest_json
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.store.root} changed during this run"
            ) from error

    def _folders_with_orphans(self, table: Table, folders: set[str]) -> set[str]:
        """Return the subset of ``folders`` containing a fact whose upload is not in the ledger.

        If the ledger is too large to broadcast, it is sort-merge joined with only the distinct
        upload IDs of the facts. The unmatched IDs are then looked up in the files.
        """
        ledger_df = self.read(UPLOADS).select("upload_id")
        facts_df = self.read_folders(table, folders).select(
            "upload_id", _relative_file_path()
        )
        if is_measured_small(ledger_df):
            orphans_df = facts_df.join(broadcast(ledger_df), "upload_id", "left_anti")
            return set(_group_files_by_folder(orphans_df.drop("upload_id"), folders))
        upload_ids_df = distinct_before_join(facts_df.select("upload_id"), "upload_id")
        with cached(
            upload_ids_df.join(ledger_df.hint("merge"), "upload_id", "left_anti").toDF(
                "id"
            )
        ) as unmatched_df:
            if is_measured_small(unmatched_df):
                unmatched_df = broadcast(unmatched_df)
            else:
                facts_df, unmatched_df = distinct_before_join(
                    facts_df, "upload_id"
                ), unmatched_df.hint("merge")
            orphans_df = facts_df.join(
                unmatched_df, expr("upload_id <=> id"), "left_semi"
            )
            return set(_group_files_by_folder(orphans_df.drop("upload_id"), folders))

    def _has_other_files(self, folder: str, files: Collection[str]) -> bool:
        if _is_external_folder(folder):
            return False
        file_count, _ = self.store.files.usage(self.store.resolve(folder))
        return file_count > len(files) + len(self._retired.get(folder, ()))

    def _by_settlement(self, folders: set[str]) -> Sequence[tuple[set[str], bool]]:
        groups = (folders - self._unsettled, True), (folders & self._unsettled, False)
        return [group for group in groups if group[0]]

    def _write(self, table: Table, df: DataFrame, settled: bool) -> None:
        """Write ``df`` partitioned by period, sorting each task's rows by the table's sort keys."""
        write_dir = f"{table.name}/{uuid4().hex}"
        partition_column = get_period_column_name(table)
        path = self.store.resolve(write_dir)
        df.sortWithinPartitions(partition_column, *table.sorted_by).write.partitionBy(
            partition_column
        ).parquet(path)
        folders = self.store.period_folders(write_dir)
        if not folders:
            self.store.files.remove(path)
        for period, folder in folders.items():
            self.written.add(folder)
            self._add(table, period, folder, settled)

    def _add(self, table: Table, period: str, folder: str, settled: bool) -> None:
        self._folders.setdefault(table.name, {}).setdefault(period, []).append(folder)
        if not settled:
            self._unsettled.add(folder)

    def _drop(self, table: Table, folders: Collection[str]) -> None:
        remaining = {
            p: [f for f in paths if f not in folders]
            for p, paths in self.folders(table).items()
        }
        self._folders[table.name] = {
            period: paths for period, paths in remaining.items() if paths
        }

    def _to_json(self) -> str:
        manifest = {
            "folders": {
                name: periods for name, periods in self._folders.items() if periods
            },
            "retired": {
                f: self._retired[f] for f in self._retired.keys() & self.all_folders()
            },
            "unsettled": sorted(self._unsettled & self._fact_folders()),
            "batches": self._batches,
            "sources": self._sources,
        }
        return json.dumps(manifest, sort_keys=True)


class Store:
    """The ledger, fact, quarantine and report tables stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystem(spark, self.root)
        # Maps each folder written by this instance to the time it was first seen unreferenced.
        self._own_folders: dict[str, float | None] = {}

    def current(self) -> StoreVersion:
        """Return the latest published version. Use one version for consistent multi-table reads."""
        version_number = self._newest()
        return StoreVersion(self, version_number, self._contents(version_number))

    def read(self, table: Table, days: Collection[str] | None = None) -> DataFrame:
        """Read the latest published rows of ``table``, optionally limited to ``days``."""
        return self.current().read(table, days)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction and publish it if the block exits without an exception."""
        version_number = self._newest()
        transaction = Transaction(self, version_number, self._contents(version_number))
        try:
            with in_small_methods(self.spark):
                yield transaction
                transaction.publish()
        finally:
            self._own_folders |= dict.fromkeys(transaction.written)

    def free_own_folders(self, grace_period: timedelta) -> int:
        """Delete folders this instance wrote and has seen unreferenced for ``grace_period``.

        Return the number of folders deleted. ``grace_period`` must cover the longest-running
        reader. Folders from earlier runs are never deleted, only reported by ``unlisted_folders``.
        """
        now = time.monotonic()
        unreferenced = self._own_folders.keys() - self.current().all_folders()
        for folder in unreferenced:
            self._own_folders[folder] = self._own_folders[folder] or now
        expired = [
            f
            for f in unreferenced
            if now - self._own_folders[f] >= grace_period.total_seconds()
        ]
        for folder in expired:
            del self._own_folders[folder]
        active_write_dirs = {folder.rpartition("/")[0] for folder in self._own_folders}
        for folder in expired:
            write_dir = folder.rpartition("/")[0]
            self.files.remove(
                self.resolve(folder if write_dir in active_write_dirs else write_dir)
            )
        return len(expired)

    def unlisted_folders(self, grace_period: timedelta = timedelta(0)) -> list[str]:
        """List folders from failed runs, plus folders and files superseded at least ``grace_period`` ago.

        They are safe to delete while no job is writing and no reader is older than ``grace_period``.
        """
        referenced, retired = set(), []
        for version_number in range(self._newest(), 0, -1):
            version = StoreVersion(self, version_number, self._contents(version_number))
            referenced |= version.all_folders()
            retired = version.retired_files(referenced)
            if self.files.age(self.version_path(version_number)) >= grace_period:
                break
        table_names = (
            name for name in self.files.names(self.root) if not name.startswith("_")
        )
        write_dirs = (
            f"{t}/{write_id}"
            for t in table_names
            for write_id in self.files.names(self.resolve(t))
        )
        stored_folders = (
            folder
            for write_dir in write_dirs
            for folder in self.period_folders(write_dir).values()
        )
        return [
            self.resolve(path)
            for path in (*stored_folders, *retired)
            if path not in referenced
        ]

    def period_folders(self, write_dir: str) -> dict[str, str]:
        """Return the partition folders created by a single write, keyed by period."""
        names = (
            name for name in self.files.names(self.resolve(write_dir)) if "=" in name
        )
        return {name.partition("=")[2]: f"{write_dir}/{name}" for name in names}

    def version_path(self, version_number: int) -> str:
        """Return the path of a version's manifest file."""
        return f"{self.root}/_versions/{version_number:012d}.json"

    def resolve(self, folder: str) -> str:
        """Return the full path of a manifest folder. Only external folders are outside the root."""
        return folder if _is_external_folder(folder) else f"{self.root}/{folder}"

    def _newest(self) -> int:
        """Return the latest version number.

        Version numbers are contiguous, so a binary search finds it without a directory listing.
        """

        def is_missing(version_number: int) -> bool:
            return not self.files.exists(self.version_path(version_number))

        upper_bound = next(
            2**exponent for exponent in count() if is_missing(2**exponent)
        )
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _contents(self, version_number: int) -> dict:
        return (
            json.loads(self.files.read_text(self.version_path(version_number)))
            if version_number
            else {}
        )
