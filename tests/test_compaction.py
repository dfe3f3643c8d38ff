"""Tests for small-file compaction, orphan row quarantine and cleanup of superseded files."""

from __future__ import annotations

import os
from datetime import timedelta
from pathlib import Path

import pytest

from cropledger.analytics.column_profile import summarize_compaction, count_data_files
from cropledger.jobs.compaction import compact, restore_orphans
from cropledger.jobs.maintenance import adopt_tables
from cropledger.sources.folder import TableFolder
from cropledger.sources.periods import UNDATED
from cropledger.sources.store import Store, Transaction
from cropledger.tables import HARVEST, ORPHAN_TABLES, UPLOADS
from tests.builders import append, format_row_ids, values, write_tables

NO_GRACE_PERIOD = timedelta(0)
HARVEST_ROWS = [
    {
        "row_id": "a",
        "upload_id": "u",
        "stamp": "2016041508",
        "harvest_kg": 1,
        "plot": " A1 ",
    },
    {"row_id": "b", "upload_id": "u", "stamp": "2016041624", "plot": ""},
    {
        "row_id": "c",
        "upload_id": "orphan",
        "stamp": "2016023012",
        "harvest_kg": 4,
        "picker": "Li",
    },
]


def make_harvest_row(row_id: str, upload_id: str = "u") -> dict:
    return HARVEST_ROWS[0] | {"row_id": row_id, "upload_id": upload_id}


@pytest.fixture
def scattered(store) -> Store:
    append(store, UPLOADS, [("u", "2016041508")])
    append(store, UPLOADS, [("empty", "201")])
    append(store, HARVEST, HARVEST_ROWS)
    append(store, HARVEST, [make_harvest_row("d"), make_harvest_row("e", "late")])
    return store


def list_data_files(store: Store) -> set[Path]:
    return set(Path(store.root).rglob("*.parquet"))


def test_partitions_adopted_data_by_day_and_preserves_source(spark, store, tmp_path):
    source_folder = TableFolder(
        spark, write_tables(tmp_path / "old", {HARVEST: HARVEST_ROWS})
    )
    adopt_tables(source_folder, store, [HARVEST])
    append(store, HARVEST, [make_harvest_row("d")])
    compact(store, reader_grace=NO_GRACE_PERIOD)
    folder_counts = {
        day: len(folders) for day, folders in store.current().folders(HARVEST).items()
    }
    assert folder_counts == {"2016-04-15": 1, "2016-04-16": 1, UNDATED: 1}
    assert (
        format_row_ids(store.read(HARVEST)),
        format_row_ids(source_folder.read(HARVEST)),
    ) == ("abcd", "abc")


def test_compacts_fragmented_partitions_and_preserves_rows(scattered):
    before = scattered.current().folders(HARVEST)
    compact(scattered)
    after = scattered.current().folders(HARVEST)
    assert (len(before["2016-04-15"]), len(after["2016-04-15"])) == (2, 1)
    assert after["2016-04-16"] == before["2016-04-16"]
    assert format_row_ids(scattered.read(HARVEST)) == "abcde"
    assert format_row_ids(scattered.current().read_facts(HARVEST)) == "abd"


def test_late_arriving_rows_do_not_trigger_large_folder_rewrite(store, monkeypatch):
    monkeypatch.setattr("cropledger.jobs.compaction.SMALL_FOLDER_BYTES", 10_000)
    append(store, HARVEST, [make_harvest_row(str(i**9)) for i in range(2000)])
    large_folders = store.current().all_folders()
    for row_id in "xy":
        append(store, HARVEST, [make_harvest_row(row_id)])
    compact(store)
    (compacted_folder,) = store.current().all_folders() - large_folders
    assert (
        format_row_ids(store.current().read_folders(HARVEST, [compacted_folder]))
        == "xy"
    )
    assert store.read(HARVEST).count() == 2002


def test_orphan_quarantine_is_lossless_and_idempotent(scattered):
    before = scattered.current()
    file_counts_before = count_data_files(scattered, [UPLOADS, HARVEST])
    compact(scattered, set_orphans_aside=True)
    after = scattered.current()
    files_after = list_data_files(scattered)
    assert values(after.read(HARVEST)) == values(before.read_facts(HARVEST))
    orphans_df = before.read(HARVEST).filter("upload_id != 'u'")
    assert values(after.read(ORPHAN_TABLES[HARVEST])) == values(orphans_df)
    assert not after.unsettled_folders(HARVEST)
    assert values(summarize_compaction(after, file_counts_before)) == [
        ("harvest", "20160230", 0, 0, 0, 1, 4, 2),
        ("harvest", "20160415", 2, 1, 2, 1, 4, 2),
        ("harvest", "20160416", 1, 1, 0, 0, 4, 2),
        ("uploads", "201", 1, 1, 0, 0, 2, 1),
        ("uploads", "20160415", 1, 1, 0, 0, 2, 1),
    ]
    compact(scattered, set_orphans_aside=True)
    assert (scattered.current().number, list_data_files(scattered)) == (
        after.number,
        files_after,
    )


def test_restores_orphans_once_upload_is_in_ledger(scattered):
    compact(scattered, set_orphans_aside=True)
    append(scattered, UPLOADS, [("late",)])
    for _ in range(2):
        restore_orphans(scattered)
        assert format_row_ids(scattered.current().read_facts(HARVEST)) == "abde"
        assert format_row_ids(scattered.read(ORPHAN_TABLES[HARVEST])) == "c"


def test_failed_run_leaves_table_unchanged_and_retry_cleans_up(scattered, monkeypatch):
    def fail_publish(_):
        raise OSError("stopped")

    rows_before = values(scattered.read(HARVEST))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Transaction, "publish", fail_publish)
        compact(scattered, set_orphans_aside=True, reader_grace=NO_GRACE_PERIOD)
    assert (
        values(scattered.read(HARVEST)) == rows_before and scattered.unlisted_folders()
    )
    compact(scattered, set_orphans_aside=True, reader_grace=NO_GRACE_PERIOD)
    assert (
        format_row_ids(scattered.read(HARVEST)) == "abd"
        and not scattered.unlisted_folders()
    )


def test_superseded_files_are_retained_for_reader_grace_period(scattered):
    pre_compaction_df = scattered.read(HARVEST)
    grace_period = timedelta(hours=1)
    compact(scattered, reader_grace=grace_period)
    assert format_row_ids(
        pre_compaction_df
    ) == "abcde" and not scattered.unlisted_folders(grace_period)
    os.utime(scattered.version_path(scattered.current().number), (1e9, 1e9))
    assert (
        len(scattered.unlisted_folders(grace_period))
        == scattered.free_own_folders(NO_GRACE_PERIOD)
        == 4
    )
    assert format_row_ids(scattered.read(HARVEST)) == "abcde"


def test_files_from_earlier_runs_are_reported_but_not_deleted(spark, scattered):
    files_before = list_data_files(scattered)
    reopened_store = Store(spark, scattered.root)
    compact(reopened_store, reader_grace=NO_GRACE_PERIOD)
    assert (
        files_before < list_data_files(reopened_store)
        and len(reopened_store.unlisted_folders()) == 4
    )
