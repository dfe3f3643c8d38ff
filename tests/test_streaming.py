"""Check that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, unix_micros

from cropledger.jobs.importing import import_drop_folder
from cropledger.plans.statements import load_sql_statements
from cropledger.sources.drop_folder import watch_drop_folder
from cropledger.sources.store import Transaction
from cropledger.streaming.activity import start_upload_activity
from cropledger.streaming.imports import start_importing
from cropledger.streaming.replay import replay
from cropledger.streaming.reports import start_daily_reports, start_latest_snapshots
from cropledger.streaming.runner import read_parquet_stream, start_stream
from cropledger.streaming.transfers import start_transfer_matching
from cropledger.tables import (
    DAILY_REPORTS,
    FARM_SNAPSHOTS,
    HARVEST,
    LANDING_FILES,
    LATEST_SNAPSHOTS,
    MOVEMENTS,
    REFUSED_FILES,
    TRANSFER_PAIRS,
    UPLOAD_ACTIVITY,
    UPLOADS,
)
from tests.builders import (
    make_arrow_table,
    drop,
    make_df,
    make_landing_file_row,
    make_report_filename,
    make_small_workbook,
    values,
)
from tests.comparison import assert_matches_sql
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds a Parquet file to a table's source directory and streams from it."""

    def write_batch(table, rows, columns=""):
        source_dir = tmp_path / table.name
        source_dir.mkdir(exist_ok=True)
        file_index = len(list(source_dir.iterdir()))
        pq.write_table(
            make_arrow_table(table, rows, columns), source_dir / f"{file_index}.parquet"
        )
        return read_parquet_stream(spark, str(source_dir), table)

    return write_batch


@pytest.mark.parametrize(
    ("query", "start", "inputs", "result"),
    [
        (
            "stream_latest_snapshot",
            start_latest_snapshots,
            [FARM_SNAPSHOTS],
            LATEST_SNAPSHOTS,
        ),
        (
            "stream_daily_report",
            start_daily_reports,
            [HARVEST, FARM_SNAPSHOTS],
            DAILY_REPORTS,
        ),
        (
            "stream_transfer_matching",
            start_transfer_matching,
            [MOVEMENTS],
            TRANSFER_PAIRS,
        ),
        ("stream_upload_activity", start_upload_activity, [UPLOADS], UPLOAD_ACTIVITY),
    ],
    ids=["snapshots", "reports", "transfers", "activity"],
)
def test_out_of_order_micro_batches_match_batch_result(
    store, catalogues, odd_folder, deliver, query, start, inputs, result
):
    if start is start_daily_reports:
        start = partial(start, catalogues=catalogues)
    tables = generate_edge_case_tables()
    shuffled_tables = {
        table: Random(1).sample(tables[table], len(tables[table])) for table in inputs
    }
    for batch_index in range(3):
        streams = [
            deliver(table, rows[batch_index::3])
            for table, rows in shuffled_tables.items()
        ]
        start(*streams, store).awaitTermination()
    actual_df = store.read(result).drop(
        "report_date" if result is TRANSFER_PAIRS else "seq"
    )
    assert_matches_sql(actual_df, load_sql_statements()[query], odd_folder)


def test_replay_splits_files_with_equal_timestamps_into_two_batches_by_path(
    spark, store
):
    files_df = make_df(
        spark,
        LANDING_FILES,
        [make_landing_file_row(f"{n}.xls", b"") for n in reversed(range(6))],
    )
    batches = []

    def start_query(stream_df):
        return start_stream(
            stream_df,
            store,
            "paths",
            lambda _, batch_df: batches.append(values(batch_df, "path")),
        )

    replay(
        {LANDING_FILES: files_df},
        [unix_micros("modified_at"), col("path")],
        start_query,
    )
    assert batches == [
        [(f"{n}.xls",) for n in file_indices] for file_indices in ((0, 1, 2), (3, 4, 5))
    ]


def test_compaction_limits_folder_count_across_micro_batches(
    store, deliver, monkeypatch
):
    monkeypatch.setattr("cropledger.streaming.runner.MOST_FOLDERS_PER_DAY", 2)
    for batch_index in range(6):
        uploads_stream = deliver(
            UPLOADS, [(f"u{batch_index}", "2016041508", "北京", "a.xls")]
        )
        start_upload_activity(uploads_stream, store).awaitTermination()
        assert len(store.current().all_folders()) <= 3
    assert values(store.read(UPLOAD_ACTIVITY), "upload_count") == [(6,)]


@pytest.mark.parametrize(
    "published", [False, True], ids=["before_publishing", "after_publishing"]
)
def test_failed_micro_batch_is_applied_exactly_once_after_restart(
    store, deliver, monkeypatch, published
):
    original_publish = Transaction.publish

    def failing_publish(transaction):
        if published:
            original_publish(transaction)
        raise OSError("stopped")

    uploads_stream = deliver(UPLOADS, [("u1", "2016041508", "北京", "a.xls")])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "publish", failing_publish)
        start_upload_activity(uploads_stream, store).awaitTermination()
    start_upload_activity(uploads_stream, store).awaitTermination()
    assert values(store.read(UPLOAD_ACTIVITY), "upload_count") == [(1,)]


def test_product_is_removed_from_report_when_it_no_longer_qualifies(
    store, catalogues, deliver
):
    def run_report_batch(stamp, harvest_kg):
        key = ("北京", "1001", stamp)
        harvest_stream = deliver(
            HARVEST, [(*key, harvest_kg)], "farm product_code stamp harvest_kg"
        )
        snapshots_stream = deliver(FARM_SNAPSHOTS, [(*key, *[0] * 7)])
        start_daily_reports(
            harvest_stream, snapshots_stream, store, catalogues
        ).awaitTermination()
        return values(store.read(DAILY_REPORTS), "harvest_kg")

    assert run_report_batch("2016041508", 5) == [(5,)]
    assert run_report_batch("2016041521", 0) == []


def test_drop_folder_stream_loads_each_filename_once_regardless_of_file_age(
    spark, store, catalogues, tmp_path
):
    drop_dir = tmp_path / "drop"

    def import_available_files():
        start_importing(
            watch_drop_folder(spark, str(drop_dir)), store, catalogues
        ).awaitTermination()

    drop(drop_dir / "c" / make_report_filename(), b"{cut off", modified=1.5e9)
    drop(
        drop_dir / "b" / make_report_filename(),
        make_small_workbook(1),
        modified=1.5e9 + 60,
    )
    drop(
        drop_dir / "a" / make_report_filename(),
        make_small_workbook(2),
        modified=1.5e9 + 120,
    )
    import_available_files()
    drop(
        drop_dir / "d" / make_report_filename(),
        make_small_workbook(3),
        modified=1.5e9 + 180,
    )
    drop(
        drop_dir / "old files" / make_report_filename("上海"),
        make_small_workbook(4),
        modified=1.4e9,
    )
    import_available_files()
    assert values(store.read(HARVEST), "harvest_kg farm") == [(1, "北京"), (4, "上海")]
    rejection_reasons = values(store.read(REFUSED_FILES), "reason")
    assert rejection_reasons == [
        ("already_loaded",),
        ("duplicate_name",),
        ("unreadable",),
    ]

    drop(drop_dir / "_late" / make_report_filename("广州"), make_small_workbook(5))
    assert import_drop_folder(str(drop_dir), store, catalogues) == 1
    assert values(store.read(REFUSED_FILES), "reason") == rejection_reasons
