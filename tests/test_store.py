"""Tests for store transactions, date partitioning and the jobs that rewrite stored tables."""

from __future__ import annotations

import json
import re
from collections import Counter
from itertools import combinations, product
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import coalesce, lit

from cropledger import execution
from cropledger.functions.filenames import stamp_from_filename
from cropledger.functions.stamps import parse_date_prefix
from cropledger.jobs import maintenance
from cropledger.plans.loading import load_harvest
from cropledger.sources import placement
from cropledger.sources.folder import TableFolder
from cropledger.sources.periods import MIXED_DAYS, UNDATED, storage_day
from cropledger.sources.scratch import create_scratch_folder
from cropledger.sources.store import ConcurrentWriteError, Store, Transaction
from cropledger.tables import FORECAST, HARVEST, MOVEMENTS, UPLOADS
from tests.builders import append, make_df, format_row_ids, values, write_tables

HARVEST_ROWS = [
    {"row_id": "a", "upload_id": "u", "stamp": "2016041508", "harvest_date": "42475.0"},
    {"row_id": "b", "upload_id": "u", "stamp": "2016041624", "harvest_date": ""},
    {"row_id": "c", "upload_id": "orphan", "stamp": "2016023012", "harvest_date": "x"},
]


def test_multi_table_commit_is_atomic(spark, store):
    with store.transaction() as transaction:
        transaction.append_all(
            {
                HARVEST: make_df(spark, HARVEST, HARVEST_ROWS),
                UPLOADS: make_df(spark, UPLOADS, [("u",)]),
            }
        )
        assert format_row_ids(transaction.read(HARVEST)) == "abc"
        assert store.read(HARVEST).isEmpty() and store.read(UPLOADS).isEmpty()
    assert format_row_ids(store.read(HARVEST)) == "abc"
    assert format_row_ids(store.current().read_facts(HARVEST)) == "ab"


def test_reader_keeps_its_snapshot_when_table_is_replaced(spark, store):
    append(store, HARVEST, HARVEST_ROWS)
    snapshot_df = store.read(HARVEST)
    with store.transaction() as transaction:
        transaction.replace(HARVEST, make_df(spark, HARVEST, HARVEST_ROWS[:1]))
    assert (format_row_ids(snapshot_df), format_row_ids(store.read(HARVEST))) == (
        "abc",
        "a",
    )
    assert format_row_ids(spark.read.parquet(*store.unlisted_folders())) == "abc"


def test_concurrent_write_is_rejected(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as stale_transaction:
        stale_transaction.append(HARVEST, make_df(spark, HARVEST, HARVEST_ROWS[:1]))
        append(store, HARVEST, HARVEST_ROWS[1:])
    assert format_row_ids(store.read(HARVEST)) == "bc"


def test_read_by_day_prunes_other_partitions(store):
    append(store, HARVEST, HARVEST_ROWS)
    day_df = store.read(HARVEST, ["2016-04-16", "2016-04-17"])
    assert format_row_ids(day_df) == "b" and len(day_df.inputFiles()) == 1
    assert format_row_ids(store.read(HARVEST, [UNDATED])) == "c"


def test_large_day_partition_is_split_into_files_sorted_by_sheet(
    spark, store, settings
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"})
    df = spark.range(0, 12_000, numPartitions=4).selectExpr(
        "md5(string(id)) AS row_id", "'2016041508' AS stamp", "2 + id % 12 AS sheet"
    )
    with store.transaction() as transaction:
        transaction.append(MOVEMENTS, df)
    paths = Path(store.root).rglob("*.parquet")
    sheets_per_file = [pq.read_table(path)["sheet"].to_pylist() for path in paths]
    assert len(sheets_per_file) > 1 and sum(map(len, sheets_per_file)) == 12_000
    assert all(sheets == sorted(sheets) for sheets in sheets_per_file)


def test_wide_table_write_limits_rows_per_task(spark, store, monkeypatch):
    monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", 10)
    monkeypatch.setattr(placement, "CELLS_PER_TASK", 1000 * len(MOVEMENTS.columns))
    stamp_expr = "CASE WHEN id < 9000 THEN 2016041508 WHEN id % 9 > 0 THEN 2016050008 + id % 9 * 100 END"
    df = spark.range(0, 12_000, numPartitions=1).selectExpr(
        "id AS row_id", f"{stamp_expr} AS stamp"
    )
    with store.transaction() as transaction:
        transaction.append(MOVEMENTS, df)
        transaction.append(MOVEMENTS, df.filter("row_id < 0"))
    rows_per_task = Counter()
    files_per_day = Counter()
    for path in Path(store.root).rglob("*.parquet"):
        rows_per_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
        files_per_day[path.parent.name] += 1
    assert rows_per_task.total() == 12_000 and max(rows_per_task.values()) < 2000
    assert sorted(files_per_day.values()) == [1] * 9 + [9]


def test_write_plan_has_no_regex_or_post_shuffle_projection(store, write_plans):
    append(store, MOVEMENTS, [{"row_id": "a", "stamp": "2016041508"}])
    (plan,) = write_plans
    assert "RLIKE" not in plan and "Project" not in plan.partition("Exchange")[0]


def test_partition_day_matches_date_prefix_of_stamp(spark):
    # The malformed stamps are synthetic test data.
    stamp = "2016041508"
    replacement_chars = "019 \t\n\x00+-T:.x１"
    stamps = [
        None,
        "0000010108",
        "0001010108",
        "1582101008",
        *(stamp[:end] for end in range(10)),
    ]
    for (i, j), (char_i, char_j) in product(
        combinations(range(9), 2), product(replacement_chars, replacement_chars)
    ):
        stamps.append(stamp[:i] + char_i + stamp[i + 1 : j] + char_j + stamp[j + 1 :])
    stamps += (
        f"{year}{month_day:04d}24"
        for year in (1900, 2000, 2015, 2016)
        for month_day in range(1400)
    )
    stamps_df = spark.createDataFrame([(value,) for value in stamps], "stamp string")
    expected = coalesce(parse_date_prefix("stamp").cast("string"), lit(UNDATED))
    assert stamps_df.filter(~storage_day(HARVEST).eqNullSafe(expected)).collect() == []
    filenames_df = stamps_df.selectExpr(
        "concat('北京农场', stamp, '每日采收表.xls') AS filename"
    )
    filenames_df = filenames_df.withColumn("stamp", stamp_from_filename("filename"))
    assert (
        filenames_df.filter(~storage_day(UPLOADS).eqNullSafe(expected)).collect() == []
    )


def test_codegen_method_limit_applies_only_during_transaction(spark, store):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    original_value = spark.conf.get(conf_key)
    with pytest.raises(OSError, match="stopped"), store.transaction():
        append(store, HARVEST, HARVEST_ROWS)
        assert spark.conf.get(conf_key) == "8000" != original_value
        raise OSError("stopped")
    assert spark.conf.get(conf_key) == original_value


def test_named_query_partitions_even_small_tables_by_day(spark, odd_folder):
    files = load_harvest(spark, odd_folder).inputFiles()
    day_df = Store(spark, files[0].rsplit("/", 4)[0]).read(HARVEST, ["2016-04-15"])
    assert (
        day_df.inputFiles()
        == [path for path in files if "day=2016-04-15" in path]
        != files
    )
    assert {stamp[:8] for (stamp,) in values(day_df, "stamp")} == {"20160415"}


def test_external_data_is_read_in_place_and_never_modified(spark, store, tmp_path):
    external_folder = TableFolder(
        spark, write_tables(tmp_path / "old", {HARVEST: HARVEST_ROWS})
    )
    original_bytes = Path(external_folder.path(HARVEST)).read_bytes()
    maintenance.adopt_tables(external_folder, store, [HARVEST])
    assert format_row_ids(store.read(HARVEST, ["2016-04-15"])) == "a"
    with store.transaction() as transaction:
        replacement_df = make_df(spark, HARVEST, [{**HARVEST_ROWS[0], "row_id": "d"}])
        transaction.replace(HARVEST, replacement_df, ["2016-04-15"])
    assert format_row_ids(store.read(HARVEST)) == "bcd"
    assert Path(external_folder.path(HARVEST)).read_bytes() == original_bytes


def test_month_partitioned_table_supports_read_and_replace_by_day(
    spark, store, settings
):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    append(store, FORECAST, [*HARVEST_ROWS, {"row_id": "d", "stamp": "2016050100"}])
    folders_before = store.current().folders(FORECAST)
    assert folders_before.keys() == {"2016-04", "2016-05", UNDATED}
    day_df = store.read(FORECAST, ["2016-04-16"])
    assert format_row_ids(day_df) == "b" and len(day_df.inputFiles()) == 1
    assert (
        "GreaterThanOrEqual(stamp,20160416)" in day_df._jdf.queryExecution().toString()
    )
    assert format_row_ids(store.read(FORECAST, ["2016-04-15", UNDATED])) == "ac"

    with store.transaction() as transaction:
        replacement_df = make_df(spark, FORECAST, [{**HARVEST_ROWS[0], "row_id": "e"}])
        transaction.replace(FORECAST, replacement_df, ["2016-04-15"])
    assert format_row_ids(store.read(FORECAST)) == "bcde"
    assert store.current().folders(FORECAST)["2016-05"] == folders_before["2016-05"]


def test_small_write_uses_multiple_tasks_and_one_file_per_day(spark, store):
    stamp_expr = (
        "date_format(date_add(DATE '2016-01-01', int(id % 40)), 'yyyyMMdd08') AS stamp"
    )
    with store.transaction() as transaction:
        transaction.append(
            HARVEST,
            spark.range(12_000).selectExpr("md5(string(id)) row_id", stamp_expr),
        )
    files = store.read(HARVEST).inputFiles()
    assert (
        len(files) == 40
        and len({re.search(r"part-\d+", path)[0] for path in files}) >= 3
    )


def test_reads_legacy_manifest_without_month_partitions_or_orphan_tracking(store):
    append(store, UPLOADS, [("u",)])
    append(store, HARVEST, HARVEST_ROWS)
    folders = json.loads(Path(store.version_path(2)).read_text())["folders"]
    legacy_manifest = {
        "folders": {"uploads": folders["uploads"], "forecast": folders["harvest"]}
    }
    store.files.create_text(store.version_path(3), json.dumps(legacy_manifest))
    append(
        store,
        FORECAST,
        [{**HARVEST_ROWS[0], "row_id": "d"}, {**HARVEST_ROWS[1], "row_id": "e"}],
    )
    assert format_row_ids(store.read(FORECAST, ["2016-04-15"])) == "ad"
    assert format_row_ids(store.current().read_facts(FORECAST)) == "abde"


def test_ledger_is_scanned_only_for_days_with_orphan_rows(store):
    def scans_ledger(day: str) -> bool:
        files = store.current().read_facts(HARVEST, [day]).inputFiles()
        return any("/uploads/" in path for path in files)

    append(store, UPLOADS, [("u",)])
    append(
        store,
        HARVEST,
        [*HARVEST_ROWS, {**HARVEST_ROWS[1], "row_id": "d", "upload_id": "late"}],
    )
    assert list(map(scans_ledger, ["2016-04-15", "2016-04-16", UNDATED])) == [
        False,
        True,
        True,
    ]
    assert format_row_ids(store.current().read_facts(HARVEST)) == "ab"
    append(store, UPLOADS, [("late",)])
    assert format_row_ids(store.current().read_facts(HARVEST)) == "abd"


@pytest.mark.parametrize("by_key", [False, True])
def test_deleting_ledger_entry_hides_previously_matched_facts(spark, store, by_key):
    append(store, UPLOADS, [("u",), ("orphan",)])
    append(store, HARVEST, HARVEST_ROWS)
    with store.transaction() as transaction:
        if by_key:
            keys_df = make_df(spark, UPLOADS, [("u",)]).select("upload_id")
            transaction.retract(UPLOADS, keys_df)
        else:
            transaction.replace(UPLOADS, make_df(spark, UPLOADS, [("orphan",)]))
    assert format_row_ids(store.current().read_facts(HARVEST)) == "c"


def test_delete_rewrites_only_folders_with_matching_keys(spark, store, tmp_path):
    def delete_row(row_id: str) -> set[str]:
        with store.transaction() as transaction:
            keys_df = make_df(spark, HARVEST, [(row_id,)]).select("row_id")
            transaction.retract(HARVEST, keys_df)
        return store.current().all_folders()

    external_dir = write_tables(
        tmp_path / "old data", {HARVEST: [{**HARVEST_ROWS[0], "row_id": "z"}]}
    )
    maintenance.adopt_tables(TableFolder(spark, external_dir), store, [HARVEST])
    append(store, HARVEST, HARVEST_ROWS)
    folders_before = store.current().all_folders()
    append(store, HARVEST, [{**HARVEST_ROWS[0], "row_id": row_id} for row_id in "de"])
    assert folders_before < delete_row("d") == delete_row("absent")
    assert format_row_ids(store.read(HARVEST)) == "abcez"
    assert (
        len(folders_before - delete_row("z")) == 1
        and format_row_ids(store.read(HARVEST)) == "abce"
    )


def test_delete_from_large_folder_rewrites_one_file(spark, store, settings):
    settings({"spark.sql.files.maxRecordsPerFile": "2"})
    append(store, UPLOADS, [("u",)])
    append(
        store, FORECAST, [{**HARVEST_ROWS[0], "row_id": row_id} for row_id in "abcdef"]
    )
    snapshot_df, (large_folder,) = store.read(
        FORECAST
    ), store.current().folders_holding(FORECAST)
    for row_id, remaining_ids, num_removed_files in (
        ("a", "bcdef", 1),
        ("c", "bdef", 2),
        ("f", "bde", 0),
    ):
        with store.transaction() as transaction:
            keys_df = make_df(spark, FORECAST, [(row_id,), ("a",)]).select("row_id")
            transaction.retract(FORECAST, keys_df, ["2016-04-15"])
        assert transaction.read_folders(FORECAST, transaction.written).count() == 1
        assert (
            format_row_ids(store.current().read_facts(FORECAST, ["2016-04-15"]))
            == remaining_ids
        )
        removed_files = list(
            map(store.resolve, store.current().retired_files([large_folder]))
        )
        assert len(removed_files) == num_removed_files
        assert store.unlisted_folders() == (
            removed_files or [store.resolve(large_folder)]
        )
    assert format_row_ids(snapshot_df) == "abcdef"


def test_backfill_preserves_partitioning_without_shuffle(
    spark, store, tmp_path, monkeypatch
):
    def record_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    append(store, UPLOADS, [("u",)])
    append(store, HARVEST, HARVEST_ROWS)
    external_dir = write_tables(tmp_path / "old", {HARVEST: HARVEST_ROWS[:1]})
    maintenance.adopt_tables(TableFolder(spark, external_dir), store, [HARVEST])
    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    maintenance.backfill_harvest_dates(store)

    version = store.current()
    assert plans and "Exchange" not in "".join(plans)
    assert version.folders(HARVEST).keys() == {
        "2016-04-15",
        "2016-04-16",
        UNDATED,
        MIXED_DAYS,
    }
    assert version.unsettled_folders(HARVEST) == set(version.folders(HARVEST)[UNDATED])
    assert (
        values(version.read(HARVEST, ["2016-04-15"]), "harvest_date")
        == [("2016-04-15",)] * 2
    )
    with pytest.raises(
        ValueError, match="cannot change stamp"
    ), store.transaction() as transaction:
        transaction.update(HARVEST, {"stamp": lit("2016010100")})


def test_backfill_is_atomic_and_idempotent(store, monkeypatch):
    def failing_publish(_):
        raise OSError("stopped")

    append(store, HARVEST, HARVEST_ROWS)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Transaction, "publish", failing_publish)
        maintenance.backfill_harvest_dates(store)
    assert values(store.read(HARVEST), "harvest_date") == [("",), ("42475.0",), ("x",)]
    for _ in range(2):
        maintenance.backfill_harvest_dates(store)
        dates = values(store.read(HARVEST), "harvest_date")
        assert dates == [("2016-02-30",), ("2016-04-15",), ("2016-04-16",)]


def test_forecast_name_refresh_is_idempotent(store, catalogues):
    stale_row = {
        "row_id": "a",
        "stamp": "2016041508",
        "product_code": "1001",
        "product_name": "old",
    }
    append(store, FORECAST, [{**stale_row, "day_1": 6}])
    for expected_outcome in ("renamed", "unchanged"):
        result_df = maintenance.refresh_forecast_names(store, catalogues)
        assert values(result_df, "outcome") == [(expected_outcome,)]
    assert values(store.read(FORECAST), "product_name day_1") == [("carrot", 6)]


def make_fake_cluster_session(checkpoint_dir: str | None):
    """Return a stub SparkSession that appears to run on a YARN cluster."""
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_folder_on_cluster_requires_shared_checkpoint_dir():
    assert create_scratch_folder(
        make_fake_cluster_session("hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/x-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(make_fake_cluster_session(None), "x")
