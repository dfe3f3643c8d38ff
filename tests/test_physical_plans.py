"""Tests for physical plan properties that query results on small inputs cannot reveal."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, spark_partition_id

from cropledger import execution
from cropledger.layouts import V3
from cropledger.operators.extraction import Extractor
from cropledger.operators.latest import filter_to_latest_stamp
from cropledger.operators.screening import screen_files
from cropledger.operators.serving import serve_page_requests, filter_to_days
from cropledger.plans.inputs import Inputs
from cropledger.plans.registry import get_named_queries
from cropledger.sources import periods
from cropledger.sources.scratch import cut_lineage, staged
from cropledger.tables import (
    FARM_SNAPSHOTS,
    HARVEST,
    LANDING_FILES,
    MOVEMENTS,
    REPORT_REQUESTS,
    UPLOADS,
)
from tests.builders import (
    make_df,
    make_landing_file_row,
    make_report_filename,
    make_small_workbook,
    values,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS_CONF = {
    **NO_AUTO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plan(spark, odd_folder, settings):
    settings({"spark.sql.maxMetadataStringLength": "5000", **NO_AUTO_BROADCAST_CONF})
    return lambda query_name: get_physical_plan(
        get_named_queries()[query_name](spark, odd_folder)
    )


def test_extracts_twelve_sheets_in_one_scan_without_python_udfs(
    spark, odd_folder, settings
):
    settings(NO_AUTO_BROADCAST_CONF)
    inputs = Inputs(spark, odd_folder)
    physical_plan = get_physical_plan(
        Extractor(V3, inputs.catalogues).extract(inputs.sheet_rows("v3"), MOVEMENTS)
    )
    assert len(re.findall(r"FileScan parquet \[upload_id", physical_plan)) == 1
    assert (
        physical_plan.count("transform(") == 1
    ), "quantities are parsed more than once"
    assert physical_plan.count("BroadcastHashJoin") == 1
    assert not re.search("SortMergeJoin|Python|Arrow", physical_plan)


def test_movements_projection_stays_within_jit_method_size_limit(
    spark, odd_folder, settings
):
    settings({"spark.sql.adaptive.enabled": "false"})
    inputs = Inputs(spark, odd_folder)
    extractor = Extractor(V3, inputs.catalogues)
    with staged(extractor.judge(inputs.sheet_rows("v3"))) as validated_df:
        query_execution = extractor.facts(validated_df, MOVEMENTS)._jdf.queryExecution()
        generated_code = spark._jvm.PythonSQLUtils.explainString(
            query_execution, "codegen"
        )
    # The JVM does not JIT-compile methods larger than 8,000 bytes; it interprets them.
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        <= 8000
    )


def test_catalogue_above_size_limit_is_not_broadcast(plan, monkeypatch):
    monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", 10)
    assert "Broadcast" not in plan("extract_stock")


def test_partition_count_scales_with_row_count_regardless_of_compression(
    spark, monkeypatch
):
    monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", 10)
    for row_count in (10_000, 40_000):
        df = spark.range(row_count).selectExpr("id div 10 AS workbook")
        by_partition = execution.repartition_by_row_count(df, "workbook", 1000).groupBy(
            spark_partition_id()
        )
        partition_sizes = [size for _, size in by_partition.count().collect()]
        assert sum(partition_sizes) == row_count and max(partition_sizes) < 1500


def test_key_bitmap_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(50_000).selectExpr("id", "md5(string(id)) AS row_id")
    filtered_df = execution.prefilter_by_key_bitmap(
        df, df.filter("id % 50 = 0"), "row_id"
    )
    assert (
        filtered_df.filter("id % 50 = 0").count() == 1000 and filtered_df.count() < 1020
    )


def test_report_day_filter_is_pushed_down_to_both_scans(plan):
    assert (
        plan("daily_product_report").count("GreaterThanOrEqual(stamp,2016041500)") == 2
    )


@pytest.mark.parametrize("name", ["screen_landing_files"])
def test_filename_screening_prunes_content_column(plan, name):
    assert "content" not in "".join(re.findall(r"ReadSchema: \S+", plan(name)))


@pytest.mark.parametrize(
    "name",
    [
        "screen_files_by_containment",
        "serve_report_pages",
        "stock_position_as_of",
        "stock_age_fifo",
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(plan, name):
    assert not re.search("Cartesian|NestedLoop", plan(name))


def test_day_filter_pushdown_skips_days_between_requested_days(
    spark, odd_folder, settings
):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    harvest_df = filter_to_days(
        Inputs(spark, odd_folder).read(HARVEST), [20060415, 20160415, 20260415]
    )
    assert values(harvest_df.select("report_date").distinct()) == [(date(2016, 4, 15),)]
    pushed_range = (
        "And(GreaterThanOrEqual(stamp,2016041500),LessThanOrEqual(stamp,2016041524))"
    )
    assert pushed_range in get_physical_plan(harvest_df)
    every_other_year = [year * 10_000 + 415 for year in range(1901, 2100, 2)]
    assert filter_to_days(
        Inputs(spark, odd_folder).read(HARVEST), every_other_year
    ).isEmpty()


def test_most_requested_page_uses_skew_join(spark, odd_folder, settings):
    settings(SMALL_PARTITIONS_CONF)
    inputs = Inputs(spark, odd_folder)
    requests_df = spark.range(0, 30_000, numPartitions=6).toDF("request_id")
    requests_df = cut_lineage(
        REPORT_REQUESTS.conform(requests_df.withColumn("day_param", lit("20160415")))
    )
    fact_dfs = inputs.read(HARVEST), inputs.read(FARM_SNAPSHOTS)
    pages_df = serve_page_requests(requests_df, *fact_dfs, inputs.catalogues)
    served_count_df = pages_df.agg(count_distinct("request_id"))
    assert served_count_df.collect()[0][0] == 30_000
    assert "skew=true" in get_physical_plan(served_count_df)


def test_latest_stamp_filter_uses_skew_join_for_hot_key(spark, settings):
    settings(SMALL_PARTITIONS_CONF)
    df = spark.range(0, 30_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key",
        "if(id = 0, '2016041508', '2016041521') AS stamp",
        "sha2(string(id), 256) AS payload",
    )
    summary_df = filter_to_latest_stamp(df, ["key"]).agg(count("*"), F.max("payload"))
    assert summary_df.collect()[0][0] == 29_999
    assert "skew=true" in get_physical_plan(summary_df)


def test_consecutive_days_are_merged_into_one_range_predicate(spark):
    days = [f"2016-04-{day:02d}" for day in (*range(2, 21), 25)]
    df = spark.range(1, 31).selectExpr("string(2016040024 + id * 100) AS stamp")
    filtered_df = df.filter(periods.build_day_filter(HARVEST, days))
    assert len(re.findall(r">= 201604\d\d", get_physical_plan(filtered_df))) == 2
    assert values(filtered_df, "stamp") == [
        (f"{day.replace('-', '')}24",) for day in days
    ]


def test_day_filter_evaluates_filename_regex_once(spark):
    uploads_df = spark.range(3).selectExpr("string(id) AS filename")
    assert (
        get_physical_plan(
            uploads_df.filter(periods.build_day_filter(UPLOADS, ["2016-04-15"]))
        ).count("RLIKE")
        == 1
    )


def test_screening_rebalances_large_ledger_by_filename(spark, monkeypatch):
    monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", 10)
    files_df = make_df(
        spark,
        LANDING_FILES,
        [make_landing_file_row(make_report_filename(), make_small_workbook(1), 0)],
    )
    screened_df = screen_files(
        files_df,
        make_df(spark, UPLOADS, [{"filename": make_report_filename().upper()}]),
    )
    assert re.search(
        r"hashpartitioning\(filename.*REBALANCE", get_physical_plan(screened_df)
    )
    assert values(screened_df, "status") == [("already_loaded",)]
