"""Tests for migrating tables with different names from a folder or an in-process database."""

from __future__ import annotations

from decimal import ROUND_DOWN, Decimal, localcontext
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from cropledger import execution
from cropledger.analytics.column_profile import profile_columns, get_lossy_quantities
from cropledger.functions.conversions import convert
from cropledger.jobs.compaction import compact
from cropledger.jobs.takeover import (
    ForeignTable,
    LossyValuesError,
    TargetConflictError,
    migrate_tables,
    cast_to_store_schema,
)
from cropledger.sources import placement
from cropledger.sources.folder import TableFolder
from cropledger.sources.store import Transaction
from cropledger.tables import (
    CATEGORIES,
    HARVEST,
    LOSSY_VALUES,
    MOVEMENTS,
    PRODUCTS,
    QUANTITY_TYPE,
    UPLOADS,
)
from tests.builders import append, values, write_tables

FOREIGN_CATEGORIES = ForeignTable(
    "kinds", {"category_id": "K", "category_name": "label"}
)
PRODUCT_COLUMN_MAPPING = {"product_code": "sku", "category_id": "kind.no"}
FOREIGN_HARVEST = ForeignTable(
    "picked", absent=HARVEST.columns.keys() - {"row_id", "harvest_kg", "area"}
)


@pytest.fixture(scope="module")
def old_folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("old")
    for table_name, query in {
        "kinds": "VALUES ('叶菜 ', 2), (NULL, 3) AS t(label, k)",
        "goods": "VALUES (2, ''), (2, '') AS t(`kind.no`, sku)",
        "picked": """VALUES ('a', 12.9999, '1.50'), ('b', -1000000000000000.0000, 'n/a'),
                            ('c', 7.2500, NULL) AS t(row_id, harvest_kg, area)""",
    }.items():
        spark.sql(query).write.parquet(f"{folder}/{table_name}.parquet")
    return TableFolder(spark, str(folder))


def test_migration_preserves_values_and_is_idempotent(old_folder, store):
    mapping = {
        CATEGORIES: FOREIGN_CATEGORIES,
        PRODUCTS: ForeignTable(
            "goods", PRODUCT_COLUMN_MAPPING, absent=["product_name"]
        ),
    }
    for _ in range(2):
        migrate_tables(old_folder, store, mapping)
    assert store.current().number == 1
    assert values(store.read(PRODUCTS)) == [("", None, 2)] * 2
    assert values(profile_columns(store, [CATEGORIES])) == [
        ("categories", "category_id", 2, 0, 5),
        ("categories", "category_name", 2, 1, 7),
    ]


@pytest.mark.parametrize(
    ("goods", "complaint"),
    [
        (ForeignTable("goods", PRODUCT_COLUMN_MAPPING), "goods lacks product_name"),
        (
            ForeignTable("goods", PRODUCT_COLUMN_MAPPING, absent=["produce_name"]),
            "no columns produce_name",
        ),
        (
            ForeignTable(
                "goods", PRODUCT_COLUMN_MAPPING, ["product_name", "category_id"]
            ),
            "also has kind.no",
        ),
    ],
)
def test_invalid_column_mapping_leaves_store_unchanged(
    old_folder, store, goods, complaint
):
    with pytest.raises(ValueError, match=complaint):
        migrate_tables(
            old_folder, store, {CATEGORIES: FOREIGN_CATEGORIES, PRODUCTS: goods}
        )
    assert store.current().number == 0 and not store.unlisted_folders()


def collect_converted_rows(
    spark, column: pa.Array, target_type: str = QUANTITY_TYPE
) -> list[tuple]:
    df = spark.createDataFrame(pa.table({"value": column}))
    converted_df = df.select(*convert(col("value"), df.schema[0].dataType, target_type))
    return list(map(tuple, converted_df.collect()))


def truncated(number: Decimal) -> tuple[Decimal | None, str | None]:
    with localcontext(prec=80):
        if abs(number) >= 10**15:
            return None, "too_large"
        quantized = number.quantize(Decimal("0.001"), ROUND_DOWN)
        return quantized, None if quantized == number else "too_fine"


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("precision", "scale"), [(38, 9), (38, 0), (38, 38), (5, 4), (9, 2)]
)
def test_decimal_truncation_matches_python(spark, settings, ansi, precision, scale):
    settings({"spark.sql.ansi.enabled": ansi})
    rng = Random(5)
    digits = ["9" * n for n in range(1, precision + 1)] + [
        "1" + "0" * n for n in range(precision)
    ]
    digits += [
        "".join(rng.choices("00459", k=rng.randint(1, precision))) for _ in range(300)
    ]
    numbers = [Decimal(f"{sign}{text}e-{scale}") for text in digits for sign in "+-"]
    column = pa.array([*numbers, None], pa.decimal128(precision, scale))
    assert collect_converted_rows(spark, column) == [
        *map(truncated, numbers),
        (None, None),
    ]


def test_detects_lossy_float_integer_and_string_conversions(spark):
    floats = [0.1, -7.25, 2.9999999999999996, 1e-300, -1e15, float("inf")]
    expected = [truncated(Decimal(repr(number))) for number in floats]
    assert collect_converted_rows(spark, pa.array(floats)) == expected
    assert collect_converted_rows(spark, pa.array([float("nan")])) == [
        (None, "unconvertible")
    ]
    integers = [5, -(2**63), 10**15 - 1]
    assert collect_converted_rows(spark, pa.array(integers)) == [
        truncated(Decimal(n)) for n in integers
    ]
    strings = [
        "12.5",
        " +3.",
        "1.5e2",
        "-12.9999",
        "1e-30",
        "1." + "0" * 50 + "1",
        "1e15",
        "2.50000",
    ]
    expected = [truncated(Decimal(text)) for text in strings] + [
        (None, "unconvertible")
    ] * 2
    assert collect_converted_rows(spark, pa.array([*strings, "", "12kg", None])) == [
        *expected,
        (None, None),
    ]
    int_results = collect_converted_rows(spark, pa.array([2.0, 2.5, 1e30, None]), "int")
    assert int_results == [
        (2, None),
        (None, "unconvertible"),
        (None, "unconvertible"),
        (None, None),
    ]


def test_lossy_migration_requires_allow_lossy_and_records_original_values(
    old_folder, store
):
    mapping = {CATEGORIES: FOREIGN_CATEGORIES, HARVEST: FOREIGN_HARVEST}
    with pytest.raises(LossyValuesError, match="3 values of harvest would change"):
        migrate_tables(old_folder, store, mapping)
    assert store.current().number == 0 and not store.unlisted_folders()

    assert [
        migrate_tables(old_folder, store, mapping, allow_lossy=True) for _ in range(2)
    ] == [3, 3]
    migrate_tables(old_folder, store, {CATEGORIES: FOREIGN_CATEGORIES})
    assert store.current().number == 1
    facts = values(store.read(HARVEST), "row_id harvest_kg area")
    assert facts == [("a", 12.999, 1.5), ("b", None, None), ("c", 7.25, None)]
    assert values(get_lossy_quantities(store)) == [
        ("harvest", "a", "harvest_kg", "too_fine", "12.9999", 12.999),
        ("harvest", "b", "area", "unconvertible", "n/a", None),
        ("harvest", "b", "harvest_kg", "too_large", "-1000000000000000.0000", None),
    ]


def test_repeated_migration_does_not_restore_quarantined_orphans(old_folder, store):
    migrate_tables(old_folder, store, {HARVEST: FOREIGN_HARVEST}, allow_lossy=True)
    compact(store, set_orphans_aside=True)
    migrate_tables(old_folder, store, {HARVEST: FOREIGN_HARVEST}, allow_lossy=True)
    assert store.current().number == 2 and store.read(HARVEST).isEmpty()


def test_facts_and_lossy_values_are_committed_atomically(
    old_folder, store, monkeypatch
):
    def fail_on_lossy_values_append(transaction, table, *args):
        if table is LOSSY_VALUES:
            raise OSError("stopped")
        original_append(transaction, table, *args)

    original_append = Transaction.append
    monkeypatch.setattr(Transaction, "append", fail_on_lossy_values_append)
    with pytest.raises(OSError, match="stopped"):
        migrate_tables(old_folder, store, {HARVEST: FOREIGN_HARVEST}, allow_lossy=True)
    assert store.read(HARVEST).isEmpty()


def test_dropping_existing_rows_requires_allow_replacing(old_folder, store):
    append(store, CATEGORIES, [(3, None)])
    migrate_tables(old_folder, store, {CATEGORIES: FOREIGN_CATEGORIES})
    append(store, CATEGORIES, [(3, None), (9, "herbs")])
    with pytest.raises(
        TargetConflictError, match="categories has 2 rows that the source lacks"
    ):
        migrate_tables(old_folder, store, {CATEGORIES: FOREIGN_CATEGORIES})
    assert store.read(CATEGORIES).count() == 4
    migrate_tables(
        old_folder, store, {CATEGORIES: FOREIGN_CATEGORIES}, allow_replacing=True
    )
    assert values(store.read(CATEGORIES)) == [(2, "叶菜 "), (3, None)]


def test_wide_decimals_are_validated_without_overflowing_casts(spark):
    strings = ["999999999999999.9999", "-1000000000000000", "-0.0009", "2.5"]
    wide_decimals = pa.array([*map(Decimal, strings), None], pa.decimal128(38, 9))
    source_df = spark.createDataFrame(
        pa.table({"row_id": list("abcde"), "area": wide_decimals})
    )
    converted_df = cast_to_store_schema(source_df, HARVEST)
    assert "try_cast" not in converted_df._jdf.queryExecution().analyzed().toString()
    assert [
        (row.area, [loss.problem for loss in row.losses])
        for row in converted_df.collect()
    ] == [
        (Decimal("999999999999999.999"), ["too_fine"]),
        (None, ["too_large"]),
        (0, ["too_fine"]),
        (2.5, []),
        (None, []),
    ]


def test_large_day_partition_from_single_file_is_written_by_multiple_tasks(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(execution, "BROADCAST_LIMIT_BYTES", 10)
    monkeypatch.setattr(placement, "CELLS_PER_TASK", 100 * len(MOVEMENTS.columns))
    rows = [{"row_id": f"{number:03d}", "stamp": "2016041508"} for number in range(600)]
    source = TableFolder(spark, write_tables(tmp_path / "source", {MOVEMENTS: rows}))
    migrate_tables(source, store, {MOVEMENTS: ForeignTable()})
    stored_df = store.read(MOVEMENTS)
    assert values(stored_df, "row_id") == [(row["row_id"],) for row in rows]
    rows_per_file = [
        count for _, count in stored_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert len(rows_per_file) == 6 and max(rows_per_file) < 200


def largest_shuffle(plan) -> int:
    """Return the maximum number of rows written by any shuffle exchange in an executed plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return largest_shuffle(plan.executedPlan())
    if node_name == "InMemoryTableScan":
        return largest_shuffle(plan.relation().cachedPlan())
    if node_name.endswith("QueryStage"):
        return largest_shuffle(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_name == "Exchange"
        else 0
    )
    children = map(plan.children().apply, range(plan.children().size()))
    return max([records_written, *map(largest_shuffle, children)])


@pytest.mark.parametrize("broadcast_bytes", [100, -1])
def test_join_with_large_upload_ledger_does_not_shuffle_all_fact_rows(
    spark, store, tmp_path, monkeypatch, broadcast_bytes
):
    upload_days = [(f"u{number % 20}", 15) for number in range(2000)] + [
        ("lost", 16),
        (None, 17),
    ]
    tables = {
        UPLOADS: [(f"u{number}", "2016041508") for number in range(20)]
        + [(None, "2016041708")],
        HARVEST: [
            {"upload_id": upload_id, "stamp": f"201604{day}08"}
            for upload_id, day in upload_days
        ],
    }
    source = TableFolder(spark, write_tables(tmp_path / "source", tables))
    dataframe_cls = type(spark.range(1))
    shuffle_row_counts = []
    original_collect = dataframe_cls.collect

    def collect_and_record(df):
        rows = original_collect(df)
        shuffle_row_counts.append(
            largest_shuffle(df._jdf.queryExecution().executedPlan())
        )
        return rows

    monkeypatch.setattr(execution, "WEIGHED_LIMIT_BYTES", broadcast_bytes)
    monkeypatch.setattr(dataframe_cls, "collect", collect_and_record)
    migrate_tables(source, store, dict.fromkeys(tables, ForeignTable()))
    assert 20 <= max(shuffle_row_counts) < 100
    unsettled_folders = store.current().unsettled_folders(HARVEST)
    assert sorted(folder[-10:] for folder in unsettled_folders) == [
        "2016-04-16",
        "2016-04-17",
    ]
    assert store.current().read_facts(HARVEST).count() == 2000
    with store.transaction() as transaction:
        transaction.retract(HARVEST, source.read(UPLOADS).select("upload_id"))
    assert max(shuffle_row_counts) < 100 and store.read(HARVEST).count() == 2
