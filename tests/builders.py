"""Builders for small test tables and workbooks. All names and values are synthetic."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cropledger.sources.store import Store
from cropledger.tables import (
    CATEGORIES,
    FACT_TABLES,
    OUTBOUND_PRODUCTS,
    PRODUCTS,
    QUANTITY_TYPE,
    TOTAL_TYPE,
    UPLOADS,
    Table,
)

SHEET_NAMES = {
    "harvest": "表2.1毛菜采摘表",
    2: "表2.2精品菜加工表",
    3: "表2.3商品菜加工表",
    4: "表2.4精品菜总库存表",
    5: "表2.4.1精品菜调拨入库表",
    6: "表2.5商品菜总库存表",
    7: "表2.5.1商品菜调拨入库表",
    8: "表2.6精品菜出库表",
    9: "表2.6.1精品菜团购出库表",
    10: "表2.6.2精品菜调拨出库表",
    11: "表2.7商品菜出库表",
    12: "表2.7.1商品菜调拨出库表",
    13: "表2.7.2当日商品菜出库表",
    "forecast": "表2.8预计出菜表",
}

# Product 1006 has a null category, 1007 an unknown category and 1008 a category with a null name.
# Product 9999 is not in any catalogue.
CATALOGUE_ROWS = {
    CATEGORIES: [(1, "根茎类"), (2, "叶菜"), (3, "果菜"), (7, "叶菜"), (8, None)],
    PRODUCTS: [
        ("1001", "carrot", 1),
        ("1002", "spinach", 2),
        ("1003", "tomato", 3),
        ("1004", "radish", 1),
        ("1005", "lettuce", 7),
        ("1006", "chive", None),
        ("1007", "leek", 99),
        ("1008", None, 8),
    ],
    OUTBOUND_PRODUCTS: [("1001",), ("2001",), ("2001",), (None,)],
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    QUANTITY_TYPE: pa.decimal128(18, 3),
    TOTAL_TYPE: pa.decimal128(38, 3),
}


def make_arrow_table(
    table: Table, rows: Iterable[tuple | dict], columns: str = ""
) -> pa.Table:
    """Build an Arrow table from dicts or tuples in ``columns`` order; omitted values are null."""
    column_names = columns.split() or list(table.columns)
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]

    def build_column(name: str, dtype: str) -> pa.Array:
        values = [record.get(name) for record in records]
        if dtype in (QUANTITY_TYPE, TOTAL_TYPE):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[dtype])

    return pa.table(
        {name: build_column(name, dtype) for name, dtype in table.columns.items()}
    )


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[tuple | dict], columns: str = ""
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows, columns))


def append(store: Store, table: Table, rows: Iterable[tuple | dict]) -> None:
    with store.transaction() as transaction:
        transaction.append(table, make_df(store.spark, table, rows))


def format_row_ids(df: DataFrame) -> str:
    """Concatenate the sorted row IDs into a single string."""
    return "".join(row_id for (row_id,) in values(df, "row_id"))


def write_tables(folder: Path, tables: Mapping[Table, Iterable[tuple | dict]]) -> str:
    """Write tables to Parquet without lineage columns, as an external system would."""
    lineage_columns = {
        UPLOADS: ["path", "modified_at"],
        **dict.fromkeys(FACT_TABLES, ["row_no"]),
    }
    folder.mkdir(exist_ok=True)
    for table, rows in tables.items():
        arrow_table = make_arrow_table(table, rows).drop_columns(
            lineage_columns.get(table, [])
        )
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def values(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect rows as sorted tuples, converting decimals to floats for comparison with literals."""
    rows = (
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in df.select(*columns.split()).collect()
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_workbook(sheets: Mapping[int | str, list[list]]) -> bytes:
    """Serialize a workbook as JSON. Sheets are keyed by tag, table name or literal sheet name."""
    sheet_records = [
        {"name": SHEET_NAMES.get(key, key), "rows": rows}
        for key, rows in sheets.items()
    ]
    return json.dumps({"sheets": sheet_records}, ensure_ascii=False).encode()


def make_sheet_rows(
    sheets: Mapping[int | str, list[list]],
    upload_id: str = "u",
    layout: str = "v3",
    farm: str = "北京",
) -> list[tuple]:
    """Build the ``sheet_rows`` records for a workbook. Sheets are keyed as in ``make_workbook``."""
    upload_metadata = upload_id, "2016041521", farm, make_report_filename(farm), layout
    return [
        (
            *upload_metadata,
            SHEET_NAMES.get(key, key),
            row_no,
            [None if c is None else str(c) for c in cells],
        )
        for key, rows in sheets.items()
        for row_no, cells in enumerate(rows)
    ]


def make_small_workbook(kg: float) -> bytes:
    """Build a workbook with one row per fact table, a header row and an unknown-product row."""
    return make_workbook(
        {
            "harvest": [
                ["序号", "品名代码"],
                [1, 1001, "", "", "A1", "", "Li", kg, 0, "PO1"],
            ],
            4: [[1001, "", "", kg, 5, 0, 2, 0, 0], [9999, "", "", 1, 1, 1, 1, 1, 1]],
            "forecast": [[1001, "", "", 6]],
        }
    )


def make_report_filename(farm: str = "北京", stamp: str = "2016041521") -> str:
    return f"{farm}农场{stamp}每日采收表.xls"


def make_landing_file_row(
    path: str, content: bytes, offset_minutes: float = 0
) -> tuple:
    """Build a ``landing_files`` row modified ``offset_minutes`` after 2016-04-16 00:00 UTC."""
    modified_at = datetime(2016, 4, 16, tzinfo=timezone.utc) + timedelta(
        minutes=offset_minutes
    )
    return path, modified_at, len(content), content


def drop(path: Path, content: bytes, modified: float | None = None) -> None:
    """Write a file to a drop folder, optionally setting its modification time in epoch seconds."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    if modified:
        os.utime(path, (modified, modified))
