"""Names and schemas of the tables that the library reads and writes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum
from typing import Protocol

from pyspark.sql import DataFrame

QUANTITY_TYPE = "decimal(18,3)"
TOTAL_TYPE = "decimal(38,3)"


class Grain(Enum):
    """Partition granularity. Each value is the length of the period's ISO date string."""

    DAY = len("yyyy-MM-dd")
    MONTH = len("yyyy-MM")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    A write creates one folder per ``grain`` period, regardless of data volume. Large tables and
    tables overwritten by day are partitioned by day; the rest are partitioned by month to avoid
    small files. Within a file, rows are ``sorted_by`` the columns that readers filter on, so that
    Parquet statistics enable data skipping.
    """

    name: str
    columns: Mapping[str, str]
    grain: Grain | None = None
    sorted_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def conform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Cast ``df`` to this schema, with nulls for missing columns, and append ``keep`` columns."""
        input_columns = set(df.columns)
        return df.selectExpr(
            *(
                f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            ),
            *keep,
        )


class TableSource(Protocol):
    """A source that tables can be read from, such as a folder, a store or a database."""

    def read(self, table: Table) -> DataFrame:
        """Read all rows of ``table``."""


def _columns_of_type(dtype: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, dtype)


FORECAST_DAYS = tuple(f"day_{n}" for n in range(1, 6))
FORECAST_WEEKDAYS = tuple(f"next_week_{n}" for n in range(1, 8))
FORECAST_MONTHS = tuple(f"month_{n}" for n in range(1, 4))
STOCK_MEASURES = (
    "premium_stock",
    "premium_out",
    "standard_stock",
    "standard_out",
    "forecast_tomorrow",
)
SNAPSHOT_MEASURES = ("premium_processed", "standard_processed", *STOCK_MEASURES)
REPORT_MEASURES = ("harvest_kg", *STOCK_MEASURES)

# Catalogues.

PRODUCTS = Table(
    "products",
    {"product_code": "string", "product_name": "string", "category_id": "bigint"},
)
CATEGORIES = Table("categories", {"category_id": "bigint", "category_name": "string"})
OUTBOUND_PRODUCTS = Table("outbound_products", {"product_code": "string"})
CATALOGUES = (PRODUCTS, CATEGORIES, OUTBOUND_PRODUCTS)

# Inputs.

LANDING_FILES = Table(
    "landing_files",
    {
        "path": "string",
        "modified_at": "timestamp",
        "size_bytes": "bigint",
        "content": "binary",
    },
)
SHEET_ROWS = Table(
    "sheet_rows",
    {
        **_columns_of_type(
            "string", "upload_id", "stamp", "farm", "filename", "layout", "sheet_name"
        ),
        "row_no": "int",
        "cells": "array<string>",
    },
)
ARCHIVE_ROWS = Table("archive_rows", SHEET_ROWS.columns)
FARM_SNAPSHOTS = Table(
    "farm_snapshots",
    {
        **_columns_of_type("string", "farm", "product_code", "stamp"),
        **_columns_of_type(QUANTITY_TYPE, *SNAPSHOT_MEASURES),
    },
    grain=Grain.DAY,
)
REPORT_REQUESTS = Table(
    "report_requests",
    {
        "request_id": "bigint",
        "requested_at": "timestamp",
        **_columns_of_type(
            "string", "farm_param", "day_param", "category_param", "page_param"
        ),
    },
)

# The upload ledger and fact tables. Lineage columns record where a row was imported from; they are
# null for rows migrated from another system.

LINEAGE_COLUMNS = ("path", "modified_at", "row_no")
UPLOADS = Table(
    "uploads",
    {
        **_columns_of_type("string", "upload_id", "stamp", "farm", "filename", "path"),
        "modified_at": "timestamp",
    },
    grain=Grain.MONTH,
    sorted_by=("stamp",),
)
_COMMON_FACT_COLUMNS = {
    **_columns_of_type("string", "row_id", "upload_id"),
    "row_no": "int",
    **_columns_of_type("string", "stamp", "farm", "product_code"),
}
HARVEST = Table(
    "harvest",
    {
        **_COMMON_FACT_COLUMNS,
        **_columns_of_type(
            "string", "sheet", "plot", "harvest_date", "picker", "production_order"
        ),
        **_columns_of_type(QUANTITY_TYPE, "harvest_kg", "residue_kg", "area"),
    },
    grain=Grain.DAY,
    sorted_by=("farm",),
)
MOVEMENTS = Table(
    "movements",
    {
        **_COMMON_FACT_COLUMNS,
        "sheet": "int",
        "premium_processed_1": QUANTITY_TYPE,
        "premium_processed_2": QUANTITY_TYPE,
        "premium_processed_3": QUANTITY_TYPE,
        "premium_processed": QUANTITY_TYPE,
        "standard_processed": QUANTITY_TYPE,
        "standard_waste": QUANTITY_TYPE,
        "premium_opening": QUANTITY_TYPE,
        "premium_stock_local_in": QUANTITY_TYPE,
        "premium_stock_transfer_in": QUANTITY_TYPE,
        "premium_stock_out": QUANTITY_TYPE,
        "expired_loss": QUANTITY_TYPE,
        "premium_stock": QUANTITY_TYPE,
        "premium_transfer_in": QUANTITY_TYPE,
        "transfer_loss": QUANTITY_TYPE,
        "premium_origin": "string",
        "transfer_order": "string",
        "standard_opening": QUANTITY_TYPE,
        "standard_stock_local_in": QUANTITY_TYPE,
        "standard_stock_transfer_in": QUANTITY_TYPE,
        "standard_stock_out": QUANTITY_TYPE,
        "standard_stock": QUANTITY_TYPE,
        "standard_transfer_in": QUANTITY_TYPE,
        "standard_origin": "string",
        "premium_out_picked": QUANTITY_TYPE,
        "premium_out_group": QUANTITY_TYPE,
        "premium_out_transfer": QUANTITY_TYPE,
        "premium_out": QUANTITY_TYPE,
        "vip_kg": QUANTITY_TYPE,
        "vip_customer": "string",
        "catering_kg": QUANTITY_TYPE,
        "catering_customer": "string",
        "gift_kg": QUANTITY_TYPE,
        "gift_customer": "string",
        "sales_order": "string",
        "premium_transfer_out": QUANTITY_TYPE,
        "premium_destination": "string",
        "standard_out_daily": QUANTITY_TYPE,
        "standard_out_transfer": QUANTITY_TYPE,
        "standard_out": QUANTITY_TYPE,
        "standard_transfer_out": QUANTITY_TYPE,
        "standard_destination": "string",
        "standard_sold": QUANTITY_TYPE,
    },
    grain=Grain.DAY,
    sorted_by=("sheet",),
)
FORECAST = Table(
    "forecast",
    {
        **_COMMON_FACT_COLUMNS,
        **_columns_of_type("string", "sheet", "product_name", "category_name"),
        **_columns_of_type(
            QUANTITY_TYPE,
            *FORECAST_DAYS,
            *FORECAST_WEEKDAYS,
            "next_week_total",
            *FORECAST_MONTHS,
        ),
    },
    grain=Grain.MONTH,
    sorted_by=("stamp",),
)
FACT_TABLES = (HARVEST, MOVEMENTS, FORECAST)

# Compaction moves fact rows with no matching upload in the ledger to these tables.
ORPHAN_TABLES = {
    table: replace(
        table, name=f"orphaned_{table.name}", grain=Grain.MONTH, sorted_by=("stamp",)
    )
    for table in FACT_TABLES
}

# The detected layout that was used to load each archived workbook.
WORKBOOK_LAYOUTS = Table(
    "workbook_layouts",
    _columns_of_type("string", "upload_id", "stamp", "layout"),
    grain=Grain.MONTH,
)

# Quarantine.

REFUSED_FILES = Table(
    "refused_files",
    {
        "path": "string",
        "modified_at": "timestamp",
        **_columns_of_type("string", "filename", "reason", "error"),
    },
    grain=Grain.MONTH,
)
REFUSED_ROWS = Table(
    "refused_rows",
    {
        "upload_id": "string",
        "sheet_name": "string",
        "row_no": "int",
        "filename": "string",
        "cells": "array<string>",
        "reason": "string",
        # Columns needed to revalidate the row without its source workbook.
        **_columns_of_type("string", "stamp", "farm", "sheet_form"),
    },
    grain=Grain.MONTH,
    sorted_by=("stamp",),
)
# Source values that a migration could not store losslessly.
LOSSY_VALUES = Table(
    "lossy_values",
    _columns_of_type(
        "string", "table_name", "row_id", "column_name", "problem", "source_value"
    ),
    sorted_by=("table_name",),
)

# Tables derived from the facts.

_FARM_DAY_PRODUCT_COLUMNS = {
    "farm": "string",
    "report_date": "date",
    "product_code": "string",
}
SNAPSHOTS = Table(
    "snapshots",
    {
        **_columns_of_type("string", "farm", "product_code", "stamp"),
        **_columns_of_type(TOTAL_TYPE, *SNAPSHOT_MEASURES),
    },
    grain=Grain.DAY,
)
LATEST_HARVEST = Table(
    "latest_harvest",
    {
        **_FARM_DAY_PRODUCT_COLUMNS,
        "stamp": "string",
        "line_count": "bigint",
        "harvest_kg": TOTAL_TYPE,
    },
    grain=Grain.DAY,
)
MERGED_UPLOADS = Table(
    "merged_uploads", {"upload_id": "string", "report_date": "date"}, grain=Grain.MONTH
)
LATEST_SNAPSHOTS = Table(
    "latest_snapshots",
    {
        **_FARM_DAY_PRODUCT_COLUMNS,
        "stamp": "string",
        **_columns_of_type(QUANTITY_TYPE, *SNAPSHOT_MEASURES),
    },
    grain=Grain.DAY,
)
DAILY_REPORTS = Table(
    "daily_reports",
    {
        "report_date": "date",
        "seq": "int",
        **_columns_of_type("string", "product_code", "product_name", "category_name"),
        **_columns_of_type(TOTAL_TYPE, *REPORT_MEASURES),
    },
    grain=Grain.DAY,
)
TRANSFER_LEGS = Table(
    "transfer_legs",
    {
        **_FARM_DAY_PRODUCT_COLUMNS,
        **_columns_of_type("string", "row_id", "grade", "direction", "transfer_order"),
        "kg": QUANTITY_TYPE,
    },
    grain=Grain.DAY,
)
TRANSFER_PAIRS = Table(
    "transfer_pairs",
    {
        **_columns_of_type(
            "string", "dispatch_id", "receipt_id", "grade", "transfer_order"
        ),
        **_columns_of_type("string", "product_code", "origin", "destination"),
        "transit_days": "int",
        **_columns_of_type(QUANTITY_TYPE, "sent_kg", "received_kg"),
        "report_date": "date",
    },
    grain=Grain.DAY,
)
UPLOAD_TALLIES = Table(
    "upload_tallies",
    {
        "report_date": "date",
        **_columns_of_type("string", "farm", "stamp", "name_key"),
        "upload_count": "bigint",
    },
    grain=Grain.DAY,
)
UPLOAD_ACTIVITY = Table(
    "upload_activity",
    {
        "report_date": "date",
        **_columns_of_type(
            "bigint", "upload_count", "file_count", "farm_count", "revising_farms"
        ),
        "last_stamp": "string",
    },
)

# Tables that jobs append to, which therefore need compaction.
APPEND_ONLY_TABLES = (
    UPLOADS,
    *FACT_TABLES,
    *ORPHAN_TABLES.values(),
    WORKBOOK_LAYOUTS,
    REFUSED_FILES,
    REFUSED_ROWS,
    MERGED_UPLOADS,
    TRANSFER_LEGS,
    TRANSFER_PAIRS,
    UPLOAD_TALLIES,
)
