"""Jobs for copying tables and correcting stored facts.

Corrections are copy-on-write: they write a new copy and then switch readers to it. A job that fails
before the switch leaves the old table untouched.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cropledger.functions.stamps import date_text
from cropledger.sources.catalogues import Catalogues
from cropledger.sources.folder import TableFolder
from cropledger.sources.store import Store
from cropledger.tables import FORECAST, HARVEST, Table, TableSource


def copy_tables(source: TableSource, store: Store, tables: Iterable[Table]) -> None:
    """Overwrite the store's ``tables`` with copies of those in ``source``."""
    with store.transaction() as transaction:
        transaction.together(
            *(
                partial(transaction.replace, table, source.read(table))
                for table in tables
            )
        )


def adopt_tables(folder: TableFolder, store: Store, tables: Iterable[Table]) -> None:
    """Register existing tables with the store in place, without copying or modifying them."""
    with store.transaction() as transaction:
        for table in tables:
            transaction.adopt(table, folder.path(table))


def backfill_harvest_dates(store: Store) -> None:
    """Set each harvest row's ``harvest_date`` to the date in its stamp, without a shuffle."""
    with store.transaction() as transaction:
        transaction.update(HARVEST, {"harvest_date": date_text("stamp")})


def with_catalogue_names(forecast_df: DataFrame, catalogues: Catalogues) -> DataFrame:
    """Apply current catalogue names to matching forecast rows and add an ``outcome`` to every row."""
    current_names_df = catalogues.categorised_products().selectExpr(
        "product_code", "struct(product_name, category_name) AS names"
    )
    outcome_sql = """CASE WHEN names IS NULL THEN 'not_in_catalogue'
                      WHEN product_name <=> names.product_name
                       AND category_name <=> names.category_name THEN 'unchanged'
                      WHEN product_name IS NULL AND category_name IS NULL THEN 'filled'
                      ELSE 'renamed' END"""
    updates = {
        name: expr(f"if(names IS NULL, {name}, names.{name})")
        for name in ("product_name", "category_name")
    }
    joined_df = forecast_df.join(current_names_df, "product_code", "left")
    return joined_df.withColumns({**updates, "outcome": expr(outcome_sql)}).drop(
        "names"
    )


def refresh_forecast_names(store: Store, catalogues: Catalogues) -> DataFrame:
    """Refresh the denormalized product and category names on forecast rows from the catalogues.

    Returns the updated rows, read back from the store, with their ``outcome``. That column is
    written to the new files but is not in the forecast table's schema, so its readers do not see it.
    """
    annotated_table = replace(
        FORECAST, columns={**FORECAST.columns, "outcome": "string"}
    )
    with store.transaction() as transaction:
        transaction.replace(
            annotated_table,
            with_catalogue_names(transaction.read(FORECAST), catalogues),
        )
    return transaction.read(annotated_table)
