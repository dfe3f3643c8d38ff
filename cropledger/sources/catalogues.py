"""Product catalogues, prepared as lookup tables for joins with large tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cropledger.execution import broadcast_if_source_small, is_source_small
from cropledger.layouts import Catalogue
from cropledger.tables import CATEGORIES, OUTBOUND_PRODUCTS, PRODUCTS, TableSource


class Catalogues:
    """Lookups with one row per product code; ``products`` and ``categories`` have unique keys.

    Each lookup re-reads its source tables, so a running stream picks up catalogue changes.
    """

    def __init__(self, source: TableSource) -> None:
        self._source = source

    def products(self) -> DataFrame:
        """Return all products, with ``product_name`` and ``category_id``."""
        return broadcast_if_source_small(self._source.read(PRODUCTS))

    def categorised_products(self) -> DataFrame:
        """Return products whose category exists, with ``product_name`` and ``category_name``."""
        return broadcast_if_source_small(self._members(Catalogue.CATEGORISED_PRODUCTS))

    def mark_members(self, df: DataFrame, *catalogues: Catalogue) -> DataFrame:
        """Add an ``in_<catalogue>`` flag per catalogue: true if it has the product code, else null.

        The categorised products catalogue also adds ``product_name`` and ``category_name``. The
        catalogues are merged first, so ``df`` is joined only once; a small lookup table is built in
        a single task and broadcast.
        """
        lookups = (
            self._members(c).withColumn(f"in_{c.value}", lit(True)) for c in catalogues
        )
        unioned = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), lookups
        )
        agg_exprs = (
            F.max(name).alias(name)
            for name in unioned.columns
            if name != "product_code"
        )
        grouped = (
            unioned.coalesce(1) if is_source_small(unioned) else unioned
        ).groupBy("product_code")
        return df.join(
            broadcast_if_source_small(grouped.agg(*agg_exprs)), "product_code", "left"
        )

    def _members(self, catalogue: Catalogue) -> DataFrame:
        if catalogue is Catalogue.CATEGORISED_PRODUCTS:
            categorised = self._source.read(PRODUCTS).join(
                self._source.read(CATEGORIES), "category_id"
            )
            return categorised.select("product_code", "product_name", "category_name")
        table = (
            OUTBOUND_PRODUCTS if catalogue is Catalogue.OUTBOUND_PRODUCTS else PRODUCTS
        )
        return self._source.read(table).select("product_code")
