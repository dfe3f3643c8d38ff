"""Input tables for the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cropledger.jobs.maintenance import adopt_tables
from cropledger.sources.catalogues import Catalogues
from cropledger.sources.folder import TableFolder
from cropledger.sources.scratch import create_scratch_folder
from cropledger.sources.store import Store
from cropledger.tables import SHEET_ROWS, Table


class Inputs(TableFolder):
    """A folder of input tables, with helpers to access catalogues and create scratch stores."""

    @property
    def catalogues(self) -> Catalogues:
        """The catalogues in this folder."""
        return Catalogues(self)

    def sheet_rows(self, *layouts: str) -> DataFrame:
        """Read the decoded sheet rows of workbooks that use one of the given layouts."""
        return self.read(SHEET_ROWS).filter(col("layout").isin(*layouts))

    def new_store(self, *seed_tables: Table) -> Store:
        """Create a store in the shared scratch directory, initialised with ``seed_tables``."""
        store = Store(self.spark, create_scratch_folder(self.spark, "store"))
        adopt_tables(self, store, seed_tables)
        return store
