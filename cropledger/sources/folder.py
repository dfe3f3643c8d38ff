"""Read tables stored as plain Parquet in a single folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cropledger.tables import Table


@dataclass(frozen=True)
class TableFolder:
    """A folder in which each table is a file or subfolder named ``<table>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, table: Table) -> str:
        """Return the path of ``table``."""
        return self._location(table.name)

    def read(self, table: Table) -> DataFrame:
        """Read ``table`` with its declared schema, avoiding a schema inference job."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def read_named(self, name: str, partition_column: str | None = None) -> DataFrame:
        """Read a table by name, inferring its schema. File reads ignore ``partition_column``."""
        return self.spark.read.parquet(self._location(name))

    def _location(self, name: str) -> str:
        return f"{str(self.root).rstrip('/')}/{name}.parquet"
