"""Shared DataFrame helpers for the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    from_json,
    inline,
    length,
    lit,
    lower,
    octet_length,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from cropledger.execution import BROADCAST_LIMIT_BYTES, estimate_source_bytes
from cropledger.sources.filesystem import FileSystem
from cropledger.sources.scratch import create_scratch_folder

_TARGET_FILE_BYTES = 16 << 20
_MIN_FILES = 24

_tracked_table_paths: ContextVar[list[str]] = ContextVar("collected_folders")


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions. Null text becomes empty."""
    return docs.select(
        docs[id_col].alias("doc_id"), or_empty(docs[text_col]).alias("text")
    )


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, regardless of locale or Unicode version."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def get_unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def collection_literal(value: Sequence | dict, data_type: ArrayType | str) -> Column:
    """Build a single literal from a list or dict. ``lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small literal DataFrame. Unlike ``createDataFrame``, it starts no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(collection_literal(records, ArrayType(schema)))
    )


def estimate_file_count(source_df: DataFrame) -> int:
    """Return the output file count: one per shuffle partition, or fewer to avoid small files."""
    n_partitions = get_shuffle_partitions(source_df.sparkSession)
    n_files = max(estimate_source_bytes(source_df) // _TARGET_FILE_BYTES, _MIN_FILES)
    return n_files if 4 * n_files <= n_partitions else n_partitions


def repartition_for_write(rows: DataFrame, source_df: DataFrame) -> DataFrame:
    """Repartition a shuffled result no larger than ``source_df`` using ``estimate_file_count``."""
    n_files = estimate_file_count(source_df)
    return (
        rows.repartition(n_files)
        if n_files < get_shuffle_partitions(rows.sparkSession)
        else rows
    )


def materialize(rows: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``rows`` to shared scratch storage and return a DataFrame that reads them back.

    The table survives executor loss and is kept after the call because results are read from it.
    ``options`` are passed to both the Parquet writer and reader.
    """
    path = create_scratch_folder(rows.sparkSession, purpose)
    _tracked_table_paths.get([]).append(path)
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).options(**options).parquet(path)


class TempTableTracker:
    """Track temporary tables written by ``materialize`` so the caller can clean them up."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self.folders: list[str] = []

    @contextmanager
    def collecting(self) -> Iterator[None]:
        """Record the tables that the current thread materializes inside the ``with`` block."""
        token = _tracked_table_paths.set(self.folders)
        try:
            yield
        finally:
            _tracked_table_paths.reset(token)

    def free(self) -> None:
        """Delete the tracked tables, invalidating any DataFrames that read from them."""
        while self.folders:
            path = self.folders.pop()
            FileSystem(self._spark, path).remove(path)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a join strategy hint to a narrow, materialized table before joining it to documents.

    Use a broadcast join if its files are small, and otherwise a sort-merge join, which can spill.
    """
    is_broadcastable = estimate_source_bytes(df) <= BROADCAST_LIMIT_BYTES
    return df.hint("broadcast" if is_broadcastable else "merge")
