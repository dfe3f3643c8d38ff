"""Migrate tables from another system, whose names and data types may differ.

Data loss requires an explicit opt-in, whether it is an unmapped column on either side, a lossy cast
or the removal of an existing row. All checks run before any row is written to the target tables.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from contextlib import ExitStack
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    lit,
    md5,
    size,
    struct,
    to_json,
    unhex,
    when,
)

from cropledger.execution import run_concurrently
from cropledger.functions.conversions import convert
from cropledger.sources.scratch import staged_with_figures
from cropledger.sources.store import Store, Transaction
from cropledger.tables import (
    FARM_SNAPSHOTS,
    LOSSY_VALUES,
    LINEAGE_COLUMNS,
    ORPHAN_TABLES,
    Table,
)

_LOSS_SCHEMA = "struct<column_name: string, problem: string, source_value: string>"
_LOSSLESS_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"}


class LossyValuesError(ValueError):
    """Some values cannot be cast losslessly to the target schema. The store is unchanged."""


class TargetConflictError(ValueError):
    """The store holds rows that the source lacks. Nothing was changed."""


class NamedTableSource(Protocol):
    """A directory or database whose tables can be read by name, with their source schema."""

    def read_named(self, name: str, partition_column: str | None = None) -> DataFrame:
        """Read the whole table, using ``partition_column`` if needed to parallelize the read."""


@dataclass(frozen=True)
class ForeignTable:
    """Mapping between a target table and its counterpart in the source system.

    Attributes:
        name: The source table name, if it differs from the target's.
        columns: Target-to-source column names, for the columns whose names differ.
        absent: Target columns that the source does not have; they are stored as null.
        partition_column: The source column used to range-partition the read across tasks.
            Defaults to the timestamp column; catalogues have none and are read by a single task.
        ignored: Source columns that are deliberately not migrated.
    """

    name: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)
    absent: Collection[str] = ()
    partition_column: str | None = None
    ignored: Collection[str] = ()


def read_source_table(
    source: NamedTableSource, table: Table, table_mapping: ForeignTable
) -> DataFrame:
    """Read a table with target column names and source types. Raises if a column would be lost."""
    if unknown := sorted(
        {*table_mapping.columns, *table_mapping.absent} - set(table.columns)
    ):
        raise ValueError(f"{table.name} has no columns {', '.join(unknown)}")
    column_map = {
        c: table_mapping.columns.get(c, c)
        for c in table.columns
        if c not in table_mapping.absent
    }
    source_name = table_mapping.name or table.name
    df = source.read_named(
        source_name, table_mapping.partition_column or column_map.get("stamp")
    )
    source_positions = {column.lower(): i for i, column in enumerate(df.columns)}
    positions = {
        target_col: source_positions.get(source_col.lower())
        for target_col, source_col in column_map.items()
    }
    optional = set(LINEAGE_COLUMNS) - set(table_mapping.columns)
    if missing := [
        column_map[c] for c, i in positions.items() if i is None and c not in optional
    ]:
        raise ValueError(
            f"{source_name} lacks {', '.join(missing)}; map them or declare them absent"
        )
    unmapped = (
        column for i, column in enumerate(df.columns) if i not in positions.values()
    )
    if extra := [
        c for c in unmapped if c.lower() not in map(str.lower, table_mapping.ignored)
    ]:
        raise ValueError(
            f"{source_name} also has {', '.join(extra)}; map them or declare them ignored"
        )
    positional_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    return positional_df.selectExpr(
        *(f"c{i} AS {c}" for c, i in positions.items() if i is not None)
    )


def cast_to_store_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast rows to the schema of ``table`` and add a ``losses`` array describing any lossy casts.

    The array is populated only for the few rows that have a lossy value.
    """
    conversions = {
        column.name: convert(
            col(column.name), column.dataType, table.columns[column.name]
        )
        for column in df.schema
        if column.dataType.simpleString() != table.columns[column.name]
    }

    def build_loss_struct(column: str) -> Column:
        problem = conversions[column].problem
        return when(
            problem.isNotNull(), struct(lit(column), problem, column).cast(_LOSS_SCHEMA)
        )

    losses = array().cast(f"array<{_LOSS_SCHEMA}>")
    if conversions:
        is_lossy = coalesce(
            *(result.problem for result in conversions.values())
        ).isNotNull()
        loss_structs = array_compact(array(*map(build_loss_struct, conversions)))
        losses = when(is_lossy, loss_structs).otherwise(losses)
    cast_columns = {column: result.value for column, result in conversions.items()}
    return table.conform(
        df.withColumns({"losses": losses, **cast_columns}), keep=["losses"]
    )


def _extract_lossy_values(df: DataFrame, table: Table) -> DataFrame:
    """Explode ``losses``, keyed by first column (farm snapshots have no ID: farm, code, stamp)."""
    key_columns = list(table.columns)[: 3 if table is FARM_SNAPSHOTS else 1]
    id_columns = lit(table.name).alias("table_name"), concat_ws(
        "/", *key_columns
    ).alias("row_id")
    return df.select(*id_columns, inline("losses"))


def _get_storage_tables(transaction: Transaction, table: Table) -> list[Table]:
    """Return whichever of ``table`` and its orphan table have stored data."""
    return [
        t for t in (table, ORPHAN_TABLES.get(table)) if t and transaction.folders(t)
    ]


def _count_row_differences(
    transaction: Transaction, table: Table, df: DataFrame
) -> Row:
    """Count stored rows missing from ``df`` and new rows in ``df``, shuffling only row hashes."""
    stored_df = reduce(
        DataFrame.union, map(transaction.read, _get_storage_tables(transaction, table))
    )
    row_hash = unhex(
        md5(to_json(struct(*table.columns), _LOSSLESS_JSON_OPTIONS))
    ).alias("digest")
    deltas = stored_df.select(row_hash, lit(-1).alias("change")).union(
        df.select(row_hash, lit(1))
    )
    net_changes = deltas.groupBy("digest").agg(F.sum("change").alias("change"))
    return net_changes.selectExpr(
        "coalesce(sum(greatest(-change, 0)), 0) AS lacking",
        "coalesce(sum(greatest(change, 0)), 0) AS new",
    ).first()


@dataclass(frozen=True)
class _ValidatedTable:
    """A source table that has been materialized and has passed validation."""

    table: Table
    rows: DataFrame
    loss_count: int
    is_stored: bool

    def stage(self, transaction: Transaction) -> None:
        """Overwrite the target table with these rows and truncate its orphan table, if any."""
        for table in {self.table, *_get_storage_tables(transaction, self.table)}:
            transaction.replace(
                table, self.rows if table is self.table else self.rows.limit(0)
            )


def migrate_tables(
    source: NamedTableSource,
    store: Store,
    mapping: Mapping[Table, ForeignTable],
    allow_lossy: bool = False,
    allow_replacing: bool = False,
) -> int:
    """Overwrite the store's tables with the mapped source tables and return the lossy value count.

    With ``allow_lossy``, a value that does not fit its column is stored as ``convert`` returns it,
    and the original is saved to ``lossy_values``. With ``allow_replacing``, stored rows missing
    from the source are dropped. The migration is atomic and idempotent.
    """
    source_dfs = {
        table: read_source_table(source, table, table_mapping)
        for table, table_mapping in mapping.items()
    }
    with store.transaction() as transaction, ExitStack() as stack:

        def validate_table(table: Table) -> _ValidatedTable:
            aggregates = {
                "losses": F.sum(size("losses")),
                "example": F.max(get("losses", 0)),
            }
            staging_context = staged_with_figures(
                cast_to_store_schema(source_dfs[table], table), **aggregates
            )
            df, metrics = stack.enter_context(staging_context)
            if metrics.losses and not allow_lossy:
                column, problem, value = metrics.example
                raise LossyValuesError(
                    f"{metrics.losses} values of {table.name} would change;"
                    f" for example, {column} {value} is {problem}"
                )
            if not _get_storage_tables(transaction, table):
                return _ValidatedTable(table, df, metrics.losses or 0, is_stored=False)
            missing_count, new_count = _count_row_differences(transaction, table, df)
            if missing_count and not allow_replacing:
                raise TargetConflictError(
                    f"{table.name} has {missing_count} rows that the source lacks"
                )
            return _ValidatedTable(
                table,
                df,
                metrics.losses or 0,
                is_stored=not missing_count and not new_count,
            )

        copies = run_concurrently(
            store.spark, *(partial(validate_table, table) for table in source_dfs)
        )
        writes = [
            partial(copy.stage, transaction) for copy in copies if not copy.is_stored
        ]
        transaction.together(
            *writes, partial(_stage_original_values, transaction, copies)
        )
    return sum(copy.loss_count for copy in copies)


def _stage_original_values(
    transaction: Transaction, copies: Collection[_ValidatedTable]
) -> None:
    """Replace the ``lossy_values`` rows of the migrated tables, retaining those of other tables."""
    lossy_dfs = [
        _extract_lossy_values(copy.rows, copy.table)
        for copy in copies
        if copy.loss_count
    ]
    is_migrated = col("table_name").isin([copy.table.name for copy in copies])
    original_values = reduce(
        DataFrame.union, lossy_dfs, transaction.read(LOSSY_VALUES).filter(~is_migrated)
    )
    if transaction.folders(LOSSY_VALUES):
        if any(_count_row_differences(transaction, LOSSY_VALUES, original_values)):
            transaction.replace(LOSSY_VALUES, original_values)
    elif lossy_dfs:
        transaction.append(LOSSY_VALUES, original_values)
