"""Repartition rows for writing: one file per small period, many tasks per large period.

Each task sorts its rows before writing. Rebalancing sizes partitions by compressed bytes, which
works well for narrow tables. Rows of wide tables are mostly null and take ten times that space in
the sort, so they are partitioned by row count instead.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, pmod, size, try_element_at

from cropledger.execution import is_source_small
from cropledger.sources.periods import (
    get_period_column_name,
    count_rows_by_period,
    storage_period,
)
from cropledger.tables import Table

WIDE_TABLE_COLUMN_THRESHOLD = 20
# Corresponds to about 130 MB of sort memory.
CELLS_PER_TASK = 12_000_000


def repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Conform ``rows`` to the table schema, add the period column and repartition for writing."""
    rows = table.conform(rows).withColumn(
        get_period_column_name(table), storage_period(table)
    )
    if table.grain is None:
        return rows.hint("rebalance")
    if len(table.columns) >= WIDE_TABLE_COLUMN_THRESHOLD and not is_source_small(rows):
        return _repartition_by_row_count(table, rows)
    return rows.hint("rebalance", get_period_column_name(table))


def _repartition_by_row_count(table: Table, rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` according to the row count of each period.

    Periods are keyed by hash for fast lookup. The collected counts are bounded by the number of dates.
    """
    period_hash = F.hash(get_period_column_name(table))
    row_counts = dict(
        count_rows_by_period(table, rows)
        .groupBy(period_hash)
        .sum("row_count")
        .collect()
    )
    if not row_counts:
        return rows
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    assignments = _assign_periods_to_tasks(
        row_counts, CELLS_PER_TASK // len(table.columns), parallelism
    )
    map_entries = (
        f"{key}, array({', '.join(map(str, task_ids))})"
        for key, task_ids in assignments.items()
    )
    candidate_ids = try_element_at(expr(f"map({', '.join(map_entries)})"), period_hash)
    task_id = get(
        candidate_ids, pmod(F.hash(*list(table.columns)[:2]), size(candidate_ids))
    )
    return rows.repartitionById(max(map(max, assignments.values())) + 1, task_id)


def _assign_periods_to_tasks(
    row_counts: Mapping[int, int], max_chunk_rows: int, parallelism: int
) -> dict[int, list[int]]:
    """Split periods into equal chunks of up to ``max_chunk_rows`` and assign each a task ID.

    Every task receives fewer than twice ``max_chunk_rows`` rows.
    """
    rows_per_task, assignments, offset = (
        min(max_chunk_rows, ceil(sum(row_counts.values()) / parallelism)),
        {},
        0,
    )
    for key, row_count in sorted(row_counts.items()):
        num_chunks = ceil(row_count / max_chunk_rows)
        assignments[key] = [
            (offset + row_count * i // num_chunks) // rows_per_task
            for i in range(num_chunks)
        ]
        offset += row_count
    return assignments
