"""Assign documents to size-balanced shards using a fixed set of virtual slots.

Each record hashes permanently to one of thousands of slots, and a persisted map assigns each slot
to a shard. Growing the corpus or changing the shard count updates a few map entries, and only the
records in those slots move.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from cropledger.llm.frames import (
    collection_literal,
    or_empty,
    get_shuffle_partitions,
    get_unique_column_name,
)
from cropledger.llm.slot_map import N_SLOTS, TOLERANCE, SlotMap, SlotMapHistory

RECORD_OVERHEAD_BYTES = 16


def _compute_slot_totals(
    records: DataFrame, n_slots: int
) -> tuple[list[int], list[int]]:
    """Return the row count and total bytes of each slot."""
    slot_rows = [0] * n_slots
    slot_bytes = [0] * n_slots
    totals = records.groupBy("virtual_slot").agg(count("*"), F.sum("size"))
    for slot, n_rows, n_bytes in totals.collect():
        slot_rows[slot], slot_bytes[slot] = n_rows, n_bytes
    return slot_rows, slot_bytes


def _compute_slot_offsets(slot_map: SlotMap, slot_rows: list[int]) -> list[int]:
    """Return each slot's starting row offset within its shard."""
    shard_rows, offsets = Counter(), []
    for shard, n_rows in zip(slot_map.shards, slot_rows):
        offsets.append(shard_rows[shard])
        shard_rows[shard] += n_rows
    return offsets


def _assign_slots_to_tasks(
    slot_map: SlotMap, slot_bytes: list[int], n_tasks: int
) -> list[int]:
    """Return each slot's task id, splitting the slots in shard order into equal byte ranges."""
    task_ids = [0] * len(slot_bytes)
    cumulative_bytes = 0
    total_bytes = sum(slot_bytes) + 1
    for slot in sorted(range(len(slot_bytes)), key=slot_map.shards.__getitem__):
        task_ids[slot] = cumulative_bytes * n_tasks // total_bytes
        cumulative_bytes += slot_bytes[slot]
    return task_ids


def assign_shards(
    docs: DataFrame,
    map_folder: str,
    n_shards: int,
    n_slots: int = N_SLOTS,
    tolerance: float = TOLERANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard``, ``position`` and ``map_version`` columns.

    Loads the latest map in ``map_folder``, or creates one with ``n_slots`` slots, rebalances it for
    these documents and saves a new version if it changed. Use many times more slots than shards.

    A record's size is its UTF-8 text length (0 for null) plus ``RECORD_OVERHEAD_BYTES``. Its slot
    is a hash of both id and text, so duplicate texts and null ids do not cause skew. Positions are
    consecutive within a shard; duplicate rows share a slot but get distinct positions. Existing
    columns with these names are overwritten. With fewer records than shards, some shards are empty.
    """
    history = SlotMapHistory(docs.sparkSession, map_folder)
    if not history.versions():
        history.save(SlotMap.dealt(n_shards, n_slots))
    previous_map = history.load(history.versions()[-1])

    text = or_empty(docs[text_col])
    hash_col = get_unique_column_name(docs, "record_hash")
    records = docs.withColumn(hash_col, xxhash64(docs[id_col], text)).withColumns(
        {
            "size": octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES,
            "virtual_slot": pmod(hash_col, lit(len(previous_map.shards))).cast("int"),
        }
    )
    slot_rows, slot_bytes = _compute_slot_totals(records, len(previous_map.shards))
    slot_map = previous_map.rebalanced(slot_bytes, n_shards, tolerance)
    if slot_map != previous_map:
        history.save(slot_map)

    slot_offset = get(
        collection_literal(_compute_slot_offsets(slot_map, slot_rows), "array<bigint>"),
        "virtual_slot",
    )
    n_tasks = get_shuffle_partitions(docs.sparkSession)
    task_col = get_unique_column_name(docs, "task")
    slot_lookups = {
        "shard": slot_map.shards,
        task_col: _assign_slots_to_tasks(slot_map, slot_bytes, n_tasks),
    }
    slot_window = Window.partitionBy(task_col, "shard", "virtual_slot").orderBy(
        hash_col
    )
    return (
        records.withColumns(
            {
                name: get(collection_literal(lookup, "array<int>"), "virtual_slot")
                for name, lookup in slot_lookups.items()
            }
        )
        .repartitionById(n_tasks, task_col)
        .withColumn("position", slot_offset + row_number().over(slot_window) - 1)
        .withColumn("map_version", lit(slot_map.version))
        .drop(hash_col, task_col)
    )


def write_shards(
    docs: DataFrame, folder: str, map_folder: str, n_shards: int, **options
) -> None:
    """Write the output of ``assign_shards`` to a new folder as Parquet, partitioned by ``shard``.

    A single shuffle both assigns positions and partitions the output. A large shard is written by
    multiple tasks; reading its files in name order yields its records in position order.
    """
    sharded_df = assign_shards(docs, map_folder, n_shards, **options)
    sharded_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(folder)
