"""Test shard balance, assignment stability and slot map versioning."""

from __future__ import annotations

import struct
import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest
import xxhash

from cropledger.llm.frames import materialize
from cropledger.llm.queries import read_table, shard_assignment
from cropledger.llm.sharding import assign_shards, write_shards
from cropledger.llm.slot_map import SlotMap, SlotMapHistory
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cross_join,
    assert_conflicting_columns_preserved,
    make_documents_df,
    sort_nulls_first,
    get_shuffle_write_bytes,
    collect_sorted,
    add_conflicting_columns,
)


def sum_shard_sizes(shards, sizes) -> Counter:
    totals = Counter()
    for shard, size in zip(shards, sizes):
        totals[shard] += size
    return totals


def assert_contiguous_positions(shards_and_positions: list[tuple[int, int]]) -> None:
    positions_by_shard = defaultdict(list)
    for shard, position in sorted(shards_and_positions):
        positions_by_shard[shard].append(position)
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


@pytest.mark.parametrize("n_shards", [9, 11])
def test_resharding_moves_near_minimal_data(n_shards):
    rng = Random(16)
    sizes = [int(rng.lognormvariate(8, 1)) for _ in range(2048)]
    old_map = SlotMap.dealt(10, 2048).rebalanced(sizes, 10)
    new_map = old_map.rebalanced(sizes, n_shards)
    totals = sum_shard_sizes(new_map.shards, sizes)
    assert sorted(totals) == list(range(n_shards)) and new_map.version == 2
    assert max(totals.values()) <= 1.006 * min(totals.values())
    moved_size = sum(
        size
        for size, old, new in zip(sizes, old_map.shards, new_map.shards)
        if old != new
    )
    assert moved_size <= 0.13 * sum(sizes)
    assert new_map.rebalanced(sizes, n_shards) is new_map


def test_rebalancing_isolates_oversized_slot_and_balances_remaining_shards():
    sizes = [10_000, *[10] * 63]
    balanced_map = SlotMap.dealt(4, 64).rebalanced(sizes, 4, tolerance=0)
    assert sorted(sum_shard_sizes(balanced_map.shards, sizes).values()) == [
        210,
        210,
        210,
        10_000,
    ]


def test_duplicate_texts_are_distributed_evenly_and_slot_maps_are_versioned(
    spark, tmp_path
):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "repeat('é', if(id % 3 > 0, id % 97, 500)) text"
    )
    maps_dir = str(tmp_path / "maps")
    assigned_df = assign_shards(docs_df, maps_dir, 5)
    assert_no_python_or_cross_join(assigned_df)
    totals = sum_shard_sizes(
        *zip(*collect_sorted(assigned_df.select("shard", "size")))
    ).values()
    assert max(totals) <= 1.006 * min(totals)
    assert collect_sorted(
        assign_shards(docs_df.repartition(7), maps_dir, 5)
    ) == collect_sorted(assigned_df)

    resharded_df = assign_shards(docs_df, maps_dir, 6)
    history = SlotMapHistory(spark, maps_dir)
    assert history.versions() == [0, 1, 2]
    for result_df, slot_map in (assigned_df, history.load(1)), (
        resharded_df,
        history.load(2),
    ):
        assert all(
            row.shard == slot_map.shards[row.virtual_slot]
            for row in result_df.collect()
        )

    write_shards(docs_df, str(tmp_path / "shards"), maps_dir, 6)
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "shards")).select(resharded_df.columns)
    ) == collect_sorted(resharded_df)
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        positions = [
            n for file in files for n in pq.read_table(file)["position"].to_pylist()
        ]
        assert positions == list(range(len(positions)))


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, "twice"),
        (9, "twice"),
        (None, None),
        (10, "x" * 2_000_000),
    ]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "'old' AS shard", "'old' AS size"
    )
    assigned_df = assign_shards(docs_df, str(tmp_path), 40)
    expected_sizes = [
        (doc_id, len((text or "").encode()) + 16) for doc_id, text in rows
    ]
    assert collect_sorted(assigned_df.select("doc_id", "size")) == sort_nulls_first(
        expected_sizes
    )
    assert_contiguous_positions(collect_sorted(assigned_df.select("shard", "position")))
    assert_conflicting_columns_preserved(assigned_df)
    assert assign_shards(make_documents_df(spark, []), str(tmp_path), 40).count() == 0


def test_query_produces_forty_balanced_shards(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    texts = dict(
        collect_sorted(read_table(spark, folder, "documents").select("doc_id", "text"))
    )
    rows = shard_assignment(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    assert all(
        row.text_crc32 == zlib.crc32((texts[row.doc_id] or "").encode()) for row in rows
    )
    assert_contiguous_positions([(row.shard, row.slot) for row in rows])
    totals = sum_shard_sizes(*zip(*((row.shard, row.size) for row in rows)))
    max_shard_size = max(
        1.02 * totals.total() / 40, 1.1 * max(row.size for row in rows)
    )
    assert sorted(totals) == list(range(40)) and max(totals.values()) <= max_shard_size


def test_written_shards_match_sequential_assignment(spark, tmp_path):
    def hash_record(doc_id: int, text: str) -> int:
        seed = xxhash.xxh64_intdigest(struct.pack("<q", doc_id), 42)
        return int.from_bytes(
            xxhash.xxh64_digest(text.encode(), seed), "big", signed=True
        )

    rng, maps_dir = Random(22), str(tmp_path / "maps")
    rows = [(n, rng.randbytes(rng.randint(500, 1500)).hex()) for n in range(-200, 200)]
    docs_df = materialize(make_documents_df(spark, rows), "records")
    bytes_before = get_shuffle_write_bytes(spark)
    write_shards(docs_df, str(tmp_path / "shards"), maps_dir, 3, n_slots=64)
    assert get_shuffle_write_bytes(spark) - bytes_before < 1.2 * sum(
        len(text) for _, text in rows
    )

    history = SlotMapHistory(spark, maps_dir)
    expected = []
    shard_counts = Counter()
    shard_by_slot = history.load(history.versions()[-1]).shards
    for slot, _, doc_id in sorted(
        (hash_record(*r) % 64, hash_record(*r), r[0]) for r in rows
    ):
        expected.append(
            (doc_id, slot, shard_by_slot[slot], shard_counts[shard_by_slot[slot]])
        )
        shard_counts[shard_by_slot[slot]] += 1
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted(
        written_df.select("doc_id", "virtual_slot", "shard", "position")
    ) == sorted(expected)
