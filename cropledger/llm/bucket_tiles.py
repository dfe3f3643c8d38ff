"""Candidate pair generation within MinHash buckets, ahead of exact similarity verification.

Buckets can be heavily skewed (one may hold a third of the corpus), so each is split into blocks,
and a task only ever holds complete tiles of one or two blocks. Tiles are assigned using ids only;
each document's ``size`` and ``bitmap`` are then joined in from a sketch table. Candidate pairs are
returned as ``high`` and ``low`` id columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cropledger.execution import join_group_aggregate
from cropledger.llm.batches import counts_to_offsets, ranks_within_groups, slice_by_size

_TILE_KEY = ["bucket", "row_block", "column_block"]
_INITIAL_PROBE_COUNT = 3
_WORDS_PER_STEP = 1 << 19


def _find_run_starts(batch: pa.RecordBatch, key_cols: list[str]) -> np.ndarray:
    """For each row of a sorted batch, return the index of the first row with the same key."""
    key_changed = np.any(
        [np.diff(batch[name].to_numpy()) != 0 for name in key_cols], axis=0
    )
    return np.maximum.accumulate(np.arange(len(batch)) * np.append(True, key_changed))


class _TileBatch:
    """A batch of complete tiles. Each row is compared with ``n_partners`` rows from ``first`` on.

    In a single-block tile, a row's partners are the rows before it. In a two-block tile, rows of
    the second block are compared with all rows of the first.
    """

    def __init__(self, batch: pa.RecordBatch, threshold: float) -> None:
        self.ids, self._classes, self._sizes = (
            batch[name].to_numpy() for name in ("doc_id", "class_id", "size")
        )
        self._slack = (1 - threshold) / (1 + threshold)
        self._words = np.frombuffer(b"".join(batch["bitmap"].to_pylist()), np.uint64)
        self._widths = (
            pc.binary_length(batch["bitmap"]).to_numpy().astype(np.int64) // 8
        )
        self._offsets = counts_to_offsets(self._widths)
        is_diagonal = batch["row_block"].to_numpy() == batch["column_block"].to_numpy()
        self.first = _find_run_starts(batch, _TILE_KEY)
        block_start = _find_run_starts(batch, [*_TILE_KEY, "block"])
        self.n_partners = (
            np.where(is_diagonal, np.arange(len(batch)), block_start) - self.first
        )

    def plausible_pairs(
        self, row_indices: np.ndarray, start: int, stop: int
    ) -> Iterator[np.ndarray]:
        """Yield candidate pairs of the given rows and their partners from ``start`` to ``stop``.

        A pair is pruned only if both rows share a class, or if the size or bitmap filter proves
        that its similarity is below the threshold.
        """
        counts = np.minimum(self.n_partners[row_indices], stop) - start
        for chunk in slice_by_size(
            counts * self._widths[row_indices], _WORDS_PER_STEP, len(row_indices)
        ):
            left = np.repeat(row_indices[chunk], counts[chunk])
            pairs = np.stack(
                [left, self.first[left] + start + ranks_within_groups(counts[chunk])]
            )
            sizes = self._sizes[pairs]
            classes = self._classes[pairs]
            max_distance = sizes.sum(axis=0) * self._slack + 1e-6
            is_eligible = (classes[0] != classes[1]) & (
                np.abs(sizes[0] - sizes[1]) <= max_distance
            )
            pairs = pairs[:, is_eligible]
            yield pairs[:, self._flipped_bits(pairs) <= max_distance[is_eligible]]

    def _flipped_bits(self, pairs: np.ndarray) -> np.ndarray:
        """Return each pair's Hamming distance, XOR-folding the wider bitmap to the narrower one."""
        distances = np.zeros(pairs.shape[1], np.int64)
        widths = self._widths[pairs]
        width_keys = widths[0] << 32 | widths[1]
        for width_key in np.unique(width_keys):
            pair_indices, pair_widths = np.flatnonzero(width_keys == width_key), divmod(
                int(width_key), 1 << 32
            )
            word_indices = [
                self._offsets[rows, None] + np.arange(n)
                for rows, n in zip(pairs[:, pair_indices], pair_widths)
            ]
            stacked_words = self._words[np.hstack(word_indices)].reshape(
                len(pair_indices), -1, min(pair_widths)
            )
            distances[pair_indices] = np.bitwise_count(
                np.bitwise_xor.reduce(stacked_words, axis=1)
            ).sum(axis=1)
        return distances


def _find_first_candidates(tiles: _TileBatch) -> Iterator[np.ndarray]:
    """Yield each row's first candidate pair.

    Most rows match on the first probe; the search window grows exponentially for the rest.
    """
    start = 0
    has_candidate = np.zeros(len(tiles.ids), bool)
    while len(
        pending_rows := np.flatnonzero(~has_candidate & (tiles.n_partners > start))
    ):
        for pairs in tiles.plausible_pairs(pending_rows, start, 4 * start + 1):
            matched_rows, first_indices = np.unique(pairs[0], return_index=True)
            has_candidate[matched_rows] = True
            yield pairs[:, first_indices]
        start = 4 * start + 1


def _find_all_candidates(tiles: _TileBatch) -> Iterator[np.ndarray]:
    return tiles.plausible_pairs(np.flatnonzero(tiles.n_partners), 0, len(tiles.ids))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile spans two batches."""
    carryover = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*carryover, batch])
        if last_tile_start := _find_run_starts(combined, _TILE_KEY)[-1]:
            yield combined[:last_tile_start]
        carryover = [combined[last_tile_start:]]
    yield from carryover


def _generate_partition_candidates(
    batches: Iterator[pa.RecordBatch], propose: Callable, threshold: float
) -> Iterator[pa.RecordBatch]:
    for tiles in (_TileBatch(batch, threshold) for batch in _rebatch_by_tile(batches)):
        for ids in (tiles.ids[pairs] for pairs in propose(tiles) if pairs.size):
            yield pa.record_batch({"high": ids.max(axis=0), "low": ids.min(axis=0)})


def _generate_candidate_pairs(
    tiled_df: DataFrame, sketches_df: DataFrame, propose: Callable, threshold: float
) -> DataFrame:
    process_partition = partial(
        _generate_partition_candidates, propose=propose, threshold=threshold
    )
    return (
        tiled_df.select(*_TILE_KEY, "block", "doc_id", "class_id")
        .join(sketches_df.select("doc_id", "size", "bitmap"), "doc_id")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block", xxhash64("bucket", "doc_id"))
        .mapInArrow(process_partition, "high bigint, low bigint")
    )


def _count_blocks(num_members: Column, block_size: int) -> Column:
    return ceil(num_members / block_size)


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "doc_id"), num_blocks)


def find_connecting_pairs(
    members_df: DataFrame, sketches_df: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return a few candidate pairs per document, searching only within blocks for linear cost.

    ``members_df`` has ``doc_id``, ``bucket`` and ``bucket_size`` columns. Each band assigns blocks
    differently, so these pairs connect even a very large cluster of mutually similar documents.
    """
    block = _assign_block(_count_blocks(col("bucket_size"), block_size))
    tiled_df = members_df.withColumns(
        {
            "class_id": col("doc_id"),
            "block": block,
            "row_block": block,
            "column_block": block,
        }
    )
    hash_ordered_partners = sort_array(
        collect_set(struct(xxhash64("high", "low"), "low"))
    )["low"]
    return (
        _generate_candidate_pairs(
            tiled_df, sketches_df, _find_first_candidates, threshold
        )
        .groupBy("high")
        .agg(F.slice(hash_ordered_partners, 1, _INITIAL_PROBE_COUNT).alias("partners"))
        .select("high", explode("partners").alias("low"))
    )


def find_hub_pairs(shared_buckets_df: DataFrame) -> DataFrame:
    """Pair each document with the most central member of the largest of its shared ``buckets``.

    Near-duplicates may be similar to their original but not to each other. The original then has
    the most band collisions, so these pairs connect such a cluster without a pairwise search.
    """
    centrality = expr(
        "aggregate(buckets.bucket_size, 0L, (sum, size) -> sum + size - 1)"
    )
    hubs_df = (
        shared_buckets_df.select(
            "doc_id", centrality.alias("centrality"), inline("buckets")
        )
        .groupBy("bucket")
        .agg(F.max(struct("centrality", "doc_id"))["doc_id"].alias("hub"))
    )
    largest_bucket = expr(
        "array_max(transform(buckets, b -> struct(b.bucket_size, b.bucket))).bucket"
    )
    return (
        join_group_aggregate(
            shared_buckets_df.select("doc_id", largest_bucket.alias("bucket")),
            hubs_df,
            ["bucket"],
        )
        .filter("doc_id != hub")
        .selectExpr("greatest(doc_id, hub) AS high", "least(doc_id, hub) AS low")
    )


def remaining_pairs(
    members_df: DataFrame, sketches_df: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return all in-bucket candidates that differ in ``class_id`` and may have a smaller member.

    Two kinds of group need no internal comparisons: members of the same class, and members whose
    ``can_be_smaller`` is false. The largest such group in a bucket is exempt: it gets dedicated
    blocks that are never paired with each other. A very large group therefore costs only its
    comparisons with the rest of the bucket, and nothing if it fills the bucket.
    """
    mixed_buckets_df = (
        members_df.groupBy("bucket", "class_id")
        .agg(
            F.count("*").alias("count"),
            count_if(~col("can_be_smaller")).alias("larger_only"),
        )
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("total"),
            F.sum("larger_only").alias("larger_only"),
            F.max(struct("count", "class_id")).alias("largest"),
        )
        .withColumn("aloof", greatest("largest.count", "larger_only"))
        .filter("aloof < total")
    )
    num_exempt_blocks, num_regular_blocks = (
        _count_blocks(expr(count), block_size) for count in ("aloof", "total - aloof")
    )
    is_exempt = expr(
        "if(aloof = larger_only, NOT can_be_smaller, class_id = largest.class_id)"
    )
    block = when(
        is_exempt, num_regular_blocks + _assign_block(num_exempt_blocks)
    ).otherwise(_assign_block(num_regular_blocks))
    num_partner_blocks = when(is_exempt, num_regular_blocks).otherwise(
        num_regular_blocks + num_exempt_blocks
    )
    tiled_df = (
        join_group_aggregate(members_df, mixed_buckets_df, ["bucket"])
        .withColumn("block", block)
        .withColumn("other_block", explode(sequence(lit(0), num_partner_blocks - 1)))
        .withColumn("row_block", least("block", "other_block"))
        .withColumn("column_block", greatest("block", "other_block"))
    )
    return _generate_candidate_pairs(
        tiled_df, sketches_df, _find_all_candidates, threshold
    ).distinct()
