"""Pack document pieces into training sequences with minimal padding.

Planning only needs the histogram of piece lengths on the driver. The plan maps rank ranges of each
length to sequence positions, so placing a piece only requires its rank and one lookup.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cropledger.llm.frames import collection_literal, create_literal_table, materialize
from cropledger.llm.pack_plan import Pack, plan_packs
from cropledger.llm.tokenizing import ID_BYTES

WINDOW = 2048

# Rank pieces in roughly this many equal-sized buckets, even if the lengths are heavily skewed.
_RANKING_BUCKETS = 1 << 14

_PLACEMENT_COLUMNS = (
    "length bigint, copies bigint, first_rank bigint, n_pieces bigint, "
    "first_sequence bigint, first_offset bigint"
)


def _iter_placements(packs: Sequence[Pack]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, first sequence id and offset for each run of each pack."""
    next_rank, sequence_id = Counter(), 0
    for pack in packs:
        offset = 0
        for length, copies in pack.runs:
            yield length, copies, next_rank[
                length
            ], pack.repeats * copies, sequence_id, offset
            next_rank[length] += pack.repeats * copies
            offset += length * copies
        sequence_id += pack.repeats


def _rank_within_length(
    pieces: DataFrame, histogram: Mapping[int, int], window: int
) -> DataFrame:
    """Add a deterministic, contiguous ``rank`` within each length.

    Each length is split into hash buckets in proportion to its piece count. Rows are numbered
    within each bucket, then offset by the row count of the preceding buckets for that length.
    """
    bucket_size = sum(histogram.values()) // _RANKING_BUCKETS + 1
    n_buckets = [
        -(-histogram.get(length, 0) // bucket_size) for length in range(window + 1)
    ]
    bucket_offsets = [0, *accumulate(n_buckets)]
    bucket = _lookup_by_index(bucket_offsets, "length") + pmod(
        "piece_hash", _lookup_by_index(n_buckets, "length")
    )
    bucketed_df = pieces.withColumn("part", bucket)

    counts = dict(bucketed_df.groupBy("part").count().collect())
    rank_offsets = []
    for start, stop in pairwise(bucket_offsets):
        rank_offsets += [
            0,
            *accumulate(counts.get(bucket_id, 0) for bucket_id in range(start, stop)),
        ][:-1]
    rank_in_bucket = row_number().over(Window.partitionBy("part").orderBy("piece_hash"))
    return bucketed_df.withColumn(
        "rank", _lookup_by_index(rank_offsets, "part") + rank_in_bucket - 1
    )


def _lookup_by_index(values: Sequence[int], index_col: str) -> Column:
    return get(collection_literal(values, "array<bigint>"), col(index_col).cast("int"))


def place_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence based on ``length``.

    Both are zero-based, have no gaps and replace existing columns of the same name. Every row gets
    its own position, including duplicates. Pieces of equal length are ordered by row hash, so the
    result is independent of partitioning. Empty input produces no sequences. Raises ``ValueError``
    if a length is null or outside the range 1 to ``window``.
    """
    nested_df = pieces.select(struct("*").alias("piece"), "length")
    nested_df = materialize(
        nested_df.withColumn("piece_hash", xxhash64("piece")), "pieces"
    )
    histogram = dict(nested_df.groupBy("length").count().take(window + 1))
    packs = plan_packs(histogram, window)
    placements_df = create_literal_table(
        pieces.sparkSession, _iter_placements(packs), _PLACEMENT_COLUMNS
    )
    placed_piece = (
        col("piece")
        .withField(
            "sequence_id", expr("first_sequence + (rank - first_rank) DIV copies")
        )
        .withField(
            "offset", expr("first_offset + (rank - first_rank) % copies * length")
        )
    )
    return (
        _rank_within_length(nested_df, histogram, window)
        .join(broadcast(placements_df), "length")
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
        .select(placed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(
    placed_df: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to ``window``, ``doc_ids`` and ``lengths``.

    The lengths give the trainer its attention mask boundaries. Sequences whose length is a power
    of two already batch efficiently and are not padded.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(pad_id.to_bytes(ID_BYTES, "little"))
    is_power_of_two = expr(
        "bit_count(aggregate(parts.length, 0L, (sum, n) -> sum + n)) = 1"
    )
    padded_ids = when(is_power_of_two, token_ids).otherwise(
        rpad(token_ids, window * ID_BYTES, padding)
    )
    return (
        placed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            padded_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
